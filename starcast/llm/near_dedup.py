"""Near-duplicate documents: MinHash with banding, full verification, connected components.

Two documents are linked if the sets of their five-word sequences (shingles)
have a Jaccard similarity of at least so many per cent (``SIMILARITY``, if not given).  Documents with equal sets
form one *class* and are handled as one from the start, however many there are.

1. ``HASHES`` universal hash functions each keep their minimum over a class's
   shingles, and are split into bands.  Classes that agree on all rows of a band
   share a block.  The bands have as many rows as they can while a linked pair
   misses every block with a chance of less than 1 in 10^8.
2. Blocks of up to ``BLOCK`` classes give all their pairs.  Classes in larger
   blocks are compared by their rarest shingles instead: linked sets must share
   one among the first few.  In each such group, all members are first compared
   with the most central one; further pairs arise only between members that are
   still in different components.  So a large group of near copies costs about
   a row for each member, and no link is lost.
3. Pairs whose signatures agree too little are dropped; the rest are confirmed
   on the full sets.
4. Components of the confirmed links come from large-star and small-star steps.

Defined results: texts without words have an empty set and are linked with
nothing.  Repeated rows belong to one class and get equal results.  Rows
without a doc_id take part; they are kept only if their whole component has no
doc_id.  Classes are told apart by a 64-bit digest of their sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import mix, slices, words
from starcast.llm.components import connected_components
from starcast.llm.storage import job_dir, sized, stored

SHINGLE_WORDS = 5
SIMILARITY = 85  # per cent
HASHES = 160
#: Bytes of text whose shingles are hashed at once; the arrays made on the way take about a hundred times as much.
SLICE_BYTES = 250_000
#: Largest chance that a linked pair shares no block.
MISSED = 1e-8
BLOCK = 16

_random = np.random.default_rng(20_240_229)
_WORD_FACTORS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, HASHES, dtype=np.uint64)


def band_rows(similarity: int) -> int:
    """Rows of a band: the most with which a linked pair is still sure to share a block."""
    missed = lambda rows: (1 - (similarity / 100) ** rows) ** (HASHES // rows)
    return max((rows for rows in range(1, HASHES + 1) if missed(rows) < MISSED), default=1)


def least_agreement(similarity: int) -> float:
    """Signature agreement below which a pair can't be linked: five standard deviations under the threshold."""
    share = similarity / 100
    return math.floor(100 * (share - 5 * math.sqrt(share * (1 - share) / HASHES))) / 100


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different shingles in ascending order, as hashes; set i is [bounds[i], bounds[i + 1])."""
    found = words(column)
    n, owner = len(found.hashes), found.owner
    left = found.bounds[1:][owner] - np.arange(n)
    padded = np.concatenate([found.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(_WORD_FACTORS):
        total += np.where(left > k, padded[k : k + n] * factor, np.uint64(0))
    # A text with fewer words is one shingle.
    starts = (left >= SHINGLE_WORDS) | (np.arange(n) == found.bounds[:-1][owner])
    hashes, owner = mix(total[starts]), owner[starts]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(column) + 1))


def digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)))]
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def signatures(hashes: np.ndarray, bounds: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each non-empty set the hash of each band, and the lowest byte of each minimum."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    minima = np.empty((len(starts), HASHES), np.uint64)
    for j in range(HASHES):
        minima[:, j] = np.minimum.reduceat((hashes * _FACTORS[j] + _OFFSETS[j]) >> np.uint64(24), starts)
    count = HASHES // rows
    bands = np.tile(np.arange(count, dtype=np.uint64), (len(starts), 1))
    for row in range(rows):
        bands = mix(bands * np.uint64(31) + minima[:, row : count * rows : rows])
    return bands.view(np.int64), minima.astype(np.uint8)


def _describer(rows: int):
    """Describes texts by their sets' sizes, digests, bands of so many rows, and signatures."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"], SLICE_BYTES):
                part = batch.slice(start, end - start)
                hashes, bounds = shingle_sets(part["text"])
                sizes = np.diff(bounds)
                bands, signature = [None] * len(part), [None] * len(part)
                if len(hashes):
                    for i, band, minima in zip(np.flatnonzero(sizes), *signatures(hashes, bounds, rows)):
                        bands[i], signature[i] = band, minima.tobytes()
                yield pa.record_batch(
                    [part["doc_id"], part["text_hash"], pa.array(sizes, pa.int64()), pa.array(digests(hashes, bounds)),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(signature, pa.binary())],
                    names=["doc_id", "text_hash", "n_shingles", "node", "bands", "signature"])

    return described


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch["text"], SLICE_BYTES):
            hashes, bounds = shingle_sets(batch["text"].slice(start, end - start))
            yield pa.record_batch(
                [pa.array(digests(hashes, bounds)),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))],
                names=["node", "shingles"])


def _agreeing(least: float):
    """Keeps the pairs whose signatures agree in this share of places at least."""
    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(len(batch), -1)
                        for c in ("signature_a", "signature_b"))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))

    return agreeing


class Linker:
    """Confirms pairs of classes; keeps the tables that this needs."""

    def __init__(self, docs: DataFrame, classes: DataFrame, folder: str, similarity: int):
        self.docs, self.classes, self.folder, self.similarity, self.runs = docs, classes, folder, similarity, 0

    def sets(self, nodes: DataFrame) -> DataFrame:
        """(node, shingles) of the wanted classes, from one text of each."""
        self.runs += 1
        wanted = stored(self.classes.join(nodes, "node", "left_semi").select("text_hash"),
                        f"{self.folder}/wanted-{self.runs}")
        texts = self.docs.select("text", F.xxhash64("text").alias("text_hash")).join(
            sized(wanted), "text_hash", "left_semi").dropDuplicates(["text_hash"]).select("text")
        return stored(texts.mapInArrow(_sets, "node bigint, shingles array<bigint>"), f"{self.folder}/sets-{self.runs}")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        signed = self.classes.select("node", "signature")
        for side in "ab":
            pairs = pairs.join(signed.select(F.col("node").alias(side), F.col("signature").alias(f"signature_{side}")), side)
        pairs = stored(pairs.mapInArrow(_agreeing(least_agreement(self.similarity)), "a bigint, b bigint"),
                       f"{self.folder}/agreeing-{self.runs}")
        sets = self.sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
        shared = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - shared
        return stored(pairs.filter(100 * shared >= self.similarity * union).select("a", "b"),
                      f"{self.folder}/links-{self.runs}")


def _rarest(sets: DataFrame, similarity: int) -> DataFrame:
    """The rarest shingles of each set, as many as two linked sets must share one of: token, node, size, place."""
    tokens = sets.select("node", F.explode("shingles").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("sets")).filter("sets > 1")
    ordered = tokens.join(common, "token", "left").groupBy("node").agg(F.sort_array(F.collect_list(
        F.struct(F.coalesce("sets", F.lit(1)).alias("sets"), "token"))).alias("tokens"))
    size = F.size("tokens")
    first = F.slice("tokens", F.lit(1), size - F.ceil(size * similarity / 100).cast("int") + 1)
    return (ordered.select("node", size.alias("size"), F.posexplode(first).alias("place", "token"))
            .filter("token.sets > 1").select("token.token", "node", "size", "place"))


def _may_link(size_a: Column, place_a: Column, size_b: Column, place_b: Column, similarity: int) -> Column:
    """Can sets be linked whose first common shingle stands at these places?"""
    return 1 + F.least(size_a - place_a - 1, size_b - place_b - 1) >= (
        (size_a + size_b) * (similarity / (100 + similarity)) - 1e-6)


def _crowded_links(crowded: DataFrame, linker: Linker) -> DataFrame:
    """All links that matter for components among classes in large blocks."""
    rare = stored(_rarest(linker.sets(crowded), linker.similarity), f"{linker.folder}/rarest")
    centre = rare.groupBy("token").agg(F.min(F.struct("place", "node", "size")).alias("centre"))
    star = rare.join(centre, "token").filter(F.col("node") != F.col("centre.node")).filter(
        _may_link(F.col("size"), F.col("place"), F.col("centre.size"), F.col("centre.place"), linker.similarity))
    links = linker.confirmed(star.select(F.greatest("node", "centre.node").alias("a"),
                                         F.least("node", "centre.node").alias("b")).distinct())
    parts = stored(connected_components(links, f"{linker.folder}/stars"), f"{linker.folder}/star-parts")
    rare = rare.join(sized(parts), "node", "left").withColumn("component", F.coalesce("component", "node"))
    x, y = (rare.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "place", "component")])
            for side in "ab")
    rest = x.join(y, (x["token"] == y["token"]) & (F.col("node_a") > F.col("node_b"))
                  & (F.col("component_a") != F.col("component_b"))
                  & _may_link(F.col("size_a"), F.col("place_a"), F.col("size_b"), F.col("place_b"), linker.similarity))
    return links.unionAll(linker.confirmed(rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()))


def find_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, text_hash, n_shingles, component_id and kept.

    Documents are linked from a ``similarity`` of so many per cent on.

    ``component_id`` is the smallest doc_id among the documents that links
    lead to, and ``kept`` marks the document that has it.
    """
    folder = job_dir(docs.sparkSession, "near-dedup")
    described = stored(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
            _describer(band_rows(similarity)), "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, bands array<bigint>, "
                        "signature binary"), f"{folder}/described")
    classes = stored(
        described.filter("n_shingles > 0").groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.min("text_hash").alias("text_hash"), F.count("*").alias("copies"),
            F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature")), f"{folder}/classes")

    blocks = classes.select("node", F.explode("bands").alias("block"))
    shared = sized(stored(blocks.groupBy("block").agg(F.count("*").alias("members")).filter("members > 1"),
                          f"{folder}/shared-blocks"))
    blocks = stored(blocks.join(shared, "block"), f"{folder}/blocks")
    small = blocks.filter(F.col("members") <= BLOCK)
    pairs = small.select("block", F.col("node").alias("a")).join(
        small.select("block", F.col("node").alias("b")), "block").filter("a > b").select("a", "b").distinct()
    linker = Linker(docs, classes, folder, similarity)
    links = linker.confirmed(pairs)
    crowded = stored(blocks.filter(F.col("members") > BLOCK).select("node").distinct(), f"{folder}/crowded")
    if not crowded.isEmpty():
        links = links.unionAll(_crowded_links(crowded, linker))

    parts = connected_components(links, f"{folder}/components")
    labelled = classes.join(parts, "node", "left").select(
        "node", "first_id", F.col("component").isNotNull().alias("linked"), "copies",
        F.coalesce("component", "node").alias("component"))
    firsts = labelled.filter("linked or copies > 1")
    least = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stored(firsts.join(least, "component").select("node", "component_id", F.lit(True).alias("grouped")),
                    f"{folder}/groups")
    empty = F.col("n_shingles") == 0
    return described.select("doc_id", "text_hash", "n_shingles", "node").join(sized(groups), "node", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("grouped") & ~empty, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
