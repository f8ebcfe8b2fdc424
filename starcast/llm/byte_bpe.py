"""Byte-level byte-pair encoding of whole texts as a tree reduction, and decoding.

An encoded text is an element of a monoid: two neighbouring parts can be joined
without encoding either again.  A text is cut where the split pattern cuts it;
such parts are encoded apart, so joining them is writing their ids on end.
Inside one part, each half is encoded by itself.  To join the halves, the last
tokens of the left one and the first of the right one are encoded anew as one
window, which grows until the tokens outside are stable.

When they are stable can be proved by looking at neighbours only: byte-pair
merging gives the tokens ``t1 ... tn`` if, and only if, it leaves every pair
``ti, ti+1`` as it is when given their joint bytes alone.  (The first merge across
a border would be the first such merge in that pair as well.)  Pairs outside the
window have passed this test before, so only its two borders are tested.

Defined results: a null text has null ids and null bytes; an empty one has
none of either.  A repeated row is encoded like any other, each row by itself.
A very long text is handled in blocks of its parts, so memory beyond the text and
its ids is bounded, and a part of any length (a million spaces) takes n log n steps.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.llm.batches import slices
from starcast.llm.storage import job_dir

#: How texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that the parts remembered by a Python worker may take; beyond that it starts anew.
CACHE_BYTES = 100_000_000
#: About what a remembered part takes besides its characters and ids.
PART_BYTES = 180
#: Longer parts are not remembered.
LONGEST_REMEMBERED = 100
#: Windows, pairs of tokens and short halves whose answers a Python worker remembers, of each kind.
REMEMBERED = 100_000
#: Most bytes of a half that is remembered.
SHORT_HALF = 8
#: Windows of more bytes are merged with a queue.
LONG_WINDOW = 64
#: Parts of a text joined at once.
BLOCK = 100_000
#: Bytes of text per batch that is sent back.
SLICE_BYTES = 4_000_000


class Ranks:
    """A vocabulary of byte strings; the lower of two ids is merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("every single byte must have a rank")
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.apart = lru_cache(REMEMBERED)(self._apart)
        self.joined = lru_cache(REMEMBERED)(self.merge)
        self.halves = lru_cache(REMEMBERED)(self._tokens)

    def merge(self, data: bytes) -> tuple[bytes, ...]:
        """Byte-pair merging: the pair of lowest rank first, the leftmost of equals."""
        if len(data) > LONG_WINDOW:
            return self._merge_long(data)
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            found = [self.ranks.get(a + b, len(self.ranks) + 2**32) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best >= 2**32:
                break
            i = found.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def _merge_long(self, data: bytes) -> tuple[bytes, ...]:
        """The same with a queue of pairs, for windows that took in many tokens."""
        ends = list(range(1, len(data) + 1))  # of the part that starts here; 0 for none
        before = list(range(-1, len(data)))
        queue = [(rank, i, i + 2) for i in range(len(data) - 1) if (rank := self.ranks.get(data[i : i + 2])) is not None]
        heapify(queue)

        def offer(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < len(data):
                if (rank := self.ranks.get(data[start : ends[middle]])) is not None:
                    heappush(queue, (rank, start, ends[middle]))

        while queue:
            _, start, end = heappop(queue)
            middle = ends[start]
            if middle == 0 or middle >= end or ends[middle] != end:
                continue  # one of the two parts has been merged otherwise
            ends[start], ends[middle] = end, 0
            before[end] = start
            offer(start)
            offer(before[start])
        return tuple(data[start:end] for start, end in enumerate(ends) if end)

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves two tokens as they are when they stand side by side."""
        return self.merge(left + right) == (left, right)

    def join(self, left: tuple[bytes, ...], right: tuple[bytes, ...]) -> tuple[bytes, ...]:
        """The tokens of two neighbouring strings together, from the tokens of each."""
        a = b = 1  # tokens of each side inside the window
        while True:
            window = b"".join(left[-a:] + right[:b])
            window = self.joined(window) if len(window) <= LONG_WINDOW else self.merge(window)
            left_stable = a >= len(left) or self.apart(left[-a - 1], window[0])
            right_stable = b >= len(right) or self.apart(window[-1], right[b])
            if left_stable and right_stable:
                return left[: len(left) - a] + window + right[b:]
            a, b = min(len(left), a if left_stable else 2 * a), min(len(right), b if right_stable else 2 * b)

    def _tokens(self, data: bytes) -> tuple[bytes, ...]:
        if len(data) <= 1:
            return (data,) if data else ()
        half = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self.tokens(data[:half]), self.tokens(data[half:]))

    def tokens(self, data: bytes) -> tuple[bytes, ...]:
        """The tokens of one part of a text: its halves' tokens, joined.

        The first half's length is a power of two, so that the tokens of a long
        run of one character meet at the cut.  Short halves, such as the stems
        and endings of words, are remembered.
        """
        return self.halves(data) if len(data) <= SHORT_HALF else self._tokens(data)

    def encode(self, part: str) -> bytes:
        """The ids of one part of a text as little-endian 32-bit numbers; a part that is a token stays whole."""
        data = part.encode()
        ids = [self.ranks[data]] if data in self.ranks else [self.ranks[token] for token in self.tokens(data)]
        return struct.pack(f"<{len(ids)}I", *ids)


class Parts(dict):
    """The ids of the parts that a Python worker has met."""

    def __init__(self, vocabulary: Ranks):
        self.vocabulary = vocabulary
        self.size = 0

    def __missing__(self, part: str) -> bytes:
        ids = self.vocabulary.encode(part)
        if len(part) <= LONGEST_REMEMBERED:
            if self.size > CACHE_BYTES:
                self.clear()
                self.size = 0
            self[part] = ids
            self.size += PART_BYTES + len(part) + len(ids)
        return ids


def concatenated(parts: Iterable[bytes]) -> bytes:
    """The parts on end, joined block by block and then block with block."""
    blocks, parts = [], iter(parts)
    while block := b"".join(islice(parts, BLOCK)):
        blocks.append(block)
    return blocks[0] if len(blocks) == 1 else b"".join(blocks)


def encode_text(text: str, cut: regex.Pattern, parts: Parts) -> bytes:
    """The ids of a text as little-endian 32-bit numbers."""
    if len(text) <= BLOCK:
        return b"".join(map(parts.__getitem__, cut.findall(text)))
    return concatenated(parts[match.group()] for match in cut.finditer(text))


def decode_ids(ids: bytes, vocabulary: Ranks) -> bytes:
    """The bytes that ids stand for; ids that the vocabulary lacks raise a KeyError."""
    return concatenated(map(vocabulary.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The vocabulary in a file of lines ``base64(token) rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def worker_parts(content: bytes) -> Parts:
    """The vocabulary of a rank file and the parts met so far, kept by each Python worker."""
    return Parts(Ranks(read_ranks(content)))


def encode_bytes(docs: DataFrame, ranks: bytes, text: str = "text", pattern: str = SPLIT_PATTERN,
                 packed: bool = False) -> DataFrame:
    """``docs`` with the columns ``ids`` and ``decoded`` (the bytes that the ids give again).

    ``ranks`` is the content of a rank file.  ``ids`` is an array of numbers or,
    if ``packed``, a binary of little-endian unsigned 32-bit ones, as training jobs
    map them from disk.  Columns of ``docs`` with these names are replaced.
    """
    job_dir(docs.sparkSession, "byte-bpe")
    docs = docs.drop("ids", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = pa.binary() if packed else pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, cut = worker_parts(shared.value), regex.compile(pattern)
        for batch in batches:
            for start, end in slices(batch[text], SLICE_BYTES):
                rows = batch.slice(start, end - start)
                ids = [None if t is None else encode_text(t, cut, parts) for t in rows[text].to_pylist()]
                decoded = [None if i is None else decode_ids(i, parts.vocabulary) for i in ids]
                values = ids if packed else [None if i is None else np.frombuffer(i, "<i4") for i in ids]
                yield pa.record_batch([*rows.columns, pa.array(values, kind), pa.array(decoded, pa.binary())],
                                      names=[*rows.schema.names, "ids", "decoded"])

    added = StructType.fromDDL(f"ids {'binary' if packed else 'array<int>'}, decoded binary")
    return docs.withColumn(text, F.col(text).cast("string")).mapInArrow(run, StructType([*docs.schema.fields, *added]))
