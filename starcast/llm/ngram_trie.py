"""Scoring texts with a trie of up to three words, in compact memory-mapped files.

The first level holds every word of the training texts with its count, as one
rising sequence of hashes a file in Elias-Fano form: the upper bits in unary,
the lower bits as they are.  Words are numbered by falling frequency, so the
numbers of most words in a text are small and compress well.

The other levels are dealt to files by the word before the one to predict, so
a prediction needs one file.  There, monotone pointers in Elias-Fano form lead
from that word to the words that followed it, and to the words before it; from
each of the latter, pointers lead to what followed the two together.  A word is
looked up by a search among the successors of its context alone.

Each successor has its smoothed probability, quantised to two bytes: its count
less a discount, as a share of its context's count, plus what the discounts set
free, dealt by the probabilities of the next shorter context.  The same share
is stored with the context, for words that never followed it.

Nothing of the size of the vocabulary passes through the driver.  Every worker
maps the first level; of the others, it reads only the file at hand: texts send
their words to the files, and get sums of log-probabilities back.  The number
of files grows with the training texts.

Defined results: a null text is empty; its only token is the end.  Repeated
rows count as often as they occur.  Without training texts, no token is known.
Very long texts are handled whole; they only take a batch of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.llm.batches import mix, slices, words
from starcast.llm.storage import job_dir, map_file, stored, write_file

#: Stands for the end of a text among the hashes of words.
END = np.uint64(0x656E64)
#: Different words that a task gathers before it passes their counts on.
GATHERED_KEYS = 2_000_000
#: Training tokens for each file of contexts, about.
FILE_TOKENS = 2_000_000
#: Taken off every count in favour of successors that weren't met.
DISCOUNT = 0.75
#: Steps of a stored probability for each halving.
STEPS = 1024


def quantised(shares: np.ndarray) -> np.ndarray:
    """Probabilities down to 2^-63 as two bytes, within 0.04 per cent."""
    return np.round(-STEPS * np.log2(shares)).astype(np.uint16)


def log10_of(codes: np.ndarray) -> np.ndarray:
    return codes * (-np.log10(2) / STEPS)


def joined(arrays: list[np.ndarray]) -> list[bytes]:
    """Arrays of unsigned numbers as a file that ``parted`` takes apart where it lies."""
    head = np.array([len(arrays), *(x for a in arrays for x in (a.itemsize, len(a)))], np.int64)
    return [head.tobytes(), *(a.tobytes() + bytes(-a.nbytes % 8) for a in arrays)]


def parted(data: np.ndarray) -> list[np.ndarray]:
    n = int(data[:8].view(np.int64)[0])
    at, arrays = 8 + 16 * n, []
    for size, length in data[8:at].view(np.int64).reshape(n, 2).tolist():
        arrays.append(data[at : at + size * length].view(f"u{size}"))
        at += -(-size * length // 8) * 8
    return arrays


def rising(keys: np.ndarray) -> list[np.ndarray]:
    """Ascending 64-bit keys in Elias-Fano form, for ``Rising``."""
    n, top = len(keys), int(keys[-1]) if len(keys) else 0
    low_bytes = min(range(8), key=lambda b: n * 8 * b + (top >> 8 * b) if top >> 8 * b < 2**34 else 2**70)
    high = (keys >> np.uint64(8 * low_bytes)).astype(np.int64)
    bits = np.zeros((int(top >> 8 * low_bytes) + 1 + n) // 64 * 64 + 64, bool)
    bits[high + np.arange(n)] = True
    upper = np.packbits(bits, bitorder="little").view(np.uint64)
    ones = np.r_[0, np.cumsum(np.bitwise_count(upper).astype(np.int64))[:-1]]
    lows = [((keys >> np.uint64(8 * i)) & np.uint64(255)).astype(np.uint8) for i in range(low_bytes)]
    return [np.array([n, top, low_bytes], np.uint64), upper, ones.astype(np.uint32),
            (64 * np.arange(len(upper)) - ones).astype(np.uint32), np.concatenate([np.zeros(0, np.uint8), *lows])]


class Rising:
    """An ascending sequence made by ``rising``, read and searched where it lies."""

    def __init__(self, arrays: list[np.ndarray]):
        head, self.upper, self.ones, self.zeros, lows = arrays
        self.n, self.top, low_bytes = map(int, head)
        self.lows = lows.reshape(low_bytes, self.n)

    def _place(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Where the k-th one or zero of the upper bits stands."""
        before = self.ones if bit else self.zeros
        at = np.searchsorted(before, k.astype(np.uint32), side="right") - 1
        left, word = (k - before[at]).astype(np.int64), self.upper[at] if bit else ~self.upper[at]
        place = at * 64
        for step in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(word & np.uint64((1 << step) - 1)).astype(np.int64)
            on = left >= count
            left -= count * on
            word = word >> np.where(on, step, 0).astype(np.uint64)
            place += step * on
        return place

    def at(self, i: np.ndarray) -> np.ndarray:
        """The i-th keys."""
        return ((self._place(i, 1) - i) << 8 * len(self.lows)) + self._low(i).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        found = np.full(len(keys), -1, np.int64)
        inside = np.flatnonzero(keys <= np.uint64(self.top)) if self.n else np.zeros(0, np.int64)
        if not len(inside):
            return found
        keys = keys[inside]
        high = (keys >> np.uint64(8 * len(self.lows))).astype(np.int64)
        first = np.where(high > 0, self._place(np.maximum(high - 1, 0), 0) - high + 1, 0)
        place = search(self._low, first, self._place(high, 0) - high, keys & np.uint64((1 << 8 * len(self.lows)) - 1))
        found[inside] = place
        return found

    def _low(self, at: np.ndarray) -> np.ndarray:
        value = np.zeros(len(at), np.uint64)
        for i, part in enumerate(self.lows):
            value |= part[at].astype(np.uint64) << np.uint64(8 * i)
        return value


def search(value_at, first: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value between ``first`` and ``end``, where values ascend, or -1."""
    low, high = first.copy(), end.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = value_at(middle) < wanted[open_]
        low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        open_ = open_[low[open_] < high[open_]]
    hit = np.flatnonzero(low < end)
    hit = hit[value_at(low[hit]) == wanted[hit]]
    place = np.full(len(first), -1, np.int64)
    place[hit] = low[hit]
    return place


@dataclass(frozen=True)
class Level:
    """The files of words; the word with the r-th largest count of file f, from 0, has the number r * len(files) + f."""

    files: tuple[str, ...]
    #: Different words.
    size: int
    #: Above the largest number.
    limit: int


@lru_cache(maxsize=2)
def _opened(level: Level) -> list[tuple[Rising, np.ndarray, np.ndarray]]:
    """Each file's words, their ranks, and the counts by rank."""
    files = [parted(map_file(uri)) for uri in level.files]
    return [(Rising(keys), ranks, counts) for *keys, ranks, counts in files]


def word_file(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Ascending hashes of words and their counts, for ``_opened``."""
    falling = np.argsort(-counts, kind="stable")
    ranks = np.empty(len(keys), np.uint32)
    ranks[falling] = np.arange(len(keys))
    return [*rising(keys), ranks, counts[falling].astype(np.uint32 if counts.max(initial=0) < 2**32 else np.uint64)]


def file_of(keys: np.ndarray, files: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) % np.uint64(files)).astype(np.int64)


def by_file(owner: np.ndarray, files: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places that belong to each file, if any do."""
    order = np.argsort(owner.astype(np.uint16) if files < 2**16 else owner, kind="stable")
    found, first = np.unique(owner[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]))


def look_up(level: Level, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number and the count of each word; -1 and 0 for unknown ones."""
    numbers, counts = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    if level.size and len(keys):
        for i, own in by_file(file_of(keys, len(level.files)), len(level.files)):
            part, ranks, values = _opened(level)[i]
            place = part.find(keys[own])
            own, rank = own[place >= 0], ranks[place[place >= 0]].astype(np.int64)
            numbers[own], counts[own] = rank * len(level.files) + i, values[rank]
    return numbers, counts


def counts_of(level: Level, numbers: np.ndarray) -> np.ndarray:
    """The counts of words by their numbers; 0 for numbers beyond the last."""
    counts = np.zeros(len(numbers), np.int64)
    known = np.flatnonzero(numbers < level.limit)
    if len(known):
        for i, own in by_file(numbers[known] % len(level.files), len(level.files)):
            counts[known[own]] = _opened(level)[i][2][numbers[known[own]] // len(level.files)]
    return counts


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and its end, on end, and where each text begins."""
    found = words(column)
    return np.insert(found.hashes, found.bounds[1:], END), found.bounds + np.arange(len(found.bounds))


def known_tokens(column: pa.Array, level: Level) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's number and count, and where each text begins."""
    hashes, bounds = tokens(column)
    different, place = np.unique(hashes, return_inverse=True)
    numbers, counts = look_up(level, different)
    return numbers[place], counts[place], bounds


def in_context(numbers: np.ndarray, bounds: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that follow a known word: their places, and rows of (word before, word before that, token).

    ``limit`` stands for the start of the text, and ``limit`` + 1 for an unknown word.
    """
    numbers = np.where(numbers < 0, limit + 1, numbers)
    one, two = np.r_[limit + 1, numbers[:-1]], np.r_[limit + 1, limit + 1, numbers[:-2]][: len(numbers)]
    one[bounds[:-1]] = limit
    second = bounds[:-1] + 1
    two[second[second < bounds[1:]]] = limit
    places = np.flatnonzero(one < limit)
    return places, np.stack([one[places], two[places], numbers[places]])


def _squeezed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, byte planes together, so that they compress well."""
    planes = np.stack([c.astype(np.uint64) for c in columns]).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unsqueezed(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def squeezed_rows(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Three keys and a value a row, ascending by the first two keys, of which only the differences are kept."""
    one, two, token = keys
    first = np.diff(one, prepend=-1) != 0
    return _squeezed(np.diff(one, prepend=0), np.where(first, two, np.diff(two, prepend=0)), token, values)


def unsqueezed_rows(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    one, two, token, values = _unsqueezed(data, 4)
    first = np.flatnonzero(np.r_[True, one[1:] != 0])
    sums = np.cumsum(two)
    two = sums - np.repeat((sums - two)[first], np.diff(first, append=len(two)))
    return np.stack([np.cumsum(one), two, token]), values


def _order(keys: np.ndarray) -> np.ndarray:
    """The ascending order of rows; columns are folded into one number where they fit."""
    sizes = [int(column.max()) + 1 for column in keys]
    if len(keys) == 1 or math.prod(sizes) >= 2**63:
        return np.lexsort(keys[::-1])
    folded = keys[0]
    for column, size in zip(keys[1:], sizes[1:]):
        folded = folded * size + column
    return np.argsort(folded)


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``keys`` in ascending order, each once with the sum of its counts."""
    if not len(counts):
        return keys, counts
    order = _order(keys)
    keys, counts = keys[:, order], counts[order]
    first = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    return keys[:, first], np.add.reduceat(counts, first)


def _parts(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([i for i, _ in rows], pa.int64()), pa.array([p for _, p in rows], pa.binary())],
                           names=["file", "counts"])


def _count_words(files: int):
    """Counts the tokens of texts, and deals them to the files of words."""
    def passed_on(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return _parts([(i, _squeezed(np.diff(keys[0, own], prepend=np.uint64(0)), counts[own]))
                       for i, own in by_file(file_of(keys[0], files), files)] if len(counts) else [])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros((1, 0), np.uint64), np.zeros(0, np.int64)
        gathered = [none]
        for batch in batches:
            for start, end in slices(batch["text"]):
                found, n = np.unique(tokens(batch["text"].slice(start, end - start))[0], return_counts=True)
                gathered.append((found[None], n))
                if sum(len(n) for _, n in gathered) > GATHERED_KEYS:
                    gathered = [_merged(gathered)]
                    if len(gathered[0][1]) > GATHERED_KEYS // 2:
                        yield passed_on(*gathered[0])
                        gathered = [none]
        yield passed_on(*_merged(gathered))

    return count


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return _added(np.concatenate([k for k, _ in parts], axis=1), np.concatenate([n for _, n in parts]))


def _count_contexts(level: Level, files: int):
    """Counts tokens with the two words before them, and deals them to the files of contexts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                numbers, _, bounds = known_tokens(batch["text"].slice(start, end - start), level)
                keys = in_context(numbers, bounds, level.limit)[1]
                keys, n = _added(keys, np.ones(keys.shape[1], np.int64))
                yield _parts([(i, squeezed_rows(keys[:, own], n[own])) for i, own in by_file(file_of(keys[0], files), files)]
                             if len(n) else [])

    return count


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where the values of sorted columns change, the first place included."""
    return np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)])


def context_file(keys: np.ndarray, n: np.ndarray, share_alone) -> list[np.ndarray]:
    """The levels below the words ``keys[0]``, from sorted rows of (word before, word before that, token)."""
    narrow = np.uint32 if keys.max() < 2**32 else np.uint64
    one, two, token = keys

    def smoothed(first: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each context's share for new successors, and the probabilities of those met."""
        successors = np.diff(first, append=len(n))
        total = np.add.reduceat(n, first)
        free = DISCOUNT * successors / total
        return free, (n - DISCOUNT) / np.repeat(total, successors) + np.repeat(free, successors) * shorter

    # Pairs: the same rows without the word before the last.
    order = _order(np.stack([one, token]))
    pair = _starts(one[order], token[order])
    pair_of = np.empty(len(n), np.int64)
    pair_of[order] = np.repeat(np.arange(len(pair)), np.diff(pair, append=len(n)))
    pair_one, pair_token = one[order][pair], token[order][pair]
    words_ = _starts(pair_one)
    free, pair_shares = smoothed(words_, np.add.reduceat(n[order], pair), share_alone(pair_token))
    contexts = _starts(one, two)
    context_free, shares = smoothed(contexts, n, pair_shares[pair_of])
    pointers = lambda first, end: rising(np.r_[first, end].astype(np.uint64))
    return [*rising(pair_one[words_].astype(np.uint64)), quantised(free),
            *pointers(words_, len(pair)), pair_token.astype(narrow), quantised(pair_shares),
            *pointers(_starts(one[contexts]), len(contexts)), two[contexts].astype(narrow), quantised(context_free),
            *pointers(contexts, len(n)), token.astype(narrow), quantised(shares)]


class Children:
    """A level whose entries stand together by parent, in ascending order."""

    def __init__(self, arrays: list[np.ndarray]):
        *pointers, self.words, self.codes = arrays
        self.pointers = Rising(pointers)

    def find(self, parents: np.ndarray, wanted: np.ndarray, parent_of: np.ndarray | None = None) -> np.ndarray:
        """The place of each wanted word among the children of its parent; -1 if missing, or if the parent is.

        With ``parent_of``, the parent of the i-th word is ``parents[parent_of[i]]``.
        """
        first = np.zeros(len(parents), np.int64)
        end = first.copy()
        there = np.flatnonzero(parents >= 0)
        first[there], end[there] = self.pointers.at(parents[there]), self.pointers.at(parents[there] + 1)
        if parent_of is not None:
            first, end = first[parent_of], end[parent_of]
        return search(lambda at: self.words[at], first, end, wanted)


class Contexts:
    """A file of contexts."""

    def __init__(self, data: np.ndarray):
        arrays = parted(data)
        self.words, self.free = Rising(arrays[:5]), arrays[5]
        self.successors, self.before, self.after_two = (Children(arrays[i : i + 7]) for i in (6, 13, 20))

    def log10(self, keys: np.ndarray, log10_alone) -> np.ndarray:
        """The log-probability of each token after the two words before it."""
        one, two, token = keys
        different, word_of = np.unique(one, return_inverse=True)
        word = self.words.find(different.astype(np.uint64))
        context = self.before.find(word, two, word_of)
        met = self.after_two.find(context, token)
        result = np.zeros(len(token))
        result[met >= 0] = log10_of(self.after_two.codes[met[met >= 0]])
        rest = np.flatnonzero(met < 0)
        wider = context[rest]
        result[rest[wider >= 0]] = log10_of(self.before.codes[wider[wider >= 0]])
        pair = self.successors.find(word, token[rest], word_of[rest])
        result[rest[pair >= 0]] += log10_of(self.successors.codes[pair[pair >= 0]])
        rest = rest[pair < 0]
        result[rest] += log10_of(self.free[word[word_of[rest]]]) + log10_alone(token[rest])
        return result


@lru_cache(maxsize=2)
def _contexts(uri: str) -> Contexts:
    return Contexts(map_file(uri))


@dataclass(frozen=True)
class NgramModel:
    words: Level
    #: Files of contexts; none where no word has a file.
    contexts: tuple[str | None, ...]
    #: Tokens of the training texts.
    total: int

    def share_alone(self, counts: np.ndarray) -> np.ndarray:
        """The smoothed share of a token among all; tokens that weren't met share half a count."""
        return (counts + 0.5) / (self.total + 0.5 * (self.words.size + 1))


def _write_words(texts: DataFrame, files: int, folder: str) -> tuple[Level, int]:
    """The level of words, and the number of all tokens."""
    def write(table: pa.Table) -> pa.Table:
        parts = [_unsqueezed(part, 2) for part in table["counts"].to_pylist()]
        keys, counts = _merged([(np.cumsum(k.view(np.uint64), dtype=np.uint64)[None], n) for k, n in parts])
        return pa.table({"file": table["file"][:1], "entries": [len(counts)], "total": [int(counts.sum())],
                         "uri": [write_file(folder, joined(word_file(keys[0], counts)))]})

    found = stored(texts.mapInArrow(_count_words(files), "file bigint, counts binary").groupBy("file").applyInArrow(
        write, "file bigint, entries bigint, total bigint, uri string"), f"{folder}-index")
    rows = {row["file"]: row for row in found.collect()}  # one row a file
    if not rows:
        return Level((), 0, 0), 0
    none = joined(word_file(np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    empty = write_file(folder, none) if len(rows) < files else ""
    entries = [row["entries"] for row in rows.values()]
    return (Level(tuple(rows[i]["uri"] if i in rows else empty for i in range(files)), sum(entries), max(entries) * files),
            sum(row["total"] for row in rows.values()))


def train_ngram_model(texts: DataFrame, files: int | None = None) -> NgramModel:
    """Learn from every row of ``texts`` (text).  ``files`` a level: at least as many as shuffle partitions, if not given."""
    spark = texts.sparkSession
    folder = job_dir(spark, "ngram-trie")
    least = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.select("text")
    vocabulary, total = _write_words(texts, least, f"{folder}/words")
    alone = NgramModel(vocabulary, (), total)
    if not total:
        return alone
    files = files or max(least, total // FILE_TOKENS)

    def write(table: pa.Table) -> pa.Table:
        keys, n = _merged([unsqueezed_rows(part) for part in table["counts"].to_pylist()])
        levels = context_file(keys, n, lambda numbers: alone.share_alone(counts_of(vocabulary, numbers)))
        return pa.table({"file": table["file"][:1], "uri": [write_file(f"{folder}/contexts", joined(levels))]})

    found = stored(texts.mapInArrow(_count_contexts(vocabulary, files), "file bigint, counts binary").groupBy(
        "file").applyInArrow(write, "file bigint, uri string"), f"{folder}/contexts-index")
    uris = {row["file"]: row["uri"] for row in found.collect()}  # one row a file
    return NgramModel(vocabulary, tuple(uris.get(i) for i in range(files)), total)


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row of ``docs`` (doc_id, text).

    Tokens that follow a known word are sent to the file of that word, all those of a
    slice of texts together.  The file sends back their sums, which are added up slice by slice.
    """
    job_dir(docs.sparkSession, "ngram-trie")
    result = docs.select("doc_id").schema.add("n_tokens", "long").add("n_known", "long").add(
        "base_score", "double").add("score", "double")
    # A row is a text of a slice, or (with data) tokens for a file and their sums.
    schema = StructType([*result.fields]).add("slice", "long").add("place", "long").add("file", "long").add("data", "binary")
    names, types = schema.names, [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def rows_of(n: int, ids: pa.DataType, **columns) -> pa.RecordBatch:
        """A batch of ``n`` rows with nulls for the columns that aren't given."""
        return pa.record_batch([columns.get("doc_id", pa.nulls(n, ids)), *[
            pa.array(columns[name], t) if name in columns else pa.nulls(n, t) for name, t in zip(names[1:], types)]], names=names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                n, ids, number = len(part), part["doc_id"].type, part["row"][0].as_py()
                numbers, counts, bounds = known_tokens(part["text"], model.words)
                alone = np.log10(model.share_alone(counts))
                places, keys = in_context(numbers, bounds, model.words.limit)
                sums = lambda x: np.add.reduceat(x, bounds[:-1])
                first = alone.copy()
                first[places] = 0
                yield rows_of(n, ids, doc_id=part["doc_id"], n_tokens=np.diff(bounds), n_known=sums((counts > 0).astype(np.int64)),
                              base_score=sums(alone), score=sums(first), slice=np.full(n, number), place=np.arange(n),
                              file=-1 - number - np.arange(n))
                if len(places):
                    order = _order(keys[:2])
                    keys, owner = keys[:, order], np.searchsorted(bounds, places[order], side="right") - 1
                    sent = [(i, squeezed_rows(keys[:, own], owner[own]))
                            for i, own in by_file(file_of(keys[0], len(model.contexts)), len(model.contexts))]
                    yield rows_of(len(sent), ids, slice=[number] * len(sent), file=[i for i, _ in sent], data=[d for _, d in sent])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log10_alone = lambda numbers: np.log10(model.share_alone(counts_of(model.words, numbers)))
        for batch in batches:
            sent = batch["data"].is_valid()
            yield batch.filter(batch["data"].is_null())
            asked, sums = batch.filter(sent), []
            for file, data in zip(asked["file"].to_pylist(), asked["data"]):
                keys, owner = unsqueezed_rows(data.as_py())
                owners = np.flatnonzero(np.bincount(owner))
                scores = np.bincount(owner, _contexts(model.contexts[file]).log10(keys, log10_alone))[owners]
                sums.append(_squeezed(owners, scores.view(np.int64)))
            yield rows_of(len(sums), batch["doc_id"].type, slice=asked["slice"], data=sums)

    def add(table: pa.Table) -> pa.Table:
        texts = table.filter(pc.is_null(table["data"])).sort_by("place")
        scores = texts["score"].to_numpy().copy()
        for data in table["data"].drop_null():
            places, sums = _unsqueezed(data.as_py(), 2)
            scores[places] += np.ascontiguousarray(sums).view(np.float64)
        return texts.select(result.names[:-1]).append_column("score", pa.array(scores))

    sent = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(deal, schema)
    return sent.repartition("file").mapInArrow(find, schema).groupBy("slice").applyInArrow(add, result)
