"""Encoding texts with a SentencePiece byte-pair vocabulary, a batch at a time.

Pieces never reach across the start of a word, so a batch is cut into words and
each different word is encoded once.  Words that a worker has not met before, on end, are indexed
with a suffix array; a binary search finds every place where a piece of the
vocabulary stands.  These places are the edges of a graph from each word's
start to its end.  Sorted by position, they are relaxed one after another.  An
edge is taken if it may follow the piece before it, which is the case if
byte-pair merging would split the two pieces' joint text into just these two.
Exactly one edge into each position passes, so the path found is the encoding
that merging itself gives.

Characters that are not in the vocabulary are encoded as bytes.  Decoding is
exact for texts that don't hold U+2581, which stands for a space in pieces.

Defined results: a null text stays null, an empty one has no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2

from starcast.llm.batches import slices
from starcast.llm.storage import job_dir

SPACE = "▁"
NORMAL, BYTE = 1, 6
#: Bytes that the words remembered during a task may take; beyond that it starts anew.
CACHE_BYTES = 30_000_000
#: About what a remembered word takes besides its characters.
WORD_BYTES = 150
#: Bytes of text encoded at once: the arrays made on the way take about a hundred times as much.
SLICE_BYTES = 250_000
#: Places for remembered pairs of pieces, as a power of two; each takes eight bytes.
PAIR_BITS = 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """The pieces of a model file, and which of them may follow each other."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE:
            raise ValueError("the model must be a byte-pair one")
        self.texts = [p.piece for p in proto.pieces]
        self.rank = {p.piece: -p.score for p in proto.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.byte_ids = np.zeros(256, np.int32)
        self.bytes = [p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                self.bytes[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type != NORMAL:
                self.bytes[i] = b""
        self.byte_data = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.byte_first = np.cumsum([0, *map(len, self.bytes)])
        alphabet = sorted(p for p in self.ids if len(p) == 1)
        #: A number for each character that is a piece of its own; 0 for the rest.
        self.alphabet = alphabet
        self.letters = np.zeros(0x110000, np.uint16)
        self.letters[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.longest = max(map(len, self.ids))
        usable = [(p, i) for p, i in self.ids.items() if all(self.letters[ord(c)] for c in p)]
        self.piece_ids = np.array([i for _, i in usable], np.int64)
        self.piece_lengths = np.array([len(p) for p, _ in usable], np.int64)
        rows = np.zeros((len(usable), self.longest), np.uint16)
        for row, (p, _) in zip(rows, usable):
            row[: len(p)] = self.letters[[ord(c) for c in p]]
        self.piece_letters = rows
        #: Twice the number of a pair of pieces, and one more if they may follow each other.
        self.pairs = np.full(2**PAIR_BITS, -1, np.int64)

    def stay_apart(self, before: str, after: str) -> bool:
        """Whether byte-pair merging of the joint text (best pair first, leftmost of equals) gives these two pieces."""
        parts, edge, rank = [*before, *after], len(before), self.rank.get
        ranks = [rank(a + b, np.inf) for a, b in pairwise(parts)]
        while (best := min(ranks)) < np.inf:
            i = ranks.index(best)
            if i == edge - 1:
                return False
            edge -= i < edge
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], np.inf)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], np.inf)
        return len(parts) == 2

    def may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """For each pair of pieces, whether merging leaves them apart.

        Answers are remembered in a table with one place for each hash; a newer pair takes an older one's.
        """
        wanted = before * len(self.texts) + after
        place = (wanted.astype(np.uint64) * _SPREAD >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        found = self.pairs[place]
        if len(unknown := np.flatnonzero(found >> 1 != wanted)):
            new, which = np.unique(wanted[unknown], return_inverse=True)
            texts = [(self.texts[p // len(self.texts)], self.texts[p % len(self.texts)]) for p in new.tolist()]
            answers = new * 2 + np.array([self.stay_apart(a, b) for a, b in texts])
            self.pairs[place[unknown]] = found[unknown] = answers[which]
        return (found & 1).astype(bool)


@lru_cache(maxsize=2)
def worker_cache(model: bytes) -> WordCache:
    """The model's vocabulary, kept by each Python worker, and room for the words that a task meets."""
    return WordCache(Vocabulary(model))


def packed(column_of, width: int, bits: int) -> list[np.ndarray]:
    """``width`` columns of character numbers as 64-bit keys, the most significant first."""
    keys = []
    for first in range(0, width, 64 // bits):
        key = column_of(first).astype(np.uint64)
        for k in range(first + 1, first + 64 // bits):
            key <<= np.uint64(bits)
            if k < width:
                key |= column_of(k)
        keys.append(key)
    return keys


def suffix_array(letters: np.ndarray, left: np.ndarray, width: int, bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """All positions in the order of the text that follows them within their word, and the sorted keys.

    ``left`` is how many characters of the word follow, the one at the position
    included.  ``width`` characters are compared, as no piece is longer.
    """
    padded = np.concatenate([letters, np.zeros(width, letters.dtype)])
    keys = packed(lambda k: np.where(left > k, padded[k : k + len(letters)], 0).astype(np.uint64), width, bits)
    order = np.lexsort(([key for key in keys if key.any()] or keys[:1])[::-1])
    return order, [key[order] for key in keys]


def piece_places(keys: list[np.ndarray], pieces: np.ndarray, lengths: np.ndarray,
                 bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For every piece, the range of the suffix array whose suffixes start with it (binary search)."""
    width, most = pieces.shape[1], np.uint64(2**bits - 1)
    first = packed(lambda k: pieces[:, k].astype(np.uint64), width, bits)
    last = packed(lambda k: np.where(lengths > k, pieces[:, k], most).astype(np.uint64), width, bits)

    def search(wanted: list[np.ndarray], after: bool) -> np.ndarray:
        low, high = np.zeros(len(lengths), np.int64), np.full(len(lengths), len(keys[0]), np.int64)
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, len(keys[0]) - 1)
            less, same = np.zeros(len(low), bool), np.ones(len(low), bool)
            for key, x in zip(keys, wanted):
                own = key[middle]
                less |= same & (own < x)
                same &= own == x
            less |= same & after
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        return low

    return search(first, False), search(last, True)


def encode_words(letters: np.ndarray, bounds: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of words given on end (word i is [bounds[i], bounds[i + 1])), and each word's number of pieces."""
    lengths = np.diff(bounds)
    word = np.repeat(np.arange(len(lengths)), lengths)
    offset = np.arange(len(letters)) - bounds[:-1][word]
    # Few batches hold more than 254 different characters, so one of them mostly fits a byte.
    present = np.zeros(len(vocab.alphabet) + 1, bool)
    present[letters] = True
    present[0] = False
    dense = np.cumsum(present) * present
    bits = 8 if dense.max() < 255 else 16
    usable = (present[vocab.piece_letters] | (vocab.piece_letters == 0)).all(axis=1)
    piece_ids, piece_lengths = vocab.piece_ids[usable], vocab.piece_lengths[usable]
    order, keys = suffix_array(dense[letters], lengths[word] - offset, vocab.longest, bits)
    first, last = piece_places(keys, dense[vocab.piece_letters[usable]], piece_lengths, bits)
    counts = last - first
    piece = np.repeat(np.arange(len(counts)), counts)
    start = order[np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + first[piece]]
    # Relax the edges in the order of their ends' distance from the word's start, all words at once.
    reach = offset[start] + piece_lengths[piece]
    by_reach = np.argsort(reach.astype(np.uint16) if lengths.max(initial=0) < 2**16 else reach, kind="stable")
    start, piece, reach = start[by_reach], piece[by_reach], reach[by_reach]
    last_piece, last_length = np.full(len(letters), -1, np.int64), np.zeros(len(letters), np.int64)
    steps = np.flatnonzero(np.r_[True, np.diff(reach) > 0, True]) if len(reach) else np.zeros(1, np.int64)
    for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
        s, p, size = start[a:b], piece_ids[piece[a:b]], piece_lengths[piece[a:b]]
        inner = offset[s] > 0
        ok = ~inner
        ok[inner] = vocab.may_follow(last_piece[s[inner] - 1], p[inner])
        end = s[ok] + size[ok] - 1
        last_piece[end], last_length[end] = p[ok], size[ok]
    # Follow the path back from the end of each word.
    at, owner, found = bounds[1:] - 1, np.arange(len(lengths)), []
    at, owner = at[lengths > 0], owner[lengths > 0]
    while len(at):
        found.append((owner, last_piece[at]))
        at = at - last_length[at]
        inside = at >= bounds[owner]
        at, owner = at[inside], owner[inside]
    counts = np.bincount(np.concatenate([o for o, _ in found] or [[]]).astype(np.int64), minlength=len(lengths))
    ends, pieces = np.cumsum(counts), np.zeros(counts.sum(), np.int64)
    for depth, (owner, last) in enumerate(found):
        pieces[ends[owner] - 1 - depth] = last
    return pieces, counts


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordCache:
    """The pieces of the words that a task has met, on end, for use in its later batches."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbers()
        self.pieces = np.zeros(0, np.int32)
        self.first = np.zeros(1, np.int64)
        self.size = 0

    def look_up(self, text: str, cuts: list[int]) -> np.ndarray:
        """The numbers of the words between the cuts; new ones are encoded together."""
        if self.size > CACHE_BYTES:
            self.clear()
        known, numbers = len(self.numbers), self.numbers
        found = np.array([numbers[text[a:b]] for a, b in pairwise(cuts)], np.int64)
        if new := list(islice(numbers, known, None)):
            self._add(new)
        return found

    def _add(self, words: list[str]) -> None:
        vocab = self.vocab
        bounds = np.cumsum([0, *map(len, words)])
        self.size += WORD_BYTES * len(words) + 4 * int(bounds[-1])
        letters = vocab.letters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        strange = letters[bounds[:-1]] == 0
        lengths = np.where(strange, 0, np.diff(bounds))
        pieces, counts = encode_words(letters[np.repeat(~strange, np.diff(bounds))], np.r_[0, np.cumsum(lengths)], vocab)
        if strange.any():
            parts = np.split(pieces, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(strange):
                parts[i] = vocab.byte_ids[list(words[i].encode())]
            pieces, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        self.pieces = np.concatenate([self.pieces, pieces.astype(np.int32)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])


def gather(values: np.ndarray, first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts [first[i], first[i + 1]) of ``values`` for each i of ``which`` on end, and where each begins."""
    sizes = (first[1:] - first[:-1])[which]
    ends = np.r_[0, np.cumsum(sizes)]
    return values[np.arange(ends[-1]) + np.repeat(first[which] - ends[:-1], sizes)], ends


def encode(column: pa.Array, cache: WordCache) -> pa.ListArray:
    """The piece ids of every text."""
    texts = pc.fill_null(column, "")
    texts = pc.replace_substring(pc.binary_join_element_wise(
        pa.array(["", " "]).take(pc.not_equal(texts, "").cast(pa.int8())), texts, ""), " ", SPACE)
    whole = "".join(texts.to_pylist())
    letters = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    text_bounds = np.r_[0, np.cumsum(pc.utf8_length(texts).to_numpy())]
    known, space = cache.vocab.letters[letters] > 0, letters == ord(SPACE)
    begins = ~known  # an unknown character is a word of its own
    begins[1:] |= (space[1:] & ~space[:-1]) | ~known[:-1]
    begins[text_bounds[:-1][text_bounds[:-1] < len(letters)]] = True
    bounds = np.r_[np.flatnonzero(begins), len(letters)]
    ids, ends = gather_words(cache, whole, bounds)
    offsets = ends[np.searchsorted(bounds, text_bounds)]
    absent = np.r_[column.is_null().to_numpy(zero_copy_only=False), False]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32(), mask=absent), pa.array(ids, pa.int32()))


def gather_words(cache: WordCache, text: str, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = cache.look_up(text, bounds.tolist())
    return gather(cache.pieces, cache.first, found)


def decode(pieces: pa.ListArray, vocab: Vocabulary) -> pa.Array:
    """The texts of piece ids; bytes that are no valid UTF-8 become U+FFFD."""
    ids = pieces.flatten().to_numpy()
    lengths = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy())]
    data, ends = gather(vocab.byte_data, vocab.byte_first, ids)
    bounds = ends[lengths]
    filled = np.diff(bounds) > 0
    data = np.delete(data, bounds[:-1][filled])  # the space before each text
    bounds = bounds - np.r_[0, np.cumsum(filled)]
    texts = pa.Array.from_buffers(pa.large_binary(), len(pieces), [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    try:
        texts = texts.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())
    return pc.if_else(pieces.is_null(), None, texts)


def encoded(batches: Iterator[pa.RecordBatch], cache: WordCache, text: str, added: list[str]) -> Iterator[pa.RecordBatch]:
    """The batches of a task with the ``added`` columns: the pieces, and the decoded texts if there are two.

    Workers outlive their tasks, so the words are forgotten at the end: later steps need the memory.
    """
    try:
        for batch in batches:
            for start, end in slices(batch[text], SLICE_BYTES):
                part = batch.slice(start, end - start)
                pieces = encode(part[text], cache)
                texts = [decode(pieces, cache.vocab)] if len(added) > 1 else []
                yield pa.record_batch([*part.columns, pieces, *texts], names=[*part.schema.names, *added])
    finally:
        cache.clear()


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", decoded: bool = True) -> DataFrame:
    """``docs`` with the columns ``pieces`` (ids) and, if asked for, ``decoded`` (the text that they give again).

    ``model`` is the content of a SentencePiece model file.  Columns of
    ``docs`` with the names of added ones are replaced.
    """
    job_dir(docs.sparkSession, "sentencepiece")
    added = StructType.fromDDL("pieces array<int>, decoded string" if decoded else "pieces array<int>")
    docs = docs.drop(*added.names)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded(batches, worker_cache(shared.value), text, added.names)

    return docs.withColumn(text, F.col(text).cast("string")).mapInArrow(run, StructType([*docs.schema.fields, *added]))
