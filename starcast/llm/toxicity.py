"""Toxicity scores from a string-kernel support vector machine.

Two words are alike if they share subsequences of four characters, where one
other character may stand between any two of them (each such gap lowers
the weight a little).  So ``idiot``, ``id1iot`` and ``i.d.i.o.t`` are alike, and so are the
inflected forms of one stem.  Letters spelled out with spaces are joined first.

The machine is trained on words of documents labelled toxic or not.  A toxic
document need not be toxic in every word: its toxic words are those that, or
whose stems, stand in a much larger share of toxic than of clean texts.  A few
clean texts that quote a word, or are mislabelled, don't bar it.  Of the clean
texts, the words that look worst are added after each fit.  The kernel is approximated
by its values at landmark words (Nyström).  Because that is linear in the
subsequences, the trained machine is one table of weights, and scoring a text
takes a few look-ups a character.  A document's score is that of its worst
word, turned into a probability.

Training uses a sample of at most ``SAMPLE_TEXTS`` labelled texts of each class.

Defined results: an empty or null text has the score of a harmless word.
Without labelled texts of both classes, every score is 0.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import LOWER, SPACE, slices, text_bytes
from starcast.llm.storage import job_dir, text_sample

#: Labelled texts of each class that the machine is trained on; more of one class if the other has fewer.
SAMPLE_TEXTS = 3000
#: Landmark words, and words without toxic meaning that each fit sees at most.
LANDMARKS = 300
HARMLESS_WORDS = 20_000
#: Most frequent toxic words that are also learned in disguise, with four times as many harmless ones.
DISGUISED = 200
#: A word or stem is toxic if it stands in so many toxic texts at least, and in a share of them so many times that of clean ones.
TOXIC_TEXTS, TOXIC_RATIO = 3, 25
#: Clean texts whose beginnings show what short clean texts look like.
SHORT_TEXTS = 100
#: Shortest stem, in letters.
STEM = 4
#: Weight of a subsequence for every character that it skips.
DECAY = 0.8
#: Subsequences are hashed to this many weights.
TABLE_BITS = 20

#: ASCII marks, which are read as if they weren't there.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
IS_MARK = np.isin(np.arange(256), list(MARKS.encode()))
WITHOUT_MARKS = str.maketrans("", "", MARKS)

SKIPS = [(a, a + b, a + b + c, DECAY ** (a + b + c - 3)) for a in (1, 2) for b in (1, 2) for c in (1, 2)]


def plain_words(text: str) -> list[str]:
    """Lower-case words without marks."""
    return text.lower().translate(WITHOUT_MARKS).split()


def one_byte_each(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without ASCII marks and with one byte a character; those beyond ASCII share 128 codes.

    So gaps count in characters, and marks put into a word change nothing.
    """
    after = np.concatenate([data[1:], np.zeros(2, np.uint8)])
    mixed = data * np.uint8(37) + after[:-1] * np.uint8(11) + np.where(data >= 0xE0, after[1:], 0).astype(np.uint8) * np.uint8(3)
    keep = ((data & 0xC0) != 0x80) & ~IS_MARK[data]
    return np.where(data < 0x80, data, mixed | 0x80)[keep], np.r_[0, np.cumsum(keep)][bounds]


def joined_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with spelled-out words joined; each byte's word; each word's text.

    A word begins with the space before it, so that its first letters differ
    from the same letters elsewhere.
    """
    data, bounds = text_bytes(pc.binary_join_element_wise(" ", pc.fill_null(column.cast(pa.string()), ""), ""))
    data, bounds = one_byte_each(LOWER[data], bounds)
    space = SPACE[data]
    # A space goes if a single character stands on both sides of it.
    around = np.ones(len(data) + 4, dtype=bool)
    around[2:-2] = space
    single = space & around[:-4] & ~around[1:-3] & ~around[3:-1] & around[4:]
    single[bounds[:-1]] = False
    rows = np.repeat(np.arange(len(column)), np.diff(bounds))
    data, space, rows = data[~single], space[~single], rows[~single]
    data = np.where(space, np.uint8(32), data)
    return data, np.cumsum(space) - 1, rows[space]


def subsequences(data: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of skips: hashed subsequences, the words they stand in, and their weight."""
    wide = data.astype(np.uint32)
    for a, b, c, weight in SKIPS:
        if len(data) > c:
            inside = word[:-c] == word[c:]
            n = len(data) - c
            code = wide[:n] | wide[a : a + n] << 8 | wide[b : b + n] << 16 | wide[c:] << 24
            yield (code[inside] * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS), word[:n][inside], weight


def word_scores(data: np.ndarray, word: np.ndarray, words: int, table: np.ndarray) -> np.ndarray:
    """The weights of each word's subsequences, relative to the length of its vector."""
    total, norm = np.zeros(words), np.zeros(words)
    for code, owner, weight in subsequences(data, word):
        total += weight * np.bincount(owner, table[code], minlength=words)
        norm += weight**2 * np.bincount(owner, minlength=words)
    return total / np.sqrt(np.maximum(norm, 1))


@dataclass
class ToxicityModel:
    table: np.ndarray
    bias: float
    #: Weights of what ``evidence`` gives, and of 1.
    weights: np.ndarray

    def evidence(self, column: pa.Array) -> np.ndarray:
        """For each text how far its worst word, and all words on the toxic side together, are from the separating plane, and its length.

        A single word that looks bad by chance is likelier in a long text.
        """
        worst, total, length = np.full(len(column), min(self.bias, 0.0)), np.zeros(len(column)), np.zeros(len(column))
        for start, end in slices(column):
            data, word, texts = joined_words(column.slice(start, end - start))
            margins = word_scores(data, word, len(texts), self.table) + self.bias
            np.maximum.at(worst, start + texts, margins)
            total[start:end] += np.bincount(texts, np.maximum(margins, 0), minlength=end - start)
            length[start:end] += np.bincount(texts, minlength=end - start)
        return np.column_stack([worst, np.log1p(total), np.log1p(length)])

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(column) @ self.weights[:-1] + self.weights[-1], -50, 50)))


def kernel_features(words: list[str]) -> list[dict[int, float]]:
    """Each word's subsequences with their weights, as a vector of length 1."""
    found: list[dict[int, float]] = [{} for _ in words]
    data, word, texts = joined_words(pa.array(words, pa.string()))
    for codes, owner, weight in subsequences(data, word):
        for code, i in zip(codes.tolist(), texts[owner].tolist()):
            found[i][code] = found[i].get(code, 0.0) + weight
    for vector in found:
        norm = sum(x * x for x in vector.values()) ** 0.5 or 1.0
        for code in vector:
            vector[code] /= norm
    return found


def with_disguises(words: dict[str, float], most: int) -> dict[str, float]:
    """The words, and the first ones also as people hide them, with as much weight in all.

    A hidden word has another letter or digit between two of its own, or one left out or replaced.
    """
    hidden = {}
    for i, (w, weight) in enumerate(islice(words.items(), most)):
        if len(w) >= 5:
            forms = [w[:at] + "x1o0e"[(i + at) % 5] + w[at:] for at in range(1, len(w))]
            forms += [w[:at] + mark + w[at + 1 :] for at in range(1 + i % 2, len(w) - 1, 2) for mark in ("", "0")]
            hidden |= {form: weight / len(forms) for form in forms}
    return hidden | words


def fit_machine(toxic: dict[str, float], harmless: dict[str, float]) -> tuple[np.ndarray, float]:
    """A support vector machine on landmark similarities, as a table of subsequence weights and a bias.

    Both classes are words with their weights, the most telling first.
    """
    landmarks = [*islice(toxic, LANDMARKS * 2 // 3), *islice(harmless, LANDMARKS // 3)]
    weights = with_disguises(toxic, DISGUISED), with_disguises(harmless, 4 * DISGUISED)
    examples = [*weights[0], *weights[1]]
    own = kernel_features(landmarks)
    places = {code: i for i, code in enumerate(sorted({code for vector in own for code in vector}))}
    basis = np.zeros((len(places), len(landmarks)), np.float32)
    for j, vector in enumerate(own):
        for code, x in vector.items():
            basis[places[code], j] = x
    similar = np.zeros((len(examples), len(landmarks)), np.float32)
    parts = (kernel_features(examples[at : at + 1000]) for at in range(0, len(examples), 1000))
    for i, vector in enumerate(chain.from_iterable(parts)):
        if known := [(places[code], x) for code, x in vector.items() if code in places]:
            at, x = zip(*known)
            similar[i] = np.array(x, np.float32) @ basis[list(at)]
    values, vectors = np.linalg.eigh((basis.T @ basis).astype(np.float64))
    whiten = vectors * np.where(values > 1e-6, np.maximum(values, 1e-6) ** -0.5, 0) @ vectors.T
    x = similar @ whiten
    y = np.repeat([1.0, -1.0], [len(w) for w in weights])
    share = np.concatenate([np.array(list(w.values())) / sum(w.values()) for w in weights]) / 2
    # Squared hinge loss, by Newton steps on the examples inside the margin.
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = y * (x @ w) < 1
        a = x[inside] * share[inside, None]
        w = np.linalg.solve(a.T @ x[inside] + 1e-4 * np.eye(len(w)), a.T @ y[inside])
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[list(places)] = basis @ (whiten @ w[:-1])
    return table, float(w[-1])


def telling_words(texts: list[str], toxic: np.ndarray) -> tuple[list[str], list[str]]:
    """First guess: for each toxic text the word whose beginning is most typical of toxic texts."""
    held = ({w[:4] for w in plain_words(text) if len(w) >= 4} for text in texts)
    counts: dict[str, list[int]] = {}
    for stems, label in zip(held, toxic):
        for stem in stems:
            counts.setdefault(stem, [0, 0])[int(label)] += 1
    n = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    odds = {s: np.log((t + 0.5) / n[0]) - np.log((c + 0.5) / n[1]) for s, (c, t) in counts.items()}
    best = [max((w for w in plain_words(text) if len(w) >= 4), key=lambda w: odds[w[:4]], default=None)
            for text in texts]
    return ([w for w, label in zip(best, toxic) if label and w], [w for w, label in zip(best, toxic) if not label and w])


def toxic_words(texts: list[str], toxic: np.ndarray) -> dict[str, int]:
    """The words that tell toxic texts from clean ones by themselves or by their stems, with the toxic texts that hold them."""
    def stems(text: str) -> set[str]:
        return {w[:end] for w in set(plain_words(text)) for end in range(STEM, len(w) + 1)}

    held = Counter(chain.from_iterable(stems(text) for text, label in zip(texts, toxic) if label))
    held = {stem: n for stem, n in held.items() if n >= TOXIC_TEXTS}
    clean = Counter(chain.from_iterable(stems(text) & held.keys() for text, label in zip(texts, toxic) if not label))
    n = int(toxic.sum()) + 1, int((~toxic).sum()) + 1
    telling = {stem for stem, t in held.items() if (t + 0.5) / n[0] >= TOXIC_RATIO * (clean[stem] + 0.5) / n[1]}
    words = Counter(chain.from_iterable(set(plain_words(text)) for text, label in zip(texts, toxic) if label))
    return {w: t for w, t in sorted(words.items(), key=lambda item: (-item[1], item[0]))
            if any(w[:end] in telling for end in range(STEM, len(w) + 1))}


def train_words(texts: list[str], toxic: np.ndarray, fits: int) -> tuple[np.ndarray, float] | None:
    """The table and bias of a machine that tells the toxic words of these texts from all others; None without any."""
    worst, best = telling_words(texts, toxic)
    all_clean = {w for text, label in zip(texts, toxic) if not label for w in plain_words(text)}
    # In a few texts no word is frequent enough; then those that no clean text holds have to do.
    positive = toxic_words(texts, toxic) or {w: n for w, n in Counter(worst).most_common() if w not in all_clean}
    if not positive:
        return None
    clean_words = sorted(all_clean - positive.keys(), key=hash_order)
    clean_texts = pa.array([text for text, label in zip(texts, toxic) if not label], pa.string())
    for _ in range(fits):
        harmless = {w: n for w, n in Counter(best).most_common(HARMLESS_WORDS) if w not in positive}
        harmless |= {w: 1 for w in islice(clean_words, HARMLESS_WORDS - len(harmless)) if w not in harmless}
        table, bias = fit_machine(positive, harmless)
        best += [w for w in worst_words(clean_texts, table) if w]
    return table, bias


def train_toxicity_model(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, fits: int = 3) -> ToxicityModel:
    """Learn from ``labelled`` (text, toxic: 1 or 0)."""
    job_dir(labelled.sparkSession, "toxicity")
    known = labelled.filter("text is not null and toxic in (0, 1)")
    sample = sorted(text_sample(known, "toxic", 2 * sample_texts).collect())
    texts, toxic = [row["text"] for row in sample], np.array([row["toxic"] == 1 for row in sample], bool)
    model = ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), 0.0, np.array([0.0, 0.0, 0.0, -50.0]))
    if toxic.all() or not toxic.any() or (machine := train_words(texts, toxic, fits)) is None:
        return model
    model.table, model.bias = machine
    model.weights = fit_probability(*with_short_texts(model, texts, toxic))
    return model


def with_short_texts(model: ToxicityModel, texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' evidence and labels, with the beginnings of some clean texts and an empty text as further clean ones."""
    clean = islice((text for text, label in zip(texts, toxic) if not label), SHORT_TEXTS)
    short = ["", *(" ".join(text.split()[:n]) for text in clean for n in (1, 8))]
    return model.evidence(pa.array([*texts, *short], pa.string())), np.r_[toxic, np.zeros(len(short), bool)]


def hash_order(word: str) -> bytes:
    """An order that has nothing to do with the alphabet, the same in every run."""
    return hashlib.md5(word.encode()).digest()


def worst_words(column: pa.Array, table: np.ndarray) -> list[str | None]:
    """The word of each text that has the highest score."""
    found: list[str | None] = []
    for start, end in slices(column):
        data, word, texts = joined_words(column.slice(start, end - start))
        scores = word_scores(data, word, len(texts), table)
        order = np.lexsort((scores, texts))
        last = np.flatnonzero(np.r_[np.diff(texts[order]) > 0, True])
        begins = np.searchsorted(word, np.arange(len(texts) + 1))
        for i in order[last]:
            found.append(data[begins[i] : begins[i + 1]].tobytes().decode(errors="replace").strip() or None)
    return found


def fit_probability(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of the logistic curve through the labels (Platt); the last one stands alone.

    The rarer class counts more, by the root of how much rarer it is, as clean texts otherwise decide alone.
    """
    each = np.where(toxic, (~toxic).sum() / toxic.sum(), 1.0) ** 0.5
    x = np.column_stack([evidence, np.ones(len(evidence))])
    y = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (each * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), x.T @ (each * (y - p)) - 1e-3 * w)
        w += np.clip(step, -2, 2)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document."""
    job_dir(docs.sparkSession, "toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(shared.value.scores(batch["text"]))],
                                  names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, docs.select("doc_id").schema.add("score", "double"))
