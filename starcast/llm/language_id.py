"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its character trigrams (hashed bytes), weighted by
log frequency and by how few texts hold the trigram, and scaled to length 1.
The labelled texts of each language are grouped into a few clusters, because
one language may come as prose, tables or shouted headlines.  A text gets the
language of the cluster centre with the greatest cosine.  Texts further from
every centre than nearly all training texts were are flagged as rejected.

The document frequencies count every training text; the clusters are fitted on
a sample of at most ``SAMPLE_TEXTS`` texts.

Defined results: a null text, or one without a letter, is ``und`` with score 0
and rejected.  With no labelled text at all, every text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import LOWER, slices, text_bytes
from starcast.llm.storage import job_dir, text_sample

#: Trigrams are hashed to this many features.
FEATURES = 4096
#: Clusters of a language, and labelled texts that all clusters together are fitted on.
CLUSTERS = 4
SAMPLE_TEXTS = 4000
#: Share of the training sample that lies beyond the rejection distance.
REJECTED_SHARE = 0.01
UNKNOWN = "und"

#: Texts handled at once.
_ROWS = 512


def trigram_counts(column: pa.Array) -> np.ndarray:
    """How often each feature occurs in each text; digits and ASCII punctuation count as spaces."""
    data, bounds = text_bytes(column)
    letters = LOWER.copy()
    letters[[b for b in range(128) if not chr(b).isalpha()]] = 32
    data = letters[data].astype(np.uint32)
    rows = np.repeat(np.arange(len(column)), np.diff(bounds))
    if len(data) < 3:
        return np.zeros((len(column), FEATURES), np.float32)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    whole = (rows[:-2] == rows[2:]) & ~((data[1:-1] == 32) & ((data[:-2] == 32) | (data[2:] == 32)))
    counts = np.bincount(rows[:-2][whole] * FEATURES + code[whole], minlength=len(column) * FEATURES)
    return counts.reshape(len(column), FEATURES).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from texts that are far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = unit(np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i]
                                 for i in range(len(centres))]))
    return centres


@dataclass
class LanguageModel:
    idf: np.ndarray
    languages: list[str]
    centres: np.ndarray
    min_cosine: float

    def vectors(self, column: pa.Array) -> np.ndarray:
        return unit(np.log1p(trigram_counts(column)) * self.idf)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        cosines = self.vectors(column) @ self.centres.T
        best = cosines.argmax(axis=1)
        return [self.languages[i] for i in best], np.clip(cosines[np.arange(len(column)), best], 0, 1)


def _pieces(column: pa.Array) -> Iterator[pa.Array]:
    for start, end in slices(column):
        for at in range(start, end, _ROWS):
            yield column.slice(at, min(_ROWS, end - at))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, total = 0, np.zeros(FEATURES, np.int64)
    for batch in batches:
        for part in _pieces(batch["text"]):
            total += (trigram_counts(part) > 0).sum(axis=0)
            texts += len(part)
    yield pa.record_batch({"feature": np.arange(-1, FEATURES), "texts": np.concatenate([[texts], total])})


def train_language_model(labelled: DataFrame, clusters: int = CLUSTERS,
                         sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from the non-null texts of ``labelled`` (text, lang)."""
    job_dir(labelled.sparkSession, "language-id")
    labelled = labelled.filter("text is not null and lang is not null").select("text", "lang")
    sums = dict(labelled.select("text").mapInArrow(_document_frequencies, "feature bigint, texts bigint")
                .groupBy("feature").agg(F.sum("texts")).collect())  # FEATURES + 1 rows
    texts = sums.pop(-1, 0)
    frequencies = np.array([sums.get(i, 0) for i in range(FEATURES)])
    idf = np.log((1 + texts) / (1 + frequencies)).astype(np.float32) + np.float32(0.1)

    sample = (text_sample(labelled, "lang", sample_texts)
              .mapInArrow(_counted, "lang string, counts binary").collect())
    model = LanguageModel(idf, [], np.zeros((0, FEATURES), np.float32), 0.0)
    if not sample:
        return model
    counts = np.stack([np.frombuffer(row["counts"], np.float16) for row in sample]).astype(np.float32)
    vectors = unit(counts * idf)
    names = np.array([row["lang"] for row in sample])
    for name in sorted(set(names)):
        centres = cluster(vectors[names == name], clusters)
        model.languages += [name] * len(centres)
        model.centres = np.vstack([model.centres, centres])
    # Texts with a wrong label may form a cluster of their own; it lies among another language's texts.
    languages, nearest = np.array(model.languages), np.argmax(vectors @ model.centres.T, axis=1)
    own = [(names[nearest == i] == name).mean() > 0.5 if (nearest == i).any() else False
           for i, name in enumerate(languages)]
    model.languages, model.centres = languages[own].tolist(), model.centres[own]
    model.min_cosine = float(np.quantile((vectors @ model.centres.T).max(axis=1), REJECTED_SHARE))
    return model


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            part = batch.slice(start, _ROWS)
            logs = np.log1p(trigram_counts(part["text"])).astype(np.float16)
            yield pa.record_batch({"lang": part["lang"], "counts": [row.tobytes() for row in logs]})


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without its text, with lang_pred, score (the cosine) and rejected."""
    job_dir(docs.sparkSession, "language-id")
    others = [c for c in docs.columns if c != text]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for part in _pieces(batch["_text"]):
                found, cosine = model.predict(part)
                names += found
                scores.append(cosine)
            rest = batch.drop_columns(["_text"])
            yield pa.record_batch(
                [*rest.columns, pa.array(names, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())],
                names=[*rest.schema.names, "_lang", "_score"])

    keyed = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(others)],
                        F.col(text).alias("_text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_any"))
    schema = keyed.drop("_text").schema.add("_lang", "string").add("_score", "double")
    known = F.col("_any") & (F.col("_lang") != UNKNOWN)
    return keyed.mapInArrow(predict, schema).select(
        *[F.col(f"_{i}").alias(c) for i, c in enumerate(others)],
        F.when(known, F.col("_lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("_score")).otherwise(0.0).alias("score"),
        (~known | (F.col("_score") < model.min_cosine)).alias("rejected"))
