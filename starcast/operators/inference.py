"""Second-stage model inference spread over the executors.

The caller supplies a *model loader*: a picklable, argument-free callable that
returns a predict function from a list of strings to a list of strings (for
example a wrapper around a local transformer pipeline).  Each Python worker
keeps the last models it used for later tasks; equal texts are sent once, in batches; a failed batch is retried row by row so that one bad row gives a
null output and its own error message while its neighbours still get answers.
A failure to load the model fails the task, and so the job.
"""

from __future__ import annotations

import hashlib
from collections import Counter, OrderedDict
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starcast.functions.scores import parse_rating
from starcast.session import make_importable

Predict = Callable[..., list]
ModelLoader = Callable[[], Predict]

#: Models that a Python worker keeps; beyond that, the one not used for longest goes before another is loaded.
MODELS_KEPT = 2
_LOADED: OrderedDict[object, Predict] = OrderedDict()


def _model(loader: ModelLoader, key) -> Predict:
    if key not in _LOADED:
        while len(_LOADED) >= MODELS_KEPT:
            _LOADED.popitem(last=False)
        _LOADED[key] = loader()
    _LOADED.move_to_end(key)
    return _LOADED[key]


def _call(predict: Predict, texts: list, context: pd.DataFrame | None) -> list:
    out = predict(texts) if context is None else predict(texts, context)
    out = list(out)
    if len(out) != len(texts):
        raise ValueError(f"model returned {len(out)} answers for {len(texts)} inputs")
    return out


def answer_batches(batches: Iterator[pa.RecordBatch], loader: ModelLoader, key, input_col: str,
                   context_cols: list[str], batch_size: int) -> Iterator[pa.RecordBatch]:
    """Add ``raw_output`` and ``error`` to every batch (see module doc); other columns pass untouched."""
    predict = None
    for batch in batches:
        if not len(batch):
            continue
        if predict is None:
            predict = _model(loader, key)
        texts = batch[input_col].to_pylist()
        context = batch.select(context_cols).to_pandas() if context_cols else None
        part = lambda start, stop: None if context is None else context.iloc[start:stop].reset_index(drop=True)
        outputs: list = [None] * len(texts)
        errors: list = [None] * len(texts)
        for start in range(0, len(texts), batch_size):
            stop = min(start + batch_size, len(texts))
            try:
                outputs[start:stop] = _call(predict, texts[start:stop], part(start, stop))
            except Exception:
                for i in range(start, stop):
                    try:
                        outputs[i] = _call(predict, [texts[i]], part(i, i + 1))[0]
                    except Exception as exc:
                        errors[i] = str(exc) or type(exc).__name__
        answers = [None if o is None else str(o) for o in outputs]
        yield pa.record_batch([*batch.columns, pa.array(answers, pa.string()), pa.array(errors, pa.string())],
                              names=[*batch.schema.names, "raw_output", "error"])


def rate_with_model(df: DataFrame, input_col: str, loader: ModelLoader, mode: str,
                    model_key=None, context_cols: list[str] | None = None,
                    batch_size: int = 32, min_partitions: int | None = None) -> DataFrame:
    """Ask a second model about every row of ``df``.

    Adds ``raw_output`` (null when the call failed), ``error`` and ``rating``
    (parsed JVM-side by ``mode``: 'classifier' or 'generator').  Only the rows
    of ``df`` reach the model, so filter first (see ``cascade``).  Each different text is
    sent once, and its answer joined to all rows that have it.  When
    ``context_cols`` are given, every row is sent, and the predict function is called as
    ``predict(texts, context)`` with those columns of the batch.  The calls are
    spread over ``min_partitions`` tasks, for texts without context by default as many as a shuffle has.
    """
    make_importable(df.sparkSession)
    ctx = list(context_cols or [])
    # Workers outlive jobs, so the key must tell the content of loaders apart.
    key = model_key if model_key is not None else hashlib.sha256(cloudpickle.dumps(loader)).hexdigest()

    def run(batches):
        return answer_batches(batches, loader, key, input_col, ctx, batch_size)

    def answered(source: DataFrame) -> DataFrame:
        added = [StructField("raw_output", StringType()), StructField("error", StringType())]
        return source.mapInArrow(run, StructType(source.schema.fields + added))

    if ctx:
        rated = answered(df.repartition(min_partitions) if min_partitions else df)
    else:
        tasks = min_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = df.withColumn("__digest", F.coalesce(F.sha2(input_col, 256), F.lit("")))
        texts = rows.select("__digest", input_col).dropDuplicates(["__digest"]).repartition(tasks)
        rated = rows.join(answered(texts).drop(input_col), "__digest", "left").drop("__digest")
    return rated.withColumn("rating", parse_rating(F.col("raw_output"), mode))


def text_windows(text: str, tokenizer) -> list[str]:
    """``text`` in consecutive pieces that each fit the tokenizer's window; nothing is left out."""
    size = tokenizer.model_max_length - tokenizer.num_special_tokens_to_add()
    offsets = tokenizer(text, add_special_tokens=False, return_offsets_mapping=True)["offset_mapping"]
    if len(offsets) <= size:
        return [text]
    # A piece can take a few tokens more alone than it takes within the text.
    size -= size // 8
    cuts = [0, *(start for start, _ in offsets[size::size]), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


class HuggingFaceLoader:
    """Model loader for a local Hugging Face ``transformers`` pipeline.

    ``mode="classifier"`` builds a text-classification pipeline and answers
    with each input's top label (such as ``"4 stars"``); a text longer than the
    model's window is rated piece by piece, each label's scores being added up
    in proportion to the pieces' lengths.  ``mode="generator"`` builds a
    text-to-text generation pipeline and answers with the generated text.  Its
    prompts go in whole, as a cut would remove their closing cue; a prompt that
    the model can't take fails its own row.  ``transformers`` is imported on the worker when the model is
    first loaded, so it must be installed on the executors.
    """

    def __init__(self, model_name: str, mode: str, max_new_tokens: int = 1, device: int = -1):
        if mode not in ("classifier", "generator"):
            raise ValueError(f"unknown model mode {mode!r}")
        self.model_name, self.mode = model_name, mode
        self.max_new_tokens, self.device = max_new_tokens, device

    def __call__(self) -> Predict:
        import transformers

        if self.mode == "classifier":
            pipe = transformers.pipeline("text-classification", model=self.model_name, device=self.device)

            def predict(texts):
                pieces = [(i, piece) for i, text in enumerate(texts) for piece in text_windows(text, pipe.tokenizer)]
                totals = [Counter() for _ in texts]
                for (i, piece), scores in zip(pieces, pipe([piece for _, piece in pieces], top_k=None)):
                    for r in scores:
                        totals[i][r["label"]] += r["score"] * max(len(piece), 1)
                return [total.most_common(1)[0][0] for total in totals]
        else:
            pipe = transformers.pipeline("text2text-generation", model=self.model_name, device=self.device)

            def predict(texts):
                out = pipe(list(texts), max_new_tokens=self.max_new_tokens)
                return [r["generated_text"] for r in out]

        return predict
