"""DataFrame-level composites of the rating job for any table of texts and labels.

These take a DataFrame and the names of its text and label columns, so the
job runs on tables other than the review feed: several text columns are
prepared, featurised and weighted separately and then concatenated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.scores import cast_score
from starcast.functions.text import combine_text_columns
from starcast.operators import cleaning, sampling
from starcast.operators.cascade import cascade_with_model
from starcast.operators.confidence import THRESHOLD
from starcast.operators.inference import ModelLoader
from starcast.operators.model import RatingModel, fit_rating_model
from starcast.operators.text_prep import MIN_TOKENS, preprocess_columns


def prepare_texts(df: DataFrame, text_cols: list[str], label_col: str, id_col: str,
                  min_tokens: int = MIN_TOKENS, max_null_ratio: float = 0.7) -> DataFrame:
    """Cast the label, apply the null policy, dedup on label and raw texts, prepare texts.

    Rows equal in label and every raw text collapse to the smallest id.
    """
    rows = df.select(id_col, cast_score(F.col(label_col).cast("string")).alias(label_col), *text_cols)
    kept = cleaning.apply_null_policy(rows, max_null_ratio)
    keys = [c for c in [label_col, *text_cols] if c in kept.columns]
    deduped = cleaning.dedup_keep_smallest(kept, keys, id_col)
    present = [c for c in text_cols if c in deduped.columns]
    return preprocess_columns(deduped, present, min_tokens)


def train_and_score(prepared: DataFrame, text_cols: list[str], label_col: str, id_col: str,
                    ratio: float = 0.8, seed: int = 42, imbalance_threshold: float = 20.0,
                    num_buckets: int = 2000, max_iter: int = 20) -> tuple[RatingModel, DataFrame]:
    """Repeatable split, undersampled train, model fitted on train; scored test rows."""
    train, test = sampling.train_test_split(prepared, id_col, ratio, seed)
    train = sampling.undersample(train, label_col, id_col, imbalance_threshold, seed)
    model = fit_rating_model(train, label_col, [f"{c}_tokens_stemmed" for c in text_cols],
                             num_buckets, max_iter)
    return model, model.transform(test)


def relabel_low_confidence(scored: DataFrame, text_cols: list[str], loader: ModelLoader, mode: str,
                           threshold: float = THRESHOLD, batch_size: int = 32) -> DataFrame:
    """Second-model cascade over one text or several texts joined with headings.

    With one text column it is used as ``text_col``; with several, each
    value goes under its column name.  ``scored`` needs ``prediction`` and
    ``confidence`` and should be a materialised table.
    """
    text = F.col(text_cols[0]) if len(text_cols) == 1 else combine_text_columns(text_cols)
    rows = scored.withColumn("text_col", text).withColumnRenamed("prediction", "ml_prediction")
    return cascade_with_model(rows, "text_col", loader, mode, threshold, batch_size)
