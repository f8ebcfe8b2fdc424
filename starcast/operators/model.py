"""The first-stage rating model: hashed TF-IDF and multinomial logistic regression."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.features import NUM_BUCKETS, hashing_tf
from starcast.sources.tables import read_if_there

REGISTRY_SCHEMA = "published_ns bigint, model_path string"


def _hashing(terms_cols: list[str], num_buckets: int) -> list[HashingTF]:
    return [hashing_tf(c, f"__tf{i}", num_buckets) for i, c in enumerate(terms_cols)]


def count_terms(df: DataFrame, terms_col: str | list[str] = "stems", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Put the hashed term counts of a rating model in the place of its token columns.

    Fitting and applying models on such rows, once written, counts no term again.  A fit
    needs the same ``terms_col`` and ``num_buckets``; its model also takes rows with tokens.
    """
    terms_cols = [terms_col] if isinstance(terms_col, str) else list(terms_col)
    return PipelineModel(stages=_hashing(terms_cols, num_buckets)).transform(df).drop(*terms_cols)


@dataclass
class RatingModel:
    """A fitted pipeline: hashing TF -> IDF -> logistic regression -> label.

    ``labels`` are the training labels in ascending order; class i of the
    regression is ``labels[i]``, so no empty class is ever fitted.
    """

    pipeline: PipelineModel

    @property
    def labels(self) -> list[int]:
        return [int(x) for x in self.pipeline.stages[-1].getLabels()]

    @property
    def idf(self):
        """The fitted IDF model of the first text column."""
        return self.idfs[0]

    @property
    def idfs(self) -> list:
        return [s for s in self.pipeline.stages if type(s).__name__ == "IDFModel"]

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``prediction`` (a train label), ``probability`` and ``confidence``.

        ``df`` has the token columns or the counts that :func:`count_terms` made of them.
        """
        stages = [s for s in self.pipeline.stages if not (isinstance(s, HashingTF) and s.getOutputCol() in df.columns)]
        scored = PipelineModel(stages=stages).transform(df)
        prob = vector_to_array(F.col("__probability"))
        out = scored.withColumn("prediction", F.col("__label").cast("int")) \
                    .withColumn("probability", prob) \
                    .withColumn("confidence", F.array_max(prob))
        internal = [c for c in out.columns if c.startswith("__")]
        return out.drop(*internal)

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> "RatingModel":
        return cls(PipelineModel.load(path))


def fit_rating_model(train: DataFrame, label_col: str = "score", terms_col: str | list[str] = "stems",
                     num_buckets: int = NUM_BUCKETS, max_iter: int = 20, reg_param: float = 0.0,
                     weight_col: str | None = None) -> RatingModel:
    """Fit IDF and the classifier on ``train`` only.

    ``terms_col`` is one token-array column or a list of them (one per text
    column), or what :func:`count_terms` was given; each gets its own hashed TF and IDF, and the TF-IDF vectors are
    concatenated in list order, column i's bucket b at i * num_buckets + b.
    Multinomial, intercept on, standardised features, L2 regularisation by
    ``reg_param``; ``weight_col`` weighs the rows in the classifier's loss.  The
    labels seen in train are indexed in ascending order (one small aggregate
    reaches the driver: the label list).
    """
    terms_cols = [terms_col] if isinstance(terms_col, str) else list(terms_col)
    labels = [r[0] for r in train.select(label_col).distinct().orderBy(label_col).collect()
              if r[0] is not None]
    if not labels:
        raise ValueError("no labelled training rows")
    pairs = []
    for i, lab in enumerate(labels):
        pairs += [F.lit(lab), F.lit(float(i))]
    indexed = train.filter(F.col(label_col).isNotNull()).withColumn(
        "__index_label", F.element_at(F.create_map(*pairs), F.col(label_col)))
    hashing = _hashing(terms_cols, num_buckets)
    counted = PipelineModel(stages=[s for s in hashing if s.getOutputCol() not in train.columns]).transform(indexed)
    stages = [IDF(inputCol=s.getOutputCol(), outputCol=f"__tfidf{i}", minDocFreq=0) for i, s in enumerate(hashing)]
    features = "__tfidf0"
    if len(terms_cols) > 1:
        features = "__features"
        stages.append(VectorAssembler(inputCols=[f"__tfidf{i}" for i in range(len(terms_cols))],
                                      outputCol=features))
    stages += [
        LogisticRegression(featuresCol=features, labelCol="__index_label", maxIter=max_iter,
                           regParam=reg_param, elasticNetParam=0.0, standardization=True,
                           fitIntercept=True, family="multinomial",
                           predictionCol="__index", rawPredictionCol="__raw",
                           probabilityCol="__probability",
                           **({"weightCol": weight_col} if weight_col else {})),
    ]
    fitted = Pipeline(stages=stages).fit(counted)
    to_label = IndexToString(inputCol="__index", outputCol="__label", labels=[str(x) for x in labels])
    return RatingModel(PipelineModel(stages=[*hashing, *fitted.stages, to_label]))


def publish_model(spark: SparkSession, registry: str, model_path: str) -> None:
    """Make a saved model the registry's newest.

    Entries are only ever added, so jobs that read the registry meanwhile go on undisturbed.
    """
    entry = spark.createDataFrame([(time.time_ns(), model_path)], REGISTRY_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(registry)


def newest_model_path(spark: SparkSession, registry: str) -> str | None:
    """The folder of the model published last, or None if there is none."""
    entries = read_if_there(spark, registry, REGISTRY_SCHEMA)
    return entries.agg(F.max_by("model_path", "published_ns")).first()[0]
