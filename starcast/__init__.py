"""starcast: star-rating classification of product reviews on Spark.

Composable DataFrame operators for the whole rating job: read review feeds and
CSV uploads, clean and normalise review text, split and rebalance repeatably,
build hashed TF-IDF features, fit and apply a logistic-regression rating model,
report quality, and re-label low-confidence predictions with a second model that
runs on the executors.  Batch jobs live in ``starcast.plans``; streaming jobs
in ``starcast.streaming``.
"""

__version__ = "0.1.0"
