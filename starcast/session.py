"""Session helpers: shared storage and Python-worker imports."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

#: Most rows and bytes that are sent to a Python worker at once.
BATCH_ROWS, BATCH_BYTES = 1_000, 4_000_000
#: Most tasks that look up the files of a read.
LISTING_TASKS = 64


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Tables written by jobs, saved models and stream checkpoints all live under
    it, so every executor can reach them and they survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        # A single-machine session: a private temporary folder is shared by all its executors.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starcast-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared storage root for one run of a job."""
    return f"{storage_root(spark)}/starcast/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder that all runs of a job over the tables in ``tables_dir`` share."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/starcast/{name}/{source}"


def make_importable(spark: SparkSession) -> None:
    """Let Python workers import this package.

    On a cluster the package is shipped with ``--py-files`` or installed on the
    executors.  In local mode the workers start from the JVM's working folder,
    so the folder holding the package is added to their ``PYTHONPATH``.
    """
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_PARENT not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [_PACKAGE_PARENT])


def limit_batches(spark: SparkSession) -> None:
    """Send whole texts to Python workers in small batches; smaller limits of the session stay.

    Ten thousand texts, Spark's usual batch, are held several times over by both the executor and its workers.
    """
    for name, most in (("maxRecordsPerBatch", BATCH_ROWS), ("maxBytesPerBatch", BATCH_BYTES)):
        now = spark.conf.get(f"spark.sql.execution.arrow.{name}").lower().removesuffix("b")
        if not now.isdigit() or not 0 < int(now) <= most:
            spark.conf.set(f"spark.sql.execution.arrow.{name}", str(most))


def limit_listing(spark: SparkSession) -> None:
    """Look up thousands of small files with a few tasks; a smaller limit of the session stays.

    Spark's usual task for each file takes many times longer than the look-up itself.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(name, str(min(int(spark.conf.get(name)), LISTING_TASKS)))
