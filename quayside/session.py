"""Spark session settings and the shared work folder.

Jobs that write (snapshots, exception files, ledger rows, stream checkpoints)
put their output under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``. On a cluster the library never
invents a machine-local folder: if the setting is missing it refuses to run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC calendar days, runtime re-planning with
# skew-join splitting, and Arrow for the few pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quayside",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session, where the local disk is the whole cluster, gets
    a fresh temporary folder when the setting is missing; on a cluster a
    missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "snapshots, exception files and stream checkpoints")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/quayside/{job}-{uuid.uuid4().hex[:12]}"
    if _passing.get() is not None:
        _passing.get().append(path)
    return path


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Remove the folders of :func:`new_work_dir` made within the block when it ends.

    Whatever is needed later must be written to a folder made before.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for name in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def numbered_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a different number for each row in the new column ``name``.

    The rows are written to a work folder, so every later read has the same numbers.
    """
    path = new_work_dir(df.sparkSession, "numbered-rows")
    df.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)
