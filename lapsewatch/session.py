"""Spark session defaults for report runs and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs rely on: UTC wall clock (timestamps are time-zone free),
# ANSI errors on (bad casts must be explicit try_ casts), adaptive execution with
# skew-join splitting and partition coalescing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lapsewatch", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the report defaults, overridable per key."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and the file system that holds it, as the cluster's settings have it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without one gets a fresh private folder; a cluster session
    without a shared folder is an error, since machine-local folders do not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lapsewatch-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    place, fs = hadoop_path(spark, path)
    fs.mkdirs(place)
    return path


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A new path under the shared checkpoint folder; Spark's writers create it."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table and read it back.

    Later steps start from the table instead of recomputing ``df``, and lose
    nothing when an executor goes away.  The table stays in the checkpoint
    folder, because the returned DataFrame is read after this call.
    """
    path = shared_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
