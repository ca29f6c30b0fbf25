"""Spark session defaults and the shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that keep account-keyed plans healthy on large, skewed ledgers:
# adaptive execution re-plans joins from measured sizes, splits skewed join
# partitions and coalesces small shuffle partitions.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "ledgerflow", master: str | None = None,
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by spark.checkpoint.dir.

    Jobs write their tables, models and stream checkpoints below it so that
    every executor and a restarted driver can reach them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by the cluster")
    return configured.rstrip("/")


def output_path(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A folder for one job output below the shared folder.

    With unique=True every call gets a fresh folder, so earlier lazily
    evaluated DataFrames that read an older output keep working.
    """
    base = f"{shared_dir(spark)}/ledgerflow/{name}"
    return f"{base}/{uuid.uuid4().hex}" if unique else base
