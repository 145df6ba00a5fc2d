"""Spark sessions for the command line. Library functions use their caller's session."""

import os

from pyspark.sql import DataFrame, SparkSession

ENVIRONMENTS = ("local", "prod")

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Use few partitions in local mode, as each state store partition writes files in every micro-batch.
_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.shuffle.partitions": os.cpu_count() or 1,
}


def build_session(environment: str = "local") -> SparkSession:
    """Get or create a session on all local cores (`local`) or the spark-submit master (`prod`)."""
    if environment not in ENVIRONMENTS:
        raise ValueError(
            f"environment must be one of {ENVIRONMENTS}, not {environment!r}"
        )
    builder = SparkSession.builder.appName(f"camtally ({environment})").config(
        map=_SETTINGS
    )
    if environment == "local":
        builder = builder.master("local[*]").config(map=_LOCAL_SETTINGS)
    return builder.getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
