"""Data retention: keep recent detections in full and roll up older ones into daily counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from camtally.functions.epoch import midnight_ms
from camtally.model import COUNT, DETECTION, PAIR, TIME
from camtally.operators.counting import (
    count_by,
    daily_pair_counts,
    combine_counts,
    unique_pair_counts,
)
from camtally.operators.joins import Lookup
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import read_detections


def split_by_retention_cutoff(
    detections: DataFrame, cut_off: date
) -> tuple[DataFrame, DataFrame]:
    """Return daily counts for ids first seen before `cut_off` (UTC), and the rows of other ids.

    Later rows of an expired id are also dropped to prevent double counting. Its earliest row is
    before the cutoff, so only those rows are scanned to identify and count expired ids.
    """
    before_cutoff = detections.where(col(TIME) < midnight_ms(cut_off))
    expired_ids = Lookup(before_cutoff.select(DETECTION).distinct(), [DETECTION])
    recent = detections.where(col(TIME) >= midnight_ms(cut_off))
    return daily_pair_counts(before_cutoff), expired_ids.attach(recent, "left_anti")


def reconcile_retention_counts(summary: DataFrame, retained: DataFrame) -> DataFrame:
    """Return each pair's expired and retained counts, which sum to its all-time unique count."""
    return combine_counts(
        list(PAIR),
        summary.groupBy(*PAIR).agg(
            F.sum(COUNT).alias("expired_count"), count("*").alias("expired_days")
        ),
        count_by(retained, *PAIR, name="retained_rows"),
        unique_pair_counts(retained).withColumnRenamed(COUNT, "retained_count"),
    )


def detection_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: date = date(2024, 1, 15),
) -> DataFrame:
    """Write a `summary` of expired detections and the `retained` rows, then reconcile counts."""
    folder = resolve_output_folder(spark, output, data_dir)
    summary, retained = split_by_retention_cutoff(
        read_detections(spark, data_dir), cut_off
    )
    return reconcile_retention_counts(
        publish(summary, f"{folder}/summary"), publish(retained, f"{folder}/retained")
    )
