"""Deduplicate detections and count them by location-item pair."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from camtally.model import COUNT, DETECTION, PAIR, ROWS, TIME
from camtally.operators.counting import count_by, combine_counts, unique_pair_counts
from camtally.operators.dedup import min_row_per_key, deduplicate_detections
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import read_detections, read_table


def raw_and_unique_counts(detections: DataFrame) -> DataFrame:
    """Count raw rows and unique detections per pair.

    A pair's unique count is 0 if deduplication attributes all of its ids to other pairs.
    """
    raw_counts = count_by(detections, *PAIR, name=ROWS)
    return combine_counts([*PAIR], raw_counts, unique_pair_counts(detections))


def count_unique_across_feeds(*feeds: DataFrame) -> DataFrame:
    """Count unique detections per pair across feeds with and without a time column.

    Deduplication prefers rows with a timestamp. `untimed_count` is the number of ids without one.
    """
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds
    )
    if TIME not in combined.columns:
        combined = combined.withColumn(TIME, lit(None).cast("bigint"))
    flagged = combined.select(
        DETECTION, col(TIME).isNull().alias("is_untimed"), TIME, *PAIR
    )
    deduplicated = min_row_per_key(flagged, [DETECTION], ["is_untimed", TIME, *PAIR])
    return deduplicated.groupBy(*PAIR).agg(
        count("*").alias(COUNT), count_if("is_untimed").alias("untimed_count")
    )


def dedup_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate detections to one complete row per id and publish the result."""
    deduplicated = deduplicate_detections(read_detections(spark, data_dir))
    return publish(deduplicated, resolve_output_folder(spark, output, data_dir))


def count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per pair, for a quick overview without deduplication."""
    return count_by(read_detections(spark, data_dir), *PAIR, name=ROWS)


def count_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and unique detections per pair, to show how much duplicates inflate counts."""
    return raw_and_unique_counts(read_detections(spark, data_dir))


def count_unique_salted(
    spark: SparkSession, data_dir: str, spread: int = 10
) -> DataFrame:
    """Count the surge feed's unique detections per pair, using `spread` salt buckets per pair."""
    return unique_pair_counts(
        read_table(spark, data_dir, "surge_detections"), spread=spread
    )


def all_feeds_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique detections per pair across the full feed and the narrower surge feed."""
    surge = read_table(spark, data_dir, "surge_detections")
    return count_unique_across_feeds(read_detections(spark, data_dir), surge)
