"""Analyse the sources of duplicate detection ids and how deduplication choices affect counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, struct, when

from camtally.model import (
    CAMERA,
    DETECTION,
    DETECTION_COLUMNS,
    ITEM,
    LOCATION,
    PAIR,
    ROWS,
    TIME,
)
from camtally.operators.counting import count_by, combine_counts
from camtally.operators.dedup import deduplicate_detections
from camtally.operators.joins import Lookup
from camtally.sources.tables import read_detections
from camtally.sources.workspace import checkpoint


def find_conflicting_ids(detections: DataFrame) -> DataFrame:
    """Summarise each detection id that occurs with more than one (location, item) pair.

    Conflicts are rare, so rows are filtered to those ids before the expensive distinct counts.
    """
    conflicts = (
        _check_pair_consistency(detections)
        .where(~col("is_unanimous"))
        .select(DETECTION)
    )
    return (
        Lookup(conflicts, [DETECTION])
        .attach(detections, "left_semi")
        .groupBy(DETECTION)
        .agg(
            count("*").alias(ROWS),
            count_distinct(LOCATION).alias("location_count"),
            count_distinct(struct(ITEM)).alias("item_count"),
            count_distinct(CAMERA).alias("camera_count"),
            F.min(TIME).alias("first_detected"),
            F.max(TIME).alias("last_detected"),
        )
    )


def count_duplicates_by_camera(detections: DataFrame) -> DataFrame:
    """Count retained rows, exact duplicates and other duplicates per camera."""
    raw_counts = (
        count_by(detections, *DETECTION_COLUMNS, name="copies")
        .groupBy(CAMERA)
        .agg(
            F.sum("copies").alias(ROWS), F.sum(col("copies") - 1).alias("exact_copies")
        )
    )
    deduped_counts = count_by(
        deduplicate_detections(detections, CAMERA), CAMERA, name="kept_count"
    )
    duplicate_count = col(ROWS) - col("kept_count")
    return combine_counts([CAMERA], raw_counts, deduped_counts).select(
        CAMERA,
        ROWS,
        "kept_count",
        "exact_copies",
        (duplicate_count - col("exact_copies")).alias("other_repeats"),
        (duplicate_count / col(ROWS)).alias("duplicate_ratio"),
    )


def count_bounds(detections: DataFrame, top_x: int = 25) -> DataFrame:
    """Compute each (location, item) pair's min and max count over all deduplication choices.

    A pair is `surely_in` or `surely_out` of the top X if that holds regardless of which duplicates
    are retained or how ties are broken. Each flag needs only one threshold from a top-N query.
    """
    consistent_pairs = (
        _check_pair_consistency(detections).where("is_unanimous").select("pair.*")
    )
    candidate_pairs = detections.select(DETECTION, *PAIR).distinct()
    bounds = checkpoint(
        combine_counts(
            [*PAIR],
            count_by(consistent_pairs, *PAIR, name="min_count"),
            count_by(candidate_pairs, *PAIR, name="max_count"),
        )
    )
    return bounds.withColumns(
        {
            "surely_in": col("min_count")
            > _nth_greatest(bounds, "max_count", top_x + 1),
            "surely_out": col("max_count") < _nth_greatest(bounds, "min_count", top_x),
        }
    )


def _check_pair_consistency(detections: DataFrame) -> DataFrame:
    """Return each id's minimum (location, item) pair and whether all of its rows match it."""
    pair = struct(*PAIR)
    return detections.groupBy(DETECTION).agg(
        F.min(pair).alias("pair"), (F.min(pair) == F.max(pair)).alias("is_unanimous")
    )


def _nth_greatest(df: DataFrame, column: str, n: int) -> Column:
    """Return the n-th largest value of `column`, or 0 if there are fewer than `n` rows."""
    top_values = df.select(col(column).alias("value")).orderBy(desc("value")).limit(n)
    return top_values.agg(when(count("*") == n, F.min("value")).otherwise(0)).scalar()


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List detection ids with conflicting items or locations."""
    return find_conflicting_ids(read_detections(spark, data_dir))


def duplicate_rate_by_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rate of duplicate detections per camera."""
    return count_duplicates_by_camera(read_detections(spark, data_dir))


def pair_count_bounds(spark: SparkSession, data_dir: str, top_x: int = 25) -> DataFrame:
    """Report how sensitive each pair's count and top X membership are to deduplication choices."""
    return count_bounds(read_detections(spark, data_dir), top_x)
