"""Approximate distinct counts using HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
)

from camtally.functions.epoch import utc_date, week_start
from camtally.model import CAMERA, DATE, DETECTION, ITEM, LOCATION, ROWS, TIME
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import read_detections

# 2^13 registers: at most 8 KB per sketch, for a standard error of about 1.2%.
SKETCH_BITS = 13


def estimate_ids_by_location(detections: DataFrame) -> DataFrame:
    """Count rows and estimate distinct IDs per location, shuffling only the sketches."""
    estimate = hll_sketch_estimate(hll_sketch_agg(DETECTION, SKETCH_BITS))
    return detections.groupBy(LOCATION).agg(
        count("*").alias(ROWS), least(estimate, count("*")).alias("id_estimate")
    )


def daily_camera_sketches(detections: DataFrame) -> DataFrame:
    """Build a mergeable sketch of camera IDs for each UTC date and non-null item."""
    return (
        detections.where(col(ITEM).isNotNull())
        .groupBy(ITEM, utc_date(TIME).alias(DATE))
        .agg(hll_sketch_agg(CAMERA, SKETCH_BITS).alias("cameras"))
    )


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Count active days and estimate distinct cameras per item and week."""
    return daily_sketches.groupBy(week_start(col(DATE)).alias("week_start"), ITEM).agg(
        count("*").cast("int").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("cameras")).alias("camera_estimate"),
    )


def approx_unique_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct detections per location to monitor the duplicate rate."""
    return estimate_ids_by_location(read_detections(spark, data_dir))


def approx_weekly_item_reach(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and merge them to estimate distinct cameras per item and week."""
    sketches = daily_camera_sketches(read_detections(spark, data_dir))
    return estimate_weekly_reach(
        publish(sketches, resolve_output_folder(spark, sketch_dir, data_dir))
    )
