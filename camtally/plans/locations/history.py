"""Reconstruct camera location history from detections, since the registry misses relocations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, max_by, struct, when

from camtally.functions.epoch import utc_date
from camtally.model import CAMERA, COUNT, DATE, LOCATION, TIME
from camtally.operators.counting import count_by
from camtally.operators.dedup import deduplicate_detections
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import read_detections


def find_daily_majority_locations(
    detections: DataFrame, min_detections: int = 3
) -> DataFrame:
    """Find the location, if any, with over half of a camera's unique detections per UTC date.

    The location needs at least `min_detections`, so that an outlier on a low-volume day is not
    treated as a relocation.
    """
    deduped = deduplicate_detections(detections, TIME, LOCATION, CAMERA)
    return (
        count_by(deduped, CAMERA, utc_date(TIME).alias(DATE), LOCATION)
        .groupBy(CAMERA, DATE)
        .agg(
            max_by(LOCATION, COUNT).alias(LOCATION),
            F.max(COUNT).alias("most"),
            F.sum(COUNT).alias("total"),
        )
        .where((col("most") >= min_detections) & (2 * col("most") > col("total")))
        .select(CAMERA, DATE, LOCATION)
    )


def build_location_history(daily_locations: DataFrame) -> DataFrame:
    """Collapse each camera's daily locations into SCD Type 2 validity intervals.

    The windows process one row per camera and date, regardless of detection volume.
    """
    date_window = Window.partitionBy(CAMERA).orderBy(DATE)
    is_same_location = (
        lag(struct(LOCATION)).over(date_window).eqNullSafe(struct(LOCATION))
    )
    intervals = (
        daily_locations.withColumn("arrival", when(~is_same_location, col(DATE)))
        .withColumn("valid_from", F.max("arrival").over(date_window))
        .groupBy(CAMERA, "valid_from", LOCATION)
        .agg(count("*").alias("placed_days"))
    )
    end = lead("valid_from").over(Window.partitionBy(CAMERA).orderBy("valid_from"))
    return intervals.select(
        CAMERA, "valid_from", end.alias("valid_until"), LOCATION, "placed_days"
    )


def camera_location_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_detections: int = 3,
) -> DataFrame:
    """Publish each camera's location history as contiguous, non-overlapping intervals."""
    daily_locations = find_daily_majority_locations(
        read_detections(spark, data_dir), min_detections
    )
    return publish(
        build_location_history(daily_locations),
        resolve_output_folder(spark, output, data_dir),
    )
