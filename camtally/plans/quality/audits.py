"""Reconcile detections with the location lookup table and the camera registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from camtally.functions.epoch import HOUR_MS
from camtally.model import (
    CAMERA,
    DETECTION,
    LOCATION,
    LOCATION_NAME,
    REGISTERED_CAMERA,
    ROWS,
    TIME,
)
from camtally.operators.joins import Lookup
from camtally.operators.spans import find_gaps
from camtally.sources.tables import read_detections, read_table


def audit_location_names(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Count detection rows and distinct ids for each location with a missing or ambiguous name."""
    audit_lookup = Lookup(_audit_location_lookup(locations), [LOCATION])
    is_unlisted = col("listing_count").isNull()
    return (
        audit_lookup.attach(detections.select(LOCATION, DETECTION))
        .where(is_unlisted | col("problem").isNotNull())
        .fillna({"problem": "unlisted", "listing_count": 0})
        .groupBy(LOCATION, "problem", "listing_count")
        .agg(count("*").alias(ROWS), count_distinct(DETECTION).alias("id_count"))
    )


def _audit_location_lookup(locations: DataFrame) -> DataFrame:
    """Return each location id's most severe naming problem, if any, and its lookup row count."""
    name_usage = locations.groupBy(LOCATION_NAME).agg(
        (F.min(LOCATION) != F.max(LOCATION)).alias("is_shared")
    )
    problem = (
        when(coalesce(F.max(LOCATION_NAME), lit("")) == "", "unnamed")
        .when(F.min(LOCATION_NAME) != F.max(LOCATION_NAME), "conflicting")
        .when(bool_or("is_shared"), "shared_name")
    )
    return (
        locations.join(name_usage, LOCATION_NAME, "left")
        .groupBy(LOCATION)
        .agg(problem.alias("problem"), count("*").alias("listing_count"))
    )


def reconcile_cameras(detections: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return a reconciliation status for every camera in the detections or the registry."""
    activity = detections.groupBy(CAMERA, LOCATION).agg(
        count("*").alias(ROWS), F.max(TIME).alias(TIME)
    )
    registry = cameras.select(
        col(REGISTERED_CAMERA).alias(CAMERA), LOCATION, lit(True).alias("is_home")
    )
    in_registry = col("is_home").isNotNull()
    row_count = coalesce(ROWS, lit(0))
    is_assigned = bool_or(in_registry & col(LOCATION).isNotNull())
    rows_elsewhere = when(
        is_assigned, F.sum(when(in_registry, 0).otherwise(row_count))
    ).otherwise(0)
    status = (
        when(~bool_or(in_registry), "unregistered")
        .when(F.sum(row_count) == 0, "silent")
        .when(~is_assigned, "unassigned")
        .when(rows_elsewhere > 0, "misplaced")
        .otherwise("ok")
    )
    recency_key = when(row_count > 0, struct(bitwise_not(TIME), LOCATION))
    return (
        activity.join(registry, [CAMERA, LOCATION], "full")
        .groupBy(CAMERA)
        .agg(
            status.alias("status"),
            F.sum(row_count).alias(ROWS),
            rows_elsewhere.alias("rows_elsewhere"),
            F.min(recency_key)[LOCATION].alias("last_location_oid"),
        )
    )


def find_reporting_gaps(detections: DataFrame, threshold_hours: int = 72) -> DataFrame:
    """Find gaps longer than `threshold_hours` between a camera's consecutive detections."""
    gaps = find_gaps(detections, [CAMERA], threshold_hours * HOUR_MS)
    outages = gaps.toDF(CAMERA, "silent_from", "silent_until")
    return outages.withColumn("silent_ms", col("silent_until") - col("silent_from"))


def location_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that would have a missing or ambiguous name in a report."""
    locations = read_table(spark, data_dir, "geo_locations")
    return audit_location_names(read_detections(spark, data_dir), locations)


def camera_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unregistered, silent, unassigned and misplaced cameras."""
    cameras = read_table(spark, data_dir, "video_cameras")
    return reconcile_cameras(read_detections(spark, data_dir), cameras)


def camera_silences(
    spark: SparkSession, data_dir: str, threshold_hours: int = 72
) -> DataFrame:
    """Find likely outages, during which a camera's location was undercounted."""
    return find_reporting_gaps(read_detections(spark, data_dir), threshold_hours)
