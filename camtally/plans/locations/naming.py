"""Enrich detections with location names, from the lookup table or as of the detection time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from camtally.model import (
    COUNT,
    EFFECTIVE,
    LOCATION,
    LOCATION_NAME,
    REMOVED,
    TIME,
    UPDATE,
)
from camtally.operators.asof import count_events_as_of
from camtally.operators.dedup import deduplicate_detections
from camtally.operators.joins import Lookup, join_on
from camtally.operators.names import location_names
from camtally.sources.tables import read_detections, read_table


def with_location_names(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the location name and an `is_listed` lookup match flag, preserving the row count."""
    names = Lookup(
        location_names(locations).withColumn("is_listed", lit(True)), [LOCATION]
    )
    return names.attach(detections).withColumn(
        "is_listed", col("is_listed").isNotNull()
    )


def count_by_effective_name(
    detections: DataFrame, locations: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count unique detections by location and the update and name in effect at detection time.

    The name in `locations` applies before the first update. After a delete, the name is null.
    """
    deduped = deduplicate_detections(detections, TIME, LOCATION)
    counts = count_events_as_of(
        deduped, updates, LOCATION, TIME, UPDATE, EFFECTIVE, like=detections
    )
    effective_name = when(~col(REMOVED), col(LOCATION_NAME)).alias(LOCATION_NAME)
    name_versions = updates.select(LOCATION, UPDATE, effective_name).unionByName(
        location_names(locations), allowMissingColumns=True
    )
    enriched = join_on(counts, name_versions, [LOCATION, UPDATE], "left")
    return enriched.select(LOCATION, UPDATE, LOCATION_NAME, COUNT)


def enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the location name to every raw detection row."""
    locations = read_table(spark, data_dir, "geo_locations")
    return with_location_names(read_detections(spark, data_dir), locations)


def detections_by_name_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique detections by location name as of the detection time."""
    return count_by_effective_name(
        read_detections(spark, data_dir),
        read_table(spark, data_dir, "geo_locations"),
        read_table(spark, data_dir, "location_updates"),
    )
