"""Summary statistics per location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping, when

from camtally.functions.epoch import utc_date
from camtally.model import CAMERA, COUNT, DATE, ITEM, LOCATION, DEDUP_ORDER, TIME
from camtally.operators.dedup import deduplicate_detections
from camtally.operators.names import location_names
from camtally.operators.ranking import most_frequent_agg
from camtally.sources.tables import read_detections, read_table


def summarize_locations(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute volume, distinct counts, active period and top item per location in either input.

    Grouping sets aggregate each location by camera, by item and by date in a single pass.
    Distinct counts come from counting those groups, which avoids collecting sets of values.
    """
    deduped = deduplicate_detections(detections, *DEDUP_ORDER).withColumn(
        DATE, utc_date(TIME)
    )
    dimensions = [ITEM, CAMERA, DATE]
    groups = deduped.groupingSets(
        [[LOCATION, dim] for dim in dimensions], LOCATION, *dimensions
    ).agg(
        when(grouping(ITEM) == 0, count("*")).alias(COUNT),
        F.min(TIME).alias("first_detected"),
        F.max(TIME).alias("last_detected"),
    )
    activity = groups.groupBy(LOCATION).agg(
        F.sum(COUNT).alias(COUNT),
        count(CAMERA).alias("camera_count"),
        count(ITEM).alias("item_count"),
        count(DATE).alias("active_days"),
        F.min("first_detected").alias("first_detected"),
        F.max("last_detected").alias("last_detected"),
        most_frequent_agg(ITEM).alias("top_item"),
    )
    summary = location_names(locations).join(activity, LOCATION, "full")
    return summary.fillna(0, [COUNT, "camera_count", "item_count", "active_days"])


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise unique detections per location, including locations with no detections."""
    locations = read_table(spark, data_dir, "geo_locations")
    return summarize_locations(read_detections(spark, data_dir), locations)
