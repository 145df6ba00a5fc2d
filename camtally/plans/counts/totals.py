"""Subtotals of the unique detections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, get, grouping_id, lit

from camtally.model import CAMERA, COUNT, PAIR
from camtally.operators.counting import count_by
from camtally.operators.dedup import deduplicate_detections
from camtally.sources.tables import read_detections

# Aggregation levels of a cube over location and item, indexed by grouping id.
TOTAL_LEVELS = ["pair", "location", "item", "all"]


def aggregate_totals_by_level(detections: DataFrame) -> DataFrame:
    """Count unique detections and distinct cameras per pair, per location, per item and overall."""
    totals = (
        count_by(deduplicate_detections(detections, *PAIR, CAMERA), *PAIR, CAMERA)
        .cube(*PAIR)
        .agg(
            get(lit(TOTAL_LEVELS), grouping_id().cast("int")).alias("total_level"),
            F.sum(COUNT).alias(COUNT),
            count_distinct(CAMERA).alias("camera_count"),
        )
    )
    return totals.select("total_level", *PAIR, COUNT, "camera_count")


def item_location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique detections and cameras by pair, by location, by item and overall."""
    return aggregate_totals_by_level(read_detections(spark, data_dir))
