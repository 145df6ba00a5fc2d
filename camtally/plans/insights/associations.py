"""Item co-occurrence within scenes and location similarity by item distribution."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from camtally.functions.epoch import MINUTE_MS, time_bucket_index
from camtally.model import CAMERA, ITEM, LOCATION, TIME
from camtally.operators.counting import unique_pair_counts
from camtally.operators.dedup import deduplicate_detections
from camtally.operators.itemsets import SUPPORT, find_frequent_itemsets
from camtally.operators.neighbours import FEATURE, OWNER, WEIGHT, nearest_by_cosine
from camtally.sources.tables import read_detections


def items_seen_together(
    detections: DataFrame,
    min_scenes: int = 3,
    min_share: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Find frequent itemsets of size 2 and 3 across scenes (one-minute buckets per camera)."""
    deduped = deduplicate_detections(detections, TIME, ITEM, CAMERA)
    with_minute = deduped.withColumn("minute", time_bucket_index(TIME, MINUTE_MS))
    itemsets = find_frequent_itemsets(
        with_minute, [CAMERA, "minute"], ITEM, min_scenes, min_share
    )
    return itemsets.withColumnRenamed(SUPPORT, "scene_count")


def find_similar_locations(detections: DataFrame, top_x: int = 5) -> DataFrame:
    """Find each location's `top_x` nearest neighbours by cosine similarity of item counts."""
    counts = unique_pair_counts(detections).where(col(ITEM).isNotNull())
    neighbours = nearest_by_cosine(counts.toDF(OWNER, FEATURE, WEIGHT), top_x)
    return neighbours.toDF(LOCATION, "neighbour_rank", "neighbour_oid", "similarity")


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items frequently detected by the same camera in the same minute."""
    return items_seen_together(read_detections(spark, data_dir))


def similar_locations(spark: SparkSession, data_dir: str, top_x: int = 5) -> DataFrame:
    """For each location, find the other locations with the most similar item distribution."""
    return find_similar_locations(read_detections(spark, data_dir), top_x)
