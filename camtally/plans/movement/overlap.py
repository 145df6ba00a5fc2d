"""Group cameras with overlapping views, based on shared detection ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
)

from camtally.model import CAMERA, DETECTION, NODE, SOURCE, DEDUP_ORDER, TARGET
from camtally.operators.components import COMPONENT, connected_components
from camtally.operators.counting import count_by
from camtally.operators.joins import Lookup
from camtally.sources.tables import read_detections


def find_overlapping_cameras(
    detections: DataFrame, min_shared_ids: int = 2
) -> DataFrame:
    """Find camera pairs linked by at least `min_shared_ids` detection ids.

    Each id links the camera retained by deduplication to every other camera reporting that id.
    A star rather than a clique keeps the edge count linear, even for a placeholder id that every
    camera reports.
    """
    shared_ids = (
        detections.groupBy(DETECTION)
        .agg(
            F.min(struct(*DEDUP_ORDER))[CAMERA].alias("keeper"),
            (F.min(CAMERA) != F.max(CAMERA)).alias("is_shared"),
        )
        .where("is_shared")
        .drop("is_shared")
    )
    return (
        Lookup(shared_ids, [DETECTION])
        .attach(detections.select(DETECTION, CAMERA), "inner")
        .where(col(CAMERA) != col("keeper"))
        .groupBy(
            least(CAMERA, "keeper").alias(SOURCE),
            greatest(CAMERA, "keeper").alias(TARGET),
        )
        .agg(count_distinct(DETECTION).alias("shared_ids"))
        .where(col("shared_ids") >= min_shared_ids)
    )


def find_overlap_groups(detections: DataFrame, min_shared_ids: int = 2) -> DataFrame:
    """Return each camera's connected component id (its smallest camera id) and component size."""
    non_root_nodes = connected_components(
        find_overlapping_cameras(detections, min_shared_ids)
    )
    non_root_counts = Lookup(
        count_by(non_root_nodes, COMPONENT, name="followers"), [COMPONENT]
    )
    camera_groups = (
        detections.select(CAMERA)
        .distinct()
        .join(non_root_nodes, col(CAMERA) == col(NODE), "left")
        .select(CAMERA, coalesce(COMPONENT, CAMERA).alias(COMPONENT))
    )
    group_size = (coalesce("followers", lit(0)) + 1).alias("group_size")
    with_counts = non_root_counts.attach(camera_groups, like=non_root_nodes)
    return with_counts.select(CAMERA, col(COMPONENT).alias("group_oid"), group_size)


def camera_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cameras whose views overlap directly or transitively."""
    return find_overlap_groups(read_detections(spark, data_dir))
