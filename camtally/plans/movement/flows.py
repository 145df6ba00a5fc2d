"""Infer flows between cameras from consecutive detections of the same item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct

from camtally.functions.epoch import MINUTE_MS
from camtally.model import (
    CAMERA,
    DETECTION,
    ITEM,
    NODE,
    PAIR,
    SOURCE,
    DEDUP_ORDER,
    TARGET,
    TIME,
    WEIGHT,
)
from camtally.operators.counting import count_by, combine_counts
from camtally.operators.dedup import deduplicate_detections
from camtally.operators.ordering import OrderedRows
from camtally.operators.page_rank import page_rank
from camtally.sources.tables import read_detections
from camtally.sources.workspace import checkpoint


def find_handoffs(detections: DataFrame, max_gap_ms: int = MINUTE_MS) -> DataFrame:
    """Find handoffs: consecutive detections of an item at one location by different cameras.

    Rows are range-partitioned so that a hot (location, item) key is spread across tasks.
    """
    deduped = deduplicate_detections(detections, *DEDUP_ORDER).where(
        col(ITEM).isNotNull()
    )
    ordered = OrderedRows.of(
        deduped,
        [TIME, DETECTION, CAMERA],
        within=PAIR,
        size=detections.count(),
        identity=DETECTION,
    )
    lagged = ordered.with_previous("before").rows()
    return lagged.select(
        col("before")[CAMERA].alias(SOURCE),
        col(CAMERA).alias(TARGET),
        ITEM,
        (col(TIME) - col("before")[TIME]).alias("gap_ms"),
    ).where((col(SOURCE) != col(TARGET)) & (col("gap_ms") <= max_gap_ms))


def aggregate_camera_flows(handoffs: DataFrame) -> DataFrame:
    """Compute the handoff count, distinct item count and mean gap per source and target camera."""
    return handoffs.groupBy(
        col(SOURCE).alias("from_camera_oid"), col(TARGET).alias("to_camera_oid")
    ).agg(
        count("*").alias("handoff_count"),
        count_distinct(ITEM).alias("item_count"),
        avg("gap_ms").alias("mean_gap_ms"),
    )


def compute_camera_page_rank(handoffs: DataFrame) -> DataFrame:
    """Compute each camera's inbound and outbound handoff counts and handoff-weighted PageRank."""
    edges = checkpoint(count_by(handoffs, SOURCE, TARGET, name=WEIGHT))
    handoff_counts = combine_counts(
        [NODE],
        edges.select(TARGET, WEIGHT).toDF(NODE, "handoffs_in"),
        edges.select(SOURCE, WEIGHT).toDF(NODE, "handoffs_out"),
    )
    return handoff_counts.join(page_rank(edges), NODE).withColumnRenamed(NODE, CAMERA)


def camera_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an item detected by one camera is next detected by another."""
    return aggregate_camera_flows(find_handoffs(read_detections(spark, data_dir)))


def camera_traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cameras by PageRank on the handoff graph to show where traffic converges."""
    return compute_camera_page_rank(find_handoffs(read_detections(spark, data_dir)))
