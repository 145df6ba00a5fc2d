"""Sessionize detections so that an item staying in view counts once, despite getting new ids."""

from pyspark.sql import DataFrame, SparkSession

from camtally.model import CAMERA, COUNT, PAIR, DEDUP_ORDER
from camtally.operators.dedup import deduplicate_detections
from camtally.operators.spans import run_statistics
from camtally.sources.tables import read_detections


def count_sightings(detections: DataFrame, session_gap_ms: int = 5000) -> DataFrame:
    """Compute the detection count, sighting count and longest sighting per (location, item).

    A sighting is a session of one camera's detections of an item, ended by a gap of at least
    `session_gap_ms`.
    """
    deduped = deduplicate_detections(detections, *DEDUP_ORDER)
    sightings = run_statistics(
        deduped, [CAMERA, *PAIR], by=PAIR, max_gap_ms=session_gap_ms - 1
    )
    return sightings.toDF(*PAIR, COUNT, "sighting_count", "longest_sighting_ms")


def repeat_sighting_counts(
    spark: SparkSession, data_dir: str, session_gap_ms: int = 5000
) -> DataFrame:
    """Count sightings (sessions of detections) for every location and item."""
    return count_sightings(read_detections(spark, data_dir), session_gap_ms)
