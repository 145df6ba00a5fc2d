"""Inbox estimates: delivery delay quantiles and Bloom filter screening for duplicate ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from camtally.model import DETECTION, LOCATION, RECEIVED, ROWS, TIME
from camtally.operators.bloom import build_filter, probe_filter
from camtally.operators.counting import count_by
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import read_detections, read_table

QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 2000


def delay_quantiles(inbox: DataFrame) -> DataFrame:
    """Return each location's count of timestamped deliveries and approximate delay quantiles."""
    delay = col(RECEIVED) - col(TIME)
    quantiles = percentile_approx(delay, list(QUANTILES.values()), _ACCURACY)
    return (
        inbox.where(col(TIME).isNotNull())
        .groupBy(LOCATION)
        .agg(
            count("*").alias(ROWS),
            *(quantiles[i].alias(q) for i, q in enumerate(QUANTILES))
        )
    )


def build_id_bloom_filter(detections: DataFrame) -> DataFrame:
    """Build a Bloom filter of the detection ids, using about two bytes per row."""
    return build_filter(detections, DETECTION, capacity=detections.count())


def probe_id_bloom_filter(inbox: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each delivered id with its row count and whether the Bloom filter may contain it."""
    ids = count_by(
        inbox.where(col(DETECTION).isNotNull()), DETECTION, name="delivery_count"
    )
    return probe_filter(ids, DETECTION, bloom_filter, "maybe_seen")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delays per location, to decide how long reports wait for late data."""
    return delay_quantiles(read_table(spark, data_dir, "detection_inbox"))


def seen_id_screen(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of all known ids and flag the delivered ids that need an exact check."""
    bloom_filter = build_id_bloom_filter(read_detections(spark, data_dir))
    stored_filter = publish(
        bloom_filter, resolve_output_folder(spark, summary_dir, data_dir)
    )
    return probe_id_bloom_filter(
        read_table(spark, data_dir, "detection_inbox"), stored_filter
    )
