"""Correct detection timestamps that are missing or affected by camera clock skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    try_subtract,
    when,
)

from camtally.functions.epoch import DAY_MS, HOUR_MS
from camtally.model import CAMERA, DELIVERY, RECEIVED, TIME
from camtally.operators.joins import Lookup
from camtally.operators.medians import lower_medians
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import read_table

REPAIRED = "timestamp_repaired"
BASIS = "time_basis"


def with_corrected_timestamps(
    inbox: DataFrame, min_delay_ms: int = -HOUR_MS, max_delay_ms: int = 30 * DAY_MS
) -> DataFrame:
    """Add a corrected detection timestamp and its basis to each delivery.

    A timestamp is kept (basis `own`) if its ingestion delay is within the limits. Otherwise it is
    imputed as the received time minus the median valid delay of its `camera`, falling back to the
    `fleet` median. If there are no valid delays, the received time is used (`receiver`).
    """
    if min_delay_ms > max_delay_ms:
        raise ValueError(f"no delay lies from {min_delay_ms} to {max_delay_ms} ms")
    delay = try_subtract(RECEIVED, TIME)
    is_valid_delay = delay.between(min_delay_ms, max_delay_ms)

    # A null camera key represents the fleet, so each row feeds both the fleet and camera medians.
    group_keys = explode(array_distinct(array(CAMERA, lit(None)))).alias(CAMERA)
    valid_delays = inbox.where(is_valid_delay).select(
        group_keys, delay.alias("_median")
    )
    medians = Lookup(lower_medians(valid_delays, CAMERA, "_median"), [CAMERA])
    fleet_row = medians.rows.where(col(CAMERA).isNull()).first()

    delays = {
        "own": when(is_valid_delay, delay),
        "camera": when(col(CAMERA).isNotNull(), col("_median")),
        "fleet": lit(fleet_row and fleet_row["_median"]),
        "receiver": lit(0),
    }
    correction_cols = {
        REPAIRED: col(RECEIVED) - coalesce(*delays.values()),
        BASIS: coalesce(
            *(when(value.isNotNull(), basis) for basis, value in delays.items())
        ),
    }
    return medians.attach(inbox).withColumns(correction_cols).drop("_median")


def inbox_clock_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_delay_ms: int = -HOUR_MS,
    max_delay_ms: int = 30 * DAY_MS,
) -> DataFrame:
    """Publish all deliveries with corrected timestamps and return the old and new values."""
    inbox = read_table(spark, data_dir, "detection_inbox")
    corrected = with_corrected_timestamps(inbox, min_delay_ms, max_delay_ms)
    published = publish(corrected, resolve_output_folder(spark, output, data_dir))
    return published.select(DELIVERY, TIME, REPAIRED, BASIS)
