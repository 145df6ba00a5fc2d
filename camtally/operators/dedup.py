"""Deduplication that keeps one complete row per key.

The row is selected by aggregating a struct. Map-side partial aggregation leaves one row per key
in each task, so even an id that makes up a third of the table is shuffled only once per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from camtally.model import DETECTION, DEDUP_ORDER


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by `order_by`, then the other columns. Nulls sort first."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order_by`, then the other columns. Nulls sort first."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def deduplicate_detections(detections: DataFrame, *output_cols: str) -> DataFrame:
    """Keep the first row per detection id, ordered by time, location, item and camera.

    Sort columns missing from the input are skipped, and null ids are treated as a single id.
    If `output_cols` are given, only those and the id are returned. Later sort columns cannot
    affect the result, so they are pruned from the scan and the shuffle.
    """
    order_by = [name for name in DEDUP_ORDER if name in detections.columns]
    if not output_cols:
        return min_row_per_key(detections, [DETECTION], order_by)
    sort_prefix = DEDUP_ORDER[: max(map(DEDUP_ORDER.index, output_cols)) + 1]
    order_by = [name for name in order_by if name in sort_prefix]
    deduplicated = min_row_per_key(
        detections.select(DETECTION, *order_by), [DETECTION], order_by
    )
    return deduplicated.select(DETECTION, *output_cols)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *other_cols)).alias("_row")
    )
    return aggregated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
