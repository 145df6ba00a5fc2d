"""Sessionisation: group each key's rows into runs of activity, split by an inactivity gap.

Rows are first aggregated into one span per time slot, with slots too short to contain such a gap.
Window functions then run over the spans, whose number is bounded by the time range rather than
by the key's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, when

from camtally.functions.epoch import time_bucket_index, time_bucket_start
from camtally.model import ROWS, TIME
from camtally.sources.workspace import checkpoint

SLOT = "slot"
START = "span_start"
END = "span_end"
RUN_START = "run_start"
RUNS = "run_count"
LONGEST = "longest_ms"

_SLOTS_PER_CHUNK = 4096


def gapless_slot(max_gap_ms: int) -> Column:
    """Return the row's time slot. Any two rows in the same slot are at most `max_gap_ms` apart."""
    return time_bucket_index(TIME, max_gap_ms + 1).alias(SLOT)


def slot_spans(df: DataFrame, keys: Sequence[str], max_gap_ms: int) -> DataFrame:
    """Return the first timestamp, last timestamp and row count per key and time slot."""
    return df.groupBy(*keys, gapless_slot(max_gap_ms)).agg(
        F.min(TIME).alias(START), F.max(TIME).alias(END), count("*").alias(ROWS)
    )


def find_gaps(df: DataFrame, keys: Sequence[str], max_gap_ms: int) -> DataFrame:
    """Return the start and end of each gap over `max_gap_ms` between a key's consecutive rows."""
    previous_end = lag(END).over(Window.partitionBy(*keys).orderBy(START))
    gaps = slot_spans(df, keys, max_gap_ms).select(*keys, previous_end, START)
    return gaps.toDF(*keys, START, END).where(col(END) - col(START) > max_gap_ms)


def with_run_start(spans: DataFrame, keys: Sequence[str], max_gap_ms: int) -> DataFrame:
    """Add the start time of each span's run. Spans may overlap or contain each other."""
    window = Window.partitionBy(*keys).orderBy(START)
    max_previous_end = F.max(END).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = max_previous_end.isNull() | (
        col(START) - max_previous_end > max_gap_ms
    )
    return spans.withColumn(RUN_START, when(is_run_start, col(START))).withColumn(
        RUN_START, F.max(RUN_START).over(window)
    )


def run_statistics(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], max_gap_ms: int
) -> DataFrame:
    """Return the row count, run count and longest run duration per `by`, a subset of `keys`.

    Runs are first computed within chunks of a few thousand slots, which spreads one key's history
    across many tasks. Only runs near a chunk boundary are then merged across chunks.
    """
    chunk_ms = (max_gap_ms + 1) * _SLOTS_PER_CHUNK
    spans = slot_spans(df, keys, max_gap_ms).withColumn(
        "stretch", time_bucket_start(START, chunk_ms)
    )
    is_near_boundary = (col(START) - col("stretch") < max_gap_ms) | (
        col(END) - col("stretch") >= chunk_ms - max_gap_ms
    )
    boundary_span = when(is_near_boundary, struct(*keys, START, END)).alias(
        "unfinished"
    )
    local_runs = _merge_spans_into_runs(spans, [*keys, "stretch"], max_gap_ms)
    partial_stats = checkpoint(_aggregate_runs(local_runs, *by, boundary_span))

    boundary_runs = partial_stats.where(col("unfinished").isNotNull()).select(
        "unfinished.*", ROWS
    )
    interior_stats = partial_stats.where(col("unfinished").isNull()).drop("unfinished")
    return (
        interior_stats.unionByName(
            _aggregate_runs(
                _merge_spans_into_runs(boundary_runs, keys, max_gap_ms), *by
            )
        )
        .groupBy(*by)
        .agg(
            F.sum(ROWS).alias(ROWS),
            F.sum(RUNS).alias(RUNS),
            F.max(LONGEST).alias(LONGEST),
        )
    )


def _merge_spans_into_runs(
    spans: DataFrame, keys: Sequence[str], max_gap_ms: int
) -> DataFrame:
    return (
        with_run_start(spans, keys, max_gap_ms)
        .groupBy(*keys, col(RUN_START).alias(START))
        .agg(F.max(END).alias(END), F.sum(ROWS).alias(ROWS))
    )


def _aggregate_runs(runs: DataFrame, *by: Column | str) -> DataFrame:
    return runs.groupBy(*by).agg(
        F.sum(ROWS).alias(ROWS),
        count("*").alias(RUNS),
        F.max(col(END) - col(START)).alias(LONGEST),
    )
