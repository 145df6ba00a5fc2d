"""As-of event counts, grouped by the change in effect at event time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead

from camtally.functions.epoch import DAY_MS, time_bucket_start
from camtally.model import COUNT
from camtally.operators.counting import count_by
from camtally.operators.joins import Lookup, join_on


def count_events_as_of(
    events: DataFrame,
    changes: DataFrame,
    key_col: str,
    time_col: str,
    change_col: str,
    effective_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Count events per key and effective change. `change_col` is null before a key's first change.

    Each event maps to its key's latest change at or before `time_col`, ordered by `effective_col`
    and then by change id. Individual events are joined only to changes from the same day.
    Unmatched events are pre-aggregated by day and assigned the change in effect at the start of
    that day. This avoids O(events * changes) work for a hot key with a long history.

    `like` is an optional materialized table with the events' keys and times, sampled for hot keys.
    """
    history_window = Window.partitionBy(key_col).orderBy("_from")
    intervals = Lookup(
        changes.groupBy(key_col, col(effective_col).alias("_from"))
        .agg(F.max(change_col).alias("_change"))
        .withColumn("_until", lead("_from").over(history_window))
        .withColumn("_day", time_bucket_start("_from", DAY_MS)),
        [key_col, "_day"],
    )
    day = time_bucket_start(time_col, DAY_MS).alias("_day")
    sample_source = None if like is None else like.select(key_col, day)
    joined = intervals.attach(
        events.select(key_col, time_col, day),
        where=_is_effective_at(time_col),
        like=sample_source,
    )
    daily_counts = count_by(joined, key_col, "_day", col("_change").alias(change_col))
    forward_fill_condition = col(change_col).isNull() & _is_effective_at("_day")
    return (
        join_on(
            daily_counts,
            intervals.rows.drop("_day"),
            [key_col],
            "left",
            forward_fill_condition,
        )
        .groupBy(key_col, coalesce(change_col, "_change").alias(change_col))
        .agg(F.sum(COUNT).alias(COUNT))
    )


def _is_effective_at(time_col: str) -> Column:
    valid_to = col("_until")
    return (col("_from") <= col(time_col)) & (
        valid_to.isNull() | (col(time_col) < valid_to)
    )
