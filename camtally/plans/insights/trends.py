"""Hourly, daily and weekly trends in deduplicated detections, all in UTC."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    lit,
    median,
    when,
)

from camtally.functions.epoch import day_of_week, hour_of_day, utc_date, week_start
from camtally.model import COUNT, DATE, ITEM, LOCATION, PAIR, RANK, TIME
from camtally.operators.counting import count_by, daily_pair_counts
from camtally.operators.dedup import deduplicate_detections
from camtally.operators.joins import Lookup
from camtally.operators.ranking import (
    most_frequent_agg,
    count_desc_order,
    rank_all,
    top_n_per_group,
)
from camtally.sources.tables import read_detections
from camtally.sources.workspace import checkpoint

_WEEK = "week_start"


def rank_items_in_trailing_window(
    detections: DataFrame, days: int = 7, top_x: int = 3
) -> DataFrame:
    """Return each location's top items in a `days`-day window ending on each of its active dates.

    Each daily count is exploded into every window that contains it. Repartitioning by pair first
    lets the exploded rows be aggregated locally, before any shuffle.
    """
    daily_counts = checkpoint(daily_pair_counts(detections))
    window_ends = array(*(date_add(DATE, offset) for offset in range(days)))
    trailing_counts = (
        daily_counts.repartition(*PAIR)
        .withColumn(DATE, explode(window_ends))
        .groupBy(*PAIR, DATE)
        .agg(F.sum(COUNT).alias(COUNT))
    )
    ranked = top_n_per_group(
        trailing_counts, count_desc_order(ITEM), top_x, [LOCATION, DATE]
    )
    active_rankings = ranked.join(
        daily_counts.select(LOCATION, DATE).distinct(), [LOCATION, DATE]
    )
    return active_rankings.select(LOCATION, DATE, RANK, ITEM, COUNT)


def weekly_movements(detections: DataFrame, top_x: int = 25) -> DataFrame:
    """Compare each active week's ranks with the previous week's, for pairs in either `top_x`."""
    deduped = deduplicate_detections(detections, TIME, *PAIR)
    weekly_counts = count_by(deduped, week_start(utc_date(TIME)).alias(_WEEK), *PAIR)
    ranked = checkpoint(rank_all(weekly_counts, count_desc_order(*PAIR), [_WEEK]))
    top_pairs = Lookup(ranked.where(col(RANK) <= top_x).select(*PAIR).distinct(), PAIR)
    ranked = top_pairs.attach(ranked, "left_semi")
    previous_ranks = ranked.select(
        date_add(_WEEK, 7).alias(_WEEK),
        *PAIR,
        col(RANK).alias("previous_rank"),
        col(COUNT).alias("previous_count"),
    )
    week_over_week = (
        ranked.unionByName(previous_ranks, allowMissingColumns=True)
        .groupBy(_WEEK, *PAIR)
        .agg(
            F.max(RANK).alias(RANK),
            coalesce(F.max(COUNT), lit(0)).alias(COUNT),
            F.max("previous_rank").alias("previous_rank"),
            coalesce(F.max("previous_count"), lit(0)).alias("previous_count"),
        )
    )
    is_top = col(RANK) <= top_x
    was_top = col("previous_rank") <= top_x
    movement = (
        when(is_top & was_top, "stayed").when(is_top, "entered").otherwise("left")
    )
    return (
        week_over_week.where(is_top | was_top)
        .join(ranked.where(col(RANK) == 1).select(_WEEK), _WEEK)
        .withColumn("movement", movement)
        .withColumns({name: col(name).cast("int") for name in (RANK, "previous_rank")})
    )


def peak_hours(detections: DataFrame, top_x: int = 5) -> DataFrame:
    """Return each location's `top_x` of the 168 hours of the week, with share and top item."""
    hour_cols = {"day_of_week": day_of_week(TIME), "hour_of_day": hour_of_day(TIME)}
    deduped = deduplicate_detections(detections, TIME, *PAIR).withColumns(hour_cols)
    share = col(COUNT) / F.sum(COUNT).over(Window.partitionBy(LOCATION))
    hourly = (
        count_by(deduped, *PAIR, *hour_cols)
        .groupBy(LOCATION, *hour_cols)
        .agg(F.sum(COUNT).alias(COUNT), most_frequent_agg(ITEM).alias("top_item"))
        .withColumn("location_share", share)
    )
    ranked = top_n_per_group(
        hourly, count_desc_order(*hour_cols), top_x, [LOCATION], "hour_rank"
    )
    return ranked.select(
        LOCATION, "hour_rank", *hour_cols, COUNT, "location_share", "top_item"
    )


def find_spikes(
    detections: DataFrame, factor: float = 3.0, min_count: int = 10
) -> DataFrame:
    """Find days when a location's count is at least `factor` times its median over active days."""
    deduped = deduplicate_detections(detections, TIME, LOCATION)
    count = col(COUNT)
    median_count = col("usual_count")
    return (
        count_by(deduped, LOCATION, utc_date(TIME).alias("spike_date"))
        .withColumn("usual_count", median(COUNT).over(Window.partitionBy(LOCATION)))
        .where((count >= min_count) & (count >= factor * median_count))
        .withColumn("spike_ratio", count / median_count)
    )


def trailing_week_top_items(
    spark: SparkSession, data_dir: str, top_x: int = 3
) -> DataFrame:
    """List each location's top items over the trailing seven days, for every day it was active."""
    return rank_items_in_trailing_window(read_detections(spark, data_dir), top_x=top_x)


def weekly_rank_changes(
    spark: SparkSession, data_dir: str, top_x: int = 25
) -> DataFrame:
    """List the pairs that entered, stayed in or left each week's `top_x`."""
    return weekly_movements(read_detections(spark, data_dir), top_x)


def busiest_hours(spark: SparkSession, data_dir: str, top_x: int = 5) -> DataFrame:
    """List each location's busiest hours of the week."""
    return peak_hours(read_detections(spark, data_dir), top_x)


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a location's detection count was far above its median."""
    return find_spikes(read_detections(spark, data_dir))
