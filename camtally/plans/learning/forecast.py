"""Forecast each location's daily detection volume for the next week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    median,
    sequence,
    struct,
    weekday,
    when,
)

from camtally.functions.epoch import utc_date
from camtally.model import COUNT, LOCATION, TIME
from camtally.operators.counting import count_by
from camtally.operators.dedup import deduplicate_detections
from camtally.sources.tables import read_detections

FIRST_FORECAST_DAY = date(2024, 1, 22)

_DAY = "forecast_date"


def forecast_week(
    detections: DataFrame, start_date: date, history_weeks: int = 3
) -> DataFrame:
    """Return forecast and actual counts per location for seven days from `start_date`.

    The baseline is the location's historical median, computed separately for weekdays and
    weekends, which is robust to spikes and outages. It is then clamped to the historical minimum
    and maximum for the same day of the week.
    """
    history_start = lit(start_date - timedelta(weeks=history_weeks))
    end_date = lit(start_date + timedelta(days=6))
    deduped = deduplicate_detections(detections, TIME, LOCATION).withColumn(
        _DAY, utc_date(TIME)
    )
    daily_counts = (
        count_by(
            deduped.where(col(_DAY).between(history_start, end_date)), LOCATION, _DAY
        )
        .groupBy(LOCATION)
        .agg(map_from_entries(collect_list(struct(_DAY, COUNT))).alias("counts"))
        .where(array_min(map_keys("counts")) < lit(start_date))
        .withColumn(_DAY, explode(sequence(history_start, end_date)))
        .select(LOCATION, _DAY, coalesce(col("counts")[col(_DAY)], lit(0)).alias(COUNT))
    )

    past_count = when(col(_DAY) < lit(start_date), col(COUNT))
    day_type_window = Window.partitionBy(LOCATION, weekday(_DAY) >= 5)
    weekday_window = Window.partitionBy(LOCATION, weekday(_DAY))
    baseline = median(past_count).over(day_type_window)
    low = F.min(past_count).over(weekday_window)
    high = F.max(past_count).over(weekday_window)
    forecasts = daily_counts.withColumn(
        "forecast_count", least(greatest(baseline, low), high)
    )
    return forecasts.where(col(_DAY) >= lit(start_date))


def location_volume_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast a week of unique detections per location, alongside the actual counts."""
    return forecast_week(read_detections(spark, data_dir), start_date)
