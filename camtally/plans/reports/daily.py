"""The daily top (location, item) pairs report and its backfill for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from camtally.model import COUNT, DATE, ITEM, LOCATION, LOCATION_NAME, PAIR, RANK
from camtally.operators.counting import daily_pair_counts
from camtally.operators.names import with_location_names
from camtally.operators.ranking import count_desc_order, top_n_per_group
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import read_detections, read_table


def rank_daily_pairs(daily_counts: DataFrame, top_x: int) -> DataFrame:
    """Return the `top_x` (location, item) pairs per date, ranked across all locations."""
    top_pairs = top_n_per_group(
        daily_counts, count_desc_order(*PAIR), top_x, within=[DATE]
    )
    return top_pairs.select(DATE, RANK, *PAIR, COUNT)


def daily_report(detections: DataFrame, locations: DataFrame, top_x: int) -> DataFrame:
    """Return the top pairs per UTC date, with location names.

    Each detection id counts only on the date of the row retained by deduplication.
    """
    enriched = with_location_names(
        rank_daily_pairs(daily_pair_counts(detections), top_x), locations
    )
    return enriched.select(DATE, RANK, LOCATION, LOCATION_NAME, ITEM, COUNT)


def daily_top_items_report(
    spark: SparkSession, data_dir: str, output: str | None = None, top_x: int = 25
) -> DataFrame:
    """Publish the top pairs for every day in one run, partitioned by date."""
    locations = read_table(spark, data_dir, "geo_locations")
    report = daily_report(read_detections(spark, data_dir), locations, top_x)
    return publish(
        report, resolve_output_folder(spark, output, data_dir), partition_by=DATE
    )
