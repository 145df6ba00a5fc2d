"""Profile the input tables: column statistics and data skew by location."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, percentile, when
from pyspark.sql.types import StringType

from camtally.model import DETECTION_COLUMNS, LOCATION, ROWS
from camtally.operators.counting import count_by
from camtally.operators.joins import Lookup
from camtally.operators.ordering import OrderedRows
from camtally.operators.ranking import count_desc_order
from camtally.sources.tables import read_table
from camtally.sources.workspace import checkpoint_and_count

_TABLE = "table_name"


def profile_columns(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute row, null and exact distinct counts and min/max per table and column.

    Supports integer and string columns; for strings, min/max refer to length. Each column is
    scanned separately, which in Parquet reads no more data than a single scan of all of them and
    shuffles only the column's distinct values.
    """

    def profile(table: str, column: str) -> DataFrame:
        df = tables[table]
        is_string = isinstance(df.schema[column].dataType, StringType)
        value_or_length = (length(column) if is_string else col(column)).cast("bigint")
        return count_by(df, column, name=ROWS).select(
            lit(table).alias(_TABLE),
            lit(column).alias("column_name"),
            _total(col(ROWS)).alias(ROWS),
            _total(when(col(column).isNull(), col(ROWS))).alias("null_count"),
            count(column).alias("distinct_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )

    return reduce(
        DataFrame.union, (profile(t, column) for t in tables for column in columns)
    )


def profile_skew(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each location's rank, row share, cumulative share and ratio to the median per table.

    Locations are grouped by row count, so the windows for the totals run over a small histogram.
    """
    counts = (
        count_by(df, LOCATION, name=ROWS).select(lit(table).alias(_TABLE), "*")
        for table, df in tables.items()
    )
    counts, num_keys = checkpoint_and_count(reduce(DataFrame.union, counts))
    ranked = OrderedRows.of(
        counts, count_desc_order(LOCATION, count=ROWS), [_TABLE], num_keys
    )

    row_count = col(ROWS)
    num_locations = col("members")
    rank = col("load_rank")
    table_window = Window.partitionBy(_TABLE)
    cumulative_window = table_window.orderBy(row_count.desc())
    histogram = count_by(counts, _TABLE, ROWS, name="members").withColumns(
        {
            "last_rank": F.sum(num_locations).over(cumulative_window),
            "tier_end": F.sum(row_count * num_locations).over(cumulative_window),
            "total": F.sum(row_count * num_locations).over(table_window),
            "median": percentile(row_count, 0.5, num_locations).over(table_window),
        }
    )
    running_total = col("tier_end") - (col("last_rank") - rank) * row_count
    profiled = Lookup(histogram, [_TABLE, ROWS]).attach(
        ranked.numbered("load_rank"), like=counts
    )
    return profiled.select(
        *counts.columns,
        rank.cast("int"),
        (row_count / col("total")).alias("row_share"),
        (running_total / col("total")).alias("running_share"),
        (row_count / col("median")).alias("times_median"),
    )


def _total(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the stored and incoming detections."""
    tables = {
        t: read_table(spark, data_dir, t) for t in ("detections", "detection_inbox")
    }
    return profile_columns(tables, DETECTION_COLUMNS)


def location_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's data skew by location to find hot keys."""
    tables = {
        t: read_table(spark, data_dir, t) for t in ("detections", "surge_detections")
    }
    return profile_skew(tables)
