"""Exact medians for groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from camtally.model import ROWS
from camtally.operators.counting import count_by
from camtally.operators.joins import Lookup
from camtally.operators.ordering import OrderedRows
from camtally.sources.workspace import checkpoint_and_count


def lower_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the median of `value_col` per key, using the lower middle value for even counts.

    Values must not be null. Rows are aggregated to counts per value, and the cumulative sum of
    those counts is distributed across tasks.
    """
    value_counts, distinct_count = checkpoint_and_count(
        count_by(df, key_col, value_col, name=ROWS)
    )
    median_rank = shiftright(F.sum(ROWS) + 1, 1).alias("middle")
    median_ranks = Lookup(value_counts.groupBy(key_col).agg(median_rank), [key_col])
    cumulative = OrderedRows.of(
        value_counts, [value_col], [key_col], distinct_count
    ).summed("reached", col(ROWS))
    is_median = col("middle").between(col("reached") - col(ROWS) + 1, col("reached"))
    return median_ranks.attach(
        cumulative, "left_semi", where=is_median, like=value_counts
    ).select(key_col, value_col)
