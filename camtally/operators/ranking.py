"""Global and per-group ranking.

An order is a list of ascending sort keys with nulls first. Counts are negated to sort in
descending order, so the keys can also be compared as a single struct.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from camtally.model import COUNT, RANK
from camtally.operators.counting import count_by
from camtally.operators.ordering import OrderedRows

# Up to these limits, each task selects its local top N rows before the shuffle.
# The second is the default of spark.sql.optimizer.windowGroupLimitThreshold.
MAX_TOP_N = 10_000
MAX_TOP_N_PER_GROUP = 1_000


def count_desc_order(*tie_breakers: str, count: str = COUNT) -> list[Column | str]:
    """Return sort keys that order by `count` descending, then by `tie_breakers`."""
    return [-col(count), *tie_breakers]


def rank_all(
    df: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = RANK,
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return OrderedRows.of(df, order, within).numbered(name)


def top_n_per_group(
    df: DataFrame,
    order: Sequence[Column | str],
    n: int,
    within: Sequence[str] = (),
    name: str = RANK,
) -> DataFrame:
    """Return the first `n` rows of each group, ranked from 1, or no rows if `n` <= 0."""
    if n > (MAX_TOP_N_PER_GROUP if within else MAX_TOP_N):
        ranked = rank_all(df, order, within, name).where(
            col(name) <= min(n, sys.maxsize)
        )
        return ranked.withColumn(name, col(name).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    if within:
        return df.withColumn(name, row_number).where(col(name) <= max(n, 0))
    return df.orderBy(*order).limit(max(n, 0)).withColumn(name, row_number)


def most_frequent_values(
    df: DataFrame, column: str, n: int, weight: str | None = None
) -> DataFrame:
    """Return the top `n` non-null values by row count or total `weight`, smallest first on ties."""
    df = df.where(col(column).isNotNull())
    if weight is None:
        counts = count_by(df, column)
    else:
        counts = df.groupBy(column).agg(F.sum(weight).alias(COUNT))
    return counts.orderBy(*count_desc_order(column)).limit(n).select(column)


def most_frequent_agg(column: str, count: str = COUNT) -> Column:
    """Aggregate to the non-null value with the highest `count`, taking the smallest on ties."""
    sort_key = struct(*count_desc_order(column, count=count))
    return F.min(when(col(column).isNotNull(), sort_key))[column]
