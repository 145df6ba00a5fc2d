"""Level-wise mining of frequent pairs and triples, as in Apriori (Agrawal and Srikant, 1994).

Infrequent items are pruned before baskets are built. Each remaining item meets a minimum relative
support, so the number of items, and therefore the basket size, does not grow with the data.
Duplicate baskets are processed once, large baskets are split across tasks, and only frequent pairs
are extended to triples.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from camtally.operators.counting import count_by
from camtally.operators.joins import Lookup
from camtally.session import get_shuffle_partitions
from camtally.sources.workspace import checkpoint, materialize

FIRST = "item_a"
SECOND = "item_b"
THIRD = "item_c"
SUPPORT = "support"

_PREFIX_ITEMS_PER_ROW = 64


def find_frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_count: int,
    min_share: Fraction,
) -> DataFrame:
    """Return the pairs and triples of non-null items that meet minimum support, with their lift.

    Items are in ascending order, and the third is null for pairs. Lift is the itemset's relative
    support divided by the product of its items' relative supports.
    """
    basket_items = (
        df.where(col(item_col).isNotNull()).select(*basket_cols, item_col).distinct()
    )
    basket_items = materialize(basket_items)
    basket_count = basket_items.select(*basket_cols).distinct().count()
    is_frequent = col(SUPPORT) >= max(min_count, math.ceil(min_share * basket_count))

    frequent_items = count_by(basket_items, item_col, name=SUPPORT).where(is_frequent)
    item_support = Lookup(
        frequent_items.select(item_col, (col(SUPPORT) / basket_count).alias("share")),
        [item_col],
    )
    projected = _project_baskets(
        item_support.attach(basket_items, "left_semi"), basket_cols, item_col
    )

    pair_counts = _count_support(
        projected.withColumn(SECOND, explode("rest")), FIRST, SECOND
    )
    pairs = Lookup(pair_counts.where(is_frequent), [FIRST, SECOND])
    pair_prefixes = pairs.attach(
        _explode_prefix_items(projected, col("rest"), SECOND), "left_semi"
    )
    candidates = pair_prefixes.withColumn(THIRD, explode("rest")).drop("rest")
    for prefix_col in (FIRST, SECOND):
        candidates = pairs.attach(candidates, "left_semi", on=[prefix_col, THIRD])
    triples = _count_support(candidates, FIRST, SECOND, THIRD).where(is_frequent)

    itemsets = checkpoint(pairs.rows.unionByName(triples, allowMissingColumns=True))
    scored = itemsets.withColumn("lift", col(SUPPORT) / basket_count)
    for column in (FIRST, SECOND, THIRD):
        lift = col("lift") / coalesce("share", lit(1.0))
        scored = (
            item_support.attach(scored, on=[column], like=itemsets)
            .withColumn("lift", lift)
            .drop("share")
        )
    return scored.select(FIRST, SECOND, THIRD, SUPPORT, "lift")


def _project_baskets(
    df: DataFrame, basket_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Return each item of each distinct basket with its suffix and occurrence count."""
    items = col("items")
    basket_size = size("items")
    baskets = df.groupBy(*basket_cols).agg(
        sort_array(collect_list(item_col)).alias("items")
    )
    suffixes = (
        baskets.where(basket_size >= 2)
        .withColumn(
            "from",
            explode(sequence(lit(1), basket_size - 1, lit(_PREFIX_ITEMS_PER_ROW))),
        )
        .select(F.slice(items, col("from"), basket_size).alias("rest"))
    )
    suffix_counts = materialize(count_by(suffixes, "rest", name="copies"))
    repartitioned = suffix_counts.repartition(
        get_shuffle_partitions(df.sparkSession), "rest"
    )
    return _explode_prefix_items(
        repartitioned, F.slice("rest", 1, _PREFIX_ITEMS_PER_ROW), FIRST
    )


def _explode_prefix_items(
    suffixes: DataFrame, prefix: Column, output_col: str
) -> DataFrame:
    """Explode a `prefix` of `rest` into one row per item, trimming `rest` to the items after it."""
    return (
        suffixes.select("*", posexplode(prefix).alias("at", output_col))
        .withColumn("rest", F.slice("rest", col("at") + 2, size("rest")))
        .drop("at")
    )


def _count_support(occurrences: DataFrame, *item_cols: str) -> DataFrame:
    return occurrences.groupBy(*item_cols).agg(F.sum("copies").alias(SUPPORT))
