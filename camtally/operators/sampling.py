"""Exact-size random sampling that does not depend on the order or partitioning of the input."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, sort_array

from camtally.functions.draws import random_int_below, random_long
from camtally.operators.ordering import with_random_row_number
from camtally.operators.ranking import top_n_per_group
from camtally.sources.workspace import checkpoint_and_count

SLOT = "slot"

MAX_POOL_SIZE = 100_000


def sample_exactly(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows (or all, if fewer) by their unique `key`, and number them from 0."""
    sampled = top_n_per_group(
        df, [random_long(seed, "sample", key), key], size, name=SLOT
    )
    return sampled.withColumn(SLOT, col(SLOT) - 1)


def collect_sample_pool(df: DataFrame, column: str, size: int) -> Column:
    """Collect `column` into a sorted array for `draws.random_choice`.

    The input must have at most `size` values.
    """
    if not 0 <= size <= MAX_POOL_SIZE:
        raise ValueError(
            f"a pool is sent to every task and holds 0 to {MAX_POOL_SIZE} values"
        )
    return df.agg(sort_array(collect_list(column))).scalar()


def sample_duplicate_id_mapping(
    ids: DataFrame, key: str, ratio: float, seed: int, name: str
) -> DataFrame:
    """Map a fraction `ratio` of the distinct `key` values to replacement ids in column `name`.

    The ids are ordered randomly. The leading ids (at least one) are retained and omitted from the
    mapping. Each remaining id is mapped to a retained id, sampled with replacement.
    """
    if not 0 <= ratio <= 1:
        raise ValueError(f"the duplicate ratio must be from 0 to 1, not {ratio}")
    shuffled = with_random_row_number(ids.select(key).distinct(), key, seed, "place")
    numbered_ids, num_ids = checkpoint_and_count(shuffled)
    num_retained = max(1, math.floor(num_ids * (1 - Fraction(str(ratio)))))

    retained_ids = numbered_ids.where(col("place") <= num_retained).withColumnRenamed(
        key, name
    )
    remapped_ids = numbered_ids.where(col("place") > num_retained).withColumn(
        "place", random_int_below(num_retained, seed, "repeat", key) + 1
    )
    return (
        remapped_ids.hint("shuffle_hash").join(retained_ids, "place").select(key, name)
    )
