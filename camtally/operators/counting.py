"""Row counts and deduplicated detection counts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, xxhash64

from camtally.functions.epoch import utc_date
from camtally.model import COUNT, DATE, DETECTION, PAIR, TIME
from camtally.operators.dedup import deduplicate_detections


def count_by(df: DataFrame, *keys: Column | str, name: str = COUNT) -> DataFrame:
    """Count rows grouped by `keys`. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def unique_pair_counts(detections: DataFrame, *, spread: int = 1) -> DataFrame:
    """Count unique detections per location and item. An id seen in several pairs counts only once.

    If `spread` is above 1, each pair is pre-aggregated in that many salt buckets. The salt is
    derived from the id, so it is stable across retries. The result does not depend on `spread`.
    """
    if spread < 1:
        raise ValueError(f"spread must be at least 1, not {spread}")
    deduplicated = deduplicate_detections(detections, *PAIR)
    if spread == 1:
        return count_by(deduplicated, *PAIR)
    partial_counts = count_by(
        deduplicated, *PAIR, pmod(xxhash64(DETECTION), lit(spread))
    )
    return partial_counts.groupBy(*PAIR).agg(F.sum(COUNT).alias(COUNT))


def daily_pair_counts(detections: DataFrame) -> DataFrame:
    """Count unique detections per UTC date, location and item."""
    return count_by(
        deduplicate_detections(detections, TIME, *PAIR),
        utc_date(TIME).alias(DATE),
        *PAIR,
    )


def combine_counts(keys: list[str], *count_dfs: DataFrame) -> DataFrame:
    """Merge the count columns of several DataFrames on `keys`, filling missing counts with 0.

    This acts as a full outer join but needs only a single aggregation.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    count_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
    )
