"""Null-safe joins, and lookup joins for skewed fact tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from camtally.session import get_shuffle_partitions
from camtally.sources.workspace import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_measured,
)

MAX_BROADCAST_BYTES = 16 * 2**20

_SAMPLES_PER_TASK = 100
_STREAM_SALT_BUCKETS = 16
_SALT = "_salt"
_SHARES = "_shares"
_KEY_HASH = "_key_hash"
_BYTES_PER_FIELD = 8


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `keys` and the optional `where`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


class Lookup:
    """A lookup table with few rows per key, for joining to large, skewed fact tables.

    The table is computed, persisted with `store` and sized once. A small table is broadcast, which
    avoids shuffling the facts. Otherwise a salted shuffle join splits each hot key across several
    tasks, and only the lookup rows for those keys are replicated.

    If all columns are fixed-width, pass a row count upper bound as `at_most` to skip sizing.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        at_most: int | None = None,
        store: Callable[[DataFrame], DataFrame] = checkpoint,
    ):
        fixed_bytes = _BYTES_PER_FIELD * (len(df.columns) + 1)
        if at_most is None:
            row_bytes = sum(_variable_width_sizes(df), lit(fixed_bytes))
            self.rows, total_bytes = checkpoint_measured(df, F.sum(row_bytes), store)
        else:
            self.rows, total_bytes = df, at_most * fixed_bytes
        self.is_empty = not total_bytes
        self._keys = list(keys)
        self.is_small = (total_bytes or 0) <= MAX_BROADCAST_BYTES

    def attach(
        self,
        facts: DataFrame,
        how: str = "left",
        on: Sequence[str] | None = None,
        where: Column | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join `facts` to the lookup table. Pass `on` if their join keys are named differently.

        Hot keys are detected by sampling `facts`. If that is expensive to compute, pass a
        materialized table with similar key skew as `like` to sample it instead.
        """
        on = list(on or self._keys)
        value_cols = [name for name in self.rows.columns if name not in self._keys]
        lookup_df = self.rows.select(*self._keys, *value_cols).toDF(*on, *value_cols)
        if self.is_small:
            return join_on(facts, broadcast(lookup_df), on, how, where)
        if facts.isStreaming:
            # A stream cannot be sampled up front, so salt every key with a fixed bucket count.
            sides = (
                side.withColumn(_SHARES, lit(_STREAM_SALT_BUCKETS))
                for side in (facts, lookup_df)
            )
            return _salted_join(*sides, on, how, where)
        hot_keys, hot_key_count = checkpoint_and_count(
            _find_hot_keys(facts if like is None else like, on)
        )
        if not hot_key_count:
            return join_on(facts, lookup_df, on, how, where)
        sides = (
            _with_salt_bucket_counts(side, on, hot_keys) for side in (facts, lookup_df)
        )
        return _salted_join(*sides, on, how, where)

    def attach_to_wide(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join facts that have nearly unique keys and much wider rows than the lookup table.

        The facts are neither sampled nor sorted. If a row is heavily duplicated, adaptive query
        execution splits the skewed partition.
        """
        strategy = "broadcast" if self.is_small else "shuffle_hash"
        return join_on(facts, self.rows.hint(strategy), self._keys, how)


def _variable_width_sizes(df: DataFrame) -> list[Column]:
    """Return the byte size of each variable-width column. Nested types are measured as strings."""
    return [
        coalesce(octet_length(col(name).cast("string")), lit(0))
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*(col(key).cast("string") for key in keys)).alias(_KEY_HASH)


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each hot key and the number of salt buckets it needs.

    A key is hot if its rows exceed half an average partition, which is also the target bucket
    size. There are fewer than two hot keys per partition, so the result can be broadcast.
    """
    partition_count = get_shuffle_partitions(facts.sparkSession)
    row_count = max(facts.count(), 1)
    sample_size = min(partition_count * _SAMPLES_PER_TASK, row_count)
    rows_per_bucket = max(sample_size / partition_count / 2, 1)
    return (
        facts.select(_key_hash(keys))
        .sample(sample_size / row_count, seed=0)
        .groupBy(_KEY_HASH)
        .agg(ceil(count("*") / rows_per_bucket).cast("int").alias(_SHARES))
        .where(col(_SHARES) > 1)
    )


def _with_salt_bucket_counts(
    df: DataFrame, keys: Sequence[str], hot: DataFrame
) -> DataFrame:
    joined = df.select("*", _key_hash(keys)).join(broadcast(hot), _KEY_HASH, "left")
    return joined.withColumn(_SHARES, coalesce(_SHARES, lit(1))).drop(_KEY_HASH)


def _salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    """Salt the facts, replicate each lookup row to all of its key's salt buckets, and join."""
    # The partition id separates exact duplicates and, unlike a random salt, is stable on retries.
    salt = pmod(xxhash64(spark_partition_id(), *facts.columns), _SHARES).cast("int")
    salted = facts.withColumn(_SALT, salt).drop(_SHARES)
    replicated = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), col(_SHARES) - 1))
    )
    return join_on(salted, replicated.drop(_SHARES), [*keys, _SALT], how, where).drop(
        _SALT
    )
