"""Row numbers, running totals and lag over a total order, without a single-partition window.

Rows are range-partitioned on boundaries sampled from the sort keys, with one task per range.
A range needs very little state from earlier ranges: their totals and the upper bound of the
previous one. Boundaries can fall within a group as well as between groups, so a skewed group
is spread across tasks like any other rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    from_json,
    get,
    lag,
    lead,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from camtally.functions.draws import DEFAULT_SEED, random_long, random_bernoulli
from camtally.operators.joins import join_on
from camtally.session import get_shuffle_partitions
from camtally.sources.workspace import checkpoint_and_count, checkpoint_measured

ROWS_PER_RANGE = 4_000_000

# A task buffers its range twice, for the sort and for the window. To avoid spilling, rows with
# more columns than this get proportionally smaller ranges.
_NARROW_COLUMNS = 2

# Part files have five-digit numbers, so this limit keeps their names sorting in range order.
_MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 200
_MAX_SAMPLES = 1_000_000
_USUAL_KEY_BYTES = 256
_RANGE = "_range"

# The low 33 bits of `monotonically_increasing_id` hold the row's offset within its partition.
_PARTITION_OFFSET_MASK = 2**33 - 1


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame split into ranges by sort key. Create instances with `OrderedRows.of`."""

    _rows: DataFrame
    _order: Sequence[Column | str]
    _within: Sequence[str]
    _range_ends: Column
    _range_count: int
    _is_placed: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[Column | str],
        within: Sequence[str] = (),
        size: int | None = None,
        identity: str | None = None,
        keys_from: DataFrame | None = None,
    ) -> "OrderedRows":
        """Order each `within` group by the ascending sort keys `order`, which must have no ties.

        The input is read more than once, so it is checkpointed. To skip that, pass an approximate
        row count as `size`. A unique `identity` column can also be given to sample by: Spark then
        pushes the sample filter down to the scan, below any work grouped by that column.

        If `df` only adds columns to a stored table, pass that table as `keys_from` to sample it
        instead. It must have exactly the same keys.
        """
        if size is None:
            df, size = checkpoint_and_count(df)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        width_factor = max(len(df.columns) / _NARROW_COLUMNS, 1)
        num_ranges = min(
            max(parallelism, math.ceil(size * width_factor / ROWS_PER_RANGE)),
            _MAX_RANGES,
        )
        fraction = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES, size) / max(
            size, 1
        )
        key = struct(*within, struct(*order).alias("order"))
        source = df if keys_from is None else keys_from
        sample = source.where(
            random_bernoulli(fraction, DEFAULT_SEED, "range ends", identity or key)
        )
        keys = sample.select(key.alias("key"))
        bounds = _select_range_bounds(keys, num_ranges)
        key_type = keys.schema["key"].dataType
        ranged_df = _with_range_id(df, key, bounds, key_type)
        return cls(
            ranged_df, order, within, _array_literal(bounds, key_type), len(bounds) + 1
        )

    def with_previous(self, name: str) -> "OrderedRows":
        """Add a struct of the previous row's sort keys, null for the first row of each group."""
        previous_bound = get(self._range_ends, col(_RANGE) - 1)
        boundary_keys = previous_bound["order"]
        for column in self._within:
            boundary_keys = when(
                previous_bound[column].eqNullSafe(col(column)), boundary_keys
            )
        previous = coalesce(
            lag(struct(*self._order)).over(self._window()), boundary_keys
        )
        return replace(
            self, _rows=self._placed().withColumn(name, previous), _is_placed=True
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame, including any columns added so far."""
        return self._rows.drop(_RANGE)

    def numbered(self, name: str) -> DataFrame:
        """Add a row number per group. The result is sorted across and within partitions."""
        if self._within:
            return self.summed(name, lit(1))
        row_number = (
            monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK) + 1
        )
        partial_df = (
            self._placed()
            .sortWithinPartitions(*self._order)
            .withColumn(name, row_number)
        )
        return self._carry_over(partial_df, name, lit(1))

    def summed(self, name: str, amount: Column) -> DataFrame:
        """Return the sorted rows with an inclusive running total of `amount` per group."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_df = self._placed().withColumn(name, F.sum(amount).over(running_window))
        if self._is_placed and not self._within:
            return self._carry_from_last_rows(partial_df, name)
        return self._carry_over(partial_df, name, amount)

    def _carry_over(
        self, partial_df: DataFrame, name: str, amount: Column
    ) -> DataFrame:
        """Offset each range's running total by the group's total from preceding ranges.

        The offsets are computed in a separate pass that reads only the keys and the amount.
        """
        group_keys = [*self._within, _RANGE]
        range_window = Window.partitionBy(*self._within).orderBy(_RANGE)
        preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)

        # At most one group can span each boundary, so there are fewer offset rows than ranges.
        offsets = (
            self._rows.groupBy(*group_keys)
            .agg(F.sum(amount).alias("_carried"))
            .withColumn("_carried", F.sum("_carried").over(preceding_window))
            .where(col("_carried").isNotNull())
        )
        total = col(name) + coalesce("_carried", lit(0))
        totals = join_on(partial_df, broadcast(offsets), group_keys, "left").withColumn(
            name, total
        )
        return totals.drop("_carried", _RANGE)

    def _carry_from_last_rows(self, partial_df: DataFrame, name: str) -> DataFrame:
        """Apply range offsets like `_carry_over`, for amounts that depend on the previous row.

        A separate pass would repeat the full shuffle and sort. Instead, the rows are checkpointed
        and each range's total is collected from its last row during the checkpoint.
        """
        flagged = partial_df.withColumn(
            "_is_last", lead(_RANGE).over(self._window()).isNull()
        )
        last_rows = collect_set(when(col("_is_last"), struct(_RANGE, name)))
        checkpointed, totals = checkpoint_measured(flagged, map_from_entries(last_rows))
        offsets = accumulate(
            (totals.get(i) or 0 for i in range(self._range_count)), initial=0
        )
        offset = _array_literal(
            list(map(str, offsets)), checkpointed.schema[name].dataType
        )[col(_RANGE)]
        return checkpointed.withColumn(name, col(name) + offset).drop(
            "_is_last", _RANGE
        )

    def _placed(self) -> DataFrame:
        """Return the rows partitioned so that range i is in partition i."""
        if self._is_placed:
            return self._rows
        return self._rows.repartitionById(self._range_count, _RANGE)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._within, _RANGE).orderBy(*self._order)


def with_random_row_number(df: DataFrame, key: str, seed: int, name: str) -> DataFrame:
    """Add a 1-based row number, ordered by a hash of the unique `key`.

    Hashes are uniformly distributed, so equal-width hash ranges can be used without sampling.
    """
    key_hash = random_long(seed, "shuffle", key)
    num_ranges = get_shuffle_partitions(df.sparkSession)
    high_bits = shiftright(key_hash, 32) + 2**31
    ranged_df = df.withColumn(
        _RANGE, shiftright(high_bits * num_ranges, 32).cast("int")
    )
    return OrderedRows(ranged_df, [key_hash, key], (), array(), num_ranges).numbered(
        name
    )


def _select_range_bounds(sample: DataFrame, num_ranges: int) -> list[str]:
    """Return up to `num_ranges - 1` sampled keys as sorted range boundaries, encoded as JSON.

    Unusually long keys are downsampled in proportion to their length, which also bounds the
    sample's size in bytes.
    """
    keys = col("keys")

    def is_boundary(_: Column, index: Column) -> Column:
        ranges_per_key = lit(num_ranges) / (F.size(keys) + 1)
        return floor((index + 1) * ranges_per_key) > floor(index * ranges_per_key)

    keep_probability = _USUAL_KEY_BYTES / octet_length(to_json("key"))
    downsampled = sample.where(
        random_bernoulli(keep_probability, DEFAULT_SEED, "long keys", "key")
    )
    sorted_keys = downsampled.agg(sort_array(collect_list("key")).alias("keys"))
    bounds = transform(F.filter(keys, is_boundary), lambda bound: to_json(bound))
    return sorted_keys.select(bounds).first()[0]


def _array_literal(values: list[str], kind: DataType) -> Column:
    return from_json(lit(f"[{','.join(values)}]"), ArrayType(kind))


def _with_range_id(
    df: DataFrame, key: Column, ends: list[str], kind: DataType
) -> DataFrame:
    """Add a range id, the number of boundaries in `ends` below the row's key, by binary search.

    Each search step is a separate projection, which keeps the search in generated code. A step
    embeds only the boundaries it can compare against, so each appears in the plan once.
    """
    range_id = col(_RANGE)
    df = df.withColumns({"_key": key, _RANGE: lit(0)})
    for bit in reversed(range(len(ends).bit_length())):
        midpoints = _array_literal(ends[2**bit - 1 :: 2 ** (bit + 1)], kind)
        is_above_midpoint = get(midpoints, shiftright(range_id, bit + 1)) < col("_key")
        df = df.withColumn(
            _RANGE, range_id + when(is_above_midpoint, 2**bit).otherwise(0)
        )
    return df.drop("_key")
