"""A blocked Bloom filter stored as a DataFrame, so it can scale beyond a single machine.

Each id sets eight bits in one 256-bit block (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). The filter is built with an aggregation and probed with a
join on the block index. The false positive rate is about 0.5%.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
)

from camtally.functions.draws import DEFAULT_SEED, random_int_below, random_long

_BITS_PER_ID = 12
_WORDS = ["word_0", "word_1", "word_2", "word_3"]
_BLOCK = "block"
_BLOCK_COUNT = "block_count"


def build_filter(df: DataFrame, id_col: str, capacity: int) -> DataFrame:
    """Build a filter on the integer `id_col`, sized for `capacity` ids. Omit empty blocks."""
    block_count = max(1, math.ceil(capacity * _BITS_PER_ID / (64 * len(_WORDS))))
    return (
        df.groupBy(_block_index(id_col, block_count))
        .agg(*(bit_or(mask).alias(word) for word, mask in _masks(id_col).items()))
        .withColumn(_BLOCK_COUNT, lit(block_count).cast("bigint"))
    )


def probe_filter(
    ids: DataFrame, id_col: str, blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` to distinct `ids`. It is false only for ids not in the filter."""
    first_block = blocks.select(_BLOCK_COUNT).first()
    if first_block is None:
        return ids.withColumn(output_col, lit(False))
    has_bits = (
        col(word).bitwiseAND(mask) == mask for word, mask in _masks(id_col).items()
    )
    may_contain = coalesce(reduce(and_, has_bits), lit(False))
    probes = ids.select("*", _block_index(id_col, first_block[_BLOCK_COUNT]))
    return probes.join(blocks, _BLOCK, "left").select(
        *ids.columns, may_contain.alias(output_col)
    )


def _block_index(id_col: str, block_count: int) -> Column:
    key = col(id_col).cast("bigint")
    return random_int_below(block_count, DEFAULT_SEED, "filter block", key).alias(
        _BLOCK
    )


def _masks(id_col: str) -> dict[str, Column]:
    """Return a bitmask per word, setting two positions taken from 6-bit slices of one hash."""
    hashed = random_long(DEFAULT_SEED, "filter bits", col(id_col).cast("bigint"))

    def make_mask(slice_index: int) -> Column:
        bit_position = (
            shiftrightunsigned(hashed, 6 * slice_index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

    return {
        word: make_mask(2 * i).bitwiseOR(make_mask(2 * i + 1))
        for i, word in enumerate(_WORDS)
    }
