"""Helpers for applying vectorized functions to a text column in blocks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from camtally.llm.documents import sanitized_text

BLOCK_BYTES = 2**19

# Per-row overhead: a row needs working memory even if its text is empty.
ROW_BYTES = 512

BlockFunction = Callable[[pa.Array], pa.Array]


def block_slices(*columns: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split rows into blocks of at most `block_bytes`, not counting each block's last row."""
    lengths = (pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns)
    row_sizes = sum(lengths, ROW_BYTES)
    block_ids = (np.cumsum(row_sizes) - row_sizes) // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(row_sizes)]))


def map_texts(
    make_block_fn: Callable[[], BlockFunction],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute a column of `return_type` from the text column with an Arrow UDF.

    Each task calls `make_block_fn` once to get a function that maps a block of texts to one result
    per text. That function may keep a cache across blocks.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = make_block_fn()
        for texts in batches:
            for block in block_slices(texts, block_bytes=block_bytes):
                yield block_fn(texts[block])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitized_text()
    )


def cache_per_worker(
    spark: SparkSession, make_block_fn: Callable[[], BlockFunction]
) -> Callable[[], BlockFunction]:
    """Reuse one block function, and its cache, across consecutive tasks on a Python worker.

    The function is stored in the worker's copy of an empty broadcast variable, which Spark evicts
    when the worker runs unrelated tasks. A new worker starts with a cold cache.
    """
    worker_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> BlockFunction:
        if not worker_cache.value:
            worker_cache.value.append(make_block_fn())
        return worker_cache.value[0]

    return get_or_create


def make_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
