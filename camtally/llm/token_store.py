"""ORC storage for token ids that a training job can read by stripe or by document.

Each file in `ids` is one shard holding a sorted range of document ids. ORC stores the token ids
with integer run-length encoding, in independently readable stripes. Each row group in a stripe
has an index entry with min/max `doc_id` statistics and a Bloom filter, so a document lookup can
skip all other files, stripes and row groups.

The small `shards` table holds the global token offset of each shard. It is written last, so it
also serves as the store's completion marker.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)

from camtally.llm.arrays import Ragged, sizes_to_offsets
from camtally.llm.blocks import block_slices, cache_per_worker
from camtally.llm.byte_encoder import ByteEncoder, require_byte_level
from camtally.llm.documents import DOC_ID, TEXT, sanitized_text
from camtally.llm.tokenizer_files import read_definition

_ENCODED_SCHEMA = "doc_id long, start_in_shard long, n_tokens long, ids array<int>"
_BLOCK_BYTES = 2**21


@dataclass(frozen=True)
class OrcLayout:
    """ORC stripe size, row index stride, Bloom filter false positive rate and compression."""

    stripe_bytes: int = 32 * 2**20
    rows_per_index_entry: int = 1000
    bloom_error_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return options for Spark's ORC writer. Format 0.12 enables run-length encoding v2."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "SPEED",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(
                min(self.rows_per_index_entry, 10_000)
            ),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": DOC_ID,
            "orc.bloom.filter.fpp": str(self.bloom_error_rate),
        }


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    eos_id: int = 0,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each row's text, append `eos_id`, and write a new store to `store_dir`.

    `tokenizer_path` must point to a byte-level BPE definition. Across files in name order, rows
    are sorted by ascending `doc_id` (nulls last), then by text hash. Duplicate rows are kept.
    Null or empty text produces only `eos_id`. Other columns are dropped.
    """
    definition = read_definition(tokenizer_path)
    require_byte_level(definition)
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(ByteEncoder, definition, eos_id)
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tokens_written = get_encoder(), 0
        for batch in batches:
            for block in block_slices(batch[TEXT], block_bytes=_BLOCK_BYTES):
                token_ids = encode(batch[TEXT][block])
                offsets = tokens_written + token_ids.offsets.to_numpy().astype(np.int64)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        DOC_ID: batch[DOC_ID][block],
                        "start_in_shard": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": token_ids,
                    }
                )

    # The input partition id is the last sort key, so range partitioning can split duplicate rows.
    sort_keys = col(DOC_ID).asc_nulls_last(), "digest", "origin"
    (
        docs.select(
            col(DOC_ID).cast("long").alias(DOC_ID), sanitized_text().alias(TEXT)
        )
        .withColumns({"digest": xxhash64(TEXT), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(DOC_ID, TEXT)
        .mapInArrow(encode_shard, _ENCODED_SCHEMA)
        .withColumn("shard", spark_partition_id())
        .write.options(**layout.options())
        .orc(f"{store_dir}/ids")
    )

    # One row per file keeps both this unpartitioned window and the read-side broadcast small.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sizes = (
        _rows(docs.sparkSession, store_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = coalesce(F.sum("size").over(preceding_shards), lit(0))
    sizes.withColumn("shard_start", shard_start).write.orc(f"{store_dir}/shards")


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a token store, optionally filtered to `doc_ids`.

    Returns `doc_id`, `start` (the row's global token offset), `n_tokens`, `ids` and `shard`.
    """
    df = _rows(spark, store_dir)
    shards = spark.read.schema("shard int, shard_start long").orc(f"{store_dir}/shards")
    if doc_ids is not None:
        df = df.where(col(DOC_ID).isin(list(doc_ids)))
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    return df.join(broadcast(shards), "shard").select(
        DOC_ID, start, "n_tokens", "ids", "shard"
    )


def ids_checksum(token_ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of a token id array encoded as little-endian 32-bit integers."""

    def compute_checksums(column: pa.Array) -> pa.Array:
        values = column.flatten().to_numpy().astype("<i4", copy=False)
        rows = Ragged(values, sizes_to_offsets(column.value_lengths().to_numpy()))
        return pa.array([zlib.crc32(rows[i]) for i in range(len(rows))], pa.int64())

    return arrow_udf(compute_checksums, "long")(token_ids)


def _rows(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").orc(f"{store_dir}/ids")
