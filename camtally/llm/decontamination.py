"""Detect benchmark contamination in documents using MinHash containment search.

As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and each partition derives its
own collision probability and number of MinHash functions from the containment threshold. A short
item barely affects the MinHash signature of a long document, so signatures are computed per
document segment, with the segment size chosen per partition. Items that share a MinHash value with
a segment become candidates, and are verified by computing exact containment in the full document.

The corpus is never shuffled. The benchmark is sent to the tasks in size-bounded chunks, and the
corpus is scanned once per chunk.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, md5, octet_length, size

from camtally.llm.arrays import (
    Ragged,
    find_sorted,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)
from camtally.llm.blocks import make_list_array, map_texts, make_struct_array
from camtally.llm.documents import DOC_ID, TEXT, pack_rows, unpack_rows, sanitized_text
from camtally.llm.words import GAP, LETTER, CharClassifier, letters_and_digits
from camtally.operators.ordering import OrderedRows
from camtally.sources.workspace import checkpoint, checkpoint_measured, materialize

ITEM_ID = "item_id"

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, shared_shingles: long, item_shingles: long>>"
)
_SEGMENTS_PER_BOUND = 2
_FILTER_BITS = 22
_ITEM_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for the containment search.

    An item matches a document that contains at least a `threshold` fraction of its distinct
    shingles. `miss_rate` bounds the false negative probability for an item at the threshold.
    `part_bytes` limits the size of a benchmark chunk; its index is about four times as large.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    part_bytes: int = 16 * 2**20

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                f"shares must lie between 0 and 1, and shingles need a word: {self}"
            )

    def functions_for(self, min_item_size: int, segment_size: int) -> int:
        """Return the number of MinHash functions a partition needs to meet `miss_rate`.

        A function collides if the item's minimum-hash shingle is in the document and is also the
        minimum of its segment. This holds wherever the item's shingles occur in the document.
        """
        collision_prob = self.threshold * min_item_size / (min_item_size + segment_size)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return one row per match between a `docs` row and a `benchmark` item (`item_id`, `text`).

    The output has `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and their ratio,
    `containment`. Words are lowercased runs of letters and digits. Texts shorter than one shingle,
    including null and empty ones, never match on either side. Duplicate benchmark rows count once,
    and null ids are reported as null.
    """
    match_dfs = (
        docs.select(DOC_ID, inline(matches))
        for matches in _iter_match_columns(benchmark, config)
    )
    containment = col("shared_shingles") / col("item_shingles")
    return reduce(DataFrame.union, match_dfs).withColumn("containment", containment)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the rows matched by `find_benchmark_items`, leaving the rest unchanged."""
    for chunk_idx, matches in enumerate(_iter_match_columns(benchmark, config)):
        # Materialize between chunks so that a task never holds two indexes at once.
        packed_df = pack_rows(materialize(docs) if chunk_idx else docs, matches=matches)
        docs = unpack_rows(packed_df.where(size("matches") == 0))
    return docs


def _iter_match_columns(
    benchmark: DataFrame, config: ContainmentConfig
) -> Iterator[Column]:
    """Yield one column per benchmark chunk, listing each document's matches in that chunk."""
    for chunk_df in _parts(benchmark, config.part_bytes):
        index = BenchmarkIndex(chunk_df.select(ITEM_ID, TEXT).toArrow(), config)
        yield map_texts(index.start_task, _MATCHES_SCHEMA)


def _parts(benchmark: DataFrame, chunk_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into chunks of at most `chunk_bytes` plus one item."""
    items = benchmark.select(
        col(ITEM_ID).cast("long").alias(ITEM_ID), sanitized_text().alias(TEXT)
    )
    item_bytes = octet_length(TEXT) + _ITEM_OVERHEAD_BYTES
    items, total_bytes = checkpoint_measured(items.distinct(), F.sum(item_bytes))
    if (total_bytes or 0) <= chunk_bytes:
        return [items]
    offsets_df = checkpoint(
        OrderedRows.of(items, [ITEM_ID, md5(TEXT)]).summed("end", item_bytes)
    )
    chunk_idx = floor((col("end") - 1) / chunk_bytes)
    return [
        offsets_df.where(chunk_idx == i)
        for i in range(math.ceil(total_bytes / chunk_bytes))
    ]


def _classify_alphanumeric(char: str) -> int:
    return GAP if letters_and_digits(char) == GAP else LETTER


def _hash_shingles(
    texts: pa.Array, classifier: CharClassifier, shingle_words: int
) -> Ragged:
    return classifier.words(pc.utf8_lower(texts)).hashes().windows(shingle_words)


def _minhash_permute(shingles: np.ndarray, seed: int) -> np.ndarray:
    """Apply the MinHash function for `seed`. Shingles must be well-mixed odd 32-bit integers."""
    return shingles * _to_odd_uint32(mix64(np.array([seed + 1], np.uint64)))


def _to_odd_uint32(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32) | np.uint32(1)


def _filter_slots(minhashes: np.ndarray) -> np.ndarray:
    return (minhashes >> np.uint32(1)) & np.uint32(2**_FILTER_BITS - 1)


class _SizePartition:
    """LSH index of the items whose shingle count is in `(upper_bound / 2, upper_bound]`.

    Items are bucketed by MinHash function and hash value.
    """

    def __init__(
        self,
        items: np.ndarray,
        shingles: Ragged,
        upper_bound: int,
        config: ContainmentConfig,
    ):
        self.segment = _SEGMENTS_PER_BOUND * upper_bound
        self.functions = config.functions_for(int(shingles.sizes().min()), self.segment)
        hashes = _to_odd_uint32(shingles.values)
        starts = shingles.offsets[:-1]
        minhashes = np.stack(
            [
                np.minimum.reduceat(_minhash_permute(hashes, seed), starts)
                for seed in range(self.functions)
            ]
        )
        self._may_exist = np.zeros(2**_FILTER_BITS, bool)
        self._may_exist[_filter_slots(minhashes)] = True

        keys = (np.arange(self.functions)[:, None] << 32 | minhashes).ravel()
        self._keys, bucket_sizes = np.unique(keys, return_counts=True)
        self._buckets = Ragged(
            items[np.argsort(keys) % len(items)], sizes_to_offsets(bucket_sizes)
        )

    def collisions(self, minhashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the colliding segments and buckets for a (function, segment) MinHash matrix."""
        minhashes = minhashes[: self.functions]
        seeds, segments = np.nonzero(self._may_exist.take(_filter_slots(minhashes)))
        buckets = find_sorted(self._keys, seeds << 32 | minhashes[seeds, segments])
        return segments[buckets >= 0], buckets[buckets >= 0]

    def items_in(self, buckets: np.ndarray) -> np.ndarray:
        """Return the concatenated items of the given buckets."""
        return self._buckets.take(buckets).values


class BenchmarkIndex:
    """Index of one benchmark chunk: its size partitions, plus shingles for exact verification."""

    def __init__(self, items: pa.Table, config: ContainmentConfig):
        self._search = config
        self._ids = items[ITEM_ID].combine_chunks()
        texts = items[TEXT].combine_chunks()
        self._items, _ = _hash_shingles(
            texts, CharClassifier(_classify_alphanumeric), config.shingle_words
        ).tallied()
        nonempty_items = np.flatnonzero(self._items.sizes()).astype(np.int32)
        upper_bounds = 2 ** np.ceil(
            np.log2(self._items.sizes()[nonempty_items])
        ).astype(int)
        self._partitions = []
        for upper_bound in np.unique(upper_bounds).tolist():
            partition_items = nonempty_items[upper_bounds == upper_bound]
            shingles = self._items.take(partition_items)
            self._partitions.append(
                _SizePartition(partition_items, shingles, upper_bound, config)
            )

    def start_task(self):
        """Return a function that lists the matches for each text in a block."""
        classifier = CharClassifier(_classify_alphanumeric)
        return lambda texts: self._matches(
            _hash_shingles(texts, classifier, self._search.shingle_words)
        )

    def _matches(self, doc_shingles: Ragged) -> pa.Array:
        match_arrays = [np.zeros((3, 0), np.int64)]
        for row, items in self._candidates(doc_shingles):
            item_shingles = self._items.take(items)
            is_shared = (
                find_sorted(np.sort(doc_shingles[row]), item_shingles.values) >= 0
            )
            shared_counts = Ragged(is_shared, item_shingles.offsets).sums()
            is_contained = (
                shared_counts / item_shingles.sizes() >= self._search.threshold
            )
            match_arrays.append(
                np.stack([np.full(len(items), row), items, shared_counts])[
                    :, is_contained
                ]
            )

        rows, items, shared_counts = np.concatenate(match_arrays, axis=1)
        matches = make_struct_array(
            item_id=self._ids.take(items),
            shared_shingles=shared_counts,
            item_shingles=self._items.sizes()[items],
        )
        return make_list_array(
            matches, np.searchsorted(rows, np.arange(len(doc_shingles) + 1))
        )

    def _candidates(self, doc_shingles: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row index and distinct candidate items of each document with a bucket hit.

        Items generated from the same template collide in the same buckets. Buckets are expanded
        one document at a time, once each, so candidates never use more memory than the index.
        """
        hits = list(self._buckets_hit(doc_shingles))
        for row in np.flatnonzero(sum(buckets.sizes() for _, buckets in hits)):
            items = [partition.items_in(buckets[row]) for partition, buckets in hits]
            yield row, np.unique(np.concatenate(items))

    def _buckets_hit(
        self, doc_shingles: Ragged
    ) -> Iterator[tuple[_SizePartition, Ragged]]:
        """Yield each partition with its distinct bucket hits per document.

        Only the shortest segments are hashed. Their MinHashes are merged for longer segments.
        """
        if not self._partitions or not len(doc_shingles.values):
            return
        hashes, prev_starts = _to_odd_uint32(doc_shingles.values), _segment_starts(
            doc_shingles, self._partitions[0]
        )
        seeds = range(max(partition.functions for partition in self._partitions))
        minhashes = np.stack(
            [
                np.minimum.reduceat(_minhash_permute(hashes, seed), prev_starts)
                for seed in seeds
            ]
        )
        for partition in self._partitions:
            starts = _segment_starts(doc_shingles, partition)
            if len(starts) < len(prev_starts):
                minhashes = np.minimum.reduceat(
                    minhashes, np.searchsorted(prev_starts, starts), axis=1
                )
                prev_starts = starts
            segments, buckets = partition.collisions(minhashes)
            rows = np.searchsorted(doc_shingles.offsets, starts[segments], "right") - 1
            rows, buckets = np.divmod(np.unique(rows << 32 | buckets), 2**32)
            yield partition, Ragged(
                buckets, np.searchsorted(rows, np.arange(len(doc_shingles) + 1))
            )


def _segment_starts(doc_shingles: Ragged, partition: _SizePartition) -> np.ndarray:
    n_segments = -(-doc_shingles.sizes() // partition.segment)
    return np.repeat(
        doc_shingles.offsets[:-1], n_segments
    ) + partition.segment * concat_ranges(0, n_segments)
