"""A keyed merge-on-read Parquet table that supports upserts without rewriting unchanged rows."""

import itertools
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from camtally.operators.dedup import max_row_per_key
from camtally.operators.joins import join_on
from camtally.sources.batch_log import BatchLog
from camtally.sources.workspace import materialize

STORED = "stored"

# Tiered compaction keeps reads fast: this many upserts are merged into one batch, then this many
# merged batches, and so on. Each row is rewritten only a few times, and the first upsert never is.
MERGE_EVERY = 8

# Lookups of up to this many keys use predicate pushdown to skip non-matching files and pages.
_SMALL_KEY_SET_LIMIT = 1000

_VERSION = "_version"
_MERGED_LABEL_PATTERN = re.compile(r"merged-(\d+)-to-\d+")


class UpsertTable:
    """A table stored in `folder`, with one current row per value of `keys`.

    Each upsert is one batch of a `BatchLog`, and a key's current row is the one in its latest
    batch. The `notes` columns hold change metadata and are returned only by `written_by`.

    With `buckets`, the large batches (the initial and compacted ones) are bucketed by key. Lookups
    of any size then avoid shuffling them, provided the schema declares the keys NOT NULL.
    With `partition_by`, which must be one of the keys, lookups read only the matching partitions.

    A row whose boolean `removed` column is true is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        notes: Sequence[str] = (),
        buckets: int = 0,
        partition_by: str | None = None,
        removed: str | None = None,
    ):
        self._log = BatchLog(spark, folder, schema, keys, partition_by)
        self._partition_by = partition_by
        self._removed = removed
        self._buckets = buckets
        self._keys = keys
        self._columns = [name for name in self._log.schema.names if name not in notes]
        self._prefetched: tuple[DataFrame, int] | None = None

    def labels(self) -> list[str]:
        """Return the labels of committed upserts, oldest first."""
        return [
            label
            for label in self._log.labels()
            if not _MERGED_LABEL_PATTERN.fullmatch(label)
        ]

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert `df`, which must be unique by key. Skip it if `label` was already applied."""
        self._log.append(df, label, buckets=0 if self.labels() else self._buckets)
        self._merge_if_due()

    def written_by(self, *labels: str) -> DataFrame:
        """Return the rows written by the given committed upserts."""
        return self._log.read(labels)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.latest(self.versions())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df`, whose columns are a subset of the keys."""
        return self.latest(self._versions_of(keys_df))

    def compare(self, incoming_df: DataFrame, agg_expr: Column) -> DataFrame:
        """Aggregate `incoming_df` by key with `agg_expr` and attach each key's current row.

        The current row is returned in the `STORED` struct, which is null for new keys.
        """
        value_columns = [name for name in self._columns if name not in self._keys]
        stored_df = self._versions_of(incoming_df.select(*self._keys)).select(
            *self._keys, struct(_VERSION, *value_columns).alias(STORED)
        )
        combined_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)
        return combined_df.groupBy(*self._keys).agg(
            agg_expr, F.max(STORED).alias(STORED)
        )

    @contextmanager
    def prefetching(self, keys_df: DataFrame) -> Iterator[None]:
        """Prefetch the rows matching `keys_df` in a single table scan.

        Within the context, `lookup` and `compare` must use only keys in `keys_df`.
        """
        self._prefetched = materialize(self.lookup(keys_df)), len(self.labels())
        try:
            yield
        finally:
            self._prefetched = None

    def versions(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return current and superseded row versions, to be filtered and passed to `latest`.

        Files that cannot contain a match for `keys_df` are pruned.
        """
        batches = [self.written_by(label) for label in self._live_batches()]
        versions = self._stack(batches or [self.written_by()])
        return (
            versions
            if keys_df is None or not batches
            else self._pruned(versions, keys_df)
        )

    def latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest row for each key in `versions`, excluding deleted keys."""
        latest_df = self._newest(versions)
        return (
            latest_df.where(~col(self._removed)).drop(self._removed)
            if self._removed
            else latest_df
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        if len(self.labels()) > 1:
            versions = max_row_per_key(versions, self._keys, [_VERSION])
        return versions.drop(_VERSION)

    def _pruned(self, versions: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prune the scan by partition, or by key for small key sets.

        Collecting partition values is safe: they are no more numerous than the folders Spark lists.
        """
        if self._partition_by in keys_df.columns:
            column = self._partition_by
            partitions_df = keys_df.select(self._partition_by).distinct()
            return versions.where(
                col(column).isin([value for (value,) in partitions_df.collect()])
            )
        if self._buckets and keys_df.columns == [*self._keys[:1]]:
            key_values = [key for (key,) in keys_df.take(_SMALL_KEY_SET_LIMIT + 1)]
            if len(key_values) <= _SMALL_KEY_SET_LIMIT:
                return versions.where(col(self._keys[0]).isin(key_values))
        return versions

    def _versions_of(self, keys_df: DataFrame) -> DataFrame:
        if self._prefetched is None:
            versions = self.versions(keys_df)
        else:
            prefetched_df, upserts_at_prefetch = self._prefetched
            if self._removed:
                prefetched_df = prefetched_df.withColumn(self._removed, lit(False))
            versions = self._stack(
                [
                    prefetched_df,
                    *map(self.written_by, self.labels()[upserts_at_prefetch:]),
                ]
            )
        has_nullable_keys = any(
            self._log.schema[key].nullable for key in keys_df.columns
        )
        join_fn = join_on if has_nullable_keys else DataFrame.join
        return join_fn(versions, keys_df.distinct(), keys_df.columns, "left_semi")

    def _stack(self, batches_oldest_first: list[DataFrame]) -> DataFrame:
        versioned_batches = (
            batch_df.select(*self._columns, lit(version).alias(_VERSION))
            for version, batch_df in enumerate(batches_oldest_first)
        )
        return reduce(DataFrame.union, versioned_batches)

    def _live_batches(self) -> dict[str, int]:
        """Map each batch not superseded by compaction to the index of its oldest upsert."""
        live_batches, upsert_counter = {}, itertools.count()
        for label in self._log.labels():
            merged_match = _MERGED_LABEL_PATTERN.fullmatch(label)
            oldest_index = (
                int(merged_match[1]) if merged_match else next(upsert_counter)
            )
            live_batches = {
                batch: start
                for batch, start in live_batches.items()
                if start < oldest_index
            }
            live_batches[label] = oldest_index
        return live_batches

    def _merge_if_due(self) -> None:
        newest_index, span = len(self.labels()) - 1, 1
        while newest_index and newest_index % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        oldest_index = newest_index - span + 1
        live_batches = self._live_batches()
        to_compact = [
            batch for batch, start in live_batches.items() if start >= oldest_index
        ]
        if len(to_compact) > 1:
            latest_df = self._newest(
                self._stack([self.written_by(batch) for batch in to_compact])
            )
            if self._removed:
                latest_df = self._without_spent_removals(
                    latest_df, self.written_by(*live_batches.keys() - to_compact)
                )
            compacted_df = self.written_by().unionByName(
                latest_df, allowMissingColumns=True
            )
            self._log.append(
                compacted_df,
                f"merged-{oldest_index}-to-{newest_index}",
                buckets=self._buckets,
            )

    def _without_spent_removals(self, df: DataFrame, older_df: DataFrame) -> DataFrame:
        """Drop tombstones whose keys do not appear in any older batch."""
        tombstones = df.where(col(self._removed))
        older_keys_df = self._pruned(older_df, tombstones.select(*self._keys)).select(
            *self._keys
        )
        retained_tombstones = join_on(
            tombstones, older_keys_df, self._keys, "left_semi"
        )
        return df.where(~col(self._removed)).union(retained_tombstones)
