"""Persistent tables of deduplicated detections and their counts, updated incrementally."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    raise_error,
    struct,
    when,
)

from camtally.functions.epoch import utc_date
from camtally.model import (
    CAMERA,
    COUNT,
    DATE,
    DETECTION,
    DETECTION_SCHEMA,
    ITEM,
    LOCATION,
    PAIR,
    DEDUP_ORDER,
    TIME,
)
from camtally.session import get_shuffle_partitions
from camtally.sources.tables import require_schema
from camtally.sources.upsert_table import STORED, UpsertTable
from camtally.sources.workspace import checkpoint

INITIAL_LOAD = "start"

# Each load that shares a scan of the stored detections adds a branch to the query plans.
LOADS_PER_SCAN = 8

FIRST_LOAD = "first_load"
LAST_LOAD = "last_load"
PREVIOUS_VALUES = "displaced"
COUNT_CHANGE = "count_change"

_VALUE_SCHEMA = f"{TIME} bigint, {LOCATION} bigint, {ITEM} string, {CAMERA} bigint"
_STORE_SCHEMA = (
    f"{DETECTION} bigint NOT NULL, {_VALUE_SCHEMA}, {FIRST_LOAD} string, {LAST_LOAD} string, "
    f"{PREVIOUS_VALUES} struct<{_VALUE_SCHEMA}>"
)
_COUNT_SCHEMA = f"{LOCATION} bigint, {ITEM} string, {COUNT} bigint, {COUNT_CHANGE} bigint, {LAST_LOAD} string"


class DetectionStore:
    """Deduplicated detections, keeping the row that sorts first by `DEDUP_ORDER` for each ID.

    Each row also records the load that inserted its ID, the load that last wrote it, and its
    previous values. This allows counts to be updated from a load's changes alone.

    The store is bucketed by ID, so only incoming rows are shuffled. `buckets` defaults to the
    session's number of shuffle partitions; 0 disables bucketing.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        buckets = get_shuffle_partitions(spark) if buckets is None else buckets
        self.table = UpsertTable(
            spark, folder, _STORE_SCHEMA, [DETECTION], [PREVIOUS_VALUES], buckets
        )

    def merge(self, detections: DataFrame, load_id: str) -> None:
        """Upsert rows that are new or sort before the stored row. Skip loads already merged."""
        require_schema(detections, DETECTION_SCHEMA)
        required_id = coalesce(DETECTION, raise_error("a stored detection needs an id"))
        incoming = detections.select(
            required_id.alias(DETECTION), struct(*DEDUP_ORDER).alias("offer")
        )
        stored = col(STORED)
        old_values = when(
            stored.isNotNull(), struct(*(stored[c].alias(c) for c in DEDUP_ORDER))
        )
        changes = (
            self.table.compare(incoming, F.min("offer").alias("offer"))
            .where(stored.isNull() | (col("offer") < old_values))
            .select(
                DETECTION,
                "offer.*",
                coalesce(stored[FIRST_LOAD], lit(load_id)).alias(FIRST_LOAD),
                lit(load_id).alias(LAST_LOAD),
                old_values.alias(PREVIOUS_VALUES),
            )
        )
        self.table.upsert(changes, load_id)


class RunningCounts:
    """Unique detection counts per pair, or per date and pair, across all applied loads.

    A load updates the detections first and then the counts. If a run is interrupted between the
    two steps, the next call completes the count update.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        daily: bool = False,
        buckets: int | None = None,
    ):
        self._keys = [DATE, *PAIR] if daily else [*PAIR]
        self.detections = DetectionStore(spark, f"{folder}/detections", buckets)
        self.table = UpsertTable(
            spark,
            f"{folder}/counts",
            f"{DATE} date, {_COUNT_SCHEMA}" if daily else _COUNT_SCHEMA,
            self._keys,
            notes=[COUNT_CHANGE, LAST_LOAD],
            partition_by=DATE if daily else None,
        )

    def apply(self, detections: DataFrame, load_id: str) -> None:
        """Update the counts with a load of valid `detections`, unless it was already applied."""
        self.detections.merge(detections, load_id)
        applied = set(self.applied_loads())
        for merged_load in self.detections.table.labels():
            if merged_load not in applied:
                self.table.upsert(self._recount(merged_load), merged_load)

    def apply_all(self, loads: Mapping[str, DataFrame]) -> None:
        """Apply loads in order, scanning the stored detections once per `LOADS_PER_SCAN` loads."""
        applied = set(self.applied_loads())
        pending = [load_id for load_id in loads if load_id not in applied]
        for offset in range(0, len(pending), LOADS_PER_SCAN):
            chunk = pending[offset : offset + LOADS_PER_SCAN]
            ids = reduce(
                DataFrame.union, (loads[load_id].select(DETECTION) for load_id in chunk)
            )
            with self.detections.table.prefetching(ids):
                for load_id in chunk:
                    self.apply(loads[load_id], load_id)

    def applied_loads(self) -> list[str]:
        """Return the IDs of the loads included in the counts, oldest first."""
        return self.table.labels()

    def changed_by(self, *load_ids: str) -> DataFrame:
        """Return the new value (possibly 0) and delta of each count changed by the given loads."""
        return self.history(*load_ids).drop(LAST_LOAD)

    def history(self, *load_ids: str) -> DataFrame:
        """Return the same rows as `changed_by`, with the ID of the load that made each change."""
        return self.table.written_by(*load_ids)

    def current(self, dates: DataFrame | None = None) -> DataFrame:
        """Return the current positive counts, reading only the partitions for `dates` if given."""
        return self.table.latest(self.table.versions(dates)).where(col(COUNT) > 0)

    def _recount(self, load_id: str) -> DataFrame:
        """Compute updated counts: +1 for each row the load wrote, -1 for each row it replaced."""
        new_and_old = array(struct(*DEDUP_ORDER), col(PREVIOUS_VALUES))
        deltas = (
            self.detections.table.written_by(load_id)
            .select(posexplode(new_and_old).alias("at", "values"))
            .where(col("values").isNotNull())
            .select(
                "values.*", when(col("at") == 0, 1).otherwise(-1).alias(COUNT_CHANGE)
            )
            .withColumn(DATE, utc_date(TIME))
            .groupBy(*self._keys)
            .agg(F.sum(COUNT_CHANGE).alias(COUNT_CHANGE))
            .where(col(COUNT_CHANGE) != 0)
        )
        compared = self.table.compare(
            checkpoint(deltas), F.sum(COUNT_CHANGE).alias(COUNT_CHANGE)
        )
        old_count = coalesce(col(STORED)[COUNT], lit(0))
        return compared.withColumns(
            {COUNT: old_count + col(COUNT_CHANGE), LAST_LOAD: lit(load_id)}
        )
