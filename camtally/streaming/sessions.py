"""Incremental sessionization of camera activity, with support for out-of-order rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from camtally.functions.epoch import DAY_MS, MINUTE_MS, time_bucket_index
from camtally.model import CAMERA, DETECTION_SCHEMA, ITEM, ROWS, TIME
from camtally.operators.joins import join_on
from camtally.operators.spans import (
    END,
    RUN_START,
    SLOT,
    START,
    gapless_slot,
    slot_spans,
    with_run_start,
)
from camtally.sources.sinks import resolve_output_folder
from camtally.sources.tables import table_path
from camtally.sources.upsert_table import UpsertTable
from camtally.sources.workspace import checkpoint
from camtally.streaming.job import StreamJob, batch_label

_DAY = "day"
_ITEMS = "item_count"
_ABSORBED = "is_absorbed"


class CameraSessions(StreamJob):
    """Groups each camera's rows into sessions with gaps of at most `max_gap_ms`.

    Spark's session windows either drop late rows or rewrite every session in every batch. This job
    upserts only the affected sessions and writes tombstones for those merged into an earlier one.
    A session's distinct items are stored as rows in a second table, so their number is unbounded.

    Both tables are partitioned by day, and a batch reads only the relevant partitions. A session
    is stored in the partition of every day it spans, and its items in that of its start day.
    """

    input_schema = DETECTION_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, max_gap_ms: int = MINUTE_MS):
        super().__init__(spark, folder)
        self._max_gap_ms = max_gap_ms

        def create_table(name: str, extra_schema: str, *extra_keys: str) -> UpsertTable:
            key_schema = f"{_DAY} bigint, {CAMERA} bigint, {START} bigint"
            schema_and_keys = f"{key_schema}, {extra_schema}, {_ABSORBED} boolean", [
                _DAY,
                CAMERA,
                START,
                *extra_keys,
            ]
            path = f"{folder}/{name}"
            return UpsertTable(
                spark, path, *schema_and_keys, partition_by=_DAY, removed=_ABSORBED
            )

        self.sessions = create_table(
            "sessions", f"{END} bigint, {ROWS} bigint, {_ITEMS} bigint"
        )
        self.items = create_table("items", f"{ITEM} string", ITEM)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(CAMERA, TIME, ITEM).writeStream.foreachBatch(
            self._absorb
        )

    def result(self) -> DataFrame:
        sessions = self.sessions.read().where(col(_DAY) == _day_of(START)).drop(_DAY)
        return sessions.withColumnsRenamed({START: "session_start", END: "session_end"})

    def sessions_near(self, df: DataFrame) -> DataFrame:
        """Return stored sessions within `max_gap_ms` of each camera's daily time range in `df`."""
        time_ranges = checkpoint(
            df.groupBy(CAMERA, _day_of(TIME))
            .agg(
                (F.min(TIME) - self._max_gap_ms).alias("from"),
                (F.max(TIME) + self._max_gap_ms).alias("to"),
            )
            .select(CAMERA, "from", "to", _explode_days("from", "to"))
        )

        # A session's end time never decreases, so if any version overlaps, the latest does too.
        overlaps_range = (col(END) >= col("from")) & (col(START) <= col("to"))
        versions = self.sessions.versions(time_ranges)
        overlapping = join_on(
            versions, time_ranges, [CAMERA, _DAY], "left_semi", overlaps_range
        )
        return self.sessions.latest(overlapping).drop(_DAY).distinct()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert items before sessions, because writing the sessions commits the batch."""
        label = batch_label(batch_id)
        if label not in self.sessions.labels():
            spans = checkpoint(self._touched_spans(batch_df))
            self.items.upsert(self._session_items(batch_df, spans), label)
            items = self.items.written_by(label).where(~col(_ABSORBED))
            self.sessions.upsert(self._session_rows(spans, items), label)

    def _touched_spans(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's spans and affected stored sessions with their merged session start."""
        stored = self.sessions_near(batch_df).drop(_ITEMS)
        incoming = slot_spans(batch_df, [CAMERA], self._max_gap_ms)
        spans = incoming.unionByName(stored, allowMissingColumns=True)
        window_spec = Window.partitionBy(CAMERA, RUN_START)
        return (
            with_run_start(spans, [CAMERA], self._max_gap_ms)
            .withColumn("new_spans", count(SLOT).over(window_spec))
            .where(col("new_spans") > 0)
            .drop("new_spans")
        )

    def _session_items(self, batch_df: DataFrame, spans: DataFrame) -> DataFrame:
        """Return the distinct items of the affected sessions, keyed by the new session start.

        Items whose session start changed also get a tombstone for the old key.
        """
        incoming = (
            batch_df.where(col(ITEM).isNotNull())
            .select(CAMERA, gapless_slot(self._max_gap_ms), ITEM)
            .distinct()
            .join(spans, [CAMERA, SLOT])
        )
        affected = spans.where(col(SLOT).isNull()).withColumn(_DAY, _day_of(START))
        stored = self.items.versions(affected).join(affected, [_DAY, CAMERA, START])
        columns = CAMERA, col(RUN_START).alias(START), ITEM, lit(False).alias(_ABSORBED)
        current = incoming.select(*columns).union(stored.select(*columns))
        rekeyed = stored.where(col(START) != col(RUN_START))
        tombstones = rekeyed.select(CAMERA, START, ITEM, lit(True))
        return current.union(tombstones).distinct().withColumn(_DAY, _day_of(START))

    def _session_rows(self, spans: DataFrame, items: DataFrame) -> DataFrame:
        """Return the updated sessions and a tombstone for each session merged into another."""
        current = (
            spans.select(CAMERA, col(RUN_START).alias(START), END, ROWS)
            .unionByName(items.select(CAMERA, START, lit(1).alias("item")), True)
            .groupBy(CAMERA, START)
            .agg(
                F.max(END).alias(END),
                F.sum(ROWS).alias(ROWS),
                count("item").alias(_ITEMS),
            )
            .withColumn(_ABSORBED, lit(False))
        )
        superseded = spans.where(col(SLOT).isNull() & (col(START) != col(RUN_START)))
        tombstones = superseded.select(CAMERA, START, END, lit(True).alias(_ABSORBED))
        sessions = current.unionByName(tombstones, allowMissingColumns=True)
        return sessions.select("*", _explode_days(START, END))


def _day_of(time_col: str) -> Column:
    return time_bucket_index(time_col, DAY_MS)


def _explode_days(start_col: str, end_col: str) -> Column:
    return explode(sequence(_day_of(start_col), _day_of(end_col))).alias(_DAY)


def stream_camera_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the detections and return each camera's activity sessions."""
    job = CameraSessions(spark, resolve_output_folder(spark, output, data_dir))
    return job.replay(table_path(data_dir, "detections"))
