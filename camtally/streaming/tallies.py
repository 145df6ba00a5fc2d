"""Streaming aggregations. Spark manages the state, and each batch upserts its changed groups."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from camtally.functions.epoch import HOUR_MS, MINUTE_MS, time_bucket_start
from camtally.model import (
    CAMERA,
    DETECTION,
    DETECTION_SCHEMA,
    INBOX_SCHEMA,
    ITEM,
    LOCATION,
    PAIR,
    RANK,
    ROWS,
    TIME,
)
from camtally.operators.counting import count_by
from camtally.operators.ranking import count_desc_order, top_n_per_group
from camtally.sources.sinks import resolve_output_folder
from camtally.sources.tables import table_path
from camtally.sources.upsert_table import UpsertTable
from camtally.sources.workspace import checkpoint
from camtally.streaming.dedup import deduplicate_stream
from camtally.streaming.job import StreamJob, batch_label

_HOUR = "hour_start"
_WINDOW = "window_start"
_IDS = "id_count"


class StreamingAggregation(StreamJob):
    """Base class for streaming aggregations that upsert their results into a table."""

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", self.schema, self.keys)

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the input stream."""

    def rows_to_store(self, changed: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch's changed groups."""
        return changed

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, changed: DataFrame, batch_id: int) -> None:
        if batch_label(batch_id) in self.table.labels():
            # Spark commits a batch's state only when its rows are consumed, even on replay.
            changed.write.format("noop").mode("overwrite").save()
        else:
            self.table.upsert(self.rows_to_store(changed), batch_label(batch_id))


class HourlyCounts(StreamingAggregation):
    """Row counts and exact distinct id counts per UTC hour and location."""

    input_schema = DETECTION_SCHEMA
    schema = f"{_HOUR} bigint, {LOCATION} bigint, {ROWS} bigint, {_IDS} bigint"
    keys = (_HOUR, LOCATION)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        detections = stream_df.select(
            time_bucket_start(TIME, HOUR_MS).alias(_HOUR), LOCATION, DETECTION
        )
        new_ids = deduplicate_stream(detections, detections.columns).withColumn(
            "is_new_id", lit(True)
        )
        return (
            new_ids.union(detections.withColumn("is_new_id", lit(False)))
            .groupBy(*self.keys)
            .agg(
                count_if(~col("is_new_id")).alias(ROWS),
                count_if("is_new_id").alias(_IDS),
            )
        )


class PairFirstLastSeen(StreamingAggregation):
    """Timestamp and camera of the first and last detection per location and item."""

    input_schema = DETECTION_SCHEMA
    schema = (
        f"{LOCATION} bigint, {ITEM} string, first_detected bigint, first_camera_oid bigint, "
        f"last_detected bigint, last_camera_oid bigint, {ROWS} bigint"
    )
    keys = PAIR

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        first = F.min(struct(TIME, CAMERA))
        last = F.max(struct(TIME, CAMERA))
        return stream_df.groupBy(*PAIR).agg(
            first[TIME].alias("first_detected"),
            first[CAMERA].alias("first_camera_oid"),
            last[TIME].alias("last_detected"),
            last[CAMERA].alias("last_camera_oid"),
            count("*").alias(ROWS),
        )


class TrendingItems(StreamingAggregation):
    """Top items by distinct id count over one-hour windows that slide every 15 minutes."""

    input_schema = INBOX_SCHEMA
    schema = f"{_WINDOW} bigint, {RANK} int, {ITEM} string, {_IDS} bigint"
    keys = (_WINDOW, RANK)

    length_ms = HOUR_MS
    slide_ms = 15 * MINUTE_MS
    top_x = 3

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        latest_start = time_bucket_start(TIME, self.slide_ms)
        window_starts = array(
            *(
                latest_start - offset
                for offset in range(0, self.length_ms, self.slide_ms)
            )
        )
        detections = stream_df.dropna(subset=[DETECTION, ITEM, TIME])
        windowed = detections.select(
            explode(window_starts).alias(_WINDOW), ITEM, DETECTION
        )
        return count_by(
            deduplicate_stream(windowed, windowed.columns), _WINDOW, ITEM, name=_IDS
        )

    def rows_to_store(self, changed: DataFrame) -> DataFrame:
        """Recompute the top items for each changed window.

        Counts never decrease, so only the previous top items and the changed items need ranking.
        """
        changed = checkpoint(changed)
        previous_top_items = self.table.lookup(changed.select(_WINDOW)).drop(RANK)
        candidates = previous_top_items.unionByName(changed)
        counts = candidates.groupBy(_WINDOW, ITEM).agg(F.max(_IDS).alias(_IDS))
        return top_n_per_group(
            counts, count_desc_order(ITEM, count=_IDS), self.top_x, [_WINDOW]
        )


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the detections into hourly counts per location, updating them as late rows arrive."""
    job = HourlyCounts(spark, resolve_output_folder(spark, output, data_dir))
    return job.replay(table_path(data_dir, "detections"))


def stream_pair_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the detections into a table of each pair's first and last detection."""
    job = PairFirstLastSeen(spark, resolve_output_folder(spark, output, data_dir))
    return job.replay(table_path(data_dir, "detections"))


def stream_sliding_top_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the inbox and return the top items per one-hour window, sliding every 15 minutes."""
    job = TrendingItems(spark, resolve_output_folder(spark, output, data_dir))
    return job.replay(table_path(data_dir, "detection_inbox"))
