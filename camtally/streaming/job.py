"""Shared source, checkpoint and startup logic for streaming jobs."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from camtally.sources.batch_log import BatchLog
from camtally.sources.folders import is_folder
from camtally.sources.ledger import FileLedger
from camtally.sources.tables import require_schema

# State without a watermark outgrows the heap, so use RocksDB with changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a query temporarily changes the session config, so only one may start at a time.
_STARTING = threading.Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and results in `folder`."""

    input_schema: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._landed = BatchLog(spark, f"{folder}/landing", self.input_schema)
        self._landing = f"{folder}/landing/*"

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def start(
        self,
        landing_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a query on `landing_path`, triggered every `interval` or else by `availableNow`."""
        reader = self.spark.readStream.schema(self.input_schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(reader.parquet(landing_path)).trigger(**trigger)
        with _STARTING, _state_defaults(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, landing_path: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(landing_path, files_per_batch=files_per_batch).awaitTermination()

    def replay(self, table: str, num_batches: int = 3) -> DataFrame:
        """Stream the Parquet `table` in `num_batches` micro-batches and return the result.

        A folder is streamed in place, and later runs pick up only new files. A single-file table
        cannot grow, so it is split into files in the job's landing folder, and later runs fail if
        it has been replaced.
        """
        df = self._read_stored(table)
        if self._landed.labels() or not is_folder(self.spark, table):
            FileLedger(self.spark, self.folder, table).require_unchanged()
            num_files = num_batches * self.spark.sparkContext.defaultParallelism
            self._landed.append(df, "pieces", rows_per_file=df.count() // num_files + 1)
            table = self._landing
            df = self._landed.read(["pieces"])
        self.catch_up(
            table, files_per_batch=math.ceil(len(df.inputFiles()) / num_batches)
        )
        return self.result()

    def _read_stored(self, table: str) -> DataFrame:
        df = self.spark.read.parquet(table)
        require_schema(df, self.input_schema)
        return df


def batch_label(batch_id: int) -> str:
    """Return the label that makes a micro-batch's writes idempotent on retry."""
    return f"batch-{batch_id}"


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts."""
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_DEFAULTS.items()
    }
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
