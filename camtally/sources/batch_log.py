"""A crash-safe, append-only log of Parquet batches.

Each batch is written to a new numbered subfolder and is committed once Spark writes its
`_SUCCESS` marker. Committed batches are immutable. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from camtally.sources.buckets import read_bucketed, write_bucketed
from camtally.sources.folders import list_completed_subfolders


def new_label(prefix: str) -> str:
    """Generate a unique label for an idempotent batch, whose retries need not be detected."""
    return f"{prefix}-{uuid.uuid4().hex}"


class BatchLog:
    """A log of labelled batches in `folder` that share the DDL `schema`.

    Batch folders are named `<number>-<buckets>-<label>`, where `buckets` is 0 if unbucketed.
    Individual batches may be bucketed by `keys`. Alternatively, all batches may be partitioned
    by `partition_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._keys = keys
        self._partition_by = partition_by
        self._batches: dict[str, tuple[str, int]] = {}
        self._next_number = 0
        self.schema = StructType.fromDDL(schema)

    def labels(self) -> list[str]:
        """Return the labels of committed batches, oldest first, scanning only for new batches."""
        while names := list_completed_subfolders(
            self._spark, self._folder, self._unseen()
        ):
            for name in names:
                batch_number, buckets, label = name.split("-", 2)
                self._batches[label] = f"{self._folder}/{name}", int(buckets)
                self._next_number = int(batch_number) + 1
        return list(self._batches)

    def append(
        self, df: DataFrame, label: str, rows_per_file: int = 0, buckets: int = 0
    ) -> None:
        """Append a batch, overwriting any partial write of it. Skip it if already committed."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label consists of letters, digits, '_', '.' and '-': {label!r}"
            )
        if label in self.labels():
            return
        path = f"{self._folder}/{self._next_number:09d}-{buckets}-{label}"
        df = df.select(*self.schema.names)
        if self._partition_by:
            df = df.hint("rebalance", self._partition_by)
        writer = (df.repartition(buckets, *self._keys) if buckets else df).write
        writer.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if rows_per_file:
            writer.option("maxRecordsPerFile", rows_per_file)
        if buckets:
            write_bucketed(self._spark, writer, path, self._keys, buckets)
        else:
            writer.parquet(path, partitionBy=self._partition_by)

    def read(self, labels: Sequence[str]) -> DataFrame:
        """Read the committed batches with the given labels."""
        if not labels:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self._spark.range(0).select(*null_columns).limit(0)
        if any(label not in self._batches for label in labels):
            self.labels()
        paths, bucket_counts = zip(*(self._batches[label] for label in labels))
        if len(labels) == 1 and bucket_counts[0]:
            return read_bucketed(
                self._spark, self.schema, paths[0], self._keys, bucket_counts[0]
            )
        reader = self._spark.read.schema(self.schema)
        if self._partition_by:
            return reduce(DataFrame.union, map(reader.parquet, paths)).select(
                *self.schema.names
            )
        return reader.parquet(*paths)

    def _unseen(self) -> str:
        return f"{self._next_number:09d}-*" if self._batches else "[0-9]*-*"
