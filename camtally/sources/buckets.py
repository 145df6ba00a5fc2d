"""Bucketed Parquet I/O, which avoids a shuffle when joining on the bucket keys.

Spark reads bucketing metadata only from its catalog, so a folder is temporarily registered as an
external table to write it or plan its scan. Dropping the table leaves the files in place.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from camtally.sources.folders import qualify_path


def write_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    keys: Sequence[str],
    buckets: int,
) -> None:
    """Write Parquet bucketed and sorted by `keys`. Input should already be partitioned to match."""
    with _temporary_table(spark) as table:
        writer.bucketBy(buckets, *keys).sortBy(*keys)
        writer.saveAsTable(table, "parquet", path=qualify_path(spark, folder))


def read_bucketed(
    spark: SparkSession,
    schema: StructType,
    folder: str,
    keys: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read a bucketed folder. `keys` and `buckets` must match those used to write it."""
    location = qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table = f"camtally_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
