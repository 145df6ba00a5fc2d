"""Read input tables and validate their schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from camtally.model import DETECTION_COLUMNS


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name`, which may be a Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw detections, including duplicates, in the standard column order."""
    return read_table(spark, data_dir, "detections").select(*DETECTION_COLUMNS)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `SchemaError` if `df` is missing any of `columns` (case-sensitive)."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"missing columns {missing}; the input has {df.columns}")


def require_schema(df: DataFrame, schema: str) -> None:
    """Raise `SchemaError` unless `df` has each column of the DDL `schema` with a matching type."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    require_columns(df, expected_types)
    mismatches = [
        f"{name} is {actual_type}, not {expected_types[name]}"
        for name, actual_type in df.dtypes
        if actual_type != expected_types.get(name, actual_type)
    ]
    if mismatches:
        raise SchemaError(f"wrong column types: {'; '.join(mismatches)}")
