"""Publish results as Parquet folders."""

from pyspark.sql import DataFrame, SparkSession

from camtally.sources.folders import qualify_path, glob_paths
from camtally.sources.workspace import new_folder


def resolve_output_outside_tables(
    spark: SparkSession, output: str | None, *tables: str
) -> str:
    """Validate and return `output`, defaulting to a new path in the shared folder.

    Writes may overwrite the folder, so it must not equal, contain or be inside any of `tables`.
    """
    if output is None:
        return new_folder(spark, "output")
    target = qualify_path(spark, output)
    for table in tables:
        for source in {qualify_path(spark, table), *glob_paths(spark, table)}:
            if _is_subpath(source, target):
                raise ValueError(f"the output folder {output} holds the input {table}")
            if _is_subpath(target, source):
                raise ValueError(
                    f"the output folder {output} is part of the input {table}"
                )
    return str(output)


def resolve_output_folder(
    spark: SparkSession, output: str | None, data_dir: str
) -> str:
    """Like `resolve_output_outside_tables`, for any possible `<name>.parquet` in `data_dir`."""
    if output is None:
        return new_folder(spark, "output")
    target = qualify_path(spark, output)
    input_root = qualify_path(spark, data_dir)
    if _is_subpath(input_root, target):
        raise ValueError(f"the output folder {output} holds the input {data_dir}")
    if _is_subpath(target, input_root) and target[len(input_root) :].split("/")[
        1
    ].endswith(".parquet"):
        raise ValueError(
            f"the output folder {output} is in or named like the input in {data_dir}"
        )
    return str(output)


def publish(df: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite `folder` with `df` and return a DataFrame backed by the written files."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(folder, partitionBy=partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return stored_df if partition_by is None else stored_df.select(*df.columns)


def replace_partitions(df: DataFrame, folder: str, partition_by: str) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder, partitionBy=partition_by)


def _is_subpath(path: str, folder: str) -> bool:
    return f"{path}/".startswith(f"{folder}/")
