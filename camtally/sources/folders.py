"""Path and folder utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified path for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def list_completed_subfolders(
    spark: SparkSession, folder: str, pattern: str
) -> list[str]:
    """Return the sorted names of matching subfolders that contain a `_SUCCESS` marker."""
    file_system, marker_glob = _resolve(spark, f"{folder}/{pattern}/_SUCCESS")
    markers = file_system.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path without a trailing slash."""
    return _resolve(spark, path)[1].toString().rstrip("/")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing folder."""
    file_system, resolved = _resolve(spark, path)
    return (
        file_system.exists(resolved)
        and file_system.getFileStatus(resolved).isDirectory()
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the absolute paths of the files and folders matching a glob pattern."""
    file_system, resolved = _resolve(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(resolved) or []
    ]


def delete_on_exit(spark: SparkSession, folder: str) -> None:
    """Mark a folder created by this application for deletion when the application exits."""
    file_system, resolved = _resolve(spark, folder)
    file_system.deleteOnExit(resolved)
