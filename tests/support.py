"""Helpers for building small inputs and comparing results."""

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import Mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from camtally.model import DETECTION_SCHEMA
from camtally.statements import result_statements

LOCATION_SCHEMA = "geographical_location_oid bigint, geographical_location string"
NARROW_SCHEMA = (
    "geographical_location_oid bigint, detection_oid bigint, item_name string"
)
UPDATE_SCHEMA = f"update_oid bigint, {LOCATION_SCHEMA}, is_removed boolean, timestamp_effective bigint"
CAMERA_SCHEMA = (
    "camera_oid bigint, camera_name string, geographical_location_oid bigint"
)

NEW_YEAR_MS = 1_704_067_200_000


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DETECTION_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`. Detection rows are (location, camera, id, item, time)."""
    return spark.createDataFrame(arrow_table(rows, schema))


def write_file(
    path: Path, rows: Iterable[tuple], schema: str = DETECTION_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first and floats used only as tie-breakers."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, value) for value in values]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def rows_in_file_order(directory: Path) -> list[dict]:
    files = sorted(directory.glob("*.parquet"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.sql(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    connection = connect(data_dir)
    return connection.sql(statement).fetchall()


def deduplicated_rows(data_dir: str) -> list[tuple]:
    return sql_rows(data_dir, result_statements()["dedup_by_key"])


def by_key(rows: Iterable[tuple]) -> dict:
    """Map each row's leading columns to its last value, asserting that the keys are unique."""
    rows = list(rows)
    values = {tuple(row[:-1]): row[-1] for row in rows}
    assert len(values) == len(rows)
    return values


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_concurrently(
    task: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run `task` to completion for each name, concurrently because small jobs mostly wait."""
    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(task, name) for name in names}


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def session_without_checkpoints(master: str, conf_value: str | None = None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = conf_value
    return session


def exact_page_rank(edges: list[tuple]) -> dict[int, float]:
    """Compute PageRank for (source, target, weight) edges, using enough iterations to converge."""
    if not edges:
        return {}
    edge_array = np.array(edges)
    nodes, endpoints = np.unique(edge_array[:, :2], return_inverse=True)
    (sources, targets), weights = endpoints.reshape(-1, 2).T, edge_array[:, 2]
    out_weights = np.bincount(sources, weights, len(nodes))
    scores = np.ones(len(nodes))
    for _ in range(250):
        contributions = np.bincount(
            targets, scores[sources] * weights / out_weights[sources], len(nodes)
        )
        scores = 0.15 + 0.85 * (
            contributions + scores[out_weights == 0].sum() / len(nodes)
        )
    return dict(zip(nodes.tolist(), scores.tolist()))


@contextmanager
def stopping_at(folder_pattern: str) -> Iterator[None]:
    """Fail a matching write, leaving data but no _SUCCESS marker, and expect the block to raise."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path, *args, **kwargs):
        if not re.search(f"{folder_pattern}[^/]*$", path):
            return original_write(writer, path, *args, **kwargs)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        original_write(writer, path, *args, **kwargs)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-11))
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_statement(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    connection = connect(data_dir)
    expected = pa.table(connection.sql(statement))
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )
