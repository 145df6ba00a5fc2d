"""Test the command-line interface."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from camtally import cli
from camtally.session import build_session
from camtally.sources.tables import SchemaError
from tests.support import rows_in_file_order, session_without_checkpoints


@pytest.fixture
def stop(spark, monkeypatch):
    """Patch the CLI to use the shared test session and return its mocked `stop` method."""
    monkeypatch.setattr(cli, "build_session", lambda environment: spark)
    monkeypatch.setattr(spark, "stop", Mock())
    return spark.stop


def report_arguments(data_dir, output_dir):
    return [
        *("report", "--detections", f"{data_dir}/detections.parquet"),
        *(
            "--locations",
            f"{data_dir}/geo_locations.parquet",
            "--output",
            str(output_dir),
        ),
    ]


def test_report_runs_in_subprocess(awkward_dir, tmp_path):
    command = [
        *(sys.executable, "-m", "camtally", "report", "--env", "local", "--top_x", "3"),
        *(
            "--file1",
            f"{awkward_dir}/detections.parquet",
            "--output_path",
            str(tmp_path),
        ),
        *("--file2", f"{awkward_dir}/geo_locations.parquet"),
    ]
    subprocess.run(command, cwd=Path(cli.__file__).parents[1], check=True, timeout=300)
    assert [row["item_rank"] for row in rows_in_file_order(tmp_path)] == [1, 2, 3]


def test_per_location_report_with_renamed_column(stop, awkward_dir, tmp_path):
    options = ["--top-x", "1", "--per-location", "--role", "report_rank=place"]
    cli.main(report_arguments(awkward_dir, tmp_path) + options)
    rows = rows_in_file_order(tmp_path)
    assert len(rows) > 1 and {row["place"] for row in rows} == {1}
    stop.assert_called_once()


def test_stops_session_after_failure(stop, awkward_dir, tmp_path):
    options = ["--top-x", "1", "--role", "item=absent"]
    with pytest.raises(SchemaError):
        cli.main(report_arguments(awkward_dir, tmp_path) + options)
    stop.assert_called_once()


@pytest.mark.parametrize(
    "options", [[], ["--top-x", "1", "--role", "colour=x"], ["--env", "moon"]]
)
def test_invalid_arguments_do_not_start_session(stop, tmp_path, options):
    with pytest.raises(SystemExit):
        cli.main(report_arguments(tmp_path, tmp_path) + options)
    stop.assert_not_called()


@pytest.mark.parametrize("job", ["top_x_global", "top_items_report"])
def test_runs_job_by_name(stop, awkward_dir, tmp_path, job):
    cli.main(
        [job, "--data-dir", awkward_dir, "--output", str(tmp_path), "--top-x", "4"]
    )
    assert len(rows_in_file_order(tmp_path)) == 4


def test_parses_job_options_by_declared_type(stop, awkward_dir, tmp_path):
    def run_job(job, *options):
        cli.main(
            [job, "--data-dir", awkward_dir, "--output", str(tmp_path / job), *options]
        )

    run_job("detection_retention", "--cut-off", "2100-01-01")
    assert not rows_in_file_order(tmp_path / "detection_retention" / "retained")
    run_job("inbox_merge", "--buckets", "3")
    assert list((tmp_path / "inbox_merge").glob("*-3-start"))


def test_production_session_defers_master_to_spark_submit(monkeypatch):
    monkeypatch.setattr(
        SparkSession.Builder, "getOrCreate", lambda builder: builder._options
    )
    prod_conf = build_session("prod")
    local_conf = build_session("local")
    assert "spark.master" not in prod_conf and local_conf["spark.master"] == "local[*]"
    assert "spark.sql.shuffle.partitions" not in prod_conf
    assert prod_conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_cluster_without_checkpoint_dir_fails_fast(monkeypatch, tmp_path):
    cluster_session = session_without_checkpoints("yarn")
    monkeypatch.setattr(cli, "build_session", {"prod": cluster_session}.get)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cli.main(
            report_arguments(tmp_path, tmp_path / "out")
            + ["--top-x", "1", "--env", "prod"]
        )
    cluster_session.read.parquet.assert_not_called()


def test_job_writes_both_summary_and_result(stop, awkward_dir, tmp_path):
    output_options = [
        "--output",
        str(tmp_path / "answer"),
        "--summary-dir",
        str(tmp_path / "summary"),
    ]
    cli.main(["seen_id_screen", "--data-dir", awkward_dir, *output_options])
    assert "maybe_seen" in rows_in_file_order(tmp_path / "answer")[0]
    assert "block" in rows_in_file_order(tmp_path / "summary")[0]
