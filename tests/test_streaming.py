"""Tests for streaming jobs: late data, varying batch boundaries, failures and batch retries."""

import random
import re
import shutil

import pyarrow.parquet as pq
import pytest

from camtally import jobs
from camtally.functions.epoch import DAY_MS, HOUR_MS
from camtally.model import DETECTION_SCHEMA, INBOX_SCHEMA
from camtally.operators import joins
from camtally.sources.ledger import InputChangedError
from camtally.sources.tables import read_table
from camtally.statements import result_statements
from camtally.streaming.dedup import ResendFilter, DetectionDeduplicator
from camtally.streaming.report import LiveReport
from camtally.streaming.routing import InboxRouter
from camtally.streaming.sessions import CameraSessions
from camtally.streaming.tallies import HourlyCounts, PairFirstLastSeen, TrendingItems
from tests.support import (
    NEW_YEAR_MS,
    assert_matches_statement,
    create_df,
    explain_plan,
    collect_sorted,
    run_concurrently,
    sql_rows,
    stopping_at,
    write_file,
)

STREAMING_JOBS = [name for name in jobs.JOBS if name.startswith("stream_")]


def deliveries(data_dir, table, num_batches, by=None):
    """Split the table's rows into `num_batches` batches, shuffled or sorted on the `by` columns."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(3).shuffle(rows)
    rows.sort(key=lambda row: [row[column] for column in by or []])
    rows = [tuple(row.values()) for row in rows]
    return [
        rows[len(rows) * n // num_batches : len(rows) * (n + 1) // num_batches]
        for n in range(num_batches)
    ]


def ingest_rows(job, tmp_path, rows):
    landing_dir = tmp_path / "landing"
    write_file(
        landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
        rows,
        job.input_schema,
    )
    job.catch_up(str(landing_dir))


def ingest_with_lost_commit(job, tmp_path, batches):
    """Ingest three batches, simulating a crash between the second batch's writes and its commit."""
    ingest_rows(job, tmp_path, batches[0])
    ingest_rows(job, tmp_path, batches[1])
    for name in ("1", ".1.crc"):
        (tmp_path / "job" / "checkpoint" / "commits" / name).unlink()
    ingest_rows(job, tmp_path, batches[2])


@pytest.mark.parametrize(
    "job_class, table, name",
    [
        (HourlyCounts, "detections", "stream_hourly_counts"),
        (PairFirstLastSeen, "detections", "stream_pair_register"),
        (CameraSessions, "detections", "stream_camera_sessions"),
        (TrendingItems, "detection_inbox", "stream_sliding_top_items"),
    ],
)
def test_handles_out_of_order_rows_and_batch_retry(
    spark, awkward_dir, tmp_path, job_class, table, name
):
    job = job_class(spark, str(tmp_path / "job"))
    ingest_with_lost_commit(job, tmp_path, deliveries(awkward_dir, table, 3))
    assert_matches_statement(job.result(), awkward_dir, result_statements()[name])


def test_live_report_recovers_from_failure_between_writes(spark, awkward_dir, tmp_path):
    job = LiveReport(
        spark, str(tmp_path / "job"), read_table(spark, awkward_dir, "geo_locations")
    )
    first_batch, second_batch, third_batch = deliveries(
        awkward_dir, "detection_inbox", 3
    )
    ingest_rows(job, tmp_path, first_batch)
    published_rows = collect_sorted(job.result())
    with stopping_at("counts/.*batch-1"):
        ingest_rows(job, tmp_path, second_batch)
    assert published_rows and collect_sorted(job.result()) == published_rows
    ingest_rows(job, tmp_path, third_batch)
    statement = result_statements()["stream_top_items_report"]
    assert_matches_statement(job.result(), awkward_dir, statement)


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_routes_every_row_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    job = InboxRouter(
        spark, str(tmp_path / "job"), read_table(spark, awkward_dir, "geo_locations")
    )
    ingest_with_lost_commit(
        job, tmp_path, deliveries(awkward_dir, "detection_inbox", 3)
    )
    inbox_df = read_table(spark, awkward_dir, "detection_inbox")
    assert collect_sorted(job.result().select(*inbox_df.columns)) == collect_sorted(
        inbox_df
    )
    assert len(list((tmp_path / "job" / "routes").glob("route=*"))) == 4
    routed_df = job.result().select(
        "delivery_oid", "route", "delay_ms", "geographical_location"
    )
    assert_matches_statement(
        routed_df, awkward_dir, result_statements()["stream_inbox_routing"]
    )


def test_stream_dedup_emits_one_input_row_per_id(spark, data_dir):
    output_rows = collect_sorted(jobs.stream_dedup(spark, data_dir))
    input_rows = set(sql_rows(data_dir, "FROM detections"))
    assert set(output_rows) <= input_rows
    assert sorted(row[2] for row in output_rows) == sorted(
        {row[2] for row in input_rows}
    )


def test_emitted_rows_are_never_retracted_or_duplicated(spark, tmp_path):
    job = DetectionDeduplicator(spark, str(tmp_path / "job"))
    cat = (1, 1, 10, "cat", 9)
    dog = (1, 1, 11, None, 9)
    owl = (1, 1, 12, "owl", 9)
    batches = [[cat, cat], [(1, 1, 10, "bus", 1), dog], [(2, 2, 11, "van", -5), owl]]
    ingest_with_lost_commit(job, tmp_path, batches)
    assert collect_sorted(job.result()) == [cat, dog, owl]


@pytest.mark.parametrize("write", ["passed/.*batch-1", "memory/1"])
def test_resends_are_deduplicated_across_batches_and_failures(
    spark, awkward_dir, tmp_path, write
):
    job = ResendFilter(spark, str(tmp_path / "job"))
    batches = deliveries(awkward_dir, "detection_inbox", 3, by=["timestamp_received"])
    ingest_rows(job, tmp_path, batches[0])
    with stopping_at(write):
        ingest_rows(job, tmp_path, batches[1])
    ingest_rows(job, tmp_path, [])
    ingest_rows(job, tmp_path, batches[2])
    assert_matches_statement(
        job.result(), awkward_dir, result_statements()["stream_dedup_recent"]
    )


def test_dedup_state_expires_after_one_hour_of_inactivity(spark, tmp_path):
    job = ResendFilter(spark, str(tmp_path / "job"))
    ingest_rows(
        job, tmp_path, [(1, 1, 0, 1, 1, 10, "cat", 0), (2, 1, 1, 1, 1, 11, "cat", 0)]
    )
    ingest_rows(job, tmp_path, [(3, 1, HOUR_MS + 1, 1, 1, 12, "cat", 0)])
    assert collect_sorted(job.remembered_after(1)) == [(11, 1), (12, HOUR_MS + 1)]


def test_late_row_merges_two_sessions_despite_failure(spark, tmp_path):
    job = CameraSessions(spark, str(tmp_path / "job"))
    initial_rows = [
        (1, 7, 1, "cat", 0),
        (1, 7, 2, "cat", 120_000),
        (1, 7, 3, "dog", 120_001),
    ]
    ingest_rows(job, tmp_path, [*initial_rows, (1, 7, 4, None, 180_002)])
    assert job.result().count() == 3
    with stopping_at("sessions/.*batch-1"):
        ingest_rows(job, tmp_path, [(1, 7, 5, "owl", 60_000)])
    job.catch_up(str(tmp_path / "landing"))
    assert collect_sorted(job.result()) == [
        (7, 0, 120_001, 4, 3),
        (7, 180_002, 180_002, 1, 0),
    ]
    assert job.sessions.written_by("batch-1").count() == 2
    assert collect_sorted(job.items.read()) == [
        (0, 7, 0, item) for item in ("cat", "dog", "owl")
    ]


def test_sessions_merge_across_midnight_and_prune_partitions_by_day(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("camtally.sources.upsert_table.MERGE_EVERY", 2)
    job = CameraSessions(spark, str(tmp_path / "job"))
    midnight = NEW_YEAR_MS + 9 * DAY_MS
    ingest_rows(
        job,
        tmp_path,
        [(1, 7, 1, "cat", NEW_YEAR_MS + day * DAY_MS) for day in range(5)],
    )
    ingest_rows(
        job,
        tmp_path,
        [(1, 7, 2, "dog", midnight - 70_000), (1, 7, 3, "owl", midnight + 30_000)],
    )
    ingest_rows(job, tmp_path, [(1, 7, 4, "dog", midnight - 20_000)])
    ingest_rows(job, tmp_path, [(1, 7, 5, "bus", midnight + 80_000)])
    assert collect_sorted(job.result())[5:] == [
        (7, midnight - 70_000, midnight + 80_000, 4, 3)
    ]
    assert job.items.versions().where(f"span_start = {midnight + 30_000}").isEmpty()

    distant_days_df = create_df(
        spark, [(1, 7, 6, "cat", HOUR_MS), (1, 7, 7, "cat", midnight + HOUR_MS)]
    )
    plan = explain_plan(job.sessions_near(distant_days_df))
    filters = re.findall(r"PartitionFilters: .*?IN \((.*?)\)", plan)
    assert {frozenset(days.split(",")) for days in filters} == {
        frozenset(["0", "19732"])
    }


def assert_incremental_results(spark, awkward_dir, tmp_path, job_name):
    statement = result_statements().get(
        job_name, "SELECT DISTINCT detection_oid FROM detections"
    )
    table, schema, sort_columns = "detections", DETECTION_SCHEMA, None
    if "detection_inbox" in statement:
        table, schema, sort_columns = (
            "detection_inbox",
            INBOX_SCHEMA,
            ["timestamp_received"],
        )
    input_dir = shutil.copytree(
        awkward_dir, tmp_path / "in", ignore=lambda *_: [f"{table}.parquet"]
    )
    for i, rows in enumerate(deliveries(awkward_dir, table, 4, sort_columns)):
        write_file(input_dir / f"{table}.parquet" / f"part {i}.parquet", rows, schema)
        result_df = jobs.JOBS[job_name](spark, input_dir, tmp_path / "job")
        result_df = (
            result_df.select("detection_oid")
            if job_name == "stream_dedup"
            else result_df
        )
        assert_matches_statement(result_df, input_dir, statement)


@pytest.fixture(scope="module")
def reruns(spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")
    return run_concurrently(
        lambda name: assert_incremental_results(spark, awkward_dir, root / name, name),
        STREAMING_JOBS,
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_rerun_processes_new_files_exactly_once(reruns, name):
    reruns[name].result()


@pytest.mark.parametrize("job_class", [TrendingItems, ResendFilter])
def test_rejects_overwritten_input_file(spark, tmp_path, job_class):
    job = job_class(spark, str(tmp_path / "job"))
    row = (1, 1, 0, 1, 1, 10, "cat", 0)
    job.replay(write_file(tmp_path / "inbox.parquet", [row], INBOX_SCHEMA))
    with pytest.raises(InputChangedError):
        job.replay(write_file(tmp_path / "inbox.parquet", [row, row], INBOX_SCHEMA))


def test_resend_filter_rejects_out_of_order_deliveries(spark, tmp_path):
    job = ResendFilter(spark, str(tmp_path / "job"))
    inbox_dir = tmp_path / "inbox"
    write_file(inbox_dir / "a.parquet", [(2, 1, 6, 1, 1, 10, "cat", 0)], INBOX_SCHEMA)
    job.replay(str(inbox_dir))
    write_file(inbox_dir / "b.parquet", [(1, 1, 5, 1, 1, 10, "cat", 0)], INBOX_SCHEMA)
    with pytest.raises(InputChangedError, match="after later ones"):
        job.replay(str(inbox_dir))


def test_resend_filter_breaks_received_timestamp_ties_across_batches(spark, tmp_path):
    job = ResendFilter(spark, str(tmp_path / "job"))
    for delivery_id, received_ts, expected_id in [
        (9, 5, 9),
        (3, 5, 3),
        (7, 5, 3),
        (1, 6, 3),
    ]:
        ingest_rows(job, tmp_path, [(delivery_id, 1, received_ts, 1, 1, 10, "cat", 0)])
        assert [row.delivery_oid for row in job.result().collect()] == [expected_id]
    assert spark.read.parquet(f"{tmp_path}/job/passed/*").count() == 1


@pytest.mark.parametrize("files", [1, 6])
def test_replay_uses_multiple_batches_and_is_idempotent(spark, tmp_path, files):
    for i in range(files):
        rows = [(1, 7, ts, "cat", ts) for ts in range(i, 60, files)]
        table_path = tmp_path / "in" / "detections.parquet"
        write_file(table_path if files == 1 else table_path / f"{i}.parquet", rows)
    for _ in range(2):
        result_df = jobs.stream_pair_register(spark, tmp_path / "in", tmp_path / "job")
        assert collect_sorted(result_df) == [(1, "cat", 0, 7, 59, 7, 60)]
    assert len(PairFirstLastSeen(spark, str(tmp_path / "job")).table.labels()) == 3
    assert (tmp_path / "job" / "landing").exists() == (files == 1)


def test_running_query_ingests_new_files_and_preserves_session_conf(spark, tmp_path):
    original_conf = dict(spark.conf.getAll)
    job = ResendFilter(spark, str(tmp_path / "job"))
    (tmp_path / "landing").mkdir()
    query = job.start(
        str(tmp_path / "landing"), interval="100 milliseconds", files_per_batch=1
    )
    try:
        for i in (1, 2):
            file = tmp_path / f"{i}.parquet"
            write_file(file, [(i, 1, i, 1, 1, i, "cat", 0)], INBOX_SCHEMA)
            (tmp_path / "landing" / file.name).hardlink_to(file)
            query.processAllAvailable()
            assert job.result().count() == i
    finally:
        query.stop()
    assert dict(spark.conf.getAll) == original_conf
