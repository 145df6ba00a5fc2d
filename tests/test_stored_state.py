"""Tests for stored tables and their jobs: idempotency, out-of-order loads and failure recovery."""

import re
import shutil
from contextlib import nullcontext
from datetime import date

import pytest
from pyspark.sql.functions import col

from camtally import jobs
from camtally.functions.epoch import DAY_MS
from camtally.model import DETECTION_SCHEMA
from camtally.plans.inbox.backfill import DailyReports
from camtally.plans.inbox.merge import merge_deliveries
from camtally.plans.inbox.store import INITIAL_LOAD, DetectionStore, RunningCounts
from camtally.plans.inbox.validation import validate_deliveries
from camtally.plans.locations.directory import LocationDirectory
from camtally.sources.ledger import InputChangedError
from camtally.sources.tables import SchemaError, read_detections, read_table
from camtally.sources.upsert_table import UpsertTable
from camtally.statements import result_statements
from tests.support import (
    LOCATION_SCHEMA,
    UPDATE_SCHEMA,
    assert_matches_statement,
    create_df,
    explain_plan,
    collect_sorted,
    stopping_at,
    without_broadcasts,
    write_file,
)

ENTRY_SCHEMA = "key string, value int"


def test_upsert_keeps_latest_value_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("camtally.sources.upsert_table.MERGE_EVERY", 2)
    table = UpsertTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
    loads = [
        ["a", "b", "z", None],
        ["a"],
        [],
        [None, "c"],
        ["a", "c"],
        ["b"],
        ["b"],
        ["a"],
    ]
    expected = {}
    for i, keys in enumerate(loads):
        table.upsert(
            create_df(spark, [(key, i) for key in keys], ENTRY_SCHEMA), f"load-{i}"
        )
        expected |= dict.fromkeys(keys, i)
        assert dict(table.read().collect()) == expected
    assert table.labels() == [f"load-{i}" for i in range(8)]
    assert collect_sorted(
        table.lookup(create_df(spark, [(None,), ("y",)], "key string"))
    ) == [(None, 3)]

    # Reads now scan load 0, compacted loads 1-4, compacted loads 5-6, and load 7.
    assert table.versions().count() == 4 + 3 + 1 + 1


def test_uncommitted_upsert_is_invisible_and_duplicate_label_is_skipped(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
    table.upsert(create_df(spark, [("a", 1)], ENTRY_SCHEMA), "first")
    with stopping_at("second"):
        table.upsert(create_df(spark, [("a", 2), ("b", 2)], ENTRY_SCHEMA), "second")
    assert collect_sorted(table.read()) == [("a", 1)]
    table.upsert(create_df(spark, [("a", 3)], ENTRY_SCHEMA), "second")
    table.upsert(create_df(spark, [("a", 4)], ENTRY_SCHEMA), "first")
    assert collect_sorted(table.read()) == [("a", 3)]


def test_interrupted_compaction_loses_no_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("camtally.sources.upsert_table.MERGE_EVERY", 2)
    table = UpsertTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
    for i in range(5):
        batch_df = create_df(spark, [("a", i), (str(i), i)], ENTRY_SCHEMA)
        with stopping_at("merged-") if i == 2 else nullcontext():
            table.upsert(batch_df, f"load-{i}")
        assert collect_sorted(table.read()) == [(str(n), n) for n in range(i + 1)] + [
            ("a", i)
        ]


def test_upsert_rejects_path_as_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        UpsertTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"]).upsert(
            create_df(spark, [], ENTRY_SCHEMA), "../x"
        )


def test_location_directory_handles_late_and_duplicate_updates(spark, tmp_path):
    directory = LocationDirectory(spark, str(tmp_path))
    directory.start_from(
        create_df(spark, [(1, "Old"), (2, "Gone"), (3, "Back")], LOCATION_SCHEMA)
    )
    newer_updates = [
        (5, 1, "New", False, 20),
        (6, 2, None, True, 20),
        (7, 3, " back ", False, 10),
    ]
    older_updates = [
        (8, 1, "Stale", False, 10),
        (9, 2, "Stale", False, 10),
        (4, 3, None, True, 10),
    ]
    for updates in (newer_updates, older_updates, newer_updates):
        directory.apply(create_df(spark, updates, UPDATE_SCHEMA))
        assert collect_sorted(directory.names()) == [(1, "New"), (3, " back ")]
    assert directory.table.written_by(directory.table.labels()[-1]).isEmpty()


def test_validation_accepts_or_quarantines_every_delivery_unchanged(
    spark, awkward_dir, tmp_path
):
    inbox_df = read_table(spark, awkward_dir, "detection_inbox")
    validate_deliveries(inbox_df, str(tmp_path))
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert accepted_df.columns == inbox_df.columns
    assert quarantined_df.select("outcome").distinct().count() == 5
    assert collect_sorted(
        accepted_df.union(quarantined_df.select(*inbox_df.columns))
    ) == collect_sorted(inbox_df)


def test_invalid_inbox_schema_fails_before_writing(spark, awkward_dir, tmp_path):
    inbox_df = read_table(spark, awkward_dir, "detection_inbox")
    wrong_type_df = inbox_df.withColumn(
        "detection_oid", col("detection_oid").cast("string")
    )
    for invalid_df in (inbox_df.drop("video_camera_oid"), wrong_type_df):
        with pytest.raises(SchemaError):
            validate_deliveries(invalid_df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_merge_is_independent_of_batch_order(spark, awkward_dir, tmp_path):
    inbox_df = read_table(spark, awkward_dir, "detection_inbox")
    store = DetectionStore(spark, str(tmp_path))
    store.merge(read_detections(spark, awkward_dir), INITIAL_LOAD)
    unmatched_rows = collect_sorted(
        store.table.read().join(inbox_df, "detection_oid", "left_anti")
    )
    merge_deliveries(store, inbox_df.where("batch_no > 0"))
    merge_deliveries(store, inbox_df.where("batch_no <= 0"))
    rerun_df = merge_deliveries(store, inbox_df)
    assert_matches_statement(rerun_df, awkward_dir, result_statements()["inbox_merge"])
    assert store.table.written_by(store.table.labels()[-1]).isEmpty()
    assert (
        collect_sorted(store.table.read().join(inbox_df, "detection_oid", "left_anti"))
        == unmatched_rows
    )


@pytest.mark.parametrize(
    "name, write",
    [
        ("inbox_merge", "inbox-"),
        ("incremental_pair_counts", "detections/.*batch-2"),
        ("incremental_pair_counts", "counts/.*batch-2"),
        ("daily_report_backfill", "counts/.*inbox-"),
        ("daily_report_backfill", "log/.*inbox-"),
    ],
)
def test_interrupted_job_recovers_on_rerun(spark, awkward_dir, tmp_path, name, write):
    job = getattr(jobs, name)
    with stopping_at(write):
        job(spark, awkward_dir, tmp_path)
    result_df = job(spark, awkward_dir, tmp_path)
    assert_matches_statement(result_df, awkward_dir, result_statements()[name])


@pytest.mark.parametrize("name", ["incremental_pair_counts", "stream_top_items_report"])
def test_bucketing_preserves_results_and_leaves_no_catalog_tables(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("camtally.sources.upsert_table.MERGE_EVERY", 2)
    result_df = getattr(jobs, name)(spark, awkward_dir, buckets=3)
    assert_matches_statement(result_df, awkward_dir, result_statements()[name])
    assert not spark.catalog.listTables()


@pytest.mark.parametrize("buckets, shuffled", [(0, 2), (4, 1), (None, 1)])
def test_large_lookup_does_not_shuffle_bucketed_store(
    spark, tmp_path, buckets, shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store_dir = str(tmp_path / "it's a store")
    store = DetectionStore(session, store_dir, buckets)
    store.merge(
        create_df(session, [(1, 1, i, "cat", 9) for i in range(50)]), INITIAL_LOAD
    )
    store.merge(create_df(session, [(1, 1, 7, "dog", 8)]), "monday")
    matched_df = DetectionStore(session, store_dir).table.lookup(
        session.range(5, 9).toDF("detection_oid")
    )
    assert (
        len(re.findall(r"Exchange.*\n.*Filter.*\n.*FileScan", explain_plan(matched_df)))
        == shuffled
    )
    assert [row[3] for row in collect_sorted(matched_df)] == [
        "cat",
        "cat",
        "dog",
        "cat",
    ]


def test_store_rejects_null_detection_id(spark, tmp_path):
    store = DetectionStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="needs an id"):
        store.merge(create_df(spark, [(1, 1, None, "cat", 9)]), INITIAL_LOAD)
    assert not store.table.labels()


def test_correction_updates_counts_exactly_once(spark, tmp_path):
    counts = RunningCounts(spark, str(tmp_path))
    counts.apply(
        create_df(spark, [(1, 1, 10, "cat", 5), (1, 1, 11, "dog", 5)]), INITIAL_LOAD
    )
    for _ in range(2):
        counts.apply(
            create_df(spark, [(1, 1, 10, "dog", 4), (1, 1, 11, "owl", 6)]), "monday"
        )
    assert counts.applied_loads() == [INITIAL_LOAD, "monday"]
    assert collect_sorted(counts.changed_by("monday")) == [
        (1, "cat", 0, -1),
        (1, "dog", 2, 1),
    ]
    assert collect_sorted(counts.current()) == [(1, "dog", 2)]


def test_counts_and_lookups_stay_correct_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("camtally.sources.upsert_table.MERGE_EVERY", 2)
    counts = RunningCounts(spark, str(tmp_path))
    initial_df = create_df(spark, [(1, 1, 10, "cat", 9), (1, 1, 11, "cat", 9)])
    counts.apply(initial_df, INITIAL_LOAD)
    corrected_ids_df = create_df(spark, [(10,)], "detection_oid bigint")
    with counts.detections.table.prefetching(corrected_ids_df):
        counts.apply(create_df(spark, [(1, 1, 10, "dog", 8)]), "monday")
        counts.apply(create_df(spark, [(1, 1, 10, "owl", 7)]), "tuesday")
        assert collect_sorted(
            counts.detections.table.lookup(corrected_ids_df).select("item_name")
        ) == [("owl",)]
    counts.apply(initial_df, "wednesday")
    assert collect_sorted(counts.current()) == [(1, "cat", 1), (1, "owl", 1)]


def test_corrections_propagate_across_shared_scans(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("camtally.plans.inbox.store.LOADS_PER_SCAN", 2)
    counts = RunningCounts(spark, str(tmp_path))
    timestamps = {"cat": 9, "dog": 8, "owl": 7}
    counts.apply_all(
        {
            item: create_df(spark, [(1, 1, 10, item, ts)])
            for item, ts in timestamps.items()
        }
    )
    assert counts.applied_loads() == list(timestamps)
    assert collect_sorted(counts.changed_by("owl")) == [
        (1, "dog", 0, -1),
        (1, "owl", 1, 1),
    ]


def test_backfill_rewrites_only_affected_partitions(spark, tmp_path):
    def list_partition_files(day):
        return set(
            (tmp_path / "reports" / f"report_date=1970-01-0{day + 1}").glob("*.parquet")
        )

    reports = DailyReports(spark, str(tmp_path))
    initial_rows = [(1, 1, day, "cat", day * DAY_MS + 9) for day in (1, 2, 3)]
    reports.apply(create_df(spark, initial_rows), INITIAL_LOAD)
    files_before = {day: list_partition_files(day) for day in (1, 2)}
    late_rows = [
        (1, 1, 1, "cat", DAY_MS),
        (1, 1, 9, "cat", 2 * DAY_MS),
        (1, 1, 3, "cat", 0),
    ]
    for label in ("late", "resent"):
        reports.apply(create_df(spark, late_rows), label)
        counts = {
            row.report_date.day - 1: row.detection_count
            for row in reports.read().collect()
        }
        assert counts == {0: 1, 1: 1, 2: 2}
    assert list_partition_files(1) == files_before[1]
    assert not list_partition_files(2) & files_before[2]
    assert {row.report_date.day - 1 for row in reports.revised().collect()} == {0, 2}

    # The partition that lost its only detection still exists but has no rows.
    assert spark.read.parquet(*map(str, list_partition_files(3))).isEmpty()


def test_lookup_avoids_store_shuffle_and_prunes_buckets(spark, tmp_path):
    session = without_broadcasts(spark)
    store = DetectionStore(session, str(tmp_path))
    store.merge(
        create_df(session, [(1, 1, i, "cat", 9) for i in range(50)]), INITIAL_LOAD
    )
    bulk_df, single_df = (
        store.table.lookup(session.range(n).toDF("detection_oid")) for n in (5000, 1)
    )
    assert not re.search(
        r"Exchange.*\n(.*Filter.*\n)?.*FileScan", explain_plan(bulk_df)
    )
    assert "SelectedBucketsCount: 1 out of 4" in explain_plan(single_df)
    assert (bulk_df.count(), single_df.count()) == (50, 1)


def test_daily_counts_prune_partitions_by_date(spark, tmp_path):
    counts = RunningCounts(spark, str(tmp_path), daily=True)
    counts.apply(
        create_df(spark, [(1, 1, day, "cat", day * DAY_MS) for day in range(3)]),
        "monday",
    )
    result_df = counts.current(
        create_df(spark, [(date(1970, 1, 2),)], "report_date date")
    )
    assert re.search(r"PartitionFilters: \[[^]]*1970-01-02", explain_plan(result_df))
    assert collect_sorted(result_df) == [(date(1970, 1, 2), 1, "cat", 1)]


@pytest.mark.parametrize(
    "name, table, row, schema",
    [
        ("inbox_merge", "detections", (1, 1, 1, "cat", 0), DETECTION_SCHEMA),
        (
            "incremental_pair_counts",
            "detections",
            (1, 1, 1, "cat", 0),
            DETECTION_SCHEMA,
        ),
        ("daily_report_backfill", "detections", (1, 1, 1, "cat", 0), DETECTION_SCHEMA),
        ("build_lookup", "geo_locations", (1, "Harbour"), LOCATION_SCHEMA),
    ],
)
def test_rejects_changed_initial_load_input(
    spark, empty_dir, tmp_path, name, table, row, schema
):
    input_dir = shutil.copytree(
        empty_dir, tmp_path / "in", ignore=lambda *_: [f"{table}.parquet"]
    )
    write_file(input_dir / f"{table}.parquet" / "first.parquet", [row], schema)
    getattr(jobs, name)(spark, input_dir, tmp_path / "state")
    write_file(input_dir / f"{table}.parquet" / "second.parquet", [row], schema)
    with pytest.raises(InputChangedError, match="second.parquet"):
        getattr(jobs, name)(spark, input_dir, tmp_path / "state")
