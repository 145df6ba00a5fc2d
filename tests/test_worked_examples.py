"""Tests that run jobs on small inputs and compare against hand-computed results."""

from datetime import date

import pytest

from camtally import jobs
from camtally.functions.epoch import DAY_MS, HOUR_MS
from camtally.model import INBOX_SCHEMA
from camtally.plans.inbox.clocks import with_corrected_timestamps
from tests.support import (
    LOCATION_SCHEMA,
    NEW_YEAR_MS,
    UPDATE_SCHEMA,
    assert_same_rows,
    create_df,
    collect_sorted,
    write_file,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, rows, **job_kwargs):
        write_file(tmp_path / "detections.parquet", rows)
        return collect_sorted(jobs.JOBS[job_name](spark, tmp_path, **job_kwargs))

    return run_job


def make_detections(*groups):
    """Build unique camera 1 detections from (location, item, days since 2024-01-01, count) tuples."""
    events = [
        (loc, item, day) for loc, item, day, count in groups for _ in range(count)
    ]
    return [
        (loc, 1, i, item, NEW_YEAR_MS + day * DAY_MS)
        for i, (loc, item, day) in enumerate(events)
    ]


def test_conflicting_duplicates_widen_count_bounds_of_both_pairs(run):
    rows = make_detections((1, "cat", 0, 3), (1, "dog", 0, 1))
    rows += [(1, 1, 99, "dog", 0), (1, 1, 99, "owl", 1)]
    assert run("pair_count_bounds", rows, top_x=1) == [
        (1, "cat", 3, 3, True, False),
        (1, "dog", 1, 2, False, True),
        (1, "owl", 0, 1, False, True),
    ]
    assert [row[4:] for row in run("pair_count_bounds", rows, top_x=2)][1:] == [
        (False, False)
    ] * 2


def test_weekly_rank_changes_reports_pairs_entering_and_leaving_top_x(run):
    rows = make_detections((1, "cat", 0, 3), (1, "dog", 6, 1), (1, "dog", 7, 2))
    first_week = date(2024, 1, 1)
    second_week = date(2024, 1, 8)
    assert run("weekly_rank_changes", rows, top_x=1) == [
        (first_week, 1, "cat", 1, 3, None, 0, "entered"),
        (second_week, 1, "cat", None, 0, 1, 3, "left"),
        (second_week, 1, "dog", 1, 2, 2, 1, "entered"),
    ]


def test_required_top_x_increases_when_coverage_target_exceeds_running_total(run):
    rows = run(
        "top_x_coverage",
        make_detections((1, "cat", 0, 5), (1, "dog", 0, 3), (2, None, 0, 2)),
    )
    steps = [(1, 5, 5)] * 50 + [(2, 8, 3)] * 30 + [(3, 10, 2)] * 20
    assert rows == [(percent, *step) for percent, step in enumerate(steps, start=1)]


def test_lift_totals_include_rare_pairs_and_exclude_null_items(run):
    rows = make_detections(
        (1, "cat", 0, 6), (1, "dog", 0, 2), (2, "dog", 0, 8), (2, None, 0, 9)
    )
    assert_same_rows(
        run("distinctive_items", rows), [(1, 1, "cat", 6, 2.0), (2, 1, "dog", 8, 1.6)]
    )


def test_location_name_applies_from_effective_timestamp(run, tmp_path):
    write_file(tmp_path / "geo_locations.parquet", [(1, "Old")], LOCATION_SCHEMA)
    updates = [
        (5, 1, "Typo", False, 10),
        (6, 1, "New", False, 10),
        (7, 1, None, True, DAY_MS),
    ]
    write_file(tmp_path / "location_updates.parquet", updates, UPDATE_SCHEMA)
    rows = [(1, 1, ts, "cat", ts) for ts in (9, 10, DAY_MS - 1, 3 * DAY_MS)]
    assert run("detections_by_name_in_force", [*rows, (2, 1, 0, "cat", 0)]) == [
        (1, None, "Old", 1),
        (1, 6, "New", 2),
        (1, 7, None, 1),
        (2, None, None, 1),
    ]


def test_camera_location_history_tracks_moves_and_ignores_ambiguous_days(run):
    daily_counts = [
        (1, 0, 3),
        (2, 1, 2),
        (1, 2, 3),
        (2, 2, 3),
        (1, 3, 4),
        (2, 3, 3),
        (2, 5, 3),
        (1, 9, 3),
    ]
    rows = make_detections(
        *((loc, "cat", day, count) for loc, day, count in daily_counts)
    )
    assert run("camera_location_history", rows * 2) == [
        (1, date(2024, 1, 1), date(2024, 1, 6), 1, 2),
        (1, date(2024, 1, 6), date(2024, 1, 10), 2, 1),
        (1, date(2024, 1, 10), None, 1, 1),
    ]


def test_retention_removes_all_rows_of_expired_id(run, spark, tmp_path):
    cutoff = NEW_YEAR_MS + 14 * DAY_MS
    expired = [
        (1, 1, 1, "cat", 0),
        (1, 1, 2, "cat", cutoff - 1),
        (1, 1, 2, "dog", cutoff + 9),
    ]
    retained = [
        (1, 1, 3, "cat", cutoff),
        (1, 1, 3, "cat", cutoff),
        (1, 1, 3, "owl", cutoff + 1),
    ]
    for _ in range(2):
        reconciliation = run(
            "detection_retention", expired + retained, output=tmp_path / "out"
        )
        assert reconciliation == [(1, "cat", 2, 2, 2, 1), (1, "owl", 0, 0, 1, 0)]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out/retained")) == retained
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out/summary")) == [
        (date(1970, 1, 1), 1, "cat", 1),
        (date(2024, 1, 14), 1, "cat", 1),
    ]


def test_timestamps_are_corrected_with_best_available_delay_estimate(spark):
    def get_corrected_delays(*camera_delays):
        rows = [
            (i, 1, 0, 1, camera_id, i, "cat", None if delay is None else -delay)
            for i, (camera_id, delay) in enumerate(camera_delays)
        ]
        result = collect_sorted(
            with_corrected_timestamps(create_df(spark, rows, INBOX_SCHEMA))
        )
        return [(-ts, basis) for *_, ts, basis in result]

    valid_delays = [(1, 10), (1, 30 * DAY_MS), (None, 20), (None, 40), (2, -HOUR_MS)]
    invalid_delays = [(1, None), (2, -HOUR_MS - 1), (3, 30 * DAY_MS + 1), (None, None)]
    assert get_corrected_delays(*valid_delays, *invalid_delays) == [
        *((delay, "own") for _, delay in valid_delays),
        *[(10, "camera"), (-HOUR_MS, "camera"), (20, "fleet"), (20, "fleet")],
    ]
    assert get_corrected_delays(*invalid_delays) == [(0, "receiver")] * 4
