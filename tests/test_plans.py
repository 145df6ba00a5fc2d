"""Test the structure of physical plans, which determines how jobs scale to large inputs."""

import re

import pytest

from camtally import jobs, overall_report, per_location_report
from camtally.operators import ordering
from camtally.plans.reports.top_items import CAMERA_ROLES
from camtally.plans.synthetic.load_tests import build_replay_feed, build_staging_feed
from camtally.sources.tables import read_detections, read_table
from camtally.sources.workspace import checkpoint_measured
from tests.support import explain_plan, without_broadcasts


@pytest.fixture
def tables(spark, sample_dir):
    return read_detections(spark, sample_dir), read_table(
        spark, sample_dir, "geo_locations"
    )


def test_report_shuffles_detections_once_and_avoids_global_sort(tables):
    plan = explain_plan(overall_report(*tables, 1200))
    assert plan.count("Exchange hashpartitioning(detection_oid") == 1
    assert (
        "partial_min" in plan
        and "partial_count" in plan
        and "TakeOrderedAndProject" in plan
    )
    assert not re.search(
        "SinglePartition|rangepartitioning|Python|video_camera_oid", plan
    )


def test_per_location_ranking_uses_partial_window_group_limit(tables):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial",
        explain_plan(per_location_report(*tables, 5)),
    )


def test_enrich_lookup_uses_broadcast_join_without_shuffle(spark, sample_dir):
    plan = explain_plan(jobs.enrich_lookup(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("job", [jobs.daily_spikes, jobs.location_volume_forecast])
def test_volume_jobs_prune_item_column(spark, sample_dir, job):
    assert "item_name" not in explain_plan(job(spark, sample_dir))


def test_sampling_runs_before_shuffle(spark, sample_dir):
    plan = explain_plan(jobs.sampled_pair_counts(spark, sample_dir))
    assert plan.index("xxhash64") > plan.rindex("Exchange")


def test_lookup_is_filtered_to_top_keys_before_shuffle(spark, sample_dir):
    session = without_broadcasts(spark)
    cameras = read_table(session, sample_dir, "video_cameras")
    report = overall_report(
        read_detections(session, sample_dir), cameras, 25, CAMERA_ROLES
    )
    plan = explain_plan(report)
    pre_shuffle_plan = plan[
        plan.index("partial_max") : plan.index("FileScan parquet [camera_oid")
    ]
    assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)
    assert "Exchange" not in pre_shuffle_plan and "SortMergeJoin" not in plan

    expected = jobs.top_items_by_camera_report(spark, sample_dir, top_x=25)
    assert report.collect() == expected.collect()
    assert "ReusedExchange" in explain_plan(report)


def test_replay_feed_totals_need_no_extra_scan(tables):
    plan = explain_plan(build_replay_feed(*tables))
    assert plan.count("Scan") == 1 and not re.search(
        "Aggregate|Exchange|Sort|Join", plan
    )


def test_staging_feed_shuffles_deduplicated_rows_only_for_sorting(
    spark, sample_dir, monkeypatch
):
    plans = []

    def capture_plan(df, measure):
        plans.append(explain_plan(df, "formatted"))
        return checkpoint_measured(df, measure)

    monkeypatch.setattr(ordering, "checkpoint_measured", capture_plan)
    session = without_broadcasts(spark)
    locations = read_table(session, sample_dir, "geo_locations")
    build_staging_feed(read_detections(session, sample_dir), locations, 0.2)
    (plan,) = plans
    assert len(re.findall(r"\) Exchange\nInput .*item_name", plan)) == 1
