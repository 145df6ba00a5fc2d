"""Jobs return the same rows when their lookup tables are too large to broadcast."""

import pytest

from camtally import jobs
from camtally.operators import joins
from camtally.statements import result_statements
from tests.support import (
    assert_same_rows,
    run_concurrently,
    sql_rows,
    without_broadcasts,
)

JOBS_WITH_LOOKUPS = [
    "camera_overlap_groups",
    "camera_traffic_rank",
    "detection_retention",
    "detections_by_name_in_force",
    "distinctive_items",
    "duplicate_conflicts",
    "enrich_lookup",
    "faulty_camera_scores",
    "frequent_item_sets",
    "inbox_clock_repair",
    "location_name_audit",
    "location_skew_profile",
    "masked_locations",
    "missing_item_prediction",
    "project_report",
    "replay_timeline",
    "sample_keys",
    "similar_locations",
    "synth_detections",
    "top_items_with_ties",
    "weekly_rank_changes",
]


@pytest.fixture(scope="module")
def outcomes(spark, awkward_dir):
    """Return futures for each job's actual rows (broadcasts disabled) and expected rows.

    Expected rows come from the job's SQL statement, or from its default plan if it has none.
    """

    def get_expected_rows(name):
        statement = result_statements().get(name)
        return sql_rows(awkward_dir, statement) if statement else run_job(name, spark)

    def run_job(name, session):
        return jobs.JOBS[name](session, awkward_dir).collect()

    expected = run_concurrently(get_expected_rows, JOBS_WITH_LOOKUPS)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        actual = run_concurrently(
            lambda name: run_job(name, without_broadcasts(spark)), JOBS_WITH_LOOKUPS
        )
    return actual, expected


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_salted_joins_preserve_results(outcomes, name):
    actual, expected = outcomes
    assert_same_rows(actual[name].result(), expected[name].result())
