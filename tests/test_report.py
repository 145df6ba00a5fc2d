"""Test the main report, from aggregation through to the written output."""

from pathlib import Path

import pytest

from camtally import ColumnRoles, jobs, overall_report, per_location_report, run_report
from camtally.operators.counting import unique_pair_counts
from camtally.operators.dedup import deduplicate_detections
from camtally.sources.tables import SchemaError
from tests.support import (
    LOCATION_SCHEMA,
    NARROW_SCHEMA,
    create_df,
    rows_in_file_order,
    collect_sorted,
    write_file,
)

DETECTION_ROWS = [
    (1, 1, "cat"),
    (1, 2, "cat"),
    (1, 3, "cat"),
    (2, 4, "dog"),
    (2, 5, "dog"),
    (3, 6, "owl"),
]
LOCATION_ROWS = [(1, "Harbour"), (2, "Market"), (3, "Park")]
EXPECTED_REPORT = [("Harbour", 1, "cat"), ("Market", 2, "dog"), ("Park", 3, "owl")]
REPORT_TYPES = [
    ("geographical_location", "string"),
    ("item_rank", "int"),
    ("item_name", "string"),
]


def report(spark, rows, places=LOCATION_ROWS, top_x=10):
    detections = create_df(spark, rows, NARROW_SCHEMA)
    locations = create_df(spark, places, LOCATION_SCHEMA)
    return [
        tuple(row) for row in overall_report(detections, locations, top_x).collect()
    ]


@pytest.fixture
def inputs(spark, tmp_path):
    return (
        write_file(tmp_path / "in" / "seen.parquet", DETECTION_ROWS, NARROW_SCHEMA),
        write_file(tmp_path / "in" / "places.parquet", LOCATION_ROWS, LOCATION_SCHEMA),
    )


def test_duplicate_ids_are_counted_once(spark):
    detections = [
        (1, 5, 10, "cat", 3),
        (1, 6, 10, "cat", 1),
        (1, 7, 20, "cat", 1),
        (2, 8, 30, "dog", 1),
    ]
    assert collect_sorted(unique_pair_counts(create_df(spark, detections))) == [
        (1, "cat", 2),
        (2, "dog", 1),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_conflicting_duplicates_resolve_to_earliest_row(spark, partitions):
    detections = create_df(
        spark, [(1, 5, 10, "cat", 2), (2, 6, 10, "dog", 1)]
    ).repartition(partitions)
    assert collect_sorted(unique_pair_counts(detections)) == [(2, "dog", 1)]
    assert collect_sorted(deduplicate_detections(detections)) == [(2, 6, 10, "dog", 1)]


def test_all_keys_are_null_safe(spark):
    detections = [
        (1, None, "cat"),
        (1, None, "cat"),
        (2, None, "dog"),
        (None, 5, "cat"),
        (1, 6, None),
    ]
    assert report(spark, detections, [(1, "Harbour"), (None, "Nowhere")]) == [
        ("Nowhere", 1, "cat"),
        ("Harbour", 2, None),
        ("Harbour", 3, "cat"),
    ]


@pytest.mark.parametrize("spread", [2, 10, 64])
def test_salting_does_not_change_counts(spark, awkward_dir, spread):
    unsalted = jobs.count_unique_salted(spark, awkward_dir, spread=1)
    assert collect_sorted(
        jobs.count_unique_salted(spark, awkward_dir, spread)
    ) == collect_sorted(unsalted)


def test_rejects_salt_count_below_one(spark):
    with pytest.raises(ValueError, match="spread"):
        unique_pair_counts(create_df(spark, []), spread=0)


@pytest.mark.parametrize(
    "top_x, length",
    [(-1, 0), (0, 0), (1, 1), (2, 2), (3, 3), (100, 3), (2**31, 3), (2**70, 3)],
)
def test_report_returns_top_x_pairs(spark, top_x, length):
    assert report(spark, DETECTION_ROWS, top_x=top_x) == EXPECTED_REPORT[:length]


def test_ties_are_broken_by_location_then_item(spark):
    detections = [(2, 1, "a"), (1, 2, "b"), (1, 3, "a")]
    assert report(spark, detections, top_x=2) == [
        ("Harbour", 1, "a"),
        ("Harbour", 2, "b"),
    ]


def test_lookup_join_neither_drops_nor_adds_rows(spark):
    locations = [(1, "Harbour"), (1, "Quay"), (1, None), (2, "Quay")]
    assert report(spark, DETECTION_ROWS, locations) == [
        ("Quay", 1, "cat"),
        ("Quay", 2, "dog"),
        (None, 3, "owl"),
    ]
    assert [name for name, _, _ in report(spark, DETECTION_ROWS, places=[])] == [
        None
    ] * 3


def test_report_ignores_duplicates_and_row_order(spark):
    assert report(spark, DETECTION_ROWS[::-1] * 3, LOCATION_ROWS * 2) == EXPECTED_REPORT


def test_every_column_can_be_configured(spark):
    roles = ColumnRoles(
        detection="count",
        item="a.b",
        location="item_name",
        time="odd`name",
        lookup_key="key",
        lookup_name="item_rank",
        report_name="where.name",
        report_rank="count",
        report_item="item_rank",
    )
    facts = create_df(
        spark,
        [
            (1, 10, "x", 2),
            (1, 9, "x", 1),
            (2, 10, "x", 1),
            (3, 10, "y", 1),
            (4, 10, "y", 1),
        ],
        "count int, `a.b` int, item_name string, `odd``name` int",
    )
    lookup = create_df(spark, [("x", 9), ("x", 10)], "key string, item_rank int")
    result = overall_report(facts, lookup, 5, roles)
    assert result.dtypes == [
        ("where.name", "string"),
        ("count", "int"),
        ("item_rank", "string"),
    ]
    assert not result.schema["count"].nullable
    assert list(map(tuple, result.collect())) == [
        (None, 1, "10"),
        ("10", 2, "9"),
        ("10", 3, "10"),
    ]


@pytest.mark.parametrize(
    "role", ["detection", "item", "location", "time", "lookup_name"]
)
def test_missing_configured_column_fails_before_writing(spark, inputs, tmp_path, role):
    with pytest.raises(SchemaError, match="absent"):
        run_report(spark, *inputs, tmp_path / "out", 5, ColumnRoles(**{role: "absent"}))
    assert not (tmp_path / "out").exists()


def test_rejects_duplicate_report_column_names():
    with pytest.raises(ValueError, match="must differ"):
        ColumnRoles(report_name="x", report_item="X")


@pytest.mark.parametrize("top_x", [2, 5000])
def test_ranking_per_location(spark, top_x):
    detections = create_df(
        spark, DETECTION_ROWS + [(1, 40, "dog"), (1, 41, "bus")], NARROW_SCHEMA
    )
    result = per_location_report(
        detections, create_df(spark, LOCATION_ROWS[:2], LOCATION_SCHEMA), top_x
    )
    full_ranking = [
        (1, "Harbour", 1, "cat", 3),
        (1, "Harbour", 2, "bus", 1),
        (1, "Harbour", 3, "dog", 1),
        (2, "Market", 1, "dog", 2),
        (3, None, 1, "owl", 1),
    ]
    assert collect_sorted(result) == [row for row in full_ranking if row[2] <= top_x]


@pytest.mark.parametrize("top_x", [0, 1])
def test_report_overwrites_existing_or_partial_output(spark, inputs, tmp_path, top_x):
    output = tmp_path / "out"
    run_report(spark, *inputs, output, 3)
    write_file(
        output / "_temporary" / "0" / "task_1" / "part-9.parquet",
        DETECTION_ROWS,
        NARROW_SCHEMA,
    )
    old_files = set(output.rglob("*.parquet"))
    run_report(spark, *inputs, output, top_x)
    written = spark.read.parquet(str(output))
    assert written.dtypes == REPORT_TYPES
    assert collect_sorted(written) == EXPECTED_REPORT[:top_x]
    assert not old_files & set(output.rglob("*.parquet"))


def test_accepts_directory_as_input(spark, inputs, tmp_path):
    for i, row in enumerate(DETECTION_ROWS):
        write_file(tmp_path / "parts" / f"{i}.parquet", [row], NARROW_SCHEMA)
    assert (
        collect_sorted(run_report(spark, str(tmp_path / "parts"), inputs[1], None, 3))
        == EXPECTED_REPORT
    )


def test_rejects_output_path_containing_input(spark, inputs):
    with pytest.raises(ValueError, match="holds the input"):
        run_report(spark, *inputs, f"file://{Path(inputs[0]).parent}/", 3)
    assert Path(inputs[0]).exists()


def test_rejects_input_table_as_output(spark, tmp_path):
    table_path = write_file(tmp_path / "detections.parquet", [(1, 1, 1, "cat", 0)])
    with pytest.raises(ValueError, match="named like the input"):
        jobs.rank_global(spark, tmp_path, table_path)
    assert Path(table_path).is_file()


@pytest.mark.parametrize("table", ["seen", "places"])
@pytest.mark.parametrize("wildcard", ["", "/day=*"])
def test_rejects_input_partition_as_output_and_preserves_files(
    spark, tmp_path, table, wildcard
):
    files = [
        write_file(
            tmp_path / "seen" / "day=1" / "part.parquet", DETECTION_ROWS, NARROW_SCHEMA
        ),
        write_file(
            tmp_path / "places" / "day=1" / "part.parquet",
            LOCATION_ROWS,
            LOCATION_SCHEMA,
        ),
    ]
    input_paths = f"{tmp_path}/seen{wildcard}", f"{tmp_path}/places{wildcard}"
    for output in (tmp_path / table / "day=1", tmp_path / table / "day=1" / "report"):
        with pytest.raises(ValueError, match="the input"):
            run_report(spark, *input_paths, output, 3)
    assert all(Path(file).is_file() for file in files)


def test_job_rejects_input_partition_as_output_but_allows_sibling_directory(
    spark, tmp_path
):
    partition = tmp_path / "detections.parquet" / "day=1"
    file = write_file(partition / "part.parquet", [(1, 1, 1, "cat", 0)])
    with pytest.raises(ValueError, match="the input"):
        jobs.rank_global(spark, tmp_path, partition)
    assert jobs.rank_global(spark, tmp_path, tmp_path / "ranking").count() == 1
    assert Path(file).is_file()


def test_deduplication_is_idempotent(spark, awkward_dir, tmp_path):
    deduped = jobs.dedup_by_key(spark, awkward_dir, tmp_path / "detections.parquet")
    assert collect_sorted(jobs.dedup_by_key(spark, tmp_path)) == collect_sorted(deduped)


def test_ranking_files_are_written_in_rank_order(spark, sample_dir, tmp_path):
    num_pairs = jobs.rank_global(spark, sample_dir, tmp_path).count()
    written = rows_in_file_order(tmp_path)
    assert len(list(tmp_path.glob("*.parquet"))) > 1
    assert [row.pop("item_rank") for row in written] == list(range(1, num_pairs + 1))
    assert written == [
        row.asDict() for row in jobs.sort_by_count(spark, sample_dir).collect()
    ]


def test_daily_rerun_removes_stale_date_partitions(spark, awkward_dir, tmp_path):
    write_file(tmp_path / "detections.parquet", [(1, 1, 1, "cat", -1)])
    write_file(tmp_path / "geo_locations.parquet", LOCATION_ROWS, LOCATION_SCHEMA)
    jobs.daily_top_items_report(spark, awkward_dir, tmp_path / "out")
    jobs.daily_top_items_report(spark, tmp_path, tmp_path / "out")
    assert [day.name for day in (tmp_path / "out").glob("report_*")] == [
        "report_date=1969-12-31"
    ]
