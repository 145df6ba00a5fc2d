"""Test the pipeline end to end, and every job on empty tables."""

import pytest

import corpus_pipeline
from camtally.jobs import discover_jobs
from camtally.llm import jobs
from camtally.sources.tables import read_table
from camtally.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_sorted, write_file


def write_tables(data_dir, rows, benchmark_rows=()):
    write_file(data_dir / "documents.parquet", rows, SCHEMA)
    write_file(
        data_dir / "benchmark.parquet", benchmark_rows, "item_id bigint, text string"
    )
    write_file(data_dir / "labels.parquet", [], "doc_id bigint, quality int")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [generate_text(n, 80) for n in range(30)]
    texts += [
        "1234 5678",
        texts[0],
        f"{texts[1]} more",
        f"{generate_text(40, 80)} {generate_text(41, 20)}",
    ]
    rows = [
        (n, text, "en", "ab"[n % 2]) for n, text in enumerate(texts)
    ] + EDGE_CASE_ROWS
    write_tables(tmp_path, rows, [(1, generate_text(41, 20))])

    docs = input_docs = with_colliding_columns(read_table(spark, tmp_path, "documents"))
    stage_ids = [[row[0] for row in rows]]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_docs.columns and set(collect_sorted(docs)) <= set(
            collect_sorted(input_docs)
        )
        docs = materialize(stage(spark, docs, tmp_path))
        stage_ids.append(
            [doc_id for (doc_id,) in collect_sorted(docs.select("doc_id"))]
        )

    dropped_ids = [
        set(before) - set(after) for before, after in zip(stage_ids, stage_ids[1:])
    ]
    assert dropped_ids[:3] == [{30, 900, 901, 902}, {31, 32}, {33}]
    assert all(
        stage_ids[4].count(n) == 3 if n % 2 else stage_ids[4].count(n) <= 1
        for n in range(30)
    )
    assert stage_ids[5] == stage_ids[4]


@pytest.mark.parametrize("job", [*discover_jobs(jobs).values(), corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    write_tables(tmp_path, [])
    result = job(spark, tmp_path)
    assert result.columns[0] == "doc_id" and not result.collect()
