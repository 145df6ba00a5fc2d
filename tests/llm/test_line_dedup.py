"""Test line deduplication against a brute-force search over line runs of every length."""

import random

import pytest

from camtally.llm.line_dedup import RunThreshold, remove_repeated_runs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, explain_plan


def brute_force(rows, min_run):
    earliest_end, results = {}, []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices, removed_indices = [
            n for n, line in enumerate(lines) if line.strip()
        ], set()
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(lines[n].strip() for n in nonblank_indices[start:end])
                is_eligible = (
                    len(run) >= min_run.lines or len("".join(run)) >= min_run.chars
                )
                is_eligible |= len(run) == len(nonblank_indices)
                if is_eligible and earliest_end.setdefault(run, (doc_id, end)) <= (
                    doc_id,
                    start,
                ):
                    removed_indices.update(nonblank_indices[start:end])
        deduplicated_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results.append((doc_id, deduplicated_text, len(removed_indices)))
    return results


@pytest.mark.parametrize(
    "min_run", [RunThreshold(), RunThreshold(1), RunThreshold(4, 150)]
)
def test_removes_only_later_occurrences_of_runs(spark, min_run):
    rng = random.Random(min_run.lines)
    lines = ["a", "b", " a\r", "c", "d", "", " "] * 5 + [
        "m" * 110,
        "n" * 110,
        "o" * 199,
        "p" * 200,
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(20)))) for n in range(50)]
    rows.append((-1, "\n".join("z" * 9)))
    result = remove_repeated_runs(documents(spark, rows), min_run)
    actual = result.select("doc_id", "text", "n_lines_removed").collect()
    assert_same_rows(actual, brute_force(rows, min_run))


def test_removes_later_duplicates_of_short_texts(spark):
    texts = [
        "one\ntwo",
        "one\ntwo",
        " one\n\ntwo",
        "one",
        "one",
        "two\none",
        "one\ntwo\nsix",
    ]
    texts += [" ", " "]
    expected = ["one\ntwo", "", "", "one", "", *texts[5:]]
    result = remove_repeated_runs(documents(spark, [*enumerate(texts), (0, texts[0])]))
    assert_same_rows(
        result.select("doc_id", "text").collect(),
        [*enumerate(expected), (0, expected[0])],
    )


def test_deduplicates_frequent_passage_and_preserves_edge_case_rows(spark, lookup_plan):
    passage = "one\ntwo\n\nthree\nfour\nfive"
    ids = [*range(1, 40), None]
    rows_with_passage = [
        (n, f"before {n}\n{passage}\nbetween {n}\n{generate_text(0, 51)}") for n in ids
    ]
    unchanged = [(0, f"{generate_text(0, 51)}\n{passage}"), *EDGE_CASE_ROWS]
    result = remove_repeated_runs(
        with_colliding_columns(documents(spark, rows_with_passage + unchanged))
    )
    expected = [(n, f"before {n}\n\nbetween {n}", [(1, 6), (8, 8)]) for n in ids]
    expected += [(*row[:2], []) for row in unchanged]
    assert_same_rows(
        result.select("doc_id", "text", "removed_runs").collect(), expected
    )
    assert_colliding_columns_preserved(result)
    assert "Python" not in explain_plan(result)
