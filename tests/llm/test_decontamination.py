"""Test benchmark decontamination against a brute-force comparison of all document-item pairs."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from camtally.llm.decontamination import (
    BenchmarkIndex,
    ContainmentConfig,
    decontaminate,
    find_benchmark_items,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
    words,
)
from tests.support import arrow_table, assert_same_rows, create_df, explain_plan

ITEM_SCHEMA = "item_id bigint, text string"
ITEMS = [
    (n, generate_text(n, size))
    for n, size in enumerate([5, 6, 9, 14, 21, 37, 60, 150, 400])
]
ITEMS += [
    ITEMS[3],
    (None, generate_text(20, 12)),
    (21, None),
    (22, ""),
    (23, "too few words"),
]


def brute_force(rows, items, threshold):
    def get_shingles(text):
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(tokens[offset:] for offset in range(5))))

    shingled_items = [
        (item_id, get_shingles(text))
        for item_id, text in set(items)
        if get_shingles(text)
    ]
    return [
        (doc_id, item_id, len(item & doc), len(item), len(item & doc) / len(item))
        for doc_id, doc in ((row[0], get_shingles(row[1])) for row in rows)
        for item_id, item in shingled_items
        if len(item & doc) / len(item) >= threshold
    ]


@pytest.fixture(scope="module")
def rows():
    """Embed items in filler text: verbatim, uppercased and quoted, truncated, or split in two."""
    rng, injected_rows = random.Random(1), []
    for _, text in ITEMS:
        item = (text or "").split()
        midpoint = len(item) // 2
        uppercased = [f"«{word.upper()}»," for word in item]
        split_item = item[:midpoint] + words(77, 700) + item[midpoint:]
        for passage in (
            item,
            uppercased,
            item[: len(item) * 6 // 7],
            item[:midpoint],
            split_item,
        ):
            padding = [
                words(rng.random(), rng.choice([0, 3, 90, 2000])) for _ in range(2)
            ]
            injected_rows.append(
                (len(injected_rows), " ".join(padding[0] + passage + padding[1]))
            )
    return [
        *injected_rows,
        injected_rows[0],
        (None, injected_rows[15][1]),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "search", [ContainmentConfig(), ContainmentConfig(0.4, part_bytes=3000)]
)
def test_finds_all_contained_items(spark, rows, search):
    docs = with_colliding_columns(documents(spark, rows))
    items = create_df(spark, ITEMS, ITEM_SCHEMA)
    expected = brute_force(rows, ITEMS, search.threshold)
    assert len(expected) > 30
    assert_same_rows(
        find_benchmark_items(docs, with_colliding_columns(items), search).collect(),
        expected,
    )


@pytest.mark.parametrize("part_bytes", [2**20, 4000])
def test_preserves_uncontaminated_rows(spark, rows, part_bytes):
    docs = with_colliding_columns(documents(spark, rows))
    items = create_df(spark, ITEMS, ITEM_SCHEMA)
    result = decontaminate(docs, items, ContainmentConfig(part_bytes=part_bytes))
    clean_rows = [row for row in rows if not brute_force([row], ITEMS, 0.8)]
    assert result.columns == docs.columns and "Exchange" not in explain_plan(result)
    assert_same_rows(
        result.collect(), with_colliding_columns(documents(spark, clean_rows)).collect()
    )


def test_memory_is_bounded_when_items_and_documents_share_a_template():
    template = generate_text(0, 20)
    items = [(n, f"{template} {generate_text(n, 10)}") for n in range(1, 2000)]
    search = BenchmarkIndex(
        arrow_table(items, ITEM_SCHEMA), ContainmentConfig()
    ).start_task()
    texts = pa.array([f"{template} " * 20 + generate_text(n, 10) for n in range(1, 21)])
    tracemalloc.start()
    try:
        matches, (_, peak_bytes) = (
            search(texts).to_pylist(),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert [[match["item_id"] for match in row] for row in matches] == [
        [n] for n in range(1, 21)
    ]
    assert peak_bytes < 16 * 2**20


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    items = create_df(spark, ITEMS, ITEM_SCHEMA)
    assert find_benchmark_items(docs.limit(0), items).isEmpty()
    assert decontaminate(docs, items.limit(0)).count() == len(EDGE_CASE_ROWS)


def test_lower_threshold_or_smaller_item_requires_more_hash_functions():
    baseline = ContainmentConfig().functions_for(16, 32)
    assert ContainmentConfig(0.5).functions_for(16, 32) > baseline
    assert ContainmentConfig().functions_for(9, 32) > baseline
    with pytest.raises(ValueError):
        ContainmentConfig(threshold=0)
