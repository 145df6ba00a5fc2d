"""Test BagMinHash, and check near-duplicate classes against a brute-force pairwise comparison."""

import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from camtally.llm import prefix_filter
from camtally.llm.bag_minhash import Shingler, compute_signatures
from camtally.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from camtally.llm.prefix_filter import find_cross_class_links
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
    with_colliding_columns,
    words,
)
from tests.support import assert_same_rows, create_df, collect_sorted

SET_SCHEMA = "node bigint, component bigint, elements array<bigint>"


def bag(text, width=5):
    tokens = split_words(text.lower())
    return Counter(
        list(zip(*(tokens[offset:] for offset in range(width)))) or [tuple(tokens)]
    )


def similarity(first, second):
    return (first & second).total() / (first | second).total()


def connected_components(num_nodes, links):
    """Label each node with the smallest node ID in its connected component."""
    classes = list(range(num_nodes))
    for a, b in links:
        min_label, max_label = sorted((classes[a], classes[b]))
        classes = [min_label if label == max_label else label for label in classes]
    return classes


def similar_pairs(bags):
    pairs = itertools.combinations(range(len(bags)), 2)
    return [(a, b) for a, b in pairs if similarity(bags[a], bags[b]) >= 0.8]


@pytest.mark.parametrize(
    "first, second",
    [
        ("a " * 3 + "b", "a " * 4 + "b"),
        ("a " * 700 + "b " * 5, "a " * 300 + "b " * 90 + "c"),
        (generate_text(1, 3000), generate_text(1, 2000)),
        ("a b c", "d e"),
        ("a b b", "b a b"),
    ],
    ids=["light", "heavy", "long", "apart", "alike"],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    signature_size, shingler = 20_000, Shingler(1)
    batched = compute_signatures(
        *shingler.bags(pa.array([first, second])), signature_size
    )
    unbatched = compute_signatures(*shingler.bags(pa.array([second])), signature_size)
    jaccard = similarity(bag(first, 1), bag(second, 1))
    assert (unbatched[0] == batched[1]).all()
    error = abs((batched[0] == batched[1]).mean() - jaccard)
    assert error <= 4 * math.sqrt(jaccard * (1 - jaccard) / signature_size)


def test_classes_match_connected_components_of_similar_pairs(spark, lookup_plan):
    rng, texts = random.Random(5), []

    def replace_random_words(original, num_edits):
        positions = set(rng.sample(range(len(original)), num_edits))
        return [
            str(rng.random()) if i in positions else w for i, w in enumerate(original)
        ]

    for seed in range(6):
        variants = [words(seed, 150)]
        for _ in range(20):
            variants.append(
                replace_random_words(rng.choice(variants), rng.randrange(6))
            )
        texts += [" ".join(variant) for variant in variants]
    texts += [
        " ".join(words(7, 400)[offset : offset + 100]) for offset in range(0, 150, 10)
    ]
    texts += [
        f"{generate_text(8, 100)} {generate_text(100 + n, 10 + n)}" for n in range(25)
    ]
    texts += [f"{generate_text(9, 10)} " * repeats for repeats in (2, 9, 10, 30)]
    texts += [
        generate_text(10, 44),
        generate_text(10, 54),
        generate_text(11, 43),
        generate_text(11, 54).upper(),
    ]
    rng.shuffle(texts)

    classes = connected_components(len(texts), similar_pairs(list(map(bag, texts))))
    expected = [
        (n, label, classes.count(label), n != label) for n, label in enumerate(classes)
    ]
    assert (
        collect_sorted(near_duplicate_classes(documents(spark, list(enumerate(texts)))))
        == expected
    )


def test_assigns_classes_to_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (5, generate_text(903, 30)),
        (6, "Two words"),
        (7, "two\nwords"),
        (8, "words two"),
    ]
    singletons = [(n, n, 1, False) for n in (904, -(2**63), 2**63 - 1, 906, 8)]
    blanks = [(n, 900, 4, n != 900) for n in (900, 901, 902, None)]
    pairs = [
        (n, label, 2, n != label) for n, label in [(5, 5), (None, 5), (6, 6), (7, 6)]
    ]
    actual = near_duplicate_classes(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(actual, singletons + blanks + pairs + [(904, 904, 2, False)] * 2)


def test_keeps_one_unchanged_row_per_class(spark):
    duplicates = [(n, f"{generate_text(1, 90)} {n % 20}") for n in range(60)]
    deduplicated = drop_near_duplicates(
        with_colliding_columns(documents(spark, duplicates + EDGE_CASE_ROWS))
    )
    expected = [
        duplicates[0],
        EDGE_CASE_ROWS[0],
        *{row for row in EDGE_CASE_ROWS if split_words(row[1])},
    ]
    assert_same_rows(
        deduplicated.collect(),
        with_colliding_columns(documents(spark, expected)).collect(),
    )


def test_tiling_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "_TILE_LOAD", 9 * prefix_filter._MIN_LOAD)
    monkeypatch.setattr(prefix_filter, "_PASSAGES_PER_PRODUCT", 4)
    rng = random.Random(6)
    sets = [rng.sample(range(14), rng.randint(1, 10)) for _ in range(150)]
    sets = [elements + [20, 21] * (0 in elements) for elements in sets]
    sets_df = create_df(
        spark, [(n, n % 120, elements) for n, elements in enumerate(sets)], SET_SCHEMA
    )
    expected = connected_components(
        120, [(a % 120, b % 120) for a, b in similar_pairs(list(map(Counter, sets)))]
    )
    assert 20 < len(set(expected)) < 110
    assert (
        connected_components(120, find_cross_class_links(sets_df, 0.8).collect())
        == expected
    )


def test_links_similar_sets_without_emitting_all_pairs(spark):
    sets_df = create_df(
        spark, [(n, n, [*range(50), -1 - n]) for n in range(500)], SET_SCHEMA
    )
    links = find_cross_class_links(sets_df, 0.8).collect()
    assert len(links) < 1000 and set(connected_components(500, links)) == {0}


def test_large_class_and_shared_passage_produce_no_candidates(spark):
    same_class_rows = [(n, 0, [*range(50), -n]) for n in range(1, 200)]
    shared_passage_rows = [
        (n, n, [*range(30), *range(100 * n, 100 * n + 5)]) for n in range(200, 400)
    ]
    profiles = prefix_filter._build_overlap_profiles(
        create_df(spark, same_class_rows + shared_passage_rows, SET_SCHEMA), 0.8
    )
    assert prefix_filter._assign_candidate_groups(profiles, 0.8).isEmpty()
