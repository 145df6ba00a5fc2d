"""Test the distributed operators against brute-force results on small and skewed inputs."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import median_low

import pytest
from pyspark.sql.functions import assert_true, col, spark_partition_id, when

from camtally.operators import joins, neighbours, ordering, page_rank
from camtally.operators.components import connected_components
from camtally.operators.itemsets import find_frequent_itemsets
from camtally.operators.joins import Lookup
from camtally.operators.medians import lower_medians
from camtally.operators.ordering import OrderedRows
from camtally.operators.spans import run_statistics
from tests.support import (
    assert_same_rows,
    exact_page_rank,
    create_df,
    explain_plan,
    collect_sorted,
)


@pytest.fixture
def chance():
    return random.Random(11)


def max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("within", [[], ["label"]])
def test_row_number_running_total_and_lag_across_range_partitions(
    spark, chance, monkeypatch, within
):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 50)
    labels = ["hot"] * 6 + [None, "", '"\n', "\uff56", "\U0001f6f4"]
    data = [
        (chance.choice(labels), chance.choice([None, 1, 1, 2]), row_id)
        for row_id in range(1000)
    ]
    expected, ids_by_group = [], defaultdict(list)
    for label, _, row_id in sorted(data, key=lambda row: (row[1] or 0, row[2])):
        prev_ids = ids_by_group[label if within else None]
        expected.append(
            (
                row_id,
                len(prev_ids) + 1,
                sum(prev_ids) + row_id,
                prev_ids[-1] if prev_ids else None,
            )
        )
        prev_ids.append(row_id)

    df = create_df(spark, data, "label string, tie int, id int")
    ordered = OrderedRows.of(df, ["tie", "id"], within)
    numbered = ordered.numbered("position")
    running_totals = ordered.with_previous("before").summed("total", col("id"))
    result = numbered.join(running_totals, "id").select(
        "id", "position", "total", "before.id"
    )
    assert_same_rows(result.collect(), expected)
    assert max_partition_size(running_totals) < 100


def test_wide_rows_get_smaller_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 200)
    narrow = spark.range(1000)
    wide = narrow.withColumns({f"value_{i}": col("id") + i for i in range(7)})
    totals = [
        OrderedRows.of(df, ["id"]).summed("total", col("id")) for df in (narrow, wide)
    ]
    assert [max_partition_size(df) for df in totals] == pytest.approx([200, 50], abs=1)
    assert collect_sorted(totals[1].select("id", "total")) == collect_sorted(totals[0])


def test_range_bounds_use_stored_keys_without_evaluating_input(spark):
    stored_keys = spark.range(100)
    failing_input = stored_keys.where(assert_true(col("id") < 0).isNull())
    ordered = OrderedRows.of(failing_input, ["id"], size=100, keys_from=stored_keys)
    with pytest.raises(Exception, match="is not true"):
        ordered.rows().collect()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, chance, monkeypatch, how):
    facts = [
        (chance.choice([7, 7, None, chance.randrange(300)]), i % 3) for i in range(900)
    ]
    facts = create_df(spark, facts, "place int, value int").repartition(
        5, "place", "value"
    )
    lookup = [(key, f"name {key}") for key in [None, 7, 7, *range(100, 400)]]
    lookup = create_df(spark, lookup, "key bigint, name string")
    broadcast = Lookup(lookup, ["key"]).attach(facts, how, on=["place"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 8000)
    salted = Lookup(lookup, ["key"]).attach(facts, how, on=["place"])
    assert "_salt" in explain_plan(salted) and "_salt" not in explain_plan(broadcast)
    assert collect_sorted(salted) == collect_sorted(broadcast)


def test_salted_join_spreads_exact_duplicates_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts = session.range(0, 6400, 1, 64).select((col("id") * 0).alias("key"))
    lookup = session.range(10).select(col("id").alias("key"), col("id").alias("name"))
    joined = Lookup(lookup, ["key"]).attach(facts)
    assert joined.count() == 6400
    assert max_partition_size(joined) < 3200


def test_low_frequency_key_is_salted_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    key = when(col("id") % 500 == 0, 0).otherwise(col("id")).alias("key")
    ((_, num_salts),) = joins._find_hot_keys(
        session.range(1_000_000).select(key), ["key"]
    ).collect()
    assert 15 <= num_salts <= 25


def test_lower_medians(spark, chance):
    groups = {
        None: [5],
        1: [3, 9],
        2: [7, 7, 7, 1],
        3: [chance.randrange(99) for _ in range(500)],
    }
    data = [(key, value) for key, values in groups.items() for value in values]
    medians = lower_medians(
        create_df(spark, data, "key int, value bigint"), "key", "value"
    )
    assert dict(medians.collect()) == {
        key: median_low(values) for key, values in groups.items()
    }


def test_runs_are_merged_across_time_buckets(spark, chance):
    gaps_by_key = {
        "unbroken": [0, 1, 2],
        "broken": [0, 1, 2, 2, 3],
        None: [2] * 999 + [3],
    }
    data, expected = [], []
    for key, gaps in gaps_by_key.items():
        timestamps = list(
            itertools.accumulate(chance.choices(gaps, k=30_000), initial=-20_000)
        )
        runs = [[timestamps[0], timestamps[0]]]
        for ts in timestamps:
            if ts - runs[-1][1] > 2:
                runs.append([ts, ts])
            runs[-1][1] = ts
        data += [(key, ts) for ts in timestamps]
        expected.append(
            (key, len(timestamps), len(runs), max(end - start for start, end in runs))
        )
    df = create_df(spark, data, "key string, timestamp_detected bigint")
    assert_same_rows(
        run_statistics(df, ["key"], ["key"], max_gap_ms=2).collect(), expected
    )


def test_connected_components_with_long_chains_and_hub(spark, chance):
    shuffled = chance.sample(range(-500, 500), 1000)
    edges = list(itertools.pairwise(shuffled)) + list(
        itertools.pairwise(range(1000, 1300))
    )
    edges += [(3000, leaf) for leaf in range(2000, 2600)] + [(5000, 5000), (2000, 3000)]
    expected = [(node, -500) for node in range(-499, 500)]
    expected += [(node, 1000) for node in range(1001, 1300)]
    expected += [(node, 2000) for node in [*range(2001, 2600), 3000]]
    result = connected_components(
        create_df(spark, edges, "source bigint, target bigint")
    )
    assert collect_sorted(result) == expected


@pytest.mark.parametrize("edges_per_part", [1000, 20])
def test_page_rank_with_cycles_hubs_and_dangling_nodes(
    spark, chance, monkeypatch, edges_per_part
):
    monkeypatch.setattr(page_rank, "_EDGES_PER_PART", edges_per_part)
    weights = {
        (1, 2): 1,
        (2, 1): 1,
        (3, 4): 1,
        (4, 5): 1,
        (5, 3): 1,
        (6, 3): 2,
        (6, 7): 5,
    }
    weights |= {(leaf, 1): 1 for leaf in range(100, 300)}
    weights |= {(360, leaf): leaf for leaf in range(100, 300)}
    weights |= {(node, node + 1): 1 for node in range(300, 360)}
    weights |= {
        tuple(chance.sample(range(10, 40), 2)): chance.randint(1, 9) for _ in range(60)
    }
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores = page_rank.page_rank(
        create_df(spark, edges, "source bigint, target bigint, weight bigint")
    )
    assert dict(scores.collect()) == pytest.approx(exact_page_rank(edges), rel=0.01)


def test_frequent_itemsets_with_baskets_spanning_multiple_rows(spark, chance):
    items = [f"item {i:03d}" for i in range(150)]
    baskets = [
        items,
        items[::2],
        *(chance.sample(items, chance.randint(1, 9)) for _ in range(200)),
    ]
    baskets += [items[62:67], items[126:131], items[-3:]] * 2
    support = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in itertools.combinations(sorted(basket), size)
    )

    def compute_lift(itemset):
        independent_support = math.prod(
            support[(item,)] / len(baskets) for item in itemset
        )
        return support[itemset] / len(baskets) / independent_support

    expected = [
        (*(*itemset, None)[:3], count, compute_lift(itemset))
        for itemset, count in support.items()
        if len(itemset) > 1 and count >= 3
    ]
    data = [
        (i, item)
        for i, basket in enumerate(baskets)
        for item in [*basket, basket[0], None]
    ]
    df = create_df(spark, [*data, (-1, None)], "basket int, item string")
    result = find_frequent_itemsets(
        df, ["basket"], "item", min_count=2, min_share=Fraction(1, 100)
    )
    assert_same_rows(result.collect(), expected)


def test_nearest_neighbours_across_blocks_with_ties_and_isolated_vectors(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(neighbours, "_VISITORS_PER_TASK", 150)
    monkeypatch.setattr(neighbours, "_CONES_PER_TASK", 4)
    monkeypatch.setattr("camtally.operators.vector_blocks._FEATURES_PER_PRODUCT", 16)
    vectors = {
        vector_id: {
            chance.randrange(40): chance.randint(1, 9)
            for _ in range(chance.randint(1, 5))
        }
        for vector_id in range(-100, 200)
    }
    vectors |= {
        vector_id: {0: vector_id, 1: 2 * vector_id} for vector_id in range(200, 350)
    }
    vectors |= {400: {100: 1}, 401: {101: 1, 102: 900}, 402: {101: 1, 103: 900}}

    candidates = defaultdict(list)
    for (id_a, vec_a), (id_b, vec_b) in itertools.permutations(vectors.items(), 2):
        if dot_product := sum(
            weight * vec_b.get(feature, 0) for feature, weight in vec_a.items()
        ):
            cosine = (
                dot_product / math.hypot(*vec_a.values()) / math.hypot(*vec_b.values())
            )
            candidates[id_a].append((-round(cosine, 9), id_b, cosine))
    expected = [
        (vector_id, rank, neighbour, cosine)
        for vector_id, matches in candidates.items()
        for rank, (_, neighbour, cosine) in enumerate(sorted(matches)[:5], start=1)
    ]
    data = [
        (vector_id, *entry)
        for vector_id, vector in vectors.items()
        for entry in vector.items()
    ]
    df = create_df(spark, data, "owner bigint, feature int, weight bigint")
    assert_same_rows(neighbours.nearest_by_cosine(df, 5).collect(), expected)
