"""Test source targets against a reference implementation, and the resulting copy counts."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from camtally.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    source_targets,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
    with_colliding_columns,
)
from tests.support import create_df, collect_sorted

CYCLIC_WEIGHTS = round_robin_weights([5, 2, 1])


def redistribute_shares(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped_targets = {}
    while True:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()), sum(weights.values())
        )
        over_cap = [
            name
            for name, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: float(weight * size_per_weight)
                for name, weight in weights.items()
            }
        for name in over_cap:
            capped_targets[name] = 3 * sizes[name]
            del weights[name]


def test_redistributes_excess_share_of_capped_sources(spark):
    rng = random.Random(3)
    names = [None, "", "B", "é", "～", "😀", *(f"src{n}" for n in range(200))]
    sizes = {name: int(rng.paretovariate(0.8) * 9) - 9 for name in names}
    targets = source_targets(
        create_df(spark, sizes.items(), "source string, size bigint"), CYCLIC_WEIGHTS
    )
    assert {row.source: row.target for row in targets.collect()} == pytest.approx(
        redistribute_shares(sizes)
    )


def test_copy_counts_round_sampling_rate_and_approximate_target(spark, lookup_plan):
    source = (
        when(col("id") % 10 < 7, "hot")
        .when(col("id") % 10 < 9, "books")
        .alias("source")
    )
    docs = spark.range(20_000).select(col("id").alias("doc_id"), source)
    weighting = weights_by_name({"hot": 1, "books": 2}, others=1)
    mix_plan = plan_mix(docs, weighting, lit(1), MixConfig(seeds=1))
    totals = mix_plan.groupBy("source", "target").agg(
        F.sum("copies"), collect_set("copies")
    )
    for name, target, sampled_size, copies in totals.collect():
        assert target == {"hot": 5000, "books": 10_000, None: 5000}[name]
        assert set(copies) == ({0, 1} if name == "hot" else {2, 3})
        assert abs(sampled_size - target) < 3 * math.sqrt(target)


def test_small_sources_approximate_targets_regardless_of_partitioning(spark):
    rng = random.Random(8)
    rows = [(n, f"src{n % 12}", int(rng.lognormvariate(5, 1))) for n in range(600)]
    docs = create_df(spark, rows, "doc_id bigint, source string, size bigint")
    mix_plan = plan_mix(docs, CYCLIC_WEIGHTS, col("size"))
    totals = mix_plan.groupBy("source", "target").agg(
        F.sum(col("copies") * col("size"))
    )
    assert all(
        abs(sampled_size / target - 1) < 0.05
        for _, target, sampled_size in totals.collect()
    )
    assert collect_sorted(
        plan_mix(docs.repartition(7), CYCLIC_WEIGHTS, col("size"))
    ) == collect_sorted(mix_plan)


def test_edge_case_rows_are_replicated_unchanged(spark):
    rows = [(n, generate_text(n, 2000), "en", "b") for n in range(30)] + EDGE_CASE_ROWS
    docs = with_colliding_columns(documents(spark, rows)).withColumnRenamed(
        "lang", "copies"
    )
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    plan_rows = plan_mix(docs, CYCLIC_WEIGHTS).collect()
    expected = Counter()
    for row in plan_rows:
        expected[row.doc_id, row.text] += row.copies
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        redistribute_shares(sizes)
    )
    assert len(plan_rows) == len(rows) and max(row.copies for row in plan_rows) == 3

    mixed_rows = collect_sorted(mix_sources(docs, CYCLIC_WEIGHTS))
    assert Counter(row[:2] for row in mixed_rows) == +expected
    assert set(mixed_rows) <= set(collect_sorted(docs))


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        round_robin_weights(weights)
