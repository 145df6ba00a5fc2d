"""Test FTRL updates and classifier accuracy on held-out documents."""

from statistics import mean

import numpy as np
import pytest

from camtally.llm import jobs, quality_classifier
from camtally.llm.quality_classifier import (
    FtrlLearner,
    TrainingConfig,
    train_classifier,
    with_quality_score,
)
from camtally.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def example(number):
    """Build a (doc_id, text) example. Both classes use the same marker words, in opposite order."""
    return (
        number,
        f"{generate_text(number, 4)} {'well made' if number % 2 else 'made well'} {number}",
    )


def test_unregularized_ftrl_matches_adagrad():
    rng = np.random.default_rng(0)
    slots = np.arange(4)
    learner = FtrlLearner(TrainingConfig(slots=4, alpha=0.5, beta=1, l1=0))
    weights = np.zeros(4)
    squared_gradient_sum = np.zeros(4)
    for step in range(30):
        features = rng.normal(size=4)
        gradient = (1 / (1 + np.exp(-weights @ features)) - step % 2) * features
        squared_gradient_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_gradient_sum)) * gradient
        learner.update(slots, features, step % 2)
    assert learner.weights(slots) == pytest.approx(weights)


def test_l1_keeps_weight_at_zero_for_small_gradient():
    learner = FtrlLearner(TrainingConfig(slots=2, l1=0.1))
    learner.update(np.arange(2), np.array([1.0, 0.1]), 1)
    assert np.sign(learner.weights(slice(None))).tolist() == [1, 0]


def test_sharded_training_learns_word_order_despite_repartitioning_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "_EXAMPLES_PER_SHARD", 40)
    docs = with_colliding_columns(
        documents(spark, [*map(example, range(200)), *EDGE_CASE_ROWS])
    )
    label_rows = [(n, n % 2) for n in range(150)]
    label_rows += [(None, 1), (151, None), (900, 0), (904, 0), (904, 1)]
    labels = with_colliding_columns(create_df(spark, label_rows, LABEL_SCHEMA))
    config = TrainingConfig(max_examples=120)
    model = train_classifier(docs, labels, training=config)
    retrained_model = train_classifier(
        docs.repartition(7), labels.union(labels), training=config
    )
    assert retrained_model.weights == pytest.approx(model.weights)

    result = with_quality_score(docs.withColumnRenamed("lang", "score"), model)
    scores = dict(result.select("doc_id", "score").collect())
    assert [round(scores[n]) for n in range(150, 200)] == [0, 1] * 25
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[900] == scores[901] == pytest.approx(1 / (1 + np.exp(-model.weights[0])))
    )
    assert_colliding_columns_preserved(result)


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:4])
    model = train_classifier(docs, create_df(spark, [], LABEL_SCHEMA))
    assert {row.score for row in with_quality_score(docs, model).collect()} == {0.5}


def test_held_out_accuracy(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    rows = (
        jobs.quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            mean(row.predicted == label for row in rows if row.quality == label) >= 0.9
        )
