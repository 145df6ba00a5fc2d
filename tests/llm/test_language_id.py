"""Test language identification against a reference implementation and on held-out documents."""

import math
from collections import Counter
from statistics import mean

import pytest

from camtally.llm import jobs
from camtally.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from camtally.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import collect_sorted

TRAINING_TEXTS = {
    "de": "der hund und die katze schlafen über dem großen haus und der see",
    "en": "the dog and the cat sleep through the night and see nothing",
    "ru": "собака и кошка спят над большим домом",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, f"{text.capitalize()}, 42!", lang, None)
        for lang, text in TRAINING_TEXTS.items()
    ]
    rows += [
        (1, None, "fr", "a"),
        (2, "123", "es", "a"),
        (3, "untagged words", None, "a"),
    ]
    return train_language_model(with_colliding_columns(documents(spark, rows)))


def plain_prediction(text):
    def extract_features(word, order):
        padded = f" {word} "
        return (
            [padded[n : n + order] for n in range(len(padded) - order + 1)]
            if order
            else [word]
        )

    def compute_costs(word):
        for order in (0, 4, 3, 2, 1):
            feature_counts = [
                Counter(
                    feature
                    for token in sample.split()
                    for feature in extract_features(token, order)
                )
                for sample in TRAINING_TEXTS.values()
            ]
            if known := [
                f
                for f in extract_features(word, order)
                if any(f in c for c in feature_counts)
            ]:
                return [
                    mean(-math.log10(c[f] / c.total() or 1e-7) for f in known)
                    for c in feature_counts
                ]

    likelihoods = [
        10 ** -mean(lang_costs) for lang_costs in zip(*map(compute_costs, text.split()))
    ]
    max_likelihood = max(likelihoods)
    return list(TRAINING_TEXTS)[likelihoods.index(max_likelihood)], pytest.approx(
        max_likelihood / sum(likelihoods)
    )


def test_prefers_whole_words_and_backs_off_to_ngrams(spark, model):
    texts = [
        "the cat",
        "see",
        "schlafender",
        "thing",
        "домик",
        "xß",
        "漢",
        "der dog кошками qq",
    ]
    predictions = identify_language(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    assert model.languages == tuple(TRAINING_TEXTS)
    assert [(row.lang_pred, row.score) for row in predictions] == list(
        map(plain_prediction, texts)
    )
    assert [row.lang_pred for row in predictions[:5]] == ["en", "en", "de", "en", "ru"]


def test_scoring_includes_features_beyond_max_entries(spark, lookup_plan):
    training_docs = documents(
        spark, [(None, text, lang, None) for lang, text in TRAINING_TEXTS.items()]
    )
    texts = [
        "the cat cat",
        "see",
        "katze",
        "schlafender",
        "xß",
        "漢",
        "der dog кошками qq",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "домик"), (None, None), (9, "42")]
    docs = with_colliding_columns(documents(spark, rows))
    result = identify_language(docs, train_language_model(training_docs, max_entries=3))
    predictions = result.collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(rows)
    for row in predictions:
        expected = (
            ("und", 0.0) if row.text in (None, "42") else plain_prediction(row.text)
        )
        assert (row.lang_pred, row.score) == expected
    assert_colliding_columns_preserved(result)


@pytest.mark.parametrize("max_entries", [2, 500_000])
def test_rare_word_predicts_its_training_language(spark, max_entries):
    training_docs = documents(
        spark, [(1, "the " * 999 + "hunde", "en", "a"), (2, "hund", "de", "a")]
    )
    model = train_language_model(
        training_docs, min_frequency=0.1, max_entries=max_entries
    )
    assert (
        identify_language(documents(spark, [(1, "hunde")]), model).first().lang_pred
        == "en"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_colliding_columns(
        documents(spark, [(1, "42 !"), (2, "\u0301"), *EDGE_CASE_ROWS])
    )
    result = identify_language(docs.withColumnRenamed("source", "score"), model)
    for row in result.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (TRAINING_TEXTS if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    assert_colliding_columns_preserved(result)


def test_filters_out_low_confidence_texts(spark, model):
    texts = ["the dog", "die Katze", "漢字", None, "42"]
    docs = with_colliding_columns(documents(spark, list(enumerate(texts))))
    assert (
        collect_sorted(filter_by_language_score(docs, model))
        == collect_sorted(docs)[:2]
    )


def test_model_respects_max_entries_and_handles_no_labeled_data(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert (
        sum(
            len(table.gains)
            for table in train_language_model(docs, max_entries=50).tables
        )
        == 50
    )
    untrained_result = identify_language(
        docs, train_language_model(docs.where("lang IS NULL"))
    )
    assert set(collect_sorted(untrained_result.select("lang_pred", "score"))) == {
        ("und", 0.0)
    }


def test_held_out_accuracy(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        jobs.language_id(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert len(rows) > 100 and mean(row.lang == row.lang_pred for row in rows) >= 0.98
