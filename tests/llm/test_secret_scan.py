"""Test the randomness checks and secret scanner. All keys and passwords here are fake."""

import hashlib
import random
import re
from itertools import pairwise
from statistics import mean

import pytest

from camtally.llm import jobs
from camtally.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
    runs,
    serial_correlation_p_value,
)
from camtally.llm.secret_scan import choose_cut_off, find_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, documents, with_colliding_columns
from tests.support import assert_same_rows, write_file

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
NAMES = "get set user account default session factory request handler message buffer".split()


def key(rng, encoding, length):
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


@pytest.mark.parametrize(
    "degrees, statistic", [(1, 3.841), (2, 5.991), (15, 24.996), (63, 82.529)]
)
def test_chi_squared_tail_matches_five_percent_critical_values(degrees, statistic):
    assert chi_squared_tail(statistic, degrees) == pytest.approx(0.05, abs=1e-4)


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_strings_have_uniform_p_values(encoding):
    rng = random.Random(1)
    assert infer_encoding(key(rng, encoding, 500)) == encoding
    p_values = [
        randomness_p_value(key(rng, encoding, 32), encoding) for _ in range(400)
    ]
    assert 0.4 < mean(p > 0.5 for p in p_values) < 0.65
    assert mean(p < 0.001 for p in p_values) < 0.02


def test_patterned_inputs_fail_randomness_checks():
    assert (
        runs([0, 15] * 16, 16) < 1e-6
        and serial_correlation_p_value(list(range(32)), 32) < 1e-6
    )
    for token in [
        "a1" * 16,
        "0123456789abcdefghijklmnopqrstuv",
        "dampfschifffahrtsweg",
        "7" * 999,
    ]:
        assert randomness_p_value(token, infer_encoding(token)) < 0.001


def test_cut_off_increases_with_many_non_random_strings():
    key_histogram = {
        0.001: 2,
        0.003: 7,
        0.01: 20,
        0.03: 70,
        0.1: 100,
        0.2: 100,
        0.3: 200,
        0.5: 500,
    }
    assert (
        choose_cut_off(key_histogram, 0.05) == choose_cut_off({0.003: 1}, 0.05) == 0.001
    )
    assert choose_cut_off(key_histogram | {0.001: 5000, 0.01: 900}, 0.05) == 0.03


def test_detects_keys_of_unknown_format_among_identifiers(spark):
    rng = random.Random(2)
    keys = [key(rng, "base62", rng.randint(24, 44)) for _ in range(200)]
    identifiers = [
        "".join(name.title() for name in rng.sample(NAMES, 5)) for _ in range(2000)
    ]
    rows = [(n, f"é😀 {token} end") for n, token in enumerate(keys + identifiers)]
    actual = find_secrets(
        with_colliding_columns(documents(spark, rows)), ["doc_id", "findings"]
    ).collect()
    spans = {row.doc_id: row.secrets for row in actual if row.secrets}
    assert (
        sum(spans.get(n) == [("random", 3, 3 + len(keys[n]))] for n in range(200))
        >= 190
    )
    assert mean(n >= 200 for n in spans) <= 0.05
    assert {row.findings for row in actual} == {"mine"}


def test_reports_heavily_duplicated_key_without_affecting_other_results(spark):
    rng = random.Random(5)
    keys = [key(rng, "base62", 40) for _ in range(300)]
    duplicated_key = next(
        token for token in keys if 0.1 < randomness_p_value(token, "base62") < 0.3
    )

    def get_flagged_ids(tokens):
        result = find_secrets(documents(spark, list(enumerate(tokens))))
        return {row.doc_id for row in result.collect() if row.secrets}

    baseline_ids = get_flagged_ids(keys)
    assert len(baseline_ids) >= 290
    assert get_flagged_ids(keys + [duplicated_key] * 3000) == baseline_ids | set(
        range(300, 3300)
    )


def test_detects_short_keys_and_keys_in_paths(spark):
    rng = random.Random(6)
    cases = [("see ", "base62", length) for length in (12, 15, 19)] + [
        ("https://example.test/v1/sk_live_", "base62", 32),
        ("https://example.test/account/settings/download/", "base62", 24),
        ("https://example.test/my-account/reset/", "url base64", 43),
        ("default_session_handler_", "base64", 40),
    ]
    samples = [
        (prefix, key(rng, *key_format))
        for prefix, *key_format in cases
        for _ in range(50)
    ]
    rows = [(n, f"{prefix}{token} end") for n, (prefix, token) in enumerate(samples)]
    secrets_by_doc = dict(find_secrets(documents(spark, rows)).collect())
    detected = []
    for n, (prefix, token) in enumerate(samples):
        spans = [span for span in secrets_by_doc[n] if span.kind == "random"]
        assert all(left.end <= right.start for left, right in pairwise(spans))
        detected.append(
            any(s.start <= len(prefix) and s.end == len(prefix + token) for s in spans)
        )
    assert min(sum(detected[i : i + 50]) for i in range(0, len(samples), 50)) >= 45


def test_distinguishes_random_key_from_placeholder_of_same_format(spark):
    rows = [
        (1, f"token={key(random.Random(4), 'hex', 40)}"),
        (2, f"token={'deadbeef' * 5}"),
    ]
    result = find_secrets(documents(spark, rows)).select("doc_id", "secrets.kind")
    assert dict(result.collect()) == {
        1: ["assign", "hex", "random"],
        2: ["assign", "hex"],
    }


def test_known_formats_match_reference_regexes(spark, tmp_path):
    def scan_with_regexes(text):
        matches_by_kind = [
            [m for m in re.finditer(ASSIGNMENT, text) if len(m[2]) >= 12],
            [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
            [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
        ]
        kinds = "assign", "access", "hex"
        spans = sorted(
            (m.start(), i, m.end())
            for i, matches in enumerate(matches_by_kind)
            for m in matches
        )
        serialized_spans = ",".join(
            f"{kinds[i]}:{start}:{end}" for start, i, end in spans
        )
        return (
            *map(len, matches_by_kind),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    fragments = [
        "password=",
        "API_KEY' : '",
        "Token:",
        "toKen=",
        "apikey",
        "=",
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "Q7W2E9R", "93f0c1ab", "5e", "x/y.z-"]
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices(fragments, k=40)), None, None) for n in range(400)
    ] + EDGE_CASE_ROWS
    write_file(tmp_path / "documents.parquet", rows, SCHEMA)
    actual = [
        (
            *row[:5],
            ",".join(span for span in row.spans.split(",") if "random" not in span),
        )
        for row in jobs.secret_scan(spark, tmp_path).collect()
    ]
    assert_same_rows(
        actual, [(row[0], *scan_with_regexes(row[1] or "")) for row in rows]
    )
    assert all(any(row[column_index] for row in actual) for column_index in (1, 2, 3))
