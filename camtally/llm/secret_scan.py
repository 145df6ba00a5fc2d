"""Detect credentials using known patterns and randomness tests.

Texts are scanned once and never shuffled. The only corpus-wide aggregate is a histogram of the
p-values of distinct tokens, stratified by encoding and length, which sets a cut-off per stratum.
The tests have low power on short tokens, so these get stricter cut-offs wherever ordinary text is
likely to cause false positives.
"""

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    map_from_arrays,
    signum,
    sort_array,
    struct,
    transform,
    zip_with,
)

from camtally.llm.blocks import map_texts
from camtally.llm.documents import DOC_ID, TEXT, pack_rows, unpack_rows
from camtally.llm.randomness import infer_encoding, randomness_p_value
from camtally.sources.workspace import materialize

# Each kind's regex and the minimum length of its last group (or the whole match if it has none).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
}
RANDOM = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM)

# Lower edges of the p-value histogram bins. A token below the first one is never a secret.
CUT_OFFS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.4, 0.5)

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"

# `+/` and `_-` can be part of a key or delimit it, so tokens are split on each pair and on both.
_PART_CHARS = "[A-Za-z0-9_-]", "[A-Za-z0-9+/]", "[A-Za-z0-9]"

_RATING_SCHEMA = "struct<stratum: string, p_value: double, token_hash: long>"
_RATING_TYPE = pa.struct(
    {"stratum": pa.string(), "p_value": pa.float64(), "token_hash": pa.int64()}
)
_FINDINGS_SCHEMA = (
    f"array<struct<kind: string, start: long, end: long, rating: {_RATING_SCHEMA}>>"
)
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "rating": _RATING_TYPE,
    }
)


def find_secrets(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = (DOC_ID,),
    min_length: int = 12,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return `passthrough_cols` and a `secrets` array of `kind`, `start` and `end` for every row.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then in
    `SECRET_KINDS` order. Each kind reports its leftmost matches, and only spans of different kinds
    can overlap. The `random` kind covers tokens of at least `min_length` characters that pass the
    randomness tests, such that at most an estimated `false_discovery_rate` of the distinct ones
    are ordinary text. Duplicate tokens do not affect the outcome. A token with separators, such as
    a path, is also tested part by part, and overlapping detections are merged. Null and empty
    texts have no secrets.
    """
    if min_length < 2:
        raise ValueError(f"strings of {min_length} characters cannot be tested")
    findings = map_texts(lambda: _SecretScanner(min_length), _FINDINGS_SCHEMA)
    packed = pack_rows(
        docs.select(*dict.fromkeys([*passthrough_cols, TEXT])), findings=findings
    )
    candidates = materialize(
        unpack_rows(packed, secrets=col("findings")).select(
            *passthrough_cols, "secrets"
        )
    )
    cut_offs = _cut_offs_by_stratum(
        candidates.select(inline("secrets")), false_discovery_rate
    )

    def is_random_secret(span: Column) -> Column:
        rating = span["rating"]
        return (span["kind"] == RANDOM) & (
            rating["p_value"] >= cut_offs[rating["stratum"]]
        )

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM)
    random_spans = F.filter("secrets", is_random_secret)
    filtered = pack_rows(
        candidates,
        known=transform(pattern_spans, lambda span: span.dropFields("rating")),
        starts=sort_array(random_spans["start"]),
        ends=sort_array(random_spans["end"]),
    )
    secrets = concat("known", _merge_overlapping_spans(col("starts"), col("ends")))
    return unpack_rows(filtered, secrets=array_sort(secrets, _compare_spans))


def choose_cut_off(histogram: dict[float, int], false_discovery_rate: float) -> float:
    """Return the lowest cut-off whose estimated false discovery rate is within the limit.

    Following Storey (2002), the top bin is assumed to contain only random tokens. Their p-values
    are uniform, so its count gives the expected number above any cut-off, and any excess counts as
    false positives. A margin of two standard deviations avoids missing a lone key in a small corpus.
    """
    top_bin_count = histogram.get(CUT_OFFS[-1], 0) + 1
    estimated_random = (top_bin_count + 2 * math.sqrt(top_bin_count)) / (
        1 - CUT_OFFS[-1]
    )
    for cut_off in CUT_OFFS[:-1]:
        num_flagged = sum(
            count for start, count in histogram.items() if start >= cut_off
        )
        if (
            num_flagged - estimated_random * (1 - cut_off)
            <= false_discovery_rate * num_flagged
        ):
            return cut_off
    return CUT_OFFS[-1]


def _cut_offs_by_stratum(spans: DataFrame, false_discovery_rate: float) -> Column:
    """Build a map from stratum to cut-off. The collected histograms are small at any corpus size."""
    bin_start = array_max(
        F.filter(lit(list(CUT_OFFS)), lambda edge: edge <= col("p_value"))
    )
    # Deduplicate tokens: copies share a p-value and would inflate the false positive estimate.
    distinct_tokens = spans.where(col("kind") == RANDOM).select("rating.*").distinct()
    counts = distinct_tokens.groupBy("stratum", bin_start).count()
    histograms = defaultdict(dict)
    for stratum, start, count in counts.collect():
        histograms[stratum][start] = count
    cut_offs = [
        choose_cut_off(bins, false_discovery_rate) for bins in histograms.values()
    ]
    return map_from_arrays(
        lit(list(histograms)).cast("array<string>"), lit(cut_offs).cast("array<double>")
    )


def _merge_overlapping_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping intervals into `random` spans, given their sorted starts and ends."""

    def make_random_span(start: Column, end: Column) -> Column:
        return struct(lit(RANDOM).alias("kind"), start.alias("start"), end.alias("end"))

    merged_starts = F.filter(
        starts, lambda start, i: start >= coalesce(get(ends, i - 1), start)
    )
    merged_ends = F.filter(
        ends, lambda end, i: end <= coalesce(get(starts, i + 1), end)
    )
    return zip_with(merged_starts, merged_ends, make_random_span)


def _compare_spans(left: Column, right: Column) -> Column:
    def sort_key(span: Column) -> Column:
        return span["start"] * len(SECRET_KINDS) + array_position(
            lit(list(SECRET_KINDS)), span["kind"]
        )

    return signum(sort_key(left) - sort_key(right)).cast("int")


class _SecretScanner:
    """Find candidate secrets in each text. A fast regex prefilter skips texts with no match."""

    def __init__(self, min_length: int):
        self._patterns = {
            kind: pattern for kind, (pattern, _) in SECRET_PATTERNS.items()
        }
        pattern_suffix = f"{{{min_length},}}={{0,2}}"
        self._patterns[RANDOM] = _TOKEN_CHAR + pattern_suffix
        self._parts = [
            re.compile(char_class + pattern_suffix) for char_class in _PART_CHARS
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for kind, pattern in self._patterns.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
                findings[row] += (
                    self._random_spans(matches)
                    if kind == RANDOM
                    else _known_spans(matches, kind)
                )
        sorted_findings = [
            sorted(spans, key=lambda span: span["start"]) for spans in findings
        ]
        return pa.array(sorted_findings, pa.list_(_FINDING_TYPE))

    def _random_spans(self, matches: Iterator[re.Match]) -> Iterator[dict]:
        """Score tokens and their parts in separate strata, so parts cannot raise token cut-offs."""
        for match in matches:
            yield from _rate_candidate(match, "whole")
            splits = (
                pattern.finditer(match.string, *match.span()) for pattern in self._parts
            )
            for span, part in {
                part.span(): part for split in splits for part in split
            }.items():
                if span != match.span():
                    yield from _rate_candidate(part, "part")


def _make_span(kind: str, match: re.Match, **extra_fields: dict) -> dict:
    return {"kind": kind, "start": match.start(), "end": match.end(), **extra_fields}


def _known_spans(matches: Iterator[re.Match], kind: str) -> list[dict]:
    _, min_length = SECRET_PATTERNS[kind]
    return [
        _make_span(kind, m) for m in matches if len(m[m.lastindex or 0]) >= min_length
    ]


def _rate_candidate(match: re.Match, scope: str) -> Iterator[dict]:
    """Yield the match as a span with its randomness `rating`, unless it cannot be a secret."""
    token = match[0].rstrip("=")
    encoding = infer_encoding(token)
    if encoding and (p_value := randomness_p_value(token, encoding)) >= CUT_OFFS[0]:
        stratum = f"{scope}, {encoding}, length class {int(2 * math.log2(len(token)))}"
        digest = hashlib.blake2b(token.encode(), digest_size=8).digest()
        token_hash = int.from_bytes(digest, "big", signed=True)
        rating = {"stratum": stratum, "p_value": p_value, "token_hash": token_hash}
        yield _make_span(RANDOM, match, rating=rating)
