"""Deduplicate runs of lines across the corpus using only DataFrame functions.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash of each window as
   a fingerprint. Any run that meets the threshold contains a full window, so all of its
   occurrences are guaranteed to have a fingerprint at the same offset.
2. Positions are semi-joined to the fingerprints that occur more than once, which filters out most
   of the corpus.
3. Each remaining position is extended left and right. Positions with identical extensions match,
   and all but the earliest are duplicates. Grouping by extension compares all positions of a
   fingerprint at once, so a passage in a million documents costs a million rows rather than one
   row per pair.
4. Overlapping extensions of neighbouring fingerprints are merged into the runs to remove.

A text shorter than one window has no fingerprint. It enters step 3 as a single run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from camtally.llm.documents import (
    DIGEST,
    DOC_ID,
    DOCUMENT_KEY,
    TEXT,
    corpus_order,
    pack_rows,
    packed_col,
    unpack_rows,
    remove_lines,
)
from camtally.operators.joins import Lookup
from camtally.sources.workspace import materialize

_PADDING = " \t\v\f\r"


@dataclass(frozen=True)
class RunThreshold:
    """Minimum run size for deduplication. A run must reach either `lines` or `chars`."""

    lines: int = 3
    chars: int = 200

    def __post_init__(self):
        if self.lines < 1 or self.chars < 1:
            raise ValueError(
                f"a run needs at least one line and one character, not {self}"
            )

    def is_reached(self, lines: Column, start: Column, size: Column) -> Column:
        """Check whether the run of `size` lines at `start` is in bounds and meets the threshold."""
        lengths = F.slice(lines, start + 1, size)["length"]
        n_chars = aggregate(lengths, lit(0), lambda acc, length: acc + length)
        in_bounds = (start >= 0) & (start + size <= F.size(lines))
        return when(
            in_bounds, (size >= self.lines) | (n_chars >= self.chars)
        ).otherwise(False)


def remove_repeated_runs(
    docs: DataFrame, min_run: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove each run of lines that meets `min_run` and has an earlier, non-overlapping occurrence.

    Occurrences are ordered by document id, then by text hash, then by position in the text. Lines
    are compared with surrounding whitespace trimmed. Blank lines are preserved, and neither count
    toward a run nor break it. A whole text below `min_run` is removed if an earlier text consists
    of the same lines.

    Adds `n_lines_removed` and `removed_runs`, which holds the zero-based `first` and `last` line
    numbers of each removed run. Null and empty texts are unchanged. Duplicate rows are treated as
    one document, so they are not deduplicated against each other.
    """
    digest = xxhash64(TEXT)
    doc_lines = materialize(
        docs.select(
            DOC_ID, digest.alias(DIGEST), _hashed_lines().alias("lines")
        ).dropDuplicates(list(DOCUMENT_KEY))
    )
    fingerprints = _winnow_fingerprints(doc_lines, min_run)
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint").count().where(col("count") > 1)
    )
    matches = Lookup(shared_fingerprints.drop("count"), ["fingerprint"]).attach(
        fingerprints, "left_semi"
    )
    runs = _extend_matches(matches, min_run).unionByName(
        _short_text_runs(doc_lines, min_run)
    )
    duplicate_runs = _later_occurrences(materialize(runs))

    deletions = Lookup(_merge_repeated_runs(duplicate_runs), DOCUMENT_KEY)
    return unpack_rows(
        deletions.attach_to_wide(pack_rows(docs, doc_id=col(DOC_ID), digest=digest)),
        text=remove_lines(packed_col(TEXT), col("numbers")),
        n_lines_removed=coalesce(array_size("numbers"), lit(0)).cast("long"),
        removed_runs=coalesce("runs", array()),
    )


def _hashed_lines() -> Column:
    """Return the line number, hash and length of each trimmed, non-blank line."""

    def to_line_struct(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"),
            xxhash64(line).alias("hash"),
            F.length(line).alias("length"),
        )

    trimmed = transform(split(TEXT, "\n"), lambda line: btrim(line, lit(_PADDING)))
    return F.filter(transform(trimmed, to_line_struct), lambda line: line["length"] > 0)


def _winnow_fingerprints(doc_lines: DataFrame, min_run: RunThreshold) -> DataFrame:
    """Return one row per fingerprint, with its `position` and context lines (`around`).

    Each line's window is the shortest run starting at that line that meets `min_run`.
    """
    lines = col("lines")

    def find_min_hash_position(_: Column, start: Column) -> Column:
        sizes = map(lit, range(1, min_run.lines + 1))
        size = coalesce(*(when(min_run.is_reached(lines, start, n), n) for n in sizes))
        window = F.slice(lines, start + 1, size)["hash"]
        return (start + array_position(window, array_min(window)) - 1).cast("int")

    def with_context(position: Column) -> Column:
        n_preceding = least(position, lit(min_run.lines - 1))
        return struct(
            position.alias("position"),
            lines[position]["hash"].alias("fingerprint"),
            n_preceding.alias("above"),
            F.slice(
                lines, position - n_preceding + 1, n_preceding + min_run.lines
            ).alias("around"),
        )

    positions = array_distinct(array_compact(transform(lines, find_min_hash_position)))
    return doc_lines.select(*DOCUMENT_KEY, inline(transform(positions, with_context)))


def _extend_matches(matches: DataFrame, min_run: RunThreshold) -> DataFrame:
    """Extend each match into runs that meet `min_run`, trying every left/right split.

    An extension is skipped if two shorter qualifying runs cover it, which is always the case
    beyond `min_run.lines` lines.
    """
    extensions = [
        struct(lit(left).alias("left"), lit(size).alias("size"))
        for size in range(1, min_run.lines + 1)
        for left in range(size)
    ]
    context = col("around")
    start = col("above") - col("left")
    size = col("size")
    run = F.slice(context, start + 1, size)
    prefix_qualifies, suffix_qualifies = (
        min_run.is_reached(context, start + n, size - 1) for n in (0, 1)
    )
    return (
        matches.select("*", inline(array(*extensions)))
        .where(
            min_run.is_reached(context, start, size)
            & ~(prefix_qualifies & suffix_qualifies)
        )
        .select(
            *DOCUMENT_KEY,
            "fingerprint",
            xxhash64(run["hash"], run["length"]).alias("extension"),
            (col("position") - col("left")).alias("start"),
            run["number"].alias("numbers"),
        )
    )


def _short_text_runs(doc_lines: DataFrame, min_run: RunThreshold) -> DataFrame:
    """Return a single run for each non-blank text that is shorter than one window."""
    lines = col("lines")
    is_short = (F.size(lines) > 0) & ~min_run.is_reached(lines, lit(0), F.size(lines))
    return doc_lines.where(is_short).select(
        *DOCUMENT_KEY,
        array_min(lines["hash"]).alias("fingerprint"),
        xxhash64(lines["hash"], lines["length"]).alias("extension"),
        lit(0).alias("start"),
        lines["number"].alias("numbers"),
    )


def _later_occurrences(runs: DataFrame) -> DataFrame:
    """Return the runs that start after the end of their earliest occurrence."""
    join_keys = ["fingerprint", "extension"]
    earliest_df = (
        runs.groupBy(*join_keys)
        .agg(F.min(corpus_order("start")).alias("earliest"), count("*").alias("count"))
        .where(col("count") > 1)
        .drop("count")
    )
    earliest_end = col("earliest").withField(
        "start", col("earliest.start") + F.size("numbers")
    )
    matched_df = Lookup(earliest_df, join_keys).attach(runs, "inner")
    return matched_df.where(corpus_order("start") >= earliest_end)


def _merge_repeated_runs(duplicate_runs: DataFrame) -> DataFrame:
    """Collect each document's duplicate line `numbers` and merge them into maximal `runs`."""
    lines = col("lines")

    def find_run_boundaries(offset: int) -> Column:
        def is_boundary(line: Column, i: Column) -> Column:
            return ~get(lines, i + offset)["position"].eqNullSafe(
                line["position"] + offset
            )

        return F.filter(lines, is_boundary)["number"]

    def to_run_struct(first: Column, last: Column) -> Column:
        return struct(first.alias("first"), last.alias("last"))

    line = struct((col("start") + col("step")).alias("position"), "number")
    return (
        duplicate_runs.select(
            *DOCUMENT_KEY, "start", posexplode("numbers").alias("step", "number")
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set(line)).alias("lines"))
        .select(
            *DOCUMENT_KEY,
            lines["number"].alias("numbers"),
            zip_with(
                find_run_boundaries(-1), find_run_boundaries(1), to_run_struct
            ).alias("runs"),
        )
    )
