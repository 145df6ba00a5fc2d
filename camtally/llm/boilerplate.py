"""Cross-document boilerplate removal: drop lines that repeat across many pages of a host.

Frequencies are computed from line hashes only. If the set of frequent lines is small enough, it is
broadcast and no text is shuffled. Otherwise it is joined to the materialized hashes, and the lines
to remove are attached to the documents in a single final join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from camtally.llm.arrays import Ragged, find_sorted, find_run_boundaries, salt_hashes
from camtally.llm.blocks import block_slices, make_list_array, make_struct_array
from camtally.llm.documents import (
    DIGEST,
    DOC_ID,
    DOCUMENT_KEY,
    TEXT,
    pack_rows,
    packed_col,
    unpack_rows,
    sanitized_text,
    remove_lines,
)
from camtally.llm.words import DIGIT, CharClassifier, letters_and_digits, utf8_bytes
from camtally.operators.joins import Lookup
from camtally.sources.workspace import materialize

_PROFILE_SCHEMA = (
    "all_words long, lines array<struct<number: int, line: long, words: long>>"
)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for classifying lines as boilerplate and flagging documents as depleted.

    A line is boilerplate if it occurs in more than `always_allowed` of its host's documents and
    also exceeds `max_share` or `max_documents` of them. A document with lines removed is depleted
    if it retains fewer than `min_words_left` words, or less than `min_share_left` of its words.
    """

    max_documents: int = 100
    max_share: float = 0.01
    always_allowed: int = 3
    min_words_left: int = 10
    min_share_left: float = 0.2


def remove_boilerplate(
    docs: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove lines that occur in too many distinct documents from the same `host`.

    Lines are compared by their words, ignoring case and punctuation and treating all numbers as
    equal. Lines with no words are kept. Adds `n_lines_removed`, `n_words_removed` and `depleted`.
    Texts with no boilerplate, including null and empty ones, are unchanged and not depleted. Null
    is treated as a separate host, and duplicate rows count as one document.
    """
    n_lines = coalesce(array_size("lines"), lit(0)).cast("long")
    n_words = aggregate("lines.words", lit(0).cast("long"), lambda acc, n: acc + n)
    min_words = greatest(
        lit(limits.min_words_left), limits.min_share_left * col("all_words")
    )
    return unpack_rows(
        _with_boilerplate(docs, host, limits),
        text=remove_lines(packed_col(TEXT), when(n_lines > 0, col("lines.number"))),
        n_lines_removed=n_lines,
        n_words_removed=coalesce(n_words, lit(0)),
        depleted=(n_lines > 0) & (col("all_words") - n_words < min_words),
    )


def _with_boilerplate(
    docs: DataFrame, host: str, limits: BoilerplateThresholds
) -> DataFrame:
    """Return packed rows, with boilerplate `lines` and the `all_words` count on affected rows."""
    digest = xxhash64(host, col(host).isNull(), TEXT)
    profiles = materialize(
        docs.select(
            DOC_ID, digest.alias(DIGEST), xxhash64(host).alias("host"), _profile(host)
        )
        .select(*DOCUMENT_KEY, "host", "profile.*")
        .dropDuplicates(list(DOCUMENT_KEY))
    )
    frequent_lines = Lookup(_frequent_lines(profiles, limits), ["line"])
    if frequent_lines.is_small:
        hashes = np.sort(frequent_lines.rows.toArrow()["line"].to_numpy())
        return pack_rows(docs, profile=_profile(host, only=hashes)).select(
            "*", "profile.*"
        )

    lines = profiles.select(*DOCUMENT_KEY, "all_words", inline("lines"))
    boilerplate_by_doc = Lookup(
        frequent_lines.attach(lines, "left_semi")
        .groupBy(*DOCUMENT_KEY, "all_words")
        .agg(collect_list(struct("number", "words")).alias("lines")),
        DOCUMENT_KEY,
    )
    return boilerplate_by_doc.attach_to_wide(
        pack_rows(docs, doc_id=col(DOC_ID), digest=digest)
    )


def _frequent_lines(profiles: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    """Return line hashes over their host's limits. Map-side aggregation handles line and host skew."""
    doc_frequency = col("documents")
    host_sizes = profiles.groupBy("host").agg(count("*").alias("host_size"))
    repeated_lines = (
        profiles.select("host", explode(array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("documents"))
        .where(doc_frequency > limits.always_allowed)
    )
    threshold = least(lit(limits.max_documents), limits.max_share * col("host_size"))
    with_host_size = Lookup(host_sizes, ["host"]).attach(
        repeated_lines, "inner", like=profiles
    )
    return with_host_size.where(doc_frequency > threshold).select("line")


def _profile(host: str, only: np.ndarray | None = None) -> Column:
    """Return a struct of total word count (`all_words`) and `lines` (index, hash, word count).

    Line hashes are salted with the host. Every line with at least one word is included, unless
    `only` provides a sorted array of line hashes to filter by.
    """

    def profile_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        classifier = CharClassifier(letters_and_digits)
        for host_hashes, texts in batches:
            for block in block_slices(texts):
                yield _profile_block(
                    host_hashes[block].to_numpy(), texts[block], classifier, only
                )

    profile_udf = arrow_udf(profile_batches, _PROFILE_SCHEMA).asNondeterministic()
    return profile_udf(xxhash64(host), sanitized_text()).alias("profile")


def _profile_block(
    host_hashes: np.ndarray,
    texts: pa.Array,
    classifier: CharClassifier,
    only: np.ndarray | None,
) -> pa.Array:
    lowercased = pc.utf8_lower(texts)
    words = classifier.words(lowercased)
    word_hashes = words.hashes().values
    word_hashes[words.classes == DIGIT] = 0

    newlines = np.flatnonzero(words.data == ord("\n"))
    newlines_before_word = np.searchsorted(newlines, words.starts)
    newlines_before_text = np.searchsorted(
        newlines, utf8_bytes(lowercased).offsets[:-1]
    )
    lines = Ragged(
        word_hashes, find_run_boundaries(newlines_before_word, words.offsets)
    )
    lines_by_text = Ragged(
        lines.digests(), np.searchsorted(lines.offsets, words.offsets)
    )
    text_indices = lines_by_text.owners()
    line_numbers = (
        newlines_before_word[lines.offsets[:-1]] - newlines_before_text[text_indices]
    )
    line_hashes = salt_hashes(lines_by_text.values, host_hashes[text_indices]).view(
        np.int64
    )

    selected = np.arange(len(lines))
    if only is not None:
        selected = selected[find_sorted(only, line_hashes) >= 0]
    line_structs = make_struct_array(
        number=line_numbers.astype(np.int32), line=line_hashes, words=lines.sizes()
    ).take(selected)
    offsets = np.searchsorted(selected, lines_by_text.offsets)
    return make_struct_array(
        all_words=np.diff(words.offsets), lines=make_list_array(line_structs, offsets)
    )
