"""Per-document text quality statistics: length, symbol counts and repetition."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from camtally.llm.arrays import Ragged, salt_hashes
from camtally.llm.blocks import map_texts, make_struct_array
from camtally.llm.documents import with_struct_fields
from camtally.llm.words import ASCII_SPACE, CharClassifier, between_spaces

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SPACE_AND_CONTINUATION_BYTES = ASCII_SPACE.encode() + bytes(range(0x80, 0xC0))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five count columns, all 0 for null or empty text. Words are split on ASCII whitespace.

    - `n_words`: number of words.
    - `word_chars`: total code points in those words.
    - `n_symbols`: occurrences of the characters in `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a `REPEAT_WINDOW`-word n-gram that repeats in the text.
    """
    return with_struct_fields(
        docs, map_texts(_TextStatisticsCalculator, _STATISTICS_SCHEMA)
    )


def is_short_or_repetitive(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Flag short or repetitive documents using the columns added by `with_text_statistics`."""
    n_words = col("n_words")
    return (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )


class _TextStatisticsCalculator:
    def __init__(self):
        self._alphabet = CharClassifier(between_spaces)

    def __call__(self, texts: pa.Array) -> pa.Array:
        word_hashes = self._alphabet.words(texts).hashes()
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return make_struct_array(
            n_words=word_hashes.sizes(),
            word_chars=[
                len(t.translate(None, _SPACE_AND_CONTINUATION_BYTES)) for t in encoded
            ],
            n_symbols=[len(t) - len(t.translate(None, SYMBOLS)) for t in encoded],
            n_dup_lines=[_count_duplicate_lines(t) for t in encoded],
            n_repeat_words=_count_repeated_words(word_hashes),
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    ngrams = word_hashes.windows(REPEAT_WINDOW)
    doc_indices = ngrams.owners()
    keys = salt_hashes(ngrams.values, doc_indices)
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = order[np.concatenate([duplicate_positions, duplicate_positions + 1])]

    ngram_starts = (
        repeated + (word_hashes.offsets - ngrams.offsets)[doc_indices[repeated]]
    )
    is_covered = np.zeros(len(word_hashes.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[ngram_starts + offset] = True
    return Ragged(is_covered, word_hashes.offsets).sums()
