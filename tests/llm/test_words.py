"""Test the array helpers against pure-Python reference implementations."""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from camtally.llm.blocks import ROW_BYTES, block_slices
from camtally.llm.words import (
    GAP,
    CharClassifier,
    as_strings,
    between_spaces,
    letters_and_digits,
)

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
string_types = st.sampled_from([pa.string(), pa.large_string()])
similar_words = st.sampled_from(["a", "a\0", "b" * 8, "b" * 9, "b" * 16 + "c"])


@pytest.mark.parametrize("classify", [between_spaces, letters_and_digits])
@fast_settings
@given(texts=st.lists(st.text(), max_size=5), kind=string_types)
def test_splits_words_by_character_class(classify, texts, kind):
    expected = [
        [
            "".join(run)
            for char_class, run in groupby(text, classify)
            if char_class != GAP
        ]
        for text in texts
    ]
    result = CharClassifier(classify).words(pa.array(["skipped", *texts], kind)[1:])
    actual_words = as_strings(
        result.spellings(np.arange(len(result.starts)))
    ).to_pylist()
    assert actual_words == [word for words in expected for word in words]
    assert result.hashes().sizes().tolist() == list(map(len, expected))


@fast_settings
@given(st.lists(st.lists(similar_words), max_size=4))
def test_window_hashes_match_iff_words_match(texts):
    column = pa.array([" ".join(words) for words in texts], pa.string())
    windows = CharClassifier(between_spaces).words(column).hashes().windows(2)
    bigrams_by_text = [list(zip(words, words[1:])) for words in texts]
    all_bigrams = [bigram for bigrams in bigrams_by_text for bigram in bigrams]
    hashes = windows.values.tolist()
    assert (
        len(set(zip(all_bigrams, hashes, strict=True)))
        == len(set(all_bigrams))
        == len(set(hashes))
    )
    distinct, counts = windows.tallied()
    assert distinct.sizes().tolist() == [
        len(set(bigrams)) for bigrams in bigrams_by_text
    ]
    assert sorted(counts) == sorted(
        n for bigrams in bigrams_by_text for n in Counter(bigrams).values()
    )


def test_blocks_are_bounded_and_cover_all_rows():
    texts = pa.array(["", "", "", "a", "a" * 9 * ROW_BYTES, "aa"])
    blocks = block_slices(texts, block_bytes=3 * ROW_BYTES)
    assert list(blocks) == [slice(0, 3), slice(3, 5), slice(5, 6)]
    assert not list(block_slices(texts[:0]))
