"""Test the compiled BPE transducer against the tokenizers library."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from camtally.llm.arrays import Ragged, sizes_to_offsets
from camtally.llm.bpe_transducer import FINAL, CountingTransducer, MergeRules
from camtally.llm.state_scan import count_tokens
from camtally.llm.token_counts import TokenCounter, with_token_counts
from camtally.llm.tokenizer_files import read_definition, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows, explain_plan

EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "aa",
        "o",
        "s",
        "re",
        "'",
        "'s",
        "'ll",
        "'D",
        "!",
        "-",
        "0",
        "٣",
        "½",
        "</w>",
    ),
    *(" ", "\n", "\0", "\x1c", "\x85", "\xa0", "\u180e", "\u200b", "\u3000", "\ufeff"),
    *("É", "é", "\u0327", "İ", "Σ", "ß", "ẞ", "ǅ", "Å", "\u1100", "\u1161", "漢", "😀"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("word_bpe_49k.json")


def reference_token_counts(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [len(encoding.ids) for encoding in encodings]


def apply_bpe_merges(word, merges):
    """Run reference BPE: apply the merges in order, each from left to right."""
    tokens = list(word)
    for left, right in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
    return tokens


@pytest.mark.parametrize("seed, chunk_symbols", [*enumerate([1, 2, 3, 5, 64])])
def test_random_merges_match_reference_bpe_across_chunk_sizes(seed, chunk_symbols):
    rng = random.Random(seed)
    merges = {}
    inner_tokens = ["a", "b"]
    final_tokens = [chr(ord(letter) + FINAL) for letter in inner_tokens]
    stems = (
        "".join(stem)
        for n in range(9)
        for stem in itertools.product(inner_tokens, repeat=n)
    )
    words = [stem + suffix for stem in stems for suffix in final_tokens]
    while len(merges) < 30:
        left = rng.choice(inner_tokens)
        right = rng.choice(inner_tokens + final_tokens)
        if left + right not in merges and len(left + right) < 6:
            merges[left + right] = left, right
            (final_tokens if right in final_tokens else inner_tokens).append(
                left + right
            )

    symbols = np.array(list(map(ord, "".join(words))), np.uint16)
    word_symbols = Ragged(symbols, sizes_to_offsets(list(map(len, words))))
    transducer = CountingTransducer(MergeRules(list(merges.values())))
    expected = [len(apply_bpe_merges(word, merges.values())) for word in words]
    for _ in range(2):
        assert (
            count_tokens(transducer, word_symbols, chunk_symbols).tolist() == expected
        )
        transducer.trim(max_transitions=0)


def test_counts_match_reference_for_edge_cases_and_concatenated_tokens(path):
    rng = random.Random(1)
    vocabulary = sorted(
        t.removesuffix("</w>") for t in Tokenizer.from_file(path).get_vocab()
    )
    unicode_chars = [
        chr(code) for code in range(0, 0x32000, 61) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for fragments, fragment_limit in [
            (EDGE_CASE_FRAGMENTS, 30),
            (vocabulary, 6),
            (unicode_chars + EDGE_CASE_FRAGMENTS * 20, 8),
        ]
        for _ in range(1500)
    ]
    counter = TokenCounter(read_definition(path), chunk_symbols=7)
    assert counter(pa.array(texts)).to_pylist() == reference_token_counts(path, texts)


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, path):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS)).withColumnRenamed(
        "lang", "n_tokens"
    )
    result = with_token_counts(docs, path)
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    byte_counts = [len(text.encode()) for text in texts]
    expected = zip(
        [row[0] for row in EDGE_CASE_ROWS],
        byte_counts,
        reference_token_counts(path, texts),
    )
    assert_same_rows(result.select("doc_id", "n_bytes", "n_tokens").collect(), expected)
    assert_colliding_columns_preserved(result)
    assert "Exchange" not in explain_plan(result)


def test_rejects_unsupported_tokenizer_and_out_of_order_merges(spark):
    with pytest.raises(ValueError, match="can be compiled"):
        with_token_counts(documents(spark, []), tokenizer_path("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="earlier ones"):
        MergeRules([("ab", "c"), ("a", "b")])
