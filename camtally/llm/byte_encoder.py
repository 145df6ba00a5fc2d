"""Byte-level BPE encoding with the `tokenizers` library, cached to avoid re-encoding words.

Texts are split into pieces only where the pre-tokenizer is guaranteed to split, so a text's token
ids are the concatenation of the token ids of its pieces.
"""

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from camtally.llm.arrays import Ragged, sizes_to_offsets
from camtally.llm.blocks import block_slices, make_list_array
from camtally.llm.words import ASCII_SPACE, CharClassifier, as_strings, utf8_bytes

CACHE_BYTES = 12 * 2**20

_CALL_BYTES = 2**18
_SPACE, _MAYBE_SPACE, _LETTER, _STOP, _OTHER = range(5)
_PUNCTUATION = ".,;:!?"

# Pieces whose only whitespace is one leading space can be concatenated and still tokenize the same.
_SELF_CONTAINED = r"^ [^\p{Z}\p{C}]+$"


def require_byte_level(tokenizer_json: str) -> None:
    """Raise ValueError unless the tokenizer splits text the way `ByteEncoder` requires."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsupported_token = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or not token["content"].isascii()
        or set(token["content"]) & set(ASCII_SPACE + _PUNCTUATION)
        for token in config["added_tokens"]
    )
    if not is_plain_byte_level or has_unsupported_token:
        raise ValueError(
            "the tokenizer must be a plain byte-level BPE without a normalizer"
        )


class ByteEncoder:
    """Encodes a block of texts as lists of token ids, each terminated by `eos_id`."""

    def __init__(
        self, tokenizer_json: str, eos_id: int, cache_bytes: int = CACHE_BYTES
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._alphabet = CharClassifier(_classify_char)
        self._end_id = eos_id
        self._cache_bytes = cache_bytes
        self._pieces = pa.array([], pa.large_string())
        self._ids = Ragged(np.zeros(0, np.int32), sizes_to_offsets([]))

    def __call__(self, texts: pa.Array) -> pa.Array:
        text_bytes = utf8_bytes(texts)
        boundaries = self._cuts(text_bytes)
        cache_indices = self._learn(as_strings(Ragged(text_bytes.values, boundaries)))
        ids = self._ids.take(cache_indices)
        offsets = ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        ids_with_eos = np.insert(ids.values, offsets[1:], self._end_id)
        return make_list_array(ids_with_eos, offsets + np.arange(len(offsets)))

    def _cuts(self, text_bytes: Ragged) -> np.ndarray:
        """Return split offsets: where whitespace begins, and between a letter and punctuation."""
        char_classes = self._alphabet.classes(text_bytes.values)
        prev_class = char_classes[:-1]
        next_class = char_classes[1:]
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = (next_class == _SPACE) & (prev_class > _MAYBE_SPACE)
        is_boundary[1:-1] |= (next_class == _STOP) & (prev_class == _LETTER)
        is_boundary[text_bytes.offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any new pieces, and return the cache index of every piece."""
        while len(self._pieces) and self._pieces.nbytes > self._cache_bytes:
            # Frequent pieces tend to be cached early, so evict the newer half.
            self._pieces = self._pieces[: len(self._pieces) // 2]
            self._ids = self._ids.take(np.arange(len(self._pieces)))

        # Build the hash table from the block, which has far fewer pieces than the cache.
        dict_encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices[dict_indices[hits]] = hits

        new_pieces = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        self._ids = self._ids.followed_by(self._encode(new_pieces))
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _encode(self, pieces: pa.Array) -> Ragged:
        """Tokenize the pieces in batches, then split the token ids at the pieces' byte offsets."""
        can_concat = pc.match_substring_regex(pieces, _SELF_CONTAINED).to_numpy(
            zero_copy_only=False
        )
        ids = []
        for block in block_slices(pieces, block_bytes=_CALL_BYTES):
            piece_bytes = utf8_bytes(pieces[block])
            concat_mask = can_concat[block]
            boundaries = piece_bytes.offsets[
                np.r_[True, ~(concat_mask[:-1] & concat_mask[1:]), True]
            ]
            strings = as_strings(Ragged(piece_bytes.values, boundaries)).to_pylist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [strings], is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
        ids = np.array(ids, np.int32)
        token_starts = sizes_to_offsets(self._token_bytes[ids])
        return Ragged(ids, np.searchsorted(token_starts, utf8_bytes(pieces).offsets))


def _classify_char(char: str) -> int:
    if char in ASCII_SPACE:
        return _SPACE
    if char in _PUNCTUATION:
        return _STOP
    if char.isascii() and char.isalpha():
        return _LETTER
    return _MAYBE_SPACE if unicodedata.category(char)[0] in "ZC" else _OTHER
