"""Exact token counts for a BPE tokenizer with an end-of-word suffix, without materializing tokens.

Each block of texts is normalized and converted to a byte sequence with end-of-word markers. The
compiled merge rules (`bpe_transducer`) then scan it in chunks (`state_scan`). The `tokenizers`
library is used only for normalization and character classification.
"""

import json
import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from camtally.llm.arrays import Ragged
from camtally.llm.blocks import map_texts, cache_per_worker
from camtally.llm.bpe_transducer import BLANK, FINAL, CountingTransducer, MergeRules
from camtally.llm.documents import sanitized_text
from camtally.llm.state_scan import CHUNK_SYMBOLS, count_tokens
from camtally.llm.tokenizer_files import read_definition
from camtally.llm.words import DIGIT, GAP, LETTER, SYMBOL, CharClassifier, utf8_bytes

# The supported normalizer and pre-tokenizer configs, as they appear in a tokenizer definition.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PRE_TOKENIZER_PATTERN = "|".join(
    [*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_BLOCK_BYTES = 2**21


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, chunk_symbols: int = CHUNK_SYMBOLS
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` columns, both 0 for null or empty text.

    Counts match the `tokenizers` library for the definition at `tokenizer_path`, without added
    BOS and EOS tokens. A special token that appears literally in the text counts as one token.
    """
    definition = read_definition(tokenizer_path)
    _validate_tokenizer(json.loads(definition))
    get_counter = cache_per_worker(
        docs.sparkSession, partial(TokenCounter, definition, chunk_symbols)
    )
    return docs.withColumns(
        {
            "n_bytes": octet_length(sanitized_text()).cast("long"),
            "n_tokens": map_texts(get_counter, "long", _BLOCK_BYTES),
        }
    )


class TokenCounter:
    """Counts the tokens of each text in a block."""

    def __init__(self, definition: str, chunk_symbols: int = CHUNK_SYMBOLS):
        config = json.loads(definition)
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._transducer = CountingTransducer(
            MergeRules(_decode_merges(config["model"]))
        )
        self._chunk_symbols = chunk_symbols

        config["model"] |= {"vocab": {}, "merges": []}
        preprocessor = Tokenizer.from_str(json.dumps(config | {"added_tokens": []}))
        self._normalize = preprocessor.normalizer.normalize_str
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._classes, self._intricate = CharClassifier(self._class_of), CharClassifier(
            self._is_intricate
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for special_token in self._specials:
            matches = pc.count_substring(texts, special_token).to_numpy()
            if matches.any():
                counts = counts + matches
                texts = pc.replace_substring(texts, special_token, " ")
        self._transducer.trim()
        symbols = self._marked(self._normalized(texts))
        return pa.array(
            counts + count_tokens(self._transducer, symbols, self._chunk_symbols)
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        """Lowercase texts, falling back to the library normalizer for the few that need more."""
        encoded = utf8_bytes(texts)
        fallback_positions = np.flatnonzero(
            self._intricate.classes(encoded.values).view(bool)
        )
        needs_fallback = (
            np.diff(np.searchsorted(fallback_positions, encoded.offsets)) > 0
        )
        normalized = [
            self._normalize(text) for text in texts.filter(needs_fallback).to_pylist()
        ]
        return pc.replace_with_mask(
            pc.utf8_lower(texts), needs_fallback, pa.array(normalized, texts.type)
        )

    def _marked(self, texts: pa.Array) -> Ragged:
        """Convert each text to transducer symbols with end-of-word markers.

        `PRE_TOKENIZER_PATTERN` needs only a few bytes of context to find a word boundary.
        """
        space = pa.scalar(" ", texts.type)
        encoded = utf8_bytes(pc.binary_join_element_wise(texts, space, space))
        data = encoded.values
        classes = self._classes.classes(encoded.values)
        is_word_end = np.zeros(len(data), bool)
        is_word_end[:-1] = classes[:-1] != classes[1:]
        is_word_end[:-1] |= (classes[:-1] == DIGIT) & (data[1:] & 0xC0 != 0x80)

        apostrophes = np.flatnonzero(data == ord("'"))
        for contraction in CONTRACTIONS:
            starts = apostrophes[classes[apostrophes - 1] != SYMBOL]
            for offset, char in enumerate(contraction):
                starts = starts[data[starts + offset] == ord(char)]
            is_word_end[starts], is_word_end[starts + len(contraction) - 1] = (
                False,
                True,
            )

        symbols = data + is_word_end * np.uint16(FINAL)
        return Ragged(
            np.maximum(symbols, (classes == GAP) * np.uint16(BLANK)), encoded.offsets
        )

    def _class_of(self, char: str) -> int:
        words_in_pair = len(self._split(char * 2))
        if words_in_pair != 1:
            return DIGIT if words_in_pair else GAP
        return LETTER if len(self._split(f"a{char}")) == 1 else SYMBOL

    def _is_intricate(self, char: str) -> bool:
        """Return whether a character may combine with another or needs more than lowercasing."""
        is_jamo = "\u1100" <= char <= "\u11ff"
        if is_jamo or unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn"):
            return True
        return (
            self._class_of(char) != GAP
            and self._normalize(char) != pc.utf8_lower(char).as_py()
        )


def _decode_merges(model: dict) -> list[tuple[str, str]]:
    """Decode merges from the byte-level alphabet, which maps invisible bytes to U+0100 and up."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(visible_bytes)), start=256)
    )
    suffix = model["end_of_word_suffix"]

    def decode_token(token: str) -> str:
        decoded = token.removesuffix(suffix).translate(unicode_to_byte)
        return (
            decoded[:-1] + chr(ord(decoded[-1]) + FINAL)
            if token.endswith(suffix)
            else decoded
        )

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return [(decode_token(left), decode_token(right)) for left, right in pairs]


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if not (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix"))
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only a lower-casing byte-level BPE with word ends can be compiled"
        )
