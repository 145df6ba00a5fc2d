"""Vectorized word splitting and hashing on the UTF-8 bytes of a batch of texts."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from camtally.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    find_run_boundaries,
    salt_hashes,
    mix64,
)

ASCII_SPACE = " \t\n\v\f\r"

# Character classes. A word is a run of characters of the same class, other than GAP.
GAP, LETTER, DIGIT, SYMBOL = range(4)

_UNKNOWN = 255
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def between_spaces(char: str) -> int:
    """Classify ASCII whitespace as GAP and everything else as LETTER."""
    return GAP if char in ASCII_SPACE else LETTER


def letters_and_digits(char: str) -> int:
    """Classify letters and combining marks as LETTER, numbers as DIGIT and the rest as GAP."""
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(char)[0], GAP
    )


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of an Arrow string array, which must have no nulls."""
    _, offsets_buffer, data_buffer = texts.buffers()
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets_buffer, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets.astype(np.int64) - offsets[0])


def as_strings(texts: Ragged) -> pa.Array:
    """Convert UTF-8 bytes to an Arrow string array. This is the inverse of `utf8_bytes`."""
    buffers = pa.py_buffer(texts.offsets), pa.py_buffer(texts.values)
    return pa.LargeStringArray.from_buffers(len(texts), *buffers)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sizes = ends - starts
    hashes = mix64(u64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)])

    long_spans = np.flatnonzero(sizes > 8)
    n_chunks = (sizes[long_spans] - 1) // 8
    chunk_indices = concat_ranges(1, n_chunks)
    positions = np.repeat(starts[long_spans], n_chunks) + 8 * chunk_indices
    chunks = (
        u64_view[positions]
        & _PREFIX_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_chunks) - positions, 8)
        ]
    )
    hashes[long_spans] += Ragged(
        salt_hashes(mix64(chunks), chunk_indices), sizes_to_offsets(n_chunks)
    ).sums()
    return salt_hashes(hashes, sizes)


@dataclass(frozen=True)
class Words:
    """Word spans. Word `i` is `data[starts[i]:ends[i]]`; `offsets` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    classes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Return the word hashes for each text."""
        return Ragged(hash_spans(self.data, self.starts, self.ends), self.offsets)

    def spellings(self, indices: np.ndarray) -> Ragged:
        """Return the bytes of the words at `indices`."""
        sizes = self.ends[indices] - self.starts[indices]
        return Ragged(
            self.data[concat_ranges(self.starts[indices], sizes)],
            sizes_to_offsets(sizes),
        )


class CharClassifier:
    """Classifies characters, caching the result of `classify` for each code point."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._ascii = bytes(classify(chr(code)) for code in range(128)).ljust(
            256, b"\0"
        )
        self._known = np.full(0x110000, _UNKNOWN, np.uint8)

    def classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character each byte belongs to. `data` must be valid UTF-8."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        for width in (2, 3, 4):
            starts = lead_positions[widths == width]
            code_points = data[starts].astype(np.int64) & (0x7F >> width)
            for offset in range(1, width):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            for code in np.unique(
                code_points[self._known[code_points] == _UNKNOWN]
            ).tolist():
                self._known[code] = self._classify(chr(code))
            for offset in range(width):
                classes[starts + offset] = self._known[code_points]
        return classes

    def words(self, texts: pa.Array) -> Words:
        """Split each text into words."""
        encoded = utf8_bytes(texts)
        classes = self.classes(encoded.values)
        boundaries = find_run_boundaries(classes, encoded.offsets)
        word_runs = np.flatnonzero(classes[boundaries[:-1]] != GAP)
        starts = boundaries[word_runs]
        offsets = np.searchsorted(starts, encoded.offsets)
        return Words(
            encoded.values, starts, boundaries[word_runs + 1], classes[starts], offsets
        )
