"""Ragged arrays backed by flat NumPy arrays, and 64-bit hashing utilities."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Rehash `hashes` with integer `salts`. Different salts give independent hashes."""
    return mix64(hashes + salts.astype(np.uint64) * GOLDEN_GAMMA)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted `keys`, or -1 if it is absent."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and the inverse indices."""
    encoded = pa.array(values).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse] = np.arange(len(values))
    return unique_indices, inverse


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select the rows at the given indices."""
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Return the concatenation of this array's rows and those of `other`."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def sums(self) -> np.ndarray:
        """Sum each row of integers or booleans. Unsigned sums wrap on overflow."""
        return np.diff(np.insert(np.cumsum(self.values), 0, 0)[self.offsets])

    def digests(self) -> np.ndarray:
        """Combine each row of hashes into a single order-sensitive hash."""
        return Ragged(
            salt_hashes(self.values, concat_ranges(1, self.sizes())), self.offsets
        ).sums()

    def windows(self, width: int) -> "Ragged":
        """Hash each sliding window of `width` hashes within a row. Shorter rows become empty."""
        n_windows = max(len(self.values) - width + 1, 0)
        hashes = self.values[:n_windows].copy()
        for step in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes += self.values[step : step + n_windows]
        sizes = np.maximum(self.sizes() - width + 1, 0)
        return Ragged(
            mix64(hashes[concat_ranges(self.offsets[:-1], sizes)]),
            sizes_to_offsets(sizes),
        )

    def tallied(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for row in range(len(self)):
            ordered[row].sort()
        bounds = find_run_boundaries(ordered.values, self.offsets)
        return Ragged(
            ordered.values[bounds[:-1]], np.searchsorted(bounds, self.offsets)
        ), np.diff(bounds)


def find_run_boundaries(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values, split at `offsets`, including the end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
