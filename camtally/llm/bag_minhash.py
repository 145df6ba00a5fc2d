"""BagMinHash (Ertl, 2018): signatures that estimate the weighted Jaccard similarity of multisets.

Weights are integers, and an element of weight w occupies levels 1 to w. Each (element, level)
pair has a Poisson process of rate 1, whose points are assigned to random signature components.
Each component stores its minimum arrival time over the occupied levels. Two bags match on a
component if and only if both occupy the level of its earliest point. The probability of a match is
their weighted Jaccard similarity: the sum of minimum weights divided by the sum of maximum weights.

The levels form a binary tree, partitioned into the subtrees 1, 2, 3-4, 5-8 and so on. Only each
subtree's combined process is sampled, and random bits assign each of its points to a level, so a
weight w needs about log2(w) processes. A process stops once it exceeds the largest component value,
which for long texts is nearly always after its first point.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from camtally.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    salt_hashes,
    mix64,
)
from camtally.llm.words import CharClassifier, between_spaces

_COMPONENT_BITS = np.uint64(24)
_COMPONENT_MASK = np.uint64(2**24 - 1)
_UNIFORM_STEP = 2.0**-40


class Shingler:
    """Converts texts to bags of shingles: lowercase n-grams of `width` words.

    A text with fewer than `width` words yields one shingle of all its words, so no bag is empty.
    """

    def __init__(self, width: int):
        self._width = width
        self._alphabet = CharClassifier(between_spaces)

    def bags(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's distinct shingle hashes and their weights (occurrence counts)."""
        word_hashes = self._alphabet.words(pc.utf8_lower(texts)).hashes()
        shingles = word_hashes.windows(self._width)
        short_rows = np.flatnonzero(shingles.sizes() == 0)
        values = np.insert(
            shingles.values,
            shingles.offsets[short_rows],
            word_hashes.take(short_rows).digests(),
        )
        return Ragged(
            values, sizes_to_offsets(np.maximum(shingles.sizes(), 1))
        ).tallied()

    def levels(self, texts: pa.Array) -> Ragged:
        """Expand each bag into a set of (shingle, level) hashes, preserving Jaccard similarity."""
        bags, weights = self.bags(texts)
        level_hashes = salt_hashes(
            np.repeat(bags.values, weights), concat_ranges(0, weights)
        )
        return Ragged(level_hashes, sizes_to_offsets(weights)[bags.offsets])


def compute_signatures(bags: Ragged, weights: np.ndarray, size: int) -> np.ndarray:
    """Return a matrix with one BagMinHash signature of `size` components per bag."""
    n_subtrees = np.frexp(weights - 1)[1] + 1
    element = np.repeat(np.arange(len(weights)), n_subtrees)
    height = concat_ranges(0, n_subtrees)
    level_offsets = (1 << height) >> 1
    rates, occupied = np.maximum(level_offsets, 1), weights[element] - level_offsets
    seeds, rows = salt_hashes(bags.values[element], height), bags.owners()[element]

    min_times = np.full((len(bags), size), np.inf)
    last_times, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        # Fixed batches of 1, 2, 4, ... points keep a process's cumulative sums identical across bags.
        bits = salt_hashes(seeds, np.arange(n_drawn + 1, 2 * n_drawn + 2)[:, None])
        uniform = ((bits >> _COMPONENT_BITS).view(np.int64) + 0.5) * _UNIFORM_STEP
        times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
        components = (
            (bits & _COMPONENT_MASK) * np.uint64(size) >> _COMPONENT_BITS
        ).view(np.int64)
        last_times, n_drawn = times[-1].copy(), 2 * n_drawn + 1

        partial_subtrees = np.flatnonzero(occupied < rates)
        levels = mix64(bits[:, partial_subtrees]).view(np.int64) & (
            rates[partial_subtrees] - 1
        )
        times[:, partial_subtrees] += np.where(
            levels < occupied[partial_subtrees], 0, np.inf
        )
        np.minimum.at(
            min_times.reshape(-1), (rows * size + components).ravel(), times.ravel()
        )

        active = np.flatnonzero(last_times < min_times.max(axis=1)[rows])
        seeds, rows, rates, occupied, last_times = (
            array[active] for array in (seeds, rows, rates, occupied, last_times)
        )
    # Round to float32 to mask last-digit differences in `log` between CPUs.
    return min_times.astype(np.float32)


def band_hashes(signatures: np.ndarray, bands: int) -> Ragged:
    """Split each signature into `bands` equal LSH bands and hash each with its band index."""
    total_bands = len(signatures) * bands
    components = mix64(signatures.view(np.uint32).ravel().astype(np.uint64))
    digests = Ragged(
        components, np.arange(total_bands + 1) * (signatures.shape[1] // bands)
    ).digests()
    return Ragged(
        salt_hashes(digests, np.arange(total_bands) % bands),
        np.arange(len(signatures) + 1) * bands,
    )
