"""Run a transducer over all input chunks in parallel and combine the results with a prefix scan.

A chunk's entry state is not known in advance, so the chunk is summarized as a *state map* from any
entry state to the exit state and emitted token count. The first end-of-word symbol in a chunk
resets the transducer. A map therefore stores the chunk's head up to that reset, which is processed
once the entry state is known, and the fixed result for the rest. Map composition is associative.
"""

import numpy as np

from camtally.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from camtally.llm.bpe_transducer import FINAL, START, CountingTransducer

CHUNK_SYMBOLS = 256

_STATE_MAP = np.dtype(
    [
        ("head_start", "i8"),
        ("head_end", "i8"),
        ("exit", "i8"),
        ("emitted", "i8"),
        ("resets", "?"),
    ],
    align=True,
)


def count_tokens(
    transducer: CountingTransducer, texts: Ragged, chunk_size: int = CHUNK_SYMBOLS
) -> np.ndarray:
    """Count the tokens emitted for each symbol sequence. Each must end with an end-of-word symbol."""
    chunk_counts = -(-texts.sizes() // chunk_size)
    starts = np.repeat(texts.offsets[:-1], chunk_counts) + chunk_size * concat_ranges(
        0, chunk_counts
    )
    ends = np.minimum(starts + chunk_size, np.repeat(texts.offsets[1:], chunk_counts))
    scanner = _StateScanner(transducer, texts.values)
    initial_map = np.array([(0, 0, START, 0, True)], _STATE_MAP)
    prefixes = scanner.prefixes(
        np.concatenate([initial_map, scanner.state_maps(starts, ends)])
    )
    return np.diff(prefixes["emitted"][sizes_to_offsets(chunk_counts)])


class _StateScanner:
    def __init__(self, transducer: CountingTransducer, symbols: np.ndarray):
        self._transducer, self._tape = transducer, symbols

    def state_maps(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build each chunk's state map. Inside a single long word, the head is the whole chunk."""
        reset_positions = np.append(
            np.flatnonzero(self._tape >= FINAL), len(self._tape)
        )
        first_reset = reset_positions[np.searchsorted(reset_positions, starts)]
        maps = np.zeros(len(starts), _STATE_MAP)
        maps["head_start"], maps["head_end"] = starts, np.minimum(first_reset + 1, ends)
        maps["resets"] = first_reset < ends
        maps["exit"], maps["emitted"] = self._transducer.run(
            self._tape, np.full(len(starts), START), maps["head_end"], ends
        )
        return maps

    def prefixes(self, maps: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan of `maps` in O(log n) parallel steps."""
        if len(maps) < 2:
            return maps
        scanned = maps.copy()
        scanned[1::2] = self.prefixes(self._composed(maps[:-1:2], maps[1::2]))
        scanned[2::2] = self._composed(scanned[1:-1:2], maps[2::2])
        return scanned

    def _composed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compose state maps pairwise.

        If the left map resets, run the right head from its exit state. Otherwise concatenate the heads.
        """
        composed = right.copy()
        composed["head_start"] = left["head_start"]
        has_reset = left["resets"]
        first, second = left[has_reset], right[has_reset]
        states, emitted = self._transducer.run(
            self._tape, first["exit"], second["head_start"], second["head_end"]
        )
        first["exit"] = np.where(second["resets"], second["exit"], states)
        first["emitted"] += emitted + second["emitted"]
        composed[has_reset] = first
        return composed
