"""A deterministic token-counting transducer compiled from a list of BPE merges.

A token sequence is the BPE tokenization if and only if no merge would have crossed the boundary
between two adjacent tokens (Berglund, Martens and van der Merwe, 2024). A word can therefore be
scanned left to right while tracking a few *candidates*: a prefix of the current token, and the
tokens with that prefix that may follow the previous token. A state is the set of active candidates,
each with its count of pending (completed but not yet emitted) tokens. A transition emits the count
of tokens completed by all candidates, and exactly one candidate remains at the end of a word.

The state space is too large to enumerate, so states are built lazily when first reached.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

import numpy as np

from camtally.llm.arrays import GOLDEN_GAMMA

# A symbol is a byte, a byte plus FINAL at the end of a word, or BLANK between words. Any symbol
# >= FINAL transitions to START, regardless of the current state.
FINAL, BLANK = 256, 512
START = 0

MAX_TRANSITIONS = 400_000

# States are multiples of 2**_LOW_BITS. The low bits hold the input symbol or output token count.
_LOW_BITS = 10
_LOW = 2**_LOW_BITS - 1
_TABLE_BITS = 21
_MIN_VECTORIZED_LANES = 48


class MergeRules:
    """Token adjacency rules. Tokens are strings of symbols, indexed in sorted order.

    Tokens that share a prefix have consecutive indices, so sets of them are stored as bitmasks.
    """

    def __init__(self, merges: Sequence[tuple[str, str]]):
        self.tokens = sorted(
            [*map(chr, range(BLANK)), *(left + right for left, right in merges)]
        )
        self._numbers = {token: index for index, token in enumerate(self.tokens)}
        self._made_by = {}
        for rank, (left, right) in enumerate(merges):
            parts_exist = all(
                len(part) == 1 or part in self._made_by for part in (left, right)
            )
            if not parts_exist or left + right in self._made_by:
                raise ValueError(
                    f"merge {rank} must make a new token out of earlier ones"
                )
            self._made_by[left + right] = rank, right

        # A merge consumes its right token, ruling out every token that later merges extend it into.
        self._crossings = defaultdict(list)
        descendants = defaultdict(lambda: 1)
        for rank, (left, right) in reversed(list(enumerate(merges))):
            descendants[left] |= descendants[left + right] << self._place(
                left + right, left
            )
            crossing = rank, descendants[right], self._place(right, right[0])
            self._crossings[left, right[0]].append(crossing)

        self._possible = {chr(symbol): 1 for symbol in range(BLANK)}
        for rank, (left, right) in enumerate(merges):
            followers = self.followers(left, right[0], rank)
            if self._has(self._possible[left[0]], left) and self._has(followers, right):
                self._possible[left[0]] |= 1 << self._place(left + right, left[0])

    def is_token(self, prefix: str) -> bool:
        """Return whether `prefix` is itself a token, and therefore the lowest bit of its masks."""
        return prefix in self._numbers

    def followers(
        self, token: str | None, symbol: str, rank_limit: float = np.inf
    ) -> int:
        """Return a mask of tokens starting with `symbol` that may follow `token` below `rank_limit`."""
        mask = self._possible[symbol]
        while token:
            for rank, excluded_mask, bit_offset in self._crossings.get(
                (token, symbol), ()
            ):
                if rank < rank_limit:
                    mask &= ~(excluded_mask << bit_offset)
            rank_limit, token = self._made_by.get(token, (0, None))
        return mask

    def narrowed(self, mask: int, prefix: str, symbol: str) -> int:
        """Restrict a mask of tokens starting with `prefix` to those that continue with `symbol`."""
        start = bisect_left(self.tokens, prefix + symbol)
        end = bisect_left(self.tokens, prefix + chr(ord(symbol) + 1), start)
        return (
            mask >> (start - bisect_left(self.tokens, prefix)) & (1 << end - start) - 1
        )

    def _place(self, token: str, prefix: str) -> int:
        return self._numbers[token] - self._numbers[prefix]

    def _has(self, mask: int, token: str) -> bool:
        return bool(mask >> self._place(token, token[0]) & 1)


class CountingTransducer:
    """Counts tokens in many symbol sequences at once, compiling transitions on demand."""

    def __init__(self, rules: MergeRules):
        self._rules = rules
        self._reset()

    def trim(self, max_transitions: int = MAX_TRANSITIONS) -> None:
        """Clear the caches if they exceed `max_transitions`, invalidating any states in use."""
        if len(self._transitions) > max_transitions:
            self._reset()

    def run(
        self,
        symbols: np.ndarray,
        states: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan each `symbols[start:end]` from its state; return final states and token counts."""
        order = np.argsort(starts - ends)
        states = states[order]
        starts = starts[order]
        ends = ends[order]
        token_counts = np.zeros(len(order), np.int64)
        negated_sizes = starts - ends
        step = 0
        while (n_lanes := negated_sizes.searchsorted(-step)) > _MIN_VECTORIZED_LANES:
            transitions = self._look_up(
                states[:n_lanes] | symbols[step:].take(starts[:n_lanes])
            )
            states[:n_lanes] = transitions & ~_LOW
            token_counts[:n_lanes] += transitions & _LOW
            step += 1
        for lane in range(n_lanes):
            remaining = symbols[starts[lane] + step : ends[lane]]
            states[lane], count = self._run_one(int(states[lane]), remaining)
            token_counts[lane] += count
        inverse_order = np.argsort(order)
        return states[inverse_order], token_counts[inverse_order]

    def _reset(self) -> None:
        # A candidate is (prefix, allowed token mask), or ("", previous token) at a token boundary.
        self._guesses = _IdMapping(("", None))
        self._states = _IdMapping((0, 0))
        self._moves, self._transitions = {}, {}
        self._table_keys = np.full(2**_TABLE_BITS, -1, np.int64)
        self._table_outcomes = np.zeros(2**_TABLE_BITS, np.int64)

    def _run_one(self, state: int, symbols: np.ndarray) -> tuple[int, int]:
        count = 0
        for symbol in memoryview(symbols):
            transition = self._transition(state | symbol)
            state = transition & ~_LOW
            count = count + (transition & _LOW)
        return state, count

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Apply `_transition` to an array, using a direct-mapped cache that evicts on collision."""
        slots = (
            (keys.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(64 - _TABLE_BITS)
        ).view(np.int64)
        transitions = self._table_outcomes.take(slots)
        misses = np.flatnonzero(self._table_keys.take(slots) != keys)
        if len(misses):
            transitions[misses] = list(map(self._transition, keys[misses].tolist()))
            self._table_keys[slots[misses]] = keys[misses]
            inserted = misses[self._table_keys[slots[misses]] == keys[misses]]
            self._table_outcomes[slots[inserted]] = transitions[inserted]
        return transitions

    def _transition(self, key: int) -> int:
        """Map a packed (state, symbol) key to a packed (next state, emitted token count)."""
        transition = self._transitions.get(key)
        if transition is None:
            transition = self._transitions[key] = self._compile(
                key >> _LOW_BITS, key & _LOW
            )
        return transition

    def _compile(self, state_id: int, symbol: int) -> int:
        if symbol == BLANK:
            return START
        state = self._states[state_id]
        candidates = [
            (successor, pending + completed)
            for candidate, pending in zip(state[::2], state[1::2], strict=True)
            for successor, completed in self._successors(candidate, symbol)
        ]
        emitted = min(pending for _, pending in candidates)
        next_state = tuple(
            n
            for candidate, pending in candidates
            for n in (candidate, pending - emitted)
        )
        return self._states.number(next_state) << _LOW_BITS | emitted

    def _successors(self, candidate: int, symbol: int) -> tuple[tuple[int, int], ...]:
        """Return (successor, tokens completed) pairs: a token may continue, end, both or neither."""
        key = candidate << _LOW_BITS | symbol
        if key not in self._moves:
            prefix, context = self._guesses[candidate]
            if prefix:
                mask = self._rules.narrowed(context, prefix, chr(symbol))
            else:
                mask = self._rules.followers(context, chr(symbol))
            prefix += chr(symbol)
            complete_bit = mask & self._rules.is_token(prefix)
            successors = []
            if mask > complete_bit:
                successors.append(
                    (self._guesses.number((prefix, mask - complete_bit)), 0)
                )
            if complete_bit:
                successors.append(
                    (self._guesses.number(("", prefix if symbol < FINAL else None)), 1)
                )
            self._moves[key] = tuple(successors)
        return self._moves[key]


class _IdMapping:
    """Assigns sequential ids to values in first-seen order, starting with 0 for `initial_value`."""

    def __init__(self, initial_value: Hashable):
        self._values = [initial_value]
        self._numbers = {initial_value: 0}

    def __getitem__(self, number: int):
        return self._values[number]

    def number(self, value: Hashable) -> int:
        value_id = self._numbers.setdefault(value, len(self._values))
        if value_id == len(self._values):
            self._values.append(value)
        return value_id
