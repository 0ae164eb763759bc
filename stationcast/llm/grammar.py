"""A run-length grammar built by recompression (Jeż, 2015), with longest common extension queries (I, 2017).

Block compression replaces every run of a repeated symbol with a new symbol. Pair compression then
partitions the symbols into a left and a right class, and replaces every adjacent left-right pair with a
new symbol. The two steps alternate until a single symbol remains. Neither depends on position, so equal
substrings are parsed identically except for a few symbols at their ends. Comparing two substrings can
therefore skip whole symbols and takes a number of steps logarithmic in the length.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from stationcast.llm.arrays import runs, mix64, spread

FORWARD, BACKWARD = 1, -1


@dataclass(frozen=True)
class _DirectionalView:
    """Lookup tables for traversing the grammar in one direction.

    Attributes:
        child, child_copies: For each symbol, the first child of its rule and that child's repeat count.
        ahead, ahead_copies: For each gap in the sequence, the largest symbol that starts there and the
            number of consecutive copies of it from that gap within one rule.
    """

    child: np.ndarray
    child_copies: np.ndarray
    ahead: np.ndarray
    ahead_copies: np.ndarray


class Grammar:
    """A grammar that derives ``sequence``, whose first and last symbols must be unique sentinels.

    Symbols are integers starting at 0. Gap ``i`` is the boundary before position ``i``.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self.n_symbols = int(sequence.max()) + 1
        # Every rule removes at least one gap, so there are fewer rules than positions.
        max_symbols = self.n_symbols + len(sequence)
        n_gaps = len(sequence)
        self.lengths = np.ones(max_symbols, np.int32)
        self._readings = {
            direction: _DirectionalView(
                *(
                    np.ones(size, np.int32)
                    for size in (max_symbols, max_symbols, n_gaps, n_gaps)
                )
            )
            for direction in (FORWARD, BACKWARD)
        }
        symbols = sequence.astype(np.int32)
        starts = np.arange(len(sequence), dtype=np.int32)
        for level in count():
            symbols, starts = self._compress_blocks(symbols, starts)
            if len(symbols) == 1:
                break
            symbols, starts = self._compress_pairs(symbols, starts, level)

    def extension(
        self, gaps: np.ndarray, other_gaps: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the length of the longest common extension in ``direction`` for each pair of distinct interior gaps."""
        view = self._readings[direction]
        match_lengths = np.zeros(len(gaps), np.int64)
        pending, cursors = np.arange(len(gaps)), np.stack([gaps, other_gaps])
        symbols, copies = view.ahead[cursors], view.ahead_copies[cursors]
        while len(pending):
            lengths = self.lengths[symbols]
            is_equal = symbols[0] == symbols[1]
            skipped = is_equal * lengths[0] * copies.min(axis=0)
            max_length = lengths.max(axis=0)
            match_lengths[pending] += skipped
            cursors = cursors + direction * skipped
            # Skip equal symbols. On a mismatch, expand the longer symbol, or both if they have the same length.
            should_expand = lengths == max_length
            copies = np.select(
                [is_equal, should_expand],
                [view.ahead_copies[cursors], view.child_copies[symbols]],
                copies,
            )
            symbols = np.select(
                [is_equal, should_expand],
                [view.ahead[cursors], view.child[symbols]],
                symbols,
            )
            active = np.flatnonzero(is_equal | (max_length > 1))
            pending, cursors, symbols, copies = (
                values.take(active, axis=-1)
                for values in (pending, cursors, symbols, copies)
            )
        return match_lengths

    def _compress_blocks(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        merged = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        if not len(merged):
            return symbols, starts
        run_starts, n_repeats = runs(merged - np.arange(len(merged)))
        heads = merged[run_starts] - 1
        repeated_symbols = symbols[merged]
        copies_before = spread(np.ones_like(n_repeats), n_repeats)
        self._close(BACKWARD, starts[merged], repeated_symbols, copies_before)
        self._close(
            FORWARD,
            starts[merged],
            repeated_symbols,
            np.repeat(n_repeats + 1, n_repeats) - copies_before,
        )

        symbols[heads], rules, base, copies = self._name(symbols[heads], n_repeats + 1)
        self.lengths[rules] = self.lengths[base] * copies
        for view in self._readings.values():
            view.child[rules], view.child_copies[rules] = base, copies
        return _drop_indexes(merged, symbols, starts)

    def _compress_pairs(
        self, symbols: np.ndarray, starts: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge adjacent left-right pairs. Classes are assigned by hash, so about a quarter of adjacent pairs merge."""
        is_left = mix64(symbols + np.int64(level << 32)) < 2**63
        heads = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        merged = heads + 1
        self._close(BACKWARD, starts[merged], symbols[heads])
        self._close(FORWARD, starts[merged], symbols[merged])

        symbols[heads], rules, left, right = self._name(symbols[heads], symbols[merged])
        self.lengths[rules] = self.lengths[left] + self.lengths[right]
        self._readings[FORWARD].child[rules], self._readings[BACKWARD].child[rules] = (
            left,
            right,
        )
        return _drop_indexes(merged, symbols, starts)

    def _name(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, slice, np.ndarray, np.ndarray]:
        """Allocate a new symbol for each distinct ``(first, second)`` pair.

        Returns each input pair's symbol, the slice of new symbols, and the first and second value of each new symbol.
        """
        encoded = pa.array(first.astype(np.int64) << 32 | second).dictionary_encode()
        distinct_pairs = encoded.dictionary.to_numpy()
        rules = slice(self.n_symbols, self.n_symbols + len(distinct_pairs))
        self.n_symbols = rules.stop
        return (
            rules.start + encoded.indices.to_numpy(),
            rules,
            distinct_pairs >> 32,
            distinct_pairs & (2**32 - 1),
        )

    def _close(
        self,
        direction: int,
        gaps: np.ndarray,
        symbols: np.ndarray,
        copies: np.ndarray | None = None,
    ) -> None:
        """Record the symbols adjacent to gaps being merged into a rule. No larger symbol can border these gaps later."""
        self._readings[direction].ahead[gaps] = symbols
        if copies is not None:
            self._readings[direction].ahead_copies[gaps] = copies


def _drop_indexes(
    indexes: np.ndarray, symbols: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[indexes] = False
    keep_indexes = np.flatnonzero(keep_mask)
    return symbols[keep_indexes], starts[keep_indexes]
