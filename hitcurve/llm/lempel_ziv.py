"""Greedy relative Lempel-Ziv parsing of a document against its reference blocks. Words are encoded as integers."""

from collections.abc import Iterator

import numpy as np

from hitcurve.llm.arrays import find_sorted, mix64
from hitcurve.llm.words import span_hashes

_END_OF_BLOCK = -1
_WORDS_PER_STEP = 64


class ReferenceIndex:
    """An index of reference blocks, keyed by the fingerprint of each sliding window of ``window`` words."""

    def __init__(self, words: np.ndarray, block_ends: np.ndarray, window: int):
        self.window = window
        self.words = np.insert(words, block_ends, _END_OF_BLOCK)
        fingerprints = self._fingerprints(self.words)
        self.places = np.argsort(fingerprints)
        self.fingerprints = fingerprints[self.places]

    def long_factors(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the start and end of each factor of at least ``window`` words, from left to right.

        A factor is the longest match in any block that starts where the previous factor ended. That rule alone would
        miss a match that crosses a factor boundary and ends shortly after it. If no long factor starts at the boundary,
        the parser therefore backtracks to the last matching window that crosses it, so every matching window is covered.
        """
        fingerprints = self._fingerprints(words)
        seeds = np.flatnonzero(find_sorted(self.fingerprints, fingerprints) >= 0)
        end = 0
        while len(seeds := seeds[np.searchsorted(seeds, end - self.window, "right") :]):
            seed_idx = max(np.searchsorted(seeds, end, "right") - 1, 0)
            start = int(seeds[seed_idx])
            length = self._longest_match(words[start:], fingerprints[start])
            if length < self.window:
                # Hash collision: the fingerprints match but the words differ.
                seeds = np.delete(seeds, seed_idx)
            else:
                end = start + length
                yield start, end

    def _fingerprints(self, words: np.ndarray) -> np.ndarray:
        return span_hashes(
            mix64(words), np.arange(len(words) - self.window + 1), self.window
        )

    def _longest_match(self, words: np.ndarray, fingerprint: np.uint64) -> int:
        """Return the length of the longest prefix of ``words`` found in a block at a window with this fingerprint."""
        lo, hi = (
            np.searchsorted(self.fingerprints, fingerprint, side)
            for side in ("left", "right")
        )
        positions = self.places[lo:hi]
        for offset in range(0, len(words), _WORDS_PER_STEP):
            chunk = words[offset : offset + _WORDS_PER_STEP]
            is_equal = (
                self.words.take(
                    positions[:, None] + offset + np.arange(len(chunk)), mode="clip"
                )
                == chunk
            )
            positions = positions[is_equal.all(axis=1)]
            if not len(positions):
                return offset + int(is_equal.argmin(axis=1).max())
        return len(words)
