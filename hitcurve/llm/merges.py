"""Vectorized byte-pair encoding (BPE) merges over a batch of words stored in one flat symbol array."""

import numpy as np

from hitcurve.llm.arrays import find_sorted, lengths_to_offsets, run_starts, expand_runs


class MergeTable:
    """BPE merge rules: rank ``r`` merges ``left[r]`` and ``right[r]`` into ``merged[r]``. Lower ranks apply first."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        ranks = np.arange(len(merged), dtype=np.int32)
        producer_rank = np.full(np.max([left, right, merged], initial=0) + 1, -1)
        np.maximum.at(producer_rank, merged, ranks)
        keys = _pair_keys(left, right)
        # This check ensures that merging all occurrences of a pair at once is equivalent to merging them sequentially.
        if (
            np.maximum(producer_rank[left], producer_rank[right]) >= ranks
        ).any() or len(np.unique(keys)) < len(keys):
            raise ValueError(
                "every merge must be listed once, and after the merges that make its parts"
            )

        order = np.argsort(keys)
        self.keys, self.merged = keys[order], merged
        self.no_merge = len(merged)
        self.ranks = np.append(ranks[order], np.int32(self.no_merge))

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges within each word, and return the tokens and new lengths. ``lengths`` must be positive.

        Each pass merges all occurrences of each word's lowest-ranked pair. Only pairs adjacent to a merge are looked
        up again, and finished words are removed from the working array.
        """
        symbols = symbols.astype(np.int32)
        word_ids = np.arange(len(lengths))
        ranks = self._ranks_at(symbols, np.arange(len(symbols)))
        final_lengths, finished = lengths.copy(), []
        while len(word_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self.no_merge
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            active = min_ranks < self.no_merge
            keep_mask = np.repeat(active, lengths)
            final_lengths[word_ids] = lengths
            finished.append((word_ids[~active], symbols[~keep_mask]))

            positions = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[positions] = self.merged[ranks[positions]]
            keep_mask[positions + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[positions] = True
            lengths = (lengths - np.diff(np.searchsorted(positions, offsets)))[active]
            word_ids = word_ids[active]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            changed = changed[keep_mask]

            stale_positions = np.flatnonzero(changed | np.roll(changed, -1))
            ranks[stale_positions] = self._ranks_at(symbols, stale_positions)

        offsets = lengths_to_offsets(final_lengths)
        tokens = np.empty(offsets[-1], np.int32)
        for word_ids, symbols in finished:
            word_idx, pos_in_word = expand_runs(final_lengths[word_ids])
            tokens[offsets[word_ids][word_idx] + pos_in_word] = symbols
        return tokens, final_lengths

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the rank of the pair starting at each position, by binary search over the sorted pair keys."""
        return self.ranks[
            find_sorted(
                self.keys,
                _pair_keys(
                    symbols[positions], symbols.take(positions + 1, mode="clip")
                ),
            )
        ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as caused by a repeated symbol), starting with the first."""
    _, pos_in_run = expand_runs(
        np.diff(
            run_starts(positions - np.arange(len(positions))), append=len(positions)
        )
    )
    return positions[pos_in_run % 2 == 0]
