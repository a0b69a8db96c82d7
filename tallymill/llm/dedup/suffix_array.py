"""Suffix array construction and vectorized search over a single shard of symbols."""

import numpy as np

from tallymill.llm.arrays import lengths_to_offsets, concat_ranges, chunk_rows

_OCCURRENCES_PER_BATCH = 1 << 20


class SuffixArray:
    """Suffix array over `symbols`, with the start positions of the sorted suffixes in `order`.

    Symbols must be between 0 and `len(symbols)` inclusive. The last one must be a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Return maximal exact matches as rows of (query start, shard start, length).

        Searches for the suffix of `query` at each of `starts`, requiring at least the corresponding
        `min_lengths` symbols to match. Each match is reported once and cannot be extended in either
        direction. Every passage in `query` must end in a symbol that is absent from the shard, and
        none may contain the shard's sentinel.
        """
        low, high = self._ranges(query, starts, min_lengths)
        matches = [np.empty((0, 3), np.int64)]
        for chunk in chunk_rows(lengths_to_offsets(high - low), _OCCURRENCES_PER_BATCH):
            counts = high[chunk] - low[chunk]
            query_pos = np.repeat(starts[chunk], counts)
            shard_pos = self.order[concat_ranges(low[chunk], counts)]
            is_left_maximal = query[query_pos - 1] != self.symbols[shard_pos - 1]
            query_pos = query_pos[is_left_maximal]
            shard_pos = shard_pos[is_left_maximal]
            lengths = self._common_lengths(query, query_pos, shard_pos)
            matches.append(np.column_stack([query_pos, shard_pos, lengths]))
        return np.concatenate(matches)

    def _ranges(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the range of `order` prefixed by each passage, narrowing one symbol at a time."""
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((depth < lengths) & (low < high))
            targets = query[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each target's lower bound by binary search on the symbol at `depth`.

        The suffixes in each range must share their first `depth` symbols.
        """
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            below_target = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
        return low

    def _common_lengths(
        self, query: np.ndarray, query_pos: np.ndarray, shard_pos: np.ndarray
    ) -> np.ndarray:
        lengths = np.zeros_like(query_pos)
        active = np.arange(len(query_pos))
        while active.size:
            lengths[active] += 1
            lcp = lengths[active]
            active = active[
                query[query_pos[active] + lcp] == self.symbols[shard_pos[active] + lcp]
            ]
        return lengths


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
    size = len(symbols)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    order, tied = np.arange(size), np.arange(size)
    while tied.size:
        suffixes = order[tied]
        keys = rank[suffixes] * (size + 1) + rank.take(
            suffixes + prefix_length, mode="clip"
        )
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_boundary = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length *= 2
    return order
