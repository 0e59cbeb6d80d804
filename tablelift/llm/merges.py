"""Vectorized byte-pair encoding (BPE) merges over contiguous rank arrays.

A short word is stored as a row of token start positions and a row of adjacent-pair ranks. Each step
finds the lowest rank, removes the boundary inside that pair and updates the two neighbouring ranks.
Words with the same number of tokens are batched into one matrix and processed together.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from tablelift.llm.arrays import lengths_to_offsets

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap instead.
MAX_SHORT_WORD_LENGTH = 64

_NO_SYMBOL = -1


class MergeTable:
    """BPE merge rules `(left id, right id, merged id)`, ordered from highest to lowest priority."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        pairs = pd.Index(left << 32 | right)
        is_last_occurrence = ~pairs.duplicated(keep="last")
        self._pairs = pairs[is_last_occurrence]
        self._merged = merged[is_last_occurrence]
        self._no_rank = len(self._pairs)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word until no rule matches. Ties go to the leftmost pair."""
        # Token ids are stored at their start positions. The sentinel pads both ends of every word.
        ids = np.append(symbols.astype(np.int64), _NO_SYMBOL)
        lengths = np.diff(offsets)
        is_short = lengths <= MAX_SHORT_WORD_LENGTH
        self._merge_short(ids, offsets[:-1][is_short], lengths[is_short])
        for word_idx in np.flatnonzero(~is_short):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            ids[span] = self._merge_long(ids[span].tolist())
        is_boundary = ids != _NO_SYMBOL
        return (
            ids[is_boundary].astype(np.int32),
            lengths_to_offsets(is_boundary)[offsets],
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(indices < 0, self._no_rank, indices).astype(np.int32)

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        max_len = int(lengths.max(initial=0))
        sentinel_idx = len(ids) - 1
        bounds = np.empty((0, max_len + 2), np.int32)
        ranks = np.empty((0, max_len + 1), np.int32)
        for n_tokens in range(max_len, 1, -1):
            word_starts = starts[lengths == n_tokens]
            new_bounds = np.full(
                (len(word_starts), n_tokens + 2), sentinel_idx, np.int32
            )
            new_bounds[:, 1:-1] = word_starts[:, None] + np.arange(n_tokens)
            symbols = ids[new_bounds]
            bounds = np.concatenate((bounds, new_bounds))
            ranks = np.concatenate(
                (ranks, self._ranks(symbols[:, :-1], symbols[:, 1:]))
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            active_rows = np.flatnonzero(min_ranks < self._no_rank)
            bounds = bounds[active_rows]
            ranks = ranks[active_rows]
            merge_pos = merge_pos[active_rows]
            rows = np.arange(len(active_rows))
            ids[bounds[rows, merge_pos]] = self._merged[min_ranks[active_rows]]
            ids[bounds[rows, merge_pos + 1]] = _NO_SYMBOL

            keep_mask = np.arange(n_tokens + 2) != merge_pos[:, None] + 1
            bounds = bounds[keep_mask].reshape(-1, n_tokens + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, n_tokens)
            for pair_pos in (merge_pos - 1, merge_pos):
                left = ids[bounds[rows, pair_pos]]
                right = ids[bounds[rows, pair_pos + 1]]
                ranks[rows, pair_pos] = self._ranks(left, right)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long(self, symbols: list[int]) -> list[int]:
        ids, size = [*symbols, _NO_SYMBOL], len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = [*range(1, size + 1), size]

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = [
            (rank, pos) for pos in range(size) if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = int(self._merged[rank]), _NO_SYMBOL
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return ids[:-1]
