"""The merge step of byte-pair encoding, over contiguous arrays of token boundaries and ranks."""

import heapq

import numpy as np
import pandas as pd

SHORT_WORD_PARTS = 64
ABSORBED = -1
_NO_MERGE = np.iinfo(np.uint32).max


class MergeRanks:
    """A BPE merge table, built from rows of (left id, right id, merged id) in priority order."""

    def __init__(self, merges: np.ndarray):
        self._pairs = pd.Index(merges[:, 0].astype(np.int64) << 32 | merges[:, 1])
        self._merged = merges[:, 2].astype(np.int32)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges to each word's symbols, lowest rank first, breaking ties by leftmost position.

        The result holds each token's id at the position of its first symbol, and ``ABSORBED`` everywhere else.
        """
        tokens = symbols.astype(np.int32)
        sizes = np.diff(offsets)
        initial_ranks = np.full(len(tokens), _NO_MERGE, np.uint32)
        initial_ranks[:-1] = self._ranks(tokens[:-1], tokens[1:])
        initial_ranks[offsets[1:][sizes > 0] - 1] = _NO_MERGE
        is_short = sizes <= SHORT_WORD_PARTS
        self._merge_short_words(
            tokens, initial_ranks, offsets[:-1][is_short], sizes[is_short]
        )
        for word_index in np.flatnonzero(~is_short):
            span = slice(offsets[word_index], offsets[word_index + 1])
            tokens[span] = self._merge_long_word(
                tokens[span].tolist(), initial_ranks[span].tolist()
            )
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair. Missing pairs get index -1, which wraps to ``_NO_MERGE`` as uint32."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def _merge_short_words(
        self,
        tokens: np.ndarray,
        initial_ranks: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Merge short words in place, using one row per word of token start positions and adjacent-pair ranks.

        Each iteration finds every row's minimum rank, removes that boundary and recomputes the two adjacent ranks.
        The rows are then one token narrower, and words of that width are added to the batch.
        """
        max_width = int(sizes.max(initial=0))
        bounds = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.uint32)
        for width in range(max_width, 1, -1):
            new_bounds = (starts[sizes == width, None] + np.arange(width)).astype(
                np.int32
            )
            bounds = np.vstack([bounds, new_bounds])
            ranks = np.vstack([ranks, initial_ranks[new_bounds]])
            merge_pos = ranks.argmin(axis=1)
            rows = np.flatnonzero(
                ranks[np.arange(len(merge_pos)), merge_pos] != _NO_MERGE
            )
            merge_pos = merge_pos[rows]
            tokens[bounds[rows, merge_pos]] = self._merged[ranks[rows, merge_pos]]
            tokens[bounds[rows, merge_pos + 1]] = ABSORBED
            ranks[rows, merge_pos] = _NO_MERGE

            keep_mask = np.zeros(bounds.shape, bool)
            keep_mask[rows] = True
            keep_mask[rows, merge_pos + 1] = False
            bounds = bounds[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask].reshape(-1, width - 1)
            for neighbour in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
                pos = neighbour[rows]
                ranks[rows, pos] = self._ranks(
                    tokens[bounds[rows, pos]], tokens[bounds[rows, pos + 1]]
                )

    def _merge_long_word(self, tokens: list[int], ranks: list[int]) -> list[int]:
        """Merge a long word using a min-heap of ranks, since repeatedly scanning it would take quadratic time."""
        size = len(tokens)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._merged[rank]), ABSORBED
            ranks[pos] = ranks[right] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return tokens
