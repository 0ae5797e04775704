"""Word-level suffix array over one document shard, with vectorized binary search for phrases."""

import numpy as np
import pyarrow.compute as pc

from strata.llm.arrays import run_start_mask
from strata.llm.texts import Words

_SENTINEL = -1


class WordSuffixArray:
    """Suffix array of a shard, sorted in ascending order of word codes.

    Each text ends with a unique terminator symbol, so matches cannot cross text boundaries. A *position* is an
    index into the sequence of words and terminators; a *slot* is an index into the sorted suffix array.
    """

    def __init__(self, words: Words):
        self._vocabulary = words.vocabulary.to_arrow()
        text_ids = np.arange(len(words.counts))
        self._text_starts = words.offsets[:-1] + text_ids
        self._symbols = np.insert(
            words.codes, words.offsets[1:], len(self._vocabulary) + text_ids
        )
        self.positions = _sort_suffixes(self._symbols)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_ids = np.searchsorted(self._text_starts, positions, side="right") - 1
        return text_ids, positions - self._text_starts[text_ids]

    def spell(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts with this shard's vocabulary; return the symbols and each word's position in them."""
        codes = (
            pc.index_in(words.vocabulary.to_arrow(), self._vocabulary)
            .fill_null(_SENTINEL)
            .to_numpy()
        )
        return (
            np.insert(codes[words.codes], words.offsets[1:], _SENTINEL),
            np.arange(len(words)) + words.owners,
        )

    def longest_matches(self, phrases: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest match in the shard from each start in encoded ``phrases``."""
        return self._search(
            phrases, starts, np.full(len(starts), len(phrases)), after_equal=False
        )[1]

    def slots(
        self, phrases: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of slots whose suffixes start with each phrase."""
        return (
            self._search(phrases, starts, lengths, False)[0],
            self._search(phrases, starts, lengths, True)[0],
        )

    def _search(
        self,
        phrases: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        after_equal: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's insertion point and longest common prefix (LCP) length with an adjacent suffix.

        The prefix that a phrase shares with both search bounds is not compared again.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.positions))
        lcp_low = np.zeros_like(low)
        lcp_high = np.zeros_like(low)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            suffix_pos = self.positions[mid]
            phrase_pos = starts[active]
            phrase_len = lengths[active]
            lcp = np.minimum(lcp_low[active], lcp_high[active])
            matching = np.arange(len(active))
            while len(matching):
                offset = lcp[matching]
                is_equal = (
                    self._symbols[suffix_pos[matching] + offset]
                    == phrases[phrase_pos[matching] + offset]
                )
                matching = matching[is_equal & (offset < phrase_len[matching])]
                lcp[matching] += 1
            go_right = np.where(
                lcp == phrase_len,
                after_equal,
                self._symbols[suffix_pos + lcp] < phrases[phrase_pos + lcp],
            )
            low[active[go_right]], lcp_low[active[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], lcp_high[active[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low, np.maximum(lcp_low, lcp_high)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties; at word level, few remain after the first pass."""
    size, prefix_len = len(symbols), 2
    order = np.arange(size)
    slots = np.arange(size)
    ranks = np.empty(size, np.int64)
    keys = symbols * size + np.roll(symbols, -1)
    while len(slots):
        sort_idx = np.argsort(keys)
        suffixes = order[slots][sort_idx]
        is_first = run_start_mask(keys[sort_idx])
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(np.where(is_first, slots, 0))
        is_tied = ~(is_first & np.append(is_first[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_len]
        prefix_len *= 2
    return order
