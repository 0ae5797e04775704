"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and permuted LCP (PLCP) arrays.

Induced sorting passes are inherently sequential. To vectorise them with NumPy, each pass processes the next
run of already filled slots as a single batch.
"""

import numpy as np

from strata.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets, segment_sums

_PENDING = -1
# Suffix 0 has no predecessor, so it is a safe placeholder for slots that induce nothing.
_INERT = 0
_MAX_INDUCTION_BATCH = 1 << 15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the byte array ``data``, in lexicographic suffix order."""
    text = np.zeros(len(data) + 1, np.int32)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length in bytes of each suffix and its predecessor in ``suffix_array``.

    Most values are reducible, meaning they equal the previous value minus one (Kärkkäinen, Manzini and
    Puglisi, 2009). Only irreducible values require byte comparisons.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible).astype(np.int32)
    match_ends = irreducible + _compute_lcp_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.repeat(match_ends, np.diff(irreducible, append=size)) - np.arange(
        size, dtype=np.int32
    )


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    buckets = _Buckets(text, is_s_type)
    is_lms = is_s_type & ~np.append(True, is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    approx_order = buckets.induce(
        lms_positions.take(np.argsort(text.take(lms_positions)))
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1).take(
        approx_order.compress(is_lms.take(approx_order))
    )
    ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    if ranks.max() < len(ranks) - 1:
        lms_order = _sort_suffixes(ranks)
    return buckets.induce(lms_positions.take(lms_order))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes its last suffix's type."""
    offsets = run_offsets(text)
    symbols = text[offsets[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(offsets))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings, given their sorted order."""
    starts = lms_positions[lms_order]
    sizes = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    differs = sizes[1:] != sizes[:-1]
    same_size = np.flatnonzero(~differs)
    for pairs in np.split(
        same_size, range(_MAX_INDUCTION_BATCH, len(same_size), _MAX_INDUCTION_BATCH)
    ):
        mismatches = (
            text[concat_ranges(starts[pairs], sizes[pairs])]
            != text[concat_ranges(starts[pairs + 1], sizes[pairs])]
        )
        differs[pairs] = segment_sums(mismatches, sizes_to_offsets(sizes[pairs])) > 0
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = sizes_to_offsets(differs)
    return ranks


class _Buckets:
    """Suffix array buckets, one per symbol, each holding its L-type suffixes followed by its S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        type_counts = np.bincount(
            2 * text + is_s_type, minlength=2 * int(text.max()) + 2
        )
        bounds = sizes_to_offsets(type_counts)[::2]
        self._text, self._ends = text, bounds[1:]
        self._holds_smaller = np.repeat(
            np.arange(len(type_counts)) % 2 == 1, type_counts
        )
        self._up = _InductionPass(text, ~is_s_type, type_counts[::2], bounds[:-1])
        self._down = _InductionPass(
            text, is_s_type, type_counts[1::2], len(text) - self._ends
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """From sorted LMS suffixes, induce L-type suffixes left to right, then S-type suffixes right to left."""
        order = np.where(self._holds_smaller, np.int32(_INERT), np.int32(_PENDING))
        lms_counts = np.bincount(self._text.take(sorted_lms), minlength=len(self._ends))
        order[concat_ranges(self._ends - lms_counts, lms_counts)] = sorted_lms
        self._up.fill(order)
        order[self._holds_smaller] = _PENDING
        reversed_order = order[::-1].copy()
        self._down.fill(reversed_order)
        return reversed_order[::-1].copy()


class _InductionPass:
    """Induces the suffixes of one type (L or S), given their count and starting slot in each bucket.

    A suffix that is the only one of its type in a bucket is placed up front, which allows much larger batches.
    """

    def __init__(
        self,
        text: np.ndarray,
        type_mask: np.ndarray,
        bucket_sizes: np.ndarray,
        first_slots: np.ndarray,
    ):
        self._first_slots = first_slots
        self._alone = np.flatnonzero(type_mask & (bucket_sizes == 1).take(text))
        self._alone_slots = first_slots.take(text.take(self._alone))
        self._bucket_before = np.append(np.int32(-1), (text + 1) * type_mask - 1)
        self._bucket_before[self._alone + 1] = -1

    def fill(self, order: np.ndarray) -> None:
        """Scan ``order`` and write each suffix's predecessor of this type to the next free slot in its bucket."""
        order[self._alone_slots] = self._alone
        next_slots = self._first_slots.copy()
        batch_indices = np.arange(_MAX_INDUCTION_BATCH)
        cursor, lookahead = 0, 1
        while cursor < len(order):
            batch = order[cursor : cursor + lookahead]
            if batch[min_index := batch.argmin()] == _PENDING:
                batch = batch[:min_index]
            cursor = cursor + len(batch)
            lookahead = min(4 * len(batch) + 256, _MAX_INDUCTION_BATCH)
            predecessor_buckets = self._bucket_before.take(batch)
            if not len(source_indices := (predecessor_buckets >= 0).nonzero()[0]):
                continue
            keys = (
                predecessor_buckets.take(source_indices).astype(np.int64) << 32
                | source_indices
            )
            keys.sort()
            target_buckets = keys >> 32
            offsets = run_offsets(target_buckets)
            target_buckets = target_buckets.take(offsets[:-1])
            counts = offsets[1:] - offsets[:-1]
            slots = next_slots.take(target_buckets)
            order[
                (slots - offsets[:-1]).repeat(counts) + batch_indices[: len(keys)]
            ] = (batch.take(keys & 0xFFFFFFFF) - 1)
            next_slots[target_buckets] = slots + counts


def _compute_lcp_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each suffix pair, comparing eight bytes at a time."""
    words = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    max_lcp = len(data) - np.maximum(left, right)
    lcp = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    while len(active):
        diff_bits = (
            words[left[active] + lcp[active]] ^ words[right[active] + lcp[active]]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        active = active[(diff_bits == 0) & (lcp[active] < max_lcp[active])]
    return np.minimum(lcp, max_lcp)
