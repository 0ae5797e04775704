"""Content-defined chunking of texts, so that identical windows can be routed to the same shard.

A window's *anchor* is the minimum hash of its substrings of a fixed, shorter length (a minimizer; Roberts et
al., 2004). It depends only on the window's bytes. Adjacent windows usually share an anchor, and a run of
windows with the same anchor is a *chunk*. Every window of a text belongs to exactly one chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from strata.llm.arrays import splitmix64, run_start_mask
from strata.llm.texts import Texts

_STRIDE = 1 << 16
_PERIODIC_CHUNK_WINDOWS = 256
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_HASH_MULTIPLIERS = splitmix64(np.arange(64)) | np.uint64(1)


@dataclass(frozen=True)
class Chunks:
    """Each chunk's text index, first window (a byte offset in the block), window count and anchor.

    A chunk is ``periodic`` if its anchor occurs in it more than once. Only periodic chunks can contain
    duplicate windows.
    """

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def split_into_chunks(texts: Texts, window: int, anchor_bytes: int) -> Chunks:
    """Split one or more texts into chunks. Each text must be at least ``window`` bytes long."""
    change_offsets, anchors = _find_anchor_changes(texts.data, window, anchor_bytes)
    window_ends = texts.offsets[1:] - window + 1
    boundaries = np.sort(
        np.concatenate([change_offsets, texts.offsets[:-1], window_ends]), kind="stable"
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    text_indices = texts.owner_of(starts)
    within_text = (starts < ends) & (starts < window_ends[text_indices])
    text_indices = text_indices[within_text]
    starts = starts[within_text]
    ends = ends[within_text]
    anchors = anchors[np.searchsorted(change_offsets, starts, side="right") - 1]

    is_chunk_start = run_start_mask(anchors) | run_start_mask(text_indices)
    run_starts = np.maximum.accumulate(np.where(is_chunk_start, starts, 0))
    is_chunk_start |= run_start_mask((starts - run_starts) // _PERIODIC_CHUNK_WINDOWS)
    first_idx = np.flatnonzero(is_chunk_start)
    last_idx = np.append(first_idx[1:], len(starts)) - 1
    return Chunks(
        text_indices[first_idx],
        starts[first_idx],
        ends[last_idx] - starts[first_idx],
        anchors[first_idx],
        last_idx > first_idx,
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows whose anchor position differs from the previous window's."""
    results = []
    for start in range(0, len(data) - window + 1, _STRIDE):
        hashes = _hash_substrings(
            data[start : start + _STRIDE + window - 1], anchor_bytes
        )
        minimizers = hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, window - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        change_offsets = np.flatnonzero(run_start_mask(minimizers))
        anchor_offsets = (minimizers[change_offsets] & _LOW_32_BITS_MASK).astype(
            np.int64
        )
        results.append(
            np.stack(
                [
                    start + change_offsets,
                    start + anchor_offsets,
                    hashes[anchor_offsets].view(np.int64),
                ]
            )
        )
    change_offsets, anchor_offsets, anchors = np.concatenate(results, axis=1)
    is_new_anchor = run_start_mask(anchor_offsets)
    return change_offsets[is_new_anchor], anchors[is_new_anchor]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring of ``length`` bytes starting at each offset."""
    word_bytes = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(data) - word_bytes + 1, f"<u{word_bytes}", data, strides=(1,))
        * _HASH_MULTIPLIERS[0]
    )
    for multiplier, step in zip(
        _HASH_MULTIPLIERS[1:], _doubling_steps(word_bytes, length)
    ):
        hashes ^= hashes >> np.uint64(32)
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def _doubling_steps(span: int, width: int) -> Iterator[int]:
    """Yield the shifts that grow a range of ``span`` positions to ``width``, at most doubling it each time."""
    while span < width:
        step = min(span, width - span)
        yield step
        span += step
