"""Blocks of texts and their words, stored as flat UTF-8 buffers to avoid one Python object per string."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from strata.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE = build_byte_mask(b" \t\n\v\f\r")
UTF8_CONTINUATION = build_byte_mask(bytes(range(0x80, 0xC0)))
ASCII_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# ASCII letters and digits, plus every byte of a non-ASCII character.
ALPHANUMERIC = build_byte_mask(
    bytes(byte for byte in range(256) if byte >= 0x80 or bytes([byte]).isalnum())
)


@dataclass(frozen=True)
class Texts:
    """Byte strings in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray | list) -> "Texts":
        """Build a block from string or binary values, treating nulls as empty."""
        if isinstance(values, list):
            values = pa.array(values, pa.large_binary())
        array = values.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offset_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return a zero-copy Arrow view of the texts."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match a mask from ``build_byte_mask``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_mask[self.data]), self.offsets)
        )

    def code_points(self) -> np.ndarray:
        """Count the Unicode code points in each text."""
        return self.sizes - self.count(UTF8_CONTINUATION)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text that is stable across blocks and processes."""
        positions = np.arange(len(self.data)) - np.repeat(self.offsets[:-1], self.sizes)
        return splitmix64(
            segment_sums(splitmix64(positions << 8 | self.data), self.offsets)
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return copies of the given byte ranges, which may overlap."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            sizes_to_offsets(ends - starts),
        )

    def runs_of(self, byte_mask: np.ndarray) -> "Words":
        """Split each text into maximal runs of bytes that match a mask from ``build_byte_mask``."""
        in_run = byte_mask[self.data]
        continues_run = np.zeros(len(in_run) + 1, bool)
        continues_run[1:-1] = in_run[1:] & in_run[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(in_run & ~continues_run[:-1])
        ends = np.flatnonzero(in_run & ~continues_run[1:]) + 1
        encoded = (
            Texts(self.data[in_run], sizes_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        codes = encoded.indices.to_numpy().astype(np.int64)
        return Words(
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
            codes,
            Texts.of(encoded.dictionary),
        )

    def lower_cased(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(ASCII_LOWER_CASE[self.data], self.offsets)

    def plain_words(self) -> "Words":
        """Return normalised words: lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
        return self.lower_cased().runs_of(ALPHANUMERIC)


@dataclass(frozen=True)
class Words:
    """A block's dictionary-encoded words: byte ranges, per-text ``offsets``, and ``codes`` into ``vocabulary``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: Texts

    def __len__(self) -> int:
        return len(self.codes)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.offsets)
