"""Word shingles and their exact document frequencies.

Counting requires one shuffle of all shingles. They are shuffled as packed arrays of 64-bit hashes, one array per
text block and hash range, and are deduplicated within each block before the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.arrays import (
    assign_hash_buckets,
    splitmix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    value_counts,
)
from strata.llm.tasks import Columns, map_batches
from strata.llm.texts import Texts

_ROLLING_HASH_MULTIPLIER = np.uint64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class Shingles:
    """A block's distinct shingle ``hashes`` in ascending order, with one entry per (text, shingle) pair.

    Entries are sorted by text and then by hash. ``codes`` index into ``hashes``, and ``counts`` holds the number
    of occurrences of the shingle in the text.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Texts, size: int) -> "Shingles":
        """Build all shingles of ``size`` normalised words. A text with 1 to ``size`` words yields one shingle."""
        words = texts.plain_words()
        text_starts = sizes_to_offsets(words.counts + size - 1)
        padded = np.zeros(text_starts[-1] + size, np.uint64)
        padded[concat_ranges(text_starts[:-1], words.counts)] = (
            words.vocabulary.hashes()[words.codes]
        )
        rolling_hashes = padded[:-size]
        for step in range(1, size):
            rolling_hashes = (
                rolling_hashes * _ROLLING_HASH_MULTIPLIER + padded[step : step - size]
            )
        n_shingles = np.maximum(words.counts - size + 1, words.counts > 0)
        hashes, codes = np.unique(
            splitmix64(rolling_hashes[concat_ranges(text_starts[:-1], n_shingles)]),
            return_inverse=True,
        )
        entries, counts = value_counts(
            offsets_to_segment_ids(sizes_to_offsets(n_shingles)) << 32 | codes
        )
        return cls(
            hashes,
            np.searchsorted(entries >> 32, np.arange(len(texts) + 1)),
            entries & 0xFFFFFFFF,
            counts,
        )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialise each segment of a ragged array into one binary value, which Spark treats as opaque bytes."""
    return (
        Texts(np.ascontiguousarray(values).view(np.uint8), offsets * values.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of ``pack`` into values and offsets."""
    raw = Texts.of(packed)
    return raw.data.view(dtype), raw.offsets // np.dtype(dtype).itemsize


def find_shared_shingles(
    texts: DataFrame, size: int, total_bytes: int, block_bytes: int
) -> DataFrame:
    """Return, for each ``block`` of ``text`` rows, its shingles that occur in at least two texts of the corpus.

    Each block yields several rows of packed ``hashes`` and their ``frequencies``. A hash range receives about as
    many shingles as one block contains. Even a very common shingle contributes at most one entry per block.
    """
    n_ranges = max(1, math.ceil(total_bytes / block_bytes))
    schema = "block long, hashes binary, frequencies binary"
    partition_shingles = partial(_partition_shingles, size=size, n_ranges=n_ranges)
    partitioned = map_batches(
        texts.select("block", "text"), partition_shingles, f"hash_range long, {schema}"
    )
    return partitioned.groupBy("hash_range").applyInArrow(
        _count_shingles_in_range, schema
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], size: int, n_ranges: int
) -> Iterator[Columns]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        block_offsets = run_offsets(block_ids)
        for start, end in zip(block_offsets[:-1], block_offsets[1:]):
            shingles = Shingles.of(Texts.of(batch["text"][start:end]), size)
            hash_ranges = assign_hash_buckets(shingles.hashes, n_ranges)
            offsets = run_offsets(hash_ranges)
            yield {
                "hash_range": hash_ranges[offsets[:-1]],
                "block": np.full(len(offsets) - 1, block_ids[start]),
                "hashes": pack(shingles.hashes, offsets),
                "frequencies": pack(
                    np.bincount(shingles.codes).astype(np.uint32), offsets
                ),
            }


def _count_shingles_in_range(rows: pa.Table) -> pa.Table:
    hashes, offsets = unpack(rows["hashes"], np.uint64)
    order = np.argsort(hashes)
    group_offsets = run_offsets(hashes[order])
    totals = segment_sums(
        unpack(rows["frequencies"], np.uint32)[0][order].astype(np.int64), group_offsets
    )
    frequencies = np.empty(len(hashes), np.int64)
    frequencies[order] = np.repeat(totals, np.diff(group_offsets))
    shared = np.flatnonzero(frequencies > 1)
    offsets = np.searchsorted(shared, offsets)
    columns = {
        "hashes": pack(hashes[shared], offsets),
        "frequencies": pack(frequencies[shared], offsets),
    }
    return pa.table({"block": rows["block"]} | columns).filter(np.diff(offsets) > 0)
