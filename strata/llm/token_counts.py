"""Exact token counts for documents of any size, by resynchronising overlapping chunks.

A long document is split into chunks that are encoded in separate tasks. Splits fall at arbitrary byte offsets, so
tokens near a chunk boundary may be wrong. Each chunk therefore overlaps the next, and the two encodings are
spliced at the first offset in the overlap where both have a token boundary that is provably independent of
context: before whitespace (``Vocabulary.stable_boundaries``) or after a word (``word_ends``). A chunk with no
such boundary in its overlap is retried with a larger overlap.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import sizes_to_offsets
from strata.llm.bpe import ENCODING_BLOCK_BYTES, broadcast_tokenizer_definition
from strata.llm.frames import ScratchStorage, text_or_empty
from strata.llm.tasks import Columns, map_batches, apply_text_udf, iter_block_slices
from strata.llm.texts import Texts
from strata.llm.vocabulary import Vocabulary, load_vocabulary
from strata.llm.word_ends import CONTEXT_BYTES, find_next_word_end

_OVERLAP_GROWTH_FACTOR = 16
_CHUNK_COUNTS_SCHEMA = "doc_id long, digest binary, n_bytes long, start long, aligned boolean, own_bytes long, n_tokens long"


def count_tokens(
    docs: DataFrame, tokenizer: str, chunk_bytes: int = 32_768, overlap_bytes: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` (chunks encoded) for each row.

    Counts match the ``tokenizers`` library for the byte-level JSON file ``tokenizer``, regardless of chunk and
    overlap size. Special tokens are not added, but each one that appears in the text counts as one token. Null
    and empty texts have no tokens. Ids are passed through, including nulls and duplicates, and other columns are
    ignored. An unbroken run of letters, of digits or of symbols cannot be spliced, so it is encoded whole.
    """
    if chunk_bytes < 1 or overlap_bytes < 1:
        raise ValueError("Chunks and overlaps need at least one byte.")
    overlap_bytes = max(overlap_bytes, CONTEXT_BYTES)
    definition = broadcast_tokenizer_definition(
        docs.sparkSession, tokenizer, lossless=True
    )
    binary_docs = docs.select("doc_id", text_or_empty().cast("binary").alias("data"))
    binary_docs = binary_docs.withColumn("n_bytes", F.length("data").cast("long"))
    is_long = F.col("n_bytes") > chunk_bytes

    def count_block_tokens(texts: Texts) -> pa.Array:
        return load_vocabulary(definition.value).encode(texts).value_lengths()

    n_tokens = apply_text_udf(
        count_block_tokens, "long", F.col("data"), block_bytes=ENCODING_BLOCK_BYTES
    )
    short_doc_counts = binary_docs.where(~is_long).select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), F.lit(1).alias("n_chunks")
    )
    return short_doc_counts.unionByName(
        _count_in_chunks(
            binary_docs.where(is_long), definition, chunk_bytes, overlap_bytes
        )
    )


def _count_in_chunks(
    docs: DataFrame, definition: Broadcast, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    scratch = ScratchStorage(docs.sparkSession, "token-counts")
    docs = docs.withColumn("digest", F.unhex(F.sha2("data", 256)))
    count_batch_tokens = partial(
        _count_batch_tokens, definition=definition, chunk_bytes=chunk_bytes
    )

    def encode_chunks(texts: DataFrame, starts: Column, overlap: int) -> DataFrame:
        size = F.least(F.lit(chunk_bytes + overlap), F.col("n_bytes") - F.col("start"))
        chunks = texts.select(
            "doc_id", "digest", "n_bytes", "data", F.explode(starts).alias("start")
        )
        chunks = chunks.withColumn(
            "data", F.substring("data", F.col("start") + 1, size)
        )
        return scratch.store(
            map_batches(
                chunks.repartition("doc_id", "digest", "start"),
                count_batch_tokens,
                _CHUNK_COUNTS_SCHEMA,
            ),
            "chunks",
        )

    passes = [
        encode_chunks(
            docs,
            F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(chunk_bytes)),
            overlap_bytes,
        )
    ]
    while not (unaligned_chunks := passes[-1].where(~F.col("aligned"))).isEmpty():
        overlap_bytes *= _OVERLAP_GROWTH_FACTOR
        retry_starts = scratch.store(
            unaligned_chunks.groupBy("digest").agg(
                F.collect_set("start").alias("starts")
            ),
            "failed",
        )
        passes.append(
            encode_chunks(
                docs.join(retry_starts, "digest"), F.col("starts"), overlap_bytes
            )
        )

    aligned_chunks = (
        reduce(DataFrame.unionByName, passes)
        .where("aligned")
        .dropDuplicates(["digest", "start"])
    )
    totals = aligned_chunks.groupBy("digest").agg(
        F.sum("own_bytes").alias("spliced_bytes"),
        F.sum("n_tokens").alias("total"),
        F.count("*").alias("n_chunks"),
    )
    byte_counts_match = F.col("spliced_bytes") == F.col("n_bytes")
    n_tokens = F.when(byte_counts_match, F.col("total")).otherwise(
        F.raise_error("Chunks disagree on where they meet.")
    )
    doc_totals = (
        passes[0]
        .where(F.col("start") == 0)
        .join(scratch.store(totals, "totals"), "digest")
    )
    return doc_totals.select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), "n_chunks"
    )


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, chunk_bytes: int
) -> Iterator[Columns]:
    for batch in batches:
        for rows in iter_block_slices(batch["data"], ENCODING_BLOCK_BYTES):
            chunks = batch[rows]
            passthrough_cols = {
                name: chunks[name] for name in ("doc_id", "digest", "n_bytes", "start")
            }
            yield passthrough_cols | _count_chunk_tokens(
                chunks, load_vocabulary(definition.value), chunk_bytes
            )


def _count_chunk_tokens(
    chunks: pa.RecordBatch, vocabulary: Vocabulary, chunk_bytes: int
) -> Columns:
    """Count each chunk's tokens between its splice points with the previous and next chunks.

    A chunk with no boundary before its overlap contributes no tokens: an earlier chunk is extended to cover it.
    """
    texts = Texts.of(chunks["data"])
    doc_offsets = chunks["start"].to_numpy()
    token_offsets = sizes_to_offsets(
        vocabulary.spellings.sizes[vocabulary.encode(texts).flatten().to_numpy()]
    )
    boundaries = np.intersect1d(
        vocabulary.stable_boundaries(texts), token_offsets, assume_unique=True
    )
    boundaries = np.append(boundaries, len(texts.data))
    chunk_starts = texts.offsets[:-1]
    chunk_ends = texts.offsets[1:]

    def find_next_boundary(positions: np.ndarray) -> np.ndarray:
        search_ends = np.minimum(
            boundaries[np.searchsorted(boundaries, positions)], chunk_ends
        )
        segments = (
            texts.data[position:end].tobytes()
            for position, end in zip(positions, search_ends)
        )
        return positions + np.array(
            [find_next_word_end(data, vocabulary.special_tokens) for data in segments]
        )

    splice_starts = np.where(
        doc_offsets == 0, chunk_starts, find_next_boundary(chunk_starts)
    )
    splice_ends = find_next_boundary(np.minimum(chunk_starts + chunk_bytes, chunk_ends))
    reaches_doc_end = doc_offsets + texts.sizes == chunks["n_bytes"].to_numpy()
    return {
        "aligned": (splice_ends < chunk_ends)
        | reaches_doc_end
        | (splice_starts == splice_ends),
        "own_bytes": splice_ends - splice_starts,
        "n_tokens": np.searchsorted(token_offsets, splice_ends)
        - np.searchsorted(token_offsets, splice_starts),
    }
