"""Detect benchmark contamination using suffix arrays built over the training documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it
for every suffix of every benchmark item. Documents are not shuffled. The benchmark is broadcast in blocks of
bounded size, and each block requires one pass over the documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The benchmark
is a DataFrame with ``item_id`` and ``text`` columns.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import merge_spans, concat_ranges, run_offsets
from strata.llm.frames import (
    ScratchStorage,
    id_nulls_last,
    text_or_empty,
    unique_column_name,
)
from strata.llm.tasks import (
    Columns,
    list_array,
    map_batches,
    apply_text_udf,
    struct_array,
    iter_block_slices,
)
from strata.llm.texts import Texts, Words
from strata.llm.word_suffixes import WordSuffixArray


@dataclass(frozen=True)
class ContaminationConfig:
    """Search settings. A match is ``window`` consecutive words; the byte limits affect memory usage, not results."""

    window: int = 10
    shard_bytes: int = 4 << 20
    benchmark_block_bytes: int = 4 << 20


@dataclass(frozen=True)
class _BenchmarkItems:
    ids: pa.Array
    words: Words


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and their ``spans`` for each row.

    A window is ``config.window`` consecutive words of a benchmark item, or the whole item if it is shorter.
    ``n_hit`` counts the document words covered by an occurrence of any window. ``spans`` lists the maximal runs
    of words matched by each item, as ``start_word``, ``end_word`` (exclusive) and ``item_id``.

    Null and empty texts have no words in either input. Items with the same id, including null, count as one.
    Document ids pass through unchanged, including nulls and duplicates, and other columns are ignored. A document
    that exceeds the shard size gets its own shard. An empty benchmark produces no matches.
    """
    matched_df = _with_matches(
        docs_df.select("doc_id", "text"), benchmark_df, config, "found"
    )
    spans = F.array_sort(F.array_distinct("found.spans"))
    return matched_df.select("doc_id", "found.n_words", spans.alias("spans")).select(
        "doc_id",
        "n_words",
        _count_covered_words(F.col("spans")).alias("n_hit"),
        F.array_sort(F.array_distinct("spans.item_id")).alias("item_ids"),
        "spans",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, with all columns unchanged."""
    match_col = unique_column_name(docs_df, "found")
    return (
        _with_matches(docs_df, benchmark_df, config, match_col)
        .where(F.size(F.col(match_col)["spans"]) == 0)
        .drop(match_col)
    )


def longest_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find the longest exact match across all shards for each item that shares at least one word with the documents.

    Returns ``item_id``, ``match_words``, and the start of the match: ``item_word``, ``doc_id`` and ``doc_word``.
    Ties are broken by the smallest values of those three columns, in that order, with null ``doc_id`` last.
    """
    scratch = ScratchStorage(docs_df.sparkSession, "longest-matches")
    output_schema = f"item_id {_get_item_id_type(benchmark_df)}, match_words long, item_word long, doc_id long, doc_word long"
    block_results = []
    for block_df in _split_benchmark(benchmark_df, config):
        items = _broadcast_items(block_df)
        match_fn = partial(
            _find_longest_shard_matches, items=items, shard_bytes=config.shard_bytes
        )
        matches_df = map_batches(
            docs_df.select("doc_id", id_nulls_last().alias("place"), "text"),
            match_fn,
            output_schema,
        )
        block_results.append(
            scratch.store(_select_best_match_per_item(matches_df), "matches")
        )
        items.destroy()
    return _select_best_match_per_item(reduce(DataFrame.unionByName, block_results))


def _with_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig,
    match_col: str,
) -> DataFrame:
    """Add a struct column of ``n_words`` and ``spans``.

    Spans from every benchmark block except the last are materialised and joined back on a hash of the text.
    """
    output_schema = f"n_words long, spans array<struct<start_word: long, end_word: long, item_id: {_get_item_id_type(benchmark_df)}>>"

    def build_match_column(items: Broadcast) -> Column:
        match_fn = partial(_match_shard, items=items, window=config.window)
        return apply_text_udf(
            match_fn, output_schema, F.col("text"), block_bytes=config.shard_bytes
        )

    *earlier_blocks, last_block_df = _split_benchmark(benchmark_df, config)
    matched_df = docs_df.withColumn(
        match_col, build_match_column(_broadcast_items(last_block_df))
    )
    if not earlier_blocks:
        return matched_df

    scratch = ScratchStorage(docs_df.sparkSession, "decontamination")
    digest = F.sha2(text_or_empty(), 256)
    block_results = []
    for block_df in earlier_blocks:
        items = _broadcast_items(block_df)
        block_matches_df = docs_df.select(
            digest.alias("digest"), build_match_column(items).alias("found")
        )
        block_results.append(
            scratch.store(
                block_matches_df.select(
                    "digest", F.explode("found.spans").alias("span")
                ),
                "spans",
            )
        )
        items.destroy()
    join_key = unique_column_name(matched_df, "digest")
    earlier_spans_col = unique_column_name(matched_df, "earlier")
    earlier_spans_df = (
        reduce(DataFrame.unionByName, block_results)
        .groupBy("digest")
        .agg(F.collect_set("span"))
        .toDF(join_key, earlier_spans_col)
    )
    spans = F.concat(
        F.col(match_col)["spans"], F.coalesce(earlier_spans_col, F.array())
    )
    joined_df = matched_df.join(
        scratch.finish(earlier_spans_df, "spans"), digest == F.col(join_key), "left"
    )
    return joined_df.withColumn(
        match_col, F.col(match_col).withField("spans", spans)
    ).drop(join_key, earlier_spans_col)


def _get_item_id_type(benchmark_df: DataFrame) -> str:
    return benchmark_df.schema["item_id"].dataType.simpleString()


def _split_benchmark(
    benchmark_df: DataFrame, config: ContaminationConfig
) -> list[DataFrame]:
    """Deduplicate and hash-partition the items into blocks that exceed the size limit by at most one item."""
    items_df = benchmark_df.select("item_id", text_or_empty().alias("text")).distinct()
    item_bytes, n_blocks = F.octet_length("text") + 1, 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        sizes_df = items_df.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = sizes_df.agg(F.max("size")).first()[0] or 0
        if max_size <= config.benchmark_block_bytes:
            return [items_df.where(block_id == i) for i in range(n_blocks)]
        n_blocks = math.ceil(n_blocks * max_size / config.benchmark_block_bytes)


def _broadcast_items(block_df: DataFrame) -> Broadcast:
    table = block_df.toArrow()
    items = _BenchmarkItems(
        table["item_id"].combine_chunks(), Texts.of(table["text"]).plain_words()
    )
    return block_df.sparkSession.sparkContext.broadcast(items)


def _match_shard(texts: Texts, items: Broadcast, window: int) -> pa.StructArray:
    doc_words = texts.plain_words()
    item_words = items.value.words
    suffix_array = WordSuffixArray(doc_words)
    queries, starts = suffix_array.spell(item_words)
    window_sizes = np.minimum(item_words.counts, window)[item_words.owners]
    is_match = suffix_array.longest_matches(queries, starts) >= window_sizes
    # Repeated windows in an item share a suffix array range. Deduplicate so each item visits a position at most once.
    windows = np.column_stack(
        [
            item_words.owners[is_match],
            *suffix_array.slots(queries, starts[is_match], window_sizes[is_match]),
        ]
    )
    item_indices, low, high = np.unique(windows, axis=0).T

    span_chunks = [np.empty((0, 3), np.int64)]
    group_offsets = run_offsets(item_indices)
    for start, end in zip(group_offsets[:-1], group_offsets[1:]):
        item_index = item_indices[start]
        positions = suffix_array.positions[
            concat_ranges(low[start:end], high[start:end] - low[start:end])
        ]
        span_starts, span_ends = merge_spans(
            positions, positions + window_sizes[item_words.offsets[item_index]]
        )
        span_chunks.append(
            np.column_stack(
                [
                    span_starts,
                    span_ends - span_starts,
                    np.full(len(span_starts), item_index),
                ]
            )
        )
    spans = np.concatenate(span_chunks)
    positions, lengths, span_items = spans[np.argsort(spans[:, 0])].T
    doc_indices, start_words = suffix_array.locate(positions)
    fields = {
        "start_word": start_words,
        "end_word": start_words + lengths,
        "item_id": items.value.ids.take(span_items),
    }
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return struct_array(
        {
            "n_words": doc_words.counts,
            "spans": list_array(offsets, struct_array(fields)),
        }
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. The spans must be sorted by start position."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end_word"])
        n_words = acc["words"] + max_end - F.greatest(acc["reach"], span["start_word"])
        return F.struct(n_words.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("reach")), add_span
    )["words"]


def _find_longest_shard_matches(
    batches: Iterator[pa.RecordBatch], items: Broadcast, shard_bytes: int
) -> Iterator[Columns]:
    item_words = items.value.words
    for batch in batches:
        for row_slice in iter_block_slices(batch["text"], shard_bytes):
            docs = batch[row_slice]
            suffix_array = WordSuffixArray(Texts.of(docs["text"]).plain_words())
            queries, starts = suffix_array.spell(item_words)
            lengths = suffix_array.longest_matches(queries, starts)
            best_indices = np.lexsort((-lengths, item_words.owners))[
                item_words.offsets[:-1][item_words.counts > 0]
            ]
            best_indices = best_indices[lengths[best_indices] > 0]
            sort_keys = docs["place"].to_numpy()
            first_positions = []
            for low, high in zip(
                *suffix_array.slots(
                    queries, starts[best_indices], lengths[best_indices]
                )
            ):
                doc_indices, start_words = suffix_array.locate(
                    suffix_array.positions[low:high]
                )
                first_positions.append(
                    suffix_array.positions[
                        low + np.lexsort((start_words, sort_keys[doc_indices]))[0]
                    ]
                )
            doc_indices, start_words = suffix_array.locate(
                np.array(first_positions, np.int64)
            )
            yield {
                "item_id": items.value.ids.take(item_words.owners[best_indices]),
                "match_words": lengths[best_indices],
                "item_word": best_indices
                - item_words.offsets[item_words.owners[best_indices]],
                "doc_id": docs["doc_id"].take(doc_indices),
                "doc_word": start_words,
            }


def _select_best_match_per_item(matches_df: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.col("match_words"), "item_word", id_nulls_last(), "doc_word")
    best_match = F.min_by(
        F.struct("match_words", "item_word", "doc_id", "doc_word"), sort_key
    )
    return (
        matches_df.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )
