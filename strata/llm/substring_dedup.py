"""Exact removal of repeated substrings across a corpus, with one suffix array for each shard.

A *window* is a string of ``min_bytes`` bytes within one text. It is *repeated* if it also starts earlier in the
corpus. Shards are formed by content (``anchors``), so equal windows always meet and no arrays need merging:

1. Only the pieces' anchors are shuffled. A piece whose anchor occurs once in the corpus cannot repeat, so most
   text is ruled out at a fraction of its size. Hashes only ever rule out what is certainly unique.
2. The other pieces are combined by their bytes, before and after the shuffle, so that a passage with millions
   of copies reaches its shard once, with its earliest position.
3. An anchor that is left with too many different pieces, as a common line has, is split: its pieces are cut
   again at longer anchors. The longest anchor is the window itself, which no two different pieces share.
4. Each shard's suffixes are sorted by induction. Neighbours with a common prefix of a whole window are equal
   windows, and all but the earliest of them are repeated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.anchors import split_into_chunks
from strata.llm.arrays import (
    bounded_slices,
    mask_to_spans,
    merge_spans,
    sizes_to_offsets,
    run_offsets,
    spans_to_mask,
)
from strata.llm.frames import (
    ScratchStorage,
    id_nulls_last,
    text_or_empty,
    unique_column_name,
)
from strata.llm.induced_sorting import build_plcp_array, build_suffix_array
from strata.llm.tasks import (
    Columns,
    list_array,
    map_batches,
    apply_text_udf,
    struct_array,
    iter_block_slices,
    rebatch_by_key,
)
from strata.llm.texts import UTF8_CONTINUATION, Texts

# Separates the chunks in a shard. It only keeps matches short: windows that overlap a separator are ignored.
_SEPARATOR = 0xFF
_CHUNK_BATCH_BYTES = 2 << 20
_DOCUMENT_KEY_COLUMNS = ["doc", "variant"]
_EXCERPTS_SCHEMA = "doc long, variant long, start long, data binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Limits on the bytes per suffix array and the distinct chunks per anchor. Neither affects the results."""

    shard_bytes: int = 1 << 20
    anchor_pieces: int = 2048


def find_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``spans`` covered by repeated windows and the ``kept`` bytes for each row.

    Texts are treated as UTF-8, and nulls as empty. Windows are ordered by document id and then by byte offset,
    and a window may overlap its duplicate. Spans are maximal and half-open (``start``, ``end``), and may end
    inside a multi-byte character. Texts are never truncated, and other columns are ignored.

    Rows with the same id and text count as one document and get the same result. Different texts with the same
    id are ordered by a hash of the text, and null ids sort last.
    """
    annotated = _with_dedup_result(
        docs.select("doc_id", "text"),
        min_bytes,
        sharding,
        "cut",
        whole_characters=False,
    )
    return annotated.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "cut.spans",
        "cut.kept",
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeated_substrings`` from ``text``, leaving other columns unchanged.

    A character is removed entirely even if only some of its bytes are repeated. Rows whose entire text is removed
    are dropped; rows whose text was already null or empty are kept.
    """
    result_name = unique_column_name(docs, "cut")
    annotated = _with_dedup_result(
        docs, min_bytes, sharding, result_name, whole_characters=True
    )
    is_unchanged = F.size(F.col(result_name)["spans"]) == 0
    kept_bytes = F.col(result_name)["kept"]
    text = F.when(is_unchanged, F.col("text")).otherwise(kept_bytes.cast("string"))
    return (
        annotated.where(is_unchanged | (F.length(kept_bytes) > 0))
        .withColumn("text", text)
        .drop(result_name)
    )


def _with_dedup_result(
    docs: DataFrame,
    window: int,
    sharding: ShardingConfig,
    name: str,
    whole_characters: bool,
) -> DataFrame:
    if window < 1:
        raise ValueError("A repeat needs at least one byte.")
    doc_col, variant_col, edges_col = temp_cols = [
        unique_column_name(docs, base_name)
        for base_name in (*_DOCUMENT_KEY_COLUMNS, "edges")
    ]
    repeats = _find_repeated_windows(docs, window, sharding).toDF(*temp_cols)
    joined = docs.join(
        repeats,
        (id_nulls_last() == F.col(doc_col))
        & (_text_variant_hash() == F.col(variant_col)),
        "left",
    )
    remove_spans = partial(
        _remove_spans_from_block, window=window, whole_characters=whole_characters
    )
    return_type = "spans array<struct<start: long, end: long>>, kept binary"
    return joined.withColumn(
        name, apply_text_udf(remove_spans, return_type, F.col("text"), F.col(edges_col))
    ).drop(*temp_cols)


def _text_variant_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _find_repeated_windows(
    docs: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return each document's ``edges``: the boundaries between first-occurrence and repeated windows.

    These are the endpoints of its candidate ranges and of the first-occurrence ranges found within them.
    """
    scratch = ScratchStorage(docs.sparkSession, "substring-dedup")
    anchor_lengths = sorted({max(1, window // 3), window - window // 6, window})
    texts = docs.where(F.octet_length("text") >= window).select(
        id_nulls_last().alias("doc"),
        _text_variant_hash().alias("variant"),
        F.lit(0).cast("long").alias("start"),
        F.col("text").cast("binary").alias("data"),
    )
    duplicate_ids = scratch.store(
        docs.groupBy(id_nulls_last().alias("doc")).count().where(F.col("count") > 1),
        "shared-ids",
    )
    unique_ranges = scratch.store(
        _find_unique_ranges(texts, duplicate_ids, window, anchor_lengths[0]), "unique"
    )
    candidates = map_batches(
        texts.join(unique_ranges, "doc", "left"),
        partial(_extract_candidate_excerpts, window=window),
        _EXCERPTS_SCHEMA,
    )
    candidates = scratch.store(candidates, "suspects")
    scratch.discard(unique_ranges)

    remaining, shard_inputs = candidates, []
    for anchor_bytes in anchor_lengths:
        chunks = scratch.store(
            _deduplicate_chunks(remaining, window, anchor_bytes), "pieces"
        )
        skewed_anchors = (
            chunks.groupBy("anchor")
            .count()
            .where(F.col("count") > sharding.anchor_pieces)
        )
        if (
            anchor_bytes == window
            or (skewed_anchors := scratch.store(skewed_anchors, "crowded")).isEmpty()
        ):
            shard_inputs.append(chunks)
            break
        shard_inputs.append(chunks.join(skewed_anchors, "anchor", "left_anti"))
        remaining = chunks.join(skewed_anchors, "anchor", "left_semi")

    shards = (
        reduce(DataFrame.unionByName, shard_inputs)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    find_first_occurrences = partial(
        _find_first_occurrence_ranges, window=window, shard_bytes=sharding.shard_bytes
    )
    first_occurrences = map_batches(
        shards, find_first_occurrences, "doc long, variant long, start long, end long"
    )
    candidate_end = F.col("start") + F.length("data") - window + 1
    tagged_ranges = first_occurrences.withColumn("is_original", F.lit(True)).union(
        candidates.select(*_DOCUMENT_KEY_COLUMNS, "start", candidate_end, F.lit(False))
    )
    # Duplicate rows repeat their candidate ranges, so use a set. Partial aggregation saves little, so shuffle first.
    ranges = F.collect_set(F.struct("start", "end", "is_original"))
    edges = F.concat(ranges["start"], ranges["end"]).alias("edges")
    return scratch.finish(
        tagged_ranges.repartition(*_DOCUMENT_KEY_COLUMNS)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(edges),
        "edges",
    )


def _find_unique_ranges(
    texts: DataFrame, duplicate_ids: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return, for each ``doc``, the boundaries of the chunks whose anchor is unique in the corpus.

    This is the largest shuffle, and its rows omit ``variant``. Duplicate ids are therefore excluded, which makes
    all their windows candidates. They are filtered out before grouping by id, as most chunks may have a null id.
    """
    iter_chunks = partial(
        _iter_chunk_batches, window=window, anchor_bytes=anchor_bytes, with_data=False
    )
    chunks = map_batches(
        texts,
        iter_chunks,
        "anchor long, doc long, start long, windows long, periodic boolean",
    )
    anchors = chunks.groupBy("anchor").agg(
        F.sum(1 + F.col("periodic").cast("int")).alias("occurrences"),
        F.max("doc").alias("doc"),
        F.max(F.shiftleft("start", 32) + F.col("windows")).alias("place"),
    )
    start = F.shiftright("place", 32)
    end = start + F.col("place").bitwiseAND(0xFFFFFFFF)
    unique_ranges = anchors.where(F.col("occurrences") == 1).select(
        "doc", start.alias("start"), end.alias("end")
    )
    edges = F.flatten(F.collect_list(F.array("start", "end"))).alias("edges")
    return (
        unique_ranges.join(duplicate_ids, "doc", "left_anti")
        .repartition("doc")
        .groupBy("doc")
        .agg(edges)
    )


def _deduplicate_chunks(
    excerpts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Split the excerpts into chunks and keep the earliest occurrence of each distinct chunk."""
    iter_chunks = partial(
        _iter_chunk_batches, window=window, anchor_bytes=anchor_bytes, with_data=True
    )
    chunks = map_batches(
        excerpts, iter_chunks, f"anchor long, periodic boolean, {_EXCERPTS_SCHEMA}"
    )
    earliest = F.min(F.struct(*_DOCUMENT_KEY_COLUMNS, "start", "periodic")).alias(
        "earliest"
    )
    return (
        chunks.groupBy("anchor", "data")
        .agg(earliest)
        .select("anchor", "data", "earliest.*")
    )


def _iter_chunk_batches(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int, with_data: bool
) -> Iterator[Columns]:
    for excerpts in _split_batches(batches):
        texts = Texts.of(excerpts["data"])
        chunks = split_into_chunks(texts, window, anchor_bytes)
        ends = chunks.starts + chunks.windows + window - 1
        for rows in bounded_slices(ends - chunks.starts, _CHUNK_BATCH_BYTES):
            columns = _to_corpus_positions(
                excerpts, texts, chunks.owners[rows], chunks.starts[rows]
            )
            columns.update(
                anchor=chunks.anchors[rows],
                windows=chunks.windows[rows],
                periodic=chunks.periodic[rows],
            )
            if with_data:
                columns["data"] = texts.excerpts(
                    chunks.starts[rows], ends[rows]
                ).to_arrow()
            yield columns


def _extract_candidate_excerpts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Yield the excerpts of each text whose windows fall outside its unique ranges."""
    for docs in _split_batches(batches):
        texts = Texts.of(docs["data"])
        window_bounds = [texts.offsets[:-1], texts.offsets[1:] - window + 1]
        starts, ends = _boundaries_to_ranges(
            np.concatenate(
                [*window_bounds, _flatten_boundaries(docs["edges"], texts.offsets)]
            )
        )
        data = [
            texts.data[start : end + window - 1].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield _to_corpus_positions(docs, texts, texts.owner_of(starts), starts) | {
            "data": data
        }


def _find_first_occurrence_ranges(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[Columns]:
    """Yield the ranges of windows that have no earlier occurrence. Input chunks must be sorted by anchor."""
    for chunks in rebatch_by_key(batches, "anchor", at_least_bytes=4 * shard_bytes):
        group_sizes = np.diff(run_offsets(chunks["anchor"].to_numpy()))
        may_repeat = (
            np.repeat(group_sizes > 1, group_sizes) | chunks["periodic"].to_numpy()
        )
        singletons = chunks.filter(~may_repeat)
        ends = (
            singletons["start"].to_numpy()
            + Texts.of(singletons["data"]).sizes
            - window
            + 1
        )
        yield {name: singletons[name] for name in (*_DOCUMENT_KEY_COLUMNS, "start")} | {
            "end": ends
        }

        chunks = chunks.filter(may_repeat)
        group_offsets = run_offsets(chunks["anchor"].to_numpy())
        for groups in bounded_slices(
            np.diff(Texts.of(chunks["data"]).offsets[group_offsets]), shard_bytes
        ):
            yield _find_first_occurrences_in_shard(
                chunks[group_offsets[groups.start] : group_offsets[groups.stop]], window
            )


def _find_first_occurrences_in_shard(chunks: pa.Table, window: int) -> Columns:
    """Find first occurrences by concatenating chunks in corpus order and taking each window's leftmost match."""
    chunks = chunks.sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEY_COLUMNS, "start")]
    )
    texts = Texts.of(chunks["data"])
    shard = Texts(
        np.insert(texts.data, texts.offsets[1:], _SEPARATOR),
        sizes_to_offsets(texts.sizes + 1),
    )
    suffixes = build_suffix_array(shard.data)
    group_ids = np.cumsum(
        build_plcp_array(shard.data, suffixes)[suffixes] < window, dtype=np.int32
    )
    is_window = spans_to_mask(
        shard.offsets[:-1], shard.offsets[1:] - window, len(shard.data)
    )[suffixes]
    is_first_occurrence = np.zeros(len(shard.data), bool)
    is_first_occurrence[
        np.minimum.reduceat(suffixes[is_window], run_offsets(group_ids[is_window])[:-1])
    ] = True
    starts, ends = mask_to_spans(is_first_occurrence)
    positions = _to_corpus_positions(chunks, shard, shard.owner_of(starts), starts)
    return positions | {"end": positions["start"] + ends - starts}


def _remove_spans_from_block(
    texts: Texts, edges: pa.ListArray, window: int, whole_characters: bool
) -> pa.StructArray:
    starts, ends = _boundaries_to_ranges(_flatten_boundaries(edges, texts.offsets))
    text_indices = texts.owner_of(starts)
    ends = ends + window - 1
    if whole_characters:
        is_continuation = np.append(UTF8_CONTINUATION[texts.data], False)
        is_continuation[texts.offsets] = False
        while is_continuation[starts].any() or is_continuation[ends].any():
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    # Shift each text by its index so that spans from adjacent texts are not merged.
    shifted_offsets = texts.offsets + np.arange(len(texts) + 1)
    span_starts, span_ends = merge_spans(starts + text_indices, ends + text_indices)
    span_offsets = np.searchsorted(span_starts, shifted_offsets)
    text_starts = np.repeat(shifted_offsets[:-1], np.diff(span_offsets))
    spans = struct_array(
        {"start": span_starts - text_starts, "end": span_ends - text_starts}
    )
    kept_offsets = (
        texts.offsets - sizes_to_offsets(span_ends - span_starts)[span_offsets]
    )
    kept_texts = Texts(
        texts.data[~spans_to_mask(starts, ends, len(texts.data))], kept_offsets
    )
    return struct_array(
        {"spans": list_array(span_offsets, spans), "kept": kept_texts.to_arrow()}
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows] for batch in batches for rows in iter_block_slices(batch["data"])
    )


def _to_corpus_positions(
    rows: pa.RecordBatch | pa.Table,
    texts: Texts,
    text_indices: np.ndarray,
    positions: np.ndarray,
) -> Columns:
    """Convert block-relative byte positions to document keys and document-relative offsets."""
    starts = (
        rows["start"].to_numpy()[text_indices] + positions - texts.offsets[text_indices]
    )
    return {
        name: rows[name].to_numpy()[text_indices] for name in _DOCUMENT_KEY_COLUMNS
    } | {"start": starts}


def _flatten_boundaries(edges: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Flatten per-text boundaries into block-relative positions."""
    return edges.flatten().to_numpy() + np.repeat(
        offsets[:-1], edges.value_lengths().fill_null(0).to_numpy()
    )


def _boundaries_to_ranges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the boundaries and pair them into ranges (even-odd rule), dropping empty ranges."""
    starts, ends = np.sort(edges).reshape(-1, 2).T
    return starts[starts < ends], ends[starts < ends]
