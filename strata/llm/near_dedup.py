"""Near-duplicate detection by consistent weighted sampling over TF-IDF shingles.

Two texts share an edge if their MinHash signatures match in an LSH band and their weighted Jaccard similarity meets
the threshold. A *cluster* is a connected component of this graph. Buckets are not capped, and candidate pairs are
never materialized:

1. Exact duplicates are combined before the shuffle and treated as one text from then on.
2. Exact document frequencies are computed for all shingles. A text with too much weight in unique shingles cannot
   meet the threshold with any other, so it forms a singleton cluster. The rest are MinHashed and banded.
3. Each text is verified against its pivot: the text in its buckets with the lowest fraction of unique weight. This
   connects a group of duplicates with one comparison per member.
4. If a bucket still spans several components, every text outside the largest is verified against all the rest.
   Large groups first run trial passes on a few texts, for as long as that merges components and reduces the work.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums
from strata.llm.components import connected_components
from strata.llm.frames import (
    ScratchStorage,
    id_nulls_last,
    text_or_empty,
    unique_column_name,
)
from strata.llm.shingles import Shingles, pack, find_shared_shingles, unpack
from strata.llm.tasks import Columns, list_array, map_batches, iter_block_slices
from strata.llm.texts import Texts
from strata.llm.verification import compute_tile_grid, find_verified_edges
from strata.llm.weighted_sampling import compute_band_keys, compute_weighted_minhash

# Weights are float32, so a similarity exactly at the threshold may round to slightly below it.
_ROUNDING_TOLERANCE = 1e-6
# Fixed per-text cost added to the shingle count, to limit the number of short texts in a tile.
_TEXT_OVERHEAD = 500
# Groups with more tile rows than this qualify for a trial pass on their first row.
_FEW_ROWS = 3
_SKETCHES_SCHEMA = "node long, total double, shared double, size long, hashes binary, weights binary, bands array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    A shingle that occurs ``tf`` times in a text, and in ``df`` of the ``n`` distinct texts, has weight
    ``tf * (idf_floor + log(n / df) / log(n))``. Duplicates raise the document frequency of their shingles, so without
    a floor their similarity would fall as their number grows. The default bands miss one pair in 20,000 at a
    similarity of 0.8, and one in five billion at 0.9. ``block_bytes`` and ``tile_shingles`` bound memory usage and
    never affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 1.0
    n_bands: int = 25
    band_samples: int = 5
    block_bytes: int = 4 << 20
    tile_shingles: int = 200_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.idf_floor <= 0:
            raise ValueError(
                "The threshold must lie in (0, 1], and the floor of the weights above 0."
            )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the minimum id in its cluster) and ``is_representative`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A text with too few words
    becomes a single shingle, and one with no words matches only its exact duplicates. Null text is treated as empty.
    Long texts are not truncated, and other columns are ignored. Duplicate rows get the same result. A null id
    represents a cluster only if it has no other id. Ties between distinct texts with the same id are broken by digest.
    """
    clusters = _cluster_distinct_texts(docs, similarity)
    assignments = docs.select("doc_id", _digest().alias("digest")).join(
        clusters, "digest"
    )
    is_representative = F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    return assignments.select(
        "doc_id", "class_id", is_representative.alias("is_representative")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one representative row per cluster, with all its columns. See ``cluster_near_duplicates``."""
    join_keys = [unique_column_name(docs, "place"), unique_column_name(docs, "digest")]
    representatives = (
        _cluster_distinct_texts(docs, similarity)
        .where("leads")
        .select(id_nulls_last("class_id"), "digest")
        .toDF(*join_keys)
    )
    keyed_docs = docs.withColumns(dict(zip(join_keys, (id_nulls_last(), _digest()))))
    return (
        keyed_docs.dropDuplicates(join_keys)
        .join(representatives, join_keys, "left_semi")
        .drop(*join_keys)
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _cluster_distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``class_id`` and the representative flag ``leads`` for each distinct text."""
    scratch = ScratchStorage(docs.sparkSession, "near-dedup")
    texts = scratch.store(_deduplicate_texts(docs, similarity.block_bytes), "texts")
    n_texts, total_bytes = texts.agg(F.count("*"), F.sum("n_bytes")).first()
    shared_shingles = find_shared_shingles(
        texts, similarity.shingle_words, total_bytes or 0, similarity.block_bytes
    )
    shared_shingles = scratch.store(shared_shingles, "frequencies")

    def compute_sketches(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _sketch_block(block, frequencies, n_texts, similarity)

    blocks = (
        texts.select("block", "node", "text")
        .groupBy("block")
        .cogroup(shared_shingles.groupBy("block"))
    )
    sketches = scratch.store(
        blocks.applyInArrow(compute_sketches, _SKETCHES_SCHEMA), "sketches"
    )
    scratch.discard(shared_shingles)

    assignments = _with_components(
        texts.select("node", "doc_id", "digest"),
        _find_similarity_components(sketches, similarity, scratch),
    )
    representatives = assignments.groupBy("component").agg(
        F.min(F.struct(id_nulls_last(), "digest", "doc_id")).alias("leader")
    )
    clusters = assignments.join(
        scratch.store(representatives, "leaders"), "component"
    ).select(
        "digest",
        F.col("leader.doc_id").alias("class_id"),
        (F.col("leader.digest") == F.col("digest")).alias("leads"),
    )
    return scratch.finish(clusters, "classes")


def _deduplicate_texts(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate texts, assigning each a unique ``node`` id and a ``block`` of bounded size."""
    texts = docs.groupBy(text_or_empty().alias("text")).agg(
        F.min(F.col("doc_id").cast("long")).alias("doc_id")
    )
    with_node_ids = texts.withColumn("node", F.monotonically_increasing_id())
    schema = "block long, node long, doc_id long, text string"
    with_block_ids = map_batches(
        with_node_ids, partial(_assign_blocks, block_bytes=block_bytes), schema
    )
    return with_block_ids.withColumns(
        {"digest": _digest(), "n_bytes": F.octet_length("text")}
    )


def _assign_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[Columns]:
    for batch in batches:
        for rows in iter_block_slices(batch["text"], block_bytes):
            block = batch[rows]
            yield dict(zip(block.column_names, block.columns)) | {
                "block": pa.repeat(block["node"][0], len(block))
            }


def _sketch_block(
    block: pa.Table,
    shared_shingles: pa.Table,
    n_texts: int,
    similarity: SimilarityConfig,
) -> pa.Table:
    """Compute a block's TF-IDF shingle weights and sketch the texts that could meet the threshold."""
    shingles = Shingles.of(Texts.of(block["text"]), similarity.shingle_words)
    frequencies = np.ones(len(shingles.hashes), np.int64)
    shared_indices = np.searchsorted(
        shingles.hashes, unpack(shared_shingles["hashes"], np.uint64)[0]
    )
    frequencies[shared_indices] = unpack(shared_shingles["frequencies"], np.int64)[0]
    idf = similarity.idf_floor + np.log(n_texts / frequencies) / np.log(max(n_texts, 2))
    weights = (shingles.counts * idf[shingles.codes]).astype(np.float32)
    is_shared = (frequencies > 1)[shingles.codes]

    total_weight = segment_sums(weights.astype(np.float64), shingles.offsets)
    shared_weight = segment_sums(
        weights.astype(np.float64) * is_shared, shingles.offsets
    )
    candidates = np.flatnonzero(
        (shared_weight > 0)
        & (shared_weight >= (similarity.threshold - _ROUNDING_TOLERANCE) * total_weight)
    )
    sizes = np.diff(shingles.offsets)[candidates]
    entries = concat_ranges(shingles.offsets[candidates], sizes)
    offsets = sizes_to_offsets(sizes)
    hashes = shingles.hashes[shingles.codes[entries]]
    weights = weights[entries]
    is_shared = is_shared[entries]
    signatures = compute_weighted_minhash(
        hashes, weights, offsets, similarity.n_bands * similarity.band_samples
    )
    bands = compute_band_keys(signatures, similarity.n_bands)
    shared_offsets = sizes_to_offsets(is_shared)[offsets]
    return pa.table(
        {
            "node": block["node"].take(candidates),
            "total": total_weight[candidates],
            "shared": shared_weight[candidates],
            "size": np.diff(shared_offsets) + _TEXT_OVERHEAD,
            "hashes": pack(hashes[is_shared], shared_offsets),
            "weights": pack(weights[is_shared], shared_offsets),
            "bands": list_array(
                np.arange(len(candidates) + 1) * similarity.n_bands, bands.ravel()
            ),
        }
    )


def _find_similarity_components(
    sketches: DataFrame, similarity: SimilarityConfig, scratch: ScratchStorage
) -> DataFrame:
    """Return the connected components of the verified edges as ``node`` and ``root`` columns."""
    threshold = similarity.threshold - _ROUNDING_TOLERANCE

    def prepare_tiles(members: DataFrame) -> tuple[DataFrame, DataFrame]:
        members = scratch.store(members, "members")
        return members, scratch.store(
            compute_tile_grid(members, similarity.tile_shingles), "grid"
        )

    unique_fraction = 1 - F.col("shared") / F.col("total")
    buckets = sketches.select(
        "node",
        "size",
        unique_fraction.alias("own_share"),
        F.explode("bands").alias("bucket"),
    )
    roots = connected_components(
        find_verified_edges(
            *prepare_tiles(_group_by_pivot(buckets, scratch)), sketches, threshold
        ),
        scratch,
    )
    prev_n_rows = math.inf
    while True:
        members, grid = prepare_tiles(
            _group_mixed_buckets(_with_components(buckets, roots), threshold, scratch)
        )
        large_groups = grid.where(F.col("n_rows") > _FEW_ROWS)
        n_rows = large_groups.agg(F.sum("n_rows")).first()[0] or 0
        is_trial = 0 < n_rows <= prev_n_rows / 2
        edges = find_verified_edges(
            members,
            large_groups if is_trial else grid,
            sketches,
            threshold,
            first_row_only=is_trial,
        )
        roots = connected_components(roots.unionByName(edges), scratch)
        prev_n_rows = n_rows
        if not is_trial:
            return roots


def _with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        rows.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _group_by_pivot(buckets: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Group texts by pivot, the text in their buckets with the lowest unique-weight fraction. The pivot is the probe."""
    pivots = buckets.groupBy("bucket").agg(
        F.min(F.struct("own_share", "node", "size")).alias("pivot")
    )
    candidates = buckets.join(scratch.store(pivots, "pivots"), "bucket")
    assignments = candidates.groupBy("node", "size").agg(F.min("pivot").alias("pivot"))
    pivot = F.col("pivot.node")
    node_and_pivot = F.array(
        F.struct("node", "size"), F.struct("pivot.node", "pivot.size")
    )
    members = (
        assignments.where(F.col("node") != pivot)
        .select(pivot.alias("group"), F.inline(node_and_pivot))
        .distinct()
    )
    is_pivot = F.col("node") == F.col("group")
    return members.withColumns(
        {"component": F.col("node"), "is_probe": is_pivot, "is_target": ~is_pivot}
    )


def _group_mixed_buckets(
    buckets: DataFrame, threshold: float, scratch: ScratchStorage
) -> DataFrame:
    """Build two verification groups for each component that is the largest in some multi-component bucket.

    In any similar pair, at least one text has a unique-weight fraction of at most
    ``(1 - threshold) / (1 + threshold)``. Outside the largest component, texts within this bound are compared with
    all others. The rest are compared only with texts in the largest component that are within the bound.
    """
    by_size = F.struct("count", (-F.col("component")).alias("order"), "component")
    component_counts = buckets.groupBy("bucket", "component").count()
    largest_components = component_counts.groupBy("bucket").agg(
        F.max(by_size)["component"].alias("group"), F.count("*").alias("n_components")
    )
    mixed_buckets = buckets.join(
        scratch.store(largest_components.where(F.col("n_components") > 1), "cores"),
        "bucket",
    )
    outside_largest = F.col("component") != F.col("group")
    within_bound = F.col("own_share") <= (1 - threshold) / (1 + threshold)
    roles = [
        (outside_largest & within_bound, F.lit(True)),
        (outside_largest & ~within_bound, ~outside_largest & within_bound),
    ]
    groups = [
        F.struct(
            (2 * F.col("group") + index).alias("group"),
            is_probe.alias("is_probe"),
            is_target.alias("is_target"),
        )
        for index, (is_probe, is_target) in enumerate(roles)
    ]
    members = mixed_buckets.select(
        "node", "component", "size", F.inline(F.array(*groups))
    )
    return members.where("is_probe OR is_target").distinct()
