"""Checking candidate near duplicates by their exact weighted Jaccard similarity, in tiles of bounded size."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets, segment_sums
from strata.llm.shingles import unpack
from strata.llm.tasks import Columns, map_batches, rebatch_by_key

_ROLE_COLUMNS = ("is_probe", "is_target")


def compute_tile_grid(members_df: DataFrame, tile_shingles: int) -> DataFrame:
    """Count the size-bounded buckets each ``group`` needs for its probes (``n_rows``) and targets (``n_columns``)."""
    n_rows, n_columns = (
        F.ceil(F.sum(F.when(F.col(role), F.col("size"))) / tile_shingles)
        for role in _ROLE_COLUMNS
    )
    return (
        members_df.groupBy("group")
        .agg(n_rows.alias("n_rows"), n_columns.alias("n_columns"))
        .dropna()
    )


def find_verified_edges(
    members_df: DataFrame,
    grid_df: DataFrame,
    sketches_df: DataFrame,
    threshold: float,
    first_row_only: bool = False,
) -> DataFrame:
    """Return just enough edges to connect the components of similar members within each group.

    ``members_df`` has ``group``, ``node``, ``component``, ``is_probe`` and ``is_target``. Each probe is compared with
    every target in its group that shares an LSH band with it and is not already connected to it. A task processes one
    tile of ``grid_df`` at a time: one bucket of probes and one bucket of targets.
    """
    n_columns = F.col("n_columns")
    n_cells = n_columns if first_row_only else F.col("n_rows") * n_columns
    row_start = F.pmod(F.xxhash64("node"), F.col("n_rows")) * n_columns
    probe_cells = F.when(
        F.col("is_probe") & (row_start < n_cells),
        F.sequence(row_start, row_start + n_columns - 1),
    )
    target_cells = F.when(
        F.col("is_target"),
        F.sequence(F.pmod(F.hash("node"), n_columns), n_cells - 1, n_columns),
    )
    cells = F.array_union(
        probe_cells.otherwise(F.array()), target_cells.otherwise(F.array())
    )
    joined_df = members_df.join(grid_df, "group").join(sketches_df.drop("size"), "node")
    tiles_df = joined_df.withColumn("cell", F.explode(cells)).select(
        F.xxhash64("group", "cell").alias("tile"),
        (
            F.col("is_probe")
            & F.col("cell").between(row_start, row_start + n_columns - 1)
        ).alias("is_probe"),
        *("component", "total", "shared", "hashes", "weights", "bands"),
    )
    find_edges = partial(_find_edges_in_batches, threshold=threshold)
    return map_batches(
        tiles_df.repartition("tile").sortWithinPartitions("tile"),
        find_edges,
        "node long, root long",
    )


class _Sketches:
    """Hashes and weights of shingles that occur in multiple texts. Other shingles contribute only to ``total``."""

    def __init__(self, rows: pa.Table):
        self.total = rows["total"].to_numpy()
        self.shared = rows["shared"].to_numpy()
        self.hashes, self.offsets = unpack(rows["hashes"], np.uint64)
        self.weights = unpack(rows["weights"], np.float32)[0]
        self.bands = (
            rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )

    def similar_to(
        self, probe: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the ``candidates`` that share a band with ``probe`` and meet the similarity ``threshold``."""

        def meets_threshold(intersection: np.ndarray) -> np.ndarray:
            return intersection >= threshold * (
                self.total[probe] + self.total[candidates] - intersection
            )

        candidates = candidates[
            meets_threshold(np.minimum(self.shared[probe], self.shared[candidates]))
        ]
        candidates = candidates[
            (self.bands[candidates] == self.bands[probe]).any(axis=1)
        ]
        if not len(candidates):
            return candidates
        start = self.offsets[probe]
        end = self.offsets[probe + 1]
        sizes = self.offsets[candidates + 1] - self.offsets[candidates]
        candidate_entries = concat_ranges(self.offsets[candidates], sizes)
        hashes = self.hashes[candidate_entries]
        probe_entries = start + np.searchsorted(self.hashes[start : end - 1], hashes)
        min_weights = np.minimum(
            self.weights[probe_entries],
            self.weights[candidate_entries],
            dtype=np.float64,
        ) * (self.hashes[probe_entries] == hashes)
        return candidates[
            meets_threshold(segment_sums(min_weights, sizes_to_offsets(sizes)))
        ]


def _find_edges_in_batches(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[Columns]:
    for rows in rebatch_by_key(batches, "tile"):
        sketches, edges = _Sketches(rows), []
        is_probe = rows["is_probe"].to_numpy()
        components = rows["component"].to_numpy()
        tile_offsets = run_offsets(rows["tile"].to_numpy())
        for start, end in zip(tile_offsets[:-1], tile_offsets[1:]):
            labels, is_unvisited = components[start:end].copy(), np.ones(
                end - start, bool
            )
            for probe in np.flatnonzero(is_probe[start:end]):
                is_unvisited[probe] = False
                candidates = start + np.flatnonzero(
                    is_unvisited & (labels != labels[probe])
                )
                if len(
                    matches := sketches.similar_to(start + probe, candidates, threshold)
                ):
                    matched_labels = np.unique(labels[matches - start])
                    edges += [(label, labels[probe]) for label in matched_labels]
                    labels[np.isin(labels, matched_labels)] = labels[probe]
        nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
        yield {"node": nodes, "root": roots}
