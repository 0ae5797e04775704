"""Distributed connected components for graphs of any size, without collecting edges or labels on one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import ScratchStorage
from strata.llm.tasks import Columns, map_batches


def connected_components(
    edges_df: DataFrame, scratch: ScratchStorage, task_links: int = 1 << 20
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component. Roots themselves have no row.

    ``edges_df`` has two columns of node ids. Each iteration contracts partitions of about ``task_links`` edges
    into stars, hooks each node's roots to the smallest of them, and applies pointer jumping to halve the tree
    depth. The algorithm converges when each component is a single star.
    """
    edges_df = scratch.store(edges_df.toDF("node", "root"), "links")
    while True:
        n_partitions = max(1, math.ceil(edges_df.count() / task_links))
        stars_df = scratch.store(
            map_batches(
                edges_df.repartition(n_partitions),
                _contract_edges,
                "node long, root long",
            ),
            "stars",
        )
        scratch.discard(edges_df)
        if n_partitions == 1:
            return stars_df
        parents_df = scratch.store(
            stars_df.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        joined_df = stars_df.join(parents_df, "node").join(
            parents_df.toDF("root", "grandparent"), "root", "left"
        )
        is_parent = F.col("root") == F.col("parent")
        updated_df = joined_df.select(
            F.when(is_parent, F.col("node")).otherwise(F.col("root")).alias("node"),
            F.when(is_parent, F.coalesce("grandparent", "parent"))
            .otherwise(F.col("parent"))
            .alias("root"),
            (~is_parent | F.col("grandparent").isNotNull()).alias("moved"),
        )
        edges_df = scratch.store(updated_df.distinct(), "links")
        scratch.discard(stars_df, parents_df)
        if edges_df.where("moved").isEmpty():
            return edges_df.drop("moved")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edges = [
        np.column_stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
    left, right = endpoints.reshape(-1, 2).T
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield {"node": nodes[non_roots], "root": nodes[roots[non_roots]]}
