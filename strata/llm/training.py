"""Shared classifier training utilities: bounded sampling of labelled documents, sparse rows and mini-batch Adagrad."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets, segment_sums
from strata.llm.frames import text_or_empty
from strata.session import create_local_df


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and mini-batch settings for training a classifier.

    The sample is limited to ``max_rows`` labelled documents and ``max_bytes`` in total; documents are never truncated.
    Sampling is by id hash, so the model is independent of row order and partitioning. Small samples are trained for
    more than ``epochs`` epochs if needed to reach ``min_steps`` batches.
    """

    max_rows: int = 12_000
    max_bytes: int = 32 << 20
    epochs: int = 4
    min_steps: int = 400
    batch_rows: int = 32
    seed: int = 0

    def batches(self, n_rows: int) -> Iterator[np.ndarray]:
        """Yield shuffled mini-batches of row indices."""
        rng = np.random.default_rng(self.seed)
        batches_per_epoch = math.ceil(n_rows / self.batch_rows)
        for _ in range(
            max(self.epochs, math.ceil(self.min_steps / batches_per_epoch))
            if n_rows
            else 0
        ):
            yield from np.array_split(rng.permutation(n_rows), batches_per_epoch)


def sample_labelled_docs(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig,
    extra_cols: Sequence[Column] = (),
) -> pa.Table:
    """Collect a training sample with ``text``, ``label`` and the named ``extra_cols``.

    ``labels_df`` must have ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and 1 takes precedence if
    an id has both. Null ids are dropped by the join, and rows are deduplicated by id and text. Only ids and sizes are
    shuffled to select the sample.
    """
    valid_labels_df = (
        labels_df.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    join_keys = ["doc_id", "variant"]
    text_col = text_or_empty()
    keyed_df = docs_df.select(
        "doc_id",
        F.xxhash64(text_col).alias("variant"),
        text_col.alias("text"),
        *extra_cols,
    )
    sizes_df = (
        keyed_df.select(*join_keys, F.octet_length("text").alias("size"))
        .distinct()
        .join(valid_labels_df, "doc_id")
    )
    selected_rows = []
    remaining_bytes = config.max_bytes
    for row in sizes_df.orderBy(
        F.xxhash64("doc_id", F.lit(config.seed)), *join_keys
    ).take(config.max_rows):
        if row.size <= remaining_bytes:
            selected_rows.append((row.doc_id, row.variant, row.label))
            remaining_bytes -= row.size
    selected_df = F.broadcast(
        create_local_df(
            docs_df.sparkSession, selected_rows, "doc_id long, variant long, label int"
        )
    )
    example_col = F.min(F.struct("label", *keyed_df.drop(*join_keys).columns)).alias(
        "example"
    )
    sample = (
        keyed_df.join(selected_df, join_keys)
        .groupBy(*join_keys)
        .agg(example_col)
        .select(*join_keys, "example.*")
        .toArrow()
    )
    return sample.sort_by([(key, "ascending") for key in join_keys])


@dataclass(frozen=True)
class SparseRows:
    """Feature indices and values in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stack(cls, matrices: Sequence["SparseRows"]) -> "SparseRows":
        """Concatenate the rows of ``matrices`` in order."""
        return cls(
            np.concatenate(
                [np.empty(0, np.int32), *(matrix.features for matrix in matrices)]
            ),
            np.concatenate(
                [np.empty(0, np.float32), *(matrix.values for matrix in matrices)]
            ),
            sizes_to_offsets(
                np.concatenate(
                    [np.empty(0, np.int64), *(matrix.sizes for matrix in matrices)]
                )
            ),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.offsets)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            sizes_to_offsets(sizes),
        )


class Adagrad:
    """Row-wise Adagrad: updates a table in place, decaying each row's step size as its squared gradients accumulate."""

    def __init__(self, table: np.ndarray, rate: float, damping: float):
        self._table, self._rate = table, rate
        self._squares = np.full(len(table), damping, np.float32)

    def step(self, row_indices: np.ndarray, gradients: np.ndarray) -> None:
        """Apply one update, given a gradient per row index. Gradients for duplicate indices are summed."""
        sort_order = np.argsort(row_indices)
        group_offsets = run_offsets(row_indices[sort_order])
        row_indices = row_indices[sort_order[group_offsets[:-1]]]
        gradients = segment_sums(gradients[sort_order], group_offsets)
        self._squares[row_indices] += np.square(gradients).mean(axis=1)
        self._table[row_indices] -= (
            self._rate * gradients / np.sqrt(self._squares[row_indices, None])
        )
