"""A quality classifier: a factorisation machine (Rendle, 2010) over hashed words, text statistics and metadata.

Each feature has a linear weight and a latent vector. Each pair of features adds the product of their values times
the dot product of their vectors to the score, so a word's effect can depend on, say, the uppercase ratio. The
pairwise term is computed in linear time as half the difference between the squared sum and the sum of squares.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from strata.llm.arrays import segment_sums, value_counts
from strata.llm.tasks import apply_text_udf, iter_block_slices
from strata.llm.texts import WHITESPACE, Texts, build_byte_mask
from strata.llm.training import (
    Adagrad,
    SparseRows,
    TrainingConfig,
    sample_labelled_docs,
)

_SENTENCE_PUNCTUATION = ".,;:"
_BYTE_CLASSES = [
    build_byte_mask(chars.encode())
    for chars in (
        ascii_uppercase,
        digits,
        "\n",
        _SENTENCE_PUNCTUATION,
        "".join(set(punctuation) - set(_SENTENCE_PUNCTUATION)),
    )
]
_N_STATISTICS = len(_BYTE_CLASSES) + 5
_SHORT_WORD_LENGTH = 3
_MAX_DEVIATION = 4
_SHRINKAGE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine. Parameter rows hold hashed features, then statistics, then the bias term."""

    metadata: tuple[str, ...]
    centres: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    @property
    def n_hashes(self) -> int:
        """The number of hash buckets for word and metadata features."""
        return len(self.weights) - _N_STATISTICS - 1

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row. Requires no shuffle.

        The score depends only on the full text and the model's metadata columns. Null text is scored as empty, and
        null metadata is a separate category. Ids are passed through unchanged, including nulls and duplicates.
        The size of the broadcast model is determined by ``n_hashes`` and ``rank``.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_block(texts: Texts, metadata: pa.ListArray) -> pa.Array:
            model = broadcast_model.value
            return pa.array(
                _sigmoid(
                    model.logits(
                        model.features(
                            *_extract_features(texts, model.n_hashes), metadata
                        )
                    )[0]
                )
            )

        score = apply_text_udf(
            score_block, "double", F.col("text"), _hash_metadata(docs, self.metadata)
        )
        return docs.select("doc_id", score.alias("score"))

    def features(
        self, words: SparseRows, statistics: np.ndarray, metadata: pa.ListArray
    ) -> SparseRows:
        """Assemble each document's feature vector: words, metadata, standardised statistics and the bias term."""
        n_rows = len(statistics)
        metadata_indices = (
            metadata.flatten().to_numpy().reshape(n_rows, len(self.metadata))
            % self.n_hashes
        )
        scaled_statistics = np.clip(
            (statistics - self.centres) / self.spreads / _MAX_DEVIATION, -1, 1
        )
        features = np.hstack(
            [
                metadata_indices,
                np.tile(np.arange(self.n_hashes, len(self.weights)), (n_rows, 1)),
            ]
        )
        values = np.hstack(
            [np.ones(metadata_indices.shape), scaled_statistics, np.ones((n_rows, 1))]
        )
        insert_positions = np.repeat(words.offsets[1:], features.shape[1])
        return SparseRows(
            np.insert(words.features, insert_positions, features.ravel()),
            np.insert(words.values, insert_positions, values.ravel()),
            words.offsets + np.arange(n_rows + 1) * features.shape[1],
        )

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and the sum of its latent vectors, scaled by feature value."""
        scaled_vectors = self.vectors.take(rows.features, axis=0) * rows.values[:, None]
        vector_sums = segment_sums(scaled_vectors, rows.offsets)
        feature_terms = (
            self.weights[rows.features, 0] * rows.values
            - np.einsum("ij,ij->i", scaled_vectors, scaled_vectors) / 2
        )
        return (
            segment_sums(feature_terms.astype(np.float64), rows.offsets)
            + np.square(vector_sums).sum(axis=1) / 2,
            vector_sums,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    n_hashes: int = 1 << 18,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit the model on a bounded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    ``metadata`` lists additional columns of ``docs``. Each becomes one hashed feature, with numeric values bucketed
    on a log2 scale. If there are no labelled documents, every score is 0.5.
    """
    sample = sample_labelled_docs(
        docs, labels, training, [_hash_metadata(docs, metadata).alias("metadata")]
    )
    feature_blocks = [
        _extract_features(Texts.of(sample["text"][rows]), n_hashes)
        for rows in iter_block_slices(sample["text"])
    ]
    statistics = np.vstack(
        [block for _, block in feature_blocks] or [np.zeros(_N_STATISTICS)]
    )
    n_features = n_hashes + _N_STATISTICS + 1
    weights = np.zeros((n_features, 1), np.float32)
    vectors = np.zeros((n_features, rank), np.float32)
    model = QualityModel(
        tuple(metadata),
        statistics.mean(axis=0),
        statistics.std(axis=0) + 1e-2,
        weights,
        vectors,
    )
    if feature_blocks:
        words = SparseRows.stack([block for block, _ in feature_blocks])
        rows = model.features(words, statistics, sample["metadata"].combine_chunks())
        _run_gradient_descent(model, rows, sample["label"].to_numpy(), training)
    return model


def _run_gradient_descent(
    model: QualityModel, rows: SparseRows, labels: np.ndarray, training: TrainingConfig
) -> None:
    """Minimise the log loss in place. Parameters of unseen features stay zero and never affect a score."""
    seen_features = np.flatnonzero(np.bincount(rows.features))
    model.vectors[seen_features] = np.random.default_rng(training.seed).normal(
        0, 0.02, model.vectors[seen_features].shape
    )
    weight_optimiser = Adagrad(model.weights, rate=0.5, damping=1)
    vector_optimiser = Adagrad(model.vectors, rate=0.1, damping=0.1)
    for batch_indices in training.batches(len(labels)):
        batch = rows.take(batch_indices)
        logits, vector_sums = model.logits(batch)
        errors = (_sigmoid(logits) - labels[batch_indices]).astype(np.float32)
        weight_gradients = (np.repeat(errors, batch.sizes) * batch.values)[:, None]
        batch_vectors = model.vectors[batch.features]
        other_vector_sums = (
            np.repeat(vector_sums, batch.sizes, axis=0)
            - batch_vectors * batch.values[:, None]
        )
        weight_optimiser.step(
            batch.features,
            weight_gradients + _SHRINKAGE * model.weights[batch.features],
        )
        vector_optimiser.step(
            batch.features,
            weight_gradients * other_vector_sums + _SHRINKAGE * batch_vectors,
        )


def _extract_features(texts: Texts, n_hashes: int) -> tuple[SparseRows, np.ndarray]:
    """Return an L2-normalised hashed bag-of-words vector and structural statistics for each text."""
    words = texts.lower_cased().runs_of(~WHITESPACE)
    hash_buckets = (words.vocabulary.hashes() % np.uint64(n_hashes)).astype(np.int64)
    packed_keys, counts = value_counts(words.owners << 32 | hash_buckets[words.codes])
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    values = np.sqrt(counts / words.counts[packed_keys >> 32], dtype=np.float32)

    lengths = words.vocabulary.code_points()[words.codes]
    n_words = np.maximum(words.counts, 1)
    is_consecutive_repeat = np.diff(words.owners << 32 | words.codes, prepend=-1) == 0
    statistics = [
        *(
            np.sqrt(texts.count(byte_mask) / np.maximum(texts.sizes, 1))
            for byte_mask in _BYTE_CLASSES
        ),
        np.log1p(words.counts),
        np.log1p(segment_sums(lengths, words.offsets) / n_words),
        segment_sums(lengths <= _SHORT_WORD_LENGTH, words.offsets) / n_words,
        segment_sums(is_consecutive_repeat, words.offsets) / n_words,
        np.diff(offsets) / n_words,
    ]
    return SparseRows(packed_keys.astype(np.int32), values, offsets), np.column_stack(
        statistics
    )


def _hash_metadata(docs: DataFrame, column_names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return docs[name]
        value = docs[name].cast("double")
        return F.floor(F.signum(value) * F.log2(F.abs(value) + 1))

    return F.array(
        *(F.xxhash64(F.lit(name), to_category(name)) for name in column_names)
    ).cast("array<long>")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
