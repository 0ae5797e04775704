"""A fastText-style toxicity classifier: linear softmax over averaged subword embeddings (Joulin et al., 2017).

A word is represented by the hashed character n-grams of ``<word>``, so an unseen spelling still shares most of its
embeddings with the spelling seen in training. A word's embedding is the sum of its n-gram embeddings, and a text's
is the mean over its words plus some neutral padding words. The embeddings and the softmax are trained jointly.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import (
    assign_hash_buckets,
    splitmix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    value_counts,
)
from strata.llm.tasks import apply_text_udf, iter_block_slices
from strata.llm.texts import UTF8_CONTINUATION, Texts, Words
from strata.llm.training import (
    Adagrad,
    SparseRows,
    TrainingConfig,
    sample_labelled_docs,
)

_NGRAM_LENGTHS = range(3, 7)
_ROLLING_HASH_MULTIPLIER = np.uint64(0x2545F4914F6CDD1D)
_TRAINING_BLOCK_BYTES = 1 << 18
_NUM_CLASSES = 2
# Smooth every mean with this many zero-vector words, so that one ambiguous word cannot dominate a short text.
_NEUTRAL_WORDS = 100
# In feature selection, a text counts fully towards an n-gram only if it contains it at least once per this many words.
_WITNESS_WORDS = 200
# All embeddings decay by this fraction at each step, so those that receive no gradient shrink to zero.
_WEIGHT_DECAY = 2e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``rows`` maps each hash bucket to its row in ``vectors``, or to -1 for a zero vector.

    ``output`` has one row of class weights per embedding dimension, followed by a row of biases.
    """

    rows: np.ndarray
    vectors: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row. Requires no shuffle.

        A score depends only on the text, which is never truncated. Null texts and texts without words are scored
        from the biases alone. Ids are passed through, including nulls and duplicates, and other columns are ignored.
        The size of the broadcast model is bounded by ``n_buckets``, ``max_vectors`` and ``dimensions``.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_block(texts: Texts) -> pa.Array:
            model = broadcast_model.value
            return pa.array(model.classify(model.embed(model.bags(texts)))[:, 1])

        return docs.select(
            "doc_id",
            apply_text_udf(score_block, "double", F.col("text")).alias("score"),
        )

    def bags(self, texts: Texts) -> SparseRows:
        """Return each text's bag of n-grams that have an embedding, with counts normalised by smoothed word count."""
        words = texts.plain_words()
        buckets, offsets = hash_subwords(words.vocabulary, len(self.rows))
        rows = self.rows[buckets]
        known_indices = np.flatnonzero(rows >= 0)
        entries, counts = _count_ngrams_per_text(
            words, rows[known_indices], np.searchsorted(known_indices, offsets)
        )
        weights = (counts / (words.counts[entries >> 32] + _NEUTRAL_WORDS)).astype(
            np.float32
        )
        return SparseRows(
            entries.astype(np.int32),
            weights,
            np.searchsorted(entries >> 32, np.arange(len(texts) + 1)),
        )

    def embed(self, bags: SparseRows) -> np.ndarray:
        """Return the mean embedding of each bag."""
        return segment_sums(
            self.vectors.take(bags.features, axis=0) * bags.values[:, None],
            bags.offsets,
        )

    def classify(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the softmax class probabilities for each text embedding."""
        logits = (
            np.einsum("ij,jk->ik", embeddings, self.output[:-1], dtype=np.float64)
            + self.output[-1]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 16,
    n_buckets: int = 1 << 21,
    max_vectors: int = 50_000,
    min_evidence: float = 10.8,
    training: TrainingConfig = TrainingConfig(epochs=12, min_steps=1_000),
) -> ToxicityModel:
    """Fit on a bounded sample of the documents that ``labels`` (``doc_id``, ``label``) marks as 0 or 1.

    A few words determine whether a text is toxic, and embeddings for the rest would only overfit the sample. An
    n-gram therefore gets an embedding only if a likelihood-ratio test against the label gives a statistic of at
    least ``min_evidence`` (10.8 corresponds to p = 0.001). With no labelled documents, every score is 0.5.
    """
    sample = sample_labelled_docs(docs, labels, training)
    targets = sample["label"].to_numpy()
    block_slices = iter_block_slices(sample["text"], _TRAINING_BLOCK_BYTES)
    blocks = [
        (Texts.of(sample["text"][block_slice]), targets[block_slice])
        for block_slice in block_slices
    ]
    doc_freqs = np.zeros((_NUM_CLASSES, n_buckets), np.float32)
    for texts, block_targets in blocks:
        words = texts.plain_words()
        entries, counts = _count_ngrams_per_text(
            words, *hash_subwords(words.vocabulary, n_buckets)
        )
        weights = np.minimum(
            counts * _WITNESS_WORDS / words.counts[entries >> 32], 1, dtype=np.float32
        )
        np.add.at(
            doc_freqs.ravel(),
            block_targets[entries >> 32] * n_buckets + (entries & 0xFFFFFFFF),
            weights,
        )

    seen_buckets = np.flatnonzero(doc_freqs.any(axis=0))
    g_statistics = _likelihood_ratio(
        doc_freqs[:, seen_buckets].astype(np.float64),
        np.bincount(targets, minlength=_NUM_CLASSES),
    )
    top_indices = np.argsort(-g_statistics, kind="stable")[:max_vectors]
    selected_buckets = seen_buckets[
        top_indices[g_statistics[top_indices] >= min_evidence]
    ]
    rows = np.full(n_buckets, -1, np.int32)
    rows[selected_buckets] = np.arange(len(selected_buckets))
    vectors = (
        np.random.default_rng(training.seed)
        .normal(0, 0.01, (len(selected_buckets), dimensions))
        .astype(np.float32)
    )
    model = ToxicityModel(
        rows, vectors, np.zeros((dimensions + 1, _NUM_CLASSES), np.float32)
    )
    _run_gradient_descent(
        model,
        SparseRows.stack([model.bags(texts) for texts, _ in blocks]),
        targets,
        training,
    )
    return model


def hash_subwords(words: Texts, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the 3- to 6-character n-grams in each ``<word>``, and the per-word offsets."""
    is_char_start = ~UTF8_CONTINUATION[words.data]
    is_char_start[words.offsets[:-1]] = True
    char_starts = np.flatnonzero(is_char_start)
    n_chars = np.diff(np.searchsorted(char_starts, words.offsets))
    offsets = sizes_to_offsets(n_chars + 2)
    char_hashes = np.zeros(offsets[-1] + _NGRAM_LENGTHS[-1], np.uint64)
    char_hashes[offsets[:-1]], char_hashes[offsets[1:] - 1] = splitmix64(
        np.frombuffer(b"<>", np.uint8)
    )
    char_hashes[concat_ranges(offsets[:-1] + 1, n_chars)] = Texts(
        words.data, np.append(char_starts, len(words.data))
    ).hashes()

    word_indices = offsets_to_segment_ids(offsets)
    fits_in_word = (offsets[1:][word_indices] - np.arange(len(word_indices)))[
        :, None
    ] >= np.array(_NGRAM_LENGTHS)
    buckets = np.empty(fits_in_word.shape, np.int32)
    rolling_hashes = np.zeros(len(word_indices), np.uint64)
    for length in range(1, _NGRAM_LENGTHS.stop):
        rolling_hashes = (
            rolling_hashes + char_hashes[length - 1 : length - 1 + len(word_indices)]
        ) * _ROLLING_HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            buckets[:, _NGRAM_LENGTHS.index(length)] = assign_hash_buckets(
                rolling_hashes, n_buckets
            )
    return buckets[fits_in_word], sizes_to_offsets(
        sum(np.maximum(n_chars + 3 - length, 0) for length in _NGRAM_LENGTHS)
    )


def _count_ngrams_per_text(
    words: Words, ngrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``text << 32 | ngram`` keys and their counts, given the vocabulary's ragged ``ngrams``."""
    sizes = np.diff(offsets)[words.codes]
    return value_counts(
        np.repeat(words.owners << 32, sizes)
        | ngrams[concat_ranges(offsets[words.codes], sizes)]
    )


def _likelihood_ratio(doc_freqs: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute the G statistic of each n-gram's contingency table of texts by class and n-gram presence."""
    statistic = np.zeros(doc_freqs.shape[1])
    for observed in (doc_freqs, class_sizes[:, None] - doc_freqs):
        for counts, class_size in zip(observed, class_sizes):
            expected = observed.sum(axis=0) * class_size / max(class_sizes.sum(), 1)
            statistic += (
                2
                * counts
                * np.log(np.maximum(counts, 1e-12) / np.maximum(expected, 1e-12))
            )
    return statistic


def _run_gradient_descent(
    model: ToxicityModel,
    bags: SparseRows,
    targets: np.ndarray,
    training: TrainingConfig,
) -> None:
    """Minimise the cross-entropy loss jointly over the embeddings and the output layer."""
    embedding_optimiser = Adagrad(model.vectors, rate=2, damping=1e-2)
    output_optimiser = Adagrad(model.output, rate=0.2, damping=1e-6)
    for batch_indices in training.batches(len(targets)):
        batch = bags.take(batch_indices)
        embeddings = model.embed(batch)
        errors = (
            model.classify(embeddings) - np.eye(_NUM_CLASSES)[targets[batch_indices]]
        ).astype(np.float32)
        entry_gradients = np.repeat(errors @ model.output[:-1].T, batch.sizes, axis=0)
        model.vectors[:] *= 1 - _WEIGHT_DECAY
        embedding_optimiser.step(
            batch.features, entry_gradients * batch.values[:, None]
        )
        output_optimiser.step(
            np.arange(len(model.output)),
            np.vstack([embeddings.T @ errors, errors.sum(axis=0)]),
        )
