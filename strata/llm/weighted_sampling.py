"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard similarity: the sum of
the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

import numpy as np

from strata.llm.arrays import bounded_slices, splitmix64

_ENTRIES_PER_BATCH = 1 << 15
_UNIFORM_DRAWS_PER_SAMPLE = 5


def compute_weighted_minhash(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute ``n_samples`` MinHash values for each non-empty set of 64-bit ``features`` with positive ``weights``."""
    multipliers = (
        splitmix64(np.arange(n_samples * _UNIFORM_DRAWS_PER_SAMPLE * 2))
        .astype(np.uint32)
        .reshape(n_samples, 2, _UNIFORM_DRAWS_PER_SAMPLE, 1)
        | 1
    )
    signatures = np.empty((len(offsets) - 1, n_samples), np.uint64)
    for set_slice in bounded_slices(np.diff(offsets), _ENTRIES_PER_BATCH):
        entry_slice = slice(offsets[set_slice.start], offsets[set_slice.stop])
        signatures[set_slice] = _sample_batch(
            features[entry_slice],
            weights[entry_slice],
            offsets[set_slice] - entry_slice.start,
            multipliers,
        ).T
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per band of each signature. Two signatures share a key if all samples in that band match."""
    positional_hashes = splitmix64(
        signatures + splitmix64(np.arange(signatures.shape[1]))
    )
    return (
        positional_hashes.reshape(
            len(signatures), n_bands, signatures.shape[1] // n_bands
        )
        .sum(axis=2)
        .view(np.int64)
    )


def _sample_batch(
    features: np.ndarray,
    weights: np.ndarray,
    set_starts: np.ndarray,
    multipliers: np.ndarray,
) -> np.ndarray:
    """Draw consistent weighted samples for a batch of sets.

    For each sample, a feature's random variables r, c ~ Gamma(2, 1) and beta ~ Uniform(0, 1) are derived from its
    hash, and its weight is quantised to the level t = floor(ln(weight) / r + beta). The sample is the feature that
    minimises c / exp(r * (t - beta + 1)), combined with its level.
    """
    low_bits = features.astype(np.uint32)
    high_bits = (features >> np.uint64(32)).astype(np.uint32)
    log_weights = np.log(weights, dtype=np.float32)
    # Positive floats sort in the same order as their bit patterns, so the minimum packed pair gives the argmin.
    packed_scores = np.empty(len(features), [("place", "<u4"), ("score", "<f4")])
    packed_scores["place"] = np.arange(len(features))
    samples = np.empty((len(multipliers), len(set_starts)), np.uint64)
    for sample_index, (low_multipliers, high_multipliers) in enumerate(multipliers):
        random_bits = low_bits * low_multipliers ^ high_bits * high_multipliers
        uniform = ((random_bits >> 8) | 1).view(np.int32).astype(
            np.float32
        ) * np.float32(2**-24)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        levels = np.floor(log_weights / r + beta)
        packed_scores["score"] = c * np.exp(r * (beta - levels - 1))
        min_indices = np.minimum.reduceat(packed_scores.view("<u8"), set_starts).astype(
            np.uint32
        )
        samples[sample_index] = features[min_indices] + splitmix64(
            levels[min_indices].astype(np.int64)
        )
    return samples
