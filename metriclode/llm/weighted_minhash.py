"""Weighted MinHash via improved consistent weighted sampling (Ioffe, 2010), with LSH banding.

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from metriclode.llm.arrays import mix64

_UNIFORMS_PER_SAMPLE = 5
_FEATURE_BATCH_SIZE = 128


def consistent_weighted_samples(
    features: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Draw ``count`` samples from 64-bit ``features``, each a hash of a feature and its level."""
    min_scores = np.full(count, np.inf, np.float32)
    selected_features = np.zeros(count, np.uint64)
    selected_levels = np.zeros(count, np.int64)
    sample_idx = np.arange(count)
    log_weights = np.log(weights, dtype=np.float32)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        u1, u2, u3, u4, beta = _hash_to_uniforms(features[batch], count)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        levels = np.floor(log_weights[batch] / r + beta)
        scores = np.log(c) - r * (levels - beta + 1)
        min_idx = scores.argmin(axis=1)
        improved = np.flatnonzero(scores[sample_idx, min_idx] < min_scores)
        min_idx = min_idx[improved]
        min_scores[improved], selected_levels[improved] = (
            scores[improved, min_idx],
            levels[improved, min_idx],
        )
        selected_features[improved] = features[batch][min_idx]
    return selected_features + mix64(selected_levels)


def compute_band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key per equal-sized band of samples. Bands do not share keys."""
    salted_hashes = mix64(samples + mix64(np.arange(1, len(samples) + 1)))
    return salted_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


@cache
def _generate_hash_multipliers(count: int) -> np.ndarray:
    multipliers = mix64(np.arange(1, _UNIFORMS_PER_SAMPLE * count + 1)).astype(
        np.uint32
    ) | np.uint32(1)
    return multipliers.reshape(_UNIFORMS_PER_SAMPLE, count, 1)


def _hash_to_uniforms(features: np.ndarray, count: int) -> np.ndarray:
    """Return uniform values in (0, 1) that depend only on the feature and the sample index."""
    seeds = mix64(np.arange(1, _UNIFORMS_PER_SAMPLE + 1)).reshape(-1, 1, 1)
    bits = mix64(features + seeds).astype(np.uint32) * _generate_hash_multipliers(count)
    # Use the top 23 bits, with the lowest one set, as the mantissa of a float in (1, 2).
    bits >>= np.uint32(9)
    bits |= np.uint32(0x3F800001)
    return bits.view(np.float32) - np.float32(1)
