"""Jaccard similarity and improved consistent weighted sampling (Ioffe 2010) for sparse weighted sets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# SplitMix64 generator constants.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# Elements sampled per chunk, sized so their random numbers fit in the CPU cache.
_STRIDE = 128


class WeightedSet(NamedTuple):
    """Sorted distinct ``elements`` and their ``weights``. ``total`` also includes elements unique to this set."""

    elements: np.ndarray
    weights: np.ndarray
    total: float


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64."""
    values = values + _STEP
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def weighted_jaccard(a: WeightedSet, b: WeightedSet) -> float:
    """Return the sum of element-wise minimum weights divided by the sum of maximums. ``b`` must not be empty."""
    idx = np.minimum(b.elements.searchsorted(a.elements), len(b.elements) - 1)
    intersection = np.minimum(a.weights, b.weights[idx]).sum(
        dtype=np.float64, where=b.elements[idx] == a.elements
    )
    return intersection / (a.total + b.total - intersection)


class WeightedSetBatch:
    """Non-empty sets with a shared element index, for vectorized comparison against a query set."""

    def __init__(self, sets: list[WeightedSet]):
        elements, weights, totals = zip(*sets)
        self._distinct, self._numbers = np.unique(
            np.concatenate(elements), return_inverse=True
        )
        self._weights = np.concatenate(weights)
        self._totals = np.array(totals)
        self._starts = np.cumsum([0, *map(len, elements[:-1])])

    def similarities(self, query: WeightedSet) -> np.ndarray:
        """Return the ``weighted_jaccard`` similarity between ``query`` and each set in the batch."""
        idx = self._distinct[:-1].searchsorted(query.elements)
        is_match = self._distinct[idx] == query.elements
        dense = np.zeros(len(self._distinct), np.float32)
        dense[idx[is_match]] = query.weights[is_match]
        intersection = np.add.reduceat(
            np.minimum(dense[self._numbers], self._weights),
            self._starts,
            dtype=np.float64,
        )
        return intersection / (query.total + self._totals - intersection)


def _bits_to_uniforms(bits: np.ndarray, *widths: int) -> list[np.ndarray]:
    """Split random bits into fields of the given widths and map each to a uniform value in the open interval (0, 1)."""
    uniforms = []
    for width in widths:
        bit_field = bits.astype(np.int32) & (1 << width) - 1
        uniforms.append((bit_field.astype(np.float32) + 0.5) * 2.0**-width)
        bits = bits >> width
    return uniforms


def sample(
    elements: np.ndarray, weights: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Draw ``n_samples`` MinHash samples. For two sets, each matches with probability equal to their weighted Jaccard."""
    salts = hash_uint64(
        hash_uint64(np.array([seed], np.uint64)) + np.arange(n_samples, dtype=np.uint64)
    )[:, None]
    keys = hash_uint64(elements.astype(np.uint64))
    log_weights = np.log(weights, dtype=np.float32)
    rows = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    for start in range(0, len(keys), _STRIDE):
        bits = hash_uint64(keys[start : start + _STRIDE] ^ salts)
        r1, r2, beta = _bits_to_uniforms(bits, 21, 21, 21)
        c1, c2 = _bits_to_uniforms(hash_uint64(bits), 23, 23)
        # r and c follow Gamma(2, 1). t is the index of the log weight quantized to a random grid.
        r, c = -np.log(r1 * r2), -np.log(c1 * c2)
        t = np.floor(log_weights[start : start + _STRIDE] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        best = rows, log_a.argmin(axis=1)
        samples = np.where(
            log_a[best] < min_log_a,
            bits[best] + t[best].astype(np.int64).view(np.uint64),
            samples,
        )
        min_log_a = np.minimum(min_log_a, log_a[best])
    return samples


def band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive samples. Samples are salted by position, so bands do not share keys."""
    return (
        hash_uint64(samples)
        .reshape(n_bands, -1)
        .sum(axis=1, dtype=np.uint64)
        .view(np.int64)
    )
