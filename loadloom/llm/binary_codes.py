"""Binary codes from iterative quantisation (Gong and Lazebnik 2011) for multi-index hashing (Norouzi et al. 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from loadloom.llm.batches import pack, unpack

_ROTATION_BITS = 64
_ROTATION_ITERATIONS = 20
_CALIBRATION_PAIRS = 4000

# Centring balances the bits but widens the angles between neighbours. Up to this norm, it at most doubles them.
_MAX_CENTRE_NORM = 0.5


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow. Zero rows are unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes unit vectors as sign bits after centring and rotation. Each group of ``key_bits`` keys one hash table.

    The expected maximum Hamming distance between neighbours is ``radius`` for codes and ``sketch_radius`` for sketches.
    """

    centre: np.ndarray
    rotations: np.ndarray
    key_bits: int
    radius: int = 0
    sketch_radius: int = 0

    @property
    def tables(self) -> int:
        return self.rotations.shape[1] // self.key_bits

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as one integer key per hash table."""
        signs = (unit_vectors - self.centre) @ self.rotations > 0
        return signs.reshape(len(unit_vectors), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """Return bucket IDs with the table index in the high bits and the key in the low bits."""
        return np.arange(self.tables) << self.key_bits | keys.astype(np.int64)

    def sketches(self, keys: np.ndarray) -> np.ndarray:
        """Return the 64 code bits following each key, used to distinguish neighbours from random hash collisions."""
        keys, shifts = keys.astype(np.uint64), enumerate(range(0, 64, self.key_bits), 1)
        return sum(
            np.roll(keys, -table_offset, axis=1) << shift
            for table_offset, shift in shifts
        )

    @property
    def _key_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self.key_bits) - 1)

    def pack(self, keys: np.ndarray) -> pa.BinaryArray:
        """Pack each code into one binary value."""
        return pack(
            keys.astype(self._key_type).ravel(), np.arange(len(keys) + 1) * self.tables
        )

    def unpack(self, codes: pa.Array) -> np.ndarray:
        """Unpack binary codes into their hash table keys."""
        return unpack(codes, self._key_type)[0].reshape(-1, self.tables)


def fit_rotation(
    centred: np.ndarray, n_bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit an orthonormal projection that minimises binary quantisation error, from a random initialisation.

    Alternates between assigning rows to their nearest hypercube vertices and solving the Procrustes problem.
    """
    rotation = np.linalg.qr(rng.standard_normal((centred.shape[1], n_bits)))[0]
    # Regularise towards the previous rotation in case too few rows leave the solution underdetermined.
    reg_weight = math.sqrt(centred.shape[1])
    for _ in range(_ROTATION_ITERATIONS):
        vertices = np.sign(centred @ rotation.astype(centred.dtype))
        u, _, vt = np.linalg.svd(
            centred.T @ vertices + reg_weight * rotation, full_matrices=False
        )
        rotation = u @ vt
    return rotation


def _generate_calibration_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with exactly this cosine similarity, perturbing samples along mixed data and noise directions."""
    noise = normalize_rows(
        rng.standard_normal((2 * _CALIBRATION_PAIRS, unit_vectors.shape[1]))
    )
    pool = unit_vectors if len(unit_vectors) else noise[_CALIBRATION_PAIRS:]
    anchor, target = pool[rng.integers(len(pool), size=(2, _CALIBRATION_PAIRS))]
    tangent = normalize_rows(target - anchor) + noise[:_CALIBRATION_PAIRS]
    tangent = normalize_rows(
        tangent - anchor * (tangent * anchor).sum(axis=1, keepdims=True)
    )
    half_angle = math.acos(cosine) / 2
    return (
        math.cos(half_angle) * anchor + math.sin(half_angle) * tangent,
        math.cos(half_angle) * anchor - math.sin(half_angle) * tangent,
    )


def fit_encoder(
    unit_vectors: np.ndarray, key_bits: int, cosine: float, recall: float, seed: int
) -> BinaryEncoder:
    """Fit rotations until a fraction ``recall`` of pairs with similarity ``cosine`` collide in at least one table.

    Every fourth row is held out from rotation fitting to generate calibration pairs. The Hamming radii are set
    so that they reject none of these pairs.
    """
    rng = np.random.default_rng(seed)
    held_out = np.arange(len(unit_vectors)) % 4 == 0
    centre = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
    centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
    centred = (unit_vectors[~held_out] - centre).astype(np.float32)
    pairs = _generate_calibration_pairs(unit_vectors[held_out], cosine, rng)

    n_bits = min(unit_vectors.shape[1], _ROTATION_BITS) // key_bits * key_bits
    rotations = []
    matched = np.zeros(_CALIBRATION_PAIRS, bool)
    distance = np.zeros(_CALIBRATION_PAIRS)
    while matched.mean() < recall:
        rotations.append(fit_rotation(centred, n_bits, rng))
        left, right = map(BinaryEncoder(centre, rotations[-1], key_bits).keys, pairs)
        matched |= (left == right).any(axis=1)
        distance += np.bitwise_count(left ^ right).sum(axis=1)
    encoder = BinaryEncoder(
        centre,
        np.hstack(rotations),
        key_bits,
        math.ceil(distance.max() + 2 * distance.std()),
    )
    left, right = map(encoder.keys, pairs)
    return replace(
        encoder,
        sketch_radius=int(
            np.bitwise_count(encoder.sketches(left ^ right))[left == right].max()
        ),
    )
