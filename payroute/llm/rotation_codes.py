"""One-bit-per-dimension quantization for inner product estimation, based on RaBitQ (Gao and Long, 2024).

Each unit vector is randomly rotated and stored as sign bits plus a correction factor: its inner product
with the unit vector those signs represent. The inner product of the signs with another rotated vector,
divided by the factor, is an unbiased estimate of cosine similarity, and the factor bounds the error.
The other vector is stochastically rounded to four bits per dimension, which keeps the estimate unbiased.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Four-bit levels represent -7.5 to 7.5 times the quantization step.
MIDDLE_LEVEL = 7.5


class QuantizedVectors(NamedTuple):
    """One row per vector: packed ``signs`` with their ``factor``, and packed four-bit ``levels`` with their ``step``."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    def take(self, indices: np.ndarray) -> QuantizedVectors:
        return QuantizedVectors(*(field[indices] for field in self))


class RotationQuantizer:
    """A quantizer determined by its dimension and seed, so every task derives the same rotation."""

    def __init__(self, dimension: int, seed: int):
        rng = np.random.default_rng([seed, dimension])
        q, r = np.linalg.qr(rng.standard_normal((dimension, dimension)))
        self.dimension = dimension
        self._matrix = q * np.sign(np.diag(r))
        self._dither = rng.random(dimension)

    def encode(self, unit_vectors: np.ndarray) -> QuantizedVectors:
        rotated = unit_vectors @ self._matrix
        step = np.abs(rotated).max(axis=1) / MIDDLE_LEVEL
        levels = np.clip(
            rotated / step[:, None] + MIDDLE_LEVEL + self._dither, 0, 15
        ).astype(np.uint8)
        levels = np.pad(levels, [(0, 0), (0, self.dimension % 2)])
        factor = np.abs(rotated).sum(axis=1) / math.sqrt(self.dimension)
        return QuantizedVectors(
            np.packbits(rotated > 0, axis=1),
            factor,
            levels[:, ::2] << 4 | levels[:, 1::2],
            step,
        )

    def estimate(
        self, codes: QuantizedVectors, queries: QuantizedVectors
    ) -> np.ndarray:
        """Estimate the pairwise cosine similarity between ``codes`` (rows) and ``queries`` (columns)."""
        signs = np.unpackbits(codes.signs, axis=1, count=self.dimension) * 2.0 - 1
        corrected = signs / (codes.factor[:, None] * math.sqrt(self.dimension))
        levels = (
            queries.levels.repeat(2, axis=1)[:, : self.dimension]
            >> np.resize([4, 0], self.dimension)
            & 15
        )
        return (
            corrected.astype(np.float32)
            @ ((levels - MIDDLE_LEVEL) * queries.step[:, None]).astype(np.float32).T
        )

    def could_reach(
        self,
        codes: QuantizedVectors,
        queries: QuantizedVectors,
        threshold: float,
        miss_probability: float,
    ) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound on cosine similarity is at least ``threshold``.

        A true match is missed with at most ``miss_probability``. The sign quantization error is the product of both
        vectors' components orthogonal to the encoded vector, divided by the factor, times one coordinate of a random
        unit vector. Hoeffding's inequality bounds the rounding error. The probability is split evenly between the
        two errors, and a small tolerance accounts for single precision.
        """
        log_inv_delta = math.log(2 / miss_probability)
        coordinate_bound = min(
            math.sqrt(2 * log_inv_delta / max(self.dimension - 1, 1)), 1
        )
        sign_error = (
            coordinate_bound
            * np.sqrt(np.maximum(1 - codes.factor**2, 0) * (1 - threshold**2))
            / codes.factor
        )
        upper_bound = self.estimate(codes, queries)
        upper_bound += np.multiply.outer(
            math.sqrt(log_inv_delta / 2) / codes.factor, queries.step, dtype=np.float32
        )
        return upper_bound >= (threshold - sign_error - 1e-4)[:, None].astype(
            np.float32
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, first scaling by a power of two to avoid overflow and underflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
