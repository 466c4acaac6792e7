"""Binary codes of randomly rotated vectors, with error bounds (RaBitQ: Gao and Long, 2024).

A unit vector ``x`` is rotated and quantized to its sign bits, which represent the unit vector
``s``. With the stored factor ``f = <s, x>``, the ratio ``<s, y> / f`` is an unbiased estimate of
``<x, y>``. The other vector ``y`` is quantized to four bits per coordinate, using stochastic
rounding to keep the estimate unbiased.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_MAX_QUANTIZATION_LEVEL = 15


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero, finite rows in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _code_bits(dimensions: int) -> int:
    return -(-dimensions // 64) * 64


@lru_cache(maxsize=8)
def _random_rotation(dimensions: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a uniformly random rotation into the code space, and stochastic rounding offsets."""
    rng = np.random.default_rng([seed, dimensions])
    q, r = np.linalg.qr(rng.standard_normal((_code_bits(dimensions), dimensions)))
    return (q * np.sign(np.diag(r))).T, rng.random(_code_bits(dimensions))


def _code_dtype(dimensions: int) -> np.dtype:
    bits = _code_bits(dimensions)
    fields = [("signs", "u1", bits // 8), ("levels", "u1", bits // 2)]
    return np.dtype([("factor", "<f4"), ("step", "<f4"), *fields])


@dataclass(frozen=True)
class BinaryCodes:
    """Quantized vectors of equal dimension: five bits per coordinate plus two floats each."""

    records: np.ndarray

    @classmethod
    def encode(cls, unit_vectors: np.ndarray, seed: int) -> BinaryCodes:
        rotation, offsets = _random_rotation(unit_vectors.shape[1], seed)
        rotated = unit_vectors @ rotation
        step = 2 * np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
        levels = np.floor(
            rotated / step[:, None] + _MAX_QUANTIZATION_LEVEL / 2 + offsets
        )
        levels = levels.clip(0, _MAX_QUANTIZATION_LEVEL).astype(np.uint8)
        records = np.empty(len(unit_vectors), _code_dtype(unit_vectors.shape[1]))
        records["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        records["step"] = step
        records["signs"] = np.packbits(rotated > 0, axis=1)
        records["levels"] = levels[:, ::2] << 4 | levels[:, 1::2]
        return cls(records)

    @classmethod
    def from_bytes(cls, codes: list[bytes], dimensions: int) -> BinaryCodes:
        return cls(np.frombuffer(b"".join(codes), _code_dtype(dimensions)))

    def to_bytes(self) -> list[bytes]:
        return [record.tobytes() for record in self.records]

    def __getitem__(self, rows: np.ndarray) -> BinaryCodes:
        return BinaryCodes(self.records[rows])

    def estimates(self, others: BinaryCodes) -> np.ndarray:
        """Estimate the pairwise cosine similarity between these vectors and ``others``."""
        signs = np.unpackbits(self.records["signs"], axis=1).astype(np.float32) * 2 - 1
        packed = others.records["levels"]
        levels = np.stack([packed >> 4, packed & 15], axis=2).reshape(
            -1, signs.shape[1]
        )
        products = signs @ (levels.astype(np.float32) - _MAX_QUANTIZATION_LEVEL / 2).T
        products *= others.records["step"] / np.float32(math.sqrt(signs.shape[1]))
        products /= self.records["factor"][:, None]
        return products

    def may_reach(
        self, others: BinaryCodes, threshold: float, miss_rate: float
    ) -> np.ndarray:
        """Flag pairs whose upper confidence bound on cosine similarity is at least ``threshold``.

        A pair that truly meets the threshold is missed with probability at most ``miss_rate``,
        since the sign quantization and rounding errors are both sub-Gaussian.
        """
        bits = self.records["signs"].shape[1] * 8
        factor = self.records["factor"][:, None]
        sign_variance = (1 - threshold**2) * (1 - factor**2) / (bits - 1)
        rounding_variance = others.records["step"] ** 2 / 4
        margin = (
            np.sqrt(-2 * math.log(miss_rate) * (sign_variance + rounding_variance))
            / factor
        )
        return self.estimates(others) + margin >= threshold
