"""Binary quantization of randomly rotated vectors, with a correction factor for unbiased inner products.

A unit vector u is rotated and quantized to its code c, the nearest unit-length hypercube vertex. With the
stored factor f = c.u, the vector c / f, rotated back, equals u plus noise orthogonal to u. Over random
rotations, the noise has mean 0 and variance (1 / f^2 - 1) / (bits - 1) in any orthogonal direction
(Gao and Long, "RaBitQ", 2024). For two vectors encoded under independent rotations, the codes alone
therefore give an unbiased estimate of their inner product, with known variance.
"""

import math
from dataclasses import dataclass

import numpy as np


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class BinaryCoder:
    """Binary quantizer that randomly rotates vectors into `n_bits` dimensions and keeps the sign bits."""

    rotation: np.ndarray

    @classmethod
    def random(cls, dim: int, min_bits: int, rng: np.random.Generator) -> "BinaryCoder":
        """Create a random coder for `dim`-dimensional vectors. Padding to more bits reduces quantization noise."""
        n_bits = 64 * math.ceil(max(dim, min_bits) / 64)
        q, r = np.linalg.qr(rng.standard_normal((n_bits, dim)))
        return cls((q * np.sign(np.diag(r))).T.astype(np.float32))

    @property
    def n_bits(self) -> int:
        """Code length in bits."""
        return self.rotation.shape[1]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's code, packed into a row of 64-bit words, and its correction factor."""
        rotated = unit_vectors.astype(np.float32) @ self.rotation
        return np.packbits(rotated > 0, axis=1).view(np.int64), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.n_bits)

    def decode(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return an unbiased estimate of each encoded vector."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32)
        return (
            (2 * bits - 1)
            @ self.rotation.T
            / (factors[:, None] * math.sqrt(self.n_bits))
        )

    def noise(self, factors: np.ndarray) -> np.ndarray:
        """Return the variance of each decoded vector along any direction orthogonal to the original vector."""
        return np.maximum(factors**-2 - 1, 0) / (self.n_bits - 1)


def inner_product_std(
    variance_a: np.ndarray, variance_b: np.ndarray, dim: int, cosine: float
) -> np.ndarray:
    """Return the standard deviation of the inner product of independently decoded vectors, given the true `cosine`."""
    return np.sqrt(
        (1 - cosine**2) * (variance_a + variance_b)
        + max(dim - 2 + cosine**2, 0) * variance_a * variance_b
    )
