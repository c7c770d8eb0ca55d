"""Binary quantization of randomly rotated unit vectors, based on RaBitQ (Gao and Long, 2024).

A code stores the signs of a rotated vector; its correction factor is the inner product of code and
vector. Dividing a code's inner product with a query by that factor gives an unbiased estimate of the
true inner product. The rotation makes the error approximately normal with known standard deviation.
"""

import math

import numpy as np

from riskloom.model import SEED

# Confidence bound in standard deviations. The false negative rate is about one in three million.
ERROR_BOUND_STDDEVS = 5.0


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be finite and non-zero."""
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so that squaring cannot overflow."""
    return np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]
    )


def random_rotation(dimension: int, seed: int = SEED) -> np.ndarray:
    """Sample a uniform random rotation, padding the output dimension to a multiple of 64."""
    gaussian = np.random.default_rng(seed).standard_normal(
        (64 * math.ceil(dimension / 64), dimension)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factor of each rotated unit vector."""
    factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    return np.packbits(rotated > 0, axis=1), factors.astype(np.float32)


def build_estimators(codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Decode codes into vectors used to estimate inner products with a rotated query."""
    signs = np.unpackbits(codes, axis=1) * np.float32(2) - 1
    return signs / (factors[:, None] * math.sqrt(signs.shape[1]))


def error_bounds(factors: np.ndarray, n_bits: int, min_cosine: float) -> np.ndarray:
    """Bound each code's underestimation error for queries with true similarity >= ``min_cosine``."""
    orthogonal_scale = math.sqrt((1 - min_cosine**2) / (n_bits - 1))
    rounding_tolerance = 1e-4
    return (
        ERROR_BOUND_STDDEVS
        * orthogonal_scale
        * np.sqrt(np.maximum(1 / factors**2 - 1, 0))
        + rounding_tolerance
    )
