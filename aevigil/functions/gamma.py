"""Functions of the gamma distribution over numpy arrays."""

from __future__ import annotations

import math

import numpy as np

#: Arguments are raised by so much before a series in their inverse is used.
RAISE = 8
#: From this shape on the distribution's cube root is taken as normal.
NEAR_NORMAL = 500.0

_erf = np.frompyfunc(math.erf, 1, 1)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function of positive numbers."""
    x = np.asarray(x, float)
    product = np.ones_like(x)
    for k in range(RAISE):
        product = product * (x + k)
    z = x + RAISE
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + series - np.log(product)


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of ``log_gamma``."""
    x = np.asarray(x, float)
    z = x + RAISE
    series = np.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6)
    return series - sum(1 / (x + k) for k in range(RAISE))


def gamma_cdf(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The share of a gamma distribution of this shape and rate 1 that lies below ``x``."""
    shape, x = np.broadcast_arrays(np.asarray(shape, float), np.asarray(x, float))
    normal = 3 * np.sqrt(shape) * (np.cbrt(x / shape) - 1 + 1 / (9 * shape))
    out = 0.5 * (1 + _erf(normal / math.sqrt(2)).astype(float))
    far = x > shape + 12 * np.sqrt(shape) + 30
    out[far] = 1.0
    small = (shape < NEAR_NORMAL) & ~far
    s, y = shape[small], np.maximum(x[small], 1e-300)
    term = total = np.ones_like(s)
    k = 0
    while term.size and (term > 1e-13 * total).any():
        k += 1
        term = term * y / (s + k)
        total = total + term
    out[small] = np.minimum(np.exp(s * np.log(y) - y - log_gamma(s + 1)) * total, 1.0)
    return out
