"""Vectorised survival functions for hypothesis tests, as Spark SQL has no gamma function."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

MIN_P_VALUE = 1e-9

_TOLERANCE = 1e-15


def _gamma_series(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    term, step = 1 / a, 0
    total = term.copy()
    while (term > _TOLERANCE * total).any():
        step += 1
        term *= x / (a + step)
        total += term
    return total


def _gamma_continued_fraction(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate Legendre's continued fraction by summing differences of successive convergents."""
    ratio = delta = total = 1 / (x + 1 - a)
    step = 0
    while (np.abs(delta) > _TOLERANCE * total).any():
        step += 1
        scaled_numerator = step * (a - step) * ratio
        ratio = 1 / (x + 2 * step + 1 - a + scaled_numerator)
        delta = -delta * scaled_numerator * ratio
        total = total + delta
    return total


def chi_square_tail(statistic: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """Compute the chi-square survival function using the incomplete gamma function."""
    x, a = np.broadcast_arrays(np.divide(statistic, 2), np.divide(degrees, 2))
    tail = np.ones(x.shape)
    in_domain = (x > 0) & (a > 0)
    x, a = x[in_domain], a[in_domain]
    shapes, shape_index = np.unique(a, return_inverse=True)
    upper_gamma = np.exp(
        a * np.log(x)
        - x
        - np.array([math.lgamma(shape) for shape in shapes])[shape_index]
    )
    use_series = x < a + 1
    upper_gamma[use_series] = 1 - upper_gamma[use_series] * _gamma_series(
        a[use_series], x[use_series]
    )
    upper_gamma[~use_series] *= _gamma_continued_fraction(
        a[~use_series], x[~use_series]
    )
    tail[in_domain] = upper_gamma
    return tail


def normal_tails(z: np.ndarray) -> np.ndarray:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return chi_square_tail(np.square(z), 1)


def kolmogorov_tail(x: np.ndarray) -> np.ndarray:
    """Compute the asymptotic Kolmogorov survival function, choosing the series based on ``x``."""
    x = np.maximum(x, 0.1)
    small_x_series = sum(np.exp(-((k * math.pi / x) ** 2) / 8) for k in range(1, 12, 2))
    large_x_series = sum(
        (-1) ** (k - 1) * np.exp(-2 * (k * x) ** 2) for k in range(1, 8)
    )
    return np.where(
        x < 1, 1 - math.sqrt(2 * math.pi) / x * small_x_series, 2 * large_x_series
    )


def p_value(test_type: str, statistic: str, degrees: str = "0") -> Column:
    """Return a p-value column for 'ks', 'chi_square' or 'z' tests, given one row per test."""

    @F.arrow_udf(DoubleType())
    def upper_tail(statistics: pa.Array, degrees_of_freedom: pa.Array) -> pa.Array:
        x, dof = (
            column.to_numpy(zero_copy_only=False)
            for column in (statistics, degrees_of_freedom)
        )
        finite_x = np.where(np.isfinite(x), x, 0)
        is_ks = np.isnan(dof)
        tail = np.where(
            is_ks, kolmogorov_tail(finite_x), chi_square_tail(finite_x, dof)
        )
        return pa.array(
            tail * (np.isfinite(x) & (tail >= MIN_P_VALUE)), mask=np.isnan(x)
        )

    # A squared z-score is chi-square with one degree of freedom. Null degrees select the KS test.
    return upper_tail(
        F.expr(f"pow({statistic}, IF({test_type} = 'z', 2, 1))"),
        F.expr(
            f"double(CASE {test_type} WHEN 'z' THEN 1 WHEN 'chi_square' THEN {degrees} END)"
        ),
    )
