"""Tail probabilities of the t and chi-square distributions, which Spark SQL lacks.

The UDFs run on one row per test, after Spark has aggregated the data. Tails are computed directly rather than
as 1 - CDF, because large panels produce p-values far below machine epsilon.
The expansions follow the NIST Digital Library of Mathematical Functions, chapter 8.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SMALLEST_P_VALUE = 1e-300

_TOLERANCE = 1e-15
_TINY = 1e-150
_NEARLY_NORMAL_DOF = 1e5


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return _p_value(student_t_tail, t, dof)


def chi_square_p_value(chi2: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic."""
    return _p_value(chi_square_tail, chi2, dof)


def _p_value(
    tail_fn: Callable[[float, float], float], statistic: Column, dof: Column
) -> Column:
    @arrow_udf("double")
    def p_values(statistics: pa.Array, dofs: pa.Array) -> pa.Array:
        pairs = zip(statistics.to_pylist(), dofs.to_pylist())
        tail_probs = [None if None in pair else tail_fn(*pair) for pair in pairs]
        return pa.array(
            [0.0 if p is not None and p < SMALLEST_P_VALUE else p for p in tail_probs],
            pa.float64(),
        )

    return p_values(statistic.cast("double"), dof.cast("double"))


def student_t_tail(t: float, dof: float) -> float:
    """Return P(|T| >= |t|) for Student's t-distribution."""
    ratio = t * t / dof
    if ratio == 0:
        return 1.0
    if dof > _NEARLY_NORMAL_DOF:
        # Use Hill's (1970) normalising transform, as the beta function below loses precision for large dof.
        z_squared = (dof - 0.5) * math.log1p(ratio)
        return math.erfc(
            math.sqrt(z_squared / 2) * (1 + (z_squared + 3) / (48 * (dof - 0.5) ** 2))
        )
    a, b = dof / 2, 0.5
    x = 1 / (1 + ratio)
    one_minus_x = ratio / (1 + ratio)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    prefactor = math.exp(b * math.log(one_minus_x) - a * math.log1p(ratio) - log_beta)
    if x < (a + 1) / (a + b + 2):
        return prefactor / a / _continued_fraction(1.0, _beta_terms(a, b, x))
    return 1 - prefactor / b / _continued_fraction(1.0, _beta_terms(b, a, one_minus_x))


def chi_square_tail(chi2: float, dof: float) -> float:
    """Return P(X >= chi2) for the chi-square distribution, or 1 for zero degrees of freedom."""
    if dof == 0 or chi2 <= 0:
        return 1.0
    a, x = dof / 2, chi2 / 2
    prefactor = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1:
        terms = ((k * (a - k), x + 2 * k + 1 - a) for k in count(1))
        return prefactor / _continued_fraction(x + 1 - a, terms)
    term = total = 1 / a
    divisors = count(a + 1)
    while term > total * _TOLERANCE:
        term *= x / next(divisors)
        total += term
    return 1 - prefactor * total


def _beta_terms(a: float, b: float, x: float) -> Iterator[tuple[float, float]]:
    for m in count():
        yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
        yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0


def _continued_fraction(b0: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate b0 + a1 / (b1 + a2 / (b2 + ...)) using Lentz's method."""
    value, c, d, delta = b0, b0, 0.0, 0.0
    while abs(delta - 1) > _TOLERANCE:
        numerator, denominator = next(terms)
        d = 1 / (denominator + numerator * d or _TINY)
        c = denominator + numerator / c or _TINY
        delta = c * d
        value *= delta
    return value
