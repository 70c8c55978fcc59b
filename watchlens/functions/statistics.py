"""Distributions that Spark has no function for."""

from __future__ import annotations

from math import exp, lgamma, log, log1p

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _log_half_step(a: float) -> float:
    """log(gamma(a + 1/2) / gamma(a)), also where both are too large to subtract their logarithms."""
    if a < 1000:
        return lgamma(a + 0.5) - lgamma(a)
    return log(a) / 2 - 1 / (8 * a) + 1 / (192 * a**3)


def _log(x: float, rest: float) -> float:
    """log(x), where ``rest`` is 1 - x."""
    return log(x) if x < 0.5 else log1p(-rest)


def _beta_share(a: float, b: float, x: float, rest: float) -> float:
    """The regularised incomplete beta function by its continued fraction, where a or b is 1/2 and ``rest`` is 1 - x."""
    if x <= 0 or rest <= 0:
        return float(rest <= 0)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_share(b, a, rest, x)
    front = exp(_log_half_step(max(a, b)) - lgamma(0.5) + a * _log(x, rest) + b * _log(rest, x)) / a
    upper, lower = 1.0, 1 / (1 - (a + b) * x / (a + 1))
    value, m, change = lower, 1, 0.0
    while abs(change - 1) > 1e-15 and m < 10_000:
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            lower = 1 / (1 + term * lower)
            upper = 1 + term / upper
            change = lower * upper
            value *= change
        m += 1
    return front * value


def two_sided_p(t: float, dof: float) -> float:
    """How likely Student's t is at least so far from 0."""
    return _beta_share(dof / 2, 0.5, dof / (dof + t * t), t * t / (dof + t * t))


@pandas_udf(DoubleType())
def student_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided p-value of each t statistic; null where it or the degrees of freedom are."""
    known = t.notna() & dof.notna()
    return pd.Series([two_sided_p(x, d) if k else None for x, d, k in zip(t, dof, known)], dtype="float64")
