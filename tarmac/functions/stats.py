"""Distribution tails that Spark SQL has no built-in for, as small vectorised helpers."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a): series below a + 1, continued fraction above."""
    if x <= 0.0:
        return 1.0
    log_prefix = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(log_prefix))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(log_prefix) * h)


def chi_square_sf(statistic: float | None, dof: int | None) -> float | None:
    """Upper tail P(X >= statistic) of the chi-square distribution with ``dof`` degrees."""
    if statistic is None or dof is None or dof <= 0 or math.isnan(statistic):
        return None
    return _upper_gamma_regularized(dof / 2.0, max(statistic, 0.0) / 2.0)


@pandas_udf(DoubleType())
def chi_square_p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Column version of :func:`chi_square_sf`."""
    return pd.Series([chi_square_sf(None if pd.isna(s) else float(s), None if pd.isna(d) else int(d))
                      for s, d in zip(statistic, dof)], dtype="float64")


def p_value(statistic: Column, dof: Column) -> Column:
    return chi_square_p_value(statistic, dof)
