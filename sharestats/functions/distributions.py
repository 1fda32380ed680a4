"""Student t tail probabilities for the Welch test.

Spark has no t distribution function, so the two-sided p-value is computed
in a vectorized pandas UDF.  It is only ever applied to one row per
disease, after all the aggregation has been done by Spark.

P(|T| > t) for ``df`` degrees of freedom equals the regularized incomplete
beta function ``I_x(df / 2, 1 / 2)`` at ``x = df / (df + t^2)``; the
function is evaluated with the continued fraction of Lentz's method.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 500


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """The fraction's value; NaN if it does not settle.  The terms needed grow with the root of ``a`` and ``b``."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER + int(5 * math.sqrt(max(a, b))) + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            return h
    return math.nan


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    """``I_x(a, b)`` for ``a, b > 0`` and ``0 <= x <= 1``."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for a Student t variable with ``df`` degrees of freedom."""
    if t is None or df is None or not math.isfinite(t) or not (df > 0):
        return float("nan")
    x = df / (df + t * t)
    return regularized_incomplete_beta(df / 2.0, 0.5, x)


@F.pandas_udf(T.DoubleType())
def _t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    values = [t_two_sided_p(tv, dv) if pd.notna(tv) and pd.notna(dv) else np.nan
              for tv, dv in zip(t.tolist(), df.tolist())]
    return pd.Series(values, dtype="float64")


def t_two_sided_p_value(t: Column, df: Column) -> Column:
    """Column of two-sided p-values; NULL where ``t`` or ``df`` is NULL or undefined."""
    p = _t_two_sided_p_udf(t, df)
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), F.nanvl(p, F.lit(None).cast("double")))
