"""Exact arithmetic helpers: growth rates, cosine similarity, softmax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def growth_rate(cur, prev, scale_digits: int = 8) -> Column:
    """``(cur - prev) / prev * 100`` rounded half away from zero to 2 decimals.

    The values are turned into decimals and the rounding is an exact integer
    division, so 100000 -> 101005 gives exactly 1.01.  Null when either value
    is null or ``prev`` is 0.
    """
    dec = f"decimal(38,{scale_digits})"
    c, p = _col(cur).cast(dec), _col(prev).cast(dec)
    d = c - p
    num = F.abs(d) * F.lit(20000) + F.abs(p)
    den = F.abs(p) * F.lit(2)
    q = F.call_function("div", num, den)
    signed = F.signum(d) * F.signum(p) * q
    return F.when(p != 0, (signed / F.lit(100.0)).cast("double"))


def cosine(a, b) -> Column:
    """Cosine similarity of two float arrays; 0 when either has zero norm."""
    a, b = _col(a), _col(b)
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.coalesce(F.try_divide(dot, na * nb), F.lit(0.0))


def softmax_percent(scores) -> Column:
    """``100 * exp(x_i) / sum_j exp(x_j)`` for every element of a score array."""
    s = _col(scores)
    top = F.array_max(s)
    exps = F.transform(s, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total * F.lit(100.0))
