"""Company and industry codes.

Codes are text: leading zeros are significant and never stripped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Industry classes 0-7 in classifier order; the last one is the catch-all.
INDUSTRY_NAMES = ("금융업", "IT정보통신업", "건설업", "화학제약", "음식료업", "기계장비", "판매유통", "기타")
OTHER_CLASS = 7
OTHER_INDUSTRY = INDUSTRY_NAMES[OTHER_CLASS]

# Two-digit prefixes of the standard industry code that select classes 0-6;
# every other prefix falls into the catch-all class 7.
CLASS_PREFIXES = {
    0: ("64", "65", "66"),
    1: ("26", "58", "59", "60", "61", "62", "63"),
    2: ("41", "42", "68", "72"),
    3: ("19", "20", "21", "22"),
    4: ("10", "11", "12", "56"),
    5: ("27", "28", "29", "30", "31"),
    6: ("45", "46", "47"),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c, width: int = 6) -> Column:
    """Left-pad with zeros to ``width`` characters, never truncating."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), F.lit("0"))


def code_prefix(c, n: int = 2) -> Column:
    """First ``n`` characters; null for a null or empty code."""
    c = _col(c)
    return F.when(F.length(c) > 0, F.substring(c, 1, n))


def industry_class(code, prefixes=None, other: int = OTHER_CLASS) -> Column:
    """Class of an industry code by its first two characters."""
    prefixes = CLASS_PREFIXES if prefixes is None else prefixes
    head = F.substring(_col(code), 1, 2)
    expr = None
    for cls, values in prefixes.items():
        cond = (F.length(head) == 2) & head.isin(list(values))
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return expr.otherwise(F.lit(other)).cast("int")


def industry_name(cls, names=INDUSTRY_NAMES, other: str = OTHER_INDUSTRY) -> Column:
    """Name of a class number, the catch-all for anything unknown."""
    arr = F.array(*[F.lit(n) for n in names])
    return F.coalesce(F.try_element_at(arr, _col(cls) + 1), F.lit(other))
