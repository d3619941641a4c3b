"""Row filters of the cleansing and report jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.codes import OTHER_INDUSTRY
from newsdesk.functions.dates import add_months, day_lit, to_date_value


def exclude_titles(df: DataFrame, patterns: Sequence[str], col: str = "article_title") -> DataFrame:
    """Drop rows whose title matches any SQL ``LIKE`` pattern; null titles go too.

    ``%`` is any text, ``_`` one character and square brackets are literal.
    """
    c = F.col(col)
    keep = c.isNotNull()
    for p in patterns:
        keep = keep & ~c.like(p)
    return df.where(keep)


def exclude_publishers(df: DataFrame, names: Sequence[str], col: str = "press") -> DataFrame:
    """Drop rows from the given publishers (exact text); null publishers go too."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(list(names)))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (default: every column)."""
    return df.na.drop("any", subset=list(cols) if cols else None)


def exclude_other(df: DataFrame, col: str = "industry_name", label: str = OTHER_INDUSTRY) -> DataFrame:
    """Drop the catch-all industry and null industries."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != label))


def trailing_month(df: DataFrame, as_of, col: str = "issue_date") -> DataFrame:
    """Rows from ``as_of`` minus one month (month-end clamped) to ``as_of``
    minus one day, both inclusive."""
    day = to_date_value(as_of)
    return df.where(F.col(col).between(day_lit(add_months(day, -1)), F.date_sub(day_lit(day), 1)))


def max_length(df: DataFrame, n: int, col: str = "article_text") -> DataFrame:
    """Rows whose text has at most ``n`` characters."""
    return df.where(F.length(col) <= n)
