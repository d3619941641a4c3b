"""Date parsing, formatting and period arithmetic as column expressions.

``as_of`` parameters are plain ``datetime.date`` values or ISO strings; they
become literals that Catalyst folds, so range filters reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DOTTED_DAY = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$"


def to_date_value(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_lit(value) -> Column:
    return F.lit(to_date_value(value))


def parse_dotted_day(c) -> Column:
    """Strict ``yyyy.MM.dd``: four, two and two digits forming a real day, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DOTTED_DAY), F.try_to_timestamp(c, F.lit("yyyy.MM.dd")).cast("date"))


def parse_compact_day(c) -> Column:
    """Strict ``yyyyMMdd``: eight digits forming a real day, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(c, F.lit("yyyyMMdd")).cast("date"))


def month_key(c) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(c, "yyyy-MM")


def day_key(c) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return F.date_format(c, "yyyy-MM-dd")


def month_start_of_key(c) -> Column:
    """First day of the month named by a ``yyyy-MM`` text."""
    return F.try_to_timestamp(F.concat(c, F.lit("-01")), F.lit("yyyy-MM-dd")).cast("date")


# Python-side period arithmetic for literal parameters (month ends clamp the
# same way as Spark's add_months).

def add_months(day: dt.date, months: int) -> dt.date:
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_end(day: dt.date) -> dt.date:
    return add_months(month_start(day), 1) - dt.timedelta(days=1)


def month_text(day: dt.date) -> str:
    return f"{day.year:04d}-{day.month:02d}"


def month_of_text(text: str) -> dt.date:
    year, month = text.split("-")
    return dt.date(int(year), int(month), 1)
