"""Period helpers: month grids, missing months and per-industry keyword lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_grid(keys: DataFrame, first_col: str, last_col: str, out_col: str = "month") -> DataFrame:
    """Each row repeated once per calendar month from ``first_col`` to
    ``last_col`` (month starts), as a generator instead of a cross join."""
    months = F.sequence(F.trunc(first_col, "month"), F.trunc(last_col, "month"), F.expr("INTERVAL 1 MONTH"))
    return keys.withColumn(out_col, F.explode(months))


def missing_months(expected: DataFrame, observed: DataFrame, cols=("month",)) -> DataFrame:
    """Distinct expected periods that were not observed."""
    return expected.select(*cols).subtract(observed.select(*cols))


def keywords_by_industry(trending: DataFrame) -> DataFrame:
    """Each industry's trending keywords as one sorted array (at most the
    report's ``k`` keywords per industry, so the arrays stay small)."""
    return trending.groupBy("industry_name").agg(F.sort_array(F.collect_list("keyword")).alias("keywords"))
