"""Join helpers: size-checked broadcasts and the backward as-of lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join only if it has at most ``max_rows`` rows.

    The check runs ``limit(max_rows + 1).count()``, which stops reading as soon
    as the bound is exceeded.  A larger side is returned unchanged and joins
    by shuffle (sort-merge, or shuffled hash under adaptive execution).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def latest_on_or_before(days: DataFrame, day_col: str, events: DataFrame, event_col: str,
                        out_col: str) -> DataFrame:
    """For every distinct ``day_col`` value, the greatest ``event_col`` on or before it.

    Backward as-of lookup without a range join.  Days and events are bucketed
    by calendar month: inside a month a running maximum over the month's rows
    (at most 31 days plus that month's events) gives the answer; a day with no
    event earlier in its month takes the latest event of any earlier month,
    carried forward over a table with one row per month.  Returns
    ``(day_col, out_col)`` with one row per distinct non-null day.
    """
    d = days.select(F.col(day_col).alias("_day")).where(F.col("_day").isNotNull()).distinct()
    e = events.select(F.col(event_col).alias("_day")).where(F.col("_day").isNotNull()).distinct()
    rows = (d.select("_day", F.lit(1).alias("_is_day"))
            .unionByName(e.select("_day", F.lit(0).alias("_is_day")))
            .withColumn("_month", F.trunc("_day", "month")))
    in_month = Window.partitionBy("_month").orderBy("_day", "_is_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    scanned = rows.withColumn(
        "_within", F.max(F.when(F.col("_is_day") == 0, F.col("_day"))).over(in_month))

    # One row per month that holds a day or an event; the latest event of all
    # earlier months is a running maximum over this month-level table.
    months = (rows.groupBy("_month")
              .agg(F.max(F.when(F.col("_is_day") == 0, F.col("_day"))).alias("_month_last")))
    before = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carry = months.select("_month", F.max("_month_last").over(before).alias("_carry"))

    out = (scanned.where(F.col("_is_day") == 1)
           .join(carry, "_month", "left")
           .select(F.col("_day").alias(day_col),
                   F.coalesce(F.col("_within"), F.col("_carry")).alias(out_col)))
    return out
