"""Keyword reports: trending keywords, monthly ranks, month-on-month change,
zero-filled histories and their backfills.

Input is ``keyword_articles`` (one extracted keyword per sampled article).
A count is a number of rows; null industries and keywords are groups of their
own and keywords compare as exact text.  Every report is a single plan: the
scan keeps three columns, date filters reach the Parquet reader, counts are
partially aggregated before the shuffle and top-k cuts run map-side
(``WindowGroupLimit``).  Backfills compute all periods in one job instead of
looping over days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk import config
from newsdesk.functions.dates import (add_months, day_key, day_lit, month_end, month_key,
                                      month_start, to_date_value)
from newsdesk.operators.filters import trailing_month
from newsdesk.operators.joins import bounded_broadcast
from newsdesk.operators.keywords import NO_KEYWORD, noun_candidates
from newsdesk.operators.periods import month_grid
from newsdesk.operators.ranking import count_desc_name_asc, rank_of_selected, rank_whole_groups, top_k_per_group
from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

KEYS = ["industry_name", "keyword"]
TRENDING_COLUMNS = ["industry_name", "from_date", "keyword", "keyword_count", "trend_rank"]
HISTORY_COLUMNS = ["keyword", "reg_month", "industry_name", "keyword_count", "input_date"]
MONTH_RANK_COLUMNS = ["industry_name", "reg_month", "keyword", "keyword_count", "month_rank"]
CHANGE_COLUMNS = ["industry_name", "keyword", "reg_month", "increment", "change_rank", "month_rank"]


def _rows(keyword_articles: DataFrame) -> DataFrame:
    return keyword_articles.select("industry_name", "keyword", "issue_date")


def _count(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("keyword_count"))


def _in_days(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return df.where(F.col("issue_date").between(day_lit(first), day_lit(last)))


def month_counts(keyword_articles: DataFrame, first_month: dt.date | None = None,
                 last_month: dt.date | None = None) -> DataFrame:
    """Rows per (industry_name, keyword, month) with ``month`` the first day of
    the calendar month; optionally limited to ``first_month..last_month``."""
    rows = _rows(keyword_articles).where(F.col("issue_date").isNotNull())
    if first_month is not None:
        rows = _in_days(rows, month_start(first_month), month_end(last_month))
    return _count(rows.withColumn("month", F.trunc("issue_date", "month")), *KEYS, "month")


def monthly_keyword_counts(keyword_articles: DataFrame) -> DataFrame:
    """Counts per industry, keyword and ``yyyy-MM`` month over all history."""
    return month_counts(keyword_articles).select(
        "industry_name", "keyword", month_key("month").alias("reg_month"), "keyword_count")


def keyword_positions(keyword_articles: DataFrame, parts: int = 200) -> DataFrame:
    """The place of every keyword, not only the top ones, in its industry and month."""
    ranked = rank_whole_groups(monthly_keyword_counts(keyword_articles), ["industry_name", "reg_month"],
                               count_desc_name_asc("keyword_count", "keyword"), parts, "month_rank")
    return ranked.select(*MONTH_RANK_COLUMNS)


def trending_keywords(keyword_articles: DataFrame, as_of, k: int = 20) -> DataFrame:
    """Top ``k`` keywords per industry over the trailing month before ``as_of``."""
    day = to_date_value(as_of)
    counts = _count(trailing_month(_rows(keyword_articles), day), *KEYS)
    top = top_k_per_group(counts, ["industry_name"], count_desc_name_asc("keyword_count", "keyword"),
                          k, "trend_rank")
    return top.select("industry_name", F.lit((day - dt.timedelta(days=1)).isoformat()).alias("from_date"),
                      "keyword", "keyword_count", "trend_rank")


def _spread_over_runs(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each day's counts once for every run ``as_of`` whose trailing month holds the day."""
    runs = F.sequence(F.date_add("issue_date", 1), F.date_add("issue_date", 31), F.expr("INTERVAL 1 DAY"))
    return (daily.withColumn("as_of", F.explode(runs))
            .where((F.add_months("as_of", -1) <= F.col("issue_date"))
                   & F.col("as_of").between(day_lit(first), day_lit(last))))


def _trending_runs(keyword_articles: DataFrame, first: dt.date, last: dt.date, k: int,
                   run_filter: Column | None = None) -> DataFrame:
    """Trending rows for every ``as_of`` in ``first..last`` (optionally only
    those passing ``run_filter``), keyed by an ``as_of`` date column.

    Daily counts are computed once; each day's count is then added to the
    (at most 31) runs whose trailing month contains it, and the sums are
    ranked per run and industry.
    """
    daily = _count(_in_days(_rows(keyword_articles), add_months(first, -1), last - dt.timedelta(days=1)),
                   *KEYS, "issue_date")
    spread = _spread_over_runs(daily, first, last)
    if run_filter is not None:
        spread = spread.where(run_filter)
    counts = spread.groupBy("as_of", *KEYS).agg(F.sum("keyword_count").alias("keyword_count"))
    return top_k_per_group(counts, ["as_of", "industry_name"],
                           count_desc_name_asc("keyword_count", "keyword"), k, "trend_rank")


def trending_backfill(keyword_articles: DataFrame, first_as_of=dt.date(2021, 2, 1),
                      last_as_of=dt.date(2023, 1, 1), k: int = 20) -> DataFrame:
    """The trending report for every day from ``first_as_of`` to ``last_as_of``."""
    runs = _trending_runs(keyword_articles, to_date_value(first_as_of), to_date_value(last_as_of), k)
    return runs.select("industry_name", day_key(F.date_sub("as_of", 1)).alias("from_date"),
                       "keyword", "keyword_count", "trend_rank")


def trending_report_revisions(keyword_articles: DataFrame, first_as_of=dt.date(2021, 2, 1),
                              last_as_of=dt.date(2023, 1, 1), k: int = 20) -> DataFrame:
    """What late keyword rows changed in the trending reports of a range of days.

    The published report of a day rests on the rows written by then, the
    revised one on all rows.  A row comes back for each keyword that only one
    of them lists or that differs in count or rank.  Each row of the input is read and
    counted once, for both versions.
    """
    first, last = to_date_value(first_as_of), to_date_value(last_as_of)
    rows = keyword_articles.select(*KEYS, "issue_date", F.to_date("written_at").alias("written"))
    # Rows written before the first report that could hold them are never late.
    known = F.when(F.col("written").isNotNull(), F.greatest(F.col("written"), F.date_add("issue_date", 1)))
    daily = _count(_in_days(rows, add_months(first, -1), last - dt.timedelta(days=1)), *KEYS, "issue_date", known.alias("known"))
    counts = _spread_over_runs(daily, first, last).groupBy("as_of", *KEYS).agg(
        F.sum(F.when(F.col("known") <= F.col("as_of"), F.col("keyword_count"))).alias("published"),
        F.sum("keyword_count").alias("revised"))
    versions = counts.select("as_of", *KEYS, F.explode(F.array(*[
        F.struct(F.lit(v).alias("version"), F.col(v).alias("n")) for v in ("published", "revised")])).alias("v"))
    top = top_k_per_group(versions.select("as_of", *KEYS, "v.*").where(F.col("n").isNotNull()), ["version", "as_of", "industry_name"],
                          count_desc_name_asc("n", "keyword"), k, "trend_rank")
    of = lambda version, col: F.max(F.when(F.col("version") == version, F.col(col)))
    both = top.groupBy("as_of", *KEYS).agg(
        of("published", "n").alias("published_count"), of("revised", "n").alias("revised_count"),
        of("published", "trend_rank").alias("published_rank"), of("revised", "trend_rank").alias("revised_rank"))
    same = F.col("published_count").eqNullSafe(F.col("revised_count")) & F.col("published_rank").eqNullSafe(F.col("revised_rank"))
    return both.where(~same).select(day_key(F.date_sub("as_of", 1)).alias("from_date"), *KEYS, "published_count", "revised_count",
                                    "published_rank", "revised_rank")


def related_keywords(keyword_articles: DataFrame, classified: DataFrame, tagged: DataFrame, as_of, k: int = 10,
                     stop_words=config.KEYWORD_STOP_WORDS) -> DataFrame:
    """For each trending keyword the ``k`` nouns that share most of its industry's articles.

    Only pairs with a trending keyword on one side are counted, at most 20 for each
    noun of an article, and articles are joined by URL, so a noun that
    occurs everywhere is spread over all tasks.
    """
    day = to_date_value(as_of)
    trending = trending_keywords(keyword_articles, day).select(*KEYS).dropna().withColumn("word", F.lower("keyword"))
    articles = trailing_month(classified, day).where(F.col("industry_name").isNotNull()).select("industry_name", "url").distinct()
    nouns = noun_candidates(classified, tagged, stop_words).where(F.col("candidate") != NO_KEYWORD)
    held = articles.join(nouns, "url")
    holders = held.join(F.broadcast(trending), (held["industry_name"] == trending["industry_name"])  # 20 rows an industry
                        & (held["candidate"] == trending["word"])).select("url", trending["industry_name"], "keyword", "word")
    pairs = holders.join(held, ["industry_name", "url"]).where(F.col("candidate") != F.col("word"))
    counts = pairs.groupBy(*KEYS, F.col("candidate").alias("related")).agg(F.count("*").alias("n_articles"))
    return top_k_per_group(counts, KEYS, count_desc_name_asc("n_articles", "related"), k, "related_rank")


def _history(keyword_articles: DataFrame, pairs: DataFrame, months: int, first_as_of: dt.date,
             last_as_of: dt.date) -> DataFrame:
    """Zero-filled monthly counts of each run's pairs over its ``months``
    complete months before the run's month.  ``pairs`` holds
    ``as_of, industry_name, keyword`` of the runs ``first_as_of`` to
    ``last_as_of``; a null key matches nothing."""
    span = pairs.withColumn("_first", F.add_months(F.trunc("as_of", "month"), -months)).withColumn(
        "_last", F.add_months(F.trunc("as_of", "month"), -1))
    grid = month_grid(span, "_first", "_last").drop("_first", "_last")
    # At most k pairs per industry and run, so rows are dropped where they are
    # read and only counts are shuffled.
    wanted = pairs.select(*KEYS).where(
        F.col("industry_name").isNotNull() & F.col("keyword").isNotNull()).distinct()
    rows = _in_days(_rows(keyword_articles), add_months(month_start(first_as_of), -months),
                    month_end(add_months(month_start(last_as_of), -1)))
    rows = rows.join(bounded_broadcast(wanted), KEYS, "left_semi")
    counts = _count(rows.withColumn("month", F.trunc("issue_date", "month")), *KEYS, "month")
    out = grid.join(counts, [*KEYS, "month"], "left")
    return out.select("keyword", month_key("month").alias("reg_month"), "industry_name",
                      F.coalesce(F.col("keyword_count"), F.lit(0)).cast("long").alias("keyword_count"),
                      day_key(F.date_sub("as_of", 1)).alias("input_date"))


def keyword_history(keyword_articles: DataFrame, as_of, months: int = 12, k: int = 20) -> DataFrame:
    """Monthly counts over the ``months`` complete months before ``as_of``'s
    month for every pair of the trending report of ``as_of``."""
    day = to_date_value(as_of)
    pairs = trending_keywords(keyword_articles, day, k).select(F.lit(day).alias("as_of"), *KEYS)
    return _history(keyword_articles, materialize(pairs), months, day, day)


def keyword_history_backfill(keyword_articles: DataFrame, first_as_of=dt.date(2022, 1, 1),
                             last_as_of=dt.date(2023, 1, 1), months: int = 12, k: int = 20) -> DataFrame:
    """The history report for the first day of every month in the range."""
    runs = _trending_runs(keyword_articles, to_date_value(first_as_of), to_date_value(last_as_of), k,
                          run_filter=F.dayofmonth("as_of") == 1)
    return _history(keyword_articles, materialize(runs.select("as_of", *KEYS)), months,
                    to_date_value(first_as_of), to_date_value(last_as_of))


def _ranked_months(counts: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(counts, ["month", "industry_name"],
                           count_desc_name_asc("keyword_count", "keyword"), k, "month_rank")


def monthly_keyword_rank(keyword_articles: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Top ``k`` keywords per industry in the calendar month before ``as_of``'s month."""
    month = add_months(month_start(to_date_value(as_of)), -1)
    return monthly_rank_backfill(keyword_articles, month, month, k)


def monthly_rank_backfill(keyword_articles: DataFrame, first_month=dt.date(2021, 1, 1),
                          last_month=dt.date(2022, 12, 1), k: int = 10) -> DataFrame:
    """The monthly top-``k`` report for every month in the range."""
    first, last = month_start(to_date_value(first_month)), month_start(to_date_value(last_month))
    top = _ranked_months(month_counts(keyword_articles, first, last), k)
    return top.select("industry_name", month_key("month").alias("reg_month"), "keyword",
                      "keyword_count", "month_rank")


def keyword_change_backfill(keyword_articles: DataFrame, first_month=dt.date(2021, 2, 1),
                            last_month=dt.date(2022, 12, 1), k: int = 10) -> DataFrame:
    """Change of each month's top ``k`` against the month before.

    The previous month is ranked without a cut, but only the current top
    keywords need a previous rank, so it is computed by counting the previous
    month's keywords that come first instead of sorting whole industries.
    An unmatched keyword has previous count and rank 0.
    """
    first, last = month_start(to_date_value(first_month)), month_start(to_date_value(last_month))
    # Read four times below; computed once so the input is scanned once.
    counts = materialize(month_counts(keyword_articles, add_months(first, -1), last))
    current = materialize(_ranked_months(counts.where(F.col("month") >= day_lit(first)), k))
    previous = counts.select(F.add_months("month", 1).alias("month"), *KEYS, "keyword_count")
    # At most k rows per industry and month, so the previous counts stay where they are.
    matched = materialize(previous.join(bounded_broadcast(current.select("month", *KEYS)), ["month", *KEYS], "inner"))
    prev_rank = rank_of_selected(bounded_broadcast(matched), previous, ["month", "industry_name"], "keyword",
                                 "keyword_count", "prev_rank")
    prev = matched.withColumnRenamed("keyword_count", "prev_count").join(
        prev_rank, ["month", *KEYS], "inner")
    out = current.join(prev, ["month", *KEYS], "left")
    return out.select(
        "industry_name", "keyword", month_key("month").alias("reg_month"),
        (F.col("keyword_count") - F.coalesce(F.col("prev_count"), F.lit(0))).alias("increment"),
        (F.coalesce(F.col("prev_rank"), F.lit(0)) - F.col("month_rank")).cast("int").alias("change_rank"),
        "month_rank")


def keyword_change(keyword_articles: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Change of last month's top ``k`` against the month before it."""
    month = add_months(month_start(to_date_value(as_of)), -1)
    return keyword_change_backfill(keyword_articles, month, month, k)


def approx_distinct_keywords(keyword_articles: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct keywords per industry and month.

    Uses mergeable HyperLogLog sketches (about 0.8% relative standard error at
    the default size); small sets are held exactly by the sketch.
    """
    rows = _rows(keyword_articles).where(F.col("issue_date").isNotNull() & F.col("keyword").isNotNull())
    est = (rows.groupBy("industry_name", F.trunc("issue_date", "month").alias("month"))
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("keyword", lg_config_k)).alias("distinct_keywords")))
    return est.select("industry_name", month_key("month").alias("reg_month"),
                      F.col("distinct_keywords").cast("long"))


# ---------------------------------------------------------------- entry points

def _keyword_articles(spark, tables_dir):
    return read_table(spark, tables_dir, "keyword_articles")


def trending_keywords_job(spark, tables_dir, as_of=config.KEYWORD_REPORT_DAY):
    return trending_keywords(_keyword_articles(spark, tables_dir), as_of)


def keyword_history_job(spark, tables_dir, as_of=config.KEYWORD_REPORT_DAY):
    return keyword_history(_keyword_articles(spark, tables_dir), as_of)


def monthly_keyword_rank_job(spark, tables_dir, as_of=config.KEYWORD_REPORT_DAY):
    return monthly_keyword_rank(_keyword_articles(spark, tables_dir), as_of)


def keyword_change_job(spark, tables_dir, as_of=config.KEYWORD_REPORT_DAY):
    return keyword_change(_keyword_articles(spark, tables_dir), as_of)


def monthly_keyword_counts_job(spark, tables_dir):
    return monthly_keyword_counts(_keyword_articles(spark, tables_dir))


def keyword_positions_job(spark, tables_dir):
    return keyword_positions(_keyword_articles(spark, tables_dir))


def trending_backfill_job(spark, tables_dir):
    return trending_backfill(_keyword_articles(spark, tables_dir))


def trending_report_revisions_job(spark, tables_dir):
    return trending_report_revisions(_keyword_articles(spark, tables_dir))


def related_keywords_job(spark, tables_dir, as_of=config.KEYWORD_REPORT_DAY):
    return related_keywords(_keyword_articles(spark, tables_dir), read_table(spark, tables_dir, "classified_articles"),
                            read_table(spark, tables_dir, "article_tokens"), as_of)


def keyword_history_backfill_job(spark, tables_dir):
    return keyword_history_backfill(_keyword_articles(spark, tables_dir))


def monthly_rank_backfill_job(spark, tables_dir):
    return monthly_rank_backfill(_keyword_articles(spark, tables_dir))


def keyword_change_backfill_job(spark, tables_dir):
    return keyword_change_backfill(_keyword_articles(spark, tables_dir))


def approx_distinct_keywords_job(spark, tables_dir):
    return approx_distinct_keywords(_keyword_articles(spark, tables_dir))
