"""Company data and company reports.

Registry rows and fetched company profiles give the master list of listed
companies with their industry class; daily quotes and the exchange calendar
give month-end market-cap snapshots; filed monthly caps (or the snapshots)
give the largest and fastest-growing companies per industry.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk import config
from newsdesk.functions.codes import code_prefix, industry_class, industry_name, pad_code
from newsdesk.functions.dates import (add_months, day_lit, month_key, month_start, month_of_text,
                                      month_start_of_key, month_text, parse_compact_day, parse_dotted_day,
                                      to_date_value)
from newsdesk.functions.json import json_object
from newsdesk.functions.numeric import growth_rate
from newsdesk.operators.entities import named_companies
from newsdesk.operators.filters import exclude_other
from newsdesk.operators.joins import bounded_broadcast, latest_on_or_before
from newsdesk.operators.ranking import top_k_per_group
from newsdesk.schemas import PROFILE_PAYLOAD
from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

CORP_CODE_WIDTH = 8
IS_LISTED = "trim(stock_code) != ''"  # false for null too
MASTER_COLUMNS = ["corp_code", "stock_name", "stock_code", "induty_code_short", "main_indus_code",
                  "main_indus_name"]
SNAPSHOT_COLUMNS = ["stock_code", "corp_name", "industry_name", "market_cap", "reg_month"]
LARGEST_COLUMNS = ["industry_name", "reg_month", "corp_name", "corp_rank"]
GROWTH_COLUMNS = ["industry_name", "reg_month", "corp_name", "growth_rate", "corp_rank"]


# ---------------------------------------------------------------- registry and profiles

def listed_only(registry: DataFrame) -> DataFrame:
    """Registry rows with a stock code; blank, a single space or null means unlisted."""
    return registry.where(IS_LISTED).select("corp_code", "corp_name", "stock_code")


def profile_requests(registry: DataFrame, profiles: DataFrame) -> DataFrame:
    """Listed companies whose profile must be fetched.

    A profile is missing if no response for the company was usable, and outdated if
    the registry changed on a later day than the last usable one was fetched.
    """
    fetched = parse_profiles(profiles).groupBy("corp_code").agg(F.max("fetched_at").alias("last_fetched_at"))
    reason = (F.when(F.col("last_fetched_at").isNull(), "missing")
              .when(parse_compact_day("modify_date") > F.to_date("last_fetched_at"), "outdated"))
    return (registry.where(IS_LISTED).join(fetched, "corp_code", "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).select("corp_code", "corp_name", "stock_code", "reason", "last_fetched_at"))


def parse_profiles(profiles: DataFrame) -> DataFrame:
    """Decode profile responses; keep those that are JSON objects with status ``000``.

    Re-fetches stay separate rows.  Fields are copied as given (no trimming,
    leading zeros kept); absent fields are null.
    """
    parsed = profiles.select("corp_code", "fetched_at", "payload",
                             json_object("payload", PROFILE_PAYLOAD).alias("p"))
    return parsed.where(F.col("p.status") == "000").select(
        "corp_code", "fetched_at", "payload", "p.corp_name", "p.stock_name", "p.stock_code",
        "p.induty_code")


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """The latest usable profile of each corp code (ties: greatest payload text)."""
    best = (parse_profiles(profiles)
            .groupBy("corp_code")
            .agg(F.max(F.struct("fetched_at", "payload", "corp_name", "stock_name", "stock_code",
                                "induty_code")).alias("b")))
    return best.select("corp_code", "b.fetched_at", "b.corp_name", "b.stock_name", "b.stock_code",
                       "b.induty_code")


def name_frequencies(profiles: DataFrame) -> DataFrame:
    """Number of companies sharing each stock name, to expose relisting duplicates."""
    latest = latest_profiles(profiles).where(F.col("stock_name").isNotNull())
    return latest.groupBy("stock_name").agg(F.countDistinct("corp_code").alias("n_companies"))


def company_master(registry: DataFrame, profiles: DataFrame,
                   excluded: Sequence[str] = config.EXCLUDED_CORP_CODES) -> DataFrame:
    """Listed companies with a usable profile, minus excluded corp codes, with
    the stock code padded to six digits and the industry class and name."""
    latest = latest_profiles(profiles).join(listed_only(registry).select("corp_code"),
                                            "corp_code", "left_semi")
    if excluded:
        spark = profiles.sparkSession
        drop = spark.createDataFrame([(c,) for c in excluded], "corp_code string").select(
            pad_code("corp_code", CORP_CODE_WIDTH).alias("corp_code"))
        latest = latest.join(F.broadcast(drop), "corp_code", "left_anti")
    cls = industry_class("induty_code")
    return latest.select(
        "corp_code", "stock_name", pad_code("stock_code").alias("stock_code"),
        code_prefix("induty_code").alias("induty_code_short"),
        cls.alias("main_indus_code"), industry_name(cls).alias("main_indus_name"))


def relisted_duplicates(registry: DataFrame, profiles: DataFrame, quotes: DataFrame) -> DataFrame:
    """Corp codes to leave out of the master: older listings of a company.

    Companies that share a stock name are one company listed repeatedly; the
    listing quoted last stays (ties: the greatest corp code).
    """
    master = company_master(registry, profiles, excluded=()).where(F.trim("stock_name") != "")
    last = quotes.groupBy(pad_code("stock_code").alias("stock_code")).agg(F.max("trade_date").alias("last_quoted"))
    listings = master.select("corp_code", "stock_name", "stock_code").join(last, "stock_code", "left")
    kept = listings.groupBy("stock_name").agg(F.max(F.struct("last_quoted", "corp_code"))["corp_code"].alias("kept_corp_code"))
    return listings.join(kept, "stock_name").where(F.col("corp_code") != F.col("kept_corp_code")).select(
        "corp_code", "stock_name", "last_quoted", "kept_corp_code")


# ---------------------------------------------------------------- calendar

def last_trading_day(sessions: DataFrame, first_day=config.SPAN_FIRST_DAY,
                     last_day=config.SPAN_LAST_DAY) -> DataFrame:
    """For every calendar day of the span, the latest session on or before it."""
    spark = sessions.sparkSession
    first, last = to_date_value(first_day), to_date_value(last_day)
    days = spark.range(1).select(F.explode(F.sequence(day_lit(first), day_lit(last),
                                                      F.expr("INTERVAL 1 DAY"))).alias("day"))
    found = latest_on_or_before(days, "day", sessions, "session_date", "last_session")
    return days.join(found, "day", "left").select("day", "last_session")


def month_end_sessions(sessions: DataFrame, first_month=dt.date(2021, 1, 1),
                       last_month=dt.date(2022, 12, 1)) -> DataFrame:
    """The last session on or before each month's last calendar day."""
    spark = sessions.sparkSession
    first, last = month_start(to_date_value(first_month)), month_start(to_date_value(last_month))
    months = spark.range(1).select(F.explode(F.sequence(day_lit(first), day_lit(last),
                                                        F.expr("INTERVAL 1 MONTH"))).alias("month"))
    ends = months.select("month", F.last_day("month").alias("month_end"))
    found = latest_on_or_before(ends, "month_end", sessions, "session_date", "last_session")
    return ends.join(found, "month_end", "left").select(
        month_key("month").alias("reg_month"), "last_session")


# ---------------------------------------------------------------- market-cap snapshots

def unique_master(master: DataFrame) -> DataFrame:
    """One master row per stock code: the smallest corp code wins."""
    best = master.groupBy("stock_code").agg(
        F.min(F.struct("corp_code", "stock_name", "main_indus_name")).alias("m"))
    return best.select("stock_code", F.col("m.stock_name").alias("corp_name"),
                       F.col("m.main_indus_name").alias("industry_name"))


def _month_end_caps(quotes: DataFrame, session_by_month: DataFrame) -> DataFrame:
    """``(reg_month, stock_code, market_cap)`` of every stock on each month's filing session.

    ``session_by_month`` has ``reg_month`` and ``last_session`` with at most
    one row per month of the requested span (callers build it from a month
    sequence or a single global aggregate).  It is fetched first, so that its
    days are a filter of the scan and other days' quotes are never read.
    """
    months = session_by_month.where(F.col("last_session").isNotNull()).collect()
    filing = quotes.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(m["reg_month"]), F.lit(m["last_session"])) for m in months
    ]).cast("array<struct<reg_month:string,last_session:date>>")))
    return (quotes.where(F.col("trade_date").isin([m["last_session"] for m in months]))
            .select("trade_date", pad_code("stock_code").alias("stock_code"), "market_cap")
            .distinct()
            .join(F.broadcast(filing), F.col("trade_date") == F.col("last_session"), "inner")
            .select("reg_month", "stock_code", "market_cap"))


def _snapshots(master: DataFrame, quotes: DataFrame, session_by_month: DataFrame) -> DataFrame:
    """Caps of master companies on each month's filing session."""
    return (_month_end_caps(quotes, session_by_month)
            .join(bounded_broadcast(unique_master(master)), "stock_code", "inner").select(*SNAPSHOT_COLUMNS))


def market_cap_snapshot(master: DataFrame, quotes: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """Each master company's cap on the last session on or before ``as_of``,
    filed under ``as_of``'s month."""
    day = to_date_value(as_of)
    session = (sessions.where(F.col("session_date") <= day_lit(day))
               .agg(F.max("session_date").alias("last_session"))
               .select(F.lit(month_text(day)).alias("reg_month"), "last_session"))
    return _snapshots(master, quotes, session)


def market_cap_history(master: DataFrame, quotes: DataFrame, sessions: DataFrame,
                       first_month=dt.date(2021, 1, 1), last_month=dt.date(2022, 12, 1)) -> DataFrame:
    """Month-end snapshots for every month of the span, in one job."""
    first, last = month_start(to_date_value(first_month)), month_start(to_date_value(last_month))
    return _snapshots(master, quotes, month_end_sessions(sessions, first, last))


# ---------------------------------------------------------------- news coverage

def company_news_coverage(master: DataFrame, news_articles: DataFrame, responses: DataFrame, quotes: DataFrame,
                          sessions: DataFrame) -> DataFrame:
    """Each company's number of articles a month beside its month-end cap and growth.

    An article names every company whose stock name is among its company
    entities, and counts in the month of its earliest valid date.  Months with
    only articles or only a cap are kept.  Articles are counted by name before
    the master is joined, so a company in every article is no hot key.
    """
    months = (news_articles.where(F.col("url").isNotNull()).groupBy("url")
              .agg(month_key(F.min(parse_dotted_day("issue_date"))).alias("reg_month")).where(F.col("reg_month").isNotNull()))
    mentions = (named_companies(responses).join(months, "url").groupBy(F.col("name").alias("stock_name"), "reg_month")
                .agg(F.count("*").alias("n_articles")))
    companies = bounded_broadcast(materialize(master.select(
        "corp_code", "stock_name", "stock_code", F.col("main_indus_name").alias("industry_name"))))
    key = ["corp_code", "stock_name", "industry_name"]
    covered = mentions.join(companies, "stock_name").select(
        *key, "reg_month", "n_articles", F.lit(None).cast("long").alias("market_cap"), F.lit(None).cast("long").alias("prev_cap"))
    caps = _month_end_caps(quotes, month_end_sessions(sessions)).where(F.col("market_cap").isNotNull()).join(companies, "stock_code")
    # Each cap also stands in the next month, as the one to compare with.
    none = F.lit(None).cast("long")
    quoted = caps.select(*key, F.inline(F.array(
        F.struct(F.col("reg_month"), F.lit(0).cast("long").alias("n_articles"), F.col("market_cap"), none.alias("prev_cap")),
        F.struct(_next_month_key("reg_month").alias("reg_month"), F.lit(0).cast("long").alias("n_articles"), none.alias("market_cap"),
                 F.col("market_cap").alias("prev_cap")))))
    merged = covered.union(quoted).groupBy(*key, "reg_month").agg(
        *[F.max(c).alias(c) for c in ("n_articles", "market_cap", "prev_cap")])
    return merged.where((F.col("n_articles") > 0) | F.col("market_cap").isNotNull()).select(
        "corp_code", "reg_month", "stock_name", "industry_name", "n_articles", "market_cap",
        growth_rate("market_cap", "prev_cap").alias("growth_rate"))


def industry_cap_index(history: DataFrame) -> DataFrame:
    """Each industry's stock-market value by month, with an index that starts at 100.

    ``history`` holds month-end snapshots.  Growth compares only companies that
    have a cap in both months, so companies that join or leave the
    market move neither growth nor index.  A cap of 0 is a missing one.
    """
    caps = exclude_other(history).where("market_cap > 0").select("industry_name", "stock_code", "reg_month", "market_cap")
    none = F.lit(None).cast("long")
    # Each cap stands in its own month and, to compare with, in the next.
    both = (caps.select("industry_name", "stock_code", "reg_month", "market_cap", none.alias("prev_cap"))
            .union(caps.select("industry_name", "stock_code", _next_month_key("reg_month"), none, "market_cap"))
            .groupBy("industry_name", "stock_code", "reg_month").agg(F.max("market_cap").alias("cap"), F.max("prev_cap").alias("prev")))
    months = (both.where("cap is not null").groupBy("industry_name", "reg_month").agg(
        F.count("*").alias("n_companies"), F.sum("cap").alias("total_cap"),
        F.sum(F.when(F.col("prev").isNotNull(), F.col("cap"))).alias("stayed"), F.sum("prev").alias("before")))
    so_far = Window.partitionBy("industry_name").orderBy("reg_month")  # one row a month
    step = F.coalesce(F.col("stayed") / F.col("before"), F.lit(1.0))
    return months.select("industry_name", "reg_month", "n_companies", "total_cap",
                         growth_rate("stayed", "before", 0).alias("growth_rate"), (100 * F.product(step).over(so_far)).alias("cap_index"))


# ---------------------------------------------------------------- rankings

def _largest(caps: DataFrame, k: int, tiebreak: Sequence[str] = ("corp_name",)) -> DataFrame:
    rows = exclude_other(caps.where(F.col("market_cap").isNotNull()))
    order = [F.col("market_cap").desc(), *[F.col(c).asc() for c in tiebreak]]
    top = top_k_per_group(rows, ["reg_month", "industry_name"], order, k, "corp_rank")
    return top.select(*LARGEST_COLUMNS)


def _filed(caps: DataFrame) -> DataFrame:
    """Filed caps with exact repeated rows counted once."""
    return caps.select("corp_name", "industry_name", "market_cap", "reg_month").distinct()


def largest_companies(monthly_caps: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Top ``k`` companies per industry by market cap in ``as_of``'s month."""
    m = month_text(to_date_value(as_of))
    return _largest(_filed(monthly_caps.where(F.col("reg_month") == m)), k)


def largest_backfill(monthly_caps: DataFrame, first_month="2021-01", last_month="2022-12",
                     k: int = 10) -> DataFrame:
    """The largest-companies report for every filed month of the range."""
    caps = monthly_caps.where(F.col("reg_month").between(first_month, last_month))
    return _largest(_filed(caps), k)


def _growth(current: DataFrame, previous: DataFrame, k: int,
            tiebreak: Sequence[str] = ("corp_name",)) -> DataFrame:
    """Rank ``current`` rows by growth against the matching ``previous`` row.

    Both sides have ``corp_name, industry_name, market_cap, reg_month``;
    ``previous.reg_month`` is the month it is compared in.  Null keys never
    match; a row without a previous cap has null growth and sorts last.
    """
    cur = exclude_other(current)
    prev = previous.select("corp_name", "industry_name", "reg_month",
                           F.col("market_cap").alias("prev_cap"))
    joined = cur.join(prev, ["corp_name", "industry_name", "reg_month"], "left")
    rated = joined.withColumn("growth_rate", growth_rate("market_cap", "prev_cap"))
    order = [F.col("growth_rate").desc_nulls_last(), *[F.col(c).asc() for c in tiebreak]]
    top = top_k_per_group(rated, ["reg_month", "industry_name"], order, k, "corp_rank")
    return top.select(*GROWTH_COLUMNS)


def _next_month_key(col: str):
    return month_key(F.add_months(month_start_of_key(F.col(col)), 1))


def growth_companies(monthly_caps: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Top ``k`` companies per industry by cap growth from the previous month."""
    m = month_start(to_date_value(as_of))
    cur = _filed(monthly_caps.where(F.col("reg_month") == month_text(m)))
    prev = _filed(monthly_caps.where(F.col("reg_month") == month_text(add_months(m, -1))))
    return _growth(cur, prev.withColumn("reg_month", F.lit(month_text(m))), k)


def growth_backfill(monthly_caps: DataFrame, first_month="2021-02", last_month="2022-12",
                    k: int = 10) -> DataFrame:
    """The growth report for every month of the range, in one job."""
    first = month_of_text(first_month)
    filed = _filed(monthly_caps.where(F.col("reg_month").between(month_text(add_months(first, -1)),
                                                                 last_month)))
    cur = filed.where(F.col("reg_month") >= first_month)
    prev = filed.withColumn("reg_month", _next_month_key("reg_month"))
    return _growth(cur, prev, k)


def largest_from_quotes(master: DataFrame, quotes: DataFrame, sessions: DataFrame, as_of,
                        k: int = 10) -> DataFrame:
    """The largest-companies rule applied to the quote snapshot of ``as_of``."""
    snap = market_cap_snapshot(master, quotes, sessions, as_of)
    return _largest(snap, k, tiebreak=("corp_name", "stock_code"))


def growth_from_quotes(master: DataFrame, quotes: DataFrame, sessions: DataFrame, as_of,
                       k: int = 10) -> DataFrame:
    """The growth rule applied to this month's and last month's quote snapshots.

    When several previous snapshot rows match a company, the one with the
    smallest stock code is used.
    """
    day = to_date_value(as_of)
    prev_day = month_start(day) - dt.timedelta(days=1)
    cur_month, prev_month = month_text(day), month_text(prev_day)
    # Both filing sessions from one calendar pass: exactly two rows.
    last = sessions.agg(
        F.max(F.when(F.col("session_date") <= day_lit(day), F.col("session_date"))).alias("cur"),
        F.max(F.when(F.col("session_date") <= day_lit(prev_day), F.col("session_date"))).alias("prev"))
    filing = last.select(F.explode(F.array(
        F.struct(F.lit(cur_month).alias("reg_month"), F.col("cur").alias("last_session")),
        F.struct(F.lit(prev_month).alias("reg_month"), F.col("prev").alias("last_session")))).alias("f")
    ).select("f.*")
    # One pass over the quotes for both months; read twice below.
    snaps = materialize(_snapshots(master, quotes, filing))
    cur = snaps.where(F.col("reg_month") == cur_month)
    prev = snaps.where(F.col("reg_month") == prev_month)
    prev_one = (prev.groupBy("corp_name", "industry_name")
                .agg(F.min(F.struct("stock_code", "market_cap")).alias("p"))
                .select("corp_name", "industry_name", F.col("p.market_cap").alias("market_cap"),
                        F.lit(month_text(day)).alias("reg_month")))
    return _growth(cur, prev_one, k, tiebreak=("corp_name", "stock_code"))


# ---------------------------------------------------------------- entry points

def _tables(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def company_master_job(spark, tables_dir):
    registry, profiles = _tables(spark, tables_dir, "corp_registry", "company_profiles")
    return company_master(registry, profiles)


def _quote_inputs(spark, tables_dir):
    quotes, sessions = _tables(spark, tables_dir, "daily_quotes", "trading_sessions")
    return company_master_job(spark, tables_dir), quotes, sessions


def profile_requests_job(spark, tables_dir):
    return profile_requests(*_tables(spark, tables_dir, "corp_registry", "company_profiles"))


def industry_cap_index_job(spark, tables_dir):
    return industry_cap_index(market_cap_history_job(spark, tables_dir))


def company_news_coverage_job(spark, tables_dir):
    return company_news_coverage(company_master_job(spark, tables_dir), *_tables(
        spark, tables_dir, "news_articles", "entity_responses", "daily_quotes", "trading_sessions"))


def listed_only_job(spark, tables_dir):
    return listed_only(read_table(spark, tables_dir, "corp_registry"))


def parse_profiles_job(spark, tables_dir):
    return parse_profiles(read_table(spark, tables_dir, "company_profiles")).drop("payload")


def relisted_duplicates_job(spark, tables_dir):
    return relisted_duplicates(*_tables(spark, tables_dir, "corp_registry", "company_profiles", "daily_quotes"))


def name_frequencies_job(spark, tables_dir):
    return name_frequencies(read_table(spark, tables_dir, "company_profiles"))


def last_trading_day_job(spark, tables_dir):
    return last_trading_day(read_table(spark, tables_dir, "trading_sessions"))


def month_end_sessions_job(spark, tables_dir):
    return month_end_sessions(read_table(spark, tables_dir, "trading_sessions"))


def market_cap_snapshot_job(spark, tables_dir, as_of=config.COMPANY_REPORT_DAY):
    return market_cap_snapshot(*_quote_inputs(spark, tables_dir), as_of)


def market_cap_history_job(spark, tables_dir):
    return market_cap_history(*_quote_inputs(spark, tables_dir))


def largest_companies_job(spark, tables_dir, as_of=config.COMPANY_REPORT_DAY):
    return largest_companies(read_table(spark, tables_dir, "monthly_caps"), as_of)


def growth_companies_job(spark, tables_dir, as_of=config.COMPANY_REPORT_DAY):
    return growth_companies(read_table(spark, tables_dir, "monthly_caps"), as_of)


def largest_backfill_job(spark, tables_dir):
    return largest_backfill(read_table(spark, tables_dir, "monthly_caps"))


def growth_backfill_job(spark, tables_dir):
    return growth_backfill(read_table(spark, tables_dir, "monthly_caps"))


def largest_from_quotes_job(spark, tables_dir, as_of=config.COMPANY_REPORT_DAY):
    return largest_from_quotes(*_quote_inputs(spark, tables_dir), as_of)


def growth_from_quotes_job(spark, tables_dir, as_of=config.COMPANY_REPORT_DAY):
    return growth_from_quotes(*_quote_inputs(spark, tables_dir), as_of)
