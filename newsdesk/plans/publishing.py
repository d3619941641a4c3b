"""Publishing reports to partitioned folders and reading earlier periods back.

A report folder is a Parquet table partitioned by the report's period column
(``from_date`` for daily reports, ``reg_month`` for monthly ones).  Writing a
period replaces only that period's partition, so reruns never duplicate rows
and other periods stay untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk import config
from newsdesk.functions.dates import add_months, month_start, month_text, to_date_value
from newsdesk.plans.keyword_reports import (MONTH_RANK_COLUMNS, TRENDING_COLUMNS, monthly_keyword_rank,
                                            trending_keywords)
from newsdesk.session import fresh_dir
from newsdesk.sources.files import read_partitioned, replace_period
from newsdesk.sources.tables import read_table

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
TRENDING_TABLE = T.StructType([T.StructField("industry_name", S), T.StructField("keyword", S),
                               T.StructField("keyword_count", L), T.StructField("trend_rank", I),
                               T.StructField("from_date", S)])
MONTH_RANK_TABLE = T.StructType([T.StructField("industry_name", S), T.StructField("keyword", S),
                                 T.StructField("keyword_count", L), T.StructField("month_rank", I),
                                 T.StructField("reg_month", S)])


def publish_report(report: DataFrame, folder: str, period_col: str, period: str) -> None:
    """Write ``report``, the rows of one ``period``, into ``folder``; a rerun
    replaces that period, also when the report has become empty."""
    replace_period(report, folder, period_col, period)


def read_trending(spark: SparkSession, folder: str) -> DataFrame:
    return read_partitioned(spark, folder, TRENDING_TABLE).select(*TRENDING_COLUMNS)


def read_month_rank(spark: SparkSession, folder: str, reg_month: str | None = None) -> DataFrame:
    df = read_partitioned(spark, folder, MONTH_RANK_TABLE).select(*MONTH_RANK_COLUMNS)
    return df.where(F.col("reg_month") == reg_month) if reg_month else df


def day_before(day) -> str:
    return (to_date_value(day) - dt.timedelta(days=1)).isoformat()


def publish_trending_days(spark: SparkSession, tables_dir: str, days: Sequence, folder: str) -> DataFrame:
    """Publish the trending report of each day in ``days``, in order, into
    ``folder`` and return the folder's contents.  A day listed twice is a
    rerun and replaces its first publication."""
    keyword_articles = read_table(spark, tables_dir, "keyword_articles")
    for day in days:
        publish_report(trending_keywords(keyword_articles, day), folder, "from_date", day_before(day))
    return read_trending(spark, folder)


def trending_report_rerun_job(spark, tables_dir, folder: str | None = None):
    """Publish 1 and 2 July 2022, then rerun 1 July into the same folder."""
    days = [dt.date(2022, 7, 1), dt.date(2022, 7, 2), dt.date(2022, 7, 1)]
    return publish_trending_days(spark, tables_dir, days, folder or fresh_dir(spark, "trending-report"))


def compare_with_previous(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Join a monthly rank report with the stored report of the month before
    on industry and keyword (null keys never match)."""
    prev = previous.select("industry_name", "keyword", F.col("keyword_count").alias("prev_keyword_count"),
                           F.col("month_rank").alias("prev_month_rank"))
    return current.join(prev, ["industry_name", "keyword"], "left").select(
        "industry_name", "keyword", "reg_month", "keyword_count", "month_rank", "prev_keyword_count",
        "prev_month_rank")


def read_previous_report_job(spark, tables_dir, as_of=config.KEYWORD_REPORT_DAY, folder: str | None = None):
    """Publish last month's and the previous month's top-ten reports to a
    report folder, then read the earlier period back and join it to the
    current one."""
    day = to_date_value(as_of)
    folder = folder or fresh_dir(spark, "month-rank-report")
    keyword_articles = read_table(spark, tables_dir, "keyword_articles")
    previous_day = add_months(month_start(day), -1)
    for run in (previous_day, day):
        publish_report(monthly_keyword_rank(keyword_articles, run), folder, "reg_month",
                       month_text(add_months(month_start(run), -1)))
    current_month = month_text(add_months(month_start(day), -1))
    previous_month = month_text(add_months(month_start(day), -2))
    return compare_with_previous(read_month_rank(spark, folder, current_month),
                                 read_month_rank(spark, folder, previous_month))


# Report tables delivered for one reporting day: folder name, period column.
REPORT_PERIODS = {
    "industry_article_list": "issue_date",
    "trend_keyword_list": "from_date",
    "month_keyword_list": "input_date",
    "month_rank_keyword_list": "reg_month",
    "compare_keyword_list": "reg_month",
    "industry_corp_list": "reg_month",
    "growth_corp_list": "reg_month",
}


def build_reports(classified: DataFrame, keyword_articles: DataFrame, monthly_caps: DataFrame,
                  as_of) -> dict[str, DataFrame]:
    """The seven reports of one reporting day: the article feed and the
    keyword reports for ``as_of``, the company reports for ``as_of``'s month."""
    from newsdesk.plans.articles import industry_articles
    from newsdesk.plans.companies import growth_companies, largest_companies
    from newsdesk.plans.keyword_reports import keyword_change, keyword_history

    day = to_date_value(as_of)
    return {
        "industry_article_list": industry_articles(classified, day),
        "trend_keyword_list": trending_keywords(keyword_articles, day),
        "month_keyword_list": keyword_history(keyword_articles, day),
        "month_rank_keyword_list": monthly_keyword_rank(keyword_articles, day),
        "compare_keyword_list": keyword_change(keyword_articles, day),
        "industry_corp_list": largest_companies(monthly_caps, day),
        "growth_corp_list": growth_companies(monthly_caps, day),
    }


def publish_reports(reports: dict[str, DataFrame], root: str, as_of) -> None:
    """Write each report of ``as_of`` into ``root/<report>`` under its period;
    a rerun replaces that period only.  Daily reports are filed under the day
    before, keyword reports of a month under the month before."""
    day = to_date_value(as_of)
    last_month = month_text(add_months(month_start(day), -1))
    months = {"month_rank_keyword_list": last_month, "compare_keyword_list": last_month,
              "industry_corp_list": month_text(day), "growth_corp_list": month_text(day)}
    for name, df in reports.items():
        publish_report(df, f"{root}/{name}", REPORT_PERIODS[name], months.get(name, day_before(day)))


def delivered_periods(spark: SparkSession, root: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """Rows per report and period found under ``root``; each report folder is
    read with its report's schema, so an empty report reads as no rows."""
    out = None
    for name, schema in schemas.items():
        period = REPORT_PERIODS[name]
        df = (spark.read.schema(schema).parquet(f"{root}/{name}")
              .groupBy(F.col(period).cast("string").alias("period")).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("report"), "period", "n_rows"))
        out = df if out is None else out.unionByName(df)
    return out


def publish_reports_files_job(spark, tables_dir, as_of=config.COMPANY_REPORT_DAY, root: str | None = None):
    """Deliver the seven reports of ``as_of`` to partitioned folders, twice
    (a rerun), and return what the folders hold per report and period."""
    root = root or fresh_dir(spark, "reports")
    reports = build_reports(read_table(spark, tables_dir, "classified_articles"),
                            read_table(spark, tables_dir, "keyword_articles"),
                            read_table(spark, tables_dir, "monthly_caps"), as_of)
    publish_reports(reports, root, as_of)
    publish_reports(reports, root, as_of)
    return delivered_periods(spark, root, {name: df.schema for name, df in reports.items()})
