"""Jobs that store their result as a table and return the stored rows.

Each job writes the table named after it below ``root`` (by default a new
folder in the session's shared folder).  Running it again replaces the table,
or the one period it computes, so no row is ever there twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newsdesk import config
from newsdesk.functions.dates import month_text, to_date_value
from newsdesk.functions.text import url_section
from newsdesk.plans import articles, companies, keyword_reports, models
from newsdesk.schemas import CLASSIFIED_ARTICLES
from newsdesk.session import fresh_dir
from newsdesk.sources.files import (read_daily_csv, read_period, read_registry_xml, replace_period,
                                    replace_table, write_daily_csv, write_registry_xml)
from newsdesk.sources.tables import read_table


def _path(spark: SparkSession, root: str | None, name: str) -> str:
    return os.path.join(root or fresh_dir(spark, "tables"), name)


def store_scraped_articles(spark, tables_dir, root: str | None = None) -> DataFrame:
    """Article rows of the stored pages, by issue date and section of the URL."""
    scraped = articles.scrape_articles_job(spark, tables_dir)
    stored = replace_table(scraped.withColumn("section", url_section("url")),
                           _path(spark, root, "scraped_articles"), ["issue_date", "section"])
    return stored.select(*scraped.columns)


def store_cleansed_articles(spark, tables_dir, root: str | None = None) -> DataFrame:
    return replace_table(articles.cleanse_articles_job(spark, tables_dir),
                         _path(spark, root, "cleansed_articles"), ["issue_date"])


def store_cleansing_audit(spark, tables_dir, root: str | None = None) -> DataFrame:
    """Store all scraped rows by what cleansing does to them, dropped ones apart from kept ones, and count them."""
    audited = articles.audit_cleansing(read_table(spark, tables_dir, "news_articles"))
    return articles.count_outcomes(replace_table(audited, _path(spark, root, "audited_articles"), ["outcome"]))


def store_article_feeds(spark, tables_dir, root: str | None = None) -> DataFrame:
    return replace_table(articles.industry_articles_backfill_job(spark, tables_dir),
                         _path(spark, root, "industry_articles"), ["issue_date"])


def store_classified_articles(spark, tables_dir, root: str | None = None,
                              model_path: str | None = None) -> DataFrame:
    return replace_table(models.classify_articles_job(spark, tables_dir, model_path),
                         _path(spark, root, "classified_articles"), ["issue_date"])


def store_keyword_articles(spark, tables_dir, root: str | None = None) -> DataFrame:
    return replace_table(models.assign_keywords_job(spark, tables_dir),
                         _path(spark, root, "keyword_articles"), ["issue_date"])


def store_company_master(spark, tables_dir, root: str | None = None) -> DataFrame:
    return replace_table(companies.company_master_job(spark, tables_dir), _path(spark, root, "company_master"))


def store_market_caps(spark, tables_dir, root: str | None = None, as_of=config.COMPANY_REPORT_DAY) -> DataFrame:
    """The snapshot of ``as_of``'s month; other months of the table stay as they are."""
    caps, path = companies.market_cap_snapshot_job(spark, tables_dir, as_of), _path(spark, root, "market_caps")
    month = month_text(to_date_value(as_of))
    replace_period(caps, path, "reg_month", month)
    return read_period(spark, path, caps.schema, "reg_month", month)


def store_market_cap_history(spark, tables_dir, root: str | None = None) -> DataFrame:
    return replace_table(companies.market_cap_history_job(spark, tables_dir),
                         _path(spark, root, "market_caps"), ["reg_month"])


def store_largest_companies(spark, tables_dir, root: str | None = None) -> DataFrame:
    return replace_table(companies.largest_backfill_job(spark, tables_dir),
                         _path(spark, root, "largest_companies"), ["reg_month"])


def store_growth_companies(spark, tables_dir, root: str | None = None) -> DataFrame:
    return replace_table(companies.growth_backfill_job(spark, tables_dir),
                         _path(spark, root, "growth_companies"), ["reg_month"])


def store_monthly_counts(spark, tables_dir, root: str | None = None) -> DataFrame:
    return replace_table(keyword_reports.monthly_keyword_counts_job(spark, tables_dir),
                         _path(spark, root, "monthly_keyword_counts"), ["reg_month"])


def store_trending_keywords(spark, tables_dir, root: str | None = None) -> DataFrame:
    return replace_table(keyword_reports.trending_backfill_job(spark, tables_dir),
                         _path(spark, root, "trending_keywords"), ["from_date"])


def store_keyword_history(spark, tables_dir, root: str | None = None) -> DataFrame:
    return replace_table(keyword_reports.keyword_history_backfill_job(spark, tables_dir),
                         _path(spark, root, "keyword_history"), ["input_date"])


def store_monthly_ranks(spark, tables_dir, root: str | None = None) -> DataFrame:
    return replace_table(keyword_reports.monthly_rank_backfill_job(spark, tables_dir),
                         _path(spark, root, "monthly_keyword_rank"), ["reg_month"])


def store_keyword_changes(spark, tables_dir, root: str | None = None) -> DataFrame:
    return replace_table(keyword_reports.keyword_change_backfill_job(spark, tables_dir),
                         _path(spark, root, "keyword_change"), ["reg_month"])


def export_registry_xml(spark, tables_dir, root: str | None = None) -> DataFrame:
    """The company registry as XML, the form in which it is delivered, read back unchanged."""
    path = _path(spark, root, "corp_registry_xml")
    write_registry_xml(read_table(spark, tables_dir, "corp_registry"), path)
    return read_registry_xml(spark, path)


def export_classified_articles(spark, tables_dir, root: str | None = None) -> DataFrame:
    """Classified articles as daily CSV files for other tools, read back unchanged."""
    path = _path(spark, root, "classified_articles_csv")
    write_daily_csv(read_table(spark, tables_dir, "classified_articles"), path, "issue_date")
    return read_daily_csv(spark, path, CLASSIFIED_ARTICLES)
