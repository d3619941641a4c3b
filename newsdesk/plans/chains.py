"""Composed daily chain from stored pages to the published reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from newsdesk import config
from newsdesk.plans.articles import (ARTICLE_COLUMNS, cleanse_articles, industry_articles_backfill,
                                     scrape_articles)
from newsdesk.plans.keyword_reports import keyword_history, trending_keywords
from newsdesk.plans.models import assign_keywords, classify_articles, load_or_train
from newsdesk.plans.publishing import day_before, publish_report
from newsdesk.session import fresh_dir, materialize
from newsdesk.sources.files import replace_table
from newsdesk.sources.tables import read_table


def daily_news_chain_job(spark, tables_dir, as_of=config.KEYWORD_REPORT_DAY, out_root: str | None = None,
                         model_path: str | None = None):
    """Scrape the stored pages, cleanse, classify with the saved classifier
    (trained first if absent), publish the article feed per day, assign one
    keyword per sampled article and publish the trending report and the
    keyword history for ``as_of``.  Returns the published feed with each
    article's keyword."""
    out_root = out_root or fresh_dir(spark, "daily-chain")
    scraped = scrape_articles(read_table(spark, tables_dir, "news_pages"))
    cleansed = cleanse_articles(scraped.select(*ARTICLE_COLUMNS))
    model = load_or_train(spark, tables_dir, model_path)
    classified = materialize(classify_articles(model, cleansed))

    first, last = classified.agg(F.min("issue_date"), F.max("issue_date")).first()
    one = dt.timedelta(days=1)
    feed = industry_articles_backfill(classified, (first or config.SPAN_FIRST_DAY) + one, (last or config.SPAN_LAST_DAY) + one)
    published = replace_table(feed, os.path.join(out_root, "industry_article_list"), ["issue_date"])

    keywords = materialize(assign_keywords(classified))
    publish_report(trending_keywords(keywords, as_of), os.path.join(out_root, "trend_keyword_list"), "from_date",
                   day_before(as_of))
    publish_report(keyword_history(keywords, as_of), os.path.join(out_root, "month_keyword_list"), "input_date",
                   day_before(as_of))

    # An article has one keyword, however many rows its URL has.
    return published.join(keywords.select("url", "keyword").distinct(), "url", "left").select(
        "industry_name", "url", "issue_date", "article_title", "press", "keyword")
