"""Article jobs: page extraction, daily ingest, cleansing, the daily article
feed, entity sampling, company tags and labelled training text."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk import config
from newsdesk.functions.codes import OTHER_INDUSTRY
from newsdesk.functions.dates import day_lit, parse_compact_day, parse_dotted_day, to_date_value
from newsdesk.functions.text import (cut_at, flatten_text, query_param, remove_contacts,
                                     slice_publisher, url_section)
from newsdesk.operators import html
from newsdesk.operators.entities import companies_by_url, flatten_entities, tag_company
from newsdesk.operators.filters import drop_incomplete, exclude_publishers, exclude_titles, max_length
from newsdesk.operators.joins import bounded_broadcast
from newsdesk.operators.sampling import sample_exact
from newsdesk.session import fresh_dir, materialize
from newsdesk.sources.files import read_partitioned, replace_period
from newsdesk.sources.tables import read_table

ARTICLE_COLUMNS = ["article_title", "url", "article_text", "press", "issue_date"]
CLASSIFIED_COLUMNS = [*ARTICLE_COLUMNS, "industry_name"]
INGESTED_COLUMNS = [*ARTICLE_COLUMNS, "section", "scraped_at"]
FEED_COLUMNS = ["industry_name", "url", "issue_date", "article_title", "press"]
PORTAL_LIST_URL = "https://news.portal.test/main/list"


# ---------------------------------------------------------------- typing and ingest

def type_articles(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Scraped rows with ``issue_date`` parsed strictly as ``yyyy.MM.dd`` and
    the URL's ``section``; text columns unchanged, ``keep`` passed through."""
    return raw.select("article_title", "url", "article_text", "press",
                      parse_dotted_day("issue_date").alias("issue_date"),
                      url_section("url").alias("section"), "scraped_at", *keep)


def file_day_key(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


def ingest_daily_articles(news_articles: DataFrame, file_day) -> DataFrame:
    """One day's scraped files (by the day in their name), typed."""
    key = file_day_key(to_date_value(file_day))
    return type_articles(news_articles.where(F.col("src_file").startswith(key)))


INGESTED_TABLE = T.StructType([
    T.StructField("article_title", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("article_text", T.StringType()), T.StructField("press", T.StringType()),
    T.StructField("issue_date", T.DateType()), T.StructField("section", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
    T.StructField("file_day", T.StringType()), T.StructField("section_part", T.StringType()),
])


def write_ingested(typed: DataFrame, root: str, day: str) -> None:
    """Write the typed rows of one file day, in one folder per section.

    A rerun replaces the day with all its sections.  The section is also kept
    as a data column so that empty and null sections survive the round trip
    unchanged.
    """
    replace_period(typed.withColumn("section_part", F.col("section")), root, "file_day", day, ["section_part"])


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, root, INGESTED_TABLE)


def ingest_daily_articles_job(spark, tables_dir, file_day=config.INGEST_FILE_DAY, root: str | None = None):
    """Ingest one file day into the article table under ``root`` and return
    that day's rows as stored."""
    root = root or fresh_dir(spark, "ingested-articles")
    day = file_day_key(to_date_value(file_day))
    typed = ingest_daily_articles(read_table(spark, tables_dir, "news_articles"), file_day)
    write_ingested(typed, root, day)
    return read_ingested(spark, root).where(F.col("file_day") == day).select(*INGESTED_COLUMNS)


# ---------------------------------------------------------------- cleansing

def usable_articles(articles: DataFrame, title_patterns: Sequence[str] = config.EXCLUDED_TITLE_PATTERNS,
                    publishers: Sequence[str] = config.EXCLUDED_PUBLISHERS) -> DataFrame:
    """Complete rows without blocklisted titles and publishers, repeated articles included."""
    return drop_incomplete(exclude_publishers(exclude_titles(articles.select(*ARTICLE_COLUMNS), title_patterns), publishers))


def article_digest() -> Column:
    """SHA-256 of title and text, which names an article without holding it."""
    return F.sha2(F.concat(F.length("article_title").cast("string"), F.lit(":"), "article_title", "article_text"), 256)


def cleanse_articles(articles: DataFrame, title_patterns: Sequence[str] = config.EXCLUDED_TITLE_PATTERNS,
                     publishers: Sequence[str] = config.EXCLUDED_PUBLISHERS) -> DataFrame:
    """Blocklisted titles and publishers out, incomplete rows out, then one
    row per exact (title, text): the smallest (issue_date, url, press).

    Takes typed articles (``issue_date`` a date).  Filters run before the
    shuffle on (title, text), and the survivor is picked with a partial
    aggregate so repeated rows are combined map-side.
    """
    kept = usable_articles(articles, title_patterns, publishers)
    best = (kept.groupBy("article_title", "article_text")
            .agg(F.min(F.struct("issue_date", "url", "press")).alias("b")))
    return best.select("article_title", F.col("b.url").alias("url"), "article_text",
                       F.col("b.press").alias("press"), F.col("b.issue_date").alias("issue_date"))


AUDITED_COLUMNS = [*ARTICLE_COLUMNS, "src_file", "scraped_at"]


def audit_cleansing(news_articles: DataFrame, title_patterns: Sequence[str] = config.EXCLUDED_TITLE_PATTERNS,
                    publishers: Sequence[str] = config.EXCLUDED_PUBLISHERS) -> DataFrame:
    """Every scraped row with what :func:`cleanse_articles` does to it.

    ``outcome`` is ``title``, ``press``, ``incomplete``, ``duplicate`` or ``kept``, the
    first that applies, and ``rule`` the title pattern or publisher that dropped the row.
    Equal rows are counted before they are compared with the row that stays for
    their title and text, so many copies of one article are no hot group.
    """
    rows = type_articles(news_articles, ["src_file"]).select(*AUDITED_COLUMNS)
    pattern = F.coalesce(*[F.when(F.col("article_title").like(p), F.lit(p)) for p in title_patterns], F.lit(None).cast("string"))
    banned = F.col("press").isin(list(publishers))
    incomplete = F.lit(False)
    for c in ARTICLE_COLUMNS:
        incomplete = incomplete | F.col(c).isNull()
    ruled = rows.withColumn("_pattern", pattern).select(
        *AUDITED_COLUMNS, F.when(F.col("_pattern").isNotNull(), "title").when(banned, "press").when(incomplete, "incomplete").alias("outcome"),
        F.coalesce("_pattern", F.when(banned, F.col("press")), F.lit("")).alias("rule"))
    usable = ruled.where("outcome is null").groupBy(*AUDITED_COLUMNS).agg(F.count("*").alias("copies"))
    text = ["article_title", "article_text"]
    order = F.struct("issue_date", "url", "press", "scraped_at", "src_file")
    judged = usable.join(usable.groupBy(*text).agg(F.min(order).alias("best")), text).withColumn("stays", order == F.col("best"))
    outcomes = F.transform(F.sequence(F.lit(1), F.col("copies")),
                           lambda i: F.when(F.col("stays") & (i == 1), "kept").otherwise("duplicate"))
    return ruled.where("outcome is not null").union(judged.select(*AUDITED_COLUMNS, F.explode(outcomes), F.lit("")))


def count_outcomes(audited: DataFrame) -> DataFrame:
    """Rows per file day, outcome and rule; files whose name holds no real day come under null."""
    return audited.groupBy(parse_compact_day(F.substring("src_file", 1, 8)).alias("file_day"), "outcome", "rule").agg(
        F.count("*").alias("n_rows"))


def cleansed_from_raw(news_articles: DataFrame) -> DataFrame:
    return cleanse_articles(type_articles(news_articles))


def cleanse_articles_job(spark, tables_dir):
    return cleansed_from_raw(read_table(spark, tables_dir, "news_articles"))


# ---------------------------------------------------------------- daily article feed

def industry_articles_between(classified: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    rows = classified.where(F.col("issue_date").between(day_lit(first), day_lit(last)))
    rows = drop_incomplete(rows.select(*CLASSIFIED_COLUMNS))
    return rows.where(F.col("industry_name") != OTHER_INDUSTRY).select(*FEED_COLUMNS)


def industry_articles(classified: DataFrame, as_of) -> DataFrame:
    """Yesterday's complete classified articles without the catch-all industry."""
    day = to_date_value(as_of) - dt.timedelta(days=1)
    return industry_articles_between(classified, day, day)


def industry_articles_backfill(classified: DataFrame, first_as_of=dt.date(2021, 1, 2),
                               last_as_of=dt.date(2023, 1, 1)) -> DataFrame:
    """The feed for every ``as_of`` of the range, in one scan."""
    one = dt.timedelta(days=1)
    return industry_articles_between(classified, to_date_value(first_as_of) - one,
                                     to_date_value(last_as_of) - one)


def industry_articles_job(spark, tables_dir, as_of=config.ARTICLE_FEED_DAY):
    return industry_articles(read_table(spark, tables_dir, "classified_articles"), as_of)


def industry_articles_backfill_job(spark, tables_dir):
    return industry_articles_backfill(read_table(spark, tables_dir, "classified_articles"))


# ---------------------------------------------------------------- entity sample and tags

def entity_sample(cleansed: DataFrame, n: int = 4500, seed: str = config.SAMPLE_SEED,
                  max_chars: int = 9500) -> DataFrame:
    """A repeatable pseudo-random sample of ``n`` articles short enough for
    entity recognition: the smallest hashes of ``seed:url``."""
    rows = max_length(cleansed.select(*ARTICLE_COLUMNS), max_chars)
    return sample_exact(rows, "url", n, seed, tiebreak=["article_title", "article_text"]).select(
        *ARTICLE_COLUMNS)


def sample_articles(articles: DataFrame, n: int = 4500, seed: str = config.SAMPLE_SEED,
                    max_chars: int = 9500) -> DataFrame:
    """:func:`entity_sample` of the cleansed ``articles``, shuffling only texts that can be in it.

    Digests stand for the texts until the sampled URLs are known.  All rows of
    the articles that survive under those URLs are then cleansed and sampled.
    """
    rows = max_length(usable_articles(articles), max_chars).withColumn("digest", F.unhex(article_digest()))
    survivors = materialize(rows.groupBy("digest").agg(F.min(F.struct("issue_date", "url", "press"))["url"].alias("url")))
    urls = materialize(sample_exact(survivors, "url", n, seed, tiebreak=["digest"]).select("url").distinct())
    chosen = materialize(survivors.join(bounded_broadcast(urls), "url", "left_semi").select("digest"))
    return entity_sample(cleanse_articles(rows.join(bounded_broadcast(chosen), "digest", "left_semi")), n, seed, max_chars)


def entity_sample_job(spark, tables_dir):
    return sample_articles(type_articles(read_table(spark, tables_dir, "news_articles")))


def flatten_entities_job(spark, tables_dir):
    return flatten_entities(read_table(spark, tables_dir, "entity_responses"))


def tag_company_job(spark, tables_dir):
    return tag_company(read_table(spark, tables_dir, "news_articles"),
                       read_table(spark, tables_dir, "entity_responses"))


def label_articles(news_articles: DataFrame, tags: DataFrame, master: DataFrame) -> DataFrame:
    """Article bodies labelled with the industry class of the company they name.

    A tag matches master rows by exact stock name (the smallest class wins);
    an empty tag never matches.  The body is the URL's earliest scraped
    non-null text.
    """
    classes = (master.where(F.col("stock_name").isNotNull())
               .groupBy("stock_name").agg(F.min("main_indus_code").alias("induty_code")))
    named = tags.where(F.col("company") != "")
    labelled = materialize(named.join(classes, named["company"] == classes["stock_name"], "inner").select(
        "url", "induty_code"))
    texts = (news_articles.select("url", "article_text", "scraped_at")
             .where(F.col("article_text").isNotNull())
             .join(bounded_broadcast(labelled.select("url").distinct()), "url", "left_semi")
             .groupBy("url").agg(F.min(F.struct("scraped_at", "article_text")).alias("t")))
    return labelled.join(texts, "url", "inner").select(
        "url", F.col("t.article_text").alias("news_text"), F.col("induty_code").cast("int"))


def label_articles_job(spark, tables_dir):
    from newsdesk.plans.companies import company_master_job

    # A label needs a URL with a non-null body in the articles, which implies
    # the URL is known there, so the tags come straight from the responses
    # and the articles are scanned once.
    news = read_table(spark, tables_dir, "news_articles")
    tags = companies_by_url(read_table(spark, tables_dir, "entity_responses"))
    return label_articles(news, tags, company_master_job(spark, tables_dir))


# ---------------------------------------------------------------- stored portal pages

def _ok_pages(pages: DataFrame, kind: str) -> DataFrame:
    return pages.where((F.col("kind") == kind) & (F.col("http_status") == 200)).select(
        "page_id", "url", "html")


def scrape_articles(pages: DataFrame, contact_patterns=None, flatten: bool = True) -> DataFrame:
    """Article rows from stored article pages; pages missing a required
    element are skipped.  The body is flattened (commas and line feeds
    deleted, which can join words; ``flatten=False`` keeps them), cut before
    its first link's text and cleared of contacts."""
    parts = _ok_pages(pages, "article").mapInPandas(html.article_parts_batches,
                                                    html.ARTICLE_PARTS_SCHEMA)
    body = cut_at(flatten_text("body") if flatten else F.col("body"), "link_text")
    body = remove_contacts(body) if contact_patterns is None else remove_contacts(body, contact_patterns)
    return parts.select(
        "page_id", flatten_text("title", newlines=False).alias("article_title"), "url",
        body.alias("article_text"), slice_publisher("press_raw").alias("press"),
        parse_dotted_day(F.substring("date_raw", 1, 10)).alias("issue_date"))


def scrape_articles_job(spark, tables_dir):
    return scrape_articles(read_table(spark, tables_dir, "news_pages"))


def extract_links(pages: DataFrame) -> DataFrame:
    """Article links of listing pages in page order."""
    return _ok_pages(pages, "listing").mapInPandas(html.link_batches, html.LINKS_SCHEMA)


def extract_links_job(spark, tables_dir):
    return extract_links(read_table(spark, tables_dir, "news_pages"))


def recrawl_list(pages: DataFrame, news_articles: DataFrame) -> DataFrame:
    """Articles that listing pages link to but that were never scraped.

    An article counts as scraped if its URL is among ``news_articles`` or the
    successfully fetched article pages.  Each comes with the number of
    listing pages that link to it and when they were first and last fetched.
    """
    links = extract_links(pages).where(F.col("article_url") != "").select("page_id", "article_url").distinct()
    scraped = news_articles.select("url").union(_ok_pages(pages, "article").select("url"))
    missing = links.join(scraped, F.col("article_url") == F.col("url"), "left_anti")
    return missing.join(pages.select("page_id", "fetched_at"), "page_id").groupBy("article_url").agg(
        F.count("*").alias("n_pages"), F.min("fetched_at").alias("first_listed_at"),
        F.max("fetched_at").alias("last_listed_at"))


def recrawl_list_job(spark, tables_dir):
    return recrawl_list(read_table(spark, tables_dir, "news_pages"), read_table(spark, tables_dir, "news_articles"))


def listing_pages(pages: DataFrame, list_url: str = PORTAL_LIST_URL) -> DataFrame:
    """Listing-page requests for each (day, section, subsection) that has a
    stored pager page (``page=300``): pages 1 to the last page it names."""
    pagers = _ok_pages(pages, "listing").where(F.col("url").rlike(r"[?&]page=300(&|#|$)"))
    last = pagers.mapInPandas(html.pager_batches, html.PAGER_SCHEMA)
    keyed = last.select(query_param("url", "date").alias("day_text"), query_param("url", "sid1").alias("sid1"),
                        query_param("url", "sid2").alias("sid2"), "last_page")
    best = keyed.groupBy("day_text", "sid1", "sid2").agg(F.max("last_page").alias("last_page"))
    expanded = best.where(F.col("last_page") >= 1).withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.col("last_page"))))
    return expanded.select(
        F.try_to_timestamp("day_text", F.lit("yyyyMMdd")).cast("date").alias("list_date"),
        "sid1", "sid2", F.col("page").cast("int"),
        F.concat(F.lit(list_url + "?mode=LS2D&sid2="), "sid2", F.lit("&sid1="), "sid1",
                 F.lit("&mid=shm&date="), "day_text", F.lit("&page="), F.col("page").cast("string"))
        .alias("list_url"))


def listing_pages_job(spark, tables_dir):
    return listing_pages(read_table(spark, tables_dir, "news_pages"))
