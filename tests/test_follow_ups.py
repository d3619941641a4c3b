"""Lists of what to fetch again and what to leave out."""

import datetime as dt
import json

from newsdesk.plans import articles as ar
from newsdesk.plans import companies as co
from newsdesk.schemas import COMPANY_PROFILES, CORP_REGISTRY, DAILY_QUOTES
from newsdesk.sources.tables import read_table


def test_recrawl_list_holds_each_unscraped_link(spark, sf001):
    pages, news = read_table(spark, sf001, "news_pages"), read_table(spark, sf001, "news_articles")
    fetched = {p.page_id: p.fetched_at for p in pages.select("page_id", "fetched_at").collect()}
    known = {r.url for r in news.select("url").collect()} | {
        r.url for r in pages.where("kind = 'article' AND http_status = 200").select("url").collect()}
    expected = {}
    for link in ar.extract_links(pages).collect():
        if link.article_url and link.article_url not in known:
            expected.setdefault(link.article_url, set()).add(link.page_id)
    got = {tuple(r) for r in ar.recrawl_list(pages, news).collect()}
    assert got == {(url, len(ids), min(fetched[i] for i in ids), max(fetched[i] for i in ids))
                   for url, ids in expected.items()}
    nulls = spark.createDataFrame([(None,)], "url string")
    assert ar.recrawl_list(pages, news.select("url").union(nulls)).count() == len(got)


def test_listing_quoted_last_stays(spark):
    # Made-up companies: A was listed three times, B once, C twice without quotes.
    listings = [("00000001", "A", "000001"), ("00000002", "A", "000002"), ("00000003", "A", "000003"),
                ("00000004", "B", "000004"), ("00000005", "C", "000005"), ("00000006", "C", "000006")]
    now = dt.datetime(2022, 1, 1)
    registry = spark.createDataFrame([{"corp_code": c, "corp_name": n, "stock_code": s, "modify_date": "20220101"}
                                      for c, n, s in listings], CORP_REGISTRY)
    profiles = spark.createDataFrame([{"corp_code": c, "fetched_at": now, "payload": json.dumps(
        {"status": "000", "corp_name": n, "stock_name": n, "stock_code": s, "induty_code": "641"})}
        for c, n, s in listings], COMPANY_PROFILES)
    quotes = spark.createDataFrame([(dt.date(2021, 1, d), s, 1, 1, 1, 1, 1)
                                    for d, s in [(4, "000001"), (9, "000002"), (9, "000002"), (5, "000001")]], DAILY_QUOTES)
    got = sorted(tuple(r) for r in co.relisted_duplicates(registry, profiles, quotes).collect())
    assert got == [("00000001", "A", dt.date(2021, 1, 5), "00000002"), ("00000003", "A", None, "00000002"),
                   ("00000005", "C", None, "00000006")]
