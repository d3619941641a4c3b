"""Stored tables: a rerun replaces them, and nothing is lost on the way."""

import datetime as dt
import os

import pytest

from newsdesk.plans import articles as ar
from newsdesk.plans import publishing as pu
from newsdesk.plans import stored
from newsdesk.schemas import CLASSIFIED_ARTICLES, NEWS_ARTICLES
from newsdesk.sources.files import read_daily_csv, replace_table, write_daily_csv

JOBS = [stored.store_scraped_articles, stored.store_cleansed_articles, stored.store_article_feeds,
        stored.store_keyword_articles, stored.store_company_master, stored.store_market_caps,
        stored.store_market_cap_history, stored.store_largest_companies, stored.store_growth_companies,
        stored.store_monthly_counts, stored.store_trending_keywords, stored.store_keyword_history,
        stored.store_monthly_ranks, stored.store_keyword_changes, stored.export_classified_articles]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_second_run_leaves_every_row_once(spark, tiny, tmp_path, job):
    first = sorted(map(repr, job(spark, tiny, root=str(tmp_path)).collect()))
    assert sorted(map(repr, job(spark, tiny, root=str(tmp_path)).collect())) == first


def test_classified_articles_are_stored_once(spark, tiny, tmp_path):
    for _ in range(2):
        rows = stored.store_classified_articles(spark, tiny, str(tmp_path), f"file:{tmp_path}/model")
    assert rows.count() == ar.cleanse_articles_job(spark, tiny).count()


def test_csv_files_keep_every_character(spark, tmp_path):
    # Made-up fields with everything that CSV readers tend to change.
    odd = ["a,b", 'say "hi"', '"', '""', "line\nfeed", "cr\rlf\r\n", "\r", "back\\slash", "\\", '\\"', " outer ", "\t", "",
           None, "null", "NaN", "#note", "가나", "'", ",", "\n", 'x",y']
    days = [dt.date(2022, 6, 1), None]
    rows = [(a, b, a, b, days[i % 2], a) for i, a in enumerate(odd) for b in odd] + [(None,) * 6] * 2
    path = str(tmp_path / "csv")
    for _ in range(2):
        write_daily_csv(spark.createDataFrame(rows, CLASSIFIED_ARTICLES), path, "issue_date")
    got = read_daily_csv(spark, path, CLASSIFIED_ARTICLES).collect()
    assert sorted(repr(tuple(r)) for r in got) == sorted(map(repr, rows))


def _article(section, text, day="2022.06.14"):
    return (f"t{text}", f"https://x/?sid1={section}&sid={section}", text, "p", day, "20220615_a.csv", dt.datetime(2022, 6, 15))


def test_vanished_section_leaves_no_rows(spark, tmp_path):
    root = str(tmp_path / "ingested")
    for rows in ([_article("101", "a"), _article("102", "b")], [_article("101", "a")]):
        typed = ar.ingest_daily_articles(spark.createDataFrame(rows, NEWS_ARTICLES), "2022-06-15")
        ar.write_ingested(typed, root, "20220615")
    assert [r.article_text for r in ar.read_ingested(spark, root).collect()] == ["a"]


def test_survivor_that_moves_to_an_earlier_day_is_there_once(spark, tmp_path):
    late, early = _article("101", "a"), _article("101", "a", "2022.06.01")
    for rows in ([late], [late, early]):
        cleansed = ar.cleansed_from_raw(spark.createDataFrame(rows, NEWS_ARTICLES))
        got = replace_table(cleansed, str(tmp_path / "cleansed"), ["issue_date"]).collect()
    assert [r.issue_date for r in got] == [dt.date(2022, 6, 1)]


def test_report_that_becomes_empty_leaves_no_rows(spark, tmp_path):
    folder = os.path.join(tmp_path, "trend")
    report = spark.createDataFrame([("i", "2022-06-30", "k", 1, 1)], "industry_name string, from_date string, "
                                   "keyword string, keyword_count long, trend_rank int")
    pu.publish_report(report, folder, "from_date", "2022-06-30")
    pu.publish_report(report, folder, "from_date", "2022-06-29")
    pu.publish_report(report.limit(0), folder, "from_date", "2022-06-30")
    assert [r.from_date for r in pu.read_trending(spark, folder).collect()] == ["2022-06-29"]
