"""Reports that build on the published ones, against plain Python over the same tables."""

import collections
import datetime as dt
import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from newsdesk import config
from newsdesk.plans import articles as ar
from newsdesk.plans import companies as co
from newsdesk.plans import keyword_reports as kr
from newsdesk.plans import models as mo
from newsdesk.plans import stored
from newsdesk.plans.related import related_articles
from newsdesk.schemas import COMPANY_PROFILES, CORP_REGISTRY, KEYWORD_ARTICLES, NEWS_ARTICLES
from newsdesk.sources import files
from newsdesk.sources.tables import read_table
from tests.conftest import table_sets

SETS = pytest.mark.parametrize("tables", table_sets(), ids=os.path.basename)


def rows(spark, tables, name, *cols):
    return [tuple(r) for r in read_table(spark, tables, name).select(*cols).collect()]


def collected(df):
    out = [tuple(r) for r in df.collect()]
    assert len(out) == len(set(out))
    return set(out)


def percent_change(now, before):
    """Rounded half away from zero to two decimals."""
    return float((Decimal(now - before) * 100 / before).quantize(Decimal("0.01"), ROUND_HALF_UP)) if before else None


# ---------------------------------------------------------------- nouns

def plain_nouns(spark, tables):
    nouns = collections.defaultdict(set)
    for url, token, part in rows(spark, tables, "article_tokens", "url", "token", "part_of_speech"):
        if part == "Noun" and token is not None and token not in config.KEYWORD_STOP_WORDS:
            nouns[url] |= {w for w in re.findall(r"\w+", token.lower()) if len(w) > 1}
    known = {url for url, text in rows(spark, tables, "classified_articles", "url", "article_text") if text is not None}
    return {url: nouns[url] or {"none"} for url in known}


@SETS
def test_noun_candidates(spark, tables):
    expected = {(url, w) for url, words in plain_nouns(spark, tables).items() for w in words}
    assert collected(mo.keyword_noun_filter_job(spark, tables)) == expected


@SETS
def test_related_keywords_share_most_articles(spark, tables):
    first, last = dt.date(2022, 6, 1), dt.date(2022, 6, 30)
    nouns, articles = plain_nouns(spark, tables), collections.defaultdict(set)
    for url, industry, day in rows(spark, tables, "classified_articles", "url", "industry_name", "issue_date"):
        if industry and day and first <= day <= last and url in nouns:
            articles[industry].add(url)
    expected = set()
    for industry, _, keyword, _, _ in kr.trending_keywords_job(spark, tables, "2022-07-01").dropna().collect():
        shared = collections.Counter(w for url in articles[industry] if keyword.lower() in nouns[url] - {"none"}
                                     for w in nouns[url] - {keyword.lower()})
        best = sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:10]
        expected |= {(industry, keyword, w, n, rank) for rank, (w, n) in enumerate(best, 1)}
    assert expected and collected(kr.related_keywords_job(spark, tables, "2022-07-01")) == expected


@SETS
def test_related_articles_share_most_of_their_nouns(spark, tables):
    nouns, articles = plain_nouns(spark, tables), {}
    for url, text, day, industry in rows(spark, tables, "classified_articles", "url", "article_text", "issue_date",
                                         "industry_name"):
        if None not in (url, text, day, industry) and industry != "기타":
            articles[url] = min(articles.get(url, (day, industry)), (day, industry))
    having = collections.Counter(w for url in articles for w in nouns[url] - {"none"})
    weight = {w: math.log(len(articles) / n) for w, n in having.items()}
    expected = {}
    for url, (day, industry) in articles.items():
        found = []
        for other, (other_day, other_industry) in articles.items():
            shared = nouns[url] & nouns[other] - {"none"}
            if industry == other_industry and 1 <= (day - other_day).days <= 30 and shared:
                either = sum(weight[w] for w in (nouns[url] | nouns[other]) - {"none"})
                if either:
                    found.append((-round(sum(weight[w] for w in shared) / either, 6), -other_day.toordinal(), other))
        expected |= {(url, rank): (other, -score) for rank, (score, _, other) in enumerate(sorted(found)[:5], 1)}
    classified, tagged = (read_table(spark, tables, name) for name in ("classified_articles", "article_tokens"))
    for size in (1000, 7):
        got = {(r.url, r.related_rank): (r.related_url, r.similarity)
               for r in related_articles(classified, tagged, block_articles=size).collect()}
        assert got.keys() == expected.keys() and expected
        for place, (other, score) in got.items():
            assert other == expected[place][0] and score == pytest.approx(expected[place][1], abs=2e-6)


def test_noun_in_every_article_is_counted_once_an_article(spark):
    """Made-up articles: ``bank`` is everywhere, ``Rate`` trends and ``loan`` goes with it twice."""
    day = dt.date(2022, 6, 5)
    articles = spark.createDataFrame([(f"u{i}", "text", "A", day) for i in range(50) for _ in range(2)],
                                     "url string, article_text string, industry_name string, issue_date date")
    tokens = [(f"u{i}", "bank", "Noun") for i in range(50)] * 2 + [(f"u{i}", "RATE", "Noun") for i in range(3)] + [
        ("u1", "loan", "Noun"), ("u2", "loan", "Noun"), ("u2", "fast", "Verb")]
    tagged = spark.createDataFrame(tokens, "url string, token string, part_of_speech string")
    keywords = spark.createDataFrame([("A", "Rate", day), (None, "bank", day), ("A", None, day)], "industry_name string, keyword string, issue_date date")
    assert collected(kr.related_keywords(keywords, articles, tagged, "2022-07-01")) == {
        ("A", "Rate", "bank", 3, 1), ("A", "Rate", "loan", 2, 2)}


# ---------------------------------------------------------------- late keyword rows

def month_before(day):
    month = day.replace(day=1) - dt.timedelta(days=1)
    return month.replace(day=min(day.day, month.day))


@SETS
def test_revisions_compare_both_versions(spark, tables):
    data = rows(spark, tables, "keyword_articles", "industry_name", "keyword", "issue_date", "written_at")

    def report(as_of, known):
        counts = collections.defaultdict(collections.Counter)
        for industry, keyword, day, written in data:
            if day and month_before(as_of) <= day < as_of and (not known or written.date() <= as_of):
                counts[industry][keyword] += 1
        return {(industry, word): (n, rank) for industry, found in counts.items() for rank, (word, n) in enumerate(
            sorted(found.items(), key=lambda item: (-item[1], item[0] is None, item[0] or ""))[:20], 1)}

    expected, day = set(), dt.date(2021, 2, 1)
    while day <= dt.date(2023, 1, 1):
        old, new = report(day, True), report(day, False)
        for key in old.keys() | new.keys():
            (a, b), (c, d) = old.get(key, (None, None)), new.get(key, (None, None))
            if (a, b) != (c, d):
                expected.add(((day - dt.timedelta(days=1)).isoformat(), *key, a, c, b, d))
        day += dt.timedelta(days=1)
    found = collected(kr.trending_report_revisions_job(spark, tables))
    assert expected and found == expected
    assert all(r[4] >= r[3] for r in found if r[3] and r[4])


def test_rows_written_in_time_revise_nothing(spark):
    day = dt.date(2022, 3, 30)
    made = [{"industry_name": "A", "keyword": w, "issue_date": day + dt.timedelta(days=i), "written_at": dt.datetime(2022, 3, 31, 9) + dt.timedelta(days=i)}
            for i in range(5) for w in ("x", "y", None)]
    assert kr.trending_report_revisions(spark.createDataFrame(made, KEYWORD_ARTICLES)).isEmpty()


def test_revisions_read_the_input_once(spark, sf001):
    plan = kr.trending_report_revisions_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


# ---------------------------------------------------------------- companies

@SETS
def test_news_coverage_beside_caps(spark, tables):
    master = [tuple(r) for r in co.company_master_job(spark, tables).select("corp_code", "stock_name", "stock_code", "main_indus_name").collect()]
    months = {}
    for url, text in rows(spark, tables, "news_articles", "url", "issue_date"):
        try:
            day = dt.datetime.strptime(text, "%Y.%m.%d").date() if text and re.fullmatch(r"\d{4}\.\d\d\.\d\d", text) else None
        except ValueError:
            day = None
        if url is not None and day:
            months[url] = min(day, months.get(url, day))
    named = collections.defaultdict(set)
    for e in ar.flatten_entities_job(spark, tables).where("entity_type = 'OGG_ECONOMY'").collect():
        if e.article_url in months and e.entity_text is not None:
            named[e.entity_text, f"{months[e.article_url]:%Y-%m}"].add(e.article_url)
    sessions = {f"{d:%Y-%m}": d for (d,) in sorted(rows(spark, tables, "trading_sessions", "session_date"))}
    caps = {(code.rjust(6, "0"), f"{d:%Y-%m}"): cap for d, code, cap in rows(spark, tables, "daily_quotes", "trade_date", "stock_code", "market_cap")
            if sessions.get(f"{d:%Y-%m}") == d}
    expected = set()
    for corp, name, code, industry in master:
        own = {m for n, m in named if n == name} | {m for c, m in caps if c == code}
        for m in own:
            cap, before = caps.get((code, m)), caps.get((code, f"{dt.date.fromisoformat(m + '-01') - dt.timedelta(days=1):%Y-%m}"))
            growth = percent_change(cap, before) if cap is not None and before is not None else None
            expected.add((corp, m, name, industry, len(named.get((name, m), ())), cap, growth))
    assert expected and collected(co.company_news_coverage_job(spark, tables)) == expected


def test_coverage_keeps_months_with_only_one_side(spark):
    """Made-up companies: two share a name, and one article names two companies."""
    master = spark.createDataFrame([("1", "Han", "000001", "A"), ("2", "Han", "000002", "A"), ("3", "Do", "000003", "B")],
                                   "corp_code string, stock_name string, stock_code string, main_indus_name string")
    news = spark.createDataFrame([("u1", "2021.02.01"), ("u1", "2021.01.31"), ("u2", "2021.02.30"), ("u3", "2021.04.02")], "url string, issue_date string")
    entities = lambda *names: json.dumps({"result": 0, "return_object": {"sentence": [{"NE": ["bad", *[{"type": "OGG_ECONOMY", "text": n} for n in names]]}]}})
    responses = spark.createDataFrame([("u1", entities("Han", "Do")), ("u1", entities("Han")), ("u2", entities("Do")), ("u3", entities("Do", "do"))],
                                      "article_url string, response string")
    day = lambda m, d: dt.date(2021, m, d)
    quotes = spark.createDataFrame([(day(1, 29), "1", 0), (day(2, 26), "1", 50), (day(3, 31), "1", 75), (day(3, 30), "1", 9)],
                                   "trade_date date, stock_code string, market_cap long")
    sessions = spark.createDataFrame([(day(1, 29),), (day(2, 26),), (day(3, 30),), (day(3, 31),), (day(4, 30),)], "session_date date")
    assert collected(co.company_news_coverage(master, news, responses, quotes, sessions)) == {
        ("1", "2021-01", "Han", "A", 1, 0, None), ("2", "2021-01", "Han", "A", 1, None, None), ("3", "2021-01", "Do", "B", 1, None, None),
        ("1", "2021-02", "Han", "A", 0, 50, None), ("1", "2021-03", "Han", "A", 0, 75, 50.0), ("3", "2021-04", "Do", "B", 1, None, None)}


def test_cap_index_ignores_companies_that_come_and_go(spark):
    caps = [("A", "1", "2021-01", 100), ("A", "2", "2021-01", 100), ("A", "1", "2021-02", 110), ("A", "2", "2021-02", 100),
            ("A", "1", "2021-04", 220), ("A", "1", "2021-05", 440), ("A", "2", "2021-05", 0), ("기타", "3", "2021-01", 5)]
    schema = "industry_name string, stock_code string, reg_month string, market_cap long"
    index = lambda more: {r[:2]: (*r[2:5], round(r[5], 9)) for r in collected(co.industry_cap_index(spark.createDataFrame(caps + more, schema)))}
    plain = index([])
    assert plain == {("A", "2021-01"): (2, 200, None, 100.0), ("A", "2021-02"): (2, 210, 5.0, 105.0),
                     ("A", "2021-04"): (1, 220, None, 105.0), ("A", "2021-05"): (1, 440, 100.0, 210.0)}
    joined = index([("A", "9", "2021-02", 7_000)])
    assert {k: v[2:] for k, v in joined.items()} == {k: v[2:] for k, v in plain.items()}


def test_profiles_to_fetch(spark):
    """Made-up registry rows and responses."""
    registry = [("01", "new", "000001", "20220101"), ("02", "failed", "000002", "20220101"), ("03", "changed", "000003", "20220103"),
                ("04", "same day", "000004", "20220102"), ("05", "no day", "000005", "20221399"), ("06", "unlisted", " ", "20220101")]
    good, when = json.dumps({"status": "000"}), dt.datetime(2022, 1, 2, 23)
    profiles = [("02", when, json.dumps({"status": "013"})), ("02", when, "{")] + [(c, when, good) for c in ("03", "04", "05", "03")]
    found = co.profile_requests(spark.createDataFrame(registry, CORP_REGISTRY), spark.createDataFrame(profiles, COMPANY_PROFILES))
    assert collected(found) == {("01", "new", "000001", "missing", None), ("02", "failed", "000002", "missing", None),
                                ("03", "changed", "000003", "outdated", when)}


# ---------------------------------------------------------------- cleansing and registry files

def test_weather_inside_brackets_is_dropped(spark):
    now = dt.datetime(2022, 1, 1)
    titles = ["[속보] 날씨 악화 [종합]", "날씨 악화로 항공 지연", "[오전 시황] 코스피", "오늘의 운세 보기", "코스피 마감"]
    news = spark.createDataFrame([(t, "u", t, "p", "2022.01.01", "20220101_1.csv", now) for t in titles], NEWS_ARTICLES)
    assert {r.article_title for r in ar.cleansed_from_raw(news).collect()} == {"날씨 악화로 항공 지연", "코스피 마감"}


@SETS
def test_audit_accounts_for_every_row(spark, tables):
    news = read_table(spark, tables, "news_articles")
    counts = stored.store_cleansing_audit(spark, tables).collect()
    assert sum(r.n_rows for r in counts) == news.count()
    audited = ar.audit_cleansing(news)
    kept = audited.where("outcome = 'kept'").select(*ar.ARTICLE_COLUMNS)
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, ar.cleansed_from_raw(news).collect()))
    assert audited.select("src_file", "scraped_at", "url").exceptAll(news.select("src_file", "scraped_at", "url")).isEmpty()


def test_first_rule_names_the_outcome(spark):
    early, late = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)
    made = [("[부고] [인사]", None, None, "건강누리신문", None), (None, "u", "x", "건강누리신문", "2022.01.01"), ("t", "u", "x", "p", "2022.02.30"),
            ("t", "u", "x", "p", "2022.01.01"), ("t", "u", "x", "p", "2022.01.01"), ("t", "a", "x", "p", "2022.01.02")]
    news = spark.createDataFrame([(*r, f, at) for r in made for f, at in [("20220230_1.csv", late), ("20220103_1.csv", early)]], NEWS_ARTICLES)
    day = dt.date(2022, 1, 3)
    assert collected(ar.count_outcomes(ar.audit_cleansing(news))) == {
        *[(d, *r) for d in (None, day) for r in [("title", "%[부고]%", 1), ("press", "건강누리신문", 1), ("incomplete", "", 1)]],
        (None, "duplicate", "", 3), (day, "duplicate", "", 2), (day, "kept", "", 1)}


def test_registry_survives_xml(spark, tmp_path):
    """Made-up values that XML could damage."""
    values = ["00012", " ", "", None, "  a ", "a&b<c>\"'", "x\r\ny\nz\rq", "\t", "null", "]]>", "&amp;", "한국😀 ", "퟿"]
    table = [(f"0{i}", v, values[i - 1], v) for i, v in enumerate(values)] + [("99", "a", None, None)] * 2
    df = spark.createDataFrame(table, CORP_REGISTRY)
    for _ in range(2):
        files.write_registry_xml(df.repartition(3), str(tmp_path / "r"))
        assert sorted(map(repr, files.read_registry_xml(spark, str(tmp_path / "r")).collect())) == sorted(map(repr, df.collect()))
    files.write_registry_xml(spark.createDataFrame([("1", "a\x00b\x0b￾", "", None)], CORP_REGISTRY), str(tmp_path / "r"))
    assert tuple(files.read_registry_xml(spark, str(tmp_path / "r")).first()) == ("1", "ab", "", None)


def test_damaged_entity_leaves_the_others(spark):
    sentence = {"NE": [{"type": "OGG_ECONOMY", "text": "x"}, "bad", 7, {"type": "B", "text": "y"}]}
    responses = spark.createDataFrame([("u", dt.datetime(2022, 1, 1), json.dumps({"return_object": {"sentence": [sentence]}}))],
                                      "article_url string, requested_at timestamp_ntz, response string")
    assert [tuple(r)[3:] for r in ar.flatten_entities(responses).orderBy("entity_pos").collect()] == [
        (0, "OGG_ECONOMY", "x"), (1, None, None), (2, None, None), (3, "B", "y")]
    assert [r.company for r in ar.companies_by_url(responses).collect()] == ["x"]
