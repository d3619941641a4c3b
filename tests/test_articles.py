import datetime as dt
import html as html_text
import json
import re

import pytest

from newsdesk.operators import html
from newsdesk.operators.entities import flatten_entities, tag_company
from newsdesk.plans import articles as ar
from newsdesk.plans import sql_statement
from newsdesk.sources.tables import read_table
from tests.conftest import table_sets
from tests.duckdb_check import assert_matches

CASES = [
    ("cleanse_articles", ar.cleanse_articles_job, {}),
    ("industry_articles", ar.industry_articles_job, {"as_of": "2022-06-15"}),
    ("industry_articles_backfill", ar.industry_articles_backfill_job, {}),
    ("entity_sample", ar.entity_sample_job, {}),
]


def test_ingest_day_matches_sql_and_rerun_replaces(spark, sf001, tmp_path):
    root = str(tmp_path / "ingested")
    first = ar.ingest_daily_articles_job(spark, sf001, "2022-06-15", root=root)
    assert_matches(first, sf001, sql_statement("ingest_daily_articles", file_day="20220615"))
    n = first.count()
    again = ar.ingest_daily_articles_job(spark, sf001, "2022-06-15", root=root)
    assert again.count() == n


def _raw(spark, rows):
    return spark.createDataFrame(
        rows, "article_title string, url string, article_text string, press string, issue_date string, "
              "src_file string, scraped_at timestamp_ntz")


def test_cleansing_rules(spark):
    t = dt.datetime(2022, 6, 1)
    rows = [("[부고] 가", "u0", "x", "p", "2022.06.01", "f", t),
            ("[내일 날씨] 비", "u0", "x", "p", "2022.06.01", "f", t),
            ("[속보] 날씨 악화 [종합]", "u0", "x", "p", "2022.06.01", "f", t),
            (None, "u0", "x", "p", "2022.06.01", "f", t),
            ("날씨 악화로 항공 지연", "u9", "body", "p", "2022.06.01", "f", t),
            ("same", "u2", "text", "q", "2022.06.01", "f", t),
            ("same", "u1", "text", "p", "2022.06.01", "f", t),
            ("same", "u0", "text", "p", "2022.06.02", "f", t),
            ("health", "u3", "t", "건강누리신문", "2022.06.01", "f", t),
            ("bad day", "u4", "t", "p", "2022.02.30", "f", t),
            ("spaced", "u5", "t", "p", " 2022.06.01", "f", t),
            ("empty body", "u6", "", "p", "2022.06.01", "f", t)]
    typed = ar.type_articles(_raw(spark, rows))
    got = {(r.article_title, r.url) for r in ar.cleanse_articles(typed).collect()}
    assert got == {("날씨 악화로 항공 지연", "u9"), ("same", "u1"),
                   ("empty body", "u6")}
    # An inner wildcard also matches across two separate bracket pairs.
    patterns = ["%[부고]%", "%[%날씨%]%"]
    got = {(r.article_title, r.url) for r in ar.cleanse_articles(typed, patterns).collect()}
    assert got == {("날씨 악화로 항공 지연", "u9"), ("same", "u1"), ("empty body", "u6")}


def test_cleansing_is_idempotent(spark, sf001):
    once = ar.cleanse_articles_job(spark, sf001)
    twice = ar.cleanse_articles(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_sample_is_independent_of_partitioning(spark, sf001):
    cleansed = ar.cleanse_articles_job(spark, sf001)
    a = ar.entity_sample(cleansed, n=50)
    b = ar.entity_sample(cleansed.repartition(7), n=50)
    assert a.exceptAll(b).count() == 0 and a.count() == 50


# Pages below are made up for the test.
ARTICLE_PAGE = (
    '<html><head><script>var s = \'</p>\';</script></head><body>'
    '<h2 class="headline"><span> 금리, 인상 </span></h2>'
    '<span class="media_end_head_info_datestamp_time _ARTICLE_DATE_TIME">2022.06.14. 오전 9:01</span>'
    '<div id="newsct_article">\n 본문, 첫 줄\n<em class="img_desc">사진 설명</em>'
    '<table><tr><td>표</td></tr></table>둘째 줄 홍길동 기자 hong@press.test\n'
    '<a href="x">관련기사</a> 꼬리</div>'
    '<p class="c_text">Copyright ⓒ 한빛경제. All rights reserved. 무단 전재 및 재배포 금지 </p></body></html>')
NO_TITLE_PAGE = ARTICLE_PAGE.replace('<h2 class="headline"><span> 금리, 인상 </span></h2>', "")
UNCLOSED_PAGE = ARTICLE_PAGE.replace("</div>", "")
LISTING_PAGE = (
    '<html><body><div class="list_body"><dl><dt><a href="a1">t</a></dt>'
    '<dt class="photo"><a href="a2"><img src="i"></a></dt><dt><a href="a2">t</a></dt><dt>no link</dt></dl></div>'
    '<div class="paging"><a>1</a><strong>7</strong></div></body></html>')


def test_article_extraction(spark):
    pages = spark.createDataFrame(
        [(1, "https://news.portal.test/a?sid=101", "article", 200, None, ARTICLE_PAGE),
         (2, "https://news.portal.test/b?sid=101", "article", 200, None, NO_TITLE_PAGE),
         (3, "https://news.portal.test/c?sid=101", "article", 404, None, ARTICLE_PAGE),
         (4, "https://news.portal.test/d?sid=101", "article", 200, None, "<html><div")],
        "page_id long, url string, kind string, http_status int, fetched_at timestamp_ntz, html string")
    rows = ar.scrape_articles(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.page_id == 1 and r.article_title == "금리 인상" and r.press == "한빛경제"
    assert r.issue_date == dt.date(2022, 6, 14)
    assert r.article_text == "본문 첫 줄둘째 줄  "


def test_unclosed_container_keeps_following_text():
    parts = html.article_parts(UNCLOSED_PAGE)
    assert parts["body"].endswith("꼬리Copyright ⓒ 한빛경제. All rights reserved. 무단 전재 및 재배포 금지")


def test_links_and_pager():
    assert html.listing_links(LISTING_PAGE) == ["a1", "a2"]
    assert html.pager_last_page(LISTING_PAGE) == 7
    assert html.listing_links("<html><body>nothing</body></html>") == []


def test_listing_pages(spark):
    url = "https://news.portal.test/main/list?mode=LS2D&sid2=230&sid1=105&mid=shm&date=20220614&page=300"
    pages = spark.createDataFrame([(1, url, "listing", 200, None, LISTING_PAGE),
                                   (2, url.replace("page=300", "page=2"), "listing", 200, None, LISTING_PAGE)],
                                  "page_id long, url string, kind string, http_status int, "
                                  "fetched_at timestamp_ntz, html string")
    rows = ar.listing_pages(pages).orderBy("page").collect()
    assert [r.page for r in rows] == list(range(1, 8))
    assert rows[0].list_date == dt.date(2022, 6, 14)
    assert rows[0].list_url.endswith("sid2=230&sid1=105&mid=shm&date=20220614&page=1")


def _python_entities(responses):
    out = []
    for url, ts, text in responses:
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        sentences = (obj.get("return_object") or {}).get("sentence")
        if not isinstance(sentences, list):
            continue
        for si, s in enumerate(sentences):
            for ei, e in enumerate((s or {}).get("NE") or []):
                out.append((url, si, ei, e.get("type"), e.get("text")))
    return sorted(out, key=str)


@pytest.mark.parametrize("tables", table_sets())
def test_flatten_entities_matches_python(spark, tables):
    responses = read_table(spark, tables, "entity_responses")
    got = sorted(((r.article_url, r.sentence_pos, r.entity_pos, r.entity_type, r.entity_text)
                  for r in flatten_entities(responses).collect()), key=str)
    expected = _python_entities([(r.article_url, r.requested_at, r.response) for r in responses.collect()])
    assert got == expected


def test_tag_company_greatest_not_most_frequent(spark):
    def resp(*names):
        return json.dumps({"result": 0, "return_object": {"sentence": [
            {"text": "s", "NE": [{"type": "OGG_ECONOMY", "text": n} for n in names]}, {"text": "t"}]}})

    responses = spark.createDataFrame(
        [("u1", None, resp("Alpha", "Alpha")), ("u1", None, resp("Beta")), ("u2", None, resp()),
         ("u3", None, '{"result": -1'), ("u4", None, resp("Zeta"))],
        "article_url string, requested_at timestamp_ntz, response string")
    articles = spark.createDataFrame([("u1",), ("u2",), ("u3",), (None,)], "url string")
    got = {r.url: r.company for r in tag_company(articles, responses).collect()}
    assert got == {"u1": "Beta", "u2": "", "u3": ""}


def test_label_articles_earliest_text(spark):
    news = spark.createDataFrame(
        [("u1", "late", dt.datetime(2022, 1, 2)), ("u1", "early", dt.datetime(2022, 1, 1)),
         ("u2", "text", dt.datetime(2022, 1, 1)), ("u3", "x", dt.datetime(2022, 1, 1))],
        "url string, article_text string, scraped_at timestamp_ntz")
    tags = spark.createDataFrame([("u1", "Beta"), ("u2", ""), ("u3", "Nobody")], "url string, company string")
    master = spark.createDataFrame([("Beta", 3), ("Beta", 1), ("", 2)], "stock_name string, main_indus_code int")
    got = [(r.url, r.news_text, r.induty_code) for r in ar.label_articles(news, tags, master).collect()]
    assert got == [("u1", "early", 1)]


# ---------------------------------------------------------------- brute force on stored pages

_EMAIL = re.compile(r"[\w._%+-]+@[\w.-]+\.[a-zA-Z]{2,4}")
_REPORTER = re.compile(r"[가-힣]{2,4}\s*기자")
_CORRESPONDENT = re.compile(r"[가-힣]{2,4}\s*특파원")


def _strip_tags(s):
    return html_text.unescape(re.sub(r"<[^>]+>", "", s))


def _regex_article(page):
    """Regex extraction for regularly formed pages; None if a part is missing."""
    body = re.search(r'<div id="newsct_article"[^>]*>(.*?)</div>', page, re.S)
    title = re.search(r"<h2[^>]*>(.*?)</h2>", page, re.S)
    press = re.search(r'<p class="c_text">(.*?)</p>', page, re.S)
    stamp = re.search(r'<span class="media_end_head_info_datestamp_time[^"]*"[^>]*>(.*?)</span>', page, re.S)
    if not (body and title and press and stamp):
        return None
    inner = re.sub(r'<em class="img_desc">.*?</em>', "", body.group(1), flags=re.S)
    inner = re.sub(r"<td>.*?</td>", "", inner, flags=re.S)
    link = re.search(r"<a [^>]*>(.*?)</a>", inner, re.S)
    text = _strip_tags(inner).strip().replace(",", "").replace("\n", "")
    marker = _strip_tags(link.group(1)) if link else ""
    if marker and marker in text:
        text = text[:text.find(marker)]
    for pattern in (_EMAIL, _REPORTER, _CORRESPONDENT):
        text = pattern.sub("", text)
    day = _strip_tags(stamp.group(1))[:10]
    return (_strip_tags(title.group(1)).strip().replace(",", ""), text,
            html_text.unescape(press.group(1))[12:-38], day)


@pytest.mark.parametrize("tables", table_sets())
def test_scrape_matches_regex_extraction(spark, tables):
    pages = read_table(spark, tables, "news_pages").where("kind = 'article' AND http_status = 200")
    expected = {}
    for r in pages.collect():
        parts = _regex_article(r.html)
        if parts is not None:
            expected[r.page_id] = parts
    got = {r.page_id: (r.article_title, r.article_text, r.press, r.issue_date.strftime("%Y.%m.%d"))
           for r in ar.scrape_articles(pages).collect()}
    assert expected and got == expected


@pytest.mark.parametrize("tables", table_sets())
def test_links_and_listing_pages_match_regex(spark, tables):
    pages = read_table(spark, tables, "news_pages").where("kind = 'listing' AND http_status = 200")
    expected_links, expected_last = [], {}
    for r in pages.collect():
        section = r.html.split('class="list_body', 1)[1].split('<div class="paging"', 1)[0] \
            if 'class="list_body' in r.html else ""
        hrefs = re.findall(r'<dt><a href="([^"]*)"', section)
        expected_links += [(r.page_id, i, href) for i, href in enumerate(hrefs, start=1)]
        strong = re.search(r'<div class="paging">.*?<strong>\s*(\d+)\s*</strong>', r.html, re.S)
        if re.search(r"[?&]page=300(&|$)", r.url) and strong:
            key = tuple(re.search(name + r"=([^&]*)", r.url).group(1) for name in ("date", "sid1", "sid2"))
            expected_last[key] = max(expected_last.get(key, 0), int(strong.group(1)))
    got_links = sorted(tuple(r) for r in ar.extract_links(pages).collect())
    assert got_links == sorted(expected_links)
    got_pages = sorted((r.list_date.strftime("%Y%m%d"), r.sid1, r.sid2, r.page)
                       for r in ar.listing_pages(pages).collect())
    expected_pages = sorted((d, s1, s2, p) for (d, s1, s2), last in expected_last.items()
                            for p in range(1, last + 1))
    assert got_pages == expected_pages


@pytest.mark.parametrize("tables", table_sets())
def test_tag_company_matches_python(spark, tables):
    news = read_table(spark, tables, "news_articles")
    responses = read_table(spark, tables, "entity_responses")
    urls = {r.url for r in news.select("url").collect() if r.url is not None}
    best = {}
    for r in responses.collect():
        if r.article_url not in urls:
            continue
        best.setdefault(r.article_url, "")
        for url, _, _, kind, text in _python_entities([(r.article_url, r.requested_at, r.response)]):
            if kind == "OGG_ECONOMY" and text is not None and text > best[url]:
                best[url] = text
    got = {r.url: r.company for r in tag_company(news, responses).collect()}
    assert got == best


@pytest.mark.parametrize("tables", table_sets())
def test_label_articles_matches_python(spark, tables):
    from newsdesk.plans.companies import company_master_job

    news = read_table(spark, tables, "news_articles")
    tags = {r.url: r.company for r in ar.tag_company_job(spark, tables).collect()}
    classes = {}
    for m in company_master_job(spark, tables).collect():
        if m.stock_name is not None:
            classes[m.stock_name] = min(classes.get(m.stock_name, 99), m.main_indus_code)
    texts = {}
    for r in news.collect():
        if r.url is None or r.article_text is None:
            continue
        key = (r.scraped_at, r.article_text)
        if r.url not in texts or key < texts[r.url]:
            texts[r.url] = key
    expected = {(url, texts[url][1], classes[company]) for url, company in tags.items()
                if company != "" and company in classes and url in texts}
    got = {tuple(r) for r in ar.label_articles_job(spark, tables).collect()}
    assert got == expected


def test_scrape_can_keep_commas_and_line_feeds(spark):
    pages = spark.createDataFrame(
        [(1, "https://news.portal.test/a?sid=101", "article", 200, None, ARTICLE_PAGE)],
        "page_id long, url string, kind string, http_status int, fetched_at timestamp_ntz, html string")
    row = ar.scrape_articles(pages, flatten=False).first()
    assert row.article_text.startswith("본문, 첫 줄\n")


def test_deeply_nested_page_keeps_its_body():
    """A made-up page with thousands of unclosed paragraphs."""
    from newsdesk.operators.html import article_parts

    page = ('<h2>T</h2><p class="c_text">P</p><span class="media_end_head_info_datestamp_time">D</span>'
            '<div id="newsct_article">' + "<p>x" * 5000 + '<a href="/">more</a></div>')
    parts = article_parts(page)
    assert parts["body"] == "x" * 5000 + "more" and parts["link_text"] == "more"


def test_a_bad_sentence_leaves_the_others(spark):
    from newsdesk.operators.entities import flatten_entities

    # Made-up response whose second sentence is plain text.
    response = ('{"result":0,"return_object":{"sentence":[{"text":"a","NE":[{"type":"OGG_ECONOMY","text":"A"}]},"oops",'
                '{"text":"b","NE":[{"type":"PS_NAME","text":"B"}]}]}}')
    df = spark.createDataFrame([("u", response)], "article_url string, response string").selectExpr(
        "article_url", "current_timestamp() AS requested_at", "response")
    assert [(r.sentence_pos, r.entity_text) for r in flatten_entities(df).orderBy("sentence_pos").collect()] == [(0, "A"), (2, "B")]


def test_articles_are_sampled_without_moving_their_texts(spark, tmp_path):
    """Made-up articles: some texts come under several URLs, and one URL has many texts."""
    rows = [(f"title {i % 70}", f"https://x/{i % 9 if i % 3 else 0}", f"text {i % 50} " + "long " * (i % 4), "p", dt.date(2022, 6, 1 + i % 5))
            for i in range(400)]
    columns = "article_title string, url string, article_text string, press string, issue_date date"
    articles = spark.createDataFrame(rows, columns)
    for n in (1, 30, 10_000):
        expected = ar.entity_sample(ar.cleanse_articles(articles), n=n, max_chars=20)
        assert sorted(ar.sample_articles(articles, n=n, max_chars=20).collect()) == sorted(expected.collect())

    articles.write.parquet(str(tmp_path / "articles"))
    stored = spark.read.parquet(str(tmp_path / "articles"))
    plan = ar.sample_articles(stored, n=5)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi, BuildRight" in plan
