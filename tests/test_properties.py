"""Property tests of the custom operators against brute-force Python."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsdesk.functions.numeric import growth_rate
from newsdesk.operators.joins import latest_on_or_before
from newsdesk.operators.ranking import rank_of_selected
from newsdesk.operators.sampling import mark_training_rows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.date(2021, 1, 1)


@SETTINGS
@given(st.lists(st.integers(0, 400), max_size=30), st.lists(st.integers(0, 400), min_size=1, max_size=30))
def test_latest_on_or_before(spark, events, days):
    ev = [BASE + dt.timedelta(days=i) for i in events]
    ds = [BASE + dt.timedelta(days=i) for i in days]
    e = spark.createDataFrame([(d,) for d in ev] or [(None,)], "session_date date")
    d = spark.createDataFrame([(x,) for x in ds], "day date")
    got = {r.day: r.last for r in latest_on_or_before(d, "day", e, "session_date", "last").collect()}
    expected = {x: max((s for s in ev if s <= x), default=None) for x in ds}
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**13), st.integers(0, 10**13)), min_size=1, max_size=20))
def test_growth_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame([(float(c), float(p)) for c, p in pairs], "c double, p double")
    got = [r.g for r in df.select(growth_rate("c", "p").alias("g")).collect()]
    for (c, p), g in zip(pairs, got):
        if p == 0:
            assert g is None
            continue
        q = (Decimal(c) - Decimal(p)) * 100 / Decimal(p)
        exact = (Decimal(abs(c - p)) * 100 / Decimal(p))
        r = exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        expected = float(r if q >= 0 else -r)
        assert g == expected


names = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e", "가", "나"]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), names, st.integers(1, 4)), min_size=1, max_size=25,
                unique_by=lambda t: (t[0], t[1])))
def test_rank_of_selected_equals_full_ranking(spark, rows):
    pop = spark.createDataFrame(rows, "g string, name string, n long")
    pdf = pd.DataFrame(rows, columns=["g", "name", "n"])
    full = {}
    for g, part in pdf.groupby("g"):
        ordered = sorted(part.itertuples(index=False), key=lambda r: (-r.n, r.name is None, r.name or ""))
        for i, r in enumerate(ordered, start=1):
            full[(g, r.name)] = i
    got = {(r.g, r.name): r.rank for r in rank_of_selected(pop, pop, ["g"], "name", "n", "rank").collect()}
    assert got == full


@SETTINGS
@given(st.lists(st.tuples(st.text(alphabet="abc가나", max_size=3), st.integers(0, 3)), max_size=40),
       st.sampled_from([0.5, 0.8, 0.9]))
def test_bucketed_split_equals_sorted_cut(spark, rows, fraction):
    import hashlib

    df = spark.createDataFrame(rows or [("z", 0)], "t string, c int")
    rows = rows or [("z", 0)]
    got = sorted(tuple(r) for r in mark_training_rows(df, "c", "t", fraction, hex_digits=1)
                 .where("in_training").select("t", "c").collect())
    expected = []
    for c in {c for _, c in rows}:
        members = sorted((hashlib.md5(f"0:{t}".encode()).hexdigest(), t) for t, k in rows if k == c)
        cut = int(Decimal(len(members)) * Decimal(str(fraction)))
        expected += [(t, c) for _, t in members[:cut]]
    assert got == sorted(expected)


text = st.text(alphabet=st.sampled_from(list("가나다라마 기자특파원@._-abcXYZ1\t ")), max_size=40)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.text(alphabet="abcde", min_size=1, max_size=3),
                          st.integers(0, 2)), max_size=60),
       st.integers(1, 12), st.sampled_from([1, 2]))
def test_bucketed_sample_equals_sorted_cut(spark, rows, n, digits):
    import hashlib

    from newsdesk.operators.sampling import sample_per_group

    data = rows or [("g1", "a", 0)]
    df = spark.createDataFrame(data, "g string, k string, t int")
    got = sorted((r.g or "", r.k, r.t) for r in
                 sample_per_group(df, ["g"], "k", n, tiebreak=["t"], hex_digits=digits).collect())
    expected = []
    for g in {r[0] for r in data}:
        members = sorted((hashlib.md5(f"0:{k}".encode()).hexdigest(), k, t) for gg, k, t in data if gg == g)
        expected += [(g or "", k, t) for _, k, t in members[:n]]
    assert got == sorted(expected)


article_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.sampled_from(["a", "[부고] b", "c [날씨]", "d"])),
    st.sampled_from(["u1", "u2", "u3", None]),
    st.one_of(st.none(), st.sampled_from(["x", "y", ""])),
    st.sampled_from(["p", "건강누리신문", None]),
    st.sampled_from(["2022.06.01", "2022.06.02", "2022.02.30", "bad", None])), max_size=25)


@SETTINGS
@given(article_rows)
def test_cleansing_is_idempotent_on_random_rows(spark, rows):
    from newsdesk.plans.articles import cleanse_articles, type_articles

    raw = spark.createDataFrame([(*r, "f", None) for r in rows] or [(None, None, None, None, None, "f", None)],
                                "article_title string, url string, article_text string, press string, "
                                "issue_date string, src_file string, scraped_at timestamp_ntz")
    once = cleanse_articles(type_articles(raw))
    twice = cleanse_articles(once)
    a, b = sorted(tuple(r) for r in once.collect()), sorted(tuple(r) for r in twice.collect())
    assert a == b
    assert len({(r[0], r[2]) for r in a}) == len(a)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["i1", "i2", None]), st.sampled_from(["k1", "k2", "k3", None]),
                          st.integers(0, 500)), max_size=40))
def test_history_has_pairs_times_months_rows(spark, rows):
    from newsdesk.plans import keyword_reports as kr

    base = dt.date(2021, 8, 1)
    kw = spark.createDataFrame([(i, k, base + dt.timedelta(days=d)) for i, k, d in rows] or [(None, None, None)],
                               "industry_name string, keyword string, issue_date date")
    pairs = kr.trending_keywords(kw, "2022-07-01").count()
    assert kr.keyword_history(kw, "2022-07-01").count() == pairs * 12


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["i1", None]), st.sampled_from(["k1", "k2", "k3"]),
                          st.integers(0, 120)), min_size=1, max_size=40),
       st.integers(0, 90))
def test_trending_backfill_equals_single_runs(spark, rows, offset):
    from newsdesk.plans import keyword_reports as kr

    base = dt.date(2021, 12, 20)
    kw = spark.createDataFrame([(i, k, base + dt.timedelta(days=d)) for i, k, d in rows],
                               "industry_name string, keyword string, issue_date date")
    first = dt.date(2022, 1, 1) + dt.timedelta(days=offset)
    last = first + dt.timedelta(days=3)
    back = kr.trending_backfill(kw, first, last, k=2)
    singles = None
    for i in range(4):
        one = kr.trending_keywords(kw, first + dt.timedelta(days=i), k=2)
        singles = one if singles is None else singles.unionByName(one)
    assert sorted((tuple(r) for r in back.collect()), key=repr) == \
        sorted((tuple(r) for r in singles.collect()), key=repr)
