import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsdesk.operators.ranking import rank_whole_groups, rank_within
from newsdesk.plans import keyword_reports as kr
from newsdesk.plans import sql_statement
from tests.conftest import table_sets
from tests.duckdb_check import assert_matches

KEYWORD_DAY = {"as_of": "2022-07-01"}

CASES = [
    ("trending_keywords", kr.trending_keywords_job, KEYWORD_DAY),
    ("keyword_history", kr.keyword_history_job, KEYWORD_DAY),
    ("monthly_keyword_rank", kr.monthly_keyword_rank_job, KEYWORD_DAY),
    ("keyword_change", kr.keyword_change_job, KEYWORD_DAY),
    ("monthly_keyword_counts", kr.monthly_keyword_counts_job, {}),
    ("keyword_positions", kr.keyword_positions_job, {}),
    ("trending_backfill", kr.trending_backfill_job, {}),
    ("keyword_history_backfill", kr.keyword_history_backfill_job, {}),
    ("monthly_rank_backfill", kr.monthly_rank_backfill_job, {}),
    ("keyword_change_backfill", kr.keyword_change_backfill_job, {}),
]


@pytest.mark.parametrize("tables", table_sets())
@pytest.mark.parametrize("name,job,params", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, tables, name, job, params):
    assert_matches(job(spark, tables), tables, sql_statement(name, **params))


def _worked_example(spark):
    """One industry, four keywords over four days around the 2022-07-01 report."""
    counts = {
        "rate": {"2022-05-31": 1, "2022-06-01": 2, "2022-06-30": 1},
        "bank": {"2022-05-31": 3, "2022-06-01": 1, "2022-06-30": 1},
        "coin": {"2022-06-30": 2, "2022-07-01": 5},
        "loan": {"2022-05-31": 2},
    }
    rows = [("금융업", k, dt.date.fromisoformat(d))
            for k, days in counts.items() for d, n in days.items() for _ in range(n)]
    return spark.createDataFrame(rows, "industry_name string, keyword string, issue_date date")


def test_worked_example(spark):
    kw = _worked_example(spark)
    trend = {r.keyword: (r.keyword_count, r.trend_rank, r.from_date)
             for r in kr.trending_keywords(kw, "2022-07-01").collect()}
    assert trend == {"rate": (3, 1, "2022-06-30"), "bank": (2, 2, "2022-06-30"), "coin": (2, 3, "2022-06-30")}
    change = {r.keyword: (r.increment, r.change_rank, r.month_rank, r.reg_month)
              for r in kr.keyword_change(kw, "2022-07-01").collect()}
    assert change == {"rate": (2, 2, 1, "2022-06"), "bank": (-1, -1, 2, "2022-06"),
                      "coin": (2, -3, 3, "2022-06")}
    history = kr.keyword_history(kw, "2022-07-01").collect()
    assert len(history) == 3 * 12
    assert sum(r.keyword_count for r in history) == 11
    assert sum(1 for r in history if r.keyword_count) == 5


def test_nulls_are_groups_and_none_ranks(spark):
    rows = [(None, "a", dt.date(2022, 6, 3)), (None, "a", dt.date(2022, 6, 4)), ("금융업", None, dt.date(2022, 6, 5)),
            ("금융업", "none", dt.date(2022, 6, 5)), ("금융업", "none", dt.date(2022, 6, 6)),
            ("금융업", "AI", dt.date(2022, 6, 6)), ("금융업", "ai", dt.date(2022, 6, 6))]
    kw = spark.createDataFrame(rows, "industry_name string, keyword string, issue_date date")
    got = sorted((r.industry_name or "", r.keyword or "~", r.keyword_count, r.trend_rank)
                 for r in kr.trending_keywords(kw, "2022-07-01").collect())
    assert got == [("", "a", 2, 1), ("금융업", "AI", 1, 2), ("금융업", "ai", 1, 3),
                   ("금융업", "none", 2, 1), ("금융업", "~", 1, 4)]


def test_ranks_run_without_gaps(spark, sf001):
    df = kr.trending_backfill_job(spark, sf001)
    bad = (df.groupBy("from_date", "industry_name")
           .agg(F.count(F.lit(1)).alias("n"), F.max("trend_rank").alias("top"), F.min("trend_rank").alias("low"))
           .where((F.col("n") != F.col("top")) | (F.col("low") != 1)))
    assert bad.count() == 0


def test_history_law(spark, sf001):
    pairs = kr.trending_keywords_job(spark, sf001).count()
    assert kr.keyword_history_job(spark, sf001).count() == pairs * 12


@pytest.mark.parametrize("as_of", ["2021-02-01", "2021-03-31", "2022-03-01", "2022-03-31", "2023-01-01"])
def test_backfill_day_equals_single_run(spark, sf001, as_of):
    one = kr.trending_keywords_job(spark, sf001, as_of)
    from_date = (dt.date.fromisoformat(as_of) - dt.timedelta(days=1)).isoformat()
    back = kr.trending_backfill_job(spark, sf001).where(F.col("from_date") == from_date)
    assert one.count() > 0
    assert one.exceptAll(back).count() == 0 and back.exceptAll(one).count() == 0


def test_counts_sum_to_dated_rows(spark, sf001):
    from newsdesk.sources.tables import read_table

    dated = read_table(spark, sf001, "keyword_articles").where(F.col("issue_date").isNotNull()).count()
    total = kr.monthly_keyword_counts_job(spark, sf001).agg(F.sum("keyword_count")).first()[0]
    assert total == dated


def test_approx_distinct_within_bounds(spark, sf001):
    from newsdesk.sources.tables import read_table

    est = kr.approx_distinct_keywords_job(spark, sf001)
    kw = read_table(spark, sf001, "keyword_articles").where(
        F.col("issue_date").isNotNull() & F.col("keyword").isNotNull())
    exact = kw.groupBy("industry_name", F.date_format("issue_date", "yyyy-MM").alias("reg_month")).agg(
        F.countDistinct("keyword").alias("exact"))
    joined = est.join(exact, [est.industry_name.eqNullSafe(exact.industry_name),
                              est.reg_month == exact.reg_month], "full")
    rows = joined.select("distinct_keywords", "exact").collect()
    assert rows and all(r.distinct_keywords is not None and r.exact is not None for r in rows)
    for r in rows:
        if r.exact < 100:
            assert r.distinct_keywords == r.exact
        else:
            assert abs(r.distinct_keywords - r.exact) <= 0.05 * r.exact


def test_plan_prunes_columns_pushes_dates_and_limits_early(spark, sf001):
    plan = kr.trending_keywords_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "issue_date" in plan and "PushedFilters" in plan
    assert "GreaterThanOrEqual(issue_date" in plan
    assert "article_text" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_missing_months_and_keyword_lists(spark):
    from newsdesk.operators.periods import keywords_by_industry, missing_months, month_grid

    keys = spark.createDataFrame([("a", dt.date(2022, 1, 15), dt.date(2022, 4, 2))],
                                 "k string, first date, last date")
    grid = month_grid(keys, "first", "last")
    observed = spark.createDataFrame([(dt.date(2022, 2, 1),), (dt.date(2022, 9, 1),)], "month date")
    assert sorted(r.month for r in missing_months(grid, observed).collect()) == [
        dt.date(2022, 1, 1), dt.date(2022, 3, 1), dt.date(2022, 4, 1)]
    trend = spark.createDataFrame([("금융업", "b"), ("금융업", "a"), ("건설업", "c")],
                                  "industry_name string, keyword string")
    got = {r.industry_name: r.keywords for r in keywords_by_industry(trend).collect()}
    assert got == {"금융업": ["a", "b"], "건설업": ["c"]}


@pytest.mark.parametrize("as_of", ["2021-02-01", "2022-03-01", "2023-01-01"])
def test_monthly_backfills_equal_single_runs(spark, sf001, as_of):
    month = (dt.date.fromisoformat(as_of) - dt.timedelta(days=1)).strftime("%Y-%m")
    pairs = [(kr.monthly_keyword_rank_job(spark, sf001, as_of), kr.monthly_rank_backfill_job(spark, sf001))]
    if as_of != "2021-02-01":
        pairs.append((kr.keyword_change_job(spark, sf001, as_of), kr.keyword_change_backfill_job(spark, sf001)))
    for single, back in pairs:
        back = back.where(F.col("reg_month") == month)
        assert single.count() > 0
        assert single.exceptAll(back).count() == 0 and back.exceptAll(single).count() == 0


def test_positions_in_a_group_with_half_of_all_rows(spark):
    rows = [("hot", i % 97, i) for i in range(3000)] + [(None if i % 5 == 0 else f"g{i % 5}", i % 11, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, n int, id int")
    order = [F.col("n").desc(), F.col("id").asc()]
    got = rank_whole_groups(df, ["grp"], order, 8)
    assert sorted(got.collect(), key=str) == sorted(rank_within(df, ["grp"], order).collect(), key=str)
    assert rank_whole_groups(df.limit(0), ["grp"], order, 8).count() == 0
