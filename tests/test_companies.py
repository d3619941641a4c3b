import datetime as dt

import pytest

from newsdesk.functions.codes import industry_class, pad_code
from newsdesk.plans import companies as co

DAY = "2022-06-30"
CASES = [
    ("listed_only", co.listed_only_job, None),
    ("parse_profiles", co.parse_profiles_job, None),
    ("company_master", co.company_master_job, None),
    ("name_frequencies", co.name_frequencies_job, None),
    ("last_trading_day", co.last_trading_day_job, None),
    ("month_end_sessions", co.month_end_sessions_job, None),
    ("market_cap_snapshot", co.market_cap_snapshot_job, DAY),
    ("market_cap_history", co.market_cap_history_job, None),
    ("largest_companies", co.largest_companies_job, DAY),
    ("growth_companies", co.growth_companies_job, DAY),
    ("largest_backfill", co.largest_backfill_job, None),
    ("growth_backfill", co.growth_backfill_job, None),
    ("largest_from_quotes", co.largest_from_quotes_job, DAY),
    ("growth_from_quotes", co.growth_from_quotes_job, DAY),
]


def test_worked_example_rankings(spark):
    caps = [("A", "금융업", 100.0, "2022-05"), ("A", "금융업", 150.0, "2022-06"),
            ("B", "금융업", 300.0, "2022-05"), ("B", "금융업", 200.0, "2022-06"),
            ("C", "금융업", 500.0, "2022-06"),
            ("D", "금융업", 0.0, "2022-05"), ("D", "금융업", 10.0, "2022-06"),
            ("E", "금융업", 100000.0, "2022-05"), ("E", "금융업", 101005.0, "2022-06"),
            ("F", "금융업", 70.0, "2022-05"),
            ("G", "기타", 1.0, "2022-05"), ("G", "기타", 900.0, "2022-06"),
            ("E", "금융업", 101005.0, "2022-06")]
    df = spark.createDataFrame(caps, "corp_name string, industry_name string, market_cap double, reg_month string")
    largest = {r.corp_name: r.corp_rank for r in co.largest_companies(df, DAY).collect()}
    assert largest == {"E": 1, "C": 2, "B": 3, "A": 4, "D": 5}
    growth = {r.corp_name: (r.growth_rate, r.corp_rank) for r in co.growth_companies(df, DAY).collect()}
    assert growth == {"A": (50.0, 1), "E": (1.01, 2), "B": (-33.33, 3), "C": (None, 4), "D": (None, 5)}


def test_code_rules(spark):
    df = spark.createDataFrame([("64121",), ("264",), ("01110",), (None,), ("20",), ("1234567",)], "c string")
    got = [(r.k, r.p) for r in df.select(industry_class("c").alias("k"), pad_code("c").alias("p")).collect()]
    assert got == [(0, "064121"), (1, "000264"), (7, "001110"), (7, None), (3, "000020"), (4, "1234567")]


def test_listed_only_blank_codes(spark):
    reg = spark.createDataFrame([("1", "a", " ", "x"), ("2", "b", "", "x"), ("3", "c", None, "x"),
                                 ("4", "d", "000020", "x")],
                                "corp_code string, corp_name string, stock_code string, modify_date string")
    assert [r.corp_code for r in co.listed_only(reg).collect()] == ["4"]


def test_last_trading_day_crosses_weekend(spark):
    sessions = spark.createDataFrame([(dt.date(2022, 7, 29), "KRX"), (dt.date(2022, 8, 1), "KRX")],
                                     "session_date date, market string")
    got = {r.day: r.last_session for r in
           co.last_trading_day(sessions, dt.date(2022, 7, 28), dt.date(2022, 8, 2)).collect()}
    assert got[dt.date(2022, 7, 28)] is None
    assert got[dt.date(2022, 7, 31)] == dt.date(2022, 7, 29)
    assert got[dt.date(2022, 8, 1)] == dt.date(2022, 8, 1)
    assert got[dt.date(2022, 8, 2)] == dt.date(2022, 8, 1)


def test_month_without_session_takes_earlier_month(spark):
    sessions = spark.createDataFrame([(dt.date(2021, 1, 29), "KRX"), (dt.date(2021, 3, 2), "KRX")],
                                     "session_date date, market string")
    got = {r.reg_month: r.last_session for r in
           co.month_end_sessions(sessions, dt.date(2020, 12, 1), dt.date(2021, 3, 1)).collect()}
    assert got == {"2020-12": None, "2021-01": dt.date(2021, 1, 29), "2021-02": dt.date(2021, 1, 29),
                   "2021-03": dt.date(2021, 3, 2)}


def test_history_month_equals_snapshot(spark, sf001):
    from pyspark.sql import functions as F

    one = co.market_cap_snapshot_job(spark, sf001, "2022-03-31")
    hist = co.market_cap_history_job(spark, sf001).where(F.col("reg_month") == "2022-03")
    assert one.exceptAll(hist).count() == 0 and hist.exceptAll(one).count() == 0


def test_excluded_codes_are_padded(spark):
    reg = spark.createDataFrame([("00000123", "a", "000020", "x"), ("00000124", "b", "000030", "x")],
                                "corp_code string, corp_name string, stock_code string, modify_date string")
    prof = spark.createDataFrame(
        [("00000123", dt.datetime(2022, 1, 1), '{"status": "000", "stock_name": "A", "stock_code": "20"}'),
         ("00000124", dt.datetime(2022, 1, 1), '{"status": "000", "stock_name": "B", "stock_code": "30"}')],
        "corp_code string, fetched_at timestamp_ntz, payload string")
    got = [r.corp_code for r in co.company_master(reg, prof, excluded=["123"]).collect()]
    assert got == ["00000124"]


@pytest.mark.parametrize("month", ["2021-02", "2022-06", "2022-12"])
def test_company_backfills_equal_single_months(spark, sf001, month):
    from pyspark.sql import functions as F

    day = dt.date.fromisoformat(month + "-15")
    for single, back in [(co.largest_companies_job(spark, sf001, day), co.largest_backfill_job(spark, sf001)),
                         (co.growth_companies_job(spark, sf001, day), co.growth_backfill_job(spark, sf001))]:
        back = back.where(F.col("reg_month") == month)
        assert single.count() > 0
        assert single.exceptAll(back).count() == 0 and back.exceptAll(single).count() == 0
