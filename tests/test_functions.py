import datetime as dt

from pyspark.sql import functions as F

from newsdesk.functions.dates import add_months, parse_dotted_day
from newsdesk.plans.keyword_reports import approx_distinct_keywords


def test_strict_dotted_dates(spark):
    values = ["2022.06.15", "2022-06-15", "2022.06.15 ", " 2022.06.15", "NaN", "", None, "2022.13.01",
              "2022.02.30", "2024.02.29", "22.06.15", "2022.6.15"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_dotted_day("s").alias("d")).collect()]
    assert got == [dt.date(2022, 6, 15), None, None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None, None]


def test_month_arithmetic_clamps():
    assert add_months(dt.date(2022, 3, 31), -1) == dt.date(2022, 2, 28)
    assert add_months(dt.date(2024, 3, 31), -1) == dt.date(2024, 2, 29)
    assert add_months(dt.date(2022, 1, 15), -12) == dt.date(2021, 1, 15)


def test_sketch_is_exact_below_one_hundred(spark):
    rows = []
    for size in (1, 2, 7, 31, 64, 99, 150, 400):
        rows += [("금융업", dt.date(2022, 1 + (size % 12), 1), f"k{size}-{i}") for i in range(size)]
        rows += [("금융업", dt.date(2022, 1 + (size % 12), 1), f"k{size}-0")]
    df = spark.createDataFrame(rows, "industry_name string, issue_date date, keyword string")
    exact = df.groupBy(F.date_format("issue_date", "yyyy-MM").alias("reg_month")).agg(
        F.countDistinct("keyword").alias("n"))
    got = approx_distinct_keywords(df).join(exact, "reg_month").collect()
    assert got
    for r in got:
        if r.n < 100:
            assert r.distinct_keywords == r.n
        else:
            assert abs(r.distinct_keywords - r.n) <= 0.05 * r.n


def test_json_object_is_strict(spark):
    import json

    from newsdesk.functions.json import json_object
    from newsdesk.schemas import PROFILE_PAYLOAD

    # Made-up payloads: valid, padded, truncated, trailing text, two objects,
    # an array, a scalar, a trailing comma and an explicit null.
    cases = ['{"status":"000","stock_name":"A"}', '\n {"status":"000","stock_name":"B"} ',
             '{"status":"000","stock_name":"C"', '{"status":"000","stock_name":"D"} junk',
             '{"status":"000"}{"stock_name":"E"}', '[{"status":"000","stock_name":"F"}]', '"000"',
             '{"status":"000","stock_name":"G",}', '{"status":"000","stock_name":null}', None]
    df = spark.createDataFrame([(c,) for c in cases], "payload string")
    got = [r.p for r in df.select(json_object("payload", PROFILE_PAYLOAD).alias("p")).collect()]
    for text, parsed in zip(cases, got):
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            assert parsed is not None and parsed.stock_name == obj.get("stock_name"), text
        else:
            assert parsed is None, text
