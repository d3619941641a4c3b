import datetime as dt
import os

from pyspark.sql import types as T

from newsdesk.schemas import ARTICLES
from newsdesk.sources import files


def test_csv_round_trip_with_dotted_dates(spark, tmp_path):
    path = str(tmp_path / "articles")
    df = spark.createDataFrame([("t", "u", "x", "p", dt.date(2022, 6, 1))], ARTICLES)
    df.write.option("dateFormat", "yyyy.MM.dd").csv(path)
    back = files.read_csv(spark, path, ARTICLES)
    assert back.collect() == df.collect()


def test_delimited_lines_short_line_is_null(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("a,b,c  \nd,e\n", encoding="utf-8")
    rows = files.read_delimited_lines(spark, str(path), ["x", "y", "z"]).collect()
    assert [tuple(r) for r in rows] == [("a", "b", "c"), ("d", "e", None)]


def test_registry_xml_keeps_leading_zeros(spark, tmp_path):
    path = tmp_path / "corp.xml"
    path.write_text("<result><list><corp_code>00126380</corp_code><corp_name>가</corp_name>"
                    "<stock_code>005930</stock_code><modify_date>20220101</modify_date></list>"
                    "<list><corp_code>00000001</corp_code><corp_name>나</corp_name>"
                    "<stock_code> </stock_code><modify_date>20220101</modify_date></list></result>",
                    encoding="utf-8")
    rows = files.read_registry_xml(spark, str(path)).orderBy("corp_code").collect()
    assert [(r.corp_code, r.stock_code) for r in rows][1] == ("00126380", "005930")


def test_partition_rerun_replaces_only_its_partition(spark, tmp_path):
    path = str(tmp_path / "report")
    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("day", T.StringType())])
    files.write_partitioned(spark.createDataFrame([(1, "a"), (2, "b")], schema), path, ["day"])
    files.write_partitioned(spark.createDataFrame([(3, "a")], schema), path, ["day"])
    got = sorted(tuple(r) for r in files.read_partitioned(spark, path, schema).collect())
    assert got == [(2, "b"), (3, "a")]


def test_read_period_prunes_to_one_partition(spark, tmp_path):
    path = str(tmp_path / "monthly")
    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("reg_month", T.StringType())])
    files.write_partitioned(spark.createDataFrame([(1, "2022-05"), (2, "2022-06")], schema), path, ["reg_month"])
    df = files.read_period(spark, path, schema, "reg_month", "2022-06")
    assert [tuple(r) for r in df.collect()] == [(2, "2022-06")]
    assert "PartitionFilters: [isnotnull(reg_month" in df._jdf.queryExecution().executedPlan().toString()


def test_command_line_runner_writes_partitioned_report(spark, sf001, tmp_path):
    from newsdesk.__main__ import available_jobs, main

    assert {"trending_keywords", "company_master", "cleanse_articles"} <= set(available_jobs())
    out = str(tmp_path / "trend")
    main(["trending_keywords", "--tables", sf001, "--as-of", "2022-07-01", "--out", out,
          "--partition-by", "from_date"])
    assert os.listdir(out) and any(name.startswith("from_date=2022-06-30") for name in os.listdir(out))


def test_reports_delivered_once_per_period(spark, sf001, tmp_path):
    from newsdesk.plans import publishing as pu
    from newsdesk.sources.tables import read_table

    root = str(tmp_path / "reports")
    got = {(r.report, r.period): r.n_rows
           for r in pu.publish_reports_files_job(spark, sf001, "2022-06-30", root=root).collect()}
    reports = pu.build_reports(read_table(spark, sf001, "classified_articles"),
                               read_table(spark, sf001, "keyword_articles"),
                               read_table(spark, sf001, "monthly_caps"), "2022-06-30")
    for name, df in reports.items():
        expected = df.count()
        delivered = sum(n for (report, _), n in got.items() if report == name)
        assert delivered == expected, name
    assert ("trend_keyword_list", "2022-06-29") in got and ("industry_corp_list", "2022-06") in got


def test_empty_report_is_delivered_as_no_rows(spark, tiny, tmp_path):
    from newsdesk.plans import publishing as pu

    rows = pu.publish_reports_files_job(spark, tiny, "2022-06-30", root=str(tmp_path / "reports")).collect()
    assert {r.report for r in rows} <= set(pu.REPORT_PERIODS)
    assert all(r.n_rows > 0 for r in rows)
