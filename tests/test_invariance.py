"""Results do not depend on how the input is partitioned."""

import pytest

from newsdesk.operators.entities import tag_company
from newsdesk.plans import articles as ar
from newsdesk.plans import companies as co
from newsdesk.plans import keyword_reports as kr
from newsdesk.plans import models as mo
from newsdesk.sources.tables import read_table

CASES = [
    ("keyword_articles", lambda df: kr.trending_keywords(df, "2022-07-01")),
    ("keyword_articles", lambda df: kr.keyword_change(df, "2022-07-01")),
    ("keyword_articles", lambda df: kr.keyword_history(df, "2022-07-01")),
    ("monthly_caps", lambda df: co.growth_backfill(df)),
    ("news_articles", lambda df: ar.entity_sample(ar.cleansed_from_raw(df), n=300)),
    ("classified_articles", lambda df: mo.keyword_sample(df, n=3)),
    ("training_texts", lambda df: mo.training_split(df)),
]


@pytest.mark.parametrize("table,job", CASES, ids=[f"{t}-{i}" for i, (t, _) in enumerate(CASES)])
def test_repartitioning_changes_nothing(spark, sf001, table, job):
    df = read_table(spark, sf001, table)
    a, b = job(df), job(df.repartition(11))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tags_independent_of_partitioning(spark, sf001):
    news, resp = read_table(spark, sf001, "news_articles"), read_table(spark, sf001, "entity_responses")
    a, b = tag_company(news, resp), tag_company(news.repartition(5), resp.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
