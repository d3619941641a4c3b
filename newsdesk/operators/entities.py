"""Named entities from stored entity-recognition responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.json import json_object
from newsdesk.schemas import ENTITY, ENTITY_PAYLOAD, ENTITY_SENTENCE

COMPANY_ENTITY = "OGG_ECONOMY"


def flatten_entities(responses: DataFrame) -> DataFrame:
    """One row per entity of every sentence of every response.

    Null, unparsable or non-object responses, error responses and sentences
    without an entity list give no rows, without affecting other sentences.
    An element of the list that is no object has neither type nor text.
    """
    parsed = responses.select(
        "article_url", "requested_at",
        json_object("response", ENTITY_PAYLOAD).alias("r"))
    sentences = parsed.select("article_url", "requested_at",
                              F.posexplode("r.return_object.sentence").alias("sentence_pos", "s"))
    entities = sentences.select("article_url", "requested_at", "sentence_pos",
                                F.posexplode(F.from_json("s", ENTITY_SENTENCE)["NE"]).alias("entity_pos", "e"))
    entities = entities.withColumn("e", F.from_json("e", ENTITY))
    return entities.select("article_url", "requested_at", "sentence_pos", "entity_pos",
                           F.col("e.type").alias("entity_type"), F.col("e.text").alias("entity_text"))


def _company_names(responses: DataFrame, entity_type: str) -> DataFrame:
    """``(url, name)`` of every company entity; outer explodes keep URLs
    whose responses hold none (or do not parse), with a null name."""
    parsed = responses.where(F.col("article_url").isNotNull()).select(
        F.col("article_url").alias("url"), json_object("response", ENTITY_PAYLOAD).alias("r"))
    entities = (parsed.select("url", F.explode_outer("r.return_object.sentence").alias("s"))
                .select("url", F.explode_outer(F.from_json("s", ENTITY_SENTENCE)["NE"]).alias("e"))
                .select("url", F.from_json("e", ENTITY).alias("e")))
    return entities.select("url", F.when(F.col("e.type") == entity_type, F.col("e.text")).alias("name"))


def named_companies(responses: DataFrame, entity_type: str = COMPANY_ENTITY) -> DataFrame:
    """``(url, name)``: every company name that any response for the URL holds, once."""
    return _company_names(responses, entity_type).where(F.col("name").isNotNull()).distinct()


def companies_by_url(responses: DataFrame, entity_type: str = COMPANY_ENTITY) -> DataFrame:
    """Greatest entity text of the company type over all responses of each
    URL (code-point order), ``''`` for a URL whose responses name none."""
    best = _company_names(responses, entity_type).groupBy("url").agg(F.max("name").alias("company"))
    return best.select("url", F.coalesce("company", F.lit("")).alias("company"))


def tag_company(articles: DataFrame, responses: DataFrame, entity_type: str = COMPANY_ENTITY) -> DataFrame:
    """The company each article names: the greatest entity text of the company
    type over all responses for its URL (code-point order), or ``''``.

    Only URLs present both among articles and among responses are tagged.
    """
    # Article URLs are deduplicated before the semi-join, so a URL repeated
    # on many rows is collapsed map-side.
    known = articles.select("url").where(F.col("url").isNotNull()).distinct()
    return companies_by_url(responses, entity_type).join(known, "url", "left_semi")
