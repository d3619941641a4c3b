"""Builds packed training sequences from raw documents in four stages.

Toxic documents go first, then those that fail the quality rules; of each
group of near duplicates one document stays, and the rest is packed into
sequences.  Each stage works on all that the stage before it kept, which is
written as Parquet in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newsdesk.llm.near_duplicates import near_duplicates
from newsdesk.llm.packing import pack_documents
from newsdesk.llm.quality import quality_verdicts
from newsdesk.llm.selection import only_kept
from newsdesk.llm.toxicity import train_chain, without_toxic
from newsdesk.session import fresh_dir
from newsdesk.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the labelled ones, doesn't find toxic."""
    return without_toxic(docs, train_chain(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the layout limits and the tokeniser bands of their language."""
    return only_kept(docs, quality_verdicts(docs, spark.read.parquet(table_path(sf_dir, "labels")), fresh_dir(spark, "quality")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return only_kept(docs, near_duplicates(docs, fresh_dir(spark, "sketches")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of text in the training sequences."""
    return pack_documents(docs, fresh_dir(spark, "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        kept, path = stage(spark, docs, sf_dir), os.path.join(folder, str(number))
        kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
