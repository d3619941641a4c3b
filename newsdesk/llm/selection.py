"""Applies a verdict on document numbers to the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.operators.joins import bounded_broadcast
from newsdesk.session import materialize


def only_kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` no row of ``verdicts(doc_id, kept)`` rejects.

    Rows without a number stay, since no verdict can name them.  The texts are
    shuffled only if more documents are rejected than fit a broadcast.
    """
    rejected = materialize(verdicts.where(~F.col("kept")).select(F.col("doc_id").alias("_rejected")).distinct())
    return docs.join(bounded_broadcast(rejected), F.col("doc_id") == F.col("_rejected"), "left_anti")
