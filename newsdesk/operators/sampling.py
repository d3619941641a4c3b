"""Repeatable sampling and splitting.

Rows are ordered by a hash of ``seed:key`` (see
:func:`newsdesk.functions.hashing.sample_hash`), so the chosen rows do not
depend on partitioning or on the order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.functions.hashing import sample_hash
from newsdesk.operators.joins import bounded_broadcast
from newsdesk.operators.ranking import top_k_per_group
from newsdesk.session import materialize


def sample_exact(df: DataFrame, key: str, n: int, seed: str = "0",
                 tiebreak: Sequence[str] = (), hex_digits: int = 4) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: the smallest hashes of ``key``."""
    return sample_per_group(df, [], key, n, seed, tiebreak, hex_digits)


def sample_per_group(df: DataFrame, groups: Sequence[str], key: str, n: int, seed: str = "0",
                     tiebreak: Sequence[str] = (), hex_digits: int = 4) -> DataFrame:
    """``min(n, group size)`` rows of every group with the smallest hashes
    (ties by ``key`` then ``tiebreak``).

    Rows are first counted per group and hash bucket (the leading
    ``hex_digits`` hex digits of the hash, with partial aggregation); only
    buckets that start before the group's ``n``-th row can hold sampled rows,
    so every other row is dropped by a semi-join before the exact top-n.
    A group holding a third of all rows thus sends about ``n`` plus one
    bucket's share of its rows to the final ranking, instead of ``n`` rows
    from every input partition.
    """
    rows = (df.withColumn("_h", sample_hash(key, seed))
            .withColumn("_b", F.conv(F.substring("_h", 1, hex_digits), 16, 10).cast("long")))
    sizes = rows.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    needed = (sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .where(F.col("_before") < F.lit(n))
              .select(*[F.col(g).alias(f"_g_{g}") for g in groups], F.col("_b").alias("_g_b")))
    cond = F.col("_b") == F.col("_g_b")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    candidates = rows.join(needed, cond, "left_semi")
    order = [F.col("_h"), F.col(key), *[F.col(c) for c in tiebreak]]
    if groups:
        ranked = top_k_per_group(candidates, groups, order, n, "_r").drop("_r")
    else:
        ranked = candidates.orderBy(*order).limit(n)
    return ranked.drop("_h", "_b")


def mark_training_rows(df: DataFrame, label: str, key: str, fraction: float = 0.8, seed: str = "0",
                       hex_digits: int = 4, copies_per_task: int = 100_000) -> DataFrame:
    """``label``, ``key`` and ``in_training``: true for the first
    ``floor(n_c * fraction)`` rows of each class ``c`` in (hash of
    ``seed:key``, ``key``) order.

    A class is cut into ``16 ** hex_digits`` buckets by the leading digits of
    the hash.  Their sizes, a small table, tell which buckets lie wholly
    before or after the cut; their rows are marked where they are read.  Only
    the one bucket per class that holds the cut is sorted, by distinct keys
    with their number of copies.  Copies are interchangeable, so they are
    written out again from that number, ``copies_per_task`` at a time.
    """
    rows = df.select(label, key, sample_hash(key, seed).alias("_h")).withColumn(
        "_b", F.conv(F.substring("_h", 1, hex_digits), 16, 10).cast("int"))
    sizes = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cut = F.floor(F.sum("_size").over(Window.partitionBy(label)) * F.lit(Decimal(str(fraction)))).cast("long")
    buckets = materialize(sizes.select(
        label, "_b", "_size", (cut - F.coalesce(F.sum("_size").over(before), F.lit(0))).alias("_take")))

    split_bucket = (F.col("_take") > 0) & (F.col("_take") < F.col("_size"))
    whole = rows.join(bounded_broadcast(buckets.where(~split_bucket)), [label, "_b"])
    whole = whole.select(label, key, (F.col("_take") > 0).alias("in_training"))

    # At most one bucket per class.
    texts = (rows.join(bounded_broadcast(buckets.where(split_bucket)), [label, "_b"])
             .groupBy(label, "_h", key, "_take").agg(F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy(label).orderBy("_h", key).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_take") - F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    shares = texts.withColumn("_train", F.least(F.greatest(left, F.lit(0)), F.col("_n"))).select(
        label, key, F.inline(F.array(F.struct(F.lit(True).alias("in_training"), F.col("_train").alias("_n")),
                                     F.struct(F.lit(False).alias("in_training"), (F.col("_n") - F.col("_train")).alias("_n")))))
    parts = (shares.where(F.col("_n") > 0)
             .withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(copies_per_task))))
             .hint("rebalance"))
    copies = F.array_repeat(F.lit(0), F.least(F.col("_n") - F.col("_from"), F.lit(copies_per_task)).cast("int"))
    return whole.unionByName(parts.select(label, key, "in_training", F.explode(copies)).drop("col"))
