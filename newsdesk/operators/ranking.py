"""Ranking and top-k within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.session import materialize


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Number every row of each group 1, 2, 3 ... in ``order`` (no gaps)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def rank_whole_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column], parts: int,
                      rank_col: str = "rank") -> DataFrame:
    """Number every row of each group as :func:`rank_within` does, also groups too large for one task.

    The rows are cut into ``parts`` ranges of groups and ``order``, each range
    is numbered by itself, and a group that began in earlier ranges goes on
    from there.  ``order`` must tell the rows of a group apart.
    """
    cut = materialize(df.repartitionByRange(parts, *groups, *order).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(*groups, "_part").agg(F.count("*").alias("_size"))
    # Only the first group of a range can have begun before it, so this has a row per range at most.
    ahead = (sizes.withColumn("_ahead", F.sum("_size").over(before)).where("_ahead IS NOT NULL")
             .select(F.struct("_part", *groups).alias("_place"), "_ahead"))
    numbered = rank_within(cut, [*groups, "_part"], order, rank_col)
    return (numbered.join(F.broadcast(ahead), F.struct("_part", *groups).eqNullSafe(F.col("_place")), "left")
            .withColumn(rank_col, F.col(rank_col) + F.coalesce("_ahead", F.lit(0)))
            .drop("_part", "_place", "_ahead"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``<= k`` in each group.

    ``k`` stays a literal so that Spark plans a ``WindowGroupLimit``: every
    map-side partition keeps only its own top ``k`` per group before the
    shuffle, so a hot group sends at most ``k`` rows per partition.
    """
    return rank_within(df, groups, order, rank_col).where(F.col(rank_col) <= F.lit(k))


def count_desc_name_asc(count_col: str, name_col: str) -> list[Column]:
    """Report order: larger count first, then name in code-point order, nulls last."""
    return [F.col(count_col).desc(), F.col(name_col).asc_nulls_last()]


def rank_of_selected(selected: DataFrame, population: DataFrame, keys: Sequence[str],
                     name_col: str, count_col: str, rank_col: str) -> DataFrame:
    """Rank of a few selected names inside a large population, without sorting it.

    ``selected`` holds ``keys + [name_col, count_col]`` for the names whose rank
    is wanted (a handful per group); ``population`` holds the same columns for
    every name.  The rank is one plus the number of population rows of the
    same group that come first in report order (count descending, then name
    ascending with nulls last).  Each population row is compared only with the
    few selected rows of its group, so a group holding a third of all names is
    spread over every task instead of being sorted by one.  Pass the selected
    side through ``bounded_broadcast`` so that the population isn't shuffled.
    """
    s = selected.select(*[F.col(k).alias(f"_s_{k}") for k in keys],
                        F.col(name_col).alias("_s_name"), F.col(count_col).alias("_s_count"))
    p = population.select(*[F.col(k).alias(f"_p_{k}") for k in keys],
                          F.col(name_col).alias("_p_name"), F.col(count_col).alias("_p_count"))
    same_group = None
    for k in keys:
        cond = F.col(f"_p_{k}").eqNullSafe(F.col(f"_s_{k}"))
        same_group = cond if same_group is None else same_group & cond
    name_first = (F.col("_p_name") < F.col("_s_name")) | (
        F.col("_s_name").isNull() & F.col("_p_name").isNotNull())
    first = (F.col("_p_count") > F.col("_s_count")) | (
        (F.col("_p_count") == F.col("_s_count")) & name_first)
    cols = [*[f"_s_{k}" for k in keys], "_s_name"]
    ahead = (p.join(s, same_group & first, "inner")
              .groupBy(*cols).agg(F.count(F.lit(1)).alias("_ahead"))
              .select(*[F.col(c).alias(f"_a{c}") for c in cols], "_ahead"))
    back = None
    for c in cols:
        cond = F.col(c).eqNullSafe(F.col(f"_a{c}"))
        back = cond if back is None else back & cond
    out = s.join(ahead, back, "left")
    return out.select(*[F.col(f"_s_{k}").alias(k) for k in keys], F.col("_s_name").alias(name_col),
                      (F.coalesce(F.col("_ahead"), F.lit(0)) + 1).cast("int").alias(rank_col))
