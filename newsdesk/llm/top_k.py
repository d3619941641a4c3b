"""Exact nearest vectors by inner product, with a uniform threshold.

A score is the sum of partial scores over slices of the vectors, one list per
slice.  The search takes three phases.  First, every task takes the best
entries of each of its lists, and the ``k``-th best of the scores gathered
from all tasks becomes a query's cutoff.  The cutoff then goes to all tasks:
an entry can only reach it if one of its partial scores reaches the cutoff
divided by the number of lists.  Each task goes through its lists one by one
and collects the entries that did so or still may; the lengths of the slices to
come bound what these can add.  Last, once few entries are left, the remaining
partial scores are computed for them alone, which makes their scores exact.

Queries are taken in blocks of bounded size, each against all vectors.  A
block's result is written before the next block is read, so only one block is
held at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.session import fresh_dir
from newsdesk.sources.tables import table_path

K = 10
SCALE = 1024
LISTS = 8
QUERY_BLOCK = 4096
CELLS = 1 << 21  # scores held at once by a task
FEW = 4  # one entry in so many is left: they are resolved one by one
RESULT = "query_id long, vec_id long, score long"


def scaled(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, v)`` with whole components ``floor(scale * x)``.

    Vectors that are null or empty, or hold a null, NaN or infinite component, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where((F.size("embedding") > 0) & usable & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long"),
                    F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("v")))


def _blocks(batches, queries: int):
    """``(ids, matrix)`` of vectors of one length at a time."""
    rows = max(1, CELLS // max(queries, 1))
    for batch in batches:
        sizes = np.diff(np.asarray(batch.column(1).offsets))
        for n in np.unique(sizes).tolist():
            same = batch.filter(pa.array(sizes == n))
            for start in range(0, len(same), rows):
                part = same.slice(start, rows)
                yield np.asarray(part.column(0)), np.asarray(part.column(1).flatten()).reshape(-1, n)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Whole inner products; floating-point units do them if they can't round."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < 1 << 53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def _slices(n: int) -> list[slice]:
    cuts = np.linspace(0, n, min(LISTS, n) + 1).astype(int)
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector, rounded up."""
    return np.sqrt(np.square(vectors.astype(np.float64)).sum(axis=1)) * (1 + 1e-9)


def reaching(queries: np.ndarray, vectors: np.ndarray, cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """``(query, vector, score)`` of all pairs that reach their query's cutoff, and how many partial scores that took."""
    lists = _slices(queries.shape[1])
    least = -(-cutoffs // len(lists))[:, None]  # the uniform threshold, rounded up
    known, seen, computed = np.zeros((len(queries), len(vectors)), np.int64), False, 0
    while lists:
        s = lists.pop(0)
        one = _products(queries[:, s], vectors[:, s])
        known, seen, computed = known + one, seen | (one >= least), computed + one.size
        more = np.outer(_lengths(queries[:, s.stop:]), _lengths(vectors[:, s.stop:]))
        collected = (seen | (more >= least)) & (known - cutoffs[:, None] >= -more)
        if np.count_nonzero(collected) * FEW <= collected.size:
            break
    q, v = np.nonzero(collected)
    score = known[q, v]
    for s in lists:
        rows = max(1, CELLS // (s.stop - s.start))
        for i in range(0, len(q), rows):
            part = slice(i, i + rows)
            score[part] += np.einsum("ij,ij->i", queries[q[part], s], vectors[v[part], s])
        computed += len(q)
        may = score - cutoffs[q] >= -_lengths(queries[:, s.stop:])[q] * _lengths(vectors[:, s.stop:])[v]
        q, v, score = q[may], v[may], score[may]
    return q, v, score, computed


class Best:
    """The ``k`` best ``(score, vec_id)`` of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.query = k, np.zeros(0, np.int64)
        self.score, self.id = self.query.copy(), self.query.copy()

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.k
        self.query, self.score, self.id = query[keep], score[keep], ids[keep]


def _search(vectors: DataFrame, ids: np.ndarray, groups: dict, k: int, cutoffs: np.ndarray | None) -> DataFrame:
    """The best entries of each task: of the lists' heads, or of all that may reach the cutoffs."""

    def run(batches):
        best = Best(len(ids), k)
        for own, matrix in _blocks(batches, len(ids)):
            where, queries = groups.get(matrix.shape[1], (ids[:0], None))
            if not len(where):
                continue
            other = ids[where][:, None] != own[None, :]
            if cutoffs is None:
                lists = [_products(queries[:, s], matrix[:, s]) for s in _slices(matrix.shape[1])]
                chosen = np.zeros(other.shape, bool)
                for one in lists:
                    # One more than k, since the query itself may be among them.
                    head = np.argpartition(-one, min(k, one.shape[1] - 1), axis=1)[:, :k + 1]
                    np.put_along_axis(chosen, head, True, axis=1)
                q, v = np.nonzero(chosen & other)
                score = sum(one[q, v] for one in lists)
            else:
                q, v, score, _ = reaching(queries, matrix, cutoffs[where])
                apart = other[q, v]
                q, v, score = q[apart], v[apart], score[apart]
            best.add(where[q], score, own[v])
        yield pa.RecordBatch.from_pydict({"query_id": ids[best.query], "vec_id": best.id, "score": best.score})

    return vectors.mapInArrow(run, RESULT)


def top_k(vectors: DataFrame, queries: DataFrame, folder: str, k: int = K, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query with the other vectors.

    Both tables are ``(vec_id, v)`` as :func:`scaled` gives them.  A query is
    compared with all vectors of its length but its own; ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` others gets them all.  Queries
    that share a ``vec_id`` are one query, with the smallest of their vectors;
    other vectors that share one count as rows of their own.  Scores must fit a
    64-bit integer.  No query gives no rows.  The blocks' results are
    written to ``folder``.
    """
    spark, last = vectors.sparkSession, None
    queries = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    while True:
        rest = queries if last is None else queries.where(F.col("vec_id") > last)
        block = rest.orderBy("vec_id").limit(query_block).collect()
        if not block:
            break
        last = block[-1]["vec_id"]
        ids = np.array([r["vec_id"] for r in block], np.int64)
        sizes = np.array([len(r["v"]) for r in block])
        groups = {n: (np.flatnonzero(sizes == n), np.array([r["v"] for r in block if len(r["v"]) == n], np.int64))
                  for n in set(sizes.tolist())}
        # At most k scores from each task and query; the k-th best is a safe cutoff.
        heads = _search(vectors, ids, groups, k, None)
        best = heads.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list("score"), asc=False), k, 1).alias("kth"))
        cutoffs = np.full(len(ids), -(1 << 62), np.int64)
        for r in best.where(F.size("kth") > 0).collect():
            cutoffs[np.searchsorted(ids, r["query_id"])] = r["kth"][0]
        _search(vectors, ids, groups, k, cutoffs).write.mode("append").parquet(folder)
    if last is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (spark.read.schema(RESULT).parquet(folder).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors for every hundredth embedding."""
    vectors = scaled(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), fresh_dir(spark, "top-k"))
