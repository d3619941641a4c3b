"""Packing of documents into training sequences with few gaps.

Which pieces share a sequence is searched by a grouping genetic algorithm.  A
solution is a set of filled sequences.  Crossover injects whole well-filled
sequences of one parent into the other, removes the sequences that hold the
same pieces, and puts the displaced pieces back by best fit.

The pieces are dealt at random into districts of bounded size, so the search
grows with the corpus by adding districts.  Several islands search each
district with their own random choices, in tasks of their own; between the
epochs the best solution of an island migrates to the next one.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm import words as W
from newsdesk.llm.tokens import vocabulary, word_encoder
from newsdesk.session import fresh_dir
from newsdesk.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048
DISTRICT_PIECES = 4_000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 4
POPULATION = 4
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str = TOKENIZER, end_id: int = END_ID,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids with the end id, cut after each ``capacity`` ids (:data:`PIECES`)."""
    content = vocabulary(tokenizer)

    def cut(batches):
        encoder = word_encoder(content)
        last = np.array([end_id], "<u4").tobytes()
        for part in W.slices(batches):
            ids, at = encoder.encode(part.column(1))
            raw = ids.astype("<u4")
            rows = []
            for doc, a, b in zip(part.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                data, n = raw[a:b].tobytes() + last, b - a + 1
                for piece, start in enumerate(range(0, n, capacity)):
                    stop = min(start + capacity, n)
                    rows.append((doc, piece, start, stop - start, zlib.crc32(data[4 * start:4 * stop])))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=[x.split()[0] for x in PIECES.split(", ")])
        word_encoder.cache_clear()  # an idle worker keeps no encoder

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(W.tidy(cut), PIECES)


def best_fit(bins: np.ndarray, items: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Put ``items``, in their order, each where it leaves the least room; others stay as they are.

    ``bins`` holds the sequence of each item, -1 for those still to place.
    """
    bins, used = bins.copy(), int(bins.max(initial=-1)) + 1
    placed = bins >= 0
    left = capacity - np.bincount(bins[placed], lengths[placed], used).astype(np.int64)
    room = sorted((n, b) for b, n in enumerate(left.tolist()) if n)
    for i, n in zip(items.tolist(), lengths[items].tolist()):
        j = bisect_left(room, (n, -1))
        if j < len(room):
            free, b = room.pop(j)
        else:
            free, b, used = capacity, used, used + 1
        bins[i] = b
        if free > n:
            insort(room, (free - n, b))
    return bins


def fitness(bins: np.ndarray, lengths: np.ndarray, capacity: int) -> float:
    """Mean squared filling of the sequences: few full ones beat many half-full ones."""
    return float(np.mean((np.bincount(bins, lengths) / capacity) ** 2))


def cross(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of ``a`` with some well-filled sequences of ``b``."""
    filled = np.bincount(b, lengths)
    good = np.flatnonzero(filled >= np.median(filled))
    chosen = np.zeros(len(filled), bool)
    chosen[rng.choice(good, (len(good) + 1) // 2, replace=False)] = True
    injected = chosen[b]
    broken = np.zeros(int(a.max()) + 1, bool)
    broken[a[injected]] = True
    child = np.where(broken[a], -1, a)
    child[injected] = b[injected] + len(broken)
    kept = child >= 0
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    displaced = np.flatnonzero(~kept)
    return best_fit(child, displaced[np.argsort(-lengths[displaced], kind="stable")], lengths, capacity)


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, rng: np.random.Generator) -> np.ndarray:
    """The best solution that a population started from ``elites`` finds."""
    fewest = -(-int(lengths.sum()) // capacity)
    nowhere, population = np.full(len(lengths), -1), list(elites)
    while len(population) < POPULATION:
        # The first is plain best fit by falling length, the others nearly so.
        noise = rng.normal(0, 0.05, len(lengths)) if population else 0
        population.append(best_fit(nowhere, np.argsort(-lengths * (1 + noise), kind="stable"), lengths, capacity))
        if population[-1].max() + 1 == fewest:
            return population[-1]
    rank = lambda x: (int(x.max()), -fitness(x, lengths, capacity))
    for _ in range(GENERATIONS):
        population.sort(key=rank)
        if population[0].max() + 1 == fewest:
            break
        parents = population[:POPULATION]
        population += [cross(parents[i], parents[rng.integers(0, len(parents))], lengths, capacity, rng)
                       for i in range(len(parents))]
    return min(population, key=rank)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, district_pieces: int = DISTRICT_PIECES) -> DataFrame:
    """Give every piece (:data:`PIECES`) its ``sequence_id`` and its ``offset`` there.

    No sequence exceeds ``capacity`` and none has a gap.  Every input row gets
    one output row; equal rows count as pieces of their own.
    """
    columns = pieces.columns
    many = -(-pieces.count() // district_pieces) or 1
    key = F.xxhash64("doc_id", "piece", "start", "length")
    districts = (pieces.groupBy(F.pmod(key, F.lit(many)).alias("district"))
                 .agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("rows")))
    state = "district long, island int, lengths array<int>, bins array<int>"

    def epoch(number: int):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            lengths = np.asarray(rows["lengths"].iloc[0], dtype=np.int64)
            elites = sorted((x for x in rows["bins"] if x is not None), key=lambda x: tuple(x))
            rng = np.random.default_rng([int(key[0]), int(key[1]), number])
            best = evolve(lengths, [np.asarray(x, dtype=np.int64) for x in elites], capacity, rng)
            return pd.DataFrame({"district": [key[0]], "island": [key[1]], "lengths": [lengths], "bins": [best]})
        return run

    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
    found = districts.select("district", islands.alias("island"),
                             F.transform("rows", lambda x: x["length"].cast("int")).alias("lengths"),
                             F.lit(None).cast("array<int>").alias("bins"))
    for number in range(EPOCHS):
        if number:
            stays_and_goes = F.explode(F.array("island", ((F.col("island") + 1) % ISLANDS).cast("int")))
            found = found.select("district", stays_and_goes.alias("island"), "lengths", "bins")
        found = found.groupBy("district", "island").applyInPandas(epoch(number), state)
    best = found.groupBy("district").agg(F.min(F.struct(F.array_max("bins"), "island", "bins"))["bins"].alias("bins"))

    def lay(group: pa.Table) -> pa.Table:
        """Pieces of a sequence follow one another in document order."""
        rows = group.column("rows").combine_chunks().flatten()
        bins = np.asarray(group.column("bins").combine_chunks().flatten()).astype(np.int64)
        length, order = np.asarray(rows.field("length")).astype(np.int64), np.argsort(bins, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        offset = np.empty_like(before)
        offset[order] = before - before[np.searchsorted(bins[order], bins[order])]
        return pa.table({**{c: rows.field(c) for c in columns}, "offset": offset,
                         "sequence_id": group.column("district")[0].as_py() * (1 << 24) + bins})

    return districts.join(best, "district").groupBy("district").applyInArrow(
        lay, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, folder: str, tokenizer: str = TOKENIZER, end_id: int = END_ID,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack them.

    A null text is empty and gives one piece with the end id alone; an empty
    table gives no rows.  Pieces are written to ``folder`` first, so texts are
    tokenised once.
    """
    token_pieces(docs, tokenizer, end_id, capacity).write.parquet(folder)
    return pack(docs.sparkSession.read.schema(PIECES).parquet(folder), capacity)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), fresh_dir(spark, "token-pieces"))
