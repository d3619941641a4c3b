"""Text quality by compression.

A dictionary built from good texts makes good texts smaller than one built from
bad texts does, and the other way round.  The difference of the two sizes for each
byte of text, set against texts with known labels, becomes the chance that
a text is good.  Texts are compressed in short blocks, each with the whole
dictionary, so that long texts are judged like short ones and whole texts of any
length fit in memory.

Fitting uses a bounded sample of labelled texts: one part builds the dictionaries
and the other, which they haven't seen, sets the scale.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm import words as W
from newsdesk.sources.tables import table_path

# At most so many good and so many bad texts, for the dictionaries and the scale each.
SAMPLE = 3_000
# A dictionary sees short texts whole and of longer ones so many windows, evenly placed.
WINDOWS, WINDOW_BYTES = 4, 4_000
DICTIONARY_BYTES = 112_640
BLOCK_BYTES = 2_000
LEVEL = 3
# Sizes of shorter texts say little, so all texts count as this much longer.
EXTRA_BYTES = 100
THRESHOLD = 0.3


@dataclass
class Scale:
    """Turns size differences into chances: the mean of a logistic curve and of observed shares.

    The curve keeps all differences apart and the shares keep the scale true.
    """
    slope: float
    shift: float
    steps: np.ndarray
    shares: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        curve = 1 / (1 + np.exp(-np.clip(self.slope * x + self.shift, -500, 500)))
        return (curve + np.interp(x, self.steps, self.shares)) / 2


def fit_scale(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> Scale:
    """Fit a :class:`Scale` to differences of texts that are known to be good (1) or bad (0)."""
    # Observed shares that never fall: neighbours that would fall are pooled.
    pools: list[list[float]] = []
    for i in np.argsort(x, kind="stable"):
        pools.append([x[i] * weight[i], good[i] * weight[i], weight[i]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    steps = np.array([a / n for a, _, n in pools])
    shares = np.array([b / n for _, b, n in pools])
    # Newton steps for the curve, on differences with mean 0 and spread 1.
    mean = np.average(x, weights=weight)
    spread = np.sqrt(np.average((x - mean) ** 2, weights=weight)) or 1.0
    u, theta = np.stack([(x - mean) / spread, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(theta @ u, -30, 30)))
        slope = u @ (weight * (p - good)) + 1e-3 * theta
        bend = (u * (weight * p * (1 - p))) @ u.T + 1e-3 * np.eye(2)
        theta -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return Scale(theta[0] / spread, theta[1] - theta[0] * mean / spread, steps, shares)


def build_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary; of samples too few or too short to train on, the samples themselves."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:]


def size_differences(texts: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    """How much smaller, for each byte, the good dictionary makes each text than the bad one."""
    import zstandard

    bad_sizes, good_sizes = (zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                                      write_dict_id=False) for d in (bad, good))
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        data = memoryview(text.as_buffer() or b"")
        saved = sum(len(bad_sizes.compress(data[a:a + BLOCK_BYTES])) - len(good_sizes.compress(data[a:a + BLOCK_BYTES]))
                    for a in range(0, len(data), BLOCK_BYTES))
        out[i] = saved / (len(data) + EXTRA_BYTES)
    return out


def differences(good: bytes, bad: bytes, extra: str) -> Callable:
    """A task that adds ``difference`` to the column ``extra`` of ``(extra, text)`` rows."""
    def run(batches):
        for part in W.slices(batches):
            yield pa.RecordBatch.from_pydict({extra: part.column(0), "difference": size_differences(
                part.column(1).cast(pa.binary()), good, bad)})
    return run


def windows(batches):
    """``(good, sample)``: the parts of labelled texts that the dictionaries see."""
    for part in W.slices(batches):
        label, sample = [], []
        for good, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary())):
            data = memoryview(text.as_buffer() or b"")
            whole = len(data) <= WINDOWS * WINDOW_BYTES
            starts = range(0, len(data), WINDOW_BYTES) if whole else np.linspace(0, len(data) - WINDOW_BYTES, WINDOWS).astype(int)
            sample += [bytes(data[a:a + WINDOW_BYTES]) for a in starts]
            label += [good] * (len(sample) - len(label))
        yield pa.RecordBatch.from_pydict({"good": pa.array(label, pa.int32()), "sample": pa.array(sample, pa.binary())})


@dataclass
class Classifier:
    good: bytes
    bad: bytes
    scale: Scale


def train(docs: DataFrame, labels: DataFrame, learns: Column | str = "true", sample: int = SAMPLE) -> Classifier:
    """Fit a classifier on the labelled documents for which ``learns``, over ``doc_id``, is true.

    ``labels(doc_id, quality)`` marks good texts with 1 and bad ones with 0; rows with a
    null are left out and a document with both labels is bad.  If all labelled texts
    are alike, their label is the score of every text; without any it is 1.
    """
    marked = (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("good")).dropna()
              .where(learns).groupBy("doc_id").agg(F.min("good").alias("good")))
    sizes = dict(marked.groupBy("good").count().collect())
    order = F.xxhash64("doc_id")
    chosen = [marked.where(F.col("good") == v).orderBy(order, "doc_id").limit(2 * sample) for v in (0, 1)]
    # The last bit of the order says which part a text is for.
    texts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # four times ``sample`` rows at most
             .withColumn("builds", order % 2 == 0))
    samples: dict[int, list[bytes]] = {0: [], 1: []}
    for row in texts.where("builds").select("good", "text").mapInArrow(windows, "good int, sample binary").collect():
        samples[row.good].append(bytes(row.sample))
    good, bad = (build_dictionary(sorted(samples[v])) for v in (1, 0))
    seen = (texts.where("not builds").select("good", "text").mapInArrow(differences(good, bad, "good"), "good int, difference double")
            .toPandas().sort_values(["difference", "good"]))
    y = seen["good"].to_numpy(float)
    if not 0 < y.sum() < len(y):
        level = sizes.get(1, 0) / sum(sizes.values()) if sizes else 1.0
        return Classifier(good, bad, Scale(0.0, 500.0 * (2 * (level >= 0.5) - 1), np.zeros(1), np.array([float(level >= 0.5)])))
    # The sample's share of good texts is undone by weights.
    weight = np.where(y == 1, sizes[1] / y.sum(), sizes[0] / (1 - y).sum())
    return Classifier(good, bad, fit_scale(seen["difference"].to_numpy(), y, weight * len(y) / weight.sum()))


def score_quality(docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, predicted)`` of every row of ``docs(doc_id, text)``; null texts are empty.

    ``score`` is the chance that the text is good and ``predicted`` is 1 from
    ``threshold`` on.
    """
    add, scale = differences(classifier.good, classifier.bad, "doc_id"), classifier.scale

    def run(batches):
        for part in add(batches):
            score = scale(np.asarray(part.column(1)))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "score": score, "predicted": (score >= threshold).astype(np.int32)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, predicted int")


def score_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; a fifth of them, by checksum of the number, is held out of training."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(docs, train(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
