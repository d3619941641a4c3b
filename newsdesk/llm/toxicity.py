"""Toxicity by a chain of linear classifiers.

One logistic model per category, in a fixed order.  Each later model also
sees the probabilities that the earlier ones gave, so it learns which
categories go together.  In training those are out-of-fold probabilities,
from models that have not seen the text, because that is what the later
models will meet in use.

A text's features are the words it has and the first four, five and six bytes
of longer words, so inflected and compounded forms share evidence.  Fitting
uses a bounded random sample of labelled texts; scoring reads all texts whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm import words as W
from newsdesk.session import materialize
from newsdesk.sources.tables import table_path

# At most so many labelled texts with, and as many without, the last category.
SAMPLE = 10_000
FEATURES = 2_000  # for each category
FOLDS = 4
PREFIXES = (4, 5, 6)
# Categories in chain order: the label column and the value that marks it.
CATEGORIES = (("junk", "quality", 0), ("toxic", "toxic", 1))

_WORD = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` of each word and word beginning, repeats included."""
    data, at = W.joined(texts)
    starts, ends = W.runs(_WORD[data])
    own = W.owners(at, starts)
    some = [(starts, ends, own)] + [(starts[ends - starts > n], starts[ends - starts > n] + n, own[ends - starts > n])
                                    for n in PREFIXES]
    starts, ends, own = (np.concatenate(x) for x in zip(*some))
    return own, W.span_hashes(data, starts, ends, W.FOLDED_CODES)


@dataclass
class Chain:
    """Known features in ascending order and, for each category, their weights.

    ``links[k]`` weighs the probabilities of the categories before ``k``.
    """
    features: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    links: list[np.ndarray]

    def __post_init__(self):
        # Most features are unknown; their upper bits tell at once.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.features >> np.uint64(44)] = True

    def known(self, owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct ``(text, column)`` pairs of the features that the chain knows."""
        if not len(self.features):
            return owner[:0], owner[:0]
        maybe = self.seen[hashes >> np.uint64(44)]
        owner, hashes = owner[maybe], hashes[maybe]
        column = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        same = self.features[column] == hashes
        pairs = np.unique(owner[same] * len(self.features) + column[same])
        return pairs // len(self.features), pairs % len(self.features)

    def probabilities(self, row: np.ndarray, column: np.ndarray, texts: int) -> np.ndarray:
        """One column per category, filled from left to right."""
        out = np.zeros((texts, len(self.biases)))
        for k, bias in enumerate(self.biases):
            z = bias + np.bincount(row, self.weights[k][column], texts) + out[:, :k] @ self.links[k]
            out[:, k] = 1 / (1 + np.exp(-z))
        return out


def fit_logistic(row: np.ndarray, column: np.ndarray, columns: int, extra: np.ndarray, y: np.ndarray, weight: np.ndarray,
                 penalty: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, bias and weights of ``extra`` of a logistic model over binary features.

    ``row`` and ``column`` name the features that are present.  A feature counts
    as its log-odds between the classes, so well-supported ones need smaller
    weights and the penalty spares them.  Steps adapt to each weight (Adam).
    """
    with_it, yes = np.bincount(column, minlength=columns), np.bincount(column, y[row], columns)
    odds = np.log((yes + 0.5) / (y.sum() + 1)) - np.log((with_it - yes + 0.5) / (len(y) - y.sum() + 1))
    value = odds[column]
    theta = np.zeros(columns + 1 + extra.shape[1])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    weight = weight / weight.sum()
    for t in range(1, steps + 1):
        z = np.bincount(row, theta[column] * value, len(y)) + theta[columns] + extra @ theta[columns + 1:]
        error = (1 / (1 + np.exp(-z)) - y) * weight
        slope = np.concatenate([np.bincount(column, error[row] * value, columns), [error.sum()], error @ extra])
        slope[:columns] += penalty * theta[:columns]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        theta -= 0.1 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
    return theta[:columns] * odds, float(theta[columns]), theta[columns + 1:]


def fit_chain(features: np.ndarray, row: np.ndarray, column: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> Chain:
    """Fit the categories (columns of ``labels``) one after another."""
    texts, fold = len(labels), np.arange(len(labels)) % FOLDS
    earlier, chain = np.zeros((texts, 0)), Chain(features, np.zeros((0, len(features))), np.zeros(0), [])
    for k in range(labels.shape[1]):
        def fit(rows: np.ndarray):
            place = np.cumsum(rows) - 1
            own = rows[row]
            return fit_logistic(place[row[own]], column[own], len(features), earlier[rows], labels[rows, k], weight[rows])

        weights, bias, link = fit(np.ones(texts, bool))
        chain.weights, chain.biases = np.vstack([chain.weights, weights]), np.append(chain.biases, bias)
        chain.links.append(link)
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(texts)
            for f in range(FOLDS):
                w, b, v = fit(fold != f)
                z = np.bincount(row, w[column], texts) + b + earlier @ v
                unseen[fold == f] = 1 / (1 + np.exp(-z[fold == f]))
            earlier = np.column_stack([earlier, unseen])
    return chain


def train_chain(docs: DataFrame, labels: DataFrame, categories=CATEGORIES, sample: int = SAMPLE,
                most_features: int = FEATURES, least_texts: int = 3) -> Chain:
    """Fit a chain on labelled documents.

    ``labels`` has ``doc_id`` and the columns that ``categories`` names; rows
    with a null among them are left out, and of several rows for one document
    each category takes its highest mark.  At most ``sample`` texts with and as
    many without the last category are read, and each category brings the
    ``most_features`` features that tell it best, of those in at least
    ``least_texts`` texts.  Without labelled texts the chain knows no feature and
    finds nothing.
    """
    names = [name for name, _, _ in categories]
    marks = [(F.col(column) == value).cast("int").alias(name) for name, column, value in categories]
    marked = labels.select(F.col("doc_id").cast("long"), *marks).dropna()
    marked = marked.groupBy("doc_id").agg(*[F.max(n).alias(n) for n in names])
    sizes = dict(marked.groupBy(names[-1]).count().collect())
    order = F.xxhash64("doc_id")
    chosen = [marked.where(F.col(names[-1]) == v).orderBy(order, "doc_id").limit(sample) for v in (0, 1)]

    def extract(batches):
        for part in W.slices(batches):
            own, hashes = text_features(part.column(1))
            lists = [np.unique(x).view(np.int64) for x in np.split(hashes[np.argsort(own, kind="stable")],
                                                                   np.cumsum(np.bincount(own, minlength=len(part)))[:-1])]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(2, part.num_columns)), pa.array(lists, pa.list_(pa.int64()))],
                                             names=[*names, "features"])

    texts = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # twice ``sample`` rows at most
                        .mapInArrow(W.tidy(extract), ", ".join(f"{n} int" for n in names) + ", features array<long>"))
    totals = texts.agg(F.count("*"), *[F.sum(n) for n in names]).first()
    if not all(totals):
        return fit_chain(np.zeros(0, np.uint64), *np.zeros((2, 0), int), np.zeros((1, len(names))), np.ones(1))
    counts = materialize(texts.select(*names, F.explode("features").alias("feature")).groupBy("feature")
                         .agg(F.count("*").alias("n"), *[F.sum(x).alias(x) for x in names]).where(F.col("n") >= least_texts))
    features: set[int] = set()
    for name, marked_texts in zip(names, totals[1:]):
        # Texts of the category that have the feature, beyond what chance gives, in standard deviations.
        share = marked_texts / totals[0]
        best = (F.col(name) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + F.lit(1e-9))
        features.update(r[0] for r in counts.orderBy(best.desc(), "feature").select("feature").limit(most_features).collect())
    known = np.sort(np.array(sorted(features), np.int64).view(np.uint64))
    shell = Chain(known, np.zeros((0, len(known))), np.zeros(0), [])

    def encode(batches):
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            row, column = shell.known(np.repeat(np.arange(len(batch)), np.diff(lists.offsets)),
                                      np.asarray(lists.flatten()).astype(np.int64).view(np.uint64))
            parts = np.split(column.astype(np.int32), np.cumsum(np.bincount(row, minlength=len(batch)))[:-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(parts, pa.list_(pa.int32()))], names=batch.schema.names)

    rows = texts.mapInArrow(encode, ", ".join(f"{n} int" for n in names) + ", features array<int>").toPandas()
    rows = rows.iloc[np.random.default_rng(5).permutation(len(rows))]
    marks = rows[names].to_numpy(float)
    n = rows["features"].map(len).to_numpy()
    # The sample's share of each class is undone by weights.
    weight = np.where(marks[:, -1] == 1, sizes.get(1, 0) / max(marks[:, -1].sum(), 1), sizes.get(0, 0) / max((1 - marks[:, -1]).sum(), 1))
    return fit_chain(known, np.repeat(np.arange(len(rows)), n), np.concatenate(rows["features"].to_list()).astype(np.int64), marks, weight)


def _scores(part: pa.RecordBatch, text: int, chain: Chain) -> np.ndarray:
    own, hashes = text_features(part.column(text))
    return chain.probabilities(*chain.known(own, hashes), len(part))


def score_toxicity(docs: DataFrame, chain: Chain, categories=CATEGORIES) -> DataFrame:
    """Probability of every category for each row of ``docs(doc_id, text)``, and whether the text is kept.

    ``toxic`` is true from a probability of one half for the last category on;
    ``kept`` is its opposite.  Null and empty texts are kept.
    """
    names = [f"{name}_probability" for name, _, _ in categories]

    def run(batches):
        for part in W.slices(batches):
            p = _scores(part, 1, chain)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "toxic": p[:, -1] >= 0.5, "kept": p[:, -1] < 0.5,
                                              **{n: p[:, k] for k, n in enumerate(names)}})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        W.tidy(run), "doc_id long, toxic boolean, kept boolean, " + ", ".join(f"{n} double" for n in names))


def without_toxic(docs: DataFrame, chain: Chain) -> DataFrame:
    """The rows of ``docs`` that aren't toxic, with all their columns."""
    text = docs.columns.index("text")

    def run(batches):
        for part in W.slices(batches):
            yield part.filter(pa.array(_scores(part, text, chain)[:, -1] < 0.5))

    return docs.mapInArrow(W.tidy(run), docs.schema)


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_toxicity(docs, train_chain(docs, spark.read.parquet(table_path(tables_dir, "labels"))))
