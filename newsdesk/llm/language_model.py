"""Log-probabilities of whole texts under a smoothed word model of the corpus.

The model is a weighted back-off automaton over runs of up to three words.  Its
states are the contexts seen in training: the two words before, the word
before, or the start of a text.  A state has an arc for every word that followed it and a
failure arc to the state of the shorter context; the root has an arc for every
known word and one for all unknown ones:

    arc      (count(context, word) + k * shorter(word)) / (count(context) + k)
    failure  k / (count(context) + k), then the shorter context's arc
    root     (count(word) - d) / tokens, or d * distinct words / tokens if unknown

A context seen often is trusted more than one seen once.

The model grows with the corpus, so no task holds it whole.  Texts are indexed
in blocks.  Each block asks for the counts of its own words and word pairs, and then
for those runs of three words that other blocks may have too; the questions meet
in shards by hash, where they are added up and answered, and each block walks its
own part of the automaton.  A block asks once for each distinct run, however
often it occurs.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm import words as W
from newsdesk.session import fresh_dir
from newsdesk.sources.tables import table_path

# How many unseen words a state's failure arc stands for, after one and after two words.
PRIORS = (1000.0, 10.0)
DISCOUNT = 0.5
BLOCK_TOKENS = 1_500_000
SHARD_COUNTS = 3_000_000
# The end of a text, which is also the context of the next text's first word.
END = np.uint64(0x5851F42D4C957F2D)
INDEX = ("block string, doc_ids array<long>, learns array<boolean>, lengths array<long>, n_tokens long, n_learned long, "
         "words binary, tokens binary")
ANSWERS = "block string, round int, shard int, totals binary, new_words long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def pack(values: np.ndarray) -> bytes:
    """Whole numbers with equal-valued bytes side by side, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def index_texts(docs: DataFrame) -> DataFrame:
    """Blocks of texts as word numbers (:data:`INDEX`), from ``docs(doc_id, text, learns)``."""

    def run(batches):
        from pyspark import TaskContext

        held, size, number = [], 0, 0

        def block():
            ids, *rest = zip(*held)
            ids, (learns, lengths, hashes) = pa.concat_arrays(ids), map(np.concatenate, rest)
            words, tokens = np.unique(hashes, return_inverse=True)
            return pa.RecordBatch.from_pydict({
                "block": [f"{TaskContext.get().partitionId()}-{number}"], "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                "learns": pa.array([learns], pa.list_(pa.bool_())), "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "n_tokens": [len(tokens)], "n_learned": [int(lengths[learns].sum())],
                "words": pa.array([pack(np.diff(words, prepend=np.uint64(0)))], pa.binary()),
                "tokens": pa.array([pack(tokens.astype(np.int32))], pa.binary())})

        for part in W.slices(batches):
            data, at = W.joined(part.column(1))
            starts, ends = W.runs(~W.WHITE[data])
            last = np.searchsorted(starts, at)[1:]
            hashes = np.insert(W.span_hashes(data, starts, ends, W.FOLDED_CODES), last, END)
            lengths = np.diff(last + np.arange(1, len(last) + 1), prepend=0)
            held.append((part.column(0), np.asarray(part.column(2)), lengths, hashes))
            size += len(hashes)
            if size >= BLOCK_TOKENS:
                yield block()
                held, size, number = [], 0, number + 1
        if held:
            yield block()

    return docs.mapInArrow(run, INDEX)


class Block:
    """A block's texts as numbered words, word pairs and runs of three words, with their counts in training texts.

    ``pairs`` are ``context * len(words) + word`` and ``runs`` are ``pair * len(pairs) + next pair``;
    ``pair`` and ``run`` give the place among them that each token ends.  The first
    word of a text has the end of a text as its context and ends no run.
    """

    def __init__(self, row: dict):
        self.words = np.cumsum(unpack(row["words"], np.uint64), dtype=np.uint64)
        self.tokens = unpack(row["tokens"], np.int32).astype(np.int64)
        self.lengths = np.array(row["lengths"], np.int64)
        self.learns = np.repeat(np.array(row["learns"], bool), self.lengths)
        self.end = int(np.searchsorted(self.words, END))
        before = np.concatenate([[self.end], self.tokens[:-1]])
        self.pairs, self.pair = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.inner = np.flatnonzero(before != self.end)
        self.word_counts = np.bincount(self.tokens[self.learns], minlength=len(self.words))
        self.pair_counts = np.bincount(self.pair[self.learns], minlength=len(self.pairs))

    def pair_keys(self) -> np.ndarray:
        context, word = self.pairs // len(self.words), self.pairs % len(self.words)
        return W.mixed(self.words[context] * np.uint64(3) + W.mixed(self.words[word]))

    def short_questions(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of words (odd) and pairs (even), and their counts."""
        one = np.uint64(1)
        return np.concatenate([self.words | one, self.pair_keys() & ~one]), np.concatenate([self.word_counts, self.pair_counts])

    def learn(self, answers: np.ndarray) -> None:
        """Take the answers to :meth:`short_questions`: twice the corpus count, and one more if other blocks asked too."""
        self.runs, self.run = np.unique(self.pair[self.inner - 1] * len(self.pairs) + self.pair[self.inner], return_inverse=True)
        self.run_counts = np.bincount(self.run[self.learns[self.inner]], minlength=len(self.runs))
        self.word_totals = answers[:len(self.words)] >> 1
        self.pair_totals = answers[len(self.words):] >> 1
        shared = (answers[len(self.words):] & 1).astype(bool)
        # A run is in other blocks only if both of its pairs are.
        self.open = shared[self.runs // len(self.pairs)] & shared[self.runs % len(self.pairs)]

    def long_questions(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and counts of the runs of three words that other blocks may have."""
        keys, runs = self.pair_keys(), self.runs[self.open]
        return W.mixed(keys[runs // len(self.pairs)] * np.uint64(5) + keys[runs % len(self.pairs)]), self.run_counts[self.open]

    def walk(self, answers: np.ndarray, train_tokens: int, distinct: int, priors: tuple[float, float] = PRIORS) -> np.ndarray:
        """Log-probability of each token as the automaton reads the texts from left to right.

        The state before a token is the longest known context, which the two tokens before
        it decide, so the arcs of all steps are looked up at once, from the root up.
        """
        run_totals = self.run_counts.copy()
        run_totals[self.open] = answers >> 1
        root = np.where(self.word_totals > 0, self.word_totals - DISCOUNT, DISCOUNT * max(distinct, 1)) / max(train_tokens, 1)
        context = self.pairs // len(self.words)
        pair_arcs = ((self.pair_totals + priors[0] * root[self.pairs % len(self.words)]) / (self.word_totals[context] + priors[0]))
        arcs = pair_arcs[self.pair]
        arcs[self.inner] = ((run_totals[self.run] + priors[1] * arcs[self.inner])
                            / (self.pair_totals[self.pair[self.inner - 1]] + priors[1]))
        return np.log10(arcs)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of keys, so keys in ascending order are in shard order."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


QUESTIONS = "block string, shard int, keys binary, counts binary"


def questions(block: str, keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.Table:
    """One row of keys, in ascending order, for each shard (:data:`QUESTIONS`)."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.uint32)
    cuts = np.searchsorted(_shard(keys, shards), np.arange(shards + 1))
    filled = np.flatnonzero(np.diff(cuts)).tolist()
    return pa.table({
        "block": pa.array([block] * len(filled), pa.string()), "shard": pa.array(filled, pa.int32()),
        "keys": pa.array([pack(np.diff(keys[cuts[s]:cuts[s + 1]], prepend=np.uint64(0))) for s in filled], pa.binary()),
        "counts": pa.array([pack(counts[cuts[s]:cuts[s + 1]]) for s in filled], pa.binary())})


def in_order_asked(keys: np.ndarray, answers: pa.Table, number: int) -> np.ndarray:
    """The answers of one round, each at the place of its key."""
    rounds, shard = (np.asarray(answers.column(c)) for c in ("round", "shard"))
    own = np.flatnonzero(rounds == number)
    parts = [unpack(answers.column("totals")[i].as_py(), np.int64) for i in own[np.argsort(shard[own])].tolist()]
    out = np.empty(len(keys), np.int64)
    out[np.argsort(keys)] = np.concatenate([np.zeros(0, np.int64), *parts])
    return out


def answered(asked: DataFrame, number: int) -> DataFrame:
    """For each question row the corpus counts of its keys (:data:`ANSWERS`), doubled, plus one where several blocks asked."""

    def answer(table: pa.Table) -> pa.Table:
        own = [np.cumsum(unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in table.column("keys")]
        keys, back, askers = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        counts = np.concatenate([unpack(x.as_py(), np.uint32) for x in table.column("counts")])
        totals = np.bincount(back, counts, len(keys)).astype(np.int64)
        parts = np.split((totals * 2 + (askers > 1))[back], np.cumsum([len(x) for x in own])[:-1])
        new = [int(np.count_nonzero((totals > 0) & (keys & np.uint64(1) > 0)))] + [0] * (len(parts) - 1)
        return pa.table({"block": table.column("block"), "round": pa.array([number] * len(parts), pa.int32()), "shard": table.column("shard"),
                         "totals": pa.array([pack(x) for x in parts], pa.binary()), "new_words": new})

    return asked.groupBy("shard").applyInArrow(answer, ANSWERS)


def score_texts(docs: DataFrame, learns: Column, folder: str, priors: tuple[float, float] = PRIORS) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` with a model of the rows where ``learns`` is true.

    Tokens are the words of a text, A-Z as a-z, and its end; a null text is
    empty and has the end alone.  ``base_score`` is that of single words with
    half a count added to each.  Rows where ``learns`` is null are held out, and repeated
    rows are learned and scored each.  Without training texts every word is unknown
    and ``base_score`` is that of an equal share.  Blocks and answers are written below ``folder``.
    """
    spark = docs.sparkSession
    index, answers = os.path.join(folder, "index"), os.path.join(folder, "answers")
    index_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                            F.coalesce(learns, F.lit(False)).alias("learns"))).write.option("compression", "zstd").parquet(index)
    blocks = spark.read.schema(INDEX).parquet(index)
    n_tokens, train_tokens = (x or 0 for x in blocks.agg(F.sum("n_tokens"), F.sum("n_learned")).first())
    shards = n_tokens // SHARD_COUNTS + 1
    texts = blocks.select("block", "doc_ids", "learns", "lengths", "words", "tokens")

    def store(asked: DataFrame, number: int) -> DataFrame:
        path = os.path.join(answers, str(number))
        answered(asked, number).write.option("compression", "zstd").parquet(path)
        return spark.read.schema(ANSWERS).parquet(path)

    def ask_short(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield from questions(row["block"], *Block(row).short_questions(), shards).to_batches()

    def block_of(left: pa.Table, right: pa.Table) -> tuple[dict, Block]:
        row = left.to_pylist()[0]
        block = Block(row)
        block.learn(in_order_asked(block.short_questions()[0], right, 1))
        return row, block

    def ask_long(left: pa.Table, right: pa.Table) -> pa.Table:
        row, block = block_of(left, right)
        return questions(row["block"], *block.long_questions(), shards)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row, block = block_of(left, right)
        each = block.walk(in_order_asked(block.long_questions()[0], right, 2), train_tokens, distinct, priors)
        base = np.log10((block.word_totals + 0.5) / (train_tokens + 0.5 * (distinct + 1)))[block.tokens]
        starts = np.cumsum(block.lengths) - block.lengths
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": ~np.array(row["learns"], bool), "n_tokens": block.lengths,
            "n_known": np.add.reduceat((block.word_totals > 0).astype(np.int64)[block.tokens], starts),
            "train_tokens": np.full(len(block.lengths), train_tokens), "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(each, starts)})

    def with_blocks(answers: DataFrame, run, schema: str) -> DataFrame:
        told = answers.select("block", "round", "shard", "totals")
        return texts.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(run, schema)

    short = store(texts.mapInArrow(ask_short, QUESTIONS), 1)
    distinct = short.agg(F.sum("new_words")).first()[0] or 0
    long = store(with_blocks(short, ask_long, QUESTIONS), 2)
    return with_blocks(short.union(long), score, SCORES)


def score_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by checksum of the number, is held out of training."""
    learns = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    return score_texts(spark.read.parquet(table_path(tables_dir, "documents")), learns, fresh_dir(spark, "language-model"))
