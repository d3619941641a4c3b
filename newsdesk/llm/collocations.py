"""Phrases whose words stand together more often than chance, per language.

The texts form a weighted graph: an edge is a run of as many words as the
longest phrase has, and it leads from the node of its first words to that of
its last words.  Each word of a text starts one edge; near the end of a piece
of text the missing words are end marks.  Only edges are counted.  What flows out of
a node, end marks included, is how often its words occur, so the counts of all
shorter phrases are sums of longer ones.  A node whose flow mostly goes along
one edge is no phrase of its own and is merged into the longer one.

Counts are exact: phrases are compared as words, never as hashes.  Tasks add up
the phrases of a few megabytes of text and send them on in shards, each with the
list of words that it uses, so no task sees all phrases and a frequent one
arrives once from each task.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm import words as W
from newsdesk.llm.language_model import pack, unpack
from newsdesk.llm.tokens import take_runs
from newsdesk.operators.ranking import top_k_per_group
from newsdesk.session import fresh_dir, materialize
from newsdesk.sources.tables import table_path

MAX_WORDS = 3
MIN_COUNT = 10
MERGE_PERCENT = 50
TOP = 2000
PARTS = 32
NO_LANGUAGE = "und"

SEGMENT_BYTES = 4_000_000
SHARD_BYTES = 8_000_000

# Bytes that end a piece of text, and those that end a word.
PIECE_END = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_END = PIECE_END | np.isin(np.arange(256), list(b" \t"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Phrases of one shard: a list of words, and for each phrase the places of its
# language and words in that list and its count.
PACKED = "shard int, words binary, sizes binary, phrases binary, counts binary"
COUNTED = f"{PACKED}, lang string, phrase string, n long"


def summed(phrases: np.ndarray, counts: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``phrases`` in ascending order, with the sum of their counts."""
    key = phrases[0].astype(np.int64)
    for row in phrases[1:]:
        if len(key) and (int(key.max()) + 1) * n_words >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
        key = key * n_words + row
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    return phrases[:, order[first]], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def packed(phrases: np.ndarray, counts: np.ndarray, words: pa.Array, shards: int) -> pa.Table:
    """Phrases as one row per shard (:data:`PACKED`); equal phrases get equal shards everywhere."""
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
    data = np.frombuffer(words.buffers()[2], np.uint8) if words.buffers()[2] else np.zeros(0, np.uint8)
    codes, mark = W.span_hashes(data, offsets[:-1], offsets[1:]), np.zeros(phrases.shape[1], np.uint64)
    for row in phrases:
        mark = W.mixed(mark + codes[row])
    shard = ((mark >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    filled = np.flatnonzero(np.diff(cuts))
    rows, compress = [], zstandard.ZstdCompressor(level=1).compress
    for s in filled.tolist():
        own = order[cuts[s]:cuts[s + 1]]
        places, used = pd.factorize(phrases[:, own].ravel())
        sizes = offsets[used + 1] - offsets[used]
        rows.append([compress(x) for x in (take_runs(data, offsets[used], sizes).tobytes(), pack(sizes.astype(np.int32)),
                                           pack(places.astype(np.int32)), pack(counts[own]))])
    columns = zip(*rows) if rows else [[]] * 4
    return pa.table([pa.array(filled, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                    names=["shard", "words", "sizes", "phrases", "counts"])


def unpacked(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The phrases of all rows, over one list of words."""
    content = zstandard.ZstdDecompressor().decompress
    column = lambda name, kind: [unpack(content(x.as_py()), kind) for x in table.column(name)]
    sizes, data = column("sizes", np.int32), b"".join(content(x.as_py()) for x in table.column("words"))
    words, place = W.numbered(W.word_list(np.frombuffer(data, np.uint8), np.concatenate(sizes)))
    before = np.cumsum([0, *map(len, sizes)])
    place = place.astype(np.int32)
    phrases = [place[x.reshape(length, -1) + b] for x, b in zip(column("phrases", np.int32), before)]
    return np.concatenate(phrases, axis=1), np.concatenate(column("counts", np.int64)), words


def segments(data: np.ndarray, most: int = SEGMENT_BYTES):
    """Bounds of stretches of about ``most`` bytes that end where a piece of text ends."""
    start = 0
    while start < len(data):
        end = min(start + most, len(data))
        inside = np.flatnonzero(PIECE_END[data[start:end]])
        while not len(inside):  # one piece is longer than a stretch
            end = min(end + most, len(data))
            inside = np.flatnonzero(PIECE_END[data[start:end]])
        yield start, start + int(inside[-1]) + 1
        start += int(inside[-1]) + 1


def edges(texts: pa.Array, languages: pa.Array, max_words: int):
    """The counted edges of each stretch of the texts: columns of language and words, counts, and the words."""
    data, at = W.joined(texts)
    names, language = W.numbered(languages.cast(pa.large_binary()).fill_null(NO_LANGUAGE.encode()))
    for a, b in segments(data):
        part = LOWER[data[a:b]]
        starts, ends = W.runs(~WORD_END[part])
        if not len(starts):
            continue
        # The first words of the list are the end mark and the languages.
        text = take_runs(part, starts, ends - starts)
        words, place = W.numbered(pa.concat_arrays([pa.array([b""], pa.large_binary()), names, W.word_list(text, ends - starts)]))
        piece = np.cumsum(PIECE_END[part])[starts]
        own = place[1 + len(names):]
        phrases = np.zeros((max_words + 1, len(own)), np.int32)
        phrases[0] = place[1 + language[np.searchsorted(at, starts + a, side="right") - 1]]
        phrases[1] = own
        for k in range(1, max_words):
            same = piece[k:] == piece[:-k]
            phrases[k + 1, :len(same)][same] = own[k:][same]
        yield *summed(phrases, np.ones(len(own), np.int64), len(words)), words


def count_phrases(docs: DataFrame, folder: str, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(lang, phrase, words, n)``: every phrase of up to ``max_words`` words that occurs ``min_count`` times or more.

    ``docs`` has ``text`` and ``lang``.  The empty phrase, of 0 words, counts all words
    of its language.  The sums of each length are written below ``folder``.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    def cut(batches):
        for part in W.slices(batches, max_bytes=SEGMENT_BYTES):
            for found in edges(part.column(0), part.column(1), max_words):
                yield from packed(*found, shards).to_batches()

    def add_up(length: int):
        def run(table: pa.Table) -> pa.Table:
            phrases, counts, words = unpacked(table, length + 1)
            phrases, counts = summed(phrases, counts, len(words))
            ended = np.append(np.asarray(pc.binary_length(words)) == 0, True)
            often = (counts >= (min_count if length else 1)) & ~ended[phrases[1:]].any(axis=0)
            text = [words.take(pa.array(row[often])).cast(pa.large_string()).cast(pa.string()) for row in phrases]
            phrase = pc.binary_join_element_wise(*text[1:], " ") if length else pa.array([""] * int(often.sum()), pa.string())
            known = pa.table({"lang": text[0], "phrase": phrase, "n": counts[often]})
            # What leaves a node is the count of the phrase without its last word.
            onward = [packed(*summed(phrases[:-1], counts, len(words)), words, shards)] if length else []
            empty = pa.schema([("shard", pa.int32()), *((c, pa.binary()) for c in ("words", "sizes", "phrases", "counts")),
                               ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())]).empty_table()
            return pa.concat_tables([empty, *onward, known], promote_options="default")
        return run

    flow = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).mapInArrow(cut, PACKED)
    levels = []
    for length in range(max_words, -1, -1):
        path = os.path.join(folder, str(length))
        flow.groupBy("shard").applyInArrow(add_up(length), COUNTED).write.parquet(path)
        level = spark.read.schema(COUNTED).parquet(path)
        levels.append(level.where("phrase is not null").select("lang", "phrase", F.lit(length).alias("words"), "n"))
        flow = level.where("shard is not null").select("shard", "words", "sizes", "phrases", "counts")
    out = levels[0]
    for level in levels[1:]:
        out = out.union(level)
    return out


def merged(phrases: DataFrame, percent: int = MERGE_PERCENT) -> DataFrame:
    """The phrases that no longer phrase around them takes ``percent`` percent or more of."""
    own = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: F.array_join(F.slice(own, start, size), " "))))
    around = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    return phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("n") * percent)).drop("around")


def score_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` at the cut where the two parts of a phrase belong together least.

    ``a``, ``l`` and ``r`` count the phrase, its first part and the rest; the score is
    ``a * a / (l * r)`` in millionths, rounded down.  Of equal cuts the first counts.
    """
    own = F.split("phrase", " ")
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.withColumns({"first": F.array_join(F.slice(own, 1, F.col("k")), " "),
                           "rest": F.array_join(F.slice(own, F.col("k") + 1, F.col("words")), " ")})
    side = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    whole = lambda name: F.col(name).cast("decimal(14,0)")
    score = F.call_function("div", whole("a") * whole("a") * F.lit(1_000_000).cast("decimal(7,0)"), whole("l") * whole("r"))
    return (cut.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, folder: str, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 percent: int = MERGE_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much their words belong together.

    A-Z count as a-z.  Texts are cut into pieces at ``.,;:!?`` and line breaks and
    pieces into words at spaces and tabs.  A null text is empty, a null language is
    ``und``, repeated rows count each, and a language without such phrases gives no row.
    Ties are ordered by count, then by the phrase's UTF-8 bytes.
    """
    counts = materialize(count_phrases(docs, folder, max_words, min_count))
    scored = score_cuts(merged(counts.where("words > 1"), percent), counts.where("words > 0"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    # Parts of a language are cut first, so that no task gets the best phrases of every other task.
    parts = scored.withColumn("part", F.pmod(F.hash("phrase"), F.lit(PARTS)))
    best = top_k_per_group(top_k_per_group(parts, ["lang", "part"], order, top, "rank"), ["lang"], order, top, "rank")
    return best.join(counts.where("words = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of all documents."""
    return collocations(spark.read.parquet(table_path(tables_dir, "documents")), fresh_dir(spark, "phrases"))
