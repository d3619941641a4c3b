"""Quality rules on whole texts: layout counts and tokeniser fertility.

A vocabulary learned from ordinary prose covers ordinary prose with few,
varied tokens.  Symbol noise, capitals, foreign scripts and endless
repetition need more tokens per character, bytes instead of tokens, or few
different tokens.  A text is rejected if one of these measures lies outside
the band of its language, or of its script where the language has none.  Bands
come from texts labelled as good, so they don't depend on how much of the
corpus is junk, and of each group of near copies one text counts.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.llm import words as W
from newsdesk.llm.tokens import UnitCache
from newsdesk.operators.joins import bounded_broadcast
from newsdesk.session import fresh_dir, materialize
from newsdesk.sources.tables import table_path

PIECES = "piece_bpe_32k.model"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
            "chars_per_token double, byte_share double, token_entropy double, script string, family long")
# The script that the first byte of a UTF-8 character beyond ASCII points to.
SCRIPTS = ("latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "indic", "georgian", "kana", "han", "hangul", "other")
FIRST_BYTES = {"latin": (0xC3, 0xCA), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD3), "armenian": (0xD4, 0xD5), "hebrew": (0xD6, 0xD7),
               "arabic": (0xD8, 0xDB), "indic": (0xE0, 0xE0), "georgian": (0xE1, 0xE1), "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9),
               "hangul": (0xEA, 0xED), "other": (0xF0, 0xF4)}
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


class Fertility:
    """Token ids of words under a sentencepiece vocabulary."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_proto=base64.b64decode(model))
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.vocab_size())])
        self.cache = UnitCache(lambda units: self.pieces.encode([x.decode("utf-8", "replace") for x in units], num_threads=1))


@lru_cache(maxsize=1)
def fertility(model: str) -> Fertility:
    return Fertility(model)


def piece_model(name_or_path: str = PIECES) -> str:
    """A sentencepiece file as base-64 text; a bare name is looked up in ``TOKENIZER_DIR``."""
    path = name_or_path if os.path.dirname(name_or_path) else os.path.join(os.environ["TOKENIZER_DIR"], name_or_path)
    with open(path, "rb") as fh:
        return base64.b64encode(fh.read()).decode()


def _script_of_bytes() -> np.ndarray:
    out = np.full(256, -1)
    out[[*range(65, 91), *range(97, 123)]] = 0
    for name, (first, last) in FIRST_BYTES.items():
        out[first:last + 1] = SCRIPTS.index(name)
    return out


SCRIPT_OF_BYTE = _script_of_bytes()


def scripts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The script that most letters of each text belong to; Latin for texts without letters."""
    script = SCRIPT_OF_BYTE[data]
    counts = np.stack([W.count_by_text(at, script == s) if (script == s).any() else np.zeros(len(at) - 1, np.int64)
                       for s in range(len(SCRIPTS))])
    return np.array(SCRIPTS)[counts.argmax(axis=0)]


def _per_text(at: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(weights)])
    return total[at[1:]] - total[at[:-1]]


def measure(texts: pa.Array, fert: Fertility) -> dict[str, np.ndarray]:
    """The columns of :data:`MEASURES` for each text."""
    data, at = W.joined(texts)
    word = ~W.WHITE[data]
    starts, ends = W.runs(word)
    hashes = W.span_hashes(data, starts, ends)
    first = np.searchsorted(starts, at)  # each text's first word
    n_words, texts_of = np.diff(first), np.repeat(np.arange(len(texts)), np.diff(first))

    # Lines with a word that equal an earlier line of their text.
    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1]) if len(line_ends) else line_ends
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = W.owners(at, line_starts)
    lines = W.in_groups(W.span_hashes(data, line_starts, line_ends), line_text)
    again = np.ones(len(lines), np.int64)
    again[np.unique(lines, return_index=True)[1]] = 0

    # Words inside three-word windows that occur twice or more in their text.
    # The smallest window hash of a text is most likely that of its near copies too.
    repeated, family = np.zeros(len(starts), bool), np.zeros(len(texts), np.uint64)
    if len(starts) > 2:
        inside = texts_of[2:] == texts_of[:-2]
        a, b, c = hashes[:-2][inside], hashes[1:-1][inside], hashes[2:][inside]
        windows, window_text = W.mixed(W.mixed(a) + b * np.uint64(3)) + c * np.uint64(5), texts_of[2:][inside]
        filled, begin = np.unique(window_text, return_index=True)
        if len(filled):
            family[filled] = np.minimum.reduceat(W.mixed(windows), begin)
        windows = W.in_groups(windows, window_text)
        _, back, many = np.unique(windows, return_inverse=True, return_counts=True)
        place = np.flatnonzero(inside)[many[back] > 1]
        for shift in range(3):
            repeated[place + shift] = True

    slots = fert.cache.units(data, starts, ends, hashes)
    ids, lengths = fert.cache.ids(slots), fert.cache.lengths[slots]
    token_at = np.concatenate([[0], np.cumsum(lengths)])[first]
    n_tokens = np.diff(token_at)
    token_text = np.repeat(np.arange(len(texts)), n_tokens)
    keys, counts = np.unique(token_text * len(fert.is_byte) + ids, return_counts=True)
    of = keys // len(fert.is_byte)
    some = np.maximum(n_tokens, 1)
    share = counts / some[of]
    entropy = np.bincount(of, -share * np.log2(share), len(texts))

    chars = W.count_by_text(at, word & ((data & 0xC0) != 0x80))
    return {"n_words": n_words, "word_chars": chars, "n_symbols": W.count_by_text(at, SYMBOLS[data]),
            "n_dup_lines": np.bincount(line_text, again, len(texts)).astype(np.int64),
            "n_repeat_words": _per_text(first, repeated.astype(np.int64)), "n_tokens": n_tokens,
            "chars_per_token": chars / some, "byte_share": _per_text(token_at, fert.is_byte[ids].astype(np.int64)) / some,
            "token_entropy": entropy, "script": scripts(data, at),
            "family": family.view(np.int64)}


def measured(docs: DataFrame, pieces: str = PIECES) -> DataFrame:
    """``doc_id``, ``lang`` and the measures of every row of ``docs(doc_id, text, lang)``.

    A null text is empty; a text without words has zeros everywhere.
    """
    model = piece_model(pieces)

    def run(batches):
        fert = fertility(model)
        for part in W.slices(batches):
            found = {k: pa.array(v) for k, v in measure(part.column(1), fert).items()}
            yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "lang": part.column(2), **found})
        fertility.cache_clear()  # an idle worker keeps no vocabulary

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
            .mapInArrow(W.tidy(run), f"doc_id long, lang string, {MEASURES}"))


# A text is out of its band if a measure lies this many half interquartile
# ranges from the median of texts like it.  Entropy counts only if it is low,
# the byte share only if it is high and by a tenth at least.
ENTROPY_WIDTH = 6.0
CHARS_WIDTH = 12.0
BYTES_WIDTH, LEAST_BYTES = 12.0, 0.1
# Half interquartile ranges count as this at least, which is what the most even
# classes of ordinary prose have.
LEAST_SPREAD = {"chars_per_token": 0.01, "byte_share": LEAST_BYTES / BYTES_WIDTH, "token_entropy": 0.03}
BAND_TEXTS = 30


def _references(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """One text of each group of near copies that pass the base rules, and whether it is labelled as good."""
    good = (labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
            .where("quality = 1").select("doc_id", F.lit(True).alias("good")))
    one = F.min(F.struct("size_class", *LEAST_SPREAD)).alias("one")
    return materialize(texts.where(~F.col("base_failed")).join(good, "doc_id", "left")
                       .groupBy("lang", "script", F.coalesce("good", F.lit(False)).alias("good"), "family").agg(one)
                       .select("lang", "script", "good", "one.*"))


def _bands(references: DataFrame, group: str) -> DataFrame:
    """Quartiles of the measures for each group and length class.

    They come from the good texts of the group, or from all if fewer than
    :data:`BAND_TEXTS` are good.  A length class with fewer texts than that takes in the
    classes next to it, one step at a time to both sides, until it has enough.
    A group that has too few texts altogether gets no bands.
    """
    known = references.groupBy(group).agg(F.count_if("good").alias("n_good"))
    texts = references.join(bounded_broadcast(known), group).where(F.col("good") | (F.col("n_good") < BAND_TEXTS))
    classes = texts.groupBy(group, "size_class").agg(F.count("*").alias("texts"))
    wanted = references.select(group, F.col("size_class").alias("wanted")).distinct()
    steps = Window.partitionBy(group, "wanted").orderBy(F.abs(F.col("size_class") - F.col("wanted")))
    nearer = F.coalesce(F.sum("texts").over(steps.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = (wanted.join(classes, group).withColumns({
        "nearer": nearer, "all": F.sum("texts").over(Window.partitionBy(group, "wanted"))})
        .where((F.col("nearer") < BAND_TEXTS) & (F.col("all") >= BAND_TEXTS)).select(group, "size_class", "wanted"))
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{group}_{m}") for m in LEAST_SPREAD]
    return materialize(texts.join(bounded_broadcast(materialize(taken)), [group, "size_class"])
                       .groupBy(group, F.col("wanted").alias("size_class")).agg(*quartiles))


def judge(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of :func:`measured`.

    A text fails the base rule with fewer than 50 words, or if over half of
    its words stand in repeated three-word windows.  The bands come from texts
    that ``labels(doc_id, quality)`` calls good (1): those of the same language and
    about the same length, or of the same script if the language has fewer
    than 30 texts.  Where fewer than 30 are labelled as good, all texts of the
    language or script stand in for them.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    texts = texts.withColumns({"size_class": F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int"), "base_failed": failed})
    references = _references(texts, labels)
    placed = (texts.join(bounded_broadcast(_bands(references, "lang")), ["lang", "size_class"], "left")
              .join(bounded_broadcast(_bands(references, "script")), ["script", "size_class"], "left"))

    def away(name: str):
        """Distance from the median in half interquartile ranges."""
        band = F.coalesce(F.col(f"lang_{name}"), F.col(f"script_{name}"))
        return (F.col(name) - band[1]) / F.greatest((band[2] - band[0]) / 2, F.lit(LEAST_SPREAD[name]))

    outside = ((F.abs(away("chars_per_token")) > CHARS_WIDTH) | (away("byte_share") > BYTES_WIDTH)
               | (away("token_entropy") < -ENTROPY_WIDTH))
    return (placed.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "n_tokens", "chars_per_token", "byte_share", "token_entropy", "lang", "script"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, folder: str, pieces: str = PIECES) -> DataFrame:
    """Measures and verdict of every document; the measures are written to ``folder`` first.

    ``labels`` is as in :func:`judge`.  Repeated rows give repeated rows and an
    empty table gives none.
    """
    texts = measured(docs, pieces)
    texts.write.parquet(folder)
    return judge(docs.sparkSession.read.schema(texts.schema).parquet(folder), labels)


def quality_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules on all documents."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return quality_verdicts(docs, labels, fresh_dir(spark, "quality"))
