"""Phrases, periodic runs and compressed sizes against plain versions of their rules."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsdesk.llm import collocations, compression_classifier, repetitions
from tests.llm.texts import documents, no_documents, sample_rows

TEXTS = {r[0]: r[1] or "" for r in sample_rows()}


# ---------------------------------------------------------------- phrases

def plain_collocations(rows, min_count, percent, top, max_words=3):
    """The same report from a dictionary of all phrases."""
    f, n = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            own = re.findall("[^ \t]+", piece)
            n[lang] += len(own)
            for k in range(1, max_words + 1):
                f.update((lang, tuple(own[i:i + k])) for i in range(len(own) - k + 1))
    known = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= min_count}
    inside = {(lang, w[i:i + k]) for (lang, w), b in known.items() for k in range(2, len(w)) for i in range(len(w) - k + 1)
              if 100 * b >= percent * known[lang, w[i:i + k]]}
    best = collections.defaultdict(list)
    for (lang, w), a in known.items():
        if (lang, w) not in inside:
            score, k = min((10**6 * a * a // (f[lang, w[:k]] * f[lang, w[k:]]), k) for k in range(1, len(w)))
            best[lang].append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return {(lang, rank, w.decode(), -a, left, right, n[lang], -score) for lang, found in best.items()
            for rank, (score, a, w, left, right) in enumerate(sorted(found)[:top], 1)}


def phrase_rows():
    """Made-up texts of few words, with marks of every kind between them."""
    rng = random.Random(8)
    word = lambda: rng.choice(["new", "York", "york", "city", "é", "한국", "x\xa0y", "a", "b"])
    texts = [("".join(word() + rng.choice([" ", " ", " ", "\t", ", ", ". ", "\n", "\r\n", "!?"]) for _ in range(rng.randint(0, 60))),
              rng.choice(["en", "en", "en", None, "und", "ko", ""])) for _ in range(80)]
    return texts + [(None, "en"), ("", None), ("...", "zz"), ("New York City " * 40, "en"), ("a b c d e f", "few")]


@pytest.mark.parametrize("max_words, percent, top", [(3, 50, 2000), (3, 100, 5), (2, 50, 7), (5, 80, 2000)])
def test_collocations_equal_plain_counts(spark, tmp_path, monkeypatch, max_words, percent, top):
    # Small stretches and shards, so that phrases meet from several of both.
    monkeypatch.setattr(collocations, "SHARD_BYTES", 900)
    rows = phrase_rows()
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("clash")).repartition(4)
    found = collocations.collocations(docs, str(tmp_path / "a"), max_words, 4, percent, top)
    assert {tuple(r) for r in found.collect()} == plain_collocations(rows, 4, percent, top, max_words)


def test_stretches_end_with_pieces():
    data = np.frombuffer(b"one two. three four five six seven\neight, nine\n", np.uint8)
    cuts = list(collocations.segments(data, 10))
    assert [data[a:b].tobytes() for a, b in cuts] == [b"one two.", b" three four five six seven\n", b"eight,", b" nine\n"]


def test_scores_beyond_64_bits_are_exact(spark):
    many = 3_000_000_007
    counts = spark.createDataFrame([("en", "a b", 2, many), ("en", "a", 1, many + 1), ("en", "b", 1, many + 5)],
                                   "lang string, phrase string, words int, n long")
    row = collocations.score_cuts(counts.where("words = 2"), counts).first()
    assert row.score == 10**6 * many * many // ((many + 1) * (many + 5))


# ---------------------------------------------------------------- periodic runs

def plain_runs(text):
    """All maximal repetitions of four periods and six words, by trying every period."""
    out = []
    for q in range(1, len(text) // 4 + 1):
        i = 0
        while i + q < len(text):
            j = i
            while j + q < len(text) and text[j] == text[j + q]:
                j += 1
            size = j - i + q
            own = text[i:i + size]
            if j > i and size >= max(6, 4 * q) and not any(own[:size - r] == own[r:] for r in range(1, q)):
                out.append((i, size, q))
            i = max(j, i) + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def periodic_text(rng):
    n, letters = rng.randint(1, 60), rng.randint(1, 4)
    text = [rng.randrange(letters) for _ in range(n)]
    for _ in range(rng.randint(0, 2)):
        a, p = rng.randrange(n), rng.randint(1, 6)
        for i in range(a + p, min(n, a + rng.randint(1, 30))):
            text[i] = text[i - p]
    return text


def test_lyndon_words_by_definition():
    rng = random.Random(2)
    for _ in range(300):
        text = periodic_text(rng)[:25]
        longest = [max(j - i for j in range(i + 1, len(text) + 1) if all(text[i:j] < text[k:j] for k in range(i + 1, j)))
                   for i in range(len(text))]
        assert repetitions.lyndon_lengths(text) == longest


def test_runs_equal_every_period(spark):
    rng = random.Random(3)
    texts = {i: [f"w{c}" for c in periodic_text(rng)] for i in range(800)}
    rows = [(i, "\n ".join(t)) for i, t in texts.items()] + [(None, "a a a a a a a"), (-1, None), (-2, " \t"), (-3, "A a A a A a A a A")]
    found = repetitions.repetitions(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    for i, text in texts.items():
        runs = plain_runs(text)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i] == (runs, " ".join(w for k, w in enumerate(text) if k not in dropped))
    assert got[None] == ([(0, 7, 1)], "a") and got[-1] == got[-2] == ([], "") and got[-3] == ([(0, 9, 2)], "A a")


def test_digests_name_the_longest_run(spark):
    runs = [(0, 8, 2), (9, 12, 3), (30, 12, 1)]
    table = spark.createDataFrame([(1, runs, "a"), (2, [], "")], f"doc_id long, runs {repetitions.RUNS}, collapsed string")
    rows = {r.doc_id: tuple(r)[1:6] for r in repetitions.repetition_digests(table).collect()}
    assert rows == {1: (3, 9, 12, 3, 4000), 2: (0, None, None, None, None)}


# ---------------------------------------------------------------- quality by compression

def made_up_texts(n):
    """Prose-like texts, and shouted ones as the bad kind."""
    rng = random.Random(9)
    words = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(500)]
    rows = []
    for i in range(n):
        text = " ".join(rng.choice(words) for _ in range(rng.randint(20, 200)))
        rows.append((i, text.upper().replace(" ", "!! ") if i % 4 == 0 else text, int(i % 4 != 0)))
    return rows


def test_quality_of_held_out_texts(spark):
    rows = made_up_texts(800)
    table = spark.createDataFrame([*rows, (800, None, None), (801, "", 1), (801, "", 0)], "doc_id long, text string, quality int")
    classifier = compression_classifier.train(table, table, F.col("doc_id") % 5 != 0)
    found = {r.doc_id: r for r in compression_classifier.score_quality(table, classifier).collect()}
    held_out = [(found[i].predicted, good) for i, _, good in rows if i % 5 == 0]
    assert sum(p == good for p, good in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found.values()) and found[800].score == found[801].score


@pytest.mark.parametrize("labels, score", [([1] * 9, 1), ([0] * 9, 0), ([None] * 9, 1), ([], 1)])
def test_labels_of_one_kind_decide(spark, labels, score):
    table = spark.createDataFrame([(i, f"text {i} of a kind", x) for i, x in enumerate(labels)] or [], "doc_id long, text string, quality int")
    texts = spark.createDataFrame([(1, "any text")], "doc_id long, text string")
    assert compression_classifier.score_quality(texts, compression_classifier.train(table, table)).first().predicted == score


def test_long_texts_are_judged_like_short_ones():
    good, bad = (compression_classifier.build_dictionary([t.encode() for _, t, q in made_up_texts(400) if q == kind]) for kind in (1, 0))
    text = " ".join(t for _, t, q in made_up_texts(200) if q)
    short, long = compression_classifier.size_differences(pa.array([text[:4000].encode(), text.encode() * 5]), good, bad)
    assert short > 0 and long == pytest.approx(short, rel=0.3)


def test_scale_never_falls():
    rng = np.random.default_rng(1)
    x = rng.normal(size=500)
    scale = compression_classifier.fit_scale(x, (x + rng.normal(size=500) > 0).astype(float), np.ones(500))
    chances = scale(np.linspace(-9, 9, 200))
    assert (np.diff(chances) > 0).all() and chances[0] < 0.05 and chances[-1] > 0.95


def test_odd_and_empty_tables(spark, tmp_path):
    docs, none = documents(spark), no_documents(spark)
    assert repetitions.repetitions(docs).count() == len(TEXTS)
    assert {tuple(r) for r in collocations.collocations(docs, str(tmp_path / "a")).collect()} == plain_collocations(
        [(r[1], r[2]) for r in sample_rows()], 10, 50, 2000)
    assert repetitions.repetitions(none).count() == collocations.collocations(none, str(tmp_path / "b")).count() == 0
    classifier = compression_classifier.train(none, none.selectExpr("doc_id", "1 quality"))
    assert compression_classifier.score_quality(none, classifier).count() == 0
