"""Each corpus operator against a plain version of its rule, on small odd tables."""

import collections
import hashlib
import math
import os
import re
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsdesk.llm import (bpe, chat, language_model, licences, near_duplicates, packing, quality, token_files, top_k,
                          toxicity)
from newsdesk.llm import words as words_module
from newsdesk.llm.selection import only_kept
from newsdesk.llm.tokens import vocabulary
from tests.llm.texts import documents, no_documents, sample_rows

TEXTS = {r[0]: r[1] or "" for r in sample_rows()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


def rows_of(df):
    return {r[0]: tuple(r) for r in df.collect()}


def plain_model(texts):
    """The back-off model of the given token lists, from plain counts."""
    runs = [collections.Counter() for _ in range(4)]
    for t in texts:
        padded = [None, *t]
        for n in (1, 2, 3):
            runs[n].update(tuple(padded[i - n + 1:i + 1]) for i in range(max(1, n - 1), len(padded)))
    one, two, three = runs[1:]
    n, v, less = sum(one.values()), len(one), language_model.DISCOUNT
    seen = lambda u: one[u,]

    def chance(before, w):
        p = (one[w,] - less if one[w,] else less * v) / n
        p = (two[before[-1], w] + language_model.PRIORS[0] * p) / (seen(before[-1]) + language_model.PRIORS[0])
        if before[-1] is None:
            return p
        return (three[(*before[-2:], w)] + language_model.PRIORS[1] * p) / (two[tuple(before[-2:])] + language_model.PRIORS[1])

    return one, n, v, chance


@pytest.mark.parametrize("block_tokens", [1, 2000, 10**9])
def test_language_model_equals_plain_counts(docs, folder, monkeypatch, block_tokens):
    """Small blocks make runs of words meet in the shards."""
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(language_model, "SHARD_COUNTS", 3000)
    held = lambda d: d % 4 == 1
    found = rows_of(language_model.score_texts(docs, F.col("doc_id") % 4 != 1, folder))
    texts = {d: words(folded(t)) + [None] for d, t in TEXTS.items()}
    one, n, v, chance = plain_model([t for d, t in texts.items() if not held(d)])
    for d, t in texts.items():
        assert found[d][:5] == (d, held(d), len(t), sum(one[w,] > 0 for w in t), n)
        assert found[d][5] == pytest.approx(sum(math.log10((one[w,] + 0.5) / (n + 0.5 * (v + 1))) for w in t))
        assert found[d][6] == pytest.approx(sum(math.log10(chance([None, *t[:i]], w)) for i, w in enumerate(t)))


def test_arcs_of_each_state_sum_to_one():
    texts = [["a", "b", "a", None], ["a", "b", "c", None], ["b", None]]
    one, n, v, chance = plain_model(texts)
    for before in ([None], [None, "a"], ["a", "b"], ["c", "a"], ["x", "y"]):
        assert sum(chance(before, w) for w in ("a", "b", "c", None, "unknown")) == pytest.approx(1)


def test_token_files_read_back(spark, docs, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary(token_files.TOKENIZER))
    found, start = rows_of(token_files.token_files(docs, folder)), 0
    expected = {d: tokenizer.encode(t, add_special_tokens=False).ids + [2] for d, t in TEXTS.items()}
    for d, ids in sorted(expected.items()):
        assert found[d][:4] == (d, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    index = spark.read.parquet(os.path.join(folder, "index")).where("doc_id % 7 = 3")
    read = token_files.read_records(spark, os.path.join(folder, "records"), index)
    assert rows_of(read) == {d: (d, ids) for d, ids in expected.items() if d % 7 == 3}


def test_files_are_cut_by_bytes(spark, folder):
    """Long texts stand together; repeated and missing numbers as well."""
    sizes = [10] * 300 + [4000] * 20 + [0] * 5
    rows = [(2 * i, "a " * (n // 2)) for i, n in enumerate(sizes)] + [(None, "b " * 50)] * 3 + [(8, "c")] * 4
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = token_files.token_files(table, folder, file_bytes=10_000).collect()
    assert len(found) == len(rows)
    before = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == before
        before += r.n_tokens
    assert [r.doc_id for r in sorted(found, key=lambda r: r.start)] == sorted((d for d, _ in rows), key=lambda d: -1 if d is None else d)
    held = collections.Counter()
    for r in found:
        held[r.file] += sizes[r.doc_id // 2] if r.doc_id else 100
    assert len(held) > 5 and max(held.values()) <= 14_000


def test_files_follow_one_another_by_number(spark):
    entries = spark.createDataFrame([(f"part-{n}-x.txt", 0, i, 0, 10**i, 0) for i, n in enumerate(["00002", "10001", "99999", "100000"])],
                                    token_files.INDEX)
    assert {r.doc_id: r.start for r in token_files.with_starts(entries).collect()} == {0: 0, 1: 1, 2: 11, 3: 111}


def test_damaged_record_is_refused():
    record = bytearray(token_files.frame(4, 2, b"\1\0\2\0") + b"\n")
    assert token_files.record_at(bytes(record), 0)[0] == 4
    record[22] ^= 1
    with pytest.raises(ValueError, match="damaged record"):
        token_files.record_at(bytes(record), 0)


def test_licence_places(docs):
    for d, row in rows_of(licences.scan_licences(docs)).items():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(TEXTS[d]))
        places = [(i, label) for phrase, label in licences.BASE_PHRASES.items()
                  for i in range(len(own)) if own[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert row[1:6] == (len(own), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))
        assert 0 <= row[7] <= 1


@pytest.mark.parametrize("expression, freedom, labels", [
    ("MIT", 0.9, ["mit"]), ("(MIT OR GPL-3.0-only) AND CC-BY-4.0", 0.9, ["mit", "gpl", "cc-by"]),
    ("MIT AND GPL-2.0-or-later WITH Classpath-exception-2.0", 0.75, ["mit", "gpl"]), ("MIT OR", 0.9, ["mit"]), (") AND (", None, [])])
def test_licence_expressions(expression, freedom, labels):
    assert licences.evaluate(expression) == (freedom, labels)


def test_quality_counts(docs, folder):
    for d, row in rows_of(quality.quality_verdicts(docs, docs.selectExpr("doc_id", "1 quality"), folder)).items():
        own, seen, again = words(TEXTS[d]), set(), 0
        for line in TEXTS[d].split("\n"):
            if words(line):
                again += line in seen
                seen.add(line)
        windows = list(zip(own, own[1:], own[2:]))
        many = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)}
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        assert row[1:7] == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", TEXTS[d])), again, len(repeated), failed)
        assert not (failed and row[7])


def measured_texts(spark, groups):
    """Made-up measures: ``(texts, tokens, entropy, its spread, near copies?, quality label)`` for each group."""
    rng, rows = np.random.default_rng(5), []
    for n, tokens, entropy, spread, copies, label in groups:
        for _ in range(n):
            i = len(rows)
            rows.append((i, 200, 0, tokens, 4 + rng.normal(0, spread / 3), 0.0, entropy + rng.normal(0, spread), "en", "latin",
                         -1 if copies else i, label))
    table = spark.createDataFrame(rows, "doc_id long, n_words long, n_repeat_words long, n_tokens long, chars_per_token double, "
                                        "byte_share double, token_entropy double, lang string, script string, family long, quality int")
    kept = rows_of(quality.judge(table.withColumns({c: F.lit(0) for c in ("word_chars", "n_symbols", "n_dup_lines")}), table)
                   .select("doc_id", "kept"))
    return [kept[i][1] for i in range(len(rows))]


def test_many_copies_reject_no_other_text(spark):
    assert all(measured_texts(spark, [(100, 300, 7.0, 0.1, False, 1), (300, 300, 7.0, 0.001, True, 1)]))


def test_common_junk_is_rejected(spark):
    """More than a third of the texts are junk of one kind; few of them are labelled."""
    kept = measured_texts(spark, [(200, 300, 7.0, 0.1, False, 1), (110, 300, 5.5, 0.05, False, None), (10, 300, 5.5, 0.05, False, 0)])
    assert all(kept[:200]) and not any(kept[200:])


def test_longest_text_is_judged(spark):
    kept = measured_texts(spark, [(200, 300, 7.0, 0.1, False, 1), (1, 9000, 7.0, 0.1, False, 1), (1, 20000, 3.0, 0.1, False, None)])
    assert all(kept[:201]) and not kept[201]


def test_near_copies_share_a_family():
    rng = np.random.default_rng(6)
    text = [f"word{i}" for i in rng.integers(0, 5000, 200)]
    copies = [" ".join([*text[:i], "edited", *text[i + 1:]]) for i in range(0, 200, 5)]
    others = [" ".join(rng.permutation(text)) for _ in range(40)]
    found = quality.measure(pa.array([*copies, *others, "", "two words"]), quality.fertility(quality.piece_model()))["family"]
    assert len(set(found[:40].tolist())) <= 4 and len(set(found[40:80].tolist())) == 40


def test_top_k_equals_brute_force(spark, folder):
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in rng.normal(size=6)] for i in range(60)}
    vectors |= {i: vectors[3] for i in range(60, 75)} | {75: None, 76: [1.0, None] * 3, 77: [float("nan")] * 6, 78: [1.0, 2.0], 79: []}
    table = top_k.scaled(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(4))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items() if i < 75 or i == 78}
    expected = []
    for q in (i for i in whole if i % 3 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    found = top_k.top_k(table, table.where("vec_id % 3 = 0"), folder, query_block=7)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    # The result refers to no block of queries, however many there were.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan and "Union" not in plan


def test_cutoff_saves_partial_scores():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(2000, 64))
    vectors = np.floor(1024 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.int64)
    scores = vectors[:20] @ vectors.T
    for cutoffs in (np.sort(scores, axis=1)[:, -11], np.full(20, -(1 << 62)), np.full(20, 1 << 40)):
        q, v, score, computed = top_k.reaching(vectors[:20], vectors, cutoffs)
        assert sorted(zip(q, v, score)) == [(i, j, scores[i, j]) for i, j in np.argwhere(scores >= cutoffs[:, None])]
        # The first phase computes every partial score.
        assert computed <= top_k.LISTS * scores.size * (0.85 if cutoffs[0] > 0 else 1)


def test_queries_that_share_a_number_are_one(spark, folder):
    table = spark.createDataFrame([(1, [3, 0]), (1, [2, 0]), (1, [2, 0]), (2, [5, 1]), (2, [5, 1]), (3, [7, 7])], "vec_id long, v array<long>")
    found = top_k.top_k(table, table.where("vec_id < 3"), folder, k=3, query_block=1).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 14), (1, 2, 2, 10), (1, 3, 2, 10), (2, 1, 3, 42), (2, 2, 1, 15), (2, 3, 1, 10)]


def test_byte_pairs_equal_the_tokeniser(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary(bpe.TOKENIZER))
    ids = {d: tokenizer.encode(t, add_special_tokens=False).ids for d, t in TEXTS.items()}
    digest = lambda x: hashlib.sha256(x).hexdigest()
    assert rows_of(bpe.round_trip_digests(docs)) == {
        d: (d, len(x), digest(np.array(x, "<u4").tobytes()), digest(TEXTS[d].encode())) for d, x in ids.items()}
    assert rows_of(bpe.decode_ids(bpe.encode_texts(docs))) == {d: (d, t) for d, t in TEXTS.items()}


def test_near_duplicates_equal_all_pairs(docs, folder):
    sets = {}
    for d, t in TEXTS.items():
        own = words(folded(t))
        sets[d] = {tuple(own[i:i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set())
    component = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = near_duplicates.near_duplicates(docs, folder)
    assert rows_of(found) == {d: (d, len(s), component[d], component[d] == d) for d, s in sets.items()}
    assert only_kept(docs, found).count() == sum(component[d] == d for d in sets)


def test_comparing_sets_leaves_the_texts_in_place(spark, tmp_path):
    """Only the numbers of the documents to compare are sent around, and each meeting takes one shuffle."""
    documents(spark).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    ids = spark.createDataFrame([(d,) for d in list(TEXTS)[:5]], "doc_id long")
    assert "Exchange hashpartitioning" not in plan(near_duplicates.text_sets(stored, ids))

    keys = [(7, 1, 5), (7, 2, 3), (7, 3, 3), (8, 1, 0), (9, 4, 1), (9, 1, 2)]
    met = near_duplicates.meetings(spark.createDataFrame(keys, "key long, doc_id long, place int"))
    assert plan(met).count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, met.collect())) == [(7, 1, 2), (7, 2, 2), (7, 3, 2), (9, 1, 4), (9, 4, 4)]


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_components_with_labels_broadcast_or_shuffled(spark, monkeypatch, most):
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROW_LIMIT", most)
    chain = [(i, i + 1) for i in range(10, 40)]
    links = spark.createDataFrame([*chain, (3, 90), (80, 90), (80, 85), (5, 6), (5, 6)], "a long, b long")
    found = {r.doc_id: r.component_id for r in near_duplicates.components(links).collect()}
    assert found == dict.fromkeys(range(10, 41), 10) | dict.fromkeys((3, 80, 85, 90), 3) | {5: 5, 6: 5}


def test_row_without_number_stands_for_no_other(spark, folder):
    texts = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    found = near_duplicates.near_duplicates(texts, folder)
    assert rows_of(found) == {None: (None, 2, None, True), 1: (1, 2, 1, True), 2: (2, 2, 1, False)}


def test_toxicity_on_held_out_texts(spark):
    """The insults are made up for the test."""
    rng = np.random.default_rng(4)
    plain = [f"word{i}" for i in range(400)]
    rows = []
    for i in range(600):
        text = list(rng.choice(plain, 40))
        if i % 5 == 0:
            text[7] = ["grumblehead", "snortface", "grumbleheads"][i % 3]
        rows.append((i, " ".join(text), int(i % 5 == 0), int(i % 7 != 0)))
    table = spark.createDataFrame([*rows, (600, None, None, None), (601, "", 0, 1)], "doc_id long, text string, toxic int, quality int")
    chain = toxicity.train_chain(table, table.where("doc_id % 2 = 0"))
    found = rows_of(toxicity.score_toxicity(table, chain))
    right = sum(found[i][1] == bool(toxic) for i, _, toxic, _ in rows if i % 2)
    assert right >= 0.98 * 300
    assert found[600][2] and found[601][2]
    unlabelled = toxicity.train_chain(table, table.where("toxic is null"))
    assert toxicity.without_toxic(table, unlabelled).count() == 602


def test_chat_round_trip_and_best_branch(spark):
    """Made-up turns that hold control strings, backslashes and line feeds."""
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "\\", "\\n<|", "<\\|", None, "", "a\n\nb"]
    rows = [(1, i, i - 1 if i else None, ["user", "assistant", "a\nb\\n"][i % 3], t, 0.0) for i, t in enumerate(odd)]
    # A tree whose second branch scores more, an orphan and a cycle.
    rows += [(2, 0, None, "user", "q", 0.0), (2, 1, 0, "assistant", "bad", 1.0), (2, 2, 0, "assistant", "good", 2.0),
             (3, 5, 4, "user", "orphan", None), (4, 0, 1, "user", "x", 0.0), (4, 1, 0, "user", "y", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    found = {r.tree: r for r in chat.format_paths(messages).withColumn("turns", chat.read_back(F.col("text"))).collect()}
    assert [tuple(t) for t in found[1].turns] == [(r[3], r[4] or "") for r in rows[:len(odd)]]
    assert [found[1].text[m.start:m.start + m.length] for m in found[1].mask] == ["\\\\", ""]
    assert [t.text for t in found[2].turns] == ["q", "good"]
    assert sorted(found) == [1, 2, 3]
    assert sorted(r.leaf for r in chat.format_paths(messages, branches=2).where("tree = 2").collect()) == [1, 2]


def test_turns_without_conversation_are_kept(spark):
    """Made-up turns."""
    talks = spark.createDataFrame([(None, 0, "user", "q"), (None, 1, "assistant", "a"), (1, 0, "user", "x")],
                                  "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(talks).withColumn("turns", chat.read_back(F.col("text"))).collect()
    assert {r.conv_id: [t.text for t in r.turns] for r in found} == {None: ["q", "a"], 1: ["x"]}


def test_packing_keeps_every_token(docs, folder):
    found = packing.pack_documents(docs, folder, capacity=256).collect()
    ends, lengths = collections.Counter(), collections.Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == lengths[r.doc_id] == 256 * r.piece
        lengths[r.doc_id] += r.length
    assert max(ends.values()) <= 256 and set(lengths) == set(TEXTS)
    assert len(ends) <= 1.02 * sum(lengths.values()) / 256 + 1


def test_packed_ids_equal_the_tokeniser(docs, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary(packing.TOKENIZER))
    ids = {d: tokenizer.encode(t, add_special_tokens=False).ids + [0] for d, t in TEXTS.items()}
    for r in packing.pack_documents(docs, folder, capacity=100).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())


def test_search_needs_fewer_sequences_than_best_fit():
    """Three or four pieces fill a sequence, so the order of placing matters."""
    for seed in range(3):
        rng = np.random.default_rng(seed)
        lengths = rng.integers(500, 800, 300)
        plain = packing.best_fit(np.full(300, -1), np.argsort(-lengths, kind="stable"), lengths, 2048)
        found = packing.evolve(lengths, [], 2048, rng)
        assert np.bincount(found, lengths).max() <= 2048 and found.max() < plain.max()


def test_crossover_places_each_piece_once():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 200)
    a, b = (packing.best_fit(np.full(200, -1), rng.permutation(200), lengths, 128) for _ in range(2))
    child = packing.cross(a, b, lengths, 128, rng)
    assert (child >= 0).all() and np.bincount(child, lengths).max() <= 128


def test_rows_without_number_are_kept(spark, tmp_path):
    """Other numbers stay exact beside them, also those that no float holds."""
    big, place = (1 << 53) + 1, lambda name: str(tmp_path / name)
    text = "some words that make a text of more than five words"
    table = spark.createDataFrame([(None, text), (None, None), (big, text), (big + 2, "other")], "doc_id long, text string").coalesce(1)
    results = [language_model.score_texts(table, F.lit(True), place("a")), token_files.token_files(table, place("b")),
               licences.scan_licences(table), bpe.round_trip_digests(table), near_duplicates.near_duplicates(table, place("c")),
               packing.pack_documents(table, place("d")), toxicity.score_toxicity(table, toxicity.train_chain(table, table.selectExpr("doc_id", "1 toxic", "0 quality")))]
    for found in results:
        assert sorted((r.doc_id for r in found.select("doc_id").collect()), key=lambda d: d or 0) == [None, None, big, big + 2]


def test_marks_that_disagree(spark):
    """Each category takes the highest mark of a document, in whatever order the rows come. The insult is made up."""
    texts = spark.createDataFrame([(i, f"word{i % 9} text" + " grumblehead" * (i % 2)) for i in range(60)], "doc_id long, text string")
    marks = [(i, j * (i % 2), 1) for i in range(60) for j in (0, 1)]
    chains = [toxicity.train_chain(texts, spark.createDataFrame(rows, "doc_id long, toxic int, quality int"),
                                   categories=(("toxic", "toxic", 1),)) for rows in (marks, marks[::-1])]
    for chain in chains:
        found = toxicity.score_toxicity(texts, chain, categories=(("toxic", "toxic", 1),)).collect()
        assert all(r.toxic == bool(r.doc_id % 2) for r in found)


def test_empty_tables_give_no_rows(spark, tmp_path):
    none, place = no_documents(spark), lambda name: str(tmp_path / name)
    results = [language_model.score_texts(none, F.lit(True), place("a")), token_files.token_files(none, place("b")),
               licences.scan_licences(none), quality.quality_verdicts(none, none.selectExpr("doc_id", "1 quality"), place("c")), bpe.round_trip_digests(none),
               near_duplicates.near_duplicates(none, place("d")), packing.pack_documents(none, place("e")),
               toxicity.score_toxicity(none, toxicity.train_chain(none, none.selectExpr("doc_id", "1 toxic", "1 quality")))]
    assert [r.count() for r in results] == [0] * len(results)
    vectors = top_k.scaled(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert top_k.top_k(vectors, vectors, place("f")).count() == 0
    talks = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(talks).count() == 0


def test_blocks_hash_like_whole_texts(monkeypatch):
    rng = np.random.default_rng(3)
    data = rng.integers(97, 100, 5000).astype(np.uint8)
    starts = rng.integers(0, 4000, 300)
    ends = starts + rng.integers(0, 1000, 300)
    whole = words_module.span_hashes(data, starts, ends)
    monkeypatch.setattr(words_module, "BLOCK_BYTES", 64)
    assert (words_module.span_hashes(data, starts, ends) == whole).all()


def test_texts_of_a_small_language_are_kept(spark, folder):
    """Made-up prose; the few Cyrillic texts are the same kind of prose in other letters."""
    rng = np.random.default_rng(11)
    vocabulary = ["".join(rng.choice(list("bdklmnrst")) + rng.choice(list("aeiou")) for _ in range(rng.integers(1, 4))) for _ in range(400)]
    cyrillic = str.maketrans("bdklmnrstaeiou", "бдклмнрстаеиоу")
    rows = []
    for i in range(420):
        text = " ".join(rng.choice(vocabulary, 120))
        rows.append((i, text.translate(cyrillic) if i < 20 else text, "ru" if i < 20 else "en", 1))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    found = rows_of(quality.quality_verdicts(table, table, folder).select("doc_id", "kept", "script"))
    assert all(found[i] == (i, True, "cyrillic") for i in range(20)) and sum(r[1] for r in found.values()) >= 415


def test_script_of_most_letters():
    texts = ["abc été", "привет мир ok", "αβγ", "שלום", "سلام", "안녕하세요 hi", "漢字かな漢字", "12 !?", ""]
    data, at = words_module.joined(pa.array(texts))
    assert quality.scripts(data, at).tolist() == ["latin", "cyrillic", "greek", "hebrew", "arabic", "hangul", "han", "latin", "latin"]


def test_ended_task_holds_nothing_when_memory_is_given_back(monkeypatch):
    class Vocabulary:
        pass

    loaded, held = [], []

    def run(batches):
        vocabulary = Vocabulary()
        loaded.append(weakref.ref(vocabulary))
        yield from batches

    monkeypatch.setattr(words_module, "give_back", lambda: held.append(loaded[0]() is not None))
    assert list(words_module.tidy(run)(iter([1, 2]))) == [1, 2]
    assert held == [False]
