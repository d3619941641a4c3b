import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from newsdesk.operators import keywords as kw
from newsdesk.operators.sampling import mark_training_rows
from newsdesk.plans import models as mo
from newsdesk.plans.articles import cleanse_articles_job
from newsdesk.sources.tables import read_table

CASES = [
    ("training_split", mo.training_split_job),
    ("holdout_rows", mo.holdout_rows_job),
    ("keyword_sample", mo.keyword_sample_job),
    ("keyword_candidates", mo.keyword_candidates_job),
]


def test_split_sizes_per_class(spark):
    rows = [(f"a{i}", 0) for i in range(10)] + [(f"b{i}", 1) for i in range(4)] + [("c", 2)]
    df = spark.createDataFrame(rows, "news_text string, induty_code int")
    got = {r.induty_code: r.n for r in mo.training_split(df).groupBy("induty_code").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert got == {0: 8, 1: 3}


def test_split_partitions_usable_rows(spark, sf001):
    texts = read_table(spark, sf001, "training_texts")
    both = mo.training_split(texts).unionByName(mo.holdout_rows(texts))
    usable = mo.usable_training(texts)
    assert both.exceptAll(usable).count() == 0 and usable.exceptAll(both).count() == 0


def test_split_independent_of_partitioning(spark, sf001):
    texts = mo.usable_training(read_table(spark, sf001, "training_texts"))
    a = mark_training_rows(texts, "induty_code", "news_text").where("in_training")
    b = mark_training_rows(texts.repartition(5, "news_text"), "induty_code", "news_text",
                           hex_digits=1).where("in_training")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "classifier")
    model, metrics = mo.train_and_evaluate(read_table(spark, sf001, "training_texts"), path)
    return path, model, {r.split: r for r in metrics.collect()}


def test_classifier_accuracy(trained):
    _, _, metrics = trained
    assert set(metrics) == {"train", "test"}
    assert all(0.0 <= m.accuracy <= 1.0 for m in metrics.values())
    assert metrics["test"].accuracy >= 0.7


def test_saved_model_predicts_the_same(spark, sf001, trained):
    path, model, _ = trained
    articles = cleanse_articles_job(spark, sf001)
    a = mo.classify_articles(model, articles)
    b = mo.classify_articles(PipelineModel.load(path), articles)
    assert a.exceptAll(b).count() == 0
    names = {r.industry_name for r in a.select("industry_name").distinct().collect()}
    assert names <= {"금융업", "IT정보통신업", "건설업", "화학제약", "음식료업", "기계장비", "판매유통", "기타"}
    assert a.count() == articles.count()


def test_probabilities_sum_to_100_and_agree(spark, sf001, trained):
    _, model, _ = trained
    articles = cleanse_articles_job(spark, sf001)
    pct = mo.class_probabilities(model, articles)
    per_article = pct.groupBy("article_title", "article_text").agg(
        F.sum("percent").alias("total"), F.count(F.lit(1)).alias("n"),
        F.min("percent").alias("low"), F.max("percent").alias("high"),
        F.min_by("class", F.struct(-F.col("percent"), F.col("class"))).alias("best"))
    assert per_article.where((F.abs(F.col("total") - 100) > 1e-6) | (F.col("n") != 8)
                             | (F.col("low") < 0) | (F.col("high") > 100)).count() == 0
    named = mo.classify_articles(model, articles)
    names = F.array(*[F.lit(n) for n in ("금융업", "IT정보통신업", "건설업", "화학제약", "음식료업",
                                         "기계장비", "판매유통", "기타")])
    joined = per_article.join(named, ["article_title", "article_text"])
    assert joined.where(F.element_at(names, F.col("best") + 1) != F.col("industry_name")).count() == 0


def test_candidates_edge_cases(spark):
    # Made-up bodies: only stop words, only one-letter tokens, and mixed case.
    df = spark.createDataFrame([("u1", "기자 뉴스, 서울"), ("u2", "a b 가 1"), ("u3", "AI ai Ai 금리 기자회견"),
                                ("u4", None)], "url string, article_text string")
    got = sorted((r.url, r.candidate) for r in kw.keyword_candidates(df, ["기자", "뉴스", "서울"]).collect())
    assert got == [("u1", "none"), ("u2", "none"), ("u3", "ai"), ("u3", "금리"), ("u3", "기자회견")]


def test_closest_candidate(spark):
    docs = spark.createDataFrame([("d", [1.0, 0.0])], "url string, vector array<float>")
    cands = spark.createDataFrame([("d", "aa"), ("d", "bb"), ("d", "cc"), ("d", "zz")], "url string, candidate string")
    words = spark.createDataFrame([("aa", [1.0, 1.0]), ("bb", [0.0, 1.0]), ("cc", [0.0, 0.0])],
                                  "candidate string, vector array<float>")
    best = kw.extract_keywords(docs, cands, words).collect()
    assert [(r.url, r.keyword) for r in best] == [("d", "aa")]


def test_each_pick_is_the_closest_candidate(spark):
    # Made-up bodies; one URL has two, and "said" is in every body.
    rows = [("u1", "bank rate said rate"), ("u1", "rate falls"), ("u2", "chip fab said"), ("u3", "said"), ("u4", "!")]
    docs = spark.createDataFrame(rows, "url string, article_text string")
    vectors = {(r.kind, r.key): np.array(r.vector) for r in mo.embed_text(docs).collect()}
    assert {k for kind, k in vectors if kind == "candidate"} == {"bank", "rate", "said", "falls", "chip", "fab", "none"}
    assert {k for kind, k in vectors if kind == "article"} == {"u1", "u2", "u3"}
    picks = {r.url: r.keyword for r in mo.extract_keywords(docs).collect()}

    def closeness(body, word):
        length = np.linalg.norm(body) * np.linalg.norm(word)
        return body @ word / length if length else 0.0

    for url in ("u1", "u2", "u3"):
        own = sorted({w for u, t in rows if u == url for w in t.split()})
        assert picks[url] == max(own, key=lambda w: round(closeness(vectors["article", url], vectors["candidate", w]), 6))
    assert picks["u1"] == "rate" and picks["u4"] == "none"


def test_words_used_alike_lie_close_together(spark):
    # Made-up sentences: "bank" and "lender" stand among the same words, "chip" among others.
    rng = np.random.default_rng(5)
    money, parts = (["loan", "rate", "credit", "deposit"], ["wafer", "fab", "silicon", "circuit"])
    rows = []
    for i in range(120):
        word, near = [("bank", money), ("lender", money), ("chip", parts)][i % 3]
        a, b, c, d = rng.permutation(near)
        rows.append((f"u{i}", f"{a} {b} {word} {c} {d}"))
    docs = spark.createDataFrame(rows, "url string, article_text string")
    vector = {r.word: np.array(r.vector) for r in kw.learn_vocabulary(kw.article_words(docs)).collect()}

    def closeness(a, b):
        return vector[a] @ vector[b] / np.linalg.norm(vector[a]) / np.linalg.norm(vector[b])

    assert closeness("bank", "lender") > 0.6 > 0.3 > closeness("bank", "chip")


def test_split_with_hot_copies(spark):
    # One text copied onto a third of all rows of its class, plus distinct texts.
    rows = [("hot", 0)] * 300 + [(f"t{i}", 0) for i in range(600)] + [(f"u{i}", 1) for i in range(7)]
    df = spark.createDataFrame(rows, "news_text string, induty_code int")
    marked = mark_training_rows(df, "induty_code", "news_text", 0.8, copies_per_task=16)
    sizes = {r.induty_code: r.n for r in marked.where("in_training").groupBy("induty_code").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {0: 720, 1: 5}
    assert marked.count() == len(rows)
    import hashlib
    order = sorted((hashlib.md5(f"0:{t}".encode()).hexdigest(), t) for t, c in set(rows) if c == 0)
    expected_hot, seen = 0, 0
    for _, t in order:
        n = 300 if t == "hot" else 1
        take = max(0, min(n, 720 - seen))
        if t == "hot":
            expected_hot = take
        seen += n
    got_hot = marked.where("in_training AND news_text = 'hot'").count()
    assert got_hot == expected_hot


def test_classifier_with_missing_classes(spark, tmp_path):
    # Made-up texts for three of the eight classes only.
    words = {1: "cloud server chip", 5: "robot engine crane", 6: "mart retail store"}
    rows = [(f"{words[c]} {words[c]} note{i}", c) for c in words for i in range(6)]
    df = spark.createDataFrame(rows, "news_text string, induty_code int")
    model, metrics = mo.train_and_evaluate(df, str(tmp_path / "model"))
    got = {r.split: r.accuracy for r in metrics.collect()}
    assert got["train"] == 1.0 and got["test"] == 1.0
    arts = spark.createDataFrame([("t", "u", "robot engine", "p", None)],
                                 "article_title string, url string, article_text string, press string, issue_date date")
    assert mo.classify_articles(model, arts).first().industry_name == "기계장비"
    pct = {r["class"]: r.percent for r in mo.class_probabilities(model, arts).collect()}
    assert len(pct) == 8 and abs(sum(pct.values()) - 100) < 1e-6
    assert all(pct[c] == 0.0 for c in (0, 2, 3, 4, 7)) and max(pct, key=pct.get) == 5


def test_classify_with_a_callers_model(spark):
    import numpy as np

    from newsdesk.operators.classifier import classify_with

    def make_predict_fn():
        # A made-up stand-in for a loaded model: scores by word presence.
        words = ["은행", "서버", "아파트", "신약", "라면", "로봇", "마트"]

        def predict(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), 8))
            for i, text in enumerate(texts):
                for cls, word in enumerate(words):
                    out[i, cls] = text.count(word)
                out[i, 7] = 0.5
            return out

        return predict

    arts = spark.createDataFrame([("a", "은행 대출 은행"), ("b", "신규 서버 증설"), ("c", "날씨")],
                                 "url string, article_text string")
    got = {r.url: r.industry_name for r in classify_with(arts, make_predict_fn).collect()}
    assert got == {"a": "금융업", "b": "IT정보통신업", "c": "기타"}


def test_keywords_with_a_callers_encoder(spark):
    import numpy as np

    def make_encode_fn():
        # A made-up encoder: counts of two marker letters.
        def encode(texts: np.ndarray) -> np.ndarray:
            return np.array([[t.count("a"), t.count("b")] for t in texts], dtype=np.float32)

        return encode

    docs = spark.createDataFrame([("d1", "aaa ab zz")], "url string, article_text string")
    cands = kw.keyword_candidates(docs, [])
    doc_vectors = kw.embed_with(docs, make_encode_fn, "url", "article_text")
    cand_vectors = kw.embed_with(cands.select("candidate").distinct(), make_encode_fn, "candidate", "candidate")
    best = kw.extract_keywords(doc_vectors, cands, cand_vectors).first()
    assert best.keyword == "aaa"


def test_candidates_with_a_callers_tokenizer(spark):
    import pandas as pd
    from pyspark.sql import functions as F

    @F.pandas_udf("array<string>")
    def nouns(texts: pd.Series) -> pd.Series:
        # A made-up stand-in for a tagger: drops a trailing particle.
        return texts.map(lambda t: [w[:-2] if w.endswith("으로") else w for w in t.split()])

    docs = spark.createDataFrame([("u1", "금리로 대출으로 대출")], "url string, article_text string")
    got = sorted(r.candidate for r in kw.keyword_candidates(docs, [], tokenize=nouns).collect())
    assert got == ["금리로", "대출"]
