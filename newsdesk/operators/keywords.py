"""Keyword extraction: candidates, embeddings and the closest candidate.

Candidates are an article's distinct word tokens after stop-word removal.
A word's vector comes from the words that stand near it in all articles; a
body's vector is the sum of its words' vectors, rare words counting more.
Each article keeps the candidate closest to its body by cosine similarity.
Everything runs as joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.functions.numeric import cosine
from newsdesk.operators.joins import bounded_broadcast
from newsdesk.operators.ranking import top_k_per_group
from newsdesk.session import materialize

# Maximal runs of Unicode letters, digits and underscore.
WORD_PATTERN = r"[\p{L}\p{Nd}_]+"
NO_KEYWORD = "none"
VECTOR_SIZE = 64
FREQUENT_SHARE = 1000
FREQUENT_WORDS = 200_000
NEAR_WORDS = 2
OWN_WEIGHT = 0.5


def tokens(text_col: str) -> F.Column:
    return F.regexp_extract_all(F.col(text_col), F.lit(WORD_PATTERN), 0)


def keyword_candidates(articles: DataFrame, stop_words: Sequence[str], key: str = "url",
                       text_col: str = "article_text", min_chars: int = 2, tokenize=None) -> DataFrame:
    """Distinct ``(key, candidate)`` pairs over all rows of each key.

    Tokens equal to a stop word (case-sensitive) are removed, the rest are
    lower-cased and tokens shorter than ``min_chars`` dropped.  A key whose
    rows leave no token gets the single candidate ``none``.  ``tokenize``
    maps the text column to an array of tokens; by default every run of
    letters, digits and underscore is a token, and a caller can pass, for
    example, a pandas UDF that keeps only the nouns of a morphological
    analyzer.
    """
    rows = articles.select(key, text_col).where(F.col(key).isNotNull() & F.col(text_col).isNotNull())
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    words_of = tokenize(F.col(text_col)) if tokenize is not None else tokens(text_col)
    kept = F.filter(words_of, lambda t: ~F.array_contains(stops, t))
    words = F.filter(F.transform(kept, lambda t: F.lower(t)), lambda t: F.length(t) >= min_chars)
    # An outer explode leaves one null candidate for a row without words; a
    # key keeps that null (as 'none') only if none of its rows had a word.
    pairs = rows.select(key, F.explode_outer(F.array_distinct(words)).alias("candidate")).distinct()
    has_words = F.max(F.col("candidate").isNotNull()).over(Window.partitionBy(key))
    return (pairs.withColumn("_has", has_words)
            .where(F.col("candidate").isNotNull() | ~F.col("_has"))
            .select(key, F.coalesce("candidate", F.lit(NO_KEYWORD)).alias("candidate")))


def noun_candidates(articles: DataFrame, tagged: DataFrame, stop_words: Sequence[str], key: str = "url",
                    text_col: str = "article_text", min_chars: int = 2, noun: str = "Noun") -> DataFrame:
    """Distinct ``(key, candidate)`` pairs, nouns only, of every article with a text.

    ``tagged(key, token, part_of_speech)`` holds the words of the articles as a
    morphological tagger split them; a word counts if it is tagged as a noun
    anywhere in its article.  Stop words go, the rest is lower-cased and split
    into runs of letters, digits and underscore of ``min_chars`` or more.  An
    article left without any gets the single candidate ``none``.
    """
    known = articles.where(F.col(key).isNotNull() & F.col(text_col).isNotNull()).select(key).distinct()
    nouns = tagged.where((F.col("part_of_speech") == noun) & F.col("token").isNotNull() & ~F.col("token").isin(list(stop_words)))
    runs = F.filter(F.regexp_extract_all(F.lower("token"), F.lit(WORD_PATTERN), F.lit(0)), lambda t: F.length(t) >= min_chars)
    pairs = nouns.select(key, F.explode(runs).alias("candidate")).distinct()
    return known.join(pairs, key, "left").select(key, F.coalesce("candidate", F.lit(NO_KEYWORD)).alias("candidate"))


def count_articles(pairs: DataFrame, articles: int) -> DataFrame:
    """``(word, articles, frequent)`` from distinct ``pairs(key, word)`` of so many ``articles``.

    A word is frequent if more than one article in a thousand has it; an
    article has a bounded number of words, so few words can be.
    """
    return (pairs.groupBy("word").agg(F.count("*").alias("articles"))
            .withColumn("frequent", F.col("articles") > articles / FREQUENT_SHARE))


def join_words(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``vocabulary(word, frequent, ...)`` has for their ``word``, null if it has none.

    Frequent words are joined by broadcast, so no task gets all rows of one word.
    """
    common = bounded_broadcast(vocabulary.where("frequent"), FREQUENT_WORDS)
    return rows.join(common, "word").unionByName(
        rows.join(common, "word", "left_anti").join(vocabulary.where("NOT frequent"), "word", "left"))


def signature(word: F.Column) -> list[F.Column]:
    """The word's fixed vector: 1 or -1 for each bit of its hash.

    Signatures of different words are nearly at right angles.
    """
    code = F.xxhash64(word)
    return [F.shiftright(code, i).bitwiseAND(F.lit(1)) * 2 - 1 for i in range(VECTOR_SIZE)]


def _unit(vector: F.Column) -> F.Column:
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    # Repeated as an array, the length is computed once and not for every element.
    return F.zip_with(vector, F.array_repeat(length, VECTOR_SIZE), lambda x, n: F.coalesce(F.try_divide(x, n), F.lit(0.0)))


def learn_vocabulary(bodies: DataFrame, key: str = "url") -> DataFrame:
    """``(word, articles, frequent, rarity, vector)`` of every word in ``bodies(key, words)``.

    A word's vector is the sum of the signatures of the words that stand near
    it, less what any word would have there, so words used alike lie close
    together.  Its own signature is added with a smaller weight; it tells
    apart words with the same neighbours and stands alone for a word without any.
    """
    total = bodies.select(key).distinct().count()

    def words_at(distance: int) -> F.Column:
        return F.transform("words", lambda w, i: F.struct(w.alias("word"), F.get("words", i + distance).alias("near")))

    near = F.flatten(F.array(*[words_at(d) for d in range(-NEAR_WORDS, NEAR_WORDS + 1) if d]))
    neighbours = bodies.select(F.explode(near).alias("pair")).select("pair.*")
    sums = materialize(neighbours.groupBy("word").agg(
        F.count("near").alias("near"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("near").isNotNull(), bit)), F.lit(0)) for bit in signature(F.col("near"))])
        .alias("around")))
    usual = sums.agg(F.sum("near").alias("near"), *[F.sum(F.col("around")[i]).alias(f"b{i}") for i in range(VECTOR_SIZE)]).first()
    share = F.array(*[F.lit((usual[i + 1] or 0) / (usual[0] or 1)) for i in range(VECTOR_SIZE)])
    context = _unit(F.zip_with("around", share, lambda x, s: x - F.col("near") * s))
    own = _unit(F.array(*signature(F.col("word"))).cast("array<double>"))
    vectors = sums.select("word", F.zip_with(context, own, lambda c, o: c + OWN_WEIGHT * o).cast("array<float>").alias("vector"))
    counts = (count_articles(bodies.select(key, F.explode(F.array_distinct("words")).alias("word")).distinct(), total)
              .withColumn("rarity", F.log((F.lit(total) + 1) / F.col("articles"))))
    return materialize(counts.join(vectors, "word"))


def article_words(articles: DataFrame, key: str = "url", text_col: str = "article_text") -> DataFrame:
    """``(key, words)``: the lower-case words of each distinct body, in order; texts are read once."""
    bodies = articles.select(key, text_col).where(F.col(key).isNotNull() & F.col(text_col).isNotNull()).distinct()
    return materialize(bodies.select(key, F.transform(tokens(text_col), lambda t: F.lower(t)).alias("words")))


def embed_bodies(bodies: DataFrame, vocabulary: DataFrame, key: str = "url") -> DataFrame:
    """``(key, vector)``: the sum of the vectors of an article's words.

    A word counts as often as the article's distinct bodies hold it, times the
    logarithm of how rare it is among all articles.  Articles without words
    have no vector.
    """
    words = bodies.select(key, F.explode("words").alias("word")).groupBy(key, "word").agg(F.count("*").alias("times"))
    weight = F.col("times") * F.col("rarity")
    sums = [F.sum(weight * F.col("vector")[i]) for i in range(VECTOR_SIZE)]
    return (join_words(materialize(words), vocabulary)
            .groupBy(key).agg(F.array(*sums).cast("array<float>").alias("vector")))


def embed_candidates(candidates: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``candidates`` with the ``vector`` of each; one that no body holds has its signature only."""
    known = join_words(candidates.withColumnRenamed("candidate", "word"), vocabulary).withColumnRenamed("word", "candidate")
    alone = F.array(*signature(F.col("candidate"))).cast("array<float>")
    return known.select(*candidates.columns, F.coalesce("vector", alone).alias("vector"))


def extract_keywords(doc_vectors: DataFrame, candidates: DataFrame, word_vectors: DataFrame | None = None,
                     key: str = "url", top_n: int = 1) -> DataFrame:
    """The ``top_n`` candidates of each key closest to its body by cosine
    (ties: candidate ascending).  A candidate without a vector scores 0.

    Without ``word_vectors`` the candidates themselves hold a ``vector``."""
    placed = candidates if word_vectors is None else candidates.join(word_vectors, "candidate", "left")
    scored = (placed.withColumnRenamed("vector", "cand_vector")
              .join(doc_vectors.withColumnRenamed("vector", "doc_vector"), key, "left")
              .withColumn("score", F.when(F.col("cand_vector").isNotNull() & F.col("doc_vector").isNotNull(),
                                          cosine("doc_vector", "cand_vector")).otherwise(F.lit(0.0))))
    order = [F.col("score").desc(), F.col("candidate").asc()]
    best = top_k_per_group(scored, [key], order, top_n, "keyword_rank")
    return best.select(key, F.col("candidate").alias("keyword"), "score", "keyword_rank")


def embed_with(df: DataFrame, make_encode_fn, key: str, text_col: str, batch_size: int = 64) -> DataFrame:
    """Vectors from a caller's encoder instead of vectors learned from the articles: ``(key, vector)``.

    ``make_encode_fn`` runs once per Python worker (load the encoder there)
    and returns a function from a NumPy array of texts to an array of shape
    (n, dim).  Use it for both bodies and distinct candidates, then pass the
    two tables to :func:`extract_keywords`.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T

    encode = predict_batch_udf(make_encode_fn, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size)
    rows = df.select(key, text_col).where(F.col(key).isNotNull() & F.col(text_col).isNotNull()).dropDuplicates([key])
    return rows.select(key, encode(F.col(text_col)).alias("vector"))
