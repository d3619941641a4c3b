"""Earlier articles of the same industry that are most alike in content.

Two articles are as alike as the nouns they share weigh against all nouns
that either has; a noun weighs more the fewer articles have it.  Every
article is compared with all articles of its industry issued shortly before
it.  To spread that work, the articles of an industry are cut by period and
then into blocks of bounded size.  One task compares two blocks and passes on
only the best few of each article.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk import config
from newsdesk.functions.codes import OTHER_INDUSTRY
from newsdesk.operators.joins import bounded_broadcast
from newsdesk.operators.keywords import NO_KEYWORD, count_articles, join_words, noun_candidates
from newsdesk.operators.ranking import top_k_per_group
from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

BLOCK_ARTICLES = 1000
BLOCK_PAIR = ["industry_name", "later_period", "later_block", "earlier_period", "earlier_block"]


def dated_articles(classified: DataFrame) -> DataFrame:
    """One ``(url, issue_date, industry_name)`` per complete article outside the catch-all industry."""
    complete = classified.dropna(subset=["url", "article_text", "issue_date", "industry_name"])
    return (complete.where(F.col("industry_name") != OTHER_INDUSTRY)
            .groupBy("url").agg(F.min(F.struct("issue_date", "industry_name")).alias("first"))
            .select("url", "first.issue_date", "first.industry_name"))


def weigh_nouns(articles: DataFrame, nouns: DataFrame) -> DataFrame:
    """``articles`` with their nouns and the weight of each, in the order of the nouns."""
    total = articles.count()
    pairs = materialize(nouns.where(F.col("candidate") != NO_KEYWORD).withColumnRenamed("candidate", "word")
                        .join(articles.select("url"), "url", "left_semi"))
    weights = materialize(count_articles(pairs, total).withColumn("weight", F.log(F.lit(total) / F.col("articles"))))
    lists = (join_words(pairs, weights).groupBy("url")
             .agg(F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("nouns")))
    return articles.join(lists, "url").select(*articles.columns, F.col("nouns.word").alias("nouns"),
                                              F.col("nouns.weight").alias("weights"))


def _postings(articles: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every noun of the articles with its article's place and its weight."""
    places = np.repeat(np.arange(len(articles)), articles["nouns"].map(len))
    return np.concatenate(articles["nouns"].tolist()), places, np.concatenate(articles["weights"].tolist())


def _rows_by_noun(nouns: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(nouns, kind="stable")
    found, starts = np.unique(nouns[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


def compare_blocks(later: pd.DataFrame, earlier: pd.DataFrame, k: int, days: int) -> pd.DataFrame:
    """The ``k`` articles of ``earlier`` most like each article of ``later``."""
    earlier = earlier.sort_values(["day", "url"], ascending=[False, True], ignore_index=True)
    (words, at, weights), (other_words, other_at, other_weights) = _postings(later), _postings(earlier)
    codes, _ = pd.factorize(np.concatenate([words, other_words]), sort=True)
    shared, alike = np.zeros((2, len(later), len(earlier)))
    with_noun = dict(_rows_by_noun(codes[len(words):]))
    for noun, rows in _rows_by_noun(codes[:len(words)]):
        if noun in with_noun:
            cells = np.ix_(at[rows], other_at[with_noun[noun]])
            shared[cells] += weights[rows[0]]
            alike[cells] = 1
    either = (np.bincount(at, weights, len(later))[:, None]
              + np.bincount(other_at, other_weights, len(earlier)) - shared)
    gap = later["day"].to_numpy()[:, None] - earlier["day"].to_numpy()
    usable = (alike > 0) & (either > 0) & (gap >= 1) & (gap <= days)
    score = np.where(usable, np.round(shared / np.where(either > 0, either, 1), 6), -1)
    best = np.argsort(-score, axis=1, kind="stable")[:, :k]
    row, column = np.repeat(np.arange(len(later)), best.shape[1]), best.ravel()
    row, column = row[usable[row, column]], column[usable[row, column]]
    return pd.DataFrame({"url": later["url"].to_numpy()[row], "related_url": earlier["url"].to_numpy()[column],
                         "related_day": earlier["day"].to_numpy()[column], "similarity": score[row, column]})


def related_articles(classified: DataFrame, tagged: DataFrame, k: int = 5, days: int = 30,
                     block_articles: int = BLOCK_ARTICLES) -> DataFrame:
    """The ``k`` most similar articles issued 1 to ``days`` days before each article.

    Ties go to the later article, then to the smaller URL.  Articles without a
    noun in common are never related.  Repeated rows don't matter; of an URL
    with several dates the earliest counts.
    """
    nouns = noun_candidates(classified, tagged, config.KEYWORD_STOP_WORDS)
    day = F.datediff("issue_date", F.lit("1970-01-01").cast("date"))
    weighed = materialize(weigh_nouns(dated_articles(classified), nouns)
                          .withColumn("day", day).withColumn("period", F.floor(F.col("day") / days)))
    blocks = (weighed.groupBy("industry_name", "period").agg(F.count("*").alias("articles"))
              .select("industry_name", "period", F.ceil(F.col("articles") / block_articles).alias("blocks")))
    blocks = bounded_broadcast(materialize(blocks))
    placed = (weighed.join(blocks, ["industry_name", "period"])
              .withColumn("block", F.pmod(F.xxhash64("url"), "blocks")).drop("blocks"))

    def facing(side: str, other: str, step: int) -> DataFrame:
        """The articles once for every block of the other side that they meet."""
        met = placed.withColumn("met", F.explode(F.array(F.col("period"), F.col("period") + step)))
        other_blocks = blocks.select("industry_name", F.col("period").alias("met"), "blocks")
        return (met.join(other_blocks, ["industry_name", "met"])
                .withColumn("met_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                .select(F.col("period").alias(f"{side}_period"), F.col("block").alias(f"{side}_block"),
                        F.col("met").alias(f"{other}_period"), F.col("met_block").alias(f"{other}_block"),
                        # Aliases tell the columns of the two sides apart.
                        *[F.col(c).alias(c) for c in ("industry_name", "url", "day", "nouns", "weights")]))

    def best(later: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        if later.empty or earlier.empty:
            return pd.DataFrame(columns=["url", "related_url", "related_day", "similarity"])
        return compare_blocks(later, earlier, k, days)

    pairs = (facing("later", "earlier", -1).groupBy(*BLOCK_PAIR)
             .cogroup(facing("earlier", "later", 1).groupBy(*BLOCK_PAIR))
             .applyInPandas(best, "url string, related_url string, related_day int, similarity double"))
    order = [F.col("similarity").desc(), F.col("related_day").desc(), F.col("related_url")]
    return (top_k_per_group(pairs, ["url"], order, k, "related_rank")
            .select("url", "related_rank", "related_url", "similarity"))


def related_articles_job(spark, tables_dir):
    return related_articles(read_table(spark, tables_dir, "classified_articles"),
                            read_table(spark, tables_dir, "article_tokens"))
