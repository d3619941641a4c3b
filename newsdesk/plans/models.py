"""Model jobs: training splits, the industry classifier, classification of
cleansed articles, keyword sampling and keyword extraction."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk import config
from newsdesk.functions.codes import OTHER_INDUSTRY
from newsdesk.functions.hashing import sample_hash
from newsdesk.operators import classifier as clf
from newsdesk.operators import keywords as kw
from newsdesk.operators.filters import drop_incomplete
from newsdesk.operators.joins import bounded_broadcast
from newsdesk.operators.ranking import top_k_per_group
from newsdesk.operators.sampling import mark_training_rows, sample_per_group
from newsdesk.plans.articles import ARTICLE_COLUMNS, CLASSIFIED_COLUMNS, cleanse_articles_job
from newsdesk.session import fresh_dir, materialize, path_exists
from newsdesk.sources.tables import read_table

TRAINING_COLUMNS = ["news_text", "induty_code"]


# ---------------------------------------------------------------- training split

def usable_training(training_texts: DataFrame) -> DataFrame:
    """Rows with text and a class 0-7; repeated rows stay separate rows."""
    return training_texts.select(*TRAINING_COLUMNS).where(
        F.col("news_text").isNotNull() & F.col("induty_code").between(0, clf.N_CLASSES - 1))


def split_training(training_texts: DataFrame, fraction: float = 0.8,
                   seed: str = config.SAMPLE_SEED) -> DataFrame:
    """Usable rows with ``in_training`` marking the stratified training part."""
    return mark_training_rows(usable_training(training_texts), "induty_code", "news_text", fraction, seed)


def training_split(training_texts: DataFrame, fraction: float = 0.8, seed: str = config.SAMPLE_SEED):
    return split_training(training_texts, fraction, seed).where("in_training").select(*TRAINING_COLUMNS)


def holdout_rows(training_texts: DataFrame, fraction: float = 0.8, seed: str = config.SAMPLE_SEED):
    return split_training(training_texts, fraction, seed).where(~F.col("in_training")).select(
        *TRAINING_COLUMNS)


def training_split_job(spark, tables_dir):
    return training_split(read_table(spark, tables_dir, "training_texts"))


def holdout_rows_job(spark, tables_dir):
    return holdout_rows(read_table(spark, tables_dir, "training_texts"))


# ---------------------------------------------------------------- classifier

def train_and_evaluate(labelled: DataFrame, model_path: str, fraction: float = 0.8,
                       seed: str = config.SAMPLE_SEED) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training part, save the model to ``model_path`` and report
    row counts and accuracy of the saved model on both parts.

    The metrics are also stored beside the model (``<model_path>_metrics``).
    """
    split = split_training(labelled, fraction, seed)
    train = split.where("in_training").select(*TRAINING_COLUMNS)
    model = clf.save_model(clf.fit_classifier(train), model_path)
    # Both parts are scored in one pass over the split.
    parts = split.withColumn("split", F.when(F.col("in_training"), "train").otherwise("test"))
    metrics = clf.accuracy_by(model, parts, "split", ["train", "test"])
    metrics.write.mode("errorifexists").parquet(model_path + "_metrics")
    return model, metrics.sparkSession.read.parquet(model_path + "_metrics")


def train_classifier_job(spark, tables_dir, model_path: str | None = None):
    model_path = model_path or fresh_dir(spark, "industry-classifier")
    _, metrics = train_and_evaluate(read_table(spark, tables_dir, "training_texts"), model_path)
    return metrics


def load_or_train(spark: SparkSession, tables_dir: str, model_path: str | None) -> PipelineModel:
    """The saved classifier at ``model_path``, trained there first if absent."""
    if model_path and path_exists(spark, os.path.join(model_path, "metadata")):
        return PipelineModel.load(model_path)
    model_path = model_path or fresh_dir(spark, "industry-classifier")
    model, _ = train_and_evaluate(read_table(spark, tables_dir, "training_texts"), model_path)
    return model


def classify_articles(model: PipelineModel, cleansed: DataFrame) -> DataFrame:
    """Each cleansed article with the name of its predicted industry."""
    return clf.classify(model, cleansed.select(*ARTICLE_COLUMNS))


def class_probabilities(model: PipelineModel, cleansed: DataFrame) -> DataFrame:
    """Eight rows per article with the percent probability of each class."""
    return clf.class_percentages(model, cleansed.select(*ARTICLE_COLUMNS),
                                 ["article_title", "article_text"])


def classify_articles_job(spark, tables_dir, model_path: str | None = None):
    model = load_or_train(spark, tables_dir, model_path)
    return classify_articles(model, cleanse_articles_job(spark, tables_dir))


def class_probabilities_job(spark, tables_dir, model_path: str | None = None):
    model = load_or_train(spark, tables_dir, model_path)
    return class_probabilities(model, cleanse_articles_job(spark, tables_dir))


# ---------------------------------------------------------------- keywords

def keyword_sample(classified: DataFrame, n: int = 100, seed: str = config.SAMPLE_SEED) -> DataFrame:
    """Up to ``n`` complete, non-catch-all articles per (day, industry),
    chosen by the hash of their URL; exact repeated rows count once."""
    rows = drop_incomplete(classified.select(*CLASSIFIED_COLUMNS)).where(F.col("industry_name") != OTHER_INDUSTRY)
    # The first n URLs of a group hold its first n rows, so only their bodies are fetched.
    groups = ["issue_date", "industry_name"]
    urls = materialize(rows.select(*groups, "url").distinct())
    picked = materialize(sample_per_group(urls, groups, "url", n, seed))
    fetched = rows.join(bounded_broadcast(picked), [*groups, "url"], "left_semi").distinct()
    order = [sample_hash("url", seed), *[F.col(c) for c in ("url", "article_title", "article_text", "press")]]
    return top_k_per_group(fetched, groups, order, n).select(*CLASSIFIED_COLUMNS)


def keyword_sample_job(spark, tables_dir):
    return keyword_sample(read_table(spark, tables_dir, "classified_articles"))


def keyword_candidates_job(spark, tables_dir):
    return kw.keyword_candidates(read_table(spark, tables_dir, "classified_articles"),
                                 config.KEYWORD_STOP_WORDS)


def keyword_noun_filter_job(spark, tables_dir):
    """Candidate keywords that a morphological tagger calls nouns."""
    return kw.noun_candidates(read_table(spark, tables_dir, "classified_articles"),
                              read_table(spark, tables_dir, "article_tokens"), config.KEYWORD_STOP_WORDS)


def embed_text(articles: DataFrame) -> DataFrame:
    """Vectors of every article body (``kind`` 'article', key = URL) and of
    every distinct candidate keyword (``kind`` 'candidate')."""
    bodies = kw.article_words(articles)
    vocabulary = kw.learn_vocabulary(bodies)
    candidates = kw.keyword_candidates(articles, config.KEYWORD_STOP_WORDS).select("candidate").distinct()
    return (kw.embed_bodies(bodies, vocabulary).select(F.lit("article").alias("kind"), F.col("url").alias("key"), "vector")
            .unionByName(kw.embed_candidates(candidates, vocabulary)
                         .select(F.lit("candidate").alias("kind"), F.col("candidate").alias("key"), "vector")))


def embed_text_job(spark, tables_dir):
    return embed_text(read_table(spark, tables_dir, "classified_articles"))


def extract_keywords(articles: DataFrame, stop_words=config.KEYWORD_STOP_WORDS, top_n: int = 1) -> DataFrame:
    """Per article URL the candidate closest to its body."""
    bodies = kw.article_words(articles)
    vocabulary = kw.learn_vocabulary(bodies)
    candidates = kw.embed_candidates(kw.keyword_candidates(articles, stop_words), vocabulary)
    return kw.extract_keywords(kw.embed_bodies(bodies, vocabulary), candidates, top_n=top_n)


def extract_keywords_job(spark, tables_dir):
    return extract_keywords(read_table(spark, tables_dir, "classified_articles"))


def assign_keywords(classified: DataFrame, written_at=None, n: int = 100,
                    seed: str = config.SAMPLE_SEED) -> DataFrame:
    """Keyword rows for the trend reports: sample classified articles, pick
    one keyword each and stamp the write time."""
    sample = keyword_sample(classified, n, seed)
    best = extract_keywords(sample).select("url", "keyword")
    stamp = F.lit(written_at) if written_at is not None else F.localtimestamp()
    return sample.join(best, "url", "left").select(*CLASSIFIED_COLUMNS, "keyword",
                                                   stamp.cast("timestamp_ntz").alias("written_at"))


def assign_keywords_job(spark, tables_dir, written_at=dt.datetime(2023, 1, 1)):
    return assign_keywords(read_table(spark, tables_dir, "classified_articles"), written_at)


# ---------------------------------------------------------------- offline labels

def train_from_labels_job(spark, tables_dir, model_path: str | None = None):
    """Sample cleansed articles, tag their companies, label the text with the
    companies' industries and fit the classifier on those labels."""
    from newsdesk.operators.entities import tag_company
    from newsdesk.plans.articles import label_articles, sample_articles, type_articles
    from newsdesk.plans.companies import company_master_job

    news = read_table(spark, tables_dir, "news_articles")
    sample = materialize(sample_articles(type_articles(news)))
    tags = tag_company(sample, read_table(spark, tables_dir, "entity_responses"))
    # Training reads the labelled texts, no more than the sample has URLs, many times.
    labelled = materialize(label_articles(news, tags, company_master_job(spark, tables_dir)))
    model_path = model_path or fresh_dir(spark, "label-classifier")
    _, metrics = train_and_evaluate(labelled.select(*TRAINING_COLUMNS), model_path)
    return metrics
