"""Industry text classifier on Spark MLlib.

A pipeline of a Unicode word tokenizer, an optional token cap, hashed term
frequencies, IDF weights and multinomial naive Bayes (one pass over the
data, so training cost grows linearly with the corpus).  Training and
scoring are distributed; the fitted model is saved and loaded with MLlib's
own persistence.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.codes import industry_name
from newsdesk.functions.numeric import softmax_percent

N_CLASSES = 8


def classifier_pipeline(classes: list[int], text_col: str = "news_text", label_col: str = "label",
                        num_features: int = 1 << 16, smoothing: float = 1.0) -> Pipeline:
    """Tokenize whole texts, weight by TF-IDF and fit a multinomial naive Bayes model.

    The model numbers classes by position among the ``classes`` it is
    trained on, so the last stage maps that position back to the class
    (``predicted_class``) and records the trained classes
    (``class_labels``).  Raw scores are log joint likelihoods, so a softmax
    over them gives the class probabilities.
    """
    tokenizer = RegexTokenizer(inputCol=text_col, outputCol="tokens", pattern=r"(?U)\w+",
                               gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol=label_col, modelType="multinomial",
                    smoothing=smoothing)
    known = ", ".join(str(int(c)) for c in classes)
    back = SQLTransformer(statement=(
        f"SELECT *, array({known}) AS class_labels, "
        f"element_at(array({known}), CAST(prediction AS INT) + 1) AS predicted_class FROM __THIS__"))
    return Pipeline(stages=[tokenizer, tf, idf, nb, back])


def fit_classifier(training: DataFrame, text_col: str = "news_text", code_col: str = "induty_code",
                   **params) -> PipelineModel:
    """Fit on ``training``; class codes are indexed by their rank among the
    codes present (at most the eight classes, so the list is tiny)."""
    classes = sorted(r[0] for r in training.select(code_col).distinct().collect() if r[0] is not None)
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(code_col)) - 1
    labelled = training.withColumn("label", index.cast("double"))
    return classifier_pipeline(classes, text_col=text_col, **params).fit(labelled)


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save the fitted model to a new ``path`` and return it as loaded back.

    An existing path is never replaced; saving there fails instead.
    """
    model.write().save(path)
    return PipelineModel.load(path)


def _hits(code_col: str):
    return (F.col("predicted_class") == F.col(code_col)).cast("double")


def accuracy(model: PipelineModel, labelled: DataFrame, split: str, code_col: str = "induty_code") -> DataFrame:
    """One row: ``split``, number of rows and the share predicted correctly."""
    scored = model.transform(labelled)
    return scored.agg(
        F.lit(split).alias("split"), F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.avg(_hits(code_col)), F.lit(0.0)).alias("accuracy"))


def accuracy_by(model: PipelineModel, labelled: DataFrame, part_col: str, parts: list[str],
                code_col: str = "induty_code") -> DataFrame:
    """One row per part: number of rows and share predicted correctly (0 for
    an empty part), from a single scoring pass."""
    scored = model.transform(labelled)
    per_part = scored.groupBy(F.col(part_col).alias("split")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(_hits(code_col)).alias("accuracy"))
    names = labelled.sparkSession.createDataFrame([(p,) for p in parts], "split string")
    return names.join(per_part, "split", "left").select(
        "split", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"))


def predict_class(model: PipelineModel, df: DataFrame, text_col: str) -> DataFrame:
    """``df`` with ``class`` (int) and ``scores``: raw scores of all classes
    0-7, minus infinity for a class the model was not trained on."""
    scored = model.transform(df.withColumn("news_text", F.col(text_col)) if text_col != "news_text" else df)
    raw = vector_to_array("rawPrediction")
    full = F.transform(F.sequence(F.lit(0), F.lit(N_CLASSES - 1)), lambda c: F.when(
        F.array_position("class_labels", c) > 0,
        F.element_at(raw, F.array_position("class_labels", c).cast("int"))).otherwise(F.lit(float("-inf"))))
    return scored.select(*df.columns, F.col("predicted_class").cast("int").alias("class"), full.alias("scores"))


def classify(model: PipelineModel, articles: DataFrame, text_col: str = "article_text") -> DataFrame:
    """Articles with ``industry_name`` of their most likely class."""
    scored = predict_class(model, articles, text_col)
    return scored.select(*articles.columns, industry_name("class").alias("industry_name"))


def class_percentages(model: PipelineModel, articles: DataFrame, keys: list[str],
                      text_col: str = "article_text") -> DataFrame:
    """Eight rows per article: ``class`` and ``percent`` = 100 x softmax of the scores."""
    scored = predict_class(model, articles, text_col)
    pct = scored.select(*keys, F.posexplode(softmax_percent("scores")).alias("class", "percent"))
    return pct.select(*keys, F.col("class").cast("int"), "percent")


def classify_with(articles: DataFrame, make_predict_fn, text_col: str = "article_text",
                  batch_size: int = 64) -> DataFrame:
    """Classify with a caller's model instead of the built-in pipeline.

    ``make_predict_fn`` runs once per Python worker (load the model there)
    and returns a function from a NumPy array of texts to an array of shape
    (n, 8) with one score per class.  Texts travel in Arrow batches of
    ``batch_size``; the best class (ties: the smaller class) gives
    ``industry_name`` and the scores are kept for class percentages.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T

    predict = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()),
                                batch_size=batch_size)
    scored = articles.withColumn("scores", predict(F.col(text_col)))
    best = (F.array_position("scores", F.array_max("scores")) - 1).cast("int")
    return scored.select(*articles.columns, industry_name(best).alias("industry_name"), "scores")
