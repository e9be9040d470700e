"""Train once from CSV files, and score other CSV files later with what was saved.

A model folder holds the labeler (``labeler``), the boosted trees of the keyword
variant (``trees``) and the number of hash buckets they expect (``settings``).
Scoring reads nothing else of the training, so its results stay the same whatever
becomes of the training files.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.config import KEYWORD_PRESET, Preset
from sentimill.functions.text import split_space, strip_keywords
from sentimill.operators import bayes, keywords, model
from sentimill.operators.features import vectorize
from sentimill.operators.sampling import split_column
from sentimill.sources import csv_files
from sentimill.storage import stored


def train_from_csv(spark: SparkSession, tweets_path: str, phrases_path: str, model_path: str, preset: Preset = KEYWORD_PRESET) -> None:
    """Fit labeler and trees on headerless CSV files and save both in the new folder ``model_path``.

    ``tweets_path`` has the seven typed columns, ``phrases_path`` text and sentiment.
    The trees learn from the training split of the balanced keyword rows.
    """
    phrases = csv_files.rename_columns(csv_files.read_untyped_csv(spark, phrases_path, fields=2), ["train_text", "train_sentiment"])
    bayes.save_weights(bayes.nb_fit(phrases), f"{model_path}/labeler")
    tweets = stored(csv_files.read_typed_csv(spark, tweets_path).select("tweet_id", "text"), "csv-tweets")
    rows, _ = keywords.keyword_training_rows(tweets)
    rows = rows.where(split_column(F.col("tweet_id"), preset.train_pct, preset.seed) == "train")
    model.fit_trees(vectorize(rows, "tokens", preset.num_features), preset).write().save(f"{model_path}/trees")
    settings = spark.createDataFrame([(preset.num_features,)], "num_features int")
    settings.coalesce(1).write.parquet(f"{model_path}/settings")


def score_messages(messages: DataFrame, model_path: str) -> DataFrame:
    """``messages`` (with ``text``) with the labeler's ``score`` and ``final_sentiment`` and the trees' ``prediction``.

    The prediction is 1.0 for happy and 0.0 for sad. Null text has none of the three.
    """
    spark = messages.sparkSession
    num_features = spark.read.parquet(f"{model_path}/settings").first()["num_features"]
    scored = bayes.nb_predict(messages, bayes.load_weights(spark, f"{model_path}/labeler"))
    tokens = F.coalesce(split_space(strip_keywords(F.col("text"))), F.array().cast("array<string>"))
    vectors = vectorize(scored.withColumn("_tokens", tokens), "_tokens", num_features, "_features")
    trees = GBTClassificationModel.load(f"{model_path}/trees").setFeaturesCol("_features").setPredictionCol("prediction")
    predicted = model.predict(trees, vectors).drop("_tokens", "_features")
    return predicted.withColumn("prediction", F.when(F.col("text").isNotNull(), F.col("prediction")))


def score_csv(spark: SparkSession, messages_path: str, model_path: str, split_files: bool = False) -> DataFrame:
    """tweet_id, score, final_sentiment and prediction of the messages in headerless CSV files of the seven typed columns.

    ``split_files`` shares large files among tasks.
    """
    messages = csv_files.read_typed_csv(spark, messages_path, split_files=split_files).select("tweet_id", "text")
    return score_messages(messages, model_path).select("tweet_id", "score", "final_sentiment", "prediction")
