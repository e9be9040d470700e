"""Labeler (NLP variant) queries: text preparation, fitting, scoring and label reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.config import NEGATIVE_KEYWORD, POSITIVE_KEYWORD
from sentimill.functions.hashing import token_buckets
from sentimill.functions.text import assemble_document, letters_only, split_space, word_tokens
from sentimill.functions.text import keyword_label as keyword_label_of
from sentimill.operators import bayes, features, topics
from sentimill.operators.bayes import BayesWeights
from sentimill.sources.tables import read_table, table_version
from sentimill.storage import stored

# Fitted weights per version of the phrase corpus, so the labeler is fitted once per input.
_FITTED: dict = {}


def _tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def fitted_weights(spark: SparkSession, data_dir: str) -> BayesWeights:
    """The labeler fitted on the folder's phrase corpus; fitted again when the corpus has changed."""
    key = table_version(spark, data_dir, "sentiment_phrases")
    if key not in _FITTED:
        _FITTED[key] = bayes.nb_fit(read_table(spark, data_dir, "sentiment_phrases"))
    return _FITTED[key]


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, document): white-space runs collapsed to one space, ends trimmed."""
    return _tweets(spark, data_dir).select("tweet_id", assemble_document(F.col("text")).alias("document"))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, token): word tokens and single punctuation or symbol tokens."""
    document = assemble_document(F.col("text"))
    return _tweets(spark, data_dir).select("tweet_id", word_tokens(document).alias("token"))


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, normal): tokens reduced to their letters, emptied ones dropped."""
    tokens = word_tokens(assemble_document(F.col("text")))
    return _tweets(spark, data_dir).select("tweet_id", letters_only(tokens).alias("normal"))


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted weight table: one row per kept feature with its class counts and weight."""
    return fitted_weights(spark, data_dir).table


def nb_top_features(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` features that tell most about polarity, with the weights of a labeler that knows no others."""
    phrases = read_table(spark, data_dir, "sentiment_phrases")
    return bayes.nb_fit(phrases, top_features=k).table


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, score, final_sentiment) of every tweet row."""
    scored = bayes.nb_predict(_tweets(spark, data_dir).select("tweet_id", "text"), fitted_weights(spark, data_dir))
    return scored.select("tweet_id", "score", "final_sentiment")


def weak_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the labeler on the phrase corpus (every run) and label every tweet."""
    phrases = read_table(spark, data_dir, "sentiment_phrases")
    labeled = bayes.weak_label(phrases, _tweets(spark, data_dir).select("tweet_id", "text"))
    return labeled.select("tweet_id", "text", "final_sentiment")


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = bayes.nb_predict(_tweets(spark, data_dir).select("tweet_id", "text"), fitted_weights(spark, data_dir))
    return scored.drop("score")


def polarity_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled tweets (text and verdict present) with their 0/1 label."""
    return bayes.polarity_to_label(_labeled(spark, data_dir)).select("tweet_id", "final_sentiment", "label")


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, rejected, reject_reason) of every tweet row."""
    return bayes.add_reject_reason(_labeled(spark, data_dir)).select("tweet_id", "rejected", "reject_reason")


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: labeled and rejected tweet rows."""
    return bayes.reject_counts(_labeled(spark, data_dir))


def nlp_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per labeler verdict, null included."""
    return bayes.sentiment_counts(_labeled(spark, data_dir))


def topic_share_nlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative percentages per topic when the labeler decides the polarity."""
    labeled = bayes.polarity_to_label(_labeled(spark, data_dir)).select("text", "label")
    return topics.topic_share(labeled, read_table(spark, data_dir, "topics"))


def keyword_vs_nlp_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword label against the labeler's verdict on messages holding a keyword."""
    tweets = _tweets(spark, data_dir)
    text = F.col("text")
    mentioned = tweets.where(text.contains(POSITIVE_KEYWORD) | text.contains(NEGATIVE_KEYWORD)).select("tweet_id", "text")
    scored = bayes.nb_predict(mentioned, fitted_weights(spark, data_dir))
    pairs = scored.select(keyword_label_of(text).alias("keyword_label"), "final_sentiment")
    counts = pairs.groupBy("keyword_label", "final_sentiment").agg(F.count(F.lit(1)).alias("rows"))
    return bayes.with_share(counts)


def labeled_vectors(spark: SparkSession, data_dir: str, num_features: int = 2000) -> DataFrame:
    """Label (double) and sparse term-frequency arrays of each labeled message."""
    labeled = bayes.polarity_to_label(_labeled(spark, data_dir))
    one_per_id = labeled.select("tweet_id", "text", "label").dropDuplicates(["tweet_id"])
    buckets = token_buckets(split_space(F.col("text")), num_features)
    return one_per_id.withColumn("tf", features.bucket_frequencies(buckets)).select(
        "tweet_id", F.col("label").cast("double").alias("label"), F.lit(num_features).alias("size"), "tf.indices", "tf.values"
    )


def labeler_holdout_accuracy(
    spark: SparkSession, data_dir: str, orders=(1, 2, 3), min_counts=(1, 2, 3), holdout_pct: int = 20
) -> DataFrame:
    """Accuracy of the labeler on held-out phrases, per n-gram order and pruning threshold.

    The usable phrases are split by a hash of their text, so a phrase repeated
    in the corpus (with either label) stays on one side. The labeler is fitted
    on the rest and scores the held-out phrases; a verdict of na counts as the
    negative label, as it does when labels are derived. ``coverage`` is the
    share of held-out phrases with at least one known feature.
    """
    from sentimill.operators.sampling import split_column

    usable = bayes.labeler_training_set(read_table(spark, data_dir, "sentiment_phrases"))
    sided = usable.withColumn("side", split_column(F.col("train_text"), 100 - holdout_pct, 17, salt="holdout"))
    train = sided.where(F.col("side") == "train").drop("side")
    held = sided.where(F.col("side") == "valid").select(F.col("train_text").alias("text"), "train_sentiment")
    # Pruning only filters the counts, so each order is counted once.
    counts = {n: stored(bayes.feature_counts(train, n), "feature-counts") for n in orders}

    def evaluate(n: int, m: int) -> tuple:
        weights = bayes.weigh_features(counts[n], n, m)
        scored = bayes.nb_predict(held, weights)
        predicted = bayes.polarity_label(F.col("final_sentiment"))
        truth = (F.col("train_sentiment") == F.lit(bayes.POSITIVE)).cast("int")
        figures = scored.agg(
            F.count(F.lit(1)).alias("held_out"),
            F.avg((predicted == truth).cast("double")).alias("accuracy"),
            F.avg(F.col("score").isNotNull().cast("double")).alias("coverage"),
        ).first()
        return (n, m, weights.table.count(), figures["held_out"], figures["accuracy"], figures["coverage"])

    # Each setting is an independent fit: run them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(lambda nm: evaluate(*nm), [(n, m) for n in orders for m in min_counts]))
    return spark.createDataFrame(
        rows, "max_ngram int, min_count int, features bigint, held_out bigint, accuracy double, coverage double"
    )


# DuckDB statement stating exactly what assemble_documents returns.
ASSEMBLED_DOCUMENTS_SQL = r"""
SELECT tweet_id, trim(regexp_replace(text, '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS document FROM tweets
"""
