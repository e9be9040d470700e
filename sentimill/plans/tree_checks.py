"""Can the trees be trusted? Checks of the keyword variant's boosted trees.

They are compared with simpler classifiers, tested without repeated texts, asked which
keyword labels look wrong, and followed topic by topic.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.config import KEYWORD_PRESET, NEGATIVE_KEYWORD, POSITIVE_KEYWORD, Preset
from sentimill.operators import keywords, model
from sentimill.operators.features import vectorize
from sentimill.operators.metrics import split_summary
from sentimill.operators.sampling import hash_unit, split_column
from sentimill.operators.topics import topic_mentions
from sentimill.plans import trees
from sentimill.plans.keywords import RETWEET_MARKS
from sentimill.sources.tables import read_table
from sentimill.storage import cut_lineage, stored

LINK = r"(?i)https?://[^ \t\r\n]*"
# Parts that messages are divided into, each judged by trees that learned from the others.
PARTS = 3


def repeated_text(text: Column) -> Column:
    """What a message shares with its retweets and with posts that differ only in their links."""
    return F.regexp_replace(F.regexp_replace(text, RETWEET_MARKS, ""), LINK, "")


def compare_splits(tweets: DataFrame, preset: Preset = KEYWORD_PRESET) -> list[dict]:
    """Errors of trees when rows are split by ``tweet`` and when repeated texts stay together (``text``).

    ``tweets`` holds tweet_id and text. Errors are None for a side without rows, or if
    the training side lacks a label.
    """
    rows, _ = keywords.keyword_training_rows(tweets.select("tweet_id", "text"))
    rows = rows.select("tweet_id", F.col("label").cast("double").alias("label"), "tokens", repeated_text(F.col("text")).alias("shared"))
    rows = cut_lineage(vectorize(rows, "tokens", preset.num_features).drop("tokens"))

    def evaluate(split_by: str, key: str) -> dict:
        data = rows.withColumn("split", split_column(F.col(key), preset.train_pct, preset.seed))
        in_train, in_valid = (F.count_if(F.col("split") == side) for side in ("train", "valid"))
        sides = data.groupBy("shared").agg(in_train.alias("train"), in_valid.alias("valid")).agg(
            F.coalesce(F.sum("train"), F.lit(0)).alias("n_train"),
            F.coalesce(F.sum("valid"), F.lit(0)).alias("n_valid"),
            F.coalesce(F.sum(F.when(F.col("train") > 0, F.col("valid"))), F.lit(0)).alias("repeated"),
        )
        try:
            errors = trees.split_errors(model.predict(model.fit_trees(data.where("split = 'train'"), preset), data))
        except model.MissingLabel:
            errors = {}
        return {"split_by": split_by, **sides.first().asDict(), "train_error": errors.get("train"), "valid_error": errors.get("valid")}

    with ThreadPoolExecutor(2) as pool:
        return list(pool.map(evaluate, ("tweet", "text"), ("tweet_id", "shared")))


def leak_free_evaluation(spark: SparkSession, data_dir: str, preset: Preset = KEYWORD_PRESET) -> DataFrame:
    """How much retweets and repeated posts on both sides of the split flatter the validation error."""
    schema = "split_by string, n_train bigint, n_valid bigint, repeated bigint, train_error double, valid_error double"
    return spark.createDataFrame(compare_splits(read_table(spark, data_dir, "tweets"), preset), schema)


def compare_classifiers(data: DataFrame, preset: Preset = KEYWORD_PRESET) -> list[dict]:
    """Figures of four classifiers that learn from the same rows, for each side of the split.

    ``data`` holds ``features``, ``label`` and ``split``. Besides boosted trees there are
    logistic regression (``linear``), multinomial Naive Bayes (``bayes``) and the label more
    frequent in training (``constant``). If training lacks a label, there are counts only.
    """
    train = data.where("split = 'train'").select("features", "label")
    seen = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    constant = F.lit(float(seen.get(1.0, 0) > seen.get(0.0, 0)))
    predictors = {
        "trees": lambda: model.predict(model.fit_trees(train, preset), data),
        "linear": lambda: LogisticRegression().fit(train).transform(data),
        "bayes": lambda: NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train).transform(data),
        "constant": lambda: data.withColumn("prediction", constant),
    }
    judged = ("happy_correct", "sad_correct", "happy_recall", "sad_recall", "errors", "error_rate")

    def evaluate(name: str) -> list[dict]:
        learned = len(seen) == 2
        predicted = predictors[name]() if learned else data.withColumn("prediction", constant)
        predicted = predicted.select("split", "label", "prediction")
        found = [(side, split_summary(predicted.where(F.col("split") == side), ()).first().asDict()) for side in ("train", "valid")]
        return [{"classifier": name, "split": side, **figures, **({} if learned else dict.fromkeys(judged))} for side, figures in found]

    with ThreadPoolExecutor(len(predictors)) as pool:
        return [row for rows in pool.map(evaluate, predictors) for row in rows]


def classifier_comparison(spark: SparkSession, data_dir: str, preset: Preset = KEYWORD_PRESET) -> DataFrame:
    """Whether boosted trees earn their place beside simpler classifiers of the same messages."""
    data = trees.with_split(trees.vectors(spark, data_dir, preset.num_features), preset)
    schema = f"classifier string, split string, n bigint, {trees.FIGURES}"
    return spark.createDataFrame(compare_classifiers(data, preset), schema)


def doubt_labels(tweets: DataFrame, preset: Preset = KEYWORD_PRESET, parts: int = PARTS) -> DataFrame:
    """(tweet_id, label, happy_prob, suspect) of every message with a keyword.

    Messages are divided into ``parts``, those that repeat a text together. Each part is
    judged by trees that learned from the others only, so no message vouches for itself.
    ``happy_prob`` and ``suspect`` are null where the others lack a label.
    """
    text = F.col("text")
    part = hash_unit("judged-part", repeated_text(text)) % parts
    mentioned = tweets.where(text.contains(POSITIVE_KEYWORD) | text.contains(NEGATIVE_KEYWORD)).select("tweet_id", "text", part.alias("part"))
    mentioned = stored(mentioned, "keyword-rows")
    messages = vectorize(trees.keyword_messages(mentioned), "tokens", preset.num_features)

    def judge(number: int) -> DataFrame:
        own = messages.where(F.col("part") == number)
        train, _ = keywords.keyword_training_rows(mentioned.where(F.col("part") != number).select("tweet_id", "text"))
        try:
            fit = model.fit_trees(vectorize(train, "tokens", preset.num_features), preset)
        except model.MissingLabel:
            return own.select("tweet_id", "label", F.lit(None).cast("double").alias("happy_prob"))
        return fit.transform(own).select("tweet_id", "label", vector_to_array("probability")[1].alias("happy_prob"))

    with ThreadPoolExecutor(parts) as pool:
        first, *others = pool.map(judge, range(parts))
    for other in others:
        first = first.unionByName(other)
    return first.withColumn("suspect", (F.col("happy_prob") > 0.5) != (F.col("label") == 1))


def suspect_labels(spark: SparkSession, data_dir: str, preset: Preset = KEYWORD_PRESET) -> DataFrame:
    """Messages whose keyword label is probably wrong, such as "I am not happy"."""
    return doubt_labels(read_table(spark, data_dir, "tweets"), preset)


def topic_mood_report(spark: SparkSession, data_dir: str, preset: Preset = KEYWORD_PRESET) -> DataFrame:
    """How all messages on each topic feel by the trees' judgment, and how often the trees err on that topic.

    Errors are counted on the validation rows of the training set. A message goes through
    the topic search once and carries both its prediction and its share in that record.
    """
    topics = read_table(spark, data_dir, "topics").select("topic_id", "topic")
    tweets = read_table(spark, data_dir, "tweets").select("tweet_id", "text").where("text IS NOT NULL").dropDuplicates(["tweet_id"])
    learned = True
    try:
        fit, data = trees.fitted(spark, data_dir, preset)
        rows = model.predict(fit, data)
        predicted = model.predict(fit, vectorize(keywords.add_training_tokens(tweets), "tokens", preset.num_features))
    except model.MissingLabel:
        learned, nothing = False, F.lit(None).cast("double").alias("prediction")
        rows = trees.with_split(trees.training_rows(spark, data_dir), preset).select("*", nothing)
        predicted = tweets.select("*", nothing)
    wrong = (F.col("prediction") != F.col("label")).cast("int")
    record = rows.where("split = 'valid'").groupBy("tweet_id").agg(F.count(F.lit(1)).alias("tested"), F.sum(wrong).alias("wrong"))
    messages = predicted.select("tweet_id", "text", "prediction").join(record, "tweet_id", "left")
    mentions = topic_mentions(messages, topics, keep=("prediction", "tested", "wrong"))
    counts = mentions.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("mentions"), F.sum("prediction").alias("happy"), F.sum("tested").alias("valid_n"), F.sum("wrong").alias("errors")
    )
    happy_pct = F.lit(100.0) * F.col("happy") / F.col("mentions")
    mentioned, tested = (F.coalesce(c, F.lit(0)).alias(c) for c in ("mentions", "valid_n"))
    errors = F.coalesce("errors", F.lit(0)) if learned else F.col("errors")
    return topics.join(counts, "topic_id", "left").select(
        "topic_id", "topic", mentioned, happy_pct.alias("happy_pct"), (100 - happy_pct).alias("sad_pct"),
        tested, errors.alias("errors"), (F.col("errors") / F.col("valid_n")).alias("error_rate"),
    )
