"""The two end-to-end jobs: keyword variant and NLP variant.

Each job is one Catalyst plan up to the feature vectors, which are persisted
once; fitting the trees is the only eager step, then prediction, the written
prediction folders and the report form a second plan. Counts that the report
needs (input rows, keyword set sizes, rejects) come from a single aggregation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.config import KEYWORD_PRESET, NEGATIVE_KEYWORD, NLP_PRESET, POSITIVE_KEYWORD, Preset
from sentimill.functions.text import split_space
from sentimill.operators import bayes, keywords, metrics, model
from sentimill.operators.features import vectorize
from sentimill.operators.sampling import split_column
from sentimill.sources import csv_files, feed
from sentimill.sources.predictions import write_predictions
from sentimill.storage import new_location, stored

REPORT_COLUMNS = ("split", "n_input", *metrics.REPORT_COLUMNS)
NLP_REPORT_COLUMNS = ("split", "n_input", "n_rejected", *metrics.REPORT_COLUMNS)


def _fit_and_report(rows: DataFrame, preset: Preset, predictions_path: str, model_path: str | None) -> DataFrame:
    """Split, vectorize, fit, predict, write the pairs per split and summarise per split.

    ``rows`` holds ``_split_key``, ``label`` and ``tokens``. The trees are saved to
    ``model_path``, if given.
    """
    prepared = (
        rows.withColumn("split", split_column(F.col("_split_key"), preset.train_pct, preset.seed))
        .withColumn("label", F.col("label").cast("double"))
        .select("split", "label", "tokens")
    )
    vectors = vectorize(prepared, "tokens", preset.num_features).drop("tokens").persist(StorageLevel.MEMORY_AND_DISK)
    fitted = model.fit_trees(vectors.where(F.col("split") == "train"), preset)
    if model_path:
        fitted.write().save(model_path)
    preds = stored(model.predict(fitted, vectors).select("split", "label", "prediction"), "predictions")
    vectors.unpersist()
    write_predictions(preds, predictions_path, folders=("split",))
    return metrics.split_summary(preds, ("split",))


def _csv_messages(records: DataFrame, text: str) -> DataFrame:
    """Records read from CSV files, keyed by their content as they have no line id."""
    content = F.md5(F.to_json(F.struct(*records.columns)))
    return records.select(content.alias("_split_key"), F.xxhash64(*records.columns).alias("line_id"), F.col(text).alias("text"))


def keyword_sentiment_job(
    spark: SparkSession,
    feed_path: str,
    predictions_path: str,
    pos: str = POSITIVE_KEYWORD,
    neg: str = NEGATIVE_KEYWORD,
    preset: Preset = KEYWORD_PRESET,
    csv: bool = False,
    model_path: str | None = None,
    split_files: bool = False,
) -> DataFrame:
    """Keyword variant over a feed table of CSV lines (``line_id``, ``line``), or over CSV files if ``csv``.

    ``split_files`` shares large CSV files among tasks.

    Valid seven-field records are the input; the keyword sets are balanced,
    labeled by the positive keyword and stripped of both keywords; tokens are
    hashed into ``preset.num_features`` buckets; rows split by a digest of the
    record, so resent copies stay on one side. Writes ``split=train`` and
    ``split=valid`` folders of ``(label,prediction)`` lines and, when ``model_path``
    is given, the trees; returns one report row per split.
    """
    if csv:
        records = _csv_messages(csv_files.read_typed_csv(spark, feed_path, split_files=split_files), "text")
    else:
        records = feed.typed_records(spark.read.parquet(feed_path), keep=("line_id", "line"))
        records = records.select(F.md5(F.col("line")).alias("_split_key"), "line_id", "text")
    # Parsed once; counting and balancing read the result.
    records = stored(records, "feed-messages")
    n_input = records.count()
    balanced, _ = keywords.balance_classes(records, pos, neg, id_cols=("_split_key", "line_id"))
    rows = keywords.add_training_tokens(keywords.add_keyword_label(balanced, pos), (pos, neg))
    report = _fit_and_report(rows, preset, predictions_path, model_path)
    return report.select("split", F.lit(n_input).cast("bigint").alias("n_input"), *metrics.REPORT_COLUMNS)


def nlp_sentiment_job(
    spark: SparkSession,
    feed_path: str,
    corpus_path: str,
    predictions_path: str,
    preset: Preset = NLP_PRESET,
    rejects_path: str | None = None,
    csv: bool = False,
    model_path: str | None = None,
    split_files: bool = False,
) -> DataFrame:
    """NLP variant: label feed messages with the labeler fitted on the corpus, then train.

    The feed is read as positional strings and records of other than seven
    fields are dropped; the third field is the text. Rows with null text or a
    null verdict are rejected, counted and, when ``rejects_path`` is given,
    written there with their reason. The features are the raw text split at
    spaces (not the labeler's tokens), hashed into ``preset.num_features``
    buckets. No balancing. The trees are saved to ``model_path``, if given. If ``csv``, feed
    and corpus are folders of headerless CSV files; ``split_files`` shares large feed files among tasks.
    """
    if csv:
        records = _csv_messages(csv_files.read_untyped_csv(spark, feed_path, fields=7, split_files=split_files), "_c2")
        phrases = csv_files.rename_columns(csv_files.read_untyped_csv(spark, corpus_path, fields=2), ["train_text", "train_sentiment"])
    else:
        parsed = feed.parse_lines(spark.read.parquet(feed_path))
        records = parsed.where(~F.col("_blank") & (F.col("_n_fields") == 7)).select(
            "line_id", F.md5(F.col("line")).alias("_split_key"), F.col("_c2").alias("text")
        )
        phrases = spark.read.parquet(corpus_path)
    weights = bayes.nb_fit(phrases)
    labeled = stored(bayes.nb_predict(records, weights), "labeled-messages")
    if rejects_path:
        rejects = bayes.add_reject_reason(labeled).where(F.col("rejected"))
        rejects.select("line_id", "text", "reject_reason").write.mode("errorifexists").parquet(rejects_path)
    counts = bayes.reject_counts(labeled).first()
    n_valid, n_rejected = int(counts["n_valid"]), int(counts["n_rejected"])
    rows = bayes.polarity_to_label(labeled).withColumn("tokens", split_space(F.col("text")))
    report = _fit_and_report(rows, preset, predictions_path, model_path)
    return report.select(
        "split",
        F.lit(n_valid + n_rejected).cast("bigint").alias("n_input"),
        F.lit(n_rejected).cast("bigint").alias("n_rejected"),
        *metrics.REPORT_COLUMNS,
    )


def run_keyword_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword job over the folder's feed table, predictions written to a fresh location."""
    out = new_location(spark, "keyword-job")
    return keyword_sentiment_job(spark, f"{data_dir.rstrip('/')}/tweet_lines.parquet", out)


def run_nlp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NLP job over the folder's feed and phrase corpus; outputs go to a fresh location."""
    out = new_location(spark, "nlp-job")
    base = data_dir.rstrip("/")
    return nlp_sentiment_job(
        spark,
        f"{base}/tweet_lines.parquet",
        f"{base}/sentiment_phrases.parquet",
        f"{out}/predictions",
        rejects_path=f"{out}/rejects",
    )
