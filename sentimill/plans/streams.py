"""Streaming queries over a data folder: each reads its table as a stream, runs
until every available file is processed, and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentimill.config import KEYWORD_PRESET
from sentimill.operators import bayes
from sentimill.plans import labeler, trees
from sentimill.sources.tables import read_table, stream_table
from sentimill.storage import new_location
from sentimill.streaming import jobs


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_location(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_keyword_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword labels and stripped tokens of arriving tweets, one row per tweet."""
    out, ckpt = _folders(spark, "stream-keyword-label")
    jobs.start_keyword_label(stream_table(spark, data_dir, "tweets"), out, ckpt).awaitTermination()
    return jobs.read_parquet_sink(spark, out)


def stream_nb_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeler scores of arriving tweets with weights fitted beforehand, one row per tweet."""
    out, ckpt = _folders(spark, "stream-nb-label")
    model_path = new_location(spark, "labeler")
    bayes.save_weights(labeler.fitted_weights(spark, data_dir), model_path)
    weights = bayes.load_weights(spark, model_path)
    jobs.start_nb_label(stream_table(spark, data_dir, "tweets"), weights, out, ckpt).awaitTermination()
    return jobs.read_nb_label(spark, out)


def stream_accuracy_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the labeler errs by day of posting, measured by judgments that come later and may change."""
    out, ckpt = _folders(spark, "stream-accuracy-watch")
    tweets, judgments = (stream_table(spark, data_dir, name) for name in ("tweets", "human_labels"))
    for query in jobs.start_accuracy_watch(tweets, judgments, labeler.fitted_weights(spark, data_dir), out, ckpt):
        query.awaitTermination()
    return jobs.read_accuracy_watch(spark, out)


def stream_nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labeler's weights, kept current while labeled phrases arrive; no rows while no feature is frequent."""
    out, ckpt = _folders(spark, "stream-nb-fit")
    jobs.start_nb_fit(stream_table(spark, data_dir, "sentiment_phrases"), out, ckpt).awaitTermination()
    weights = jobs.read_labeler(spark, out)
    return weights.table if weights else spark.createDataFrame([], "feature string, pos bigint, neg bigint, weight bigint")


def stream_gbt_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree predictions of arriving tweets with an ensemble fitted and saved beforehand."""
    out, ckpt = _folders(spark, "stream-gbt-score")
    fit, _ = trees.fitted(spark, data_dir, KEYWORD_PRESET)
    model_path = new_location(spark, "keyword-trees")
    fit.write().save(model_path)
    query = jobs.start_gbt_score(stream_table(spark, data_dir, "tweets"), model_path, KEYWORD_PRESET.num_features, out, ckpt)
    query.awaitTermination()
    return jobs.read_parquet_sink(spark, out)


def stream_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running keyword match counts over the tweet stream."""
    out, ckpt = _folders(spark, "stream-keyword-counts")
    jobs.start_keyword_counts(stream_table(spark, data_dir, "tweets"), out, ckpt).awaitTermination()
    return jobs.read_latest(spark, out, "n_pos bigint, n_neg bigint, n_both bigint, n_min bigint")


def stream_topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running happy and sad shares per topic over the tweet stream."""
    out, ckpt = _folders(spark, "stream-topic-share")
    topics = read_table(spark, data_dir, "topics")
    jobs.start_topic_share(stream_table(spark, data_dir, "tweets"), topics, out, ckpt).awaitTermination()
    return jobs.read_topic_share(spark, out, topics)


def stream_hourly_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and keyword matches per posting hour; late rows update their own hour."""
    out, ckpt = _folders(spark, "stream-hourly-keyword-counts")
    jobs.start_hourly_keyword_counts(stream_table(spark, data_dir, "tweets"), out, ckpt).awaitTermination()
    return jobs.read_upserts(spark, out, ["window_start"], "window_start timestamp, rows bigint, n_pos bigint, n_neg bigint")


def stream_prediction_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running error figures per run and split over arriving prediction lines."""
    out, ckpt = _folders(spark, "stream-prediction-eval")
    jobs.start_prediction_eval(stream_table(spark, data_dir, "saved_predictions"), out, ckpt).awaitTermination()
    return jobs.read_latest(spark, out, "run_id bigint, split string, n bigint, errors bigint, error_rate double")


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed tweet table loaded continuously from the raw feed."""
    out, ckpt = _folders(spark, "stream-feed-ingest")
    jobs.start_feed_ingest(stream_table(spark, data_dir, "tweet_lines"), out, ckpt).awaitTermination()
    typed, _ = jobs.read_feed_tables(spark, out)
    return typed


# DuckDB statements stating exactly what the streaming queries return once all
# input has arrived. Tests compare each query with its statement.

HOURLY_KEYWORD_COUNTS_SQL = """
SELECT date_trunc('hour', created_at) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE contains(text, 'happy')) AS n_pos,
       count(*) FILTER (WHERE contains(text, 'sad')) AS n_neg
FROM tweets GROUP BY 1
"""

STREAM_KEYWORD_LABELS_SQL = """
SELECT DISTINCT tweet_id, CAST(contains(lower(text), 'happy') AS INTEGER) AS label,
  CASE WHEN replace(replace(lower(text), 'happy', ''), 'sad', '') = '' THEN ['']
       WHEN rtrim(replace(replace(lower(text), 'happy', ''), 'sad', ''), ' ') = '' THEN CAST([] AS VARCHAR[])
       ELSE string_split(rtrim(replace(replace(lower(text), 'happy', ''), 'sad', ''), ' '), ' ') END AS tokens
FROM tweets WHERE contains(text, 'happy') OR contains(text, 'sad')
"""
