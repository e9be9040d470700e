"""Reading and writing the inputs: CSV round trips, the raw feed, plain projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentimill.operators import bayes
from sentimill.operators.metrics import parse_prediction_lines
from sentimill.sources import csv_files, feed
from sentimill.sources.tables import read_table
from sentimill.storage import new_location

TWEET_COLUMNS = ("tweet_id", "user_id", "text", "geo_lat", "geo_long", "place_full_name", "place_id")


def csv_roundtrip_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tweets as headerless CSV and read them back with the typed schema."""
    path = new_location(spark, "tweets-csv")
    csv_files.write_headerless_csv(read_table(spark, data_dir, "tweets").select(*TWEET_COLUMNS), path)
    return csv_files.read_typed_csv(spark, path)


def csv_scan_untyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed's non-blank lines as positional string columns."""
    return feed.untyped_records(read_table(spark, data_dir, "tweet_lines"))


def csv_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed's valid seven-field records, every column validated."""
    return feed.typed_records(read_table(spark, data_dir, "tweet_lines"))


def csv_drop_malformed_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed's text field only: nothing else is validated, so only blank lines drop."""
    return feed.projected_text(read_table(spark, data_dir, "tweet_lines"))


def select_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, text) of every tweet row, unchanged."""
    return read_table(spark, data_dir, "tweets").select("tweet_id", "text")


def read_labeler_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the phrase corpus as two-field CSV, read it back positionally and name the columns."""
    path = new_location(spark, "phrases-csv")
    phrases = read_table(spark, data_dir, "sentiment_phrases").select("train_text", "train_sentiment")
    csv_files.write_headerless_csv(phrases, path)
    return csv_files.rename_columns(csv_files.read_untyped_csv(spark, path, fields=2), ["train_text", "train_sentiment"])


def labeler_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable phrases with a cleaned positive or negative label."""
    return bayes.labeler_training_set(read_table(spark, data_dir, "sentiment_phrases"))


def dedupe_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tweet_id.

    Rows sharing a tweet_id are redelivered copies, equal in every column, so a
    distinct over whole rows keeps one per tweet_id. It runs as a hash
    aggregation whose map-side pass already collapses copies stored together,
    with no sort (unlike keeping the first row per key).
    """
    return read_table(spark, data_dir, "tweets").distinct()


def parse_saved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, split, label, prediction) of every well-formed saved line."""
    saved = read_table(spark, data_dir, "saved_predictions")
    return parse_prediction_lines(saved).select("run_id", "split", "label", "prediction")


# DuckDB statements stating exactly what the queries above return, over views
# named after the tables. Tests compare each query with its statement.

TWEETS_CSV_ROUNDTRIP_SQL = """
SELECT tweet_id, user_id, nullif(text, '') AS text, geo_lat, geo_long,
       nullif(place_full_name, '') AS place_full_name, place_id
FROM tweets
"""

PHRASES_CSV_ROUNDTRIP_SQL = """
SELECT nullif(train_text, '') AS train_text, nullif(train_sentiment, '') AS train_sentiment
FROM sentiment_phrases
"""

TWEET_TEXT_SQL = "SELECT tweet_id, text FROM tweets"

LABELER_TRAINING_SET_SQL = """
SELECT train_text, lower(regexp_replace(train_sentiment, '^\\s+|\\s+$', '', 'g')) AS train_sentiment
FROM sentiment_phrases
WHERE train_text IS NOT NULL AND regexp_matches(train_text, '\\S')
  AND lower(regexp_replace(train_sentiment, '^\\s+|\\s+$', '', 'g')) IN ('positive', 'negative')
"""

DISTINCT_TWEETS_SQL = "SELECT DISTINCT * FROM tweets"
