"""Reports rebuilt from the prediction files of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators import metrics
from sentimill.sources.predictions import read_predictions, write_predictions as write_prediction_folders
from sentimill.sources.tables import read_table
from sentimill.storage import new_location

# The runs table has one row per run and does not grow with the data.
MAX_BROADCAST_RUNS = 100_000


def saved_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed (run_id, split, label, prediction) of the saved prediction lines."""
    saved = read_table(spark, data_dir, "saved_predictions")
    return metrics.parse_prediction_lines(saved).select("run_id", "split", "label", "prediction")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs table, marked for broadcast when its size allows it."""
    runs = read_table(spark, data_dir, "runs")
    return F.broadcast(runs) if runs.count() <= MAX_BROADCAST_RUNS else runs


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and correct predictions per run, split and true label."""
    return metrics.class_counts(saved_pairs(spark, data_dir))


def class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of both labels per run and split, null for an absent class."""
    return metrics.class_recall(saved_pairs(spark, data_dir))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, wrong predictions and error rate per run and split."""
    return metrics.error_rate(saved_pairs(spark, data_dir))


def evaluate_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and split: variant, topic, class totals, recalls and error."""
    summary = metrics.split_summary(saved_pairs(spark, data_dir))
    runs = _runs(spark, data_dir).select("run_id", "variant", "topic")
    return summary.join(runs, "run_id", "left").select(
        "run_id", "split", "variant", "topic", "n", *metrics.REPORT_COLUMNS
    )


def evaluation_report(spark: SparkSession, data_dir: str, run_id: int = 1) -> DataFrame:
    """One row per split of a single run."""
    pairs = saved_pairs(spark, data_dir).where(F.col("run_id") == F.lit(run_id))
    summary = metrics.split_summary(pairs)
    runs = _runs(spark, data_dir).where(F.col("run_id") == F.lit(run_id)).select("run_id", "topic")
    return summary.join(runs, "run_id", "left").select("split", "topic", "n", *metrics.REPORT_COLUMNS)


def saved_run_overfitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings of every run with its training and validation error and their gap."""
    rates = metrics.error_rate(saved_pairs(spark, data_dir))
    per_run = rates.groupBy("run_id").agg(
        F.max(F.when(F.col("split") == "train", F.col("error_rate"))).alias("train_error"),
        F.max(F.when(F.col("split") == "valid", F.col("error_rate"))).alias("valid_error"),
        F.sum(F.when(F.col("split") == "valid", F.col("n"))).alias("_valid_n"),
        F.sum("n").alias("_n"),
    )
    # The runs table is the preserved side here, so it is not the one to broadcast.
    runs = read_table(spark, data_dir, "runs").select("run_id", "variant", "num_features", "iterations", "max_depth", "train_pct")
    joined = runs.join(per_run, "run_id", "left")
    return joined.select(
        "run_id", "variant", "num_features", "iterations", "max_depth", "train_pct",
        "train_error", "valid_error",
        (F.col("valid_error") - F.col("train_error")).alias("gap"),
        F.when(F.col("_n") > 0, F.coalesce(F.col("_valid_n"), F.lit(0)) / F.col("_n")).cast("double").alias("valid_share"),
    )


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved pairs as one folder per run and split, then count what reads back."""
    path = new_location(spark, "predictions")
    write_prediction_folders(saved_pairs(spark, data_dir), path)
    back = read_predictions(spark, path)
    return back.groupBy(F.col("run_id").cast("bigint").alias("run_id"), F.col("split").cast("string").alias("split"), "label", "prediction").agg(
        F.count(F.lit(1)).alias("rows")
    )


# DuckDB statements stating exactly what the queries above return, over views
# named after the tables. Tests compare each query with its statement.

_PAIRS = """
pairs AS (
  SELECT run_id, split,
         CAST(regexp_extract(line, '^\\((-?[0-9]+(\\.[0-9]+)?),(-?[0-9]+(\\.[0-9]+)?)\\)$', 1) AS DOUBLE) AS label,
         CAST(regexp_extract(line, '^\\((-?[0-9]+(\\.[0-9]+)?),(-?[0-9]+(\\.[0-9]+)?)\\)$', 3) AS DOUBLE) AS prediction
  FROM saved_predictions
  WHERE regexp_matches(line, '^\\((-?[0-9]+(\\.[0-9]+)?),(-?[0-9]+(\\.[0-9]+)?)\\)$'))
"""

_SUMMARY = _PAIRS + """,
summary AS (
  SELECT run_id, split, count(*) AS n,
         count(*) FILTER (WHERE label = 1) AS happy_total,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS happy_correct,
         count(*) FILTER (WHERE label = 0) AS sad_total,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS sad_correct,
         count(*) FILTER (WHERE prediction <> label) AS errors
  FROM pairs GROUP BY run_id, split)
"""

SAVED_PAIRS_SQL = "WITH " + _PAIRS + " SELECT run_id, split, label, prediction FROM pairs"

CLASS_COUNTS_SQL = "WITH " + _PAIRS + """
SELECT run_id, split, label, count(*) AS total, count(*) FILTER (WHERE prediction = label) AS correct
FROM pairs GROUP BY run_id, split, label
"""

CLASS_RECALL_SQL = "WITH " + _SUMMARY + """
SELECT run_id, split, 1.0 AS label, CASE WHEN happy_total > 0 THEN happy_correct / happy_total END AS recall FROM summary
UNION ALL
SELECT run_id, split, 0.0, CASE WHEN sad_total > 0 THEN sad_correct / sad_total END FROM summary
"""

ERROR_RATE_SQL = "WITH " + _SUMMARY + " SELECT run_id, split, n, errors, errors / n AS error_rate FROM summary"

SAVED_RUN_REPORT_SQL = "WITH " + _SUMMARY + """
SELECT s.run_id, s.split, r.variant, r.topic, n, happy_total, happy_correct, sad_total, sad_correct,
       CASE WHEN happy_total > 0 THEN happy_correct / happy_total END AS happy_recall,
       CASE WHEN sad_total > 0 THEN sad_correct / sad_total END AS sad_recall,
       errors, errors / n AS error_rate
FROM summary s LEFT JOIN runs r USING (run_id)
"""

RUN_ONE_REPORT_SQL = "WITH " + _SUMMARY + """
SELECT s.split, r.topic, n, happy_total, happy_correct, sad_total, sad_correct,
       CASE WHEN happy_total > 0 THEN happy_correct / happy_total END AS happy_recall,
       CASE WHEN sad_total > 0 THEN sad_correct / sad_total END AS sad_recall,
       errors, errors / n AS error_rate
FROM summary s LEFT JOIN runs r USING (run_id) WHERE s.run_id = 1
"""

RUN_OVERFITTING_SQL = "WITH " + _SUMMARY + """,
per_run AS (
  SELECT run_id,
         max(errors / n) FILTER (WHERE split = 'train') AS train_error,
         max(errors / n) FILTER (WHERE split = 'valid') AS valid_error,
         sum(n) FILTER (WHERE split = 'valid') AS valid_n, sum(n) AS all_n
  FROM summary GROUP BY run_id)
SELECT r.run_id, r.variant, r.num_features, r.iterations, r.max_depth, r.train_pct,
       train_error, valid_error, valid_error - train_error AS gap,
       CASE WHEN all_n > 0 THEN coalesce(valid_n, 0) / all_n END AS valid_share
FROM runs r LEFT JOIN per_run USING (run_id)
"""

WRITTEN_PAIR_COUNTS_SQL = "WITH " + _PAIRS + """
SELECT run_id, split, label, prediction, count(*) AS rows FROM pairs GROUP BY ALL
"""
