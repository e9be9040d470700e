"""End-to-end jobs on the smallest tables, and the prediction folders they write."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentimill.config import Preset
from sentimill.plans import jobs
from sentimill.sources import feed
from sentimill.sources.predictions import read_predictions, write_predictions
from sentimill.sources.tables import read_table

FAST = Preset(num_features=3000, iterations=3, max_depth=3)


def test_keyword_job_report_and_folders(spark, small_dir, scratch):
    report = jobs.keyword_sentiment_job(spark, f"{small_dir}/tweet_lines.parquet", scratch, preset=FAST)
    rows = {r["split"]: r for r in report.collect()}
    assert set(rows) == {"train", "valid"}
    valid_records = feed.typed_records(read_table(spark, small_dir, "tweet_lines")).count()
    assert all(r["n_input"] == valid_records for r in rows.values())
    written = {r["split"]: r["count"] for r in read_predictions(spark, scratch).groupBy("split").count().collect()}
    for split, r in rows.items():
        assert written[split] == r["happy_total"] + r["sad_total"]
        assert r["errors"] == r["happy_total"] - r["happy_correct"] + r["sad_total"] - r["sad_correct"]
    # Balanced: the sad set enters whole, so it is at most half of the rows.
    total = sum(r["happy_total"] + r["sad_total"] for r in rows.values())
    assert total % 2 == 0


def test_nlp_job_counts_rejects(spark, small_dir, scratch):
    report = jobs.nlp_sentiment_job(
        spark,
        f"{small_dir}/tweet_lines.parquet",
        f"{small_dir}/sentiment_phrases.parquet",
        f"{scratch}/preds",
        preset=Preset(num_features=2000, iterations=3, max_depth=3),
        rejects_path=f"{scratch}/rejects",
    )
    rows = report.collect()
    parsed = feed.parse_lines(read_table(spark, small_dir, "tweet_lines"))
    seven = parsed.where(~F.col("_blank") & (F.col("_n_fields") == 7))
    assert {r["n_input"] for r in rows} == {seven.count()}
    assert {r["n_rejected"] for r in rows} == {seven.where(F.col("_c2").isNull()).count()}
    assert spark.read.parquet(f"{scratch}/rejects").count() == rows[0]["n_rejected"]
    labeled = sum(r["happy_total"] + r["sad_total"] for r in rows)
    assert labeled == rows[0]["n_input"] - rows[0]["n_rejected"]


def test_prediction_folders_replace_on_rewrite(spark, scratch):
    # Made-up prediction pairs of two runs.
    preds = spark.createDataFrame(
        [(1, "train", 1.0, 1.0), (1, "train", 1.0, 1.0), (1, "valid", 0.0, 1.0), (2, "train", 0.0, 0.0)],
        "run_id long, split string, label double, prediction double",
    )
    write_predictions(preds, scratch)
    folder = write_predictions(preds.where("run_id = 1"), scratch)
    back = read_predictions(spark, scratch)
    assert back.count() == 3 and back.where("run_id = 2").count() == 0
    lines = [r["value"] for r in spark.read.text(f"{folder}/run_id=1/split=train").collect()]
    assert lines == ["(1.0,1.0)", "(1.0,1.0)"]


def test_prediction_folders_as_csv(spark, scratch):
    preds = spark.createDataFrame(
        [(1, "train", 1.0, 0.0), (1, "valid", 0.0, 0.0)], "run_id long, split string, label double, prediction double"
    )
    write_predictions(preds, scratch, fmt="csv")
    back = sorted((r["run_id"], r["split"], r["label"], r["prediction"]) for r in read_predictions(spark, scratch, fmt="csv").collect())
    assert back == [(1, "train", 1.0, 0.0), (1, "valid", 0.0, 0.0)]
