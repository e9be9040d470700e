"""Trees over time, against people's judgments, and the words behind their splits."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sentimill.config import Preset
from sentimill.functions.text import split_space
from sentimill.operators import features, model
from sentimill.plans import trees

FAST = Preset(num_features=3000, iterations=4, max_depth=3)
TWEETS = "tweet_id long, text string, created_at timestamp"


def _week(spark, scratch, texts_by_day):
    """Made-up tweets: (day of March 2026, text) in order, each delivered twice."""
    start = datetime(2026, 3, 1)
    rows = [(i, text, start + timedelta(days=day - 1, hours=23, minutes=59)) for i, (day, text) in enumerate(texts_by_day)]
    spark.createDataFrame(rows * 2, TWEETS).repartition(2).write.parquet(f"{scratch}/tweets.parquet")


def test_each_week_is_predicted_from_earlier_weeks_only(spark, scratch):
    # Days 1, 2-8, 9-15 and 16-22 are weeks of their own. The cue words change their meaning in the third.
    turned = [(day, f"{word} {cue}") for day, flip in ((1, 0), (4, 0), (10, 1), (16, 1)) for word, cue in (("happy", "ab"[flip]), ("sad", "ba"[flip])) for _ in range(8)]
    _week(spark, scratch, turned + [(4, "happy a"), (4, "no word"), (25, "nothing"), (10, None)])
    rows = {r["week_start"]: r for r in trees.weekly_backtest(spark, scratch, FAST).collect()}
    assert sorted(rows) == [date(2026, 3, 2), date(2026, 3, 9), date(2026, 3, 16), date(2026, 3, 23)]
    second, third, fourth, last = (rows[w] for w in sorted(rows))
    assert (second["n_train"], second["n"], second["happy_total"], second["happy_correct"], second["errors"]) == (16, 17, 9, 9, 0)
    # Had the trees seen the third week, they would not get all of it wrong.
    assert (third["n_train"], third["n"], third["errors"], third["happy_recall"], third["error_rate"]) == (32, 16, 16, 0.0, 1.0)
    assert (fourth["n_train"], fourth["n"]) == (48, 16)
    assert (last["n_train"], last["n"], last["happy_correct"], last["errors"], last["happy_recall"], last["error_rate"]) == (64, 0, 0, 0, None, None)


def test_weeks_without_both_labels_to_learn_from(spark, scratch):
    _week(spark, scratch, [(1, "happy day"), (3, "happy again"), (4, "sad again")])
    (row,) = trees.weekly_backtest(spark, scratch, FAST).collect()
    assert (row["n_train"], row["n"], row["happy_total"], row["sad_total"]) == (0, 2, 1, 1)
    assert row["happy_correct"] is row["sad_recall"] is row["errors"] is row["error_rate"] is None


def test_gains_agree_with_the_fitted_trees(spark, small_dir, scratch):
    fit, _ = trees.fitted(spark, small_dir, FAST)
    fit.write().save(scratch)
    found = {r["bucket"]: r for r in model.split_gains(spark, scratch).collect()}
    assert sum(r["splits"] for r in found.values()) == sum((t.numNodes - 1) // 2 for t in fit.trees)
    assert abs(sum(r["importance"] for r in found.values()) - 1) < 1e-9
    assert set(fit.featureImportances.indices.tolist()) <= set(found)


def test_words_behind_buckets(spark):
    texts = [("b a a", 1), ("a b", 0), ("b  c", 1), ("c", 1), ("", 0)]
    messages = spark.createDataFrame(texts, "text string, label int").withColumn("tokens", split_space(F.col("text")))
    bucket_of = {r["token"]: r["b"] for r in spark.createDataFrame([("a",), ("b",), ("c",), ("",)], "token string").selectExpr("token", "pmod(hash(token), 2) AS b").collect()}
    uses, happy, words = Counter(), Counter(), defaultdict(set)
    for text, label in texts:
        for word in set(text.split(" ")):
            uses[word] += 1
            happy[word] += label
            words[bucket_of[word]].add(word)
    found = features.bucket_words(messages, spark.range(2).selectExpr("CAST(id AS int) AS bucket"), 2)
    best = {b: min(found, key=lambda w: (-uses[w], w)) for b, found in words.items()}
    assert {tuple(r) for r in found.collect()} == {(b, len(words[b]), w, uses[w], happy[w] / uses[w]) for b, w in best.items()}


def test_tree_words_explain_every_bucket(spark, small_dir, monkeypatch):
    monkeypatch.setattr(trees, "KEYWORD_PRESET", FAST)
    rows = trees.tree_words(spark, small_dir).collect()
    assert rows and abs(sum(r["importance"] for r in rows) - 1) < 1e-9
    assert all(r["splits"] > 0 and r["importance"] >= 0 and r["messages"] > 0 and 0 <= r["happy_share"] <= 1 for r in rows)
