"""Checks of the trees, on made-up messages whose answers are known."""

from __future__ import annotations

import pytest

from sentimill.config import Preset
from sentimill.functions.text import lower_case
from sentimill.plans import keywords, tree_checks, trees

FAST = Preset(num_features=3000, iterations=4, max_depth=3)


def _tweets(spark, scratch, texts):
    """Each made-up text as a tweet of its own, delivered twice."""
    rows = list(enumerate(texts)) * 2
    spark.createDataFrame(rows, "tweet_id long, text string").write.parquet(f"{scratch}/tweets.parquet")


def test_repeated_text_ignores_retweet_marks_and_links(spark):
    texts = ["RT @a1: RT @b: so HTTPS://x.y/z?q\nhappy", "so \nhappy", "see RT @a: x", "rt @a: x", "http://a http://b\tc", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(tree_checks.repeated_text("text")).collect()
    assert [r[0] for r in found] == ["so \nhappy", "so \nhappy", "see RT @a: x", "rt @a: x", " \tc", None]


def test_repeats_stay_on_one_side(spark, scratch):
    # Forty texts, each posted as it is, as a retweet and with two links.
    texts = [f"{mark}{word} w{i} {link}" for i in range(40) for word in ("happy", "sad") for mark, link in (("", ""), ("RT @u: ", ""), ("", "http://a"), ("", "https://b.c"))]
    _tweets(spark, scratch, texts)
    rows = {r["split_by"]: r for r in tree_checks.leak_free_evaluation(spark, scratch, FAST).collect()}
    assert {name: r["n_train"] + r["n_valid"] for name, r in rows.items()} == {"tweet": 640, "text": 640}
    assert rows["text"]["repeated"] == 0 < rows["tweet"]["repeated"] <= rows["tweet"]["n_valid"]
    assert all(0 <= r[c] <= 1 for r in rows.values() for c in ("train_error", "valid_error"))


def test_classifiers_on_separable_messages(spark, scratch):
    _tweets(spark, scratch, [f"{'happy sun' if i % 3 else 'sad rain'} w{i}" for i in range(90)])
    rows = {(r["classifier"], r["split"]): r for r in tree_checks.classifier_comparison(spark, scratch, FAST).collect()}
    assert len(rows) == 8
    assert rows["trees", "train"]["errors"] == rows["linear", "train"]["errors"] == 0
    for split in ("train", "valid"):
        assert len({(rows[c, split]["n"], rows[c, split]["happy_total"]) for c in ("trees", "linear", "bayes", "constant")}) == 1
        assert {rows["constant", split]["happy_recall"], rows["constant", split]["sad_recall"]} == {0.0, 1.0}


def test_wrong_keyword_labels_are_doubted(spark, scratch):
    texts = [f"{'happy sun' if i % 2 else 'sad rain'} w{i}" for i in range(120)]
    _tweets(spark, scratch, [*texts, "not happy rain http://x", "RT @u: not happy rain http://y", "Happy and sad sun", "no word", None])
    rows = {r["tweet_id"]: r for r in tree_checks.suspect_labels(spark, scratch, FAST).collect()}
    assert set(rows) == set(range(123))
    assert {i for i, r in rows.items() if r["suspect"]} == {120, 121}
    assert rows[120]["label"] == 1 and all(0 <= r["happy_prob"] <= 1 for r in rows.values())


def test_topics_by_the_trees_judgment(spark, small_dir):
    report = {r["topic_id"]: r for r in tree_checks.topic_mood_report(spark, small_dir, FAST).collect()}
    fit, data = trees.fitted(spark, small_dir, FAST)
    tweets = spark.read.parquet(f"{small_dir}/tweets.parquet").where("text IS NOT NULL").dropDuplicates(["tweet_id"])
    scored = trees.model.predict(fit, tree_checks.vectorize(keywords.keywords.add_training_tokens(tweets), "tokens", FAST.num_features))
    messages = {r["tweet_id"]: r for r in scored.select("tweet_id", "prediction", lower_case(scored["text"]).alias("lower")).collect()}
    tested = [r for r in trees.model.predict(fit, data).where("split = 'valid'").select("tweet_id", "label", "prediction").collect()]
    for topic_id, topic in spark.read.parquet(f"{small_dir}/topics.parquet").select("topic_id", "topic").collect():
        needle = topic.strip().lower()
        found = [r["prediction"] for r in messages.values() if needle in r["lower"]]
        record = [r["prediction"] != r["label"] for r in tested if needle in messages[r["tweet_id"]]["lower"]]
        row = report[topic_id]
        assert (row["mentions"], row["valid_n"], row["errors"]) == (len(found), len(record), sum(record))
        assert row["happy_pct"] == (pytest.approx(100 * sum(found) / len(found)) if found else None)
        assert row["error_rate"] == (pytest.approx(sum(record) / len(record)) if record else None)


def test_one_label_teaches_nothing(spark, scratch):
    _tweets(spark, scratch, ["happy day", "happy again", "a day"])
    spark.createDataFrame([(1, " Day "), (2, "none")], "topic_id long, topic string").write.parquet(f"{scratch}/topics.parquet")
    assert [tuple(r)[1:] for r in tree_checks.leak_free_evaluation(spark, scratch, FAST).collect()] == [(0, 0, 0, None, None)] * 2
    assert {tuple(r)[2:] for r in tree_checks.classifier_comparison(spark, scratch, FAST).collect()} == {(0, 0, None, 0, None, None, None, None, None)}
    assert {tuple(r) for r in tree_checks.suspect_labels(spark, scratch, FAST).collect()} == {(0, 1, None, None), (1, 1, None, None)}
    assert {tuple(r) for r in tree_checks.topic_mood_report(spark, scratch, FAST).collect()} == {(1, " Day ", 2, None, None, 0, None, None), (2, "none", 0, None, None, 0, None, None)}
