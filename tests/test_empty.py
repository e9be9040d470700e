"""Queries on a data folder whose message tables are empty."""

from __future__ import annotations

import pytest

from sentimill.plans import feed, keywords, labeler, reading, saved_runs

TABLES = ("tweets", "tweet_lines", "sentiment_phrases", "topics", "runs", "saved_predictions")


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir):
    from sentimill.storage import new_location

    folder = new_location(spark, "empty-tables")
    for name in TABLES:
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name in ("tweets", "tweet_lines"):
            df = df.limit(0)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


QUERIES = [
    keywords.count_messages, keywords.keyword_counts, keywords.filter_keyword, keywords.union_all,
    keywords.balance_classes, keywords.balanced_label_counts, keywords.keyword_training_rows,
    keywords.topic_share, keywords.place_share, keywords.user_polarity, keywords.hashing_tf,
    keywords.hash_bucket_load, keywords.distinct_token_estimate, keywords.sample_tweets,
    labeler.weak_label, labeler.nlp_label_counts, labeler.topic_share_nlp, labeler.labeled_vectors,
    labeler.keyword_vs_nlp_agreement, feed.feed_quarantine, feed.feed_batch_counts, feed.feed_ingest,
    reading.csv_roundtrip_typed, reading.dedupe_tweets, saved_runs.evaluate_saved_runs,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_runs_on_empty_messages(spark, empty_dir, query):
    rows = query(spark, empty_dir).collect()
    if query is keywords.count_messages:
        assert rows[0]["n"] == 0
    elif query is keywords.keyword_counts:
        assert rows[0].asDict() == {"n_pos": 0, "n_neg": 0, "n_both": 0, "n_min": 0}
    elif query in (keywords.topic_share, labeler.topic_share_nlp):
        assert len(rows) == 16 and all(r["n"] == 0 and r["happy_pct"] is None for r in rows)
    elif query is keywords.distinct_token_estimate:
        assert rows[0]["tokens"] == 0
    elif query is saved_runs.evaluate_saved_runs:
        assert len(rows) > 0
    elif query is keywords.hash_bucket_load:
        assert {(r["n"], r["distinct_tokens"]) for r in rows} == {(1000, 0), (2000, 0), (3000, 0)}
    else:
        assert rows == []
