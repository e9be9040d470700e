"""Physical plans stay in the JVM, but for the search for topics, prune and push down
at the scan, and never window over a whole table in one task."""

from __future__ import annotations

import re

import pytest

from sentimill.plans import feed, keywords, labeler, reading, saved_runs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = [
    keywords.filter_keyword, keywords.keyword_counts, keywords.union_all, keywords.balance_classes,
    keywords.keyword_training_rows, keywords.topic_share, keywords.hashing_tf, keywords.hash_bucket_load,
    keywords.sample_tweets, keywords.train_valid_split, labeler.nb_predict, labeler.weak_label,
    labeler.labeled_vectors, labeler.topic_share_nlp, feed.feed_quarantine, feed.feed_batch_counts,
    reading.csv_drop_malformed, reading.dedupe_tweets, saved_runs.evaluate_saved_runs,
]

# These read each text once with an automaton, on Arrow batches.
TOPIC_SEARCHES = (keywords.topic_share, labeler.topic_share_nlp)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_global_window(spark, mid_dir, query):
    plan = _plan(query(spark, mid_dir))
    for node in PYTHON_NODES:
        searches = int(query in TOPIC_SEARCHES and node == "ArrowEvalPython")
        assert plan.count(node) == searches
    # A window node with an empty partition list would sort a whole input in one task.
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"windowspecdefinition\((?:[^,()]+ (?:ASC|DESC)|specifiedwindowframe)", line), line


def test_filter_and_columns_reach_the_scan(spark, mid_dir):
    plan = _plan(keywords.filter_keyword(spark, mid_dir))
    assert "StringContains(text,happy)" in plan
    assert "ReadSchema: struct<tweet_id:bigint,text:string>" in plan
    plan = _plan(reading.select_text(spark, mid_dir))
    assert "ReadSchema: struct<tweet_id:bigint,text:string>" in plan


@pytest.mark.parametrize("query", TOPIC_SEARCHES, ids=[q.__name__ for q in TOPIC_SEARCHES])
def test_topics_are_not_matched_one_by_one(spark, mid_dir, query):
    plan = _plan(query(spark, mid_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
