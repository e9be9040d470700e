"""Topics found in messages, compared with a search topic by topic."""

from __future__ import annotations

import pytest

from sentimill.operators import topics


@pytest.mark.parametrize("letters", [topics.AUTOMATON_LETTERS, 6])
def test_mentions_match_a_search_topic_by_topic(spark, monkeypatch, letters):
    monkeypatch.setattr(topics, "AUTOMATON_LETTERS", letters)
    names = ["cat", " Cat\t", "concat", "at", "new york", "ΟΔΟΣ", "οδοσ", "café", "café", "", "zzz", "AT"]
    texts = ["The CATS concat at New York", "Η ΟΔΟΣ, οδοσ", "η οδος", "CAFÉ", "café", "", None, "at " * 3000]
    table = spark.createDataFrame(list(enumerate(names)), "topic_id long, topic string")
    messages = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, label int")
    found = sorted(tuple(r) for r in topics.topic_mentions(messages, table).collect())

    def lowered(text):
        return "".join(c.lower() for c in text)

    want = sorted((k, i) for k, name in enumerate(names) for i, t in enumerate(texts) if t is not None and lowered(name.strip()) in lowered(t))
    assert found == want
    assert {(5, 1), (6, 1)} <= set(found)


def test_no_topics(spark):
    table = spark.createDataFrame([], "topic_id long, topic string")
    messages = spark.createDataFrame([("a", 1)], "text string, label int")
    assert topics.topic_mentions(messages, table).count() == 0
    assert "NestedLoop" not in topics.topic_share(messages, table)._jdf.queryExecution().toString()
