"""Quality scores: the learner against plain formulas, held-out texts, odd rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from sentimill.llm import quality
from tests.llm.conftest import prose


def test_learner_follows_the_formulas():
    texts = ["one two one", "TWO!! two", "", "three one two three"] * 5
    labels = np.array([1.0, 0.0, 1.0, 1.0] * 5)
    z, n = np.zeros(quality.BUCKETS), np.zeros(quality.BUCKETS)
    quality.learn(z, n, pa.array(texts), labels)

    runs = [row for found, offsets in quality.word_runs(pa.array(texts)) for row in np.split(found, offsets[1:-1])]
    sums, squares = {}, {}
    for found, label in zip(runs, labels, strict=True):
        values = {0: 1.0}
        for k in found.ravel().tolist():
            values[k] = values.get(k, 0.0) + quality.SCALE / len(found)
        weights = {}
        for k in values:
            s = sums.get(k, 0.0)
            rate = (quality.BETA + math.sqrt(squares.get(k, 0.0))) / quality.ALPHA + quality.L2
            weights[k] = 0.0 if abs(s) <= quality.L1 else -(s - math.copysign(quality.L1, s)) / rate
        error = 1 / (1 + math.exp(-sum(weights[k] * v for k, v in values.items()))) - label
        for k, v in values.items():
            old = squares.get(k, 0.0)
            squares[k] = old + (error * v) ** 2
            sums[k] = sums.get(k, 0.0) + error * v - (math.sqrt(squares[k]) - math.sqrt(old)) / quality.ALPHA * weights[k]
    assert np.allclose(z[list(sums)], list(sums.values())) and np.count_nonzero(z) == len(sums)
    assert np.allclose(n[list(squares)], list(squares.values()))


def test_quality_of_held_out_texts(spark, table, odd_rows):
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "), lambda t: " ".join(w + " " + w for w in t.split())]
    texts = [prose(i, 60) if i % 3 else junk[i % 9 // 3](prose(i, 60)) for i in range(600)]
    docs = table([(i, t, "s", "x", "y") for i, t in enumerate(texts)] + [(1000 + r[0], *r[1:]) for r in odd_rows])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(401, None), (5000, 1), (None, 0)], "doc_id long, quality int")
    found = quality.score_quality(docs, labels)
    assert found.columns == [*docs.columns, "score", "predicted"]
    scored = {r["doc_id"]: r for r in found.collect()}
    assert len(scored) == len(texts) + len(odd_rows) and all(0 <= r["score"] <= 1 for r in scored.values())
    assert sum(scored[i]["predicted"] == (i % 3 > 0) for i in range(400, 600)) >= 196
    assert scored[1000]["score"] == scored[1001]["score"] == scored[1002]["score"]
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), labels).count() == 0
