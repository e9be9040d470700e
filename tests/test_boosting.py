"""The tree learner: the same trees as Spark ML's own, at a cost that follows the words, not the buckets."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from sentimill.config import Preset
from sentimill.operators import boosting, model

PRESET = Preset(num_features=40, iterations=5, max_depth=4)


def _vectors(spark, size: int, rows: int = 400):
    """Made-up rows: a label that a few buckets hint at, and up to eight counts each."""
    draw = random.Random(5)
    data = []
    for _ in range(rows):
        counts = {draw.randrange(0, size, max(1, size // 40)): float(draw.choice((1, 1, 2, 3))) for _ in range(8)}
        score = sum(v for i, v in counts.items() if i < size // 4) + draw.random()
        data.append((Vectors.sparse(size, counts), float(score > 2.5)))
    return spark.createDataFrame(data, ["features", "label"])


def test_agrees_with_spark_ml(spark):
    data = _vectors(spark, 40).cache()
    own, other = model.fit_trees(data, PRESET), model.gbt_classifier(PRESET).fit(data)
    assert own.treeWeights == other.treeWeights and own.numFeatures == other.numFeatures
    assert [t.numNodes for t in own.trees] == [t.numNodes for t in other.trees]
    margins = [[r["rawPrediction"][1] for r in fit.transform(data).collect()] for fit in (own, other)]
    assert margins[0] == pytest.approx(margins[1], abs=1e-5)
    # Deep nodes of few rows have several best splits; the first ones have one.
    stumps = PRESET.with_(max_depth=1)
    own, other = model.fit_trees(data, stumps), model.gbt_classifier(stumps).fit(data)
    assert own.featureImportances.toArray() == pytest.approx(other.featureImportances.toArray(), abs=1e-5)


def test_empty_buckets_cost_nothing(spark):
    # With a value kept for every bucket, these rows would fill 16 GB.
    fit = model.fit_trees(_vectors(spark, 10_000_000), PRESET.with_(num_features=10_000_000))
    assert len(fit.trees) == 5 and fit.trees[0].depth > 1


def test_partitions_and_blocks_do_not_change_trees(spark, monkeypatch):
    data = _vectors(spark, 40).cache()
    whole = [t.toDebugString.partition("\n")[2] for t in model.fit_trees(data, PRESET).trees]
    monkeypatch.setattr(model, "ROWS_PER_TASK", (50, 90))
    monkeypatch.setattr(boosting, "GROUP_SUMS", 100)
    assert [t.toDebugString.partition("\n")[2] for t in model.fit_trees(data, PRESET).trees] == whole


def test_large_nodes_are_split_together_and_small_ones_apart(spark, monkeypatch):
    data = _vectors(spark, 40).cache()
    alone = [t.toDebugString.partition("\n")[2] for t in model.fit_trees(data, PRESET).trees]
    monkeypatch.setattr(boosting, "BRANCH_COUNTS", 500)
    assert [t.toDebugString.partition("\n")[2] for t in model.fit_trees(data, PRESET).trees] == alone


def test_levels_of_small_nodes_need_no_pass_of_their_own(spark):
    data, context = _vectors(spark, 40).cache(), spark.sparkContext
    context.setJobGroup("small-nodes", "trees of few rows")
    try:
        trees, _ = boosting.boost(data, 400, 10, 4, 0.1, 32)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert sum(max(t.level) for t in trees) == 40
    assert len(context.statusTracker().getJobIdsForGroup("small-nodes")) < 20


def test_only_the_smaller_side_of_a_split_is_summed():
    tree = boosting.Tree()
    tree.add(np.array([100.0, 0.0, 0.0]), 0)
    whole, right = np.array([100.0, 20.0, 60.0]), np.array([90.0, 15.0, 40.0])
    assert tree.split([0], [(5.0, 0, whole, right)], np.array([1]), 4) == [1, 2]
    assert boosting._to_sum(tree, [2]) == ([(1, [(2, -1)])], {0: 2})
    assert boosting._to_sum(tree, [1, 2]) == ([(1, [(1, 1), (2, -1)])], {0: 2})
    assert boosting._inherited((0, whole), {0: 2}) == [(2, whole)]


def test_shares_are_of_similar_size():
    shares = boosting.share_out([5, 9, 1, 4, 4, 1], 3)
    assert sorted(i for share in shares for i in share) == list(range(6))
    assert max(sum([5, 9, 1, 4, 4, 1][i] for i in share) for share in shares) == 9


def test_dense_vectors_are_read_too(spark):
    data = _vectors(spark, 40)
    dense = spark.createDataFrame([(Vectors.dense(r["features"].toArray()), r["label"]) for r in data.collect()], data.schema)
    found = [[t.toDebugString.partition("\n")[2] for t in model.fit_trees(x, PRESET).trees] for x in (data, dense)]
    assert found[0] == found[1]


def test_many_values_share_few_thresholds():
    values = np.arange(100.0)
    assert boosting.thresholds(values, np.ones(100), 101) == list(values[:-1] + 0.5)
    assert boosting.thresholds(values, np.ones(100), 4) == [24.5, 49.5, 74.5]


def test_rows_without_words(spark):
    data = spark.createDataFrame([(Vectors.sparse(40, {}), float(i % 3 == 0)) for i in range(9)], ["features", "label"])
    fit = model.fit_trees(data, PRESET)
    assert [t.numNodes for t in fit.trees] == [1] * 5
    assert {r["prediction"] for r in fit.transform(data).collect()} == {0.0}
