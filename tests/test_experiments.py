"""Laws of the tree experiments on the smallest tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sentimill.plans import trees


def test_sweep_grid_and_errors(spark, small_dir):
    rows = trees.parameter_sweep(spark, small_dir).collect()
    points = {(r["max_depth"], r["iterations"], r["train_pct"], r["num_features"]) for r in rows}
    assert len(rows) == 13 and len(points) == 13
    assert (10, 30, 70, 3000) in points and (10, 5, 70, 3000) in points and (2, 30, 70, 3000) in points
    for r in rows:
        assert 0.0 <= r["train_error"] <= 1.0 and 0.0 <= r["valid_error"] <= 1.0
        assert math.isclose(r["gap"], r["valid_error"] - r["train_error"], abs_tol=1e-12)


def test_learning_curve_nests_and_sizes(spark, small_dir):
    rows = {r["size_pct"]: r for r in trees.error_by_size(spark, small_dir).collect()}
    assert sorted(rows) == [10, 25, 50, 100]
    total = trees.training_rows(spark, small_dir).count()
    assert rows[100]["rows"] == total
    for pct, r in rows.items():
        assert r["rows"] == math.ceil(total * pct / 100)
    small = trees.nested_sample(trees.training_rows(spark, small_dir), 25)
    large = trees.nested_sample(trees.training_rows(spark, small_dir), 50)
    assert small.exceptAll(large).count() == 0


def test_depth_curve_and_losses(spark, small_dir):
    rows = trees.error_by_depth(spark, small_dir).collect()
    assert [r["max_depth"] for r in sorted(rows, key=lambda r: r["max_depth"])] == list(range(1, 11))
    losses = trees.gbt_loss_by_iteration(spark, small_dir).orderBy("iteration").collect()
    assert [r["iteration"] for r in losses] == list(range(1, 31))
    assert all(r["train_loss"] >= 0 and r["valid_loss"] >= 0 for r in losses)
    assert losses[-1]["train_loss"] <= losses[0]["train_loss"]
    preds = trees.gbt_predict(spark, small_dir)
    assert preds.count() == trees.training_rows(spark, small_dir).count()
    assert preds.where(~F.col("prediction").isin(0.0, 1.0)).count() == 0
