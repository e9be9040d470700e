"""Boosted trees on separable data: zero error, tree count and depth limits."""

from __future__ import annotations

from sentimill.config import Preset
from sentimill.functions.text import keyword_label, split_space, strip_keywords
from sentimill.operators import model
from sentimill.operators.features import vectorize
from sentimill.operators.sampling import train_valid_split


def test_one_class_is_rejected(spark):
    df = spark.createDataFrame([(1.0, ["a"]), (1.0, ["b"])], "label double, tokens array<string>")
    try:
        model.fit_trees(vectorize(df, "tokens", 10), Preset(num_features=10, iterations=2, max_depth=2))
    except ValueError as err:
        assert "both labels" in str(err)
    else:
        raise AssertionError("a single-class training set must be refused")
