"""Gradient-boosted trees on hashed term-frequency vectors.

``boosting`` grows the trees on the non-zero counts alone, large nodes level by level and
small ones to their end in one task.
The result is a Spark ML model, which scores, is saved and is loaded as any other.
Only the fitted ensemble (a few thousand nodes) reaches the driver.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.config import Preset
from sentimill.operators.boosting import Cells, Tree, boost
from sentimill.operators.features import vectorize
from sentimill.operators.metrics import split_summary
from sentimill.storage import new_location, remove_at_exit

# Training rows of a task: no core gets fewer than the first number, no task more than the second.
ROWS_PER_TASK = (2_000, 1_000_000)
TREE_NODES = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, "
    "leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


class MissingLabel(ValueError):
    """The training rows are all of one class."""


def gbt_classifier(preset: Preset, features_col: str = "features", label_col: str = "label") -> GBTClassifier:
    """Two-class boosted trees with log loss and the classic defaults.

    Learning rate 0.1, 32 bins, at least one row per leaf, minimum gain 0, no row
    or feature subsampling; only iterations, depth and seed come from the preset.
    """
    return GBTClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        maxIter=preset.iterations,
        maxDepth=preset.max_depth,
        stepSize=preset.learning_rate,
        lossType="logistic",
        maxBins=32,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=preset.seed,
    )


def fit_trees(train: DataFrame, preset: Preset, features_col: str = "features", label_col: str = "label") -> GBTClassificationModel:
    """Fit the ensemble on ``train``; both classes must be present.

    Trees are the same however the rows are spread over partitions.
    """
    label = F.col(label_col).cast("double")
    data = train.select(features_col, label.alias(label_col))
    counts = data.agg(F.count_if(F.col(label_col) == 1.0).alias("pos"), F.count_if(F.col(label_col) == 0.0).alias("neg")).first()
    if not counts["pos"] or not counts["neg"]:
        raise MissingLabel(f"training split needs both labels 0 and 1, found {counts['pos']} and {counts['neg']}")
    n_rows = counts["pos"] + counts["neg"]
    least, most = (math.ceil(n_rows / rows) for rows in reversed(ROWS_PER_TASK))
    parts = max(least, min(most, train.sparkSession.sparkContext.defaultParallelism))
    data = data.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    settings = gbt_classifier(preset, features_col, label_col)
    try:
        trees, cells = boost(data, n_rows, settings.getMaxIter(), settings.getMaxDepth(), settings.getStepSize(), settings.getMaxBins())
    finally:
        data.unpersist()
    return _as_model(train.sparkSession, trees, cells, settings, preset.num_features)


def _as_model(spark: SparkSession, trees: Sequence[Tree], cells: Cells, settings: GBTClassifier, num_features: int) -> GBTClassificationModel:
    """The trees as a Spark ML model, made by loading them from a folder in the form of a saved one."""

    def described(kind: str, params: dict, **more) -> str:
        name = f"{kind.rpartition('.')[2]}_{uuid.uuid4().hex[:12]}"
        return json.dumps({"class": kind, "timestamp": 0, "sparkVersion": spark.version, "uid": name, "paramMap": params, "defaultParamMap": {}, **more})

    def nodes(number: int, tree: Tree) -> list[tuple]:
        rows = []
        for node, (sums, mean) in enumerate(zip(tree.sums, tree.predictions().tolist())):
            n, total, squares = (float(x) for x in sums)
            left, cut = tree.left[node], tree.cut[node]
            leaf = left == node
            split = (-1, [], -1) if leaf else (int(cells.feature[cut]), [float(cells.threshold[cut])], -1)
            children = (-1, -1) if leaf else (left, left + 1)
            rows.append((number, (node, mean, max(0.0, squares / n - mean * mean), [n, total, squares], int(n), float(tree.gain[node]), *children, split)))
        return rows

    params = {param.name: value for param, value in settings.extractParamMap().items()}
    shared = {name: params[name] for name in ("featuresCol", "labelCol", "maxDepth", "maxBins", "minInfoGain", "minInstancesPerNode", "seed")}
    path = new_location(spark, "boosted-trees")
    about = described("org.apache.spark.ml.classification.GBTClassificationModel", params, numFeatures=num_features, numTrees=len(trees))
    spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    kind = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
    members = [(i, described(kind, shared), params["stepSize"] if i else 1.0) for i in range(len(trees))]
    spark.createDataFrame(members, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    rows = [row for i, tree in enumerate(trees) for row in nodes(i, tree)]
    spark.createDataFrame(rows, TREE_NODES).coalesce(1).write.parquet(f"{path}/data")
    remove_at_exit(spark, path)
    return GBTClassificationModel.load(path)


def predict(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (1.0 when the ensemble margin is above 0, else 0.0)."""
    return model.transform(df).drop("rawPrediction", "probability")


def tree_table(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """One row per tree in order: tree_index, weight, depth, num_nodes."""
    rows = [
        (i, float(w), int(t.depth), int(t.numNodes))
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
    return spark.createDataFrame(rows, "tree_index int, weight double, depth int, num_nodes int")


def loss_by_iteration(spark: SparkSession, model: GBTClassificationModel, train: DataFrame, valid: DataFrame) -> DataFrame:
    """Mean log loss of the first k trees on both splits, for every k.

    The loss is the one the trees minimise, ``2 ln(1 + exp(-2 y F))`` with
    ``y`` in {-1, +1}; Spark evaluates all prefixes in one pass per split.
    """
    train_loss = model.evaluateEachIteration(train)
    valid_loss = model.evaluateEachIteration(valid)
    rows = [(k + 1, float(a), float(b)) for k, (a, b) in enumerate(zip(train_loss, valid_loss))]
    return spark.createDataFrame(rows, "iteration int, train_loss double, valid_loss double")


def prefix_errors(model: GBTClassificationModel, df: DataFrame, sizes: Sequence[int], keys: Sequence[str] = ("split",)) -> DataFrame:
    """Error rate per key of the ensembles made of the first ``k`` trees, for each k.

    Boosting without subsampling is deterministic, so the first ``k`` trees of a
    fitted ensemble are exactly the ensemble a fit with ``k`` iterations gives.
    Every tree scores each row once; all prefixes are evaluated in one pass.
    """
    scored = df
    for i, tree in enumerate(model.trees):
        scored = tree.copy({tree.predictionCol: f"_tree{i}"}).transform(scored)
    weights = model.treeWeights
    label = F.col("label").cast("double")
    aggs = []
    for k in sizes:
        margin = sum((F.col(f"_tree{i}") * F.lit(weights[i]) for i in range(1, k)), F.col("_tree0") * F.lit(weights[0]))
        wrong = F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0)) != label
        aggs.append(F.avg(wrong.cast("double")).alias(f"error_{k}"))
    return scored.groupBy(*keys).agg(*aggs)


def train_and_test(train: DataFrame, test: DataFrame, preset: Preset) -> dict:
    """Fit trees on all rows of ``train`` and judge them on ``test``; both hold ``label`` and ``tokens``.

    Returns the figures of ``metrics.split_summary``. What depends on predictions is
    None if ``train`` lacks a label.
    """
    def vectors(rows: DataFrame) -> DataFrame:
        return vectorize(rows.select(F.col("label").cast("double").alias("label"), "tokens"), "tokens", preset.num_features)

    try:
        predicted = predict(fit_trees(vectors(train), preset), vectors(test))
    except MissingLabel:
        figures = split_summary(test.select("label", F.lit(None).cast("double").alias("prediction")), ()).first().asDict()
        return {k: v if k in ("n", "happy_total", "sad_total") else None for k, v in figures.items()}
    return split_summary(predicted, ()).first().asDict()


def split_gains(spark: SparkSession, model_path: str) -> DataFrame:
    """(bucket, splits, importance) of the buckets that trees saved in ``model_path`` split on.

    ``importance`` is the share of a bucket's splits in what all splits improve: the
    impurity that each takes away, times the training rows that reach it.
    """
    nodes = spark.read.parquet(f"{model_path}/data").select("nodeData.*").where("split.featureIndex >= 0")
    gain = F.greatest(F.col("gain"), F.lit(0.0)) * F.col("rawCount")
    gains = nodes.groupBy(F.col("split.featureIndex").alias("bucket")).agg(F.count(F.lit(1)).alias("splits"), F.sum(gain).alias("gain"))
    total = gains.agg(F.sum("gain")).first()[0]
    return gains.select("bucket", "splits", F.try_divide("gain", F.lit(total)).alias("importance"))
