"""Prediction files: one folder per run and split of ``(label,prediction)`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators.metrics import format_prediction, parse_prediction_lines
from sentimill.sources.versioned import VersionedTable


def write_predictions(
    preds: DataFrame, path: str, folders: tuple[str, ...] = ("run_id", "split"), fmt: str = "text"
) -> str:
    """Write the pairs as a new version of ``path``, one folder per value of ``folders``.

    ``fmt="text"`` writes tuple lines such as ``(1.0,0.0)``; ``fmt="csv"``
    writes headerless ``label,prediction`` CSV. Each write is a new committed
    version below ``path`` (see ``sources.versioned``), so a second write
    replaces the first for every reader and nothing is appended or deleted.
    Returns the folder that holds the per-run, per-split folders.
    """
    if fmt == "text":
        out = preds.select(*folders, format_prediction(F.col("label"), F.col("prediction")).alias("value"))
    elif fmt == "csv":
        out = preds.select(*folders, F.col("label").cast("double"), F.col("prediction").cast("double"))
    else:
        raise ValueError(f"unknown prediction format {fmt!r}; use 'text' or 'csv'")

    def write(df: DataFrame, target: str) -> None:
        writer = df.write.mode("errorifexists").partitionBy(*folders)
        if fmt == "text":
            writer.text(target)
        else:
            writer.option("header", "false").csv(target)

    return VersionedTable(preds.sparkSession, path).commit(out, write)


def read_predictions(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read the newest written prediction folders: folder columns plus ``label`` and ``prediction``."""
    target = VersionedTable(spark, path).latest_path()
    if target is None:
        raise FileNotFoundError(f"no predictions written under {path}")
    if fmt == "csv":
        return spark.read.schema("label double, prediction double").option("header", "false").csv(target)
    raw = spark.read.text(target)
    return parse_prediction_lines(raw, "value").drop("value")
