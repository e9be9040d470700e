"""From raw documents to a training mix.

Five stages run one after the other, each over all that the one before kept:
toxic documents go; of equal texts and of near copies one document stays;
documents that repeat benchmark passages go; the rest is mixed by source weight.
Every stage's result is written as Parquet in the session's shared folder and read
again by the next, so a restart of an executor never reaches back over a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentimill.llm import contamination, exact_dedup, near_dedup, source_mix, toxicity
from sentimill.sources.tables import read_table
from sentimill.storage import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted toxic by a model learned from those that are labelled."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return near_dedup.drop_near_copies(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hardly repeat the benchmark's items."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents repeated or left out so that sources meet their targets; ``copy`` numbers repeats."""
    return source_mix.repeat_documents(docs, source_mix.mix_sources(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
