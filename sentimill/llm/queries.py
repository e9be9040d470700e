"""The operators over the tables of a data folder, each with its usual settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm import (
    contamination,
    divergence,
    exact_dedup,
    host_reputation,
    language_id,
    language_model,
    line_dedup,
    near_dedup,
    phrases,
    quality,
    source_mix,
    toxicity,
)
from sentimill.llm.sampling import fold_of
from sentimill.sources.tables import read_table

# Curated verdicts on parts of the web.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    docs = read_table(spark, data_dir, "documents")
    return line_dedup.remove_repeats(docs.select("doc_id", "text"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the test items, and whether that makes it unfit for training."""
    docs = read_table(spark, data_dir, "documents")
    found = contamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
        "spans",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of one and a half times the corpus, by source weight."""
    mixed = source_mix.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page, by rule or by the reputation of its host.

    A page's outcome is the quality label of the document extracted from it, which
    bears the page's id.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), (1 - F.col("quality")).alias("bad"))
    labelled = pages.join(labels, "page_id").select(host_reputation.url_host(F.col("url")).alias("host"), "bad")
    return host_reputation.judge_urls(pages, labelled, URL_RULES, keep=["page_id"])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are the same text, and which copy stays."""
    found = exact_dedup.find_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 three-word runs, directly or through others."""
    found = near_dedup.find_near_copies(read_table(spark, data_dir, "documents"), shingle=3, percent=85)
    return found.drop("place")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold_of("doc_id", 4) == 2)
    return language_id.identify_language(docs, docs.where("NOT held_out"), keep=["doc_id", "held_out"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be toxic, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold_of("doc_id", 5) == 0)
    labels = read_table(spark, data_dir, "labels").where(fold_of("doc_id", 5) != 0)
    return toxicity.score_toxicity(docs, labels, keep=["doc_id", "held_out"])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document's text is under a model of four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold_of("doc_id", 5) == 1)
    return language_model.score_texts(docs, ~F.col("held_out"), keep=["doc_id", "held_out"])


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two to four words."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words are from those of the other sources and of its language."""
    return divergence.compare_sources(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be of good quality, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold_of("doc_id", 5) == 0)
    labels = read_table(spark, data_dir, "labels").where(fold_of("doc_id", 5) != 0)
    return quality.score_quality(docs, labels, threshold=0.3, keep=["doc_id", "held_out"])
