"""Loading the raw feed into a typed tweet table, with a quarantine of bad lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.sources import feed
from sentimill.sources.tables import read_table
from sentimill.sources.versioned import VersionedTable
from sentimill.storage import new_location

TYPED_COLUMNS = (*feed.TWEET_FIELDS, "line_id", "batch")
QUARANTINE_COLUMNS = ("line_id", "batch", "line", "reason")


def first_version_per_tweet(records: DataFrame) -> DataFrame:
    """One row per tweet_id: the record with the smallest line_id."""
    best = F.min_by(F.struct(*[F.col(c) for c in TYPED_COLUMNS]), F.col("line_id"))
    return records.groupBy("tweet_id").agg(best.alias("r")).select("r.*")


def split_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed records, quarantined lines with their reason)."""
    classified = feed.classify_lines(lines)
    valid = classified.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    quarantined = classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return valid, quarantined


def ingest_lines(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Upsert feed lines into the typed table and the quarantine; returns both as committed.

    The typed table keeps, per tweet_id, the version from the smallest line_id
    seen so far; the quarantine keeps each line_id once. Loading the same lines
    again, or rerunning after a stop, commits the same contents.
    """
    classified = feed.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    valid = classified.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    quarantined = classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    table, quarantine = VersionedTable(spark, table_path), VersionedTable(spark, quarantine_path)
    current, current_q = table.read(), quarantine.read()
    merged = valid if current is None else current.select(*TYPED_COLUMNS).unionByName(valid)
    merged_q = quarantined if current_q is None else current_q.select(*QUARANTINE_COLUMNS).unionByName(quarantined)
    typed = spark.read.parquet(table.commit(first_version_per_tweet(merged)))
    quarantined_all = spark.read.parquet(quarantine.commit(merged_q.dropDuplicates(["line_id"])))
    classified.unpersist()
    return typed, quarantined_all


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be loaded as typed tweets, with the first reason that applies."""
    return split_feed(read_table(spark, data_dir, "tweet_lines"))[1]


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed into a fresh typed table and return that table."""
    root = new_location(spark, "feed-ingest")
    typed, _ = ingest_lines(spark, read_table(spark, data_dir, "tweet_lines"), f"{root}/tweets", f"{root}/quarantine")
    return typed.select(*TYPED_COLUMNS)


def feed_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines, loadable lines and rejects by reason, in one aggregation."""
    classified = feed.classify_lines(read_table(spark, data_dir, "tweet_lines"))
    reason = F.col("reason")
    return classified.groupBy("batch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("valid"),
        *[F.count_if(reason == F.lit(r)).alias(r) for r in feed.REASONS],
    )
