"""Exactly-once output of ``foreachBatch`` sinks.

Spark replays an unfinished micro-batch after a restart with the same epoch id
and the same rows. Each call writes the epoch's rows to a fresh attempt folder
and then appends a commit record; readers use one committed attempt per epoch
(the smallest id), so a replay, or a crash before the commit, never doubles or
loses rows. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EpochLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits_path = f"{self.path}/_commits"

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        """Write one epoch's rows to a fresh attempt folder, then commit it."""
        attempt = f"x{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(f"{self.path}/epoch={int(epoch_id)}/attempt={attempt}")
        record = self.spark.createDataFrame([(int(epoch_id), attempt)], "epoch bigint, attempt string")
        record.coalesce(1).write.mode("append").parquet(self.commits_path)

    def _commits(self) -> DataFrame | None:
        try:
            log = self.spark.read.parquet(self.commits_path)
        except AnalysisException:
            return None
        return log.groupBy("epoch").agg(F.min("attempt").alias("attempt"))

    def last_epoch(self) -> int | None:
        """Newest committed epoch, or None before the first commit."""
        commits = self._commits()
        if commits is None:
            return None
        value = commits.agg(F.max("epoch")).first()[0]
        return None if value is None else int(value)

    def read_all(self, schema: str | None = None) -> DataFrame:
        """Rows of every committed epoch, with its ``epoch`` number."""
        commits = self._commits()
        if commits is None:
            if schema is None:
                raise RuntimeError(f"nothing committed under {self.path}")
            return self.spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("bigint"))
        data = self.spark.read.parquet(self.path)
        data = data.withColumn("epoch", F.col("epoch").cast("bigint")).withColumn("attempt", F.col("attempt").cast("string"))
        return data.join(commits, ["epoch", "attempt"]).drop("attempt")

    def read_latest(self, schema: str | None = None) -> DataFrame:
        """Rows of the newest committed epoch (for complete-mode results)."""
        commits = self._commits()
        if commits is None:
            if schema is None:
                raise RuntimeError(f"nothing committed under {self.path}")
            return self.spark.createDataFrame([], schema)
        latest = commits.orderBy(F.col("epoch").desc()).first()
        return self.spark.read.parquet(f"{self.path}/epoch={latest['epoch']}/attempt={latest['attempt']}")

