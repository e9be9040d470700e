"""A table or folder tree kept as complete, numbered versions with a commit log.

Each write goes to a fresh attempt folder; only after the data is fully written
is a one-row commit record appended. Readers read the newest committed attempt,
so a new write replaces the old one for every reader, a job stopped half way
leaves an attempt nobody reads, and the rerun simply writes a new one. Nothing
is ever deleted.

A table has one writer at a time: of two jobs that commit the same version, readers
see one. Start loads of one table one after the other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _write_parquet(df: DataFrame, target: str) -> None:
    df.write.mode("errorifexists").parquet(target)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits = f"{self.path}/_commits"

    def _latest(self):
        try:
            log = self.spark.read.parquet(self.commits)
        except AnalysisException:
            return None
        return log.orderBy(F.col("version").desc()).select("version", "attempt").first()

    def latest_path(self) -> str | None:
        """Folder of the newest committed version, or None before the first commit."""
        latest = self._latest()
        if latest is None:
            return None
        return f"{self.path}/version={latest['version']}/attempt={latest['attempt']}"

    def read(self) -> DataFrame | None:
        """The newest committed version as parquet, or None before the first commit."""
        target = self.latest_path()
        return None if target is None else self.spark.read.parquet(target)

    def commit(self, df: DataFrame, write: Callable[[DataFrame, str], None] = _write_parquet) -> str:
        """Write ``df`` as the next version with ``write(df, folder)`` and commit it; returns the folder."""
        latest = self._latest()
        version = 1 if latest is None else int(latest["version"]) + 1
        attempt = f"x{uuid.uuid4().hex}"
        target = f"{self.path}/version={version}/attempt={attempt}"
        write(df, target)
        record = self.spark.createDataFrame([(version, attempt)], "version bigint, attempt string")
        record.coalesce(1).write.mode("append").parquet(self.commits)
        return target
