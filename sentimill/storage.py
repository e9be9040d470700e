"""Where jobs write: a shared folder taken from the session.

On a cluster every executor must see what a job writes, so the root is the
folder named by ``spark.checkpoint.dir``; a cluster session without that
setting is an error. Only a local-mode session, whose executors all run on this
machine, gets a fresh local folder when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sentimill-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_location(spark: SparkSession, purpose: str) -> str:
    """A fresh, never used folder below the work root for one run of ``purpose``."""
    return f"{work_root(spark)}/sentimill/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the work root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/sentimill/rdd-checkpoints")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the work root and read it back.

    Later jobs then read finished rows: a lost executor costs no recomputation,
    what was parsed once is not parsed again, and joins know the table's size.
    The table lasts as long as the application; what should outlive it is written
    by the caller.
    """
    folder = new_location(df.sparkSession, purpose)
    df.write.parquet(folder)
    remove_at_exit(df.sparkSession, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Delete ``folder``, which this application has just made, when the application ends."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its lineage.

    Used for results that several later stages read (features, fitted weights),
    so that a lost executor re-reads them instead of recomputing the whole plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
