"""Named parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    """A value that changes when files of the named tables are added, removed or rewritten.

    Reads file names, sizes and times only; no column of the tables.
    """
    version = []
    for name in names:
        files = read_table(spark, data_dir, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        mark = F.xxhash64(*files.columns).cast("decimal(38,0)")
        version.append(tuple(files.distinct().agg(F.count(F.lit(1)), F.sum(mark)).first()))
    return (data_dir, spark.sparkContext.applicationId, *version)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The same table read as a stream of files.

    The path is given as a one-file glob so that the file source accepts a table
    stored as a single file as well as a folder of part files.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 64).parquet(path[:-1] + "[" + path[-1] + "]")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over one partition per core when its source has fewer splits.

    A table stored as one file with one row group is read by a single task, so
    CPU-heavy row work (regular-expression parsing, substring matching, feature
    extraction) would run on one core. Large inputs already have more splits
    than cores and pass through unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
