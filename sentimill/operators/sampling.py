"""Repeatable row selection: train/validation split, Bernoulli samples, limits.

Every draw is a hash of a seed and the row's key, never a random generator, so
the same input gives the same rows on any partitioning and on every rerun, and
a lost task recomputes exactly what it produced before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.storage import stored

from sentimill.config import SAMPLE_SALT, SPLIT_SALT


def hash_unit(seed: object, *keys: Column) -> Column:
    """A value in [0, 2**32) from the first 8 hex digits of ``md5(seed:key...)``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_column(key: Column, train_pct: int = 70, seed: object = 42, salt: str = SPLIT_SALT) -> Column:
    """``train`` when the key's hash bucket (0-99) is below ``train_pct``, else ``valid``."""
    bucket = hash_unit(f"{salt}{seed}", key) % F.lit(100)
    return F.when(bucket < F.lit(train_pct), F.lit("train")).otherwise(F.lit("valid"))


def train_valid_split(df: DataFrame, key_col: str, train_pct: int = 70, seed: object = 42) -> DataFrame:
    """Add ``split``; rows sharing a key always land on the same side."""
    return df.withColumn("split", split_column(F.col(key_col), train_pct, seed))


def sample_rows(df: DataFrame, fraction: float, seed: object = 42, salt: str = SAMPLE_SALT) -> DataFrame:
    """Keep each row with probability ``fraction``, independently, repeatably.

    Identical rows are indistinguishable, so the rows are first counted per
    distinct value (partial aggregation collapses copies before the shuffle);
    copy ``i`` of a row is then kept when the hash of (seed, row, i) falls below
    the fraction. A larger fraction with the same seed keeps a superset.
    """
    cols = df.columns
    threshold = F.lit(int(fraction * (1 << 32)))
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    row_hash = F.xxhash64(*[F.col(c) for c in cols])
    kept = F.filter(
        F.sequence(F.lit(1), F.col("_copies")),
        lambda i: hash_unit(f"{salt}{seed}", row_hash, i) < threshold,
    )
    return counted.withColumn("_copy", F.explode(kept)).select(*cols)


# Up to this many rows a top-n in one task is cheapest.
TOP_N = 1_000_000


def limit_rows(df: DataFrame, n: int = 1000, order_by: Sequence[str] = ("tweet_id",)) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order; ``n`` may be any 64-bit number.

    A small ``n`` is a top-n. A large one sorts the rows across the cluster, counts
    each sorted part and keeps whole parts and the start of one, so no task gathers
    the ``n`` rows.
    """
    if n <= TOP_N:
        return df.orderBy(*order_by).limit(int(n))
    numbered = df.orderBy(*order_by).withColumn("_at", F.monotonically_increasing_id())
    numbered = stored(numbered.withColumn("_part", F.spark_partition_id()), "sorted-rows")
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("rows"), F.min("_at").alias("first")).orderBy("_part").collect()
    taken, before = F.lit(False), 0
    for part in sizes:
        if before < n:
            taken = taken | F.col("_at").between(part["first"], part["first"] + min(part["rows"], n - before) - 1)
        before += part["rows"]
    return numbered.where(taken).drop("_at", "_part")
