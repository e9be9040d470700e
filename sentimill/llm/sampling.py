"""Bounded samples of labelled rows, and repeatable splits into rows to learn from and to test on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(id: str, folds: int) -> Column:
    """The row's fold: CRC-32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % folds, F.lit(0))


def sample_per_label(df: DataFrame, label: str, seen: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``label``, or all it has, drawn by a hash of column ``seen``.

    Its size is bounded by the number of labels, whatever the size of the table.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col(label) == F.lit(value), rows / n).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("sample"), seen), F.lit(1_000_003)) / 1_000_003
    return df.where(draw < share)
