"""Exact "first k rows in hash order" per group, without a single-task sort.

Balancing and nested sampling must keep exactly ``k`` rows of a group, chosen
the same way on any partitioning. A window ordered over a whole group would
funnel that group into one task, so instead:

1. identical rows are collapsed into one row with a copy count (partial
   aggregation first, so a row repeated a billion times costs one row);
2. every distinct row gets a 64-bit order key (a salted hash of its
   identifying columns) and a prefix, the key's top ``PREFIX_BITS`` bits;
3. a histogram of copies per (group, prefix) is aggregated (at most
   ``groups * 2**PREFIX_BITS`` rows, independent of data size);
4. per group, the boundary prefix where the running count reaches ``k`` is
   found on that histogram, a handful of numbers returned to the driver;
5. rows below the boundary prefix are kept by a plain filter; only the distinct
   rows of the boundary prefix (about ``n / 2**PREFIX_BITS`` per group) get a
   running copy count from a window partitioned by (group, prefix), and the row
   that crosses ``k`` keeps only the copies still needed;
6. copies are expanded back into rows.

Ties of the order key are broken by the identifying columns, so the kept
multiset is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentimill.storage import stored

PREFIX_BITS = 16


def order_key(salt: str, columns: Sequence[str]) -> Column:
    """Salted 64-bit hash of the identifying columns."""
    return F.xxhash64(F.lit(salt), *[F.col(c) for c in columns])


def first_k_per_group(
    df: DataFrame,
    group_col: str,
    k: Mapping[object, int],
    id_cols: Sequence[str],
    salt: str,
) -> DataFrame:
    """Keep the first ``k[g]`` rows of each group ``g`` in salted hash order.

    Groups missing from ``k`` keep no rows; ``k[g]`` larger than the group keeps
    the whole group. ``id_cols`` order the rows and break ties; rows equal in
    all columns are interchangeable copies.
    """
    return select_first_k(df, group_col, lambda _sizes: k, id_cols, salt)[0]


def select_first_k(
    df: DataFrame,
    group_col: str,
    k_of_sizes: Callable[[dict], Mapping[object, int]],
    id_cols: Sequence[str],
    salt: str,
) -> tuple[DataFrame, dict]:
    """Like ``first_k_per_group`` with ``k`` computed from the group sizes.

    Returns the kept rows and ``{group: rows}``. The sizes come from the same
    histogram that places the cut, so they cost no extra pass over ``df``.
    """
    cols = df.columns
    distinct = (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_key", order_key(salt, id_cols))
        .withColumn("_prefix", F.shiftrightunsigned(F.col("_key"), 64 - PREFIX_BITS).cast("int"))
    )
    # Written out, not cached: the result is read after this function returns, and no one could release a cache.
    distinct = stored(distinct, "ranked-rows")
    hist = stored(distinct.groupBy(group_col, "_prefix").agg(F.sum("_copies").alias("_rows")), "rank-histogram")
    sizes = {r[0]: int(r[1]) for r in hist.groupBy(group_col).agg(F.sum("_rows")).collect()}
    k_rows = [(g, int(v)) for g, v in k_of_sizes(sizes).items() if v > 0]
    if not k_rows:
        return df.where(F.lit(False)), sizes

    running = Window.partitionBy(group_col).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_rows").over(running))
    targets = df.sparkSession.createDataFrame(k_rows, schema=f"{group_col} {dict(df.dtypes)[group_col]}, _k bigint")
    # For each group: the first prefix whose running count reaches k, and how
    # many of its rows are needed. Groups smaller than k keep everything.
    bounds = (
        cum.join(F.broadcast(targets), group_col)
        .where(F.col("_cum") >= F.col("_k"))
        .groupBy(group_col)
        .agg(
            F.min_by(
                F.struct("_prefix", (F.col("_k") - F.col("_cum") + F.col("_rows")).alias("_need")), F.col("_prefix")
            ).alias("b")
        )
        .select(group_col, "b._prefix", "b._need")
        .collect()
    )
    bounded = {r[0]: (r[1], r[2]) for r in bounds}

    whole = [g for g, _ in k_rows if g not in bounded]
    below = F.col(group_col).isin(whole) if whole else F.lit(False)
    at_boundary = F.lit(False)
    need = F.lit(None).cast("bigint")
    for g, (prefix, n) in bounded.items():
        in_group = F.col(group_col) == F.lit(g)
        below = below | (in_group & (F.col("_prefix") < F.lit(prefix)))
        at_boundary = at_boundary | (in_group & (F.col("_prefix") == F.lit(prefix)))
        need = F.when(in_group, F.lit(n)).otherwise(need)

    ties = [F.col("_key")] + [F.col(c).asc_nulls_first() for c in id_cols]
    window = Window.partitionBy(group_col, "_prefix").orderBy(*ties).rowsBetween(Window.unboundedPreceding, 0)
    boundary = (
        distinct.where(at_boundary)
        .withColumn("_before", F.sum("_copies").over(window) - F.col("_copies"))
        .withColumn("_copies", F.least(F.col("_copies"), need - F.col("_before")))
        .where(F.col("_copies") > 0)
        .drop("_before")
    )
    kept = distinct.where(below).unionByName(boundary)
    return kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*cols), sizes
