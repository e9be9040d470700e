"""Repeatable selection: splits, samples and balancing under repartitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sentimill.operators import sampling
from sentimill.operators import keywords, sampling
from sentimill.operators.ranking import first_k_per_group
from sentimill.sources.tables import read_table


def test_split_is_disjoint_complete_and_stable(spark, mid_dir):
    tweets = read_table(spark, mid_dir, "tweets").select("tweet_id")
    a = sampling.train_valid_split(tweets, "tweet_id")
    b = sampling.train_valid_split(tweets.repartition(13), "tweet_id")
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    train = a.where("split = 'train'").count()
    assert abs(train / n - 0.7) <= 3 * math.sqrt(0.21 / n)
    # Copies share a side.
    assert a.groupBy("tweet_id").agg(F.countDistinct("split").alias("k")).where("k > 1").count() == 0
    other = sampling.train_valid_split(tweets, "tweet_id", seed=7)
    assert sorted(a.collect()) != sorted(other.collect())


def test_sample_is_repeatable_nested_and_sized(spark, mid_dir):
    tweets = read_table(spark, mid_dir, "tweets")
    n = tweets.count()
    s1 = sampling.sample_rows(tweets, 0.1, seed=3)
    s1b = sampling.sample_rows(tweets.repartition(5), 0.1, seed=3)
    assert sorted(s1.collect()) == sorted(s1b.collect())
    assert abs(s1.count() - 0.1 * n) <= 3 * math.sqrt(n * 0.1 * 0.9)
    s2 = sampling.sample_rows(tweets, 0.3, seed=3)
    assert s1.exceptAll(s2).count() == 0


def test_balance_is_exact_and_partition_independent(spark, odd_dir):
    tweets = read_table(spark, odd_dir, "tweets").select("tweet_id", "text")
    a, counts = keywords.balance_classes(tweets)
    b, _ = keywords.balance_classes(tweets.repartition(11))
    assert sorted(a.collect()) == sorted(b.collect())
    by_set = {r["matched"]: r["count"] for r in a.groupBy("matched").count().collect()}
    assert by_set == {"happy": counts["n_min"], "sad": counts["n_min"]}
    # Every balanced row really belongs to its set, at most as often as it occurs there.
    happy = tweets.where(F.col("text").contains("happy"))
    assert a.where("matched = 'happy'").select("tweet_id", "text").exceptAll(happy).count() == 0


def test_first_k_handles_boundaries(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"))
    kept = first_k_per_group(df, "g", {0: 1, 1: 1667, 2: 10_000}, ("k",), "t")
    sizes = {r["g"]: r["count"] for r in kept.groupBy("g").count().collect()}
    assert sizes == {0: 1, 1: 1667, 2: 1666}
    again = first_k_per_group(df.repartition(7), "g", {0: 1, 1: 1667, 2: 10_000}, ("k",), "t")
    assert sorted(kept.collect()) == sorted(again.collect())


def test_limit_rows_orders_by_id(spark, mid_dir):
    tweets = read_table(spark, mid_dir, "tweets")
    got = [r["tweet_id"] for r in sampling.limit_rows(tweets, 50).collect()]
    want = [r["tweet_id"] for r in tweets.orderBy("tweet_id").limit(50).collect()]
    assert got == want


def test_first_k_with_many_copies(spark):
    # One row repeated 3000 times next to 100 distinct rows, all in one group.
    copies = spark.range(0, 3000).select(F.lit(-1).alias("k"), F.lit(0).alias("g"))
    others = spark.range(0, 100).select(F.col("id").alias("k"), F.lit(0).alias("g"))
    df = copies.unionByName(others)
    for k in (1, 50, 1500, 3050, 5000):
        kept = first_k_per_group(df, "g", {0: k}, ("k",), "copies")
        assert kept.count() == min(k, 3100)
        assert kept.exceptAll(df).count() == 0


def test_limit_rows_takes_any_number(spark, mid_dir, monkeypatch):
    tweets = spark.read.parquet(f"{mid_dir}/tweets.parquet").select("tweet_id")
    assert sampling.limit_rows(tweets, 3_000_000_000).count() == tweets.count()
    monkeypatch.setattr(sampling, "TOP_N", 10)
    got = sorted(r[0] for r in sampling.limit_rows(tweets, 1234).collect())
    assert got == sorted(r[0] for r in tweets.collect())[:1234]
