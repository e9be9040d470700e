"""Hashed term frequencies and vocabulary measures against a Python Murmur3."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from sentimill.functions.hashing import token_buckets
from sentimill.operators import features
from sentimill.plans import keywords as keyword_plans
from sentimill.sources.tables import read_table


def _mix(h, k):
    k = (k * 0xCC9E2D51) & 0xFFFFFFFF
    k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
    k = (k * 0x1B873593) & 0xFFFFFFFF
    h ^= k
    h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
    return (h * 5 + 0xE6546B64) & 0xFFFFFFFF


def spark_string_hash(s: str, seed: int = 42) -> int:
    """32-bit Murmur3 as Spark applies it to strings: trailing bytes mix one by one, sign-extended."""
    data = s.encode("utf-8")
    h = seed
    full = len(data) // 4 * 4
    for i in range(0, full, 4):
        h = _mix(h, int.from_bytes(data[i : i + 4], "little"))
    for b in data[full:]:
        h = _mix(h, (b - 256 if b > 127 else b) & 0xFFFFFFFF)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def split_java(text):
    if text == "":
        return [""]
    stripped = text.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def test_python_hash_agrees_on_known_buckets():
    assert spark_string_hash("happy") % 2000 == 1141
    assert spark_string_hash("café") % 3000 == 2972
    assert spark_string_hash("") % 2000 == 1372


def test_hashing_tf_matches_python(spark, small_dir):
    got = Counter({(r["tweet_id"], r["bucket"]): r["tf"] for r in keyword_plans.hashing_tf(spark, small_dir).collect()})
    want = Counter()
    seen = set()
    for r in read_table(spark, small_dir, "tweets").select("tweet_id", "text").collect():
        if r["text"] is None or r["tweet_id"] in seen:
            continue
        seen.add(r["tweet_id"])
        for t in split_java(r["text"]):
            want[(r["tweet_id"], spark_string_hash(t) % 2000)] += 1
    assert got == want


def test_bucket_load_and_estimate(spark, small_dir):
    tokens = [t for r in read_table(spark, small_dir, "tweets").select("text").collect() if r[0] is not None for t in split_java(r[0])]
    distinct = set(tokens)
    loads = {r["n"]: r for r in keyword_plans.hash_bucket_load(spark, small_dir).collect()}
    for n in (1000, 2000, 3000):
        per_bucket = Counter(spark_string_hash(t) % n for t in distinct)
        assert loads[n]["distinct_tokens"] == len(distinct)
        assert loads[n]["buckets_used"] == len(per_bucket)
        assert loads[n]["max_load"] == max(per_bucket.values())
        assert loads[n]["shared_tokens"] == sum(c for c in per_bucket.values() if c > 1)
    est = keyword_plans.distinct_token_estimate(spark, small_dir).first()
    assert est["tokens"] == len(tokens)
    assert abs(est["distinct_estimate"] - len(distinct)) <= 0.05 * len(distinct)


def test_bucket_frequencies_and_vectors(spark):
    df = spark.createDataFrame([(1, ["pizza", "", "pizza", "café"]), (2, [])], "id long, tokens array<string>")
    tf = features.bucket_frequencies(token_buckets(F.col("tokens"), 2000))
    arrays = {r["id"]: r["tf"] for r in df.select("id", tf.alias("tf")).collect()}
    assert arrays[1]["indices"] == [1372, 1679, 1972] and arrays[1]["values"] == [1.0, 2.0, 1.0]
    assert arrays[2]["indices"] == [] and arrays[2]["values"] == []
    vec = features.vectorize(df, "tokens", 2000).where(F.col("id") == 1).first()["features"]
    assert list(vec.indices) == [1372, 1679, 1972] and list(vec.values) == [1.0, 2.0, 1.0]


def test_term_frequencies_sum_to_token_count(spark, mid_dir):
    tf = keyword_plans.hashing_tf(spark, mid_dir).groupBy("tweet_id").agg(F.sum("tf").alias("s"))
    tokens = read_table(spark, mid_dir, "tweets").where(F.col("text").isNotNull()).select(
        "tweet_id", F.size(keyword_plans.split_space(F.col("text"))).alias("n")
    ).distinct().where("n > 0")
    joined = tokens.join(tf, "tweet_id", "full")
    assert joined.where("n IS NULL OR s IS NULL OR n != s").count() == 0


def test_labeled_vectors_match_python(spark, small_dir):
    from sentimill.plans import labeler

    vectors = {r["tweet_id"]: r for r in labeler.labeled_vectors(spark, small_dir).collect()}
    labels = {r["tweet_id"]: r for r in labeler.polarity_to_label(spark, small_dir).collect()}
    assert set(vectors) == set(labels)
    texts = {r["tweet_id"]: r["text"] for r in read_table(spark, small_dir, "tweets").select("tweet_id", "text").collect()}
    for tweet_id, v in vectors.items():
        counts = Counter(spark_string_hash(t) % 2000 for t in split_java(texts[tweet_id]))
        assert v["size"] == 2000 and v["label"] == float(labels[tweet_id]["label"])
        assert v["indices"] == sorted(counts) and v["values"] == [float(counts[i]) for i in sorted(counts)]
