"""The labeler kept current over a stream, and its choice of features."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sentimill.operators import bayes
from sentimill.plans import labeler, streams
from sentimill.sources.tables import read_table
from sentimill.streaming import jobs
from tests.helpers import spark_rows


def _arriving(spark, phrases, source, part, of=4):
    rows = phrases.withColumn("_part", F.pmod(F.xxhash64("train_text", "train_sentiment"), F.lit(of)))
    rows.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{source}/part-{part}")


def _stream(spark, source, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/*")


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_streamed_fit_equals_batch_fit(spark, small_dir, scratch, order):
    phrases = read_table(spark, small_dir, "sentiment_phrases")
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    for group in (order[:1], order[1:3], order[3:]):
        for part in group:
            _arriving(spark, phrases, source, part)
        jobs.start_nb_fit(_stream(spark, source, phrases.schema), out, ckpt).awaitTermination()
    got, want = jobs.read_labeler(spark, out), bayes.nb_fit(phrases)
    assert spark_rows(got.table) == spark_rows(want.table)
    assert (got.pos_total, got.neg_total, got.max_ngram) == (want.pos_total, want.neg_total, want.max_ngram)


@pytest.mark.parametrize("stop", ["before writing", "after writing"])
def test_fit_resumes_after_a_stop(spark, small_dir, scratch, monkeypatch, stop):
    phrases = read_table(spark, small_dir, "sentiment_phrases")
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    _arriving(spark, phrases, source, 0, of=2)
    jobs.start_nb_fit(_stream(spark, source, phrases.schema), out, ckpt).awaitTermination()
    before = spark_rows(jobs.read_labeler(spark, out).table)
    _arriving(spark, phrases, source, 1, of=2)
    save = bayes.save_weights

    def failing(weights, path):
        if stop == "after writing":
            save(weights, path)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(bayes, "save_weights", failing)
    with pytest.raises(StreamingQueryException):
        jobs.start_nb_fit(_stream(spark, source, phrases.schema), out, ckpt).awaitTermination()
    assert spark_rows(jobs.read_labeler(spark, out).table) == before
    monkeypatch.setattr(bayes, "save_weights", save)
    jobs.start_nb_fit(_stream(spark, source, phrases.schema), out, ckpt).awaitTermination()
    assert spark_rows(jobs.read_labeler(spark, out).table) == spark_rows(bayes.nb_fit(phrases).table)


def test_nothing_is_published_without_frequent_features(spark, scratch):
    rows = spark.createDataFrame([("good day", "positive"), ("rain", " Negative"), (None, "negative")], "train_text string, train_sentiment string")
    rows.write.parquet(f"{scratch}/sentiment_phrases.parquet")
    assert streams.stream_nb_fit(spark, scratch).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_most_informative_features(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts = {r["feature"]: (r["pos"], r["neg"]) for r in labeler.nb_fit(spark, data_dir).collect()}
    p, n = (sum(c[i] for c in counts.values()) for i in (0, 1))
    total = p + n

    def information(pos, neg):
        a = pos + neg
        cells = [(pos, a, p), (neg, a, n), (p - pos, total - a, p), (n - neg, total - a, n)]
        return round(1e9 * sum(c / total * math.log(c * total / (row * column)) for c, row, column in cells if c))

    ranked = sorted((-information(*c), f.encode()) for f, c in counts.items())
    found = labeler.nb_top_features(spark, data_dir, k=50).collect()
    assert sorted((-r["mi"], r["feature"].encode()) for r in found) == ranked[:50]
    assert {r["feature"]: (r["pos"], r["neg"]) for r in found}.items() <= counts.items()
    kept_p, kept_n = sum(r["pos"] for r in found), sum(r["neg"] for r in found)
    for r in found:
        odds = math.log((r["pos"] + 1) / (2 * kept_p)) - math.log((r["neg"] + 1) / (2 * kept_n))
        assert abs(r["weight"] - 1e6 * odds) <= 0.5001
    (first,) = labeler.nb_top_features(spark, data_dir, k=1).collect()
    assert (first["weight"] is None) == (0 in (first["pos"], first["neg"]))
    smaller = {r["feature"] for r in labeler.nb_top_features(spark, data_dir, k=20).collect()}
    assert smaller < {r["feature"] for r in found}
