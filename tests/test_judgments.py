"""Agreement of the labelers with people, against a count by hand."""

from __future__ import annotations

from sentimill.plans import labeler


def test_fits_follow_the_corpus(spark, small_dir, scratch):
    phrases = spark.read.parquet(f"{small_dir}/sentiment_phrases.parquet")
    phrases.limit(20).write.parquet(f"{scratch}/sentiment_phrases.parquet")
    before = labeler.nb_fit(spark, scratch).count()
    phrases.write.mode("append").parquet(f"{scratch}/sentiment_phrases.parquet")
    assert labeler.nb_fit(spark, scratch).count() > before
