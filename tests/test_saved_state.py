"""Models and snapshots that outlive the job which made them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentimill.config import Preset
from sentimill.operators import bayes, keywords, model
from sentimill.operators.features import vectorize
from sentimill.plans import feed, scoring, trees
from sentimill.sources.csv_files import TWEET_CSV_SCHEMA, write_headerless_csv
from sentimill.sources.tables import read_table
from sentimill.sources.versioned import VersionedTable
from sentimill.streaming import jobs
from tests.helpers import spark_rows

FAST = Preset(num_features=500, iterations=3, max_depth=3)


def test_saved_models_score_later_files(spark, small_dir, scratch):
    tweets, phrases = read_table(spark, small_dir, "tweets"), read_table(spark, small_dir, "sentiment_phrases")
    write_headerless_csv(tweets.select(*TWEET_CSV_SCHEMA.names), f"{scratch}/tweets")
    write_headerless_csv(phrases, f"{scratch}/phrases")
    scoring.train_from_csv(spark, f"{scratch}/tweets", f"{scratch}/phrases", f"{scratch}/model", FAST)

    # Made-up messages with every character that CSV has to protect; the last two have equal stripped tokens.
    texts = ['so "happy", really\n\nglad', "not good, bad", " lead ", None, ",", '"', "a\tb\r c", "happy day", "sad day"]
    new = spark.createDataFrame([(i, 1, t, None, None, None, None) for i, t in enumerate(texts)], TWEET_CSV_SCHEMA)
    write_headerless_csv(new, f"{scratch}/new")
    got = {r["tweet_id"]: r[1:] for r in scoring.score_csv(spark, f"{scratch}/new", f"{scratch}/model").collect()}
    assert len(got) == len(texts) and got[3] == (None, None, None) and got[7][2] == got[8][2]

    rows = trees.with_split(keywords.keyword_training_rows(tweets.select("tweet_id", "text"))[0], FAST)
    fit = model.fit_trees(vectorize(rows.where("split = 'train'"), "tokens", FAST.num_features), FAST)
    given = keywords.add_training_tokens(new.where("text IS NOT NULL"))
    want = model.predict(fit, vectorize(bayes.nb_predict(given, bayes.nb_fit(phrases)), "tokens", FAST.num_features))
    assert {r["tweet_id"]: (r["score"], r["final_sentiment"], r["prediction"]) for r in want.collect()} == {k: v for k, v in got.items() if k != 3}

    # More training files change nothing for a saved model.
    phrases.withColumn("train_sentiment", F.lit("negative")).write.mode("append").csv(f"{scratch}/phrases")
    assert {r["tweet_id"]: r[1:] for r in scoring.score_csv(spark, f"{scratch}/new", f"{scratch}/model").collect()} == got


def _whole_feed(lines):
    valid, bad = feed.split_feed(lines)
    typed = feed.first_version_per_tweet(valid)
    return spark_rows(typed.select(F.lit("typed"), "line_id", "text")) + spark_rows(bad.select(F.lit("quarantine"), "line_id", "reason"))


@pytest.mark.parametrize("stop", ["before the data", "before the commit"])
def test_compaction_resumes_after_a_stop(spark, mid_dir, scratch, monkeypatch, stop):
    lines = read_table(spark, mid_dir, "tweet_lines")
    half = F.pmod(F.xxhash64("line_id"), F.lit(2))
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    def arrive(rows, name):
        rows.write.parquet(f"{scratch}/source/{name}")
        stream = spark.readStream.schema(lines.schema).parquet(f"{scratch}/source/*")
        jobs.start_feed_ingest(stream, out, ckpt).awaitTermination()

    def snapshot():
        found = jobs.read_snapshot(spark, out)
        assert found.select("line_id").distinct().count() == found.count()
        return spark_rows(found.select("section", "line_id", F.coalesce("reason", "text")))

    assert jobs.read_snapshot(spark, out).count() == 0
    arrive(lines.where(half == 1), "first")
    jobs.compact_feed(spark, out)
    before = snapshot()
    arrive(lines.where(half == 0), "second")
    commit = VersionedTable.commit

    def failing(table, df, write):
        def partly(df, target):
            if stop == "before the commit":
                write(df, target)
            raise RuntimeError("stopped by the test")

        return commit(table, df, partly)

    monkeypatch.setattr(VersionedTable, "commit", failing)
    with pytest.raises(RuntimeError):
        jobs.compact_feed(spark, out)
    assert snapshot() == before
    monkeypatch.setattr(VersionedTable, "commit", commit)
    jobs.compact_feed(spark, out)
    assert snapshot() == _whole_feed(lines)
    # Compacting again, or after lines were sent again, changes nothing.
    arrive(lines.where(half == 1), "resent")
    jobs.compact_feed(spark, out)
    assert snapshot() == _whole_feed(lines)
