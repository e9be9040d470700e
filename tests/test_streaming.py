"""Streaming jobs: input in several files, stops and restarts, replays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from sentimill.operators import bayes
from sentimill.operators.keywords import keyword_counts
from sentimill.plans import feed as feed_plans
from sentimill.plans import keywords as keyword_plans
from sentimill.sources.tables import read_table
from sentimill.streaming import jobs
from tests.helpers import spark_rows


def _chunks(spark, df, folder, parts):
    """Write ``df`` as ``parts`` parquet folders under ``folder``; return their paths."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = f"{folder}/part-{p:03d}"
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _chunks_in_arrival_order(spark, df, folder, parts):
    """Like ``_chunks`` but cut by row position: a single-file table lists rows in arrival order."""
    n = df.count()
    tagged = df.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    paths = []
    for p in range(parts):
        path = f"{folder}/part-{p:03d}"
        lo, hi = p * n // parts, (p + 1) * n // parts
        tagged.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream(spark, source_dir, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source_dir}/*/*.parquet")


def _arrive(spark, paths, source_dir):
    """Make the given chunk folders visible in the source folder (by copying their rows)."""
    for path in paths:
        spark.read.parquet(path).write.parquet(f"{source_dir}/{path.rsplit('/', 1)[-1]}")


def test_counts_survive_restart(spark, odd_dir, scratch):
    tweets = read_table(spark, odd_dir, "tweets")
    paths = _chunks(spark, tweets, f"{scratch}/chunks", 4)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    _arrive(spark, paths[:2], source)
    jobs.start_keyword_counts(_stream(spark, source, tweets.schema), out, ckpt).awaitTermination()
    first = jobs.read_latest(spark, out, "n_pos bigint, n_neg bigint, n_both bigint, n_min bigint").first()
    _arrive(spark, paths[2:], source)
    jobs.start_keyword_counts(_stream(spark, source, tweets.schema), out, ckpt).awaitTermination()
    final = jobs.read_latest(spark, out, "n_pos bigint, n_neg bigint, n_both bigint, n_min bigint").first()
    assert final.asDict() == keyword_counts(tweets).first().asDict()
    assert all(final[k] >= first[k] for k in ("n_pos", "n_neg", "n_both", "n_min"))


def test_keyword_labels_once_per_tweet_across_restarts(spark, odd_dir, scratch):
    tweets = read_table(spark, odd_dir, "tweets")
    paths = _chunks_in_arrival_order(spark, tweets, f"{scratch}/chunks", 3)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    for i in range(3):
        _arrive(spark, paths[i : i + 1], source)
        jobs.start_keyword_label(_stream(spark, source, tweets.schema), out, ckpt).awaitTermination()
    got = jobs.read_parquet_sink(spark, out)
    assert got.count() == got.select("tweet_id").distinct().count()
    text = F.col("text")
    want = tweets.where(text.contains("happy") | text.contains("sad")).select("tweet_id").distinct().count()
    assert got.count() == want


def test_nb_scores_match_batch(spark, small_dir, scratch):
    tweets = read_table(spark, small_dir, "tweets")
    weights = bayes.nb_fit(read_table(spark, small_dir, "sentiment_phrases"))
    paths = _chunks_in_arrival_order(spark, tweets, f"{scratch}/chunks", 3)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    _arrive(spark, paths[:1], source)
    jobs.start_nb_label(_stream(spark, source, tweets.schema), weights, out, ckpt).awaitTermination()
    _arrive(spark, paths[1:], source)
    jobs.start_nb_label(_stream(spark, source, tweets.schema), weights, out, ckpt).awaitTermination()
    got = spark_rows(jobs.read_nb_label(spark, out))
    batch = bayes.nb_predict(tweets.select("tweet_id", "text"), weights).select("tweet_id", "score", "final_sentiment")
    assert got == spark_rows(batch.distinct())


def test_feed_ingest_matches_batch_with_replay(spark, mid_dir, scratch):
    lines = read_table(spark, mid_dir, "tweet_lines")
    paths = _chunks(spark, lines, f"{scratch}/chunks", 4)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    # Later chunks first, then the rest, then a replay of an already loaded chunk.
    _arrive(spark, paths[2:], source)
    jobs.start_feed_ingest(_stream(spark, source, lines.schema), out, ckpt).awaitTermination()
    _arrive(spark, paths[:2], source)
    spark.read.parquet(paths[0]).write.parquet(f"{source}/replay")
    jobs.start_feed_ingest(_stream(spark, source, lines.schema), out, ckpt).awaitTermination()
    typed, quarantined = jobs.read_feed_tables(spark, out)
    valid, bad = feed_plans.split_feed(lines)
    assert spark_rows(typed) == spark_rows(feed_plans.first_version_per_tweet(valid))
    assert spark_rows(quarantined) == spark_rows(bad)


def test_hourly_counts_with_late_rows(spark, mid_dir, scratch):
    tweets = read_table(spark, mid_dir, "tweets")
    ts = F.col("created_at")
    # Arrival: first everything before the 17th plus the 19th; then the 17th and
    # 18th, at most three days behind the newest posting; then the rest.
    arrivals = [
        (ts < F.lit("2026-03-17")) | ((ts >= F.lit("2026-03-19")) & (ts < F.lit("2026-03-20"))),
        (ts >= F.lit("2026-03-17")) & (ts < F.lit("2026-03-19")),
        ts >= F.lit("2026-03-20"),
    ]
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    for i, cond in enumerate(arrivals):
        tweets.where(cond).write.parquet(f"{source}/arrival-{i}")
        jobs.start_hourly_keyword_counts(_stream(spark, source, tweets.schema), out, ckpt).awaitTermination()
    got = jobs.read_upserts(spark, out, ["window_start"], "window_start timestamp, rows bigint, n_pos bigint, n_neg bigint")
    want = tweets.groupBy(F.date_trunc("hour", "created_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("text").contains("happy")).alias("n_pos"),
        F.count_if(F.col("text").contains("sad")).alias("n_neg"),
    )
    assert spark_rows(got) == spark_rows(want)


def test_topic_share_and_prediction_eval_survive_restart(spark, mid_dir, scratch):
    tweets = read_table(spark, mid_dir, "tweets")
    topics = read_table(spark, mid_dir, "topics")
    paths = _chunks(spark, tweets, f"{scratch}/t-chunks", 3)
    source, out, ckpt = f"{scratch}/t-source", f"{scratch}/t-out", f"{scratch}/t-ckpt"
    for i in range(3):
        _arrive(spark, paths[i : i + 1], source)
        jobs.start_topic_share(_stream(spark, source, tweets.schema), topics, out, ckpt).awaitTermination()
    got = jobs.read_topic_share(spark, out, topics)
    assert spark_rows(got) == spark_rows(keyword_plans.topic_share(spark, mid_dir))

    saved = read_table(spark, mid_dir, "saved_predictions")
    paths = _chunks(spark, saved.withColumn("_row", F.monotonically_increasing_id()), f"{scratch}/p-chunks", 3)
    source, out, ckpt = f"{scratch}/p-source", f"{scratch}/p-out", f"{scratch}/p-ckpt"
    for i in range(3):
        _arrive(spark, paths[i : i + 1], source)
        lines = _stream(spark, source, spark.read.parquet(paths[0]).schema)
        jobs.start_prediction_eval(lines, out, ckpt).awaitTermination()
    got = jobs.read_latest(spark, out, "run_id bigint, split string, n bigint, errors bigint, error_rate double")
    from sentimill.plans import saved_runs

    assert spark_rows(got) == spark_rows(saved_runs.error_rate(spark, mid_dir))


def test_streamed_tree_scores_match_batch(spark, small_dir, scratch):
    from sentimill.config import Preset
    from sentimill.functions.text import split_space, strip_keywords
    from sentimill.operators import model
    from sentimill.operators.features import vectorize
    from sentimill.plans import trees

    rows = trees.training_rows(spark, small_dir)
    fit = model.fit_trees(vectorize(rows, "tokens", 3000), Preset(num_features=3000, iterations=3, max_depth=3))
    model_path = f"{scratch}/model"
    fit.write().save(model_path)
    tweets = read_table(spark, small_dir, "tweets")
    paths = _chunks_in_arrival_order(spark, tweets, f"{scratch}/chunks", 2)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    for i in range(2):
        _arrive(spark, paths[i : i + 1], source)
        jobs.start_gbt_score(_stream(spark, source, tweets.schema), model_path, 3000, out, ckpt).awaitTermination()
    got = jobs.read_parquet_sink(spark, out)
    batch_rows = tweets.where(F.col("text").isNotNull()).select(
        "tweet_id", split_space(strip_keywords(F.col("text"))).alias("tokens")
    )
    want = model.predict(fit, vectorize(batch_rows, "tokens", 3000)).select("tweet_id", "prediction").distinct()
    assert spark_rows(got) == spark_rows(want)


def test_epoch_log_is_exactly_once(spark, scratch):
    from sentimill.streaming.epochs import EpochLog

    log = EpochLog(spark, f"{scratch}/log")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    log.write(first, 0)
    # A replay of epoch 0 after a restart writes the same rows again.
    log.write(first, 0)
    log.write(spark.createDataFrame([(3, "c")], "k long, v string"), 1)
    # A crash after writing data but before the commit leaves an attempt nobody reads.
    spark.createDataFrame([(9, "z")], "k long, v string").write.parquet(f"{scratch}/log/epoch=2/attempt=crashed")
    rows = sorted((r["k"], r["v"], r["epoch"]) for r in log.read_all().collect())
    assert rows == [(1, "a", 0), (2, "b", 0), (3, "c", 1)]
    assert [r["k"] for r in log.read_latest().collect()] == [3]


def test_feed_compaction_keeps_the_tables(spark, mid_dir, scratch):
    lines = read_table(spark, mid_dir, "tweet_lines")
    paths = _chunks(spark, lines, f"{scratch}/chunks", 3)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    _arrive(spark, paths[:2], source)
    jobs.start_feed_ingest(_stream(spark, source, lines.schema), out, ckpt).awaitTermination()
    jobs.compact_feed(spark, out)
    _arrive(spark, paths[2:], source)
    jobs.start_feed_ingest(_stream(spark, source, lines.schema), out, ckpt).awaitTermination()
    typed, quarantined = jobs.read_feed_tables(spark, out)
    valid, bad = feed_plans.split_feed(lines)
    assert spark_rows(typed) == spark_rows(feed_plans.first_version_per_tweet(valid))
    assert spark_rows(quarantined) == spark_rows(bad)
    jobs.compact_feed(spark, out)
    again, _ = jobs.read_feed_tables(spark, out)
    assert spark_rows(again) == spark_rows(typed)


def test_hourly_counts_keep_every_row_of_unordered_files(spark, mid_dir, scratch):
    tweets = read_table(spark, mid_dir, "tweets")
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    # 130 files, the newest hours first, read in several micro-batches.
    tweets.repartitionByRange(130, F.col("created_at").desc()).write.parquet(source)
    stream = spark.readStream.schema(tweets.schema).option("maxFilesPerTrigger", 64).parquet(source)
    jobs.start_hourly_keyword_counts(stream, out, ckpt).awaitTermination()
    got = jobs.read_upserts(spark, out, ["window_start"], "window_start timestamp, rows bigint, n_pos bigint, n_neg bigint")
    assert got.agg(F.sum("rows")).first()[0] == tweets.count()
    assert got.count() == tweets.select(F.date_trunc("hour", "created_at")).distinct().count()


def test_accuracy_follows_changed_judgments(spark, scratch):
    # Made-up messages and judgments. The second delivery comes after a stop, in the other order.
    phrases = spark.createDataFrame([("good sun", "positive"), ("bad rain", "negative")] * 3, "train_text string, train_sentiment string")
    weights = bayes.nb_fit(phrases)
    first, second = datetime(2026, 3, 2, 23, 59, 59), datetime(2026, 3, 3)
    tweets = [[(1, "good sun", first), (2, "bad rain", first), (5, None, first)], [(1, "good sun", first), (3, "unknown", second), (4, "good", second)]]
    judged = [
        [(1, 1, 7, "happy", first), (2, 2, 7, " Happy", first), (3, 3, 7, "sad", first), (4, 5, 7, "sad", first), (5, 99, 7, "sad", first)],
        [(6, 2, 7, "sad", second), (7, 1, 8, "sad", second), (8, 4, 7, "sad", second)],
    ]
    schemas = {"tweets": "tweet_id long, text string, created_at timestamp", "judged": jobs.JUDGMENT_SCHEMA}
    expected = [{(first.date(), 2, 1, 0.5)}, {(first.date(), 1, 0, 0.0), (second.date(), 2, 1, 0.5)}]
    for arrived, people, result in zip(tweets, judged, expected, strict=True):
        for name, rows in (("tweets", arrived), ("judged", people)):
            spark.createDataFrame(rows, schemas[name]).write.mode("append").parquet(f"{scratch}/{name}")
        sources = [spark.readStream.schema(schema).parquet(f"{scratch}/{name}") for name, schema in schemas.items()]
        for _ in range(2):
            for query in jobs.start_accuracy_watch(*sources, weights, f"{scratch}/out", f"{scratch}/checkpoint"):
                query.awaitTermination()
        assert {tuple(r) for r in jobs.read_accuracy_watch(spark, f"{scratch}/out").collect()} == result
