"""The command line runs a job end to end and a stream to completion."""

from __future__ import annotations

from sentimill.__main__ import main


def test_keyword_job_from_the_command_line(spark, small_dir, scratch):
    main(["keyword", "--feed", f"{small_dir}/tweet_lines.parquet", "--out", scratch, "--iterations", "2", "--depth", "2"])
    report = spark.read.parquet(f"{scratch}/report")
    assert sorted(r["split"] for r in report.collect()) == ["train", "valid"]


def test_saved_models_score_streams(spark, small_dir, scratch):
    from sentimill.operators import bayes
    from sentimill.sources.tables import read_table
    from sentimill.streaming import jobs

    tweets, phrases = read_table(spark, small_dir, "tweets"), read_table(spark, small_dir, "sentiment_phrases")
    tweets.write.parquet(f"{scratch}/source")
    main(["fit-labeler", "--corpus", f"{small_dir}/sentiment_phrases.parquet", "--model", f"{scratch}/labeler"])
    stream = ["--source", f"{scratch}/source", "--checkpoint"]
    main(["stream", "nb-label", "--model", f"{scratch}/labeler", "--out", f"{scratch}/labels", *stream, f"{scratch}/ck1"])
    want = bayes.nb_predict(tweets.select("tweet_id", "text").distinct(), bayes.nb_fit(phrases)).select("tweet_id", "score", "final_sentiment")
    assert sorted(jobs.read_nb_label(spark, f"{scratch}/labels").collect(), key=str) == sorted(want.collect(), key=str)

    main(["keyword", "--feed", f"{small_dir}/tweet_lines.parquet", "--out", f"{scratch}/job", "--iterations", "2", "--depth", "2"])
    main(["stream", "gbt-score", "--model", f"{scratch}/job/model", "--out", f"{scratch}/scores", *stream, f"{scratch}/ck2"])
    scored = jobs.read_parquet_sink(spark, f"{scratch}/scores")
    assert scored.count() == tweets.where("text IS NOT NULL").select("tweet_id").distinct().count()


def test_stream_from_the_command_line(spark, small_dir, scratch):
    from sentimill.streaming import jobs

    spark.read.parquet(f"{small_dir}/tweets.parquet").write.parquet(f"{scratch}/source/part-0")
    main(["stream", "keyword-counts", "--source", f"{scratch}/source/*", "--out", f"{scratch}/out", "--checkpoint", f"{scratch}/ck"])
    row = jobs.read_latest(spark, f"{scratch}/out", "n_pos bigint, n_neg bigint, n_both bigint, n_min bigint").first()
    assert row["n_pos"] > 0 and row["n_min"] == min(row["n_pos"], row["n_neg"])


def test_train_and_score_csv_files(spark, small_dir, scratch):
    from sentimill.sources.csv_files import TWEET_CSV_SCHEMA, write_headerless_csv

    tweets = spark.read.parquet(f"{small_dir}/tweets.parquet").select(*TWEET_CSV_SCHEMA.names)
    write_headerless_csv(tweets, f"{scratch}/tweets")
    write_headerless_csv(spark.read.parquet(f"{small_dir}/sentiment_phrases.parquet"), f"{scratch}/phrases")
    main(["train", "--tweets", f"{scratch}/tweets", "--corpus", f"{scratch}/phrases", "--model", f"{scratch}/model"])
    main(["score", "--tweets", f"{scratch}/tweets", "--model", f"{scratch}/model", "--out", f"{scratch}/scores", "--split-files"])
    assert spark.read.parquet(f"{scratch}/scores").count() == tweets.count()
