"""Command line for the two end-to-end jobs.

    python -m sentimill keyword --feed FEED --out OUT
    spark-submit --py-files sentimill.zip sentimill/__main__.py nlp --feed FEED --corpus CORPUS --out OUT

    python -m sentimill train --tweets CSV --corpus CSV --model MODEL
    python -m sentimill score --tweets CSV --model MODEL --out OUT

    python -m sentimill fit-labeler --corpus CORPUS --model MODEL
    python -m sentimill stream nb-label --model MODEL --source TWEETS_DIR --out OUT --checkpoint CKPT
    python -m sentimill stream feed-ingest --source FEED_DIR --out OUT --checkpoint CKPT --every "1 minute"
    python -m sentimill compact-feed --out OUT

The feed and corpus are parquet tables (feed lines: line_id, line; corpus:
train_text, train_sentiment). Predictions go to ``OUT/predictions`` (one
folder per split), the trees to ``OUT/model``, rejected rows of the NLP job to
``OUT/rejects``, and the report, one row per split, is printed and written to ``OUT/report``.

``train`` fits the labeler and the trees on headerless CSV files and saves both;
``score`` applies them to other such files, without the training data.

``stream`` runs one of the streaming jobs over a folder of parquet files that
keeps receiving new files: with ``--every`` it runs until stopped, otherwise
it processes what is there and stops. Restarting with the same checkpoint
resumes where it stopped. The scoring streams read a saved model, so that a
restart scores with the same one: ``nb-label`` the labeler of ``fit-labeler``, or
the newest of a running ``nb-fit``, and ``gbt-score`` the trees of a keyword job.
``nb-fit`` refits the labeler while labeled phrases arrive.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sentimill.config import KEYWORD_PRESET, NEGATIVE_KEYWORD, NLP_PRESET, POSITIVE_KEYWORD
from sentimill.operators import bayes
from sentimill.plans import scoring
from sentimill.plans.jobs import keyword_sentiment_job, nlp_sentiment_job
from sentimill.streaming import jobs as streams

STREAMS = ("feed-ingest", "keyword-label", "keyword-counts", "hourly-counts", "topic-share", "nb-fit", "nb-label", "gbt-score", "prediction-eval")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sentimill", description="Happy/sad polarity jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, preset in (("keyword", KEYWORD_PRESET), ("nlp", NLP_PRESET)):
        job = sub.add_parser(name)
        job.add_argument("--feed", required=True, help="parquet table of feed lines")
        job.add_argument("--out", required=True, help="output folder (must not exist)")
        job.add_argument("--features", type=int, default=preset.num_features, help="hash buckets")
        job.add_argument("--iterations", type=int, default=preset.iterations, help="boosting iterations")
        job.add_argument("--depth", type=int, default=preset.max_depth, help="maximum tree depth")
        job.add_argument("--train-pct", type=int, default=preset.train_pct, help="percent of rows that train")
        job.add_argument("--seed", type=int, default=preset.seed, help="split seed")
        job.add_argument("--csv", action="store_true", help="inputs are headerless CSV files, not parquet tables")
        job.add_argument("--split-files", action="store_true", help="several tasks share a large CSV file; quotes must stand only around fields")
        if name == "keyword":
            job.add_argument("--pos", default=POSITIVE_KEYWORD, help="positive keyword")
            job.add_argument("--neg", default=NEGATIVE_KEYWORD, help="negative keyword")
        else:
            job.add_argument("--corpus", required=True, help="parquet table of labeled phrases")
    stream = sub.add_parser("stream")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--source", required=True, help="folder of arriving parquet files")
    stream.add_argument("--out", required=True, help="output folder")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder (reuse it to resume)")
    stream.add_argument("--every", help='processing interval such as "1 minute"; omit to stop when caught up')
    stream.add_argument("--topics", help="parquet table of topics (topic-share)")
    stream.add_argument("--model", help="saved labeler (nb-label) or trees (gbt-score)")
    stream.add_argument("--features", type=int, default=KEYWORD_PRESET.num_features, help="hash buckets (gbt-score)")
    train = sub.add_parser("train", help="fit labeler and trees on CSV files and save both")
    train.add_argument("--tweets", required=True, help="headerless CSV files of the seven tweet columns")
    train.add_argument("--corpus", required=True, help="headerless CSV files of labeled phrases")
    train.add_argument("--model", required=True, help="folder to write (must not exist)")
    score = sub.add_parser("score", help="score CSV files with saved models")
    score.add_argument("--tweets", required=True, help="headerless CSV files of the seven tweet columns")
    score.add_argument("--model", required=True, help="folder written by train")
    score.add_argument("--out", required=True, help="parquet folder to write (must not exist)")
    score.add_argument("--split-files", action="store_true", help="several tasks share a large file; quotes must stand only around fields")
    fit = sub.add_parser("fit-labeler", help="fit the labeler on labeled phrases and save it")
    fit.add_argument("--corpus", required=True, help="parquet table of labeled phrases")
    fit.add_argument("--model", required=True, help="folder to write (must not exist)")
    compact = sub.add_parser("compact-feed", help="snapshot a streamed feed's typed table and quarantine")
    compact.add_argument("--out", required=True, help="output folder of the feed-ingest stream")
    return parser


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start the named streaming job and wait for it."""
    schema = spark.read.parquet(args.source).schema
    source = spark.readStream.schema(schema).parquet(args.source)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    out, ckpt = args.out, args.checkpoint
    if args.name == "feed-ingest":
        query = streams.start_feed_ingest(source, out, ckpt, trigger)
    elif args.name == "keyword-label":
        query = streams.start_keyword_label(source, out, ckpt, trigger)
    elif args.name == "keyword-counts":
        query = streams.start_keyword_counts(source, out, ckpt, trigger)
    elif args.name == "hourly-counts":
        query = streams.start_hourly_keyword_counts(source, out, ckpt, trigger)
    elif args.name == "topic-share":
        query = streams.start_topic_share(source, spark.read.parquet(args.topics), out, ckpt, trigger)
    elif args.name == "nb-fit":
        query = streams.start_nb_fit(source, out, ckpt, trigger)
    elif args.name == "nb-label":
        weights = streams.read_labeler(spark, args.model)
        if weights is None:
            raise SystemExit(f"no labeler in {args.model} yet")
        query = streams.start_nb_label(source, weights, out, ckpt, trigger)
    elif args.name == "gbt-score":
        query = streams.start_gbt_score(source, args.model, args.features, out, ckpt, trigger)
    else:
        query = streams.start_prediction_eval(source, out, ckpt, trigger)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "stream" and args.name in ("nb-label", "gbt-score") and not args.model:
        parser.error(f"{args.name} needs --model")
    if args.job == "stream":
        run_stream(SparkSession.builder.appName(f"sentimill-{args.name}").getOrCreate(), args)
        return
    if args.job == "train":
        spark = SparkSession.builder.appName("sentimill-train").getOrCreate()
        scoring.train_from_csv(spark, args.tweets, args.corpus, args.model.rstrip("/"))
        return
    if args.job == "score":
        spark = SparkSession.builder.appName("sentimill-score").getOrCreate()
        scoring.score_csv(spark, args.tweets, args.model.rstrip("/"), args.split_files).write.mode("errorifexists").parquet(args.out)
        return
    if args.job == "fit-labeler":
        spark = SparkSession.builder.appName("sentimill-fit-labeler").getOrCreate()
        bayes.save_weights(bayes.nb_fit(spark.read.parquet(args.corpus)), args.model.rstrip("/"))
        return
    if args.job == "compact-feed":
        streams.compact_feed(SparkSession.builder.appName("sentimill-compact-feed").getOrCreate(), args.out)
        return
    base = KEYWORD_PRESET if args.job == "keyword" else NLP_PRESET
    preset = base.with_(
        num_features=args.features, iterations=args.iterations, max_depth=args.depth,
        train_pct=args.train_pct, seed=args.seed,
    )
    spark = SparkSession.builder.appName(f"sentimill-{args.job}").getOrCreate()
    out = args.out.rstrip("/")
    if args.job == "keyword":
        report = keyword_sentiment_job(spark, args.feed, f"{out}/predictions", args.pos, args.neg, preset, csv=args.csv, model_path=f"{out}/model", split_files=args.split_files)
    else:
        report = nlp_sentiment_job(
            spark, args.feed, args.corpus, f"{out}/predictions", preset,
            rejects_path=f"{out}/rejects", csv=args.csv, model_path=f"{out}/model", split_files=args.split_files,
        )
    report.write.mode("errorifexists").parquet(f"{out}/report")
    spark.read.parquet(f"{out}/report").orderBy("split").show(truncate=False)


if __name__ == "__main__":
    main()
