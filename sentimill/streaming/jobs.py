"""Streaming jobs over arriving tweets, feed lines and prediction lines.

Each job has a ``start_*`` function that wires a streaming DataFrame to its
output and checkpoint folders (usable with any trigger), and a ``read_*``
function that returns the current result. Per-tweet outputs append every
arriving row once per micro-batch (exactly once across restarts) and the reader
keeps one row per tweet_id: redelivered copies are equal, so this needs no
streaming state and loses nothing however late or out of order rows arrive.
Running totals are stateful aggregations whose state lives in the checkpoint,
so they survive restarts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.config import NEGATIVE_KEYWORD, POSITIVE_KEYWORD
from sentimill.functions.text import keyword_label, split_space, strip_keywords
from sentimill.operators import bayes, metrics
from sentimill.operators.bayes import BayesWeights
from sentimill.operators.features import vectorize
from sentimill.operators.keywords import keyword_counts
from sentimill.operators.topics import topic_mentions
from sentimill.plans.feed import QUARANTINE_COLUMNS, TYPED_COLUMNS, first_version_per_tweet, split_feed
from sentimill.plans.judgments import consensus
from sentimill.sources.versioned import VersionedTable
from sentimill.storage import stored
from sentimill.streaming.epochs import EpochLog


def once_per_tweet(rows: DataFrame) -> DataFrame:
    """One row per tweet_id of an appended per-tweet output."""
    return rows.dropDuplicates(["tweet_id"])


# -- keyword labels -----------------------------------------------------------

def start_keyword_label(tweets: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Append (tweet_id, label, tokens) for each new tweet holding a keyword."""
    text = F.col("text")
    labeled = (
        tweets.where(text.contains(POSITIVE_KEYWORD) | text.contains(NEGATIVE_KEYWORD))
        .select("tweet_id", keyword_label(text).alias("label"), split_space(strip_keywords(text)).alias("tokens"))
    )
    writer = labeled.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(out)


def read_parquet_sink(spark: SparkSession, out: str) -> DataFrame:
    """One row per tweet of a parquet file sink (its metadata log hides partial files)."""
    return once_per_tweet(spark.read.parquet(out))


# -- labeler scores -----------------------------------------------------------

def start_nb_label(tweets: DataFrame, weights: BayesWeights, out: str, checkpoint: str, trigger: dict | None = None):
    """Score each new tweet with weights fitted beforehand; one row per tweet."""
    log = EpochLog(tweets.sparkSession, out)

    def score(batch: DataFrame, epoch_id: int) -> None:
        """Score one micro-batch and commit it."""
        scored = bayes.nb_predict(batch.dropDuplicates(["tweet_id"]), weights)
        log.write(scored.select("tweet_id", "score", "final_sentiment"), epoch_id)

    stream = tweets.select("tweet_id", "text")
    writer = stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_nb_label(spark: SparkSession, out: str) -> DataFrame:
    """One scored row per tweet from the epoch log."""
    rows = EpochLog(spark, out).read_all("tweet_id bigint, score bigint, final_sentiment string").drop("epoch")
    return once_per_tweet(rows)


# -- labeler accuracy ---------------------------------------------------------

VERDICT_SCHEMA = "tweet_id bigint, day date, label int"
JUDGMENT_SCHEMA = "label_id bigint, tweet_id bigint, annotator_id bigint, polarity string, labeled_at timestamp"


def start_accuracy_watch(
    tweets: DataFrame, judgments: DataFrame, weights: BayesWeights, out: str, checkpoint: str, trigger: dict | None = None
) -> list:
    """Two streams: the labeler's verdict on each new message, and people's judgments as they come.

    Neither waits for the other, so a judgment may come before its message or weeks
    after it, and both resume on their own after a stop.
    """
    verdicts, judged = (EpochLog(tweets.sparkSession, f"{out}/{name}") for name in ("verdicts", "judgments"))

    def score(batch: DataFrame, epoch_id: int) -> None:
        """Label one micro-batch of messages and commit it."""
        scored = bayes.nb_predict(batch.dropDuplicates(["tweet_id"]), weights)
        verdicts.write(scored.select("tweet_id", "day", bayes.polarity_label(F.col("final_sentiment")).alias("label")), epoch_id)

    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    messages = tweets.where("text IS NOT NULL").select("tweet_id", "text", day.alias("day"))
    judgments = judgments.select([c.split()[0] for c in JUDGMENT_SCHEMA.split(", ")])
    sinks = {"verdicts": messages.writeStream.foreachBatch(score), "judgments": judgments.writeStream.foreachBatch(judged.write)}
    return [
        writer.option("checkpointLocation", f"{checkpoint}/{name}").trigger(**(trigger or {"availableNow": True})).start()
        for name, writer in sinks.items()
    ]


def read_accuracy_watch(spark: SparkSession, out: str) -> DataFrame:
    """(day, n, errors, error_rate) by UTC day of posting, of the messages on which people agree so far.

    Follows from all judgments that have arrived, so a changed one corrects its
    message's day, and a tie takes the message out.
    """
    truth = consensus(EpochLog(spark, f"{out}/judgments").read_all(JUDGMENT_SCHEMA)).where("label IS NOT NULL")
    verdicts = once_per_tweet(EpochLog(spark, f"{out}/verdicts").read_all(VERDICT_SCHEMA))
    pairs = verdicts.join(truth.select("tweet_id", F.col("label").alias("truth")), "tweet_id")
    days = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") != F.col("truth")).alias("errors"))
    return days.withColumn("error_rate", F.col("errors") / F.col("n"))


# -- labeler weights ----------------------------------------------------------

@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB on the executors' disks, not in memory."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_nb_fit(phrases: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, max_ngram: int = 3, min_count: int = 2):
    """Keep the labeler fitted to the phrases that have arrived, and publish it in ``out`` after each micro-batch.

    The state holds the counts of every feature, rare ones too, so that a feature can
    become frequent later. A new total changes all weights, so each publication is a
    whole labeler; readers load the newest that is complete. A restart from
    ``checkpoint`` counts each phrase once, wherever the job stopped. Until features of
    both classes are frequent enough nothing is published.
    """
    published = VersionedTable(phrases.sparkSession, out)
    counts = bayes.count_votes(bayes.feature_votes(bayes.labeler_training_set(phrases), max_ngram))

    def publish(batch: DataFrame, _epoch: int) -> None:
        """Weigh the features by the totals so far."""
        try:
            weights = bayes.weigh_features(stored(batch, "feature-counts"), max_ngram, min_count)
        except bayes.NoWeights:
            return
        published.commit(weights.table, lambda _, folder: bayes.save_weights(weights, folder))

    with state_on_disk(phrases.sparkSession):
        writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_labeler(spark: SparkSession, path: str) -> BayesWeights | None:
    """The labeler saved in ``path``, or the newest published there; None before the first."""
    newest = VersionedTable(spark, path).latest_path()
    if newest:
        return bayes.load_weights(spark, newest)
    try:
        return bayes.load_weights(spark, path)
    except AnalysisException:
        return None


# -- tree predictions ---------------------------------------------------------

def start_gbt_score(
    tweets: DataFrame, model_path: str, num_features: int, out: str, checkpoint: str, trigger: dict | None = None
):
    """Predict each new tweet with an ensemble saved at ``model_path`` (loaded once)."""
    fitted = GBTClassificationModel.load(model_path)
    text = F.col("text")
    prepared = (
        tweets.where(text.isNotNull())
        .select("tweet_id", split_space(strip_keywords(text)).alias("tokens"))
    )
    predicted = fitted.transform(vectorize(prepared, "tokens", num_features)).select("tweet_id", "prediction")
    writer = predicted.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(out)


# -- running totals -----------------------------------------------------------

def start_keyword_counts(tweets: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Running n_pos, n_neg, n_both and n_min over every arriving row."""
    log = EpochLog(tweets.sparkSession, out)
    totals = keyword_counts(tweets)
    writer = totals.writeStream.outputMode("complete").foreachBatch(lambda b, e: log.write(b, e))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_latest(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The newest committed complete-mode result."""
    return EpochLog(spark, out).read_latest(schema)


def start_topic_share(tweets: DataFrame, topics: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Running happy and sad mentions per topic; ``topics`` is a static table."""
    log = EpochLog(tweets.sparkSession, out)
    text = F.col("text")
    labeled = tweets.where(text.contains(POSITIVE_KEYWORD) | text.contains(NEGATIVE_KEYWORD)).select(
        "text", keyword_label(text).alias("label")
    )
    mentions = topic_mentions(labeled, topics)
    counts = mentions.groupBy("topic_id").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("happy"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda b, e: log.write(b, e))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_topic_share(spark: SparkSession, out: str, topics: DataFrame) -> DataFrame:
    """Shares per topic from the newest running counts; unmentioned topics get n = 0."""
    counts = EpochLog(spark, out).read_latest("topic_id bigint, n bigint, happy bigint")
    happy_pct = F.when(F.col("n") > 0, F.lit(100.0) * F.col("happy") / F.col("n"))
    return topics.select("topic_id", "topic").join(counts, "topic_id", "left").select(
        "topic_id",
        "topic",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        happy_pct.cast("double").alias("happy_pct"),
        (F.lit(100.0) - happy_pct).cast("double").alias("sad_pct"),
    )


def start_hourly_keyword_counts(tweets: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Rows and keyword matches per posting hour; late rows update their own hour.

    No watermark: state is one row per hour, so every hour stays open and no row is
    dropped, however late. Each micro-batch emits the hours it changed.
    """
    log = EpochLog(tweets.sparkSession, out)
    text = F.col("text")
    hourly = (
        tweets.groupBy(F.window("created_at", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(text.contains(POSITIVE_KEYWORD)).alias("n_pos"),
            F.count_if(text.contains(NEGATIVE_KEYWORD)).alias("n_neg"),
        )
        .select(F.col("window.start").alias("window_start"), "rows", "n_pos", "n_neg")
    )
    writer = hourly.writeStream.outputMode("update").foreachBatch(lambda b, e: log.write(b, e))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_upserts(spark: SparkSession, out: str, key: list[str], schema: str) -> DataFrame:
    """Per key, the row of the newest epoch that emitted it."""
    rows = EpochLog(spark, out).read_all(schema)
    newest = F.max_by(F.struct(*[c for c in rows.columns if c not in key and c != "epoch"]), F.col("epoch"))
    return rows.groupBy(*key).agg(newest.alias("r")).select(*key, "r.*")


def start_prediction_eval(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Running n, errors and error rate per run and split from arriving prediction lines."""
    log = EpochLog(lines.sparkSession, out)
    pairs = metrics.parse_prediction_lines(lines)
    running = pairs.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") != F.col("label")).alias("errors")
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        """Commit one micro-batch of running figures."""
        log.write(batch.withColumn("error_rate", (F.col("errors") / F.col("n")).cast("double")), epoch_id)

    writer = running.writeStream.outputMode("complete").foreachBatch(publish)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


# -- feed ingest --------------------------------------------------------------

def start_feed_ingest(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Append each micro-batch's valid records and quarantined lines to two epoch logs."""
    spark = lines.sparkSession
    typed_log, quarantine_log = EpochLog(spark, f"{out}/tweets"), EpochLog(spark, f"{out}/quarantine")

    def load(batch: DataFrame, epoch_id: int) -> None:
        """Split one micro-batch into loaded records and quarantined lines and commit both."""
        batch = batch.persist()
        valid, quarantined = split_feed(batch)
        typed_log.write(valid, epoch_id)
        quarantine_log.write(quarantined, epoch_id)
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


TYPED_SCHEMA = (
    "tweet_id bigint, user_id bigint, text string, geo_lat bigint, geo_long bigint, "
    "place_full_name string, place_id bigint, line_id bigint, batch string"
)
QUARANTINE_SCHEMA = "line_id bigint, batch string, line string, reason string"


def read_feed_tables(spark: SparkSession, out: str, through: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed table, quarantine): the smallest line_id wins per tweet_id; each line once.

    Reads the newest compacted snapshot (if any) plus the epochs committed after
    it, so reading cost stays proportional to the snapshot and what is new.
    ``through`` limits the read to epochs up to that one.
    """
    snapshot_epoch, snap_typed, snap_quarantine = _snapshot(spark, out)
    typed = EpochLog(spark, f"{out}/tweets").read_all(TYPED_SCHEMA)
    quarantined = EpochLog(spark, f"{out}/quarantine").read_all(QUARANTINE_SCHEMA)
    if snapshot_epoch is not None:
        typed = typed.where(F.col("epoch") > F.lit(snapshot_epoch))
        quarantined = quarantined.where(F.col("epoch") > F.lit(snapshot_epoch))
    if through is not None:
        typed = typed.where(F.col("epoch") <= F.lit(through))
        quarantined = quarantined.where(F.col("epoch") <= F.lit(through))
    typed, quarantined = typed.select(*TYPED_COLUMNS), quarantined.select(*QUARANTINE_COLUMNS)
    if snap_typed is not None:
        typed = snap_typed.select(*TYPED_COLUMNS).unionByName(typed)
        quarantined = snap_quarantine.select(*QUARANTINE_COLUMNS).unionByName(quarantined)
    return first_version_per_tweet(typed), quarantined.dropDuplicates(["line_id"])


def _snapshot(spark: SparkSession, out: str):
    """(last epoch included, typed, quarantine) of the newest compaction, or Nones."""
    target = VersionedTable(spark, f"{out}/compacted").latest_path()
    if target is None:
        return None, None, None
    marker = spark.read.parquet(f"{target}/through").first()["epoch"]
    return marker, spark.read.parquet(f"{target}/tweets"), spark.read.parquet(f"{target}/quarantine")


def compact_feed(spark: SparkSession, out: str) -> None:
    """Write the current typed table and quarantine as one compacted snapshot.

    The snapshot records the newest epoch it includes; later reads combine it
    with the epochs after that one. It can run while the stream is running:
    epochs committed during compaction are simply read from the log. Nothing is
    deleted; old epochs and snapshots stay until removed by the storage policy.
    """
    typed_through = EpochLog(spark, f"{out}/tweets").last_epoch()
    quarantine_through = EpochLog(spark, f"{out}/quarantine").last_epoch()
    if typed_through is None or quarantine_through is None:
        return
    # Both logs are written by the same micro-batch; the older of their newest
    # commits is complete in both.
    through = min(typed_through, quarantine_through)
    typed, quarantined = read_feed_tables(spark, out, through)
    marker = spark.createDataFrame([(through,)], "epoch bigint")

    def write(_: DataFrame, target: str) -> None:
        typed.write.mode("errorifexists").parquet(f"{target}/tweets")
        quarantined.write.mode("errorifexists").parquet(f"{target}/quarantine")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{target}/through")

    VersionedTable(spark, f"{out}/compacted").commit(marker, write)


def read_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest compacted snapshot as one table; no rows before the first compaction.

    ``section`` is ``typed`` for the loaded tweets and ``quarantine`` for the lines that
    could not be loaded, which have ``line`` and ``reason`` instead of the typed fields.
    """
    _, typed, quarantined = _snapshot(spark, out)
    if typed is None:
        typed, quarantined = (spark.createDataFrame([], schema) for schema in (TYPED_SCHEMA, QUARANTINE_SCHEMA))
    sections = typed.withColumn("section", F.lit("typed")).unionByName(
        quarantined.withColumn("section", F.lit("quarantine")), allowMissingColumns=True
    )
    fields = [c for c in TYPED_COLUMNS if c not in ("line_id", "batch")]
    return sections.select("section", "line_id", "batch", *fields, "line", "reason")
