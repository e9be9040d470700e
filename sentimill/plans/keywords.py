"""Keyword-variant queries over the tweet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.config import NEGATIVE_KEYWORD, POSITIVE_KEYWORD
from sentimill.functions.text import keyword_label as keyword_label_of
from sentimill.functions.text import split_space, strip_keywords as strip_keywords_of
from sentimill.operators import features, keywords, sampling, topics
from sentimill.sources.tables import read_table

# Retweet marks at the very start of a text, one after another.
RETWEET_MARKS = r"^(?:RT @[A-Za-z0-9_]+: )+"


def _tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def filter_keyword(spark: SparkSession, data_dir: str, word: str = POSITIVE_KEYWORD) -> DataFrame:
    """(tweet_id, text) of every row whose text contains ``word``, case-sensitive."""
    return keywords.filter_keyword(_tweets(spark, data_dir).select("tweet_id", "text"), word)


def count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``n``: all tweet rows, null and empty texts and copies included."""
    return keywords.count_messages(_tweets(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows matching happy, sad, both, and the smaller count (the balanced class size)."""
    return keywords.keyword_counts(_tweets(spark, data_dir))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The happy set then the sad set, each tagged with the keyword it matched."""
    tweets = _tweets(spark, data_dir).select("tweet_id", "text")
    happy = keywords.filter_keyword(tweets, POSITIVE_KEYWORD).withColumn("matched", F.lit(POSITIVE_KEYWORD))
    sad = keywords.filter_keyword(tweets, NEGATIVE_KEYWORD).withColumn("matched", F.lit(NEGATIVE_KEYWORD))
    return keywords.union_all(happy, sad)


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_min`` rows of each keyword set with the set each was taken from (``matched``)."""
    balanced, _ = keywords.balance_classes(_tweets(spark, data_dir).select("tweet_id", "text"))
    return balanced.select("tweet_id", "text", "matched")


def limit_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` tweets in tweet_id order, all columns."""
    return sampling.limit_rows(_tweets(spark, data_dir), n, ("tweet_id",))


def keyword_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, label): 1 when the lower-cased text contains happy, else 0."""
    return _tweets(spark, data_dir).select("tweet_id", keyword_label_of(F.col("text")).alias("label"))


def strip_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, stripped): the lower-cased text without happy, then without sad."""
    return _tweets(spark, data_dir).select("tweet_id", strip_keywords_of(F.col("text")).alias("stripped"))


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, tokens): the stored text split at single spaces, Java style."""
    return _tweets(spark, data_dir).select("tweet_id", split_space(F.col("text")).alias("tokens"))


def keyword_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword variant's training rows: balanced, labeled, stripped and split."""
    rows, _ = keywords.keyword_training_rows(_tweets(spark, data_dir).select("tweet_id", "text"))
    return rows.select("tweet_id", "matched", "label", "tokens")


def balanced_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced rows per keyword label, with the match counts that set the class size."""
    balanced, counts = keywords.balance_classes(_tweets(spark, data_dir).select("tweet_id", "text"))
    labeled = keywords.add_keyword_label(balanced)
    return labeled.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).select(
        "label", "rows", *[F.lit(counts[k]).cast("bigint").alias(k) for k in ("n_pos", "n_neg", "n_min")]
    )


def keyword_labeled_messages(tweets: DataFrame) -> DataFrame:
    """Messages containing either keyword (case-sensitive), with their keyword label."""
    text = F.col("text")
    mentioned = tweets.where(text.contains(POSITIVE_KEYWORD) | text.contains(NEGATIVE_KEYWORD))
    return mentioned.select("text", keyword_label_of(text).alias("label"))


def topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Happy and sad percentages of keyword-labeled tweets per topic; unmentioned topics get n = 0."""
    labeled = keyword_labeled_messages(_tweets(spark, data_dir))
    return topics.topic_share(labeled, read_table(spark, data_dir, "topics"))


def topic_mood_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Happy share of each topic's keyword-labeled tweets over seven days, next to the seven before, by UTC day."""
    tweets = _tweets(spark, data_dir)
    text = F.col("text")
    mentioned = tweets.where(text.contains(POSITIVE_KEYWORD) | text.contains(NEGATIVE_KEYWORD))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    labeled = mentioned.select("text", keyword_label_of(text).alias("label"), day.alias("day"))
    return topics.topic_mood_by_day(labeled, read_table(spark, data_dir, "topics"))


def place_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Happy and sad shares of keyword-labeled messages per place.

    Places are keyed by place_id, since names arrive upper-cased or with
    trailing blanks; the name shown is the most frequent trimmed spelling.
    Messages without a place are left out. One place holds about a third of the
    placed messages: per-place counts are combined map-side, so the hot place
    adds one partial row per task to the shuffle.
    """
    text = F.col("text")
    placed = _tweets(spark, data_dir).where(
        (text.contains(POSITIVE_KEYWORD) | text.contains(NEGATIVE_KEYWORD)) & F.col("place_id").isNotNull()
    )
    counts = placed.groupBy("place_id").agg(
        F.mode(F.trim(F.col("place_full_name")), True).alias("place"),
        F.count(F.lit(1)).alias("n"),
        F.sum(keyword_label_of(text)).alias("_happy"),
    )
    happy_pct = (F.lit(100.0) * F.col("_happy") / F.col("n")).cast("double")
    return counts.select("place_id", "place", "n", happy_pct.alias("happy_pct"), (F.lit(100.0) - happy_pct).alias("sad_pct"))


def user_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Happy and sad shares of each author's keyword-labeled tweets, copies counted once.

    Shows how far single accounts (a bot posting promotional texts holds about a
    tenth of all rows) pull the class balance. Both aggregations combine rows
    map-side, so a busy account adds one partial row per task to each shuffle.
    """
    text = F.col("text")
    labeled = (
        _tweets(spark, data_dir)
        .where(text.contains(POSITIVE_KEYWORD) | text.contains(NEGATIVE_KEYWORD))
        .select("user_id", "tweet_id", keyword_label_of(text).alias("label"))
        .distinct()
    )
    counts = labeled.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("_happy"))
    happy_pct = (F.lit(100.0) * F.col("_happy") / F.col("n")).cast("double")
    return counts.select("user_id", "n", happy_pct.alias("happy_pct"), (F.lit(100.0) - happy_pct).alias("sad_pct"))


def train_valid_split(spark: SparkSession, data_dir: str, train_pct: int = 70, seed: int = 42) -> DataFrame:
    """(tweet_id, split): a repeatable hash split, about ``train_pct`` percent train."""
    return sampling.train_valid_split(_tweets(spark, data_dir).select("tweet_id"), "tweet_id", train_pct, seed)


def sample_tweets(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of the tweet rows, each copy drawn on its own."""
    return sampling.sample_rows(_tweets(spark, data_dir), fraction, seed)


def hashing_tf(spark: SparkSession, data_dir: str, num_features: int = 2000) -> DataFrame:
    """(tweet_id, bucket, tf): space-split tokens counted per hash bucket, once per tweet."""
    tweets = _tweets(spark, data_dir).where(F.col("text").isNotNull())
    tokens = tweets.select("tweet_id", split_space(F.col("text")).alias("tokens"))
    return features.hashing_tf(tokens, "tweet_id", "tokens", num_features)


def hash_bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision profile of the distinct tokens for 1000, 2000 and 3000 buckets."""
    return features.hash_bucket_load(features.all_tokens(_tweets(spark, data_dir)))


def distinct_token_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count and an estimate of distinct tokens, in one pass."""
    return features.distinct_token_estimate(features.all_tokens(_tweets(spark, data_dir)))


def retweet_collapsed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts and balanced size when a text and its retweets count once."""
    core = F.regexp_replace("text", RETWEET_MARKS, "")
    cores = _tweets(spark, data_dir).where("text IS NOT NULL").groupBy(core.alias("core")).agg(F.count(F.lit(1)).alias("rows"))
    pos, neg = F.col("core").contains(POSITIVE_KEYWORD), F.col("core").contains(NEGATIVE_KEYWORD)
    counts = cores.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n_rows"),
        F.count(F.lit(1)).alias("n_texts"),
        F.count_if(pos).alias("n_pos"),
        F.count_if(neg).alias("n_neg"),
        F.count_if(pos & neg).alias("n_both"),
    )
    least = F.least("n_pos", "n_neg")
    return counts.select("*", least.alias("n_min"), (2 * least).alias("n_balanced"))


# DuckDB statements stating exactly what the queries above return, over views
# named after the tables. Tests compare each query with its statement.

MESSAGE_COUNT_SQL = "SELECT count(*) AS n FROM tweets"

KEYWORD_MATCH_COUNTS_SQL = """
SELECT n_pos, n_neg, n_both, least(n_pos, n_neg) AS n_min FROM (
  SELECT count(*) FILTER (WHERE contains(text, 'happy')) AS n_pos,
         count(*) FILTER (WHERE contains(text, 'sad')) AS n_neg,
         count(*) FILTER (WHERE contains(text, 'happy') AND contains(text, 'sad')) AS n_both
  FROM tweets)
"""

HAPPY_MESSAGES_SQL = "SELECT tweet_id, text FROM tweets WHERE contains(text, 'happy')"

KEYWORD_SETS_SQL = """
SELECT tweet_id, text, 'happy' AS matched FROM tweets WHERE contains(text, 'happy')
UNION ALL
SELECT tweet_id, text, 'sad' AS matched FROM tweets WHERE contains(text, 'sad')
"""

KEYWORD_LABELS_SQL = "SELECT tweet_id, CAST(contains(lower(text), 'happy') AS INTEGER) AS label FROM tweets"

STRIPPED_TEXT_SQL = "SELECT tweet_id, replace(replace(lower(text), 'happy', ''), 'sad', '') AS stripped FROM tweets"

SPACE_TOKENS_SQL = """
SELECT tweet_id,
  CASE WHEN text IS NULL THEN NULL
       WHEN text = '' THEN ['']
       WHEN rtrim(text, ' ') = '' THEN CAST([] AS VARCHAR[])
       ELSE string_split(rtrim(text, ' '), ' ') END AS tokens
FROM tweets
"""

FIRST_TWEETS_SQL = "SELECT * FROM tweets ORDER BY tweet_id LIMIT 1000"

# Exact when the sad set is the smaller one and is therefore kept whole.
BALANCED_LABEL_COUNTS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE contains(text, 'happy')) AS n_pos,
         count(*) FILTER (WHERE contains(text, 'sad')) AS n_neg,
         count(*) FILTER (WHERE contains(text, 'sad') AND NOT contains(lower(text), 'happy')) AS sad_rows
  FROM tweets)
SELECT 0 AS label, sad_rows AS rows, n_pos, n_neg, least(n_pos, n_neg) AS n_min FROM c
UNION ALL
SELECT 1, 2 * least(n_pos, n_neg) - sad_rows, n_pos, n_neg, least(n_pos, n_neg) FROM c
"""

TOPIC_SHARE_SQL = """
WITH labeled AS (
  SELECT lower(text) AS t, CAST(contains(lower(text), 'happy') AS INTEGER) AS label
  FROM tweets WHERE contains(text, 'happy') OR contains(text, 'sad')),
counts AS (
  SELECT topic_id, count(*) AS n, sum(label) AS happy
  FROM topics JOIN labeled ON contains(labeled.t, lower(trim(topics.topic)))
  GROUP BY topic_id)
SELECT topics.topic_id, topics.topic, coalesce(n, 0) AS n,
       CASE WHEN n > 0 THEN 100.0 * happy / n END AS happy_pct,
       CASE WHEN n > 0 THEN 100.0 - 100.0 * happy / n END AS sad_pct
FROM topics LEFT JOIN counts USING (topic_id)
"""

# Place names are left out: the most frequent spelling may tie.
PLACE_SHARE_SQL = """
SELECT place_id, count(*) AS n,
       100.0 * sum(CAST(contains(lower(text), 'happy') AS INTEGER)) / count(*) AS happy_pct,
       100.0 - 100.0 * sum(CAST(contains(lower(text), 'happy') AS INTEGER)) / count(*) AS sad_pct
FROM tweets
WHERE (contains(text, 'happy') OR contains(text, 'sad')) AND place_id IS NOT NULL
GROUP BY place_id
"""

USER_POLARITY_SQL = """
SELECT user_id, count(*) AS n, 100.0 * sum(label) / count(*) AS happy_pct, 100.0 - 100.0 * sum(label) / count(*) AS sad_pct
FROM (SELECT DISTINCT user_id, tweet_id, CAST(contains(lower(text), 'happy') AS INTEGER) AS label
      FROM tweets WHERE contains(text, 'happy') OR contains(text, 'sad'))
GROUP BY user_id
"""

TRAIN_VALID_SPLIT_SQL = """
SELECT tweet_id,
  CASE WHEN CAST('0x' || substr(md5('split42:' || CAST(tweet_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 70
       THEN 'train' ELSE 'valid' END AS split
FROM tweets
"""

RETWEET_COLLAPSED_COUNTS_SQL = """
SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_texts, count(*) FILTER (WHERE contains(core, 'happy')) AS n_pos,
       count(*) FILTER (WHERE contains(core, 'sad')) AS n_neg,
       count(*) FILTER (WHERE contains(core, 'happy') AND contains(core, 'sad')) AS n_both,
       least(n_pos, n_neg) AS n_min, 2 * least(n_pos, n_neg) AS n_balanced
FROM (SELECT regexp_replace(text, '^(RT @[A-Za-z0-9_]+: )+', '') AS core, count(*) AS n
      FROM tweets WHERE text IS NOT NULL GROUP BY core)
"""

TOPIC_MOOD_BY_DAY_SQL = """
WITH labeled AS (
  SELECT lower(text) AS t, CAST(contains(lower(text), 'happy') AS INTEGER) AS label,
         DATE '1970-01-01' + CAST(floor(epoch(created_at) / 86400) AS INTEGER) AS day
  FROM tweets WHERE (contains(text, 'happy') OR contains(text, 'sad')) AND created_at IS NOT NULL),
daily AS (
  SELECT topic_id, day, count(*) AS n, CAST(sum(label) AS BIGINT) AS n_happy
  FROM topics JOIN labeled ON contains(labeled.t, lower(trim(topics.topic)))
  GROUP BY topic_id, day),
moods AS (
  SELECT *, 100.0 * sum(n_happy) OVER this / sum(n) OVER this AS happy_pct_7d,
         100.0 * sum(n_happy) OVER before / sum(n) OVER before AS happy_pct_before
  FROM daily
  WINDOW this AS (PARTITION BY topic_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
         before AS (PARTITION BY topic_id ORDER BY day RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING))
SELECT topic_id, topic, day, n, n_happy, happy_pct_7d, happy_pct_before FROM topics JOIN moods USING (topic_id)
"""
