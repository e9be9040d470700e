"""Naive Bayes sentiment labeler with negation, fitted and applied as Spark jobs.

Fitting counts, for every feature, the positive and negative phrases that hold
it (``functions.bayes`` builds the features per phrase without leaving the JVM).
Every unigram also counts once for the opposite class under its negation-toggled
form. Features seen fewer than ``min_count`` times are pruned and each kept
feature gets the log-odds weight

    weight = round(10**6 * (ln((pos + 1) / (2 P)) - ln((neg + 1) / (2 N))))

with ``P`` and ``N`` the class totals after pruning. Weights are integers so
that a message's score, their sum, does not depend on summation order.

Scoring explodes each distinct message text into its features, joins them to the
weights and sums per text; messages join back on their text, so repeated texts
(retweets, bot posts) are scored once. A text's SHA-256 digest stands for it there: a
long text has thousands of features, and none of them carries a copy of it. The fit measures the weight table's
size, and tables up to 512 MB are broadcast, so the exploded features are never
shuffled; larger tables use a shuffle join, where adaptive execution splits the
partitions of very common features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions.bayes import clause_tokens, ngram_features, toggle_negation, unigrams
from sentimill.operators.sampling import limit_rows
from sentimill.sources.tables import spread
from sentimill.storage import cut_lineage, stored

POSITIVE = "positive"
NEGATIVE = "negative"
UNKNOWN = "na"

# Weight tables up to this size are broadcast to the scoring tasks, so the
# exploded message features are joined where they are produced, unshuffled.
MAX_BROADCAST_WEIGHT_BYTES = 512 * 1024 * 1024


def labeler_training_set(
    phrases: DataFrame, text_col: str = "train_text", sentiment_col: str = "train_sentiment"
) -> DataFrame:
    """Phrases with usable text and a label that is ``positive`` or ``negative``.

    The label is trimmed of white space and lower-cased; other labels (neutral,
    empty, null) and null or blank texts are left out. Repeats stay.
    """
    label = F.lower(F.regexp_replace(F.col(sentiment_col), r"^\s+|\s+$", ""))
    usable_text = F.col(text_col).isNotNull() & F.col(text_col).rlike(r"\S")
    return phrases.select(F.col(text_col).alias("train_text"), label.alias("train_sentiment")).where(
        usable_text & F.col("train_sentiment").isin(POSITIVE, NEGATIVE)
    )


@dataclass
class BayesWeights:
    """Fitted labeler: one row per kept feature (feature, pos, neg, weight)."""

    table: DataFrame
    max_ngram: int
    pos_total: int
    neg_total: int
    size_bytes: int = 0

    def for_join(self) -> DataFrame:
        """(feature, weight), marked for broadcast when its measured size allows it."""
        pairs = self.table.select("feature", "weight")
        return F.broadcast(pairs) if self.size_bytes <= MAX_BROADCAST_WEIGHT_BYTES else pairs


def feature_votes(training: DataFrame, max_ngram: int = 3) -> DataFrame:
    """(feature, cls) for every feature of every phrase of a cleaned training set, which may be a stream."""
    clauses = clause_tokens(F.col("train_text"))
    is_pos = F.col("train_sentiment") == F.lit(POSITIVE)
    opposite = F.when(is_pos, F.lit(NEGATIVE)).otherwise(F.lit(POSITIVE))
    per_phrase = training.select(F.col("train_sentiment").alias("cls"), opposite.alias("other"), clauses.alias("clauses"))
    direct = F.transform(ngram_features(F.col("clauses"), max_ngram), lambda f: F.struct(f.alias("feature"), F.col("cls").alias("cls")))
    toggled = F.transform(
        F.array_distinct(F.transform(unigrams(F.col("clauses")), toggle_negation)),
        lambda f: F.struct(f.alias("feature"), F.col("other").alias("cls")),
    )
    return per_phrase.select(F.explode(F.concat(direct, toggled)).alias("v")).select("v.feature", "v.cls")


def count_votes(votes: DataFrame) -> DataFrame:
    """(feature, pos, neg): the phrases of each class that vote for a feature."""
    return votes.groupBy("feature").agg(
        F.count_if(F.col("cls") == F.lit(POSITIVE)).alias("pos"),
        F.count_if(F.col("cls") == F.lit(NEGATIVE)).alias("neg"),
    )


def feature_counts(training: DataFrame, max_ngram: int = 3) -> DataFrame:
    """(feature, pos, neg) over a cleaned training set, before pruning."""
    return count_votes(feature_votes(spread(training), max_ngram))


def most_informative(candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` features that tell most about the class, with their mutual information ``mi`` in billionths.

    ``candidates`` is (feature, pos, neg). A feature's votes and those of all others
    form a two-by-two table with the classes; ``mi`` measures how far that table is
    from independence. Equal features are taken in the order of their UTF-8 bytes, so a
    larger ``k`` only adds features.
    """
    sums = candidates.agg(F.sum("pos"), F.sum("neg")).first()
    pos_total, neg_total = (int(x or 0) for x in sums)
    total = pos_total + neg_total
    own = F.col("pos") + F.col("neg")

    def cell(count: Column, row: Column, column: int) -> Column:
        count = count.cast("double")
        return F.when(count > 0, count / total * F.ln(count * total / (row.cast("double") * column))).otherwise(0.0)

    cells = [
        cell(F.col("pos"), own, pos_total),
        cell(F.col("neg"), own, neg_total),
        cell(pos_total - F.col("pos"), total - own, pos_total),
        cell(neg_total - F.col("neg"), total - own, neg_total),
    ]
    mi = F.round(F.lit(1e9) * sum(cells[1:], cells[0])).cast("bigint")
    measured = candidates.withColumn("mi", mi).withColumn("_order", -F.col("mi"))
    return limit_rows(measured, k, ("_order", "feature")).drop("_order")


def nb_fit(phrases: DataFrame, max_ngram: int = 3, min_count: int = 2, clean: bool = True, top_features: int | None = None) -> BayesWeights:
    """Fit the labeler on a phrase table (``train_text``, ``train_sentiment``)."""
    training = labeler_training_set(phrases) if clean else phrases
    return weigh_features(feature_counts(training, max_ngram), max_ngram, min_count, top_features)


class NoWeights(ValueError):
    """No feature of one class is frequent enough, so nothing can be told apart."""


def weigh_features(counts: DataFrame, max_ngram: int, min_count: int = 2, top_features: int | None = None) -> BayesWeights:
    """The labeler that follows from ``feature_counts`` up to ``max_ngram``.

    With ``top_features`` only the most informative features are kept. The weight
    table is checkpointed to the shared folder, so scoring jobs read it instead of
    re-running the fit.
    """
    kept = cut_lineage(counts.where(F.col("pos") + F.col("neg") >= F.lit(min_count)))
    if top_features is not None:
        kept = cut_lineage(most_informative(kept, top_features))
    totals = kept.agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.count(F.lit(1)).alias("rows"),
        F.sum(F.octet_length("feature")).alias("chars"),
    ).first()
    pos_total, neg_total = int(totals["p"] or 0), int(totals["n"] or 0)
    # Feature bytes plus a per-row allowance for the weight and row overhead.
    size_bytes = int(totals["chars"] or 0) + 32 * int(totals["rows"] or 0)
    if top_features is None and not (pos_total and neg_total):
        raise NoWeights("the labeler needs positive and negative training phrases")
    # A few chosen features may all be of one class; they then have no weight.
    p, n = (F.lit(2.0 * total if pos_total and neg_total else None) for total in (pos_total, neg_total))
    log_odds = F.ln((F.col("pos") + 1) / p) - F.ln((F.col("neg") + 1) / n)
    weights = kept.withColumn("weight", F.round(log_odds * F.lit(1e6)).cast("bigint"))
    return BayesWeights(weights, max_ngram, pos_total, neg_total, size_bytes)


def save_weights(weights: BayesWeights, path: str) -> None:
    """Write the fitted labeler to the new folder ``path``."""
    weights.table.write.parquet(f"{path}/features")
    settings = [(weights.max_ngram, weights.pos_total, weights.neg_total, weights.size_bytes)]
    schema = "max_ngram int, pos_total bigint, neg_total bigint, size_bytes bigint"
    weights.table.sparkSession.createDataFrame(settings, schema).coalesce(1).write.parquet(f"{path}/settings")


def load_weights(spark: SparkSession, path: str) -> BayesWeights:
    """The labeler written by ``save_weights``."""
    settings = spark.read.parquet(f"{path}/settings").first()
    return BayesWeights(spark.read.parquet(f"{path}/features"), **settings.asDict())


def text_digest(text: Column) -> Column:
    """32 bytes that stand for a text; null for null."""
    return F.unhex(F.sha2(text, 256))


def text_scores(texts: DataFrame, weights: BayesWeights, text_col: str = "text") -> DataFrame:
    """(_digest, score) for texts with at least one known feature; texts must be distinct."""
    # Made before the features are spread over rows, so once per text.
    keyed = texts.select(text_digest(F.col(text_col)).alias("_digest"), F.col(text_col).alias("_text"))
    feats = keyed.select("_digest", F.explode(ngram_features(clause_tokens(F.col("_text")), weights.max_ngram)).alias("feature"))
    joined = feats.join(weights.for_join(), "feature")
    return joined.groupBy("_digest").agg(F.sum("weight").alias("score"))


def sentiment_of(score: Column, text: Column) -> Column:
    """positive above 0, negative at or below 0, na without a score, null for null text."""
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(score.isNull(), F.lit(UNKNOWN))
        .when(score > 0, F.lit(POSITIVE))
        .otherwise(F.lit(NEGATIVE))
    )


def nb_predict(messages: DataFrame, weights: BayesWeights, text_col: str = "text") -> DataFrame:
    """Add ``score`` (null when no feature is known) and ``final_sentiment``.

    ``positive`` when the score is above 0, ``negative`` at or below 0, ``na``
    when no feature is known; null text gives null for both.
    """
    texts = messages.select(F.col(text_col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    # Written out first: the join then shuffles both sides anew, and Spark can split the rows of a hot text.
    scores = stored(text_scores(texts.withColumnRenamed("_t", "text"), weights, "text"), "text-scores")
    scored = messages.join(scores, text_digest(messages[text_col]) == scores["_digest"], "left").drop("_digest")
    return scored.withColumn("final_sentiment", sentiment_of(F.col("score"), F.col(text_col)))


def weak_label(phrases: DataFrame, messages: DataFrame, text_col: str = "text", **fit_args) -> DataFrame:
    """Fit the labeler on ``phrases`` and label every message: adds ``final_sentiment``."""
    weights = nb_fit(phrases, **fit_args)
    return nb_predict(messages, weights, text_col).drop("score")


def polarity_label(sentiment: Column) -> Column:
    """1 when the lower-cased sentiment contains ``positive``, else 0 (``na`` becomes 0)."""
    return F.lower(sentiment).contains(POSITIVE).cast("int")


def add_reject_reason(labeled: DataFrame, text_col: str = "text") -> DataFrame:
    """``rejected`` and ``reject_reason`` (``null_text`` or ``null_sentiment``)."""
    reason = (
        F.when(F.col(text_col).isNull(), F.lit("null_text"))
        .when(F.col("final_sentiment").isNull(), F.lit("null_sentiment"))
    )
    return labeled.withColumn("reject_reason", reason).withColumn("rejected", F.col("reject_reason").isNotNull())


def polarity_to_label(labeled: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows that were labeled (text and sentiment present) with their 0/1 ``label``."""
    ok = F.col(text_col).isNotNull() & F.col("final_sentiment").isNotNull()
    return labeled.where(ok).withColumn("label", polarity_label(F.col("final_sentiment")))


def reject_counts(labeled: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: ``n_valid`` and ``n_rejected``, counted from the reasons themselves."""
    rejected = F.col(text_col).isNull() | F.col("final_sentiment").isNull()
    return labeled.agg(F.count_if(~rejected).alias("n_valid"), F.count_if(rejected).alias("n_rejected"))


def with_share(counts: DataFrame, rows_col: str = "rows") -> DataFrame:
    """Add ``share`` = rows / all rows to a small table of group counts.

    The counts are materialised once (they hold one row per group), their total
    is read back as one number, and the share is a plain projection: no window
    over the whole table and no second pass over the data behind the counts.
    """
    counts = cut_lineage(counts)
    total = counts.agg(F.sum(rows_col)).first()[0] or 0
    return counts.withColumn("share", (F.col(rows_col) / F.lit(total)).cast("double") if total else F.lit(None).cast("double"))


def sentiment_counts(labeled: DataFrame) -> DataFrame:
    """Rows and share per ``final_sentiment`` value, null included as its own value."""
    return with_share(labeled.groupBy("final_sentiment").agg(F.count(F.lit(1)).alias("rows")))
