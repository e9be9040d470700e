"""Boosted-tree queries and experiments on the keyword variant over the tweet table.

All share one input: the balanced, keyword-labeled, stripped and tokenized rows
of the whole table, split 70/30 by tweet_id. Vectors are built once per vector
length and checkpointed; fitted ensembles are kept per setting and version of the table,
and independent fits of a sweep run as concurrent Spark jobs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.config import BALANCE_SALT, KEYWORD_PRESET, NEGATIVE_KEYWORD, POSITIVE_KEYWORD, Preset
from sentimill.operators import keywords, model
from sentimill.operators.features import bucket_words, vectorize
from sentimill.operators.ranking import select_first_k
from sentimill.operators.sampling import split_column
from sentimill.sources.tables import read_table, table_version
from sentimill.storage import cut_lineage, new_location, stored

# Concurrent fits of a sweep; each is a sequence of small Spark jobs.
SWEEP_PARALLELISM = 4
# Figures of predicted against true labels.
FIGURES = (
    "happy_total bigint, happy_correct bigint, sad_total bigint, sad_correct bigint, "
    "happy_recall double, sad_recall double, errors bigint, error_rate double"
)

_ROWS: dict = {}
_VECTORS: dict = {}
_MODELS: dict = {}


def _input_key(spark: SparkSession, data_dir: str) -> tuple:
    """Names the tweets as they are now: after a change, rows, vectors and trees are made anew."""
    return table_version(spark, data_dir, "tweets")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, matched, label double, tokens) of the balanced keyword rows, checkpointed."""
    key = _input_key(spark, data_dir)
    if key not in _ROWS:
        tweets = read_table(spark, data_dir, "tweets").select("tweet_id", "text")
        rows, _ = keywords.keyword_training_rows(tweets)
        rows = rows.select("tweet_id", "matched", F.col("label").cast("double").alias("label"), "tokens")
        _ROWS[key] = cut_lineage(rows)
    return _ROWS[key]


def vectors(spark: SparkSession, data_dir: str, num_features: int) -> DataFrame:
    """Training rows with ``features`` of ``num_features`` buckets, checkpointed."""
    key = (*_input_key(spark, data_dir), num_features)
    if key not in _VECTORS:
        _VECTORS[key] = cut_lineage(vectorize(training_rows(spark, data_dir), "tokens", num_features))
    return _VECTORS[key]


def with_split(df: DataFrame, preset: Preset) -> DataFrame:
    """Add the preset's train/valid split by tweet_id."""
    return df.withColumn("split", split_column(F.col("tweet_id"), preset.train_pct, preset.seed))


def fitted(spark: SparkSession, data_dir: str, preset: Preset, sample_pct: int = 100):
    """(model, split vectors) for a preset, fitted once per session."""
    key = (*_input_key(spark, data_dir), preset, sample_pct)
    if key not in _MODELS:
        if sample_pct < 100:
            rows = nested_sample(training_rows(spark, data_dir), sample_pct)
            data = with_split(cut_lineage(vectorize(rows, "tokens", preset.num_features)), preset)
        else:
            data = with_split(vectors(spark, data_dir, preset.num_features), preset)
        _MODELS[key] = (model.fit_trees(data.where(F.col("split") == "train"), preset), data)
    return _MODELS[key]


def nested_sample(df: DataFrame, pct: int) -> DataFrame:
    """The first ``ceil(pct% of rows)`` rows in a fixed hash order: smaller samples nest in larger ones."""
    tagged = df.withColumn("_all", F.lit(0))
    rows, _ = select_first_k(
        tagged, "_all", lambda sizes: {0: math.ceil(sizes.get(0, 0) * pct / 100)}, ("tweet_id", "matched"), BALANCE_SALT + "-size"
    )
    return rows.drop("_all")


def split_errors(preds: DataFrame) -> dict:
    """{split: error rate} of a prediction frame (two numbers to the driver)."""
    rows = preds.groupBy("split").agg(F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("e")).collect()
    return {r["split"]: float(r["e"]) for r in rows}


def _errors(spark: SparkSession, data_dir: str, preset: Preset, sample_pct: int = 100) -> tuple[float | None, float | None, DataFrame]:
    fit, data = fitted(spark, data_dir, preset, sample_pct)
    errs = split_errors(model.predict(fit, data))
    return errs.get("train"), errs.get("valid"), data


def _gap(train: float | None, valid: float | None) -> float | None:
    """How much worse the validation error is; None if a split has no rows."""
    return None if train is None or valid is None else valid - train


def _run_all(tasks):
    with ThreadPoolExecutor(max_workers=SWEEP_PARALLELISM) as pool:
        return list(pool.map(lambda t: t(), tasks))


def gbt_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tree of the keyword preset's ensemble: index, weight, depth, node count."""
    fit, _ = fitted(spark, data_dir, KEYWORD_PRESET)
    return model.tree_table(spark, fit)


def gbt_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, split, label, prediction) of every training row."""
    fit, data = fitted(spark, data_dir, KEYWORD_PRESET)
    return model.predict(fit, data).select("tweet_id", "split", "label", "prediction")


def keyword_messages(tweets: DataFrame) -> DataFrame:
    """Every message that holds a keyword, once, with ``label`` and stripped ``tokens``; other columns stay."""
    text = F.col("text")
    mentioned = tweets.where(text.contains(POSITIVE_KEYWORD) | text.contains(NEGATIVE_KEYWORD)).dropDuplicates(["tweet_id"])
    return keywords.add_training_tokens(keywords.add_keyword_label(mentioned))


def tree_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash buckets that the trees split on, how much they matter, and the word behind each."""
    fit, _ = fitted(spark, data_dir, KEYWORD_PRESET)
    model_path = new_location(spark, "explained-trees")
    fit.write().save(model_path)
    gains = model.split_gains(spark, model_path)
    messages = keyword_messages(read_table(spark, data_dir, "tweets").select("tweet_id", "text"))
    words = bucket_words(messages, gains, KEYWORD_PRESET.num_features)
    return gains.join(words, "bucket").select("bucket", "splits", "importance", "n_words", "word", "messages", "happy_share")


def backtest(messages: DataFrame, weeks: Sequence[date], preset: Preset) -> list[dict]:
    """Figures of trees trained, for each of ``weeks``, on the messages of the weeks before it.

    ``messages`` are those of ``keyword_messages`` with their ``week_start``. Training
    sets are balanced; the week that is predicted is not.
    """

    def one(week: date) -> dict:
        past = messages.where(F.col("week_start") < F.lit(week)).select("tweet_id", "text")
        train, counts = keywords.keyword_training_rows(past)
        figures = model.train_and_test(train, messages.where(F.col("week_start") == F.lit(week)), preset)
        return {"week_start": week, "n_train": 2 * counts["n_min"], **figures}

    return _run_all([lambda w=w: one(w) for w in weeks])


def weekly_backtest(spark: SparkSession, data_dir: str, preset: Preset = KEYWORD_PRESET) -> DataFrame:
    """How well trees trained on all past weeks predict each week's keyword labels; weeks start on Monday, UTC."""
    days = F.floor(F.unix_seconds("created_at") / 86400)
    # Day 0 of the count is a Thursday.
    monday = F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))
    tweets = read_table(spark, data_dir, "tweets").select("tweet_id", "text", monday.alias("week_start"))
    weeks = sorted(r[0] for r in tweets.select("week_start").distinct().collect())
    messages = stored(keyword_messages(tweets), "keyword-messages")
    schema = f"week_start date, n_train bigint, n bigint, {FIGURES}"
    rows = backtest(messages, weeks[1:], preset)
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)


def gbt_loss_by_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training and validation loss after each boosting iteration."""
    fit, data = fitted(spark, data_dir, KEYWORD_PRESET)
    return model.loss_by_iteration(spark, fit, data.where(F.col("split") == "train"), data.where(F.col("split") == "valid"))


def error_by_depth(spark: SparkSession, data_dir: str, depths=range(1, 11)) -> DataFrame:
    """Training and validation error for maximum depths 1 to 10 on one shared split."""
    presets = [KEYWORD_PRESET.with_(max_depth=d) for d in depths]
    vectors(spark, data_dir, KEYWORD_PRESET.num_features)
    results = _run_all([lambda p=p: _errors(spark, data_dir, p)[:2] for p in presets])
    rows = [(p.max_depth, tr, va, _gap(tr, va)) for p, (tr, va) in zip(presets, results)]
    return spark.createDataFrame(rows, "max_depth int, train_error double, valid_error double, overfit double")


def sweep_grid(base: Preset = KEYWORD_PRESET) -> list[Preset]:
    """Depth, iterations, split ratio and vector length varied one at a time around the base."""
    grid = [base.with_(max_depth=d) for d in (2, 4, 6, 8, 10)]
    grid += [base.with_(iterations=i) for i in (5, 10, 20, 30)]
    grid += [base.with_(train_pct=p) for p in (50, 60, 70, 80)]
    grid += [base.with_(num_features=n) for n in (1000, 2000, 3000)]
    unique: list[Preset] = []
    for p in grid:
        if p not in unique:
            unique.append(p)
    return unique


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors over the sweep grid.

    Points that differ from a fitted setting only in a smaller number of
    iterations are read off that fit's first trees instead of being refitted.
    """
    grid = sweep_grid()
    for n in sorted({p.num_features for p in grid}):
        vectors(spark, data_dir, n)
    longest = {}
    for p in grid:
        key = p.with_(iterations=0)
        longest[key] = max(longest.get(key, 0), p.iterations)
    fits = [k.with_(iterations=v) for k, v in longest.items()]
    _run_all([lambda f=f: fitted(spark, data_dir, f) for f in fits])

    def evaluate(p: Preset) -> tuple[float | None, float | None]:
        full = p.with_(iterations=longest[p.with_(iterations=0)])
        if p == full:
            return _errors(spark, data_dir, p)[:2]
        fit, data = fitted(spark, data_dir, full)
        errs = {r["split"]: r[f"error_{p.iterations}"] for r in model.prefix_errors(fit, data, [p.iterations]).collect()}
        return errs.get("train"), errs.get("valid")

    results = _run_all([lambda p=p: evaluate(p) for p in grid])
    rows = [(p.max_depth, p.iterations, p.train_pct, p.num_features, tr, va, _gap(tr, va)) for p, (tr, va) in zip(grid, results)]
    return spark.createDataFrame(
        rows,
        "max_depth int, iterations int, train_pct int, num_features int, train_error double, valid_error double, gap double",
    )


def error_by_size(spark: SparkSession, data_dir: str, sizes=(10, 25, 50, 100)) -> DataFrame:
    """Learning curve: errors on nested samples of 10, 25, 50 and 100 percent."""
    def one(pct):
        """Errors of the fit on one nested sample."""
        tr, va, data = _errors(spark, data_dir, KEYWORD_PRESET, pct)
        return pct, data.count(), tr, va

    vectors(spark, data_dir, KEYWORD_PRESET.num_features)
    rows = _run_all([lambda s=s: one(s) for s in sizes])
    return spark.createDataFrame(rows, "size_pct int, rows bigint, train_error double, valid_error double")
