"""Bag-of-words features: hashed term frequencies, sparse vectors, vocabulary measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.functions.hashing import bucket_names, token_bucket, token_buckets
from sentimill.functions.text import split_space


def hashing_tf(df: DataFrame, id_col: str, tokens_col: str, num_features: int) -> DataFrame:
    """(id, bucket, tf): tokens of each message per hash bucket, collisions adding up.

    Rows sharing an id are copies of one message (equal tokens) and count once.
    The de-duplication aggregates map-side before its shuffle, so even a
    message redelivered millions of times reaches one task as a single row;
    the count per (id, bucket) is a second, equally partial aggregation.
    """
    one_per_id = df.select(id_col, tokens_col).distinct()
    exploded = one_per_id.select(id_col, F.explode(token_buckets(F.col(tokens_col), num_features)).alias("bucket"))
    return exploded.groupBy(id_col, "bucket").agg(F.count(F.lit(1)).alias("tf"))


def bucket_frequencies(buckets: Column) -> Column:
    """``indices`` (ascending) and ``values`` (counts, double) of an array of bucket numbers, within the row."""

    def count(ordered: Column) -> Column:
        starts = F.filter(
            F.transform(ordered, lambda _, i: i), lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1))
        )
        ends = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(ordered)))
        return F.struct(
            F.transform(starts, lambda i: F.get(ordered, i).cast("int")).alias("indices"),
            F.slice(F.zip_with(starts, ends, lambda a, b: (b - a).cast("double")), 1, F.size(starts)).alias("values"),
        )

    # The one-element array lets the buckets be sorted once and used many times.
    return F.get(F.transform(F.array(F.array_sort(buckets)), count), F.lit(0))


def vectorize(df: DataFrame, tokens_col: str, num_features: int, out_col: str = "features") -> DataFrame:
    """Add a sparse term-frequency vector of ``num_features`` hash buckets.

    Tokens become their bucket numbers as strings and a count vectorizer whose
    vocabulary is ``"0" .. "n-1"`` in order turns them into the vector, so bucket
    ``b`` is vector index ``b`` and nothing runs in Python.
    """
    vocabulary = [str(i) for i in range(num_features)]
    model = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_bucket_names", outputCol=out_col)
    with_names = df.withColumn("_bucket_names", bucket_names(F.col(tokens_col), num_features))
    return model.transform(with_names).drop("_bucket_names")


def bucket_words(messages: DataFrame, buckets: DataFrame, num_features: int) -> DataFrame:
    """What stands behind hash buckets: per ``bucket`` its most used word.

    ``messages`` holds a 0/1 ``label`` and ``tokens``; ``buckets`` has one row for each
    of at most ``num_features`` buckets. Returns bucket, ``n_words`` (distinct words of
    the bucket), ``word``, ``messages`` (those with the word) and ``happy_share``
    (the fraction of these labeled 1). Equal words are taken in the order of their bytes.
    """
    words = messages.select("label", F.explode(F.array_distinct("tokens")).alias("word"))
    words = words.withColumn("bucket", token_bucket(F.col("word"), num_features)).join(F.broadcast(buckets.select("bucket")), "bucket")
    used = words.groupBy("bucket", "word").agg(F.count(F.lit(1)).alias("messages"), F.sum("label").alias("happy"))
    first = F.min(F.struct(-F.col("messages"), "word", "messages", "happy"))
    found = used.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_words"), first.alias("first"))
    return found.select("bucket", "n_words", "first.word", "first.messages", (F.col("first.happy") / F.col("first.messages")).alias("happy_share"))


def all_tokens(df: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per space-split token of every message, repeats included."""
    return df.select(F.explode(split_space(F.col(text_col))).alias("token"))


def hash_bucket_load(tokens: DataFrame, sizes: Sequence[int] = (1000, 2000, 3000)) -> DataFrame:
    """Collision profile of the distinct tokens for each candidate vector length."""
    distinct = tokens.select("token").distinct()
    per_size = distinct.select(
        "token", F.explode(F.array(*[F.lit(int(n)) for n in sizes])).alias("n")
    ).withColumn("bucket", token_bucket(F.col("token"), F.col("n")))
    loads = per_size.groupBy("n", "bucket").agg(F.count(F.lit(1)).alias("load"))
    # Every length has a row, also when there is no token.
    lengths = tokens.sparkSession.createDataFrame([(int(n),) for n in sizes], "n int")
    figures = loads.groupBy("n").agg(
        F.sum("load").cast("bigint").alias("distinct_tokens"),
        F.count(F.lit(1)).alias("buckets_used"),
        F.max("load").cast("bigint").alias("max_load"),
        F.coalesce(F.sum(F.when(F.col("load") > 1, F.col("load"))), F.lit(0)).cast("bigint").alias("shared_tokens"),
    )
    return lengths.join(figures, "n", "left").fillna(0)


def distinct_token_estimate(tokens: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of distinct tokens, one pass."""
    return tokens.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("token", relative_error).cast("bigint").alias("distinct_estimate"),
    )
