"""Feature hashing: the bucket of a token among ``n`` buckets.

Spark's built-in ``hash`` is 32-bit Murmur3 (x86 variant, seed 42) over the UTF-8
bytes of a string, mixing each trailing byte as its own sign-extended block. The
non-negative remainder modulo ``n`` is the term-frequency bucket of the classic
``mllib`` hashing featurizer, so vectors agree bucket for bucket with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def token_bucket(token: Column, num_features: int | Column) -> Column:
    """Bucket in ``[0, num_features)`` of one token."""
    n = num_features if isinstance(num_features, Column) else F.lit(num_features)
    return F.pmod(F.hash(token), n)


def token_buckets(tokens: Column, num_features: int) -> Column:
    """Bucket of every token of an array, in token order (repeats kept)."""
    return F.transform(tokens, lambda t: token_bucket(t, num_features))


def bucket_names(tokens: Column, num_features: int) -> Column:
    """Buckets as strings, the vocabulary terms of the vectorizer in ``features``."""
    return F.transform(tokens, lambda t: token_bucket(t, num_features).cast("string"))
