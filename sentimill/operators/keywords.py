"""Keyword variant: match, count, balance, label and strip.

A message enters the happy set when its text contains the positive keyword and
the sad set when it contains the negative one, both case-sensitive substring
tests. The label, in contrast, tests the lower-cased text, so ``Happy and sad``
enters as sad and is labeled happy. Both behaviours are kept on purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.config import BALANCE_SALT, NEGATIVE_KEYWORD, POSITIVE_KEYWORD
from sentimill.functions.text import contains_keyword, keyword_label, split_space, strip_keywords
from sentimill.operators.ranking import select_first_k


def filter_keyword(df: DataFrame, word: str = POSITIVE_KEYWORD, text_col: str = "text") -> DataFrame:
    """Rows whose text contains ``word`` (case-sensitive; null text never matches)."""
    return df.where(contains_keyword(F.col(text_col), word))


def count_messages(df: DataFrame) -> DataFrame:
    """One row ``n``: every row read, null and empty texts and copies included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def keyword_counts(
    df: DataFrame, pos: str = POSITIVE_KEYWORD, neg: str = NEGATIVE_KEYWORD, text_col: str = "text"
) -> DataFrame:
    """One row: ``n_pos``, ``n_neg``, ``n_both`` and ``n_min`` in a single pass."""
    text = F.col(text_col)
    has_pos, has_neg = contains_keyword(text, pos), contains_keyword(text, neg)
    counts = df.agg(
        F.count_if(has_pos).alias("n_pos"),
        F.count_if(has_neg).alias("n_neg"),
        F.count_if(has_pos & has_neg).alias("n_both"),
    )
    return counts.withColumn("n_min", F.least("n_pos", "n_neg"))


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Concatenate two sets by column name, keeping duplicates."""
    return first.unionByName(second)


def keyword_sets(
    df: DataFrame, pos: str = POSITIVE_KEYWORD, neg: str = NEGATIVE_KEYWORD, text_col: str = "text"
) -> DataFrame:
    """Each row once per keyword set it belongs to, tagged in ``matched``, in one scan."""
    text = F.col(text_col)
    sets = F.array(
        F.when(contains_keyword(text, pos), F.lit(pos)), F.when(contains_keyword(text, neg), F.lit(neg))
    )
    return (
        df.where(contains_keyword(text, pos) | contains_keyword(text, neg))
        .withColumn("matched", F.explode(F.filter(sets, lambda s: s.isNotNull())))
    )


def balance_classes(
    df: DataFrame,
    pos: str = POSITIVE_KEYWORD,
    neg: str = NEGATIVE_KEYWORD,
    id_cols: Sequence[str] = ("tweet_id", "text"),
    text_col: str = "text",
    salt: str = BALANCE_SALT,
) -> tuple[DataFrame, dict]:
    """Exactly ``n_min`` rows of each keyword set, tagged with ``matched``.

    Returns the balanced rows and the counts ``{n_pos, n_neg, n_min}``. The
    smaller set is kept whole; the larger one keeps its first ``n_min`` rows in
    salted hash order of ``id_cols``, so the choice does not depend on
    partitioning. A text with both keywords may be taken once from each set.
    """
    tagged = keyword_sets(df, pos, neg, text_col)

    def equal_sizes(sizes: dict) -> dict:
        n_min = min(sizes.get(pos, 0), sizes.get(neg, 0))
        return {pos: n_min, neg: n_min}

    balanced, sizes = select_first_k(tagged, "matched", equal_sizes, id_cols, salt)
    n_pos, n_neg = sizes.get(pos, 0), sizes.get(neg, 0)
    return balanced, {"n_pos": n_pos, "n_neg": n_neg, "n_min": min(n_pos, n_neg)}


def add_keyword_label(df: DataFrame, pos: str = POSITIVE_KEYWORD, text_col: str = "text") -> DataFrame:
    """Add ``label``: 1 when the lower-cased text contains ``pos``, else 0."""
    return df.withColumn("label", keyword_label(F.col(text_col), pos))


def add_training_tokens(
    df: DataFrame, keywords: Sequence[str] = (POSITIVE_KEYWORD, NEGATIVE_KEYWORD), text_col: str = "text"
) -> DataFrame:
    """``tokens``: the lower-cased text without the keywords, split at single spaces."""
    return df.withColumn("tokens", split_space(strip_keywords(F.col(text_col), keywords)))


def keyword_training_rows(
    df: DataFrame,
    pos: str = POSITIVE_KEYWORD,
    neg: str = NEGATIVE_KEYWORD,
    id_cols: Sequence[str] = ("tweet_id", "text"),
    text_col: str = "text",
) -> tuple[DataFrame, dict]:
    """Balanced rows with ``label`` and stripped, space-split ``tokens``."""
    balanced, counts = balance_classes(df, pos, neg, id_cols, text_col)
    rows = add_training_tokens(add_keyword_label(balanced, pos, text_col), (pos, neg), text_col)
    return rows, counts
