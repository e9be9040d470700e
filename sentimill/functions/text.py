"""Text expressions of both variants: case, keyword removal and word splitting.

All functions build Spark SQL expressions (no Python per row), so they fuse into
whole-stage generated code next to the scan that feeds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentimill.config import NEGATIVE_KEYWORD, POSITIVE_KEYWORD

# A word token is a run of Unicode letters, decimal digits and ASCII apostrophes;
# every other code point that is not white space is a token on its own.
WORD_TOKEN_PATTERN = r"[\p{L}\p{Nd}']+|[^\p{IsWhite_Space}]"
# Runs of ASCII white space: space, tab, newline, carriage return, vertical tab, form feed.
ASCII_SPACE_RUN = r"[ \t\n\r\x0B\f]+"
NOT_LETTER = r"[^\p{L}]"


def contains_keyword(text: Column, word: str) -> Column:
    """Case-sensitive substring test on code points; null text gives null (never true)."""
    return text.contains(F.lit(word))


def keyword_label(text: Column, positive: str = POSITIVE_KEYWORD) -> Column:
    """1 when the lower-cased text contains ``positive``, else 0; null text gives null."""
    return F.lower(text).contains(F.lit(positive)).cast("int")


def lower_case(text: Column) -> Column:
    """The text in lower case, character by character: by itself, lower() turns a word's last capital sigma into another letter."""
    return F.lower(F.translate(text, "Σ", "σ"))


def strip_keywords(text: Column, keywords: Sequence[str] = (POSITIVE_KEYWORD, NEGATIVE_KEYWORD)) -> Column:
    """Lower-case the text and delete every literal occurrence of each keyword in turn.

    Deletion also happens inside words and keeps the spaces around a keyword, so
    the keyword cannot leak into the features as a word of its own.
    """
    out = lower_case(text)
    for word in keywords:
        if word:
            out = F.replace(out, F.lit(word), F.lit(""))
    return out


def split_space(text: Column) -> Column:
    """Split at single U+0020 spaces the way ``java.lang.String.split(" ")`` does.

    Leading and inner empty pieces stay, trailing empty pieces go; the empty text
    is one empty token and a text made only of spaces has no tokens. Spark's
    ``rtrim`` removes only U+0020, so tabs and newlines stay inside tokens.
    """
    trimmed = F.rtrim(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def assemble_document(text: Column) -> Column:
    """Collapse each run of ASCII white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(text, ASCII_SPACE_RUN, " "))


def word_tokens(document: Column) -> Column:
    """Word tokens and single punctuation or symbol tokens, in text order."""
    return F.regexp_extract_all(document, F.lit(WORD_TOKEN_PATTERN), 0)


def letters_only(tokens: Column) -> Column:
    """Keep only the letters of each token and drop tokens left empty."""
    cleaned = F.transform(tokens, lambda t: F.regexp_replace(t, NOT_LETTER, ""))
    return F.filter(cleaned, lambda t: t != F.lit(""))
