"""Features of the Naive Bayes labeler, built as array expressions in the JVM.

A message becomes its set of 1- to ``max_ngram``-grams with negation:

1. Tokens of ``text.word_tokens``, each lower-cased.
2. Clauses end at the tokens ``. , ! ? : ;``.
3. A token is negated when an odd number of negators (``not``, ``no``, ``cannot``
   or a token ending in ``n't``) precede it in its clause.
4. Each token keeps only its letters; emptied tokens drop out; negated ones get
   the prefix ``not_``.
5. Features are the n-grams of consecutive kept tokens within a clause, joined by
   single spaces, each counted once per message.

Everything is linear in the message length: the tokens are joined with spaces
(no token holds white space), split at clause marks, and every negator is
followed by a tab so that splitting a clause at tabs yields segments whose
tokens all share one negation parity, the segment's index modulo 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentimill.functions.text import word_tokens

NEGATED_PREFIX = "not_"
# Tokens that close a clause.
CLAUSE_MARKS = r"[.,!?:;]"
# A whole negator token inside a space-separated clause: not, no, cannot, ...n't.
NEGATOR_TOKEN = r"(?<![^ ])(not|no|cannot|[^ ]*n't)(?![^ ])"
# Everything in a marked clause that is neither a letter nor a separator.
LETTERS_SPACES_TABS = r"[^\p{L} \t]"


def _kept_tokens(segment: Column, index: Column) -> Column:
    kept = F.filter(F.split(segment, " "), lambda t: t != F.lit(""))
    negated = F.transform(kept, lambda t: F.concat(F.lit(NEGATED_PREFIX), t))
    return F.when((index % 2) == 1, negated).otherwise(kept)


def clause_tokens(text: Column) -> Column:
    """``array<array<string>>``: the kept, negation-marked tokens of each clause.

    Letters are kept with one replacement per clause string rather than one per
    token: tokens hold no spaces or tabs, so stripping everything but letters,
    spaces and tabs from the clause equals stripping each token.
    """
    clauses = F.split(F.lower(F.array_join(word_tokens(text), " ")), CLAUSE_MARKS)

    def per_clause(clause: Column) -> Column:
        marked = F.regexp_replace(clause, NEGATOR_TOKEN, "$1\t")
        letters = F.regexp_replace(marked, LETTERS_SPACES_TABS, "")
        return F.flatten(F.transform(F.split(letters, "\t"), _kept_tokens))

    return F.transform(clauses, per_clause)


def _next_order(grams: Column, tokens: Column, n: int) -> Column:
    """n-grams from (n-1)-grams: each joined with the token that follows it."""
    count = F.greatest(F.size(tokens) - F.lit(n - 1), F.lit(0))
    return F.zip_with(F.slice(grams, 1, count), F.slice(tokens, n, count), lambda g, w: F.concat(g, F.lit(" "), w))


def ngram_features(clauses: Column, max_ngram: int = 3) -> Column:
    """Distinct 1- to ``max_ngram``-grams of the clauses of ``clause_tokens``."""

    def with_longer(grams: Column, tokens: Column, n: int) -> Column:
        """``grams`` of order ``n`` and all longer ones."""
        if n == max_ngram:
            return grams
        # The one-element array lets an order be built once and used for itself and the next.
        longer = F.array(_next_order(grams, tokens, n + 1))
        return F.concat(grams, F.flatten(F.transform(longer, lambda g: with_longer(g, tokens, n + 1))))

    return F.array_distinct(F.flatten(F.transform(clauses, lambda tokens: with_longer(tokens, tokens, 1))))


def unigrams(clauses: Column) -> Column:
    """Distinct kept tokens of the clauses."""
    return F.array_distinct(F.flatten(clauses))


def toggle_negation(feature: Column) -> Column:
    """``not_x`` for ``x`` and ``x`` for ``not_x``."""
    prefix_len = len(NEGATED_PREFIX)
    return F.when(
        feature.startswith(NEGATED_PREFIX), F.substring(feature, prefix_len + 1, 1 << 30)
    ).otherwise(F.concat(F.lit(NEGATED_PREFIX), feature))

