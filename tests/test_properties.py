"""Randomised checks of the text and feed expressions against plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sentimill.functions.text import keyword_label, split_space, strip_keywords
from sentimill.sources import feed
from tests.test_feed import _fields_by_hand
from tests.test_features import split_java

# Made-up message text built from pieces that exercise spaces, keywords and case.
PIECES = st.sampled_from([" ", "  ", "\t", "\n", "a", "B", "happy", "sad", "HaPpY", "s", "ad", "hap", "py", "é", "x"])
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=40)
# Made-up feed fields: plain text, commas, quotes and newlines.
FIELD = st.lists(st.sampled_from(["1", "-2", "a", " ", ",", '"', '""', "\n", "x y"]), max_size=5).map("".join)
LINES = st.lists(st.lists(FIELD, min_size=1, max_size=9), min_size=1, max_size=30)

RELAXED = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@RELAXED
@given(texts=TEXTS)
def test_text_expressions_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i",
        split_space(F.col("t")).alias("split"),
        strip_keywords(F.col("t")).alias("stripped"),
        keyword_label(F.col("t")).alias("label"),
    ).collect()
    for r in rows:
        text = texts[r["i"]]
        assert r["split"] == split_java(text)
        assert r["stripped"] == text.lower().replace("happy", "").replace("sad", "")
        assert r["label"] == int("happy" in text.lower())


def _quote(field: str) -> str:
    return '"' + field.replace('"', '""') + '"'


@RELAXED
@given(records=LINES, quote_mask=st.integers(min_value=0))
def test_feed_fields_match_hand_splitter(spark, records, quote_mask):
    lines = []
    for n, fields in enumerate(records):
        parts = [
            _quote(f) if (quote_mask >> (k % 60)) & 1 or f.startswith('"') or any(c in f for c in ",\n") else f
            for k, f in enumerate(fields)
        ]
        lines.append((n, "b", ",".join(parts)))
    df = spark.createDataFrame(lines, "line_id long, batch string, line string")
    got = {r["line_id"]: r for r in feed.parse_lines(df).collect()}
    for n, _, line in lines:
        fields = _fields_by_hand(line)
        row = got[n]
        if line == "":
            assert row["_blank"]
            continue
        assert fields is not None and row["_n_fields"] == len(fields)
        assert [row[f"_c{i}"] for i in range(7)] == [
            (fields[i] if i < len(fields) and fields[i] != "" else None) for i in range(7)
        ]


# Made-up raw lines, well-formed or not.
RAW = st.lists(st.lists(st.sampled_from([",", '"', "a", "1", "\n", " ", '""']), max_size=10).map("".join), min_size=1, max_size=40)


@RELAXED
@given(raw=RAW)
def test_well_formedness_matches_hand_splitter(spark, raw):
    df = spark.createDataFrame([(i, "b", line) for i, line in enumerate(raw)], "line_id long, batch string, line string")
    got = {r["line_id"]: r for r in feed.parse_lines(df).collect()}
    for i, line in enumerate(raw):
        if line == "":
            continue
        fields = _fields_by_hand(line)
        if fields is None:
            assert got[i]["_n_fields"] == -1, line
        else:
            assert got[i]["_n_fields"] == len(fields), line
            assert got[i]["_c0"] == (fields[0] or None), line


# Made-up phrases mixing words, negators, clause marks, apostrophes, digits and accents.
WORDS = st.sampled_from(
    ["good", "Bad", "not", "NO", "cannot", "don't", "isn't", "n't", "film", ".", ",", "!", "?", ";", ":", "#", "42",
     "café", "café", "it's", "'", "-", "😀", "İstanbul", "ΣΑΣ"]
)
PHRASES = st.lists(st.lists(WORDS, max_size=14).map(" ".join), min_size=1, max_size=30)


@RELAXED
@given(phrases=PHRASES, glue=st.sampled_from([" ", "  ", "\t", ""]))
def test_labeler_features_match_python(spark, phrases, glue):
    from sentimill.functions.bayes import clause_tokens, ngram_features
    from tests.test_bayes import features_by_hand

    texts = [p.replace(" ", glue) if glue else p for p in phrases]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", ngram_features(clause_tokens(F.col("t"))).alias("f")).collect()
    for r in rows:
        assert set(r["f"]) == features_by_hand(texts[r["i"]]), texts[r["i"]]


# Made-up text with ASCII and non-ASCII white space, symbols and combining marks.
SPACED = st.lists(
    st.lists(st.sampled_from(["a", "Zz", "don't", "42", "!", " ", "​", "　", "\x0b", "\r\n", "\f", " ", "\t", "é", "é", "😀"]), max_size=12).map("".join),
    min_size=1,
    max_size=40,
)


@RELAXED
@given(texts=SPACED)
def test_documents_and_word_tokens_match_python(spark, texts):
    import re

    import regex

    from sentimill.functions.text import assemble_document, letters_only, word_tokens

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    doc = assemble_document(F.col("t"))
    rows = df.select("i", doc.alias("d"), word_tokens(doc).alias("w"), letters_only(word_tokens(doc)).alias("n")).collect()
    token = regex.compile(r"[\p{L}\p{Nd}']+|[^\p{White_Space}]")
    for r in rows:
        text = texts[r["i"]]
        want_doc = re.sub(r"[ \t\n\r\x0b\f]+", " ", text).strip(" ")
        assert r["d"] == want_doc
        assert r["w"] == token.findall(want_doc)
        assert r["n"] == [w for w in (regex.sub(r"[^\p{L}]", "", t) for t in token.findall(want_doc)) if w]


# Made-up rows: a few groups, keys drawn from a small range so copies are common.
GROUPED = st.lists(st.tuples(st.sampled_from(["p", "q", "r"]), st.integers(0, 25)), min_size=1, max_size=200)


@RELAXED
@given(rows=GROUPED, ks=st.tuples(st.integers(0, 120), st.integers(0, 120), st.integers(0, 120)))
def test_first_k_is_exact_and_stable(spark, rows, ks):
    from collections import Counter

    from sentimill.operators.ranking import first_k_per_group

    k = dict(zip(["p", "q", "r"], ks))
    df = spark.createDataFrame(rows, "g string, key long")
    kept = first_k_per_group(df, "g", k, ("key",), "prop")
    got = Counter((r["g"], r["key"]) for r in kept.collect())
    sizes = Counter(g for g, _ in rows)
    for g in "pqr":
        assert sum(n for (gg, _), n in got.items() if gg == g) == min(k[g], sizes[g])
    assert not got - Counter(rows)
    again = first_k_per_group(df.repartition(3), "g", k, ("key",), "prop")
    assert Counter((r["g"], r["key"]) for r in again.collect()) == got
