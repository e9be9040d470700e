"""Mined phrases against a plain count of all word runs."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from sentimill.llm import phrases


def _mined(rows, min_count, top):
    """(lang, rank, phrase, a, l, r, n, score), counted run by run."""
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    scored = []
    for (lang, *phrase), a in counts.items():
        if len(phrase) > 1 and a >= min_count:
            longer = [n for (other, *p), n in counts.items() if other == lang and len(p) > len(phrase) and n >= min_count and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
            if all(100 * n < 80 * a for n in longer):
                parts = [(counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
                scored.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    ranks, out = Counter(), []
    for lang, score, a, phrase, l, r in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, words[lang], -score))
    return out


@pytest.mark.parametrize("table_bytes", [phrases.TABLE_BYTES, 8])
def test_phrases_match_a_plain_count(spark, monkeypatch, table_bytes):
    monkeypatch.setattr(phrases, "TABLE_BYTES", table_bytes)
    rows = [(None, "en"), ("", None), (" \t\n.", "en"), ("end", "xx"), ("New York. city New\tYork", None)]
    rows += [(f"The New  York City {'council' if i % 2 else 'mayor'} said: the cat, sat! New York\x0bnew", "en" if i % 3 else None) for i in range(12)]
    rows += [("é à é à é x é à" * 3, "fr"), ("a a a a a a a " * 40, "en"), ("x\x00y \x1f z " * 9, "")]
    docs = spark.createDataFrame([(text, lang, "x", 1) for text, lang in rows], "text string, lang string, prefix string, n int").repartition(3)
    found = phrases.mine_phrases(docs, min_count=3, top=6)
    assert sorted(tuple(r) for r in found.collect()) == _mined(rows, 3, 6)


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
