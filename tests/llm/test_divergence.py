"""Comparison of sources against plain sums over all terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sentimill.llm import divergence
from tests.llm.conftest import prose


def _compared(rows, top):
    texts = defaultdict(list)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        texts[lang or "", source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
    out = []
    for lang in {lang for lang, _ in texts}:
        docs = Counter(t for (other, _), found in texts.items() if other == lang for words in found for t in set(words))
        kept = [t for t, n in docs.items() if n >= 3]
        counts = {s: Counter(t for words in found for t in words if docs[t] >= 3) for (other, s), found in texts.items() if other == lang}
        whole = sum(counts.values(), Counter())

        def share(of, term):
            return 1 + 1_000_000_000 * (of[term] + 1) // (of.total() + len(kept))

        def excess(p, q):
            return (p - q) ** 2 // q

        for source, own in counts.items():
            pairs = [(-sum(excess(share(own, t), share(other, t)) for t in kept), name) for name, other in counts.items() if name != source]
            terms = [(-excess(share(own, t), share(whole, t)), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
            out += [(lang, source, "pair", item, -v, k + 1) for k, (v, item) in enumerate(sorted(pairs))]
            out += [(lang, source, "term", item, -v, k + 1) for k, (v, item) in enumerate(sorted(terms)[:top])]
    return sorted(out)


@pytest.mark.parametrize("block", [divergence.BLOCK_COUNTS, 40])
def test_sources_match_plain_sums(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block)
    rows = [(re.sub(r"\d", lambda m: "abcdefghij"[int(m[0])], prose(i, 40 + i)), "en", f"s{i % 4}") for i in range(40)]
    rows += [("Été été ÉTÉ, l'été", "fr", "s1")] * 3 + [("été chaud", "fr", None), (None, "fr", "bare"), ("", None, None), ("one two", "xx", "a"), ("123", "xx", "b")]
    rows += [("word " * 30_000 + "x\x00word", "long", "a"), ("word x", "long", "b"), ("x [word]", "long", "b"), ("a", "b", "c"), ("a", "", "bc")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(3)
    assert sorted(tuple(r) for r in divergence.compare_sources(docs, top=12).collect()) == _compared(rows, 12)


def test_equal_stretches_share_a_node():
    counts = np.array([[0, 0, 0, 0, 3, 1, 3], [3, 1, 3, 1, 0, 0, 0]])
    values, levels, roots = divergence.shared_trees(counts)
    assert values.tolist() == [0, 1, 3]
    # (0,0), (3,1), (3,none) and (0,none), not one node for each of the eight stretches.
    assert [len(level) for level in levels] == [4, 4, 2]
    assert roots[0] != roots[1]
    visited = []
    assert divergence.priced(levels, roots[0], roots, lambda o, a, b: visited.extend(o) or (values[a] - values[b]) ** 2).tolist() == [0, 9 + 1 + 9 + 1 + 9 + 1 + 9]
    # Pairs of equal leaves with itself; with the other tree, absent against present and the reverse.
    assert len(visited) == 4 + 5


def test_no_documents(spark):
    assert divergence.compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
