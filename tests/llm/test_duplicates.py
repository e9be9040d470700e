"""Exact copies, near copies and repeated passages against comparisons of all pairs."""

from __future__ import annotations

import re
from itertools import combinations

from pyspark.sql import functions as F

from sentimill.llm import exact_dedup, line_dedup, near_dedup
from sentimill.llm.components import connected_components
from tests.llm.conftest import prose

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _groups(rows):
    found: dict[str, list[int]] = {}
    for row in rows:
        found.setdefault((row[1] or "").translate(A_TO_Z), []).append(row[0])
    return found


def test_exact_copies(table, odd_rows):
    found = {r["doc_id"]: r for r in exact_dedup.find_copies(table(odd_rows), files_per_batch=1).collect()}
    assert len(found) == len(odd_rows)
    for ids in _groups(odd_rows).values():
        for i in ids:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(ids), len(ids), i == max(ids))


def test_texts_of_one_digest_are_told_apart(table, odd_rows):
    # A digest of the first letter alone, so that most texts clash.
    found = exact_dedup.find_copies(table(odd_rows), digest=lambda body: F.substring(body, 1, 1).cast("binary"))
    sizes = {r["doc_id"]: r["group_size"] for r in found.collect()}
    assert sizes == {i: len(ids) for ids in _groups(odd_rows).values() for i in ids}


def test_repeated_ids_and_empty_table(table):
    docs = table([(1, "a", None, None, None), (1, "a", None, None, None), (None, "a", None, None, None)])
    assert exact_dedup.drop_copies(docs).count() == 1
    empty = docs.limit(0)
    assert near_dedup.find_near_copies(table([])).count() == exact_dedup.find_copies(table([])).count() == empty.count() == 0


def test_near_copies(table, odd_rows, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    # One text with more and more words replaced: a chain of near copies over several blocks.
    words = prose(9, 300).split()
    chain = [(100 + k, " ".join(["new" + str(i) if i < 6 * k else w for i, w in enumerate(words)]), "s", "x", "y") for k in range(12)]
    rows = odd_rows + chain
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_TO_Z))
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    component = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = component[b], component[a]
            low, high = min(old, new), max(old, new)
            component = {i: low if c == high else c for i, c in component.items()}
    found = near_dedup.find_near_copies(table(rows), shingle=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_components(spark):
    edges = [(i, i + 1) for i in range(40) if i != 20] + [(7, 3), (50, 50)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r[0]: r[1] for r in found} == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_repeated_passages_go(table):
    passage = "\n".join(prose(50 + k, 9) for k in range(12))
    rows = [(i, "\n".join([prose(200 + i, 12), prose(300 + i, 12), passage, prose(400 + i, 12)]), None, None, None) for i in range(6)]
    rows += [(10, None, None, None, None), (11, "", None, None, None), (12, prose(77, 60), None, None, None), (13, prose(77, 60), None, None, None)]
    found = {r["doc_id"]: r for r in line_dedup.remove_repeats(table(rows)).collect()}
    texts = {r[0]: r[1] for r in rows}
    assert all(found[i]["text"] == texts[i] for i in (0, 10, 11, 12))
    assert found[13]["text"] == "" and found[13]["first_in"] == [12]
    for i in range(1, 6):
        lines = found[i]["text"].split("\n")
        own = [prose(200 + i, 12), prose(300 + i, 12), prose(400 + i, 12)]
        assert all(line in lines for line in own[:1])
        assert len(lines) < 10 and found[i]["first_in"] == [0]


def test_lone_short_lines_go_only_within_a_passage(table):
    page = "\n".join(prose(600 + k, 8) for k in range(40))
    shared = prose(900, 6)
    rows = [(1, page, None, None, None), (2, page, None, None, None)]
    # One short line in common between long lines of their own.
    rows += [(10 + i, "\n".join([prose(700 + i, 60), shared, prose(800 + i, 60)]), None, None, None) for i in range(3)]
    found = {r["doc_id"]: r for r in line_dedup.remove_repeats(table(rows)).collect()}
    assert found[1]["text"] == page and found[2]["text"] == "" and found[2]["first_in"] == [1]
    assert all(found[r[0]]["text"] == r[1] for r in rows[2:])


def test_passages_of_few_medium_lines(table):
    shared = [prose(910, 26), "", prose(911, 26)]
    lone = prose(912, 30)
    rows = [(i, "\n".join([prose(920 + i, 25), *shared, prose(930 + i, 25), lone]), None, None, None) for i in range(3)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeats(table(rows)).collect()}
    assert found[0] == rows[0][1]
    # The two lines make a passage across the blank line, which stays; the last line alone does not.
    assert all(found[i] == "\n".join([prose(920 + i, 25), "", prose(930 + i, 25), lone]) for i in (1, 2))


def test_passages_of_few_short_lines_behind_differing_lines(table):
    rows, want = [], {}
    for n, words in ((3, 18), (4, 15), (5, 10), (6, 12)):
        passage = [f"p{n} {prose(1000 + 10 * n + k, words - 1)} {k}" for k in range(n)]
        for i in range(8):
            doc = 100 * n + i
            own = [f"own{doc} {prose(doc + k, 9)} {k}" for k in range(4)]
            rows.append((doc, "\n".join([*own[:2], *passage, *own[2:]]), None, None, None))
            want[doc] = "\n".join(own) if i else rows[-1][1]
    found = {r["doc_id"]: r for r in line_dedup.remove_repeats(table(rows)).collect()}
    assert {i: r["text"] for i, r in found.items()} == want
    assert all(r["first_in"] == ([i - i % 100] if i % 100 else []) for i, r in found.items())
