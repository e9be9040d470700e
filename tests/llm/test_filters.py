"""Benchmark passages, URL verdicts, language and toxicity."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from sentimill.llm import contamination, host_reputation, language_id, toxicity
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def test_contamination_in_one_or_many_passes(spark, table, odd_rows):
    items = [("7", prose(31, 40)), ("10", prose(32, 20)), ("2", "Short one, here"), ("2", "Short one, here"), ("x", None), (None, "no id"), ("e", "")]
    rows = odd_rows + [
        (50, f"{prose(1, 30)} {prose(31, 40).upper()}! {prose(3, 9)}", "s", "x", "y"),
        (51, f"short ONE here. {prose(4, 400)} {' '.join(prose(32, 20).split()[3:18])}", "s", "x", "y"),
    ]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = []
    for item, text in set(items):
        words = WORD.findall((text or "").lower())
        size = min(13, len(words))
        windows += [(item, words[k : k + size]) for k in range(len(words) - size + 1) if size and item]
    want = {}
    for i, text, *_ in rows:
        words, hit, seen = WORD.findall((text or "").lower()), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k] == window[0] and words[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    seen.add(item)
        want[i] = (len(words), len(hit), sorted(seen))
    for block in (1_000_000, 60):
        found = contamination.find_contamination(table(rows), benchmark, block=block)
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == want
    cleaned = found.select("doc_id", contamination.without_spans(F.col("text"), F.col("spans")).alias("text")).where("doc_id = 50").first()
    assert cleaned["text"] == f"{prose(1, 30)} ! {prose(3, 9)}"


def test_many_passes_without_the_text_column(spark, table, monkeypatch):
    rows = [(1, f"{prose(1, 30)} {prose(31, 40)} {prose(32, 20)}", "s", "x", "y"), (2, prose(2, 60), "s", "x", "y"), (3, None, "s", "x", "y")]
    docs = table(rows)
    benchmark = spark.createDataFrame([("a", prose(31, 40)), ("b", prose(32, 20)), ("c", prose(33, 20))], "item_id string, text string")
    once, often = (contamination.find_contamination(docs, benchmark, keep=["doc_id"], block=block) for block in (1_000_000, 60))
    assert often.columns == once.columns == ["doc_id", "n_words", "n_hit", "items", "spans"]
    assert sorted(often.collect()) == sorted(once.collect())
    monkeypatch.setitem(contamination.find_contamination.__kwdefaults__, "block", 60)
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3]


def test_url_rules_and_reputation(spark):
    urls = [
        "https://A.Example.net/en/1?x#y", "http://example.net/de/2", "http://notexample.net", "https://bad.test.com/a", "https://new.test.com/b",
        "http://good.org/fr/", "no scheme", None, "x://h",
    ]  # addresses made up for the test
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([("bad.test.com", 1)] * 60 + [("good.org", 0)] * 60 + [("", 1), (None, 0), ("good.org", None)], "host string, bad int")
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    found = host_reputation.judge_urls(pages, labelled, rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/de/2", "net/", "block"),
        ("notexample.net", "", None, "allow"),
        ("bad.test.com", "/a", None, "block"),
        ("new.test.com", "/b", None, "block"),
        ("good.org", "/fr/", "org/fr/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("h", "", None, "allow"),
    ]
    assert {r["verdict"] for r in host_reputation.judge_urls(pages, labelled.limit(0), []).collect()} == {"allow"}


def test_registered_names_and_shrunken_shares(spark):
    # Hosts made up for the test.
    hosts = {
        "a.b.shop.com.cn": ("com.cn", "shop.com.cn"), "com.cn": ("com.cn", "com.cn"), "x.test.co.uk": ("co.uk", "test.co.uk"), "www.test.net": ("net", "test.net"),
        "test.de": ("de", "test.de"), "localhost": ("localhost", "localhost"), "me.pages.test.io": ("pages.test.io", "me.pages.test.io"), "": ("", ""),
    }
    suffix = host_reputation.suffix_of(F.col("host"), ["pages.test.io"])
    rows = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", suffix, host_reputation.domain_of(F.col("host"), suffix))
    assert {r[0]: (r[1], r[2]) for r in rows.collect()} == hosts

    # Fifty bad shops say nothing about the university beside them.
    labelled = spark.createDataFrame([(f"shop{i}.com.cn", 1) for i in range(50)] + [("university.com.cn", 0)] * 40 + [("test.org", 0)] * 60, "host string, bad int")
    pages = spark.createDataFrame([(1, "http://www.university.com.cn/")], "page_id long, url string")
    assert host_reputation.judge_urls(pages, labelled, []).first()["verdict"] == "allow"

    # Suffix and domain stand at one half with a prior of 10 pages. Hosts that differ as much as they can lean on it by one page.
    known = host_reputation.reputations(spark.createDataFrame([("a.test.org", 1), ("b.test.org", 0)] * 10, "host string, bad int"), z=2.0)
    found = {r["name"]: (r["bad_share"], r["bound"]) for r in known.collect()}
    want = {"org": (0.5, 31), "test.org": (0.5, 31), "a.test.org": (10.5 / 11, 12), "b.test.org": (0.5 / 11, 12)}
    assert found.keys() == want.keys()
    assert all(np.allclose(found[name], (share, share - 2 * np.sqrt(share * (1 - share) / n))) for name, (share, n) in want.items())


def test_automaton_accepts_substrings_and_phrases_are_longest_matches():
    sample = b"abracadabra cab bad"
    moves = language_id.suffix_automaton(sample)

    def accepts(text: bytes) -> bool:
        state = 0
        for symbol in text:
            if symbol not in moves[state]:
                return False
            state = moves[state][symbol]
        return True

    text = b"cadabrabad abba zcab"
    assert all(accepts(text[a:b]) == (text[a:b] in sample) for a in range(len(text)) for b in range(a + 1, len(text) + 1))
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        phrases, at = phrases + 1, end
    got = language_id.count_phrases(np.frombuffer(text, np.uint8), np.array([0, len(text)]), language_id.parsing_table([sample]))
    assert abs(int(got[0, 0]) - phrases) <= 1  # a letter the sample lacks joins the phrase after it


def test_language_of_held_out_documents(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        found = language_id.identify_language(docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 <> 0"))
        known = found.where("lang IS NOT NULL AND lang_pred <> 'und'")
        assert known.where("lang = lang_pred").count() >= 0.98 * known.count() > 0
        assert found.where("text IS NULL AND lang_pred <> 'und'").count() == 0
    assert {r["lang_pred"] for r in language_id.identify_language(docs, docs.limit(0)).collect()} == {"und"}


def test_toxic_words_also_when_spelled_apart(spark, table, odd_rows):
    # Insults made up for the test; clean and toxic texts differ in them alone.
    insults = ["blockhead", "dunderfool", "nitwitted"]
    train = [(i, prose(i, 40) + (f" {insults[i % 3]} {insults[(i + 1) % 3]} " if i % 4 == 0 else " ") + prose(i + 500, 20), "s", "x", "y") for i in range(400)]
    tests = [(1000, prose(701, 50) + " you BlockHead ", "s", "x", "y"), (1001, prose(702, 50) + " a dunder-fool", "s", "x", "y"), (1002, prose(703, 50), "s", "x", "y")]
    docs = table(train + tests + [(2000 + r[0], *r[1:]) for r in odd_rows])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5, None), (9999, 1)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [found[i] for i in (1000, 1001, 1002)] == [1, 1, 0]
    assert sum(found[i] == (i % 4 == 0) for i in range(400)) >= 396
    assert not any(found[2000 + r[0]] for r in odd_rows)
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_toxic_words_with_a_gap_after_every_letter(spark, table):
    # Insults made up for the test; the last texts are clean.
    insults = ["blockhead", "dunderfool", "nitwitted"]
    train = [(i, prose(i, 40) + (f" {insults[i % 3]} {insults[(i + 1) % 3]} " if i % 4 == 0 else " ") + prose(i + 500, 20), "s", "x", "y") for i in range(400)]
    toxic = [gap.join(word) for word in insults for gap in ("-", " ", ".", " - ", "·", "_*", "\u200b")] + ["B L O C K H E A D", "b, l, o, c, k, h, e, a, d"]
    clean = ["a b c d e f", "w-a-l-k", "s t o n e", "1 2 3 4", "-", "b l o", "é ü ï"]
    rows = [(1000 + i, f"{prose(700 + i, 30)} {word} {prose(800 + i, 30)}", "s", "x", "y") for i, word in enumerate(toxic + clean)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(table(train + rows), labels).where("doc_id >= 1000").collect()}
    assert [found[r[0]] for r in rows] == [1] * len(toxic) + [0] * len(clean)
