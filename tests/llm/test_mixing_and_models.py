"""Source mixing, chat formatting, the language model and the pipeline."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from sentimill.llm import chat_format, language_model, source_mix
from tests.llm.conftest import prose
from tests.llm.test_duplicates import A_TO_Z

NON_SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def test_targets_are_met(table, odd_rows, monkeypatch):
    monkeypatch.setattr(source_mix, "RANKED", 16)
    sizes = {"a": 400, "b": 60, "c": 200, None: 100}
    rows = [(1000 * k + i, prose(i, 3 + (i * i) % 50), s, "x", "y") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = table(rows)
    mixed = source_mix.mix_sources(docs)
    found = mixed.collect()
    words, taken, target = Counter(), Counter(), {}
    source = {r[0]: r[2] for r in rows}
    for r in found:
        assert 0 <= r["taken"] <= 2 * r["size"]
        words[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert math.isclose(sum(target.values()), 1.5 * sum(words.values()), rel_tol=1e-9)
    assert all(target[s] <= 2 * words[s] and abs(taken[s] - target[s]) <= 0.02 * target[s] + 3 for s in sizes)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, source_mix.mix_sources(docs).collect()), key=str)
    assert source_mix.repeat_documents(docs, mixed).count() == sum(r["copies"] for r in found)
    assert source_mix.mix_sources(table(odd_rows)).count() == len(odd_rows)
    assert source_mix.mix_sources(table([])).count() == 0


def test_chats_read_back(spark):
    # Turns made up for the test, with control strings and escapes inside.
    turns = [
        (1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", "a<\\|b<"), (1, 2, "assistant", "|im_sep|> <|im_sep|>"),
        (1, 3, "us\\er\n", ""), (1, 4, None, None), (2, 0, "assistant", None), (2, 0, "assistant", None), (None, 1, "user", "é<|"), (3, 2, "assistant", "end<"),
    ]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    read = chats.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    found = {r["conv_id"]: r for r in read.collect()}
    assert set(found) == {1, 2, 3, None}
    for conversation, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conversation]
        assert [tuple(t) for t in row["turns"]] == own
        assert row["learned"] == "".join(text for role, text in own if role == "assistant")
        assert row["formatted"].count("<|im_start|>") == 1 + sum(a[0] != b[0] for a, b in zip(own, own[1:]))


def test_forward_scores_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    k, end = language_model.STATES, language_model.END
    start, move, emit = rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.dirichlet(np.ones(end + 1), k).T
    endings = rng.dirichlet(np.ones(end + 1))
    codes = np.array([3, 900, end, 17, end])
    got = language_model.forward_scores(codes, np.array([0, 3, 5]), (start, move, emit), endings)
    for text, score in ((codes[:3], got[0]), (codes[3:], got[1])):
        state = start * emit[text[0]]
        for code in text[1:]:
            state = (state @ move) * emit[code]
        assert math.isclose(math.log10(state.sum()) - np.log10(endings[text]).sum(), score, rel_tol=1e-9)


def test_expected_counts_equal_the_sum_over_all_paths(monkeypatch):
    rng = np.random.default_rng(2)
    k, end = language_model.STATES, language_model.END
    start, move, emit = model = (rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.dirichlet(np.ones(end + 1), k).T)
    codes = np.array([3, 900, 3, end])
    want = np.zeros((end + 2 + k + 1, k))
    for path in itertools.product(range(k), repeat=len(codes)):
        weight = start[path[0]] * math.prod(move[a, b] for a, b in itertools.pairwise(path)) * math.prod(emit[codes, path])
        want[-1, path[0]] += weight
        for code, state in zip(codes, path):
            want[code, state] += weight
        for a, b in itertools.pairwise(path):
            want[end + 2 + a, b] += weight
    got = language_model.expected_counts(*language_model.in_stretches(codes, np.array([0, 4])), model)
    assert np.allclose(got, want / want[-1].sum())

    # Cut into stretches, every token, step and start still counts once.
    monkeypatch.setattr(language_model, "STRETCH", 4)
    for sizes in ([1], [4, 5], [7, 8, 1, 23]):
        codes = rng.integers(0, end, sum(sizes))
        got = language_model.expected_counts(*language_model.in_stretches(codes, np.concatenate(([0], np.cumsum(sizes)))), model)
        assert np.allclose(got[: end + 1].sum(1), np.bincount(codes, minlength=end + 1))
        assert np.allclose([got[end + 2 : -1].sum(), got[-1].sum()], [sum(sizes) - len(sizes), len(sizes)])


def test_word_frequencies_and_gain(table, odd_rows, monkeypatch):
    # Two vocabularies that never mix, so that states have something to learn.
    rows = odd_rows + [(100 + i, " ".join(f"{'xy'[i % 2]}{w}" for w in prose(i, 60).split()), "s", "x", "y") for i in range(200)]
    scored = language_model.score_texts(table(rows), F.col("doc_id") % 5 != 1).collect()
    counts, texts = Counter(), {}
    for i, text, *_ in rows:
        texts[i] = NON_SPACE.findall((text or "").translate(A_TO_Z)) + [None]
        if i % 5 != 1:
            counts.update(texts[i])
    whole = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for r in scored:
        tokens = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), sum(counts.values()))
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.5) / whole) for w in tokens), rel_tol=1e-9)
    held_out = [r for r in scored if r["doc_id"] >= 100 and r["doc_id"] % 5 == 1]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert language_model.score_texts(table(odd_rows), F.lit(False)).where("n_known > 0").count() == 0


def test_pipeline_keeps_columns_and_drops_what_it_should(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    mixed = corpus_pipeline.run(spark, odd_dir)
    assert mixed.columns == [*docs.columns, "copy"]
    once = mixed.where("copy = 1")
    assert once.count() == once.select(F.lower("text")).distinct().count() < docs.count()
