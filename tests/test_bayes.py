"""The Naive Bayes labeler against a plain-Python version of its rules."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import regex
from pyspark.sql import functions as F

from sentimill.functions.bayes import ngram_features
from sentimill.operators import bayes
from sentimill.sources.tables import read_table

TOKEN = regex.compile(r"[\p{L}\p{Nd}']+|[^\p{White_Space}]")
NOT_LETTER = regex.compile(r"[^\p{L}]")
CLAUSE_END = set(".,!?:;")


def features_by_hand(text: str, max_ngram: int = 3) -> set[str]:
    tokens = TOKEN.findall(text)
    clauses, current = [], []
    for t in tokens:
        if t in CLAUSE_END:
            clauses.append(current)
            current = []
        else:
            current.append(t)
    clauses.append(current)
    feats = set()
    for clause in clauses:
        kept, negators = [], 0
        for t in clause:
            low = t.lower()
            word = NOT_LETTER.sub("", low)
            if word:
                kept.append(("not_" + word) if negators % 2 else word)
            if low in ("not", "no", "cannot") or low.endswith("n't"):
                negators += 1
        for n in range(1, max_ngram + 1):
            for i in range(len(kept) - n + 1):
                feats.add(" ".join(kept[i : i + n]))
    return feats


def toggle(f: str) -> str:
    return f[4:] if f.startswith("not_") else "not_" + f


def fit_by_hand(phrases, max_ngram=3, min_count=2):
    pos, neg = Counter(), Counter()
    for text, label in phrases:
        feats = features_by_hand(text, max_ngram)
        mine, other = (pos, neg) if label == "positive" else (neg, pos)
        for f in feats:
            mine[f] += 1
        for u in {toggle(f) for f in feats if " " not in f}:
            other[u] += 1
    kept = {f for f in set(pos) | set(neg) if pos[f] + neg[f] >= min_count}
    p_total, n_total = sum(pos[f] for f in kept), sum(neg[f] for f in kept)
    weights = {}
    for f in kept:
        w = math.log((pos[f] + 1) / (2.0 * p_total)) - math.log((neg[f] + 1) / (2.0 * n_total))
        weights[f] = int(Decimal(w * 1e6).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return {f: (pos[f], neg[f], weights[f]) for f in kept}


def test_fixture_scores(spark):
    # A made-up four-phrase corpus whose weights can be worked out by hand.
    train = spark.createDataFrame(
        [("good film", "positive"), ("good fun", "positive"), ("bad film", "negative"), ("bad plot", "negative")],
        "train_text string, train_sentiment string",
    )
    weights = bayes.nb_fit(train, max_ngram=1, min_count=1)
    assert (weights.pos_total, weights.neg_total) == (8, 8)
    msgs = spark.createDataFrame(
        [(1, "good"), (2, "Good good"), (3, "bad film"), (4, "not good"), (5, "no, good"), (6, "film"), (7, "zzz"), (8, None)],
        "id int, text string",
    )
    got = {r["id"]: (r["score"], r["final_sentiment"]) for r in bayes.nb_predict(msgs, weights).collect()}
    assert got == {
        1: (1098612, "positive"), 2: (1098612, "positive"), 3: (-1098612, "negative"),
        4: (-1098612, "negative"), 5: (1098612, "positive"), 6: (0, "negative"),
        7: (None, "na"), 8: (None, None),
    }


def test_fit_matches_hand_version(spark, mid_dir):
    phrases = read_table(spark, mid_dir, "sentiment_phrases")
    training = [(r[0], r[1]) for r in bayes.labeler_training_set(phrases).collect()]
    want = fit_by_hand(training)
    got = {r["feature"]: (r["pos"], r["neg"], r["weight"]) for r in bayes.nb_fit(phrases).table.collect()}
    assert got == want


def score_by_hand(text: str, weights: dict, max_ngram: int = 3) -> int | None:
    known = [weights[f] for f in features_by_hand(text, max_ngram) if f in weights]
    return sum(known) if known else None


def verdict_by_hand(text: str | None, weights: dict) -> str | None:
    if text is None:
        return None
    score = score_by_hand(text, weights)
    return "na" if score is None else ("positive" if score > 0 else "negative")


def test_predict_matches_hand_version(spark, small_dir):
    phrases = read_table(spark, small_dir, "sentiment_phrases")
    weights = bayes.nb_fit(phrases)
    table = {r["feature"]: r["weight"] for r in weights.table.collect()}
    tweets = read_table(spark, small_dir, "tweets").select("tweet_id", "text")
    got = Counter((r["tweet_id"], r["score"], r["final_sentiment"]) for r in bayes.nb_predict(tweets, weights).collect())
    want = Counter()
    for r in tweets.collect():
        if r["text"] is None:
            want[(r["tweet_id"], None, None)] += 1
            continue
        want[(r["tweet_id"], score_by_hand(r["text"], table), verdict_by_hand(r["text"], table))] += 1
    assert got == want


def test_rejects_and_labels(spark, small_dir):
    phrases = read_table(spark, small_dir, "sentiment_phrases")
    tweets = read_table(spark, small_dir, "tweets").select("tweet_id", "text")
    labeled = bayes.weak_label(phrases, tweets)
    counts = bayes.reject_counts(labeled).first()
    assert counts["n_valid"] + counts["n_rejected"] == tweets.count()
    assert counts["n_rejected"] == tweets.where("text IS NULL").count()
    kept = bayes.polarity_to_label(labeled)
    assert kept.count() == counts["n_valid"]
    assert kept.where("(final_sentiment = 'positive') != (label = 1)").count() == 0


def test_reports_match_hand_version(spark, small_dir):
    from sentimill.plans import labeler

    table = {r["feature"]: r["weight"] for r in bayes.nb_fit(read_table(spark, small_dir, "sentiment_phrases")).table.collect()}
    tweets = [(r[0], r[1], verdict_by_hand(r[1], table)) for r in read_table(spark, small_dir, "tweets").select("tweet_id", "text").collect()]

    verdicts = Counter(v for _, _, v in tweets)
    counts = {r["final_sentiment"]: (r["rows"], r["share"]) for r in labeler.nlp_label_counts(spark, small_dir).collect()}
    assert counts == {v: (n, n / len(tweets)) for v, n in verdicts.items()}

    rejects = Counter(tuple(r) for r in labeler.split_rejects(spark, small_dir).collect())
    assert rejects == Counter((i, text is None, "null_text" if text is None else None) for i, text, _ in tweets)

    pairs = Counter((int("happy" in t.lower()), v) for _, t, v in tweets if t is not None and ("happy" in t or "sad" in t))
    agreement = {(r["keyword_label"], r["final_sentiment"]): (r["rows"], r["share"]) for r in labeler.keyword_vs_nlp_agreement(spark, small_dir).collect()}
    assert agreement == {k: (n, n / sum(pairs.values())) for k, n in pairs.items()}

    shares = {r["topic_id"]: (r["n"], r["happy_pct"]) for r in labeler.topic_share_nlp(spark, small_dir).collect()}
    for topic in read_table(spark, small_dir, "topics").collect():
        said = [v == "positive" for _, t, v in tweets if t is not None and topic["topic"].strip().lower() in t.lower()]
        n, happy = shares.pop(topic["topic_id"])
        assert n == len(said) and (happy is None if not said else math.isclose(happy, 100 * sum(said) / n))
    assert not shares


def test_holdout_accuracy_figures(spark, small_dir):
    from sentimill.plans import labeler

    rows = labeler.labeler_holdout_accuracy(spark, small_dir, orders=(1, 3), min_counts=(1, 2)).collect()
    assert len(rows) == 4
    held = {r["held_out"] for r in rows}
    assert len(held) == 1 and held.pop() > 0
    for r in rows:
        assert 0.0 <= r["accuracy"] <= 1.0 and 0.0 <= r["coverage"] <= 1.0 and r["features"] > 0
    by_setting = {(r["max_ngram"], r["min_count"]): r["features"] for r in rows}
    assert by_setting[(3, 1)] >= by_setting[(1, 1)] and by_setting[(1, 1)] >= by_setting[(1, 2)]

    usable = [tuple(r) for r in bayes.labeler_training_set(read_table(spark, small_dir, "sentiment_phrases")).collect()]
    trains = {t: int(hashlib.md5(f"holdout17:{t}".encode()).hexdigest()[:8], 16) % 100 < 80 for t, _ in usable}
    held_out = [(t, label) for t, label in usable if not trains[t]]
    for r in rows:
        order = r["max_ngram"]
        fitted = fit_by_hand([(t, label) for t, label in usable if trains[t]], order, r["min_count"])
        weights = {f: w for f, (_, _, w) in fitted.items()}
        scores = [score_by_hand(t, weights, order) for t, _ in held_out]
        right = [((s or 0) > 0) == (label == "positive") for s, (_, label) in zip(scores, held_out, strict=True)]
        assert (r["features"], r["held_out"]) == (len(fitted), len(held_out))
        assert math.isclose(r["accuracy"], sum(right) / len(right))
        assert math.isclose(r["coverage"], sum(s is not None for s in scores) / len(scores))


def test_each_ngram_order_is_built_once(spark):
    clauses = spark.createDataFrame([([["a", "b", "c", "d", "e"], ["f"], []],)], "clauses array<array<string>>")
    found = clauses.select(ngram_features(F.col("clauses"), 5).alias("features"))
    assert found._jdf.queryExecution().analyzed().toString().count("zip_with(") == 4
    words = "abcde"
    assert sorted(found.first()["features"]) == sorted(["f", *(" ".join(words[i:j]) for i in range(5) for j in range(i + 1, 6))])


def test_features_do_not_carry_their_text(spark):
    rows = [("good day", "positive"), ("bad day", "negative")] * 2
    phrases = spark.createDataFrame(rows, "train_text string, train_sentiment string")
    scores = bayes.text_scores(spark.createDataFrame([("a good day",)], "text string"), bayes.nb_fit(phrases))
    # The text is the second column (1), which ends where the features begin.
    assert "[1], false, [feature#" in scores._jdf.queryExecution().optimizedPlan().toString()
    assert scores.count() == 1
