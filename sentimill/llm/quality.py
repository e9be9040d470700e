"""Quality of texts: logistic regression on hashed word n-grams.

A text is seen twice, as its words and as their shapes: how a word is cased and
ended, how long it is and whether it repeats the one before. Words tell what a text
is about, shapes whether it is written like prose, also in words never seen before.
Runs of one or two words and of one to three shapes are hashed into a fixed number
of weights; a text's score is the sparse dot product of its run frequencies with them.

The weights are learned by following the regularised leader (FTRL-Proximal), text by
text. Tasks learn side by side, each from the labelled texts of its own files; after
each round their changes are averaged weight by weight, and the next round starts from
there. So every label counts, no text moves, and only the weights reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.llm.arrays import NON_SPACE, Words, byte_slices, find_words, mix, word_hashes
from sentimill.llm.tables import map_texts, pieces, small_side
from sentimill.storage import stored

# Weights; the first is every text's own.
BUCKETS = 1 << 18
ROUNDS = 3
# A task learns from about this many texts at least, as an average over hardly taught ones is worth little.
TASK_TEXTS = 2_000
# Step size, its smoothing, and the penalties on weights and on their squares.
ALPHA, BETA, L1, L2 = 1.0, 0.1, 0.002, 0.01
# What the frequencies of runs of one kind and length sum to.
SCALE = 4.0

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_KINDS = np.full(256, 4, np.uint8)
_KINDS[[*range(0x41, 0x5B)]] = 1
_KINDS[[*range(0x61, 0x7B)]] = 2
_KINDS[[*range(0x30, 0x3A)]] = 3
_KINDS[0x80:] = 0


def word_shapes(raw: np.ndarray, words: Words, hashes: np.ndarray) -> np.ndarray:
    """Casing, ending, length and repetition of each word as one number."""
    length = words.end - words.start
    kinds = _KINDS[raw]
    has = np.zeros(len(length), np.uint64)
    for kind in range(1, 5):
        seen = np.concatenate(([0], np.cumsum(kinds == kind, dtype=np.int32)))
        count = seen[words.end] - seen[words.start]
        has = has * np.uint64(4) + ((count > 0).astype(np.uint64) + (count > 1) + (count == length))
    first = kinds[words.start].astype(np.uint64)
    last = np.where(kinds[words.end - 1] == 4, raw[words.end - 1], 0).astype(np.uint64)
    repeats = np.concatenate(([False], hashes[1:] == hashes[:-1])) if len(hashes) else np.zeros(0, bool)
    return mix((((has * np.uint64(8) + first) * np.uint64(256) + last) * np.uint64(8) + np.minimum(length // 4, 7).astype(np.uint64)) * np.uint64(2) + repeats)


def word_runs(texts: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts: the weights that the runs ending at each word point to, one column per kind and length, and the texts' word offsets."""
    for (_, raw, bounds), (_, data, _) in zip(byte_slices(texts, lowered=False), byte_slices(texts), strict=True):
        words = find_words(data, bounds, NON_SPACE)
        hashes = word_hashes(words)
        firsts = words.offsets[:-1][np.diff(words.offsets) > 0]
        runs = []
        for seed, of_word, longest in ((1, hashes, 2), (2, word_shapes(raw, words, hashes), 3)):
            run = np.full(len(hashes), seed, np.uint64)
            for _ in range(longest):
                before = np.append(run[:1], run[:-1])
                before[firsts] = seed
                run = mix(before * _FACTOR + of_word)
                runs.append(1 + (run % np.uint64(BUCKETS - 1)).astype(np.int64))
        yield np.stack(runs, 1), words.offsets


def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that follow from summed gradients ``z`` and summed squared gradients ``n``."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def learn(z: np.ndarray, n: np.ndarray, texts: pa.StringArray, labels: np.ndarray) -> None:
    """Update the state ``z`` and ``n`` with one text after the other."""
    row = 0
    for runs, offsets in word_runs(texts):
        for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            at, counts = np.unique(runs[first:last], return_counts=True)
            at, values = np.append(0, at), np.append(1.0, counts * (SCALE / max(1, last - first)))
            weights = leader(z[at], n[at])
            gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - labels[row]) * values
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / ALPHA * weights
            n[at] = squares
            row += 1


def fit(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", label: str = "quality") -> np.ndarray:
    """Weights learned from all ``labels`` (id, 0 or 1) whose document has a text."""
    session = docs.sparkSession
    usable = labels.select(F.col(id).alias("id"), F.col(label).cast("double").alias("label")).dropna()
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).dropna()
    texts = stored(texts.join(small_side(usable), "id").select("label", "text"), "labelled-texts")
    texts = texts.coalesce(max(1, texts.count() // TASK_TEXTS))
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for _ in range(ROUNDS):
        shared = session.sparkContext.broadcast((z, n))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            z, n = (x.copy() for x in shared.value)
            for batch in batches:
                for piece in pieces(batch):
                    learn(z, n, piece.column(1), piece.column(0).to_numpy())
            at = np.flatnonzero(n > shared.value[1])
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(z[at]), pa.array(n[at])], ["at", "z", "n"])

        changed = texts.mapInArrow(run, "at long, z double, n double").groupBy("at").agg(F.avg("z").alias("z"), F.avg("n").alias("n")).toArrow()
        shared.destroy()
        at = changed["at"].to_numpy()
        z[at], n[at] = changed["z"].to_numpy(), changed["n"].to_numpy()
    return leader(z, n)


def quality_scores(texts: pa.StringArray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text."""
    margins = [np.zeros(0)]
    for runs, offsets in word_runs(texts):
        lengths = np.diff(offsets)
        sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights[runs].sum(1), len(lengths))
        margins.append(weights[0] + sums * SCALE / np.maximum(1, lengths))
    return 1 / (1 + np.exp(-np.clip(np.concatenate(margins), -30, 30)))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    threshold: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``keep`` (default: all columns) of every document with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    ``labels`` names documents by ``id`` and has a 0/1 column ``label``; rows without a
    label or without a text are left out. Null and empty texts have no words, so they
    score what texts score in general; without labels every text scores 0.5. An empty
    table gives no rows. The new columns replace columns of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, id=id, text=text, label=label))

    def compute(texts: pa.StringArray) -> list:
        scores = quality_scores(texts, shared.value)
        return [scores, (scores >= threshold).astype(np.int32)]

    added = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return map_texts(docs, text, list(docs.columns if keep is None else keep), added, compute)
