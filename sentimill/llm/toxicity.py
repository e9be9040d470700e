"""Toxic text found by a subsequence-kernel support vector machine on words.

Two words are alike when they share letters in order, gaps allowed: the kernel
counts common subsequences of three symbols, each weighed down by the length it
spans, and is normalised so that a word is 1 to itself. ``id-iot`` or ``idioot``
therefore stay close to ``idiot``, and inflected forms close to their stem. A gap
after every letter leaves little of a word, so words are also compared by their
letters alone, and single letters in a row (``i d i o t``) as one word.

Training takes a bounded sample of labelled texts. Words that explain the toxic
ones, each chosen for the texts still unexplained, become landmarks. Nyström
features, the kernel to the landmarks times the inverse root of the kernel among
them, feed a linear support vector machine that separates these words from those
of clean texts. A text scores by its most toxic word, mapped to a probability.

Every text is scored over all its words. A word's kernel to the landmarks is a sum
over its own subsequences, so no pair of words is ever compared one by one.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.llm.arrays import NON_SPACE, Words, byte_slices, byte_sums, find_words, stretch_hashes
from sentimill.llm.sampling import sample_per_label
from sentimill.llm.tables import LOWER, UPPER, map_texts

# Labelled texts taken to learn from, per label.
SAMPLE_TEXTS = 1500
LANDMARKS = 96
# Toxic texts that a landmark explains at least, less those its clean texts speak against.
MIN_GAIN = 1.5
SPAN, DECAY = 6, 0.6
# A word whose kernel to every landmark stays below this is unlike all of them.
FLOOR = 0.3

# Letters a-z have a symbol each; the bytes of all other characters share six.
_SYMBOLS = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)], np.int32)
_CODES = 32**3
# Bytes of a UTF-8 character, by its first.
_CHARACTER_BYTES = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])

_SCORED = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])


class Model(NamedTuple):
    """A trained model as plain arrays: subsequence weights of the landmarks, and the decision."""

    landmarks: np.ndarray
    ceiling: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _subsequences(data: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Three-symbol subsequences spanning at most ``SPAN`` bytes: for each span, the words, one array of codes per middle symbol, and the weight."""
    lengths = end - start
    word = np.repeat(np.arange(len(start), dtype=np.int32), lengths)
    at = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left = (lengths[word] - at).astype(np.int32)
    at += start[word]
    symbols = _SYMBOLS[data]
    for last in range(2, SPAN):
        fits = np.flatnonzero(left > last)
        here, owner = at[fits], word[fits]
        outer = symbols[here] * 1024 + symbols[here + last]
        yield owner, [outer + symbols[here + middle] * 32 for middle in range(1, last)], DECAY ** (last + 1)


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of lower-cased UTF-8 text belong to letters, not to digits, punctuation or symbols."""
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    wide = np.flatnonzero(data >= 0xC2)
    first, second, third = (data[np.minimum(wide + k, len(data) - 1)] for k in range(3))
    # Signs beyond ASCII, by size in bytes: U+0080-00BF; U+2000-2BFF, U+3000-303F and U+FF00-FF20; pictographs from U+1F000 on.
    signs = {
        2: first == 0xC2,
        3: ((first == 0xE2) & (second < 0xB0)) | ((first == 0xE3) & (second == 0x80)) | ((first == 0xEF) & (second == 0xBC) & (third < 0xA1)),
        4: (first == 0xF0) & (second == 0x9F),
    }
    for size, found in signs.items():
        letter[(wide[found][:, None] + np.arange(size)).ravel()] = False
    return letter


def without_gaps(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(letters, starts, ends, texts) of the words that have other characters too, and of single letters in a row.

    What has no letter does not part a row.
    """
    letter = letter_bytes(words.data)
    letters = words.data[letter]
    place = np.zeros(len(letter) + 1, np.int32)
    np.cumsum(letter, out=place[1:])
    start, end, text = place[words.start], place[words.end], words.text_of
    size = end - start
    gapped = (size < words.end - words.start) & (size > 2)
    written = np.flatnonzero(size)
    single = size[written] == _CHARACTER_BYTES[letters[start[written]]]
    linked = single[1:] & single[:-1] & (text[written[1:]] == text[written[:-1]])
    edges = np.diff(np.concatenate(([0], linked.view(np.int8), [0])))
    first, last = written[np.flatnonzero(edges == 1)], written[np.flatnonzero(edges == -1)]
    start, end = np.concatenate((start[gapped], start[first])), np.concatenate((end[gapped], end[last]))
    ends = np.cumsum(end - start)
    starts = ends - (end - start)
    letters = letters[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - starts, end - start)]
    return letters, starts, ends, np.concatenate((text[gapped], text[first]))


def kernel_to(landmarks: np.ndarray, ceiling: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Kernel of each word (row) to each landmark; 0 where the word is unlike all of them."""
    n = len(start)
    # Without counting repeats, which only lengthen a word's vector, its length follows from its size.
    norm = sum(np.maximum(end - start - last, 0) * (last - 1) * DECAY ** (2 * last + 2) for last in range(2, SPAN))
    bound = np.zeros(n)
    for owner, codes, weight in _subsequences(data, start, end):
        bound += np.bincount(owner, sum(ceiling[c] for c in codes), n) * weight
    result = np.zeros((n, landmarks.shape[1]), np.float32)
    near = np.flatnonzero(bound >= FLOOR * np.sqrt(norm) + 1e-12)
    for some in np.array_split(near, len(near) // 4096 + 1):
        if not len(some):
            continue
        parts = [(owner, c, np.full(len(owner), weight)) for owner, codes, weight in _subsequences(data, start[some], end[some]) for c in codes]
        owner, codes, weight = (np.concatenate(x) for x in zip(*parts, strict=True))
        keys, slot = np.unique(owner.astype(np.int64) * _CODES + codes, return_inverse=True)
        amount = np.bincount(slot, weight).astype(np.float32)
        owner, codes = keys // _CODES, keys % _CODES
        firsts = np.flatnonzero(np.diff(owner, prepend=-1))
        length = np.sqrt(np.add.reduceat(amount**2, firsts))
        sums = np.zeros((len(firsts), landmarks.shape[1]), np.float32)
        for a, b in zip(range(0, len(firsts), 256), [*range(256, len(firsts), 256), len(firsts)], strict=True):
            first, last = firsts[a], firsts[b] if b < len(firsts) else len(owner)
            sums[a:b] = np.add.reduceat(landmarks[codes[first:last]] * amount[first:last, None], firsts[a:b] - first)
        values = sums / length[:, None]
        values[values.max(1) < FLOOR] = 0
        result[some[owner[firsts]]] = values
    return result


def landmark_table(words: Sequence[bytes]) -> np.ndarray:
    """Normalised subsequence weights: a row per code, a column per word."""
    table = np.zeros((_CODES, len(words)), np.float32)
    data = np.frombuffer(b"".join(words), np.uint8)
    end = np.cumsum([len(w) for w in words])
    for owner, codes, weight in _subsequences(data, end - [len(w) for w in words], end):
        for c in codes:
            np.add.at(table, (c, owner), weight)
    return table / np.maximum(np.sqrt((table**2).sum(0)), 1e-9)


def _explaining_words(toxic: list[set[bytes]], clean: Counter, n_clean: int) -> list[bytes]:
    """Words that between them occur in most toxic texts and hardly in clean ones, the most telling first."""
    penalty = 3 * len(toxic) / max(1, n_clean)
    # A word's gain only falls as texts are explained, so words without one at first are out for good.
    telling = {w for w, n in Counter(w for words in toxic for w in words).items() if n - penalty * clean[w] >= MIN_GAIN}
    # A text counts as explained once two of its words are chosen: one could stand there by chance.
    open_texts, chosen = [(words & telling, 2) for words in toxic], []
    while open_texts and len(chosen) < LANDMARKS:
        counts = Counter(w for words, _ in open_texts for w in words)
        gain, best = max(((n - penalty * clean[w], w) for w, n in counts.items()), default=(0, b""))
        if gain < MIN_GAIN:
            break
        chosen.append(best)
        open_texts = [(words - {best}, left - (best in words)) for words, left in open_texts if best not in words or left > 1]
    return chosen


def _separate(features: np.ndarray, signs: np.ndarray, costs: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps; the last is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    ridge = np.eye(len(weights))
    ridge[-1, -1] = 1e-3
    for step in range(steps):
        inside = signs * (x @ weights) < 1
        active, cost = x[inside], costs[inside, None]
        new = np.linalg.solve(ridge + active.T @ (active * cost), active.T @ (signs[inside] * costs[inside]))
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = (weights + new) / 2 if step > 10 else new
    return weights


def train(texts: Sequence[tuple[str, int]]) -> Model:
    """Learn from (text with A-Z lower-cased, 0 or 1). With one label only, all texts score its share."""
    texts = list(dict.fromkeys(texts))
    words = [set(w for w in text.encode().split() if len(w) > 2) for text, _ in texts]
    labels = np.array([label for _, label in texts], float)
    toxic = [w for w, (_, label) in zip(words, texts, strict=True) if label]
    clean = Counter(w for found, (_, label) in zip(words, texts, strict=True) if not label for w in found)
    chosen = _explaining_words(toxic, clean, len(texts) - len(toxic))
    if not chosen or not clean:
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
        return Model(np.zeros((_CODES, 1), np.float32), np.zeros(_CODES, np.float32), np.zeros(1), 0.0, 0.0, float(np.log(share / (1 - share))))
    landmarks = landmark_table(chosen)
    ceiling = landmarks.max(1)

    def kernels(of: Sequence[bytes]) -> np.ndarray:
        end = np.cumsum([len(w) for w in of])
        return kernel_to(landmarks, ceiling, np.frombuffer(b"".join(of), np.uint8), end - [len(w) for w in of], end)

    values, vectors = np.linalg.eigh(kernels(chosen).astype(float))
    kept = values > 1e-4
    root = vectors[:, kept] / np.sqrt(values[kept])
    # Clean words unlike every landmark are all the same point, so they enter once.
    others = set(clean)
    for _, data, bounds in byte_slices(pa.array([text for text, label in texts if not label], pa.string())):
        letters, start, end, _ = without_gaps(find_words(data, bounds, NON_SPACE))
        others.update(letters[a:b].tobytes() for a, b in zip(start, end, strict=True))
    others = sorted(others)
    against = [k[k.any(1)] for k in (kernels(others[i : i + 5_000]) for i in range(0, len(others), 5_000))]
    k = np.vstack([kernels(chosen), *against, np.zeros((1, len(chosen)))])
    signs = np.where(np.arange(len(k)) < len(chosen), 1.0, -1.0)
    del words, toxic, clean, others, against
    weights = _separate(k @ root, signs, np.where(signs > 0, 10.0, 1.0))
    model = Model(landmarks, ceiling, root @ weights[:-1], float(weights[-1]), 1.0, 0.0)
    scored = np.concatenate([text_decisions(pa.array([text for text, _ in texts[i : i + 100]], pa.string()), model) for i in range(0, len(texts), 100)])
    slope, offset = _probability_line(scored, labels)
    return model._replace(slope=slope, offset=offset)


def _probability_line(decisions: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the decision, held towards the machine's own border at 0."""
    x = np.stack([decisions, np.ones(len(decisions))], 1)
    at = np.array([2.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        pull = np.array([0.1 * (at[0] - 2), 10 * at[1]])
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag([0.1, 10.0]), x.T @ (p - labels) + pull)
        at = at - np.clip(step, -2, 2)
    return float(at[0]), float(at[1])


def text_decisions(texts: pa.StringArray, model: Model) -> np.ndarray:
    """The decision value of each text's most toxic word; the bias for a text without words."""
    out = []
    # Words seen in earlier slices, sorted by hash, and their values: each word is compared once.
    known, known_values = np.zeros(0, np.uint64), np.zeros(0)
    for _, data, bounds in byte_slices(texts):
        words = find_words(data, bounds, NON_SPACE)
        letters, *gapless, text = without_gaps(words)
        start, end = (np.concatenate((a, b + len(data))) for a, b in zip((words.start, words.end), gapless, strict=True))
        text = np.concatenate((words.text_of, text))
        data = np.concatenate((data, letters))
        hashes, first, same = np.unique(stretch_hashes(byte_sums(data), start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(known, hashes)
        seen = np.append(known, np.uint64(0))[at] == hashes
        seen &= at < len(known)
        values = np.append(known_values, 0.0)[at]
        new = first[~seen]
        values[~seen] = kernel_to(model.landmarks, model.ceiling, data, start[new], end[new]) @ model.weights
        known = np.insert(known, at[~seen], hashes[~seen])
        known_values = np.insert(known_values, at[~seen], values[~seen])
        decisions = np.full(len(bounds) - 1, float(model.bias))
        np.maximum.at(decisions, text, values[same] + model.bias)
        out.append(decisions)
    return np.concatenate(out) if out else np.zeros(0)


def _score(texts: pa.StringArray, model: tuple) -> list:
    model = Model(*model)
    score = 1 / (1 + np.exp(-np.clip(model.slope * text_decisions(texts, model) + model.offset, -30, 30)))
    return [score, (score >= 0.5).astype(np.int32)]


def _train_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = [pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(train(sorted(texts))))])], ["model"])


def fit(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> tuple:
    """A model of ``labels`` (id, 0 or 1), trained in one task on the texts of a bounded sample of them."""
    usable = labels.select(F.col(id).alias("id"), F.col(toxic).cast("int").alias("toxic")).dropna()
    sampled = F.broadcast(sample_per_label(usable, "toxic", "id", SAMPLE_TEXTS))
    texts = docs.select(F.col(id).alias("id"), F.translate(text, UPPER, LOWER).alias("text")).dropna().join(sampled, "id")
    fitted = texts.select("text", "toxic").repartition(1).mapInArrow(_train_task, "model binary").first()
    return pickle.loads(fitted[0]) if fitted else tuple(train([]))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", toxic: str = "toxic", keep: Sequence[str] | None = None
) -> DataFrame:
    """``keep`` (default: all columns) of every document with ``score`` (0 to 1) and ``predicted``.

    ``labels`` names documents by ``id`` and has a 0/1 column ``toxic``; those without
    a text or a label are left out. Null and empty texts score like a text without a
    toxic word. Without labels every text scores near 0. An empty table gives no
    rows. The new columns replace columns of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, id=id, text=text, toxic=toxic))
    return map_texts(docs, text, list(docs.columns if keep is None else keep), _SCORED, lambda t: _score(t, shared.value))


def drop_toxic(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those predicted toxic; columns and texts unchanged."""
    marked = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id).alias("id"), F.col(text).alias("text"))
    scored = score_toxicity(marked, labels.withColumnRenamed(id, "id"), id="id", keep=["doc"])
    return scored.where("predicted = 0").select("doc.*")
