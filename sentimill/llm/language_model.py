"""Language-model scores of texts under a hidden Markov model of words.

Words are the tokens, closed by one end token per text. A text passes through
latent states; a state emits a word's *ending* (one of ``CLASSES`` hashed word
endings), and the ending emits the word by its smoothed frequency in the corpus::

    p(word | state) = p(ending | state) * p(word) / p(ending)

So the part that Baum-Welch learns has a fixed size and reaches every task, while
word frequencies, which grow with the corpus, stay distributed. A text's score is
then its plain frequency score plus what the states add, computed by the scaled
forward recursion over the whole text.

* Word counts: each task counts its words, a shuffle sums them.
* Baum-Welch: each task runs forward and backward over its texts, in stretches of
  ``STRETCH`` tokens that overlap by one, and sends expected counts, one row per
  ending. All training texts take part in each of ``PASSES`` passes. They start from
  a model of about ``SAMPLE_TEXTS`` excerpts of ``SAMPLE_TOKENS`` tokens, 6 MB at most.
* Scores: words seen at least once in 2**20 tokens, at most a million, are looked
  up in the task; all rarer ones are joined to the counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.llm.arrays import NON_SPACE, byte_slices, byte_sums, find_words, stretch_hashes
from sentimill.llm.tables import map_texts, pieces
from sentimill.storage import stored

STATES = 8
CLASSES = 2048
STRETCH = 32
PASSES = 3
SAMPLE_TEXTS, SAMPLE_TOKENS, SAMPLE_PASSES = 1500, 1024, 25

# The end token: its own ending, and a hash no word is likely to have.
END, END_HASH = CLASSES, np.uint64(0x0123456789ABCDEF)

_COUNTED = "word long, ending int, n long"
_EXPECTED = ", ".join(["part int", *[f"s{k} double" for k in range(STATES)]])
_CODED = T.StructType([T.StructField("codes", T.BinaryType())])
_PARTS = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("gained", T.DoubleType()),
    T.StructField("common", T.DoubleType()),
    T.StructField("n_common", T.LongType()),
    T.StructField("rare", T.ArrayType(T.LongType())),
])


def tokens(texts: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word hashes, word endings, text bounds) per slice of texts; every text ends with the end token."""
    for _, data, bounds in byte_slices(texts):
        words = find_words(data, bounds, NON_SPACE)
        sums = byte_sums(data)
        hashes = stretch_hashes(sums, words.start, words.end)
        endings = stretch_hashes(sums, np.maximum(words.start, words.end - 3), words.end) % np.uint64(CLASSES)
        at = words.offsets[1:]
        yield np.insert(hashes, at, END_HASH), np.insert(endings.astype(np.uint16), at, END), words.offsets + np.arange(len(words.offsets))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            parts = list(tokens(piece.column(0).fill_null("")))
            hashes, endings = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
            words, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings[first].astype(np.int32)), pa.array(n)], ["word", "ending", "n"])


def expected_counts(stretches: np.ndarray, opening: np.ndarray, model: tuple) -> np.ndarray:
    """Baum-Welch counts of rows of tokens, padded with END + 1: endings by state, then transitions, then starts.

    ``opening`` marks the rows that begin a text. The others begin with the last
    token of the row before, in a state as frequent as it is in the long run; only
    the step from that token on is counted.
    """
    start, move, emit = model
    usual = np.linalg.matrix_power(move.astype(np.float64), 64).mean(0).astype(move.dtype)
    padded = np.vstack([emit, np.ones((1, STATES), np.float32)])
    seen = [padded[column] for column in stretches.T]
    forward, scales = [], []
    state = np.where(opening[:, None], start, usual) * seen[0]
    for t in range(len(seen)):
        if t:
            state = (state @ move) * seen[t]
        scale = state.sum(1, keepdims=True)
        state = state / scale
        forward.append(state)
        scales.append(scale)
    totals = np.zeros((END + 2 + STATES + 1, STATES))
    backward = np.ones_like(state)
    real = stretches <= END
    for t in range(len(seen) - 1, -1, -1):
        counted = real[:, t] if t else opening
        posterior = (forward[t] * backward)[counted]
        codes = stretches[counted, t]
        for k in range(STATES):
            totals[: END + 1, k] += np.bincount(codes, posterior[:, k], END + 1)
        ahead = seen[t] * backward / scales[t]
        if t:
            totals[END + 2 : END + 2 + STATES] += move * (forward[t - 1][real[:, t]].T @ ahead[real[:, t]])
            backward = ahead @ move.T
        else:
            totals[-1] += posterior.sum(0)
    return totals


def in_stretches(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' tokens in rows of ``STRETCH`` that overlap by one, the last of each text padded; and which rows begin a text."""
    step = STRETCH - 1
    rows = np.maximum(1, -(-(np.diff(bounds) - 1) // step))
    text = np.repeat(np.arange(len(rows)), rows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
    at = (bounds[:-1][text] + number * step)[:, None] + np.arange(STRETCH)
    return np.where(at < bounds[1:][text][:, None], codes[np.minimum(at, len(codes) - 1)], END + 1), number == 0


def updated(totals: np.ndarray) -> tuple:
    """The model that the expected counts speak for, lightly smoothed."""
    emit = totals[: END + 1] + 1e-3
    move = totals[END + 2 : END + 2 + STATES] + 1e-3
    start = totals[-1] + 1e-3
    return tuple(x.astype(np.float32) for x in (start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0)))


def _blocks(codes: list[bytes], size: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stretches of coded texts, about ``size`` tokens at a time."""
    part, total = [], 0
    for k, code in enumerate(codes):
        part.append(np.frombuffer(code, np.uint16))
        total += len(part[-1])
        if total >= size or k == len(codes) - 1:
            yield in_stretches(np.concatenate(part).astype(np.int64), np.concatenate(([0], np.cumsum([len(p) for p in part]))))
            part, total = [], 0


def first_model(codes: list[bytes]) -> tuple:
    """Baum-Welch on a sample, from states that differ by chance and rarely change."""
    rng = np.random.default_rng(5)
    emit = rng.uniform(0.5, 1.5, (END + 1, STATES))
    for block, _ in _blocks(codes):
        emit *= 1 + np.bincount(block[block <= END], minlength=END + 1)[:, None]
    move = np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
    model = tuple(x.astype(np.float32) for x in (np.full(STATES, 1 / STATES), move, emit / emit.sum(0)))
    for _ in range(SAMPLE_PASSES if codes else 0):
        model = updated(sum(expected_counts(*block, model) for block in _blocks(codes)))
    return model


def forward_scores(codes: np.ndarray, bounds: np.ndarray, model: tuple, endings: np.ndarray) -> np.ndarray:
    """log10 of each text's likelihood under the states, relative to its endings' plain frequencies."""
    start, move, emit = model
    relative = emit / endings[:, None]
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first = bounds[:-1][order]
    going = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
    total = np.zeros(len(order))
    state = np.repeat(start[None, :], len(order), 0)
    for step, n in enumerate(going.tolist()):
        state = state[:n] if step == 0 else state[:n] @ move
        state = state * relative[codes[first[:n] + step]]
        scale = state.sum(1)
        total[:n] += np.log10(scale)
        state /= scale[:, None]
    scores = np.zeros(len(order))
    scores[order] = total
    return scores


def _score_parts(texts: pa.StringArray, shared: tuple) -> list:
    words, logs, model, endings = shared
    parts = list(tokens(texts))
    hashes = np.concatenate([p[0] for p in parts])
    codes = np.concatenate([p[1] for p in parts])
    lengths = np.concatenate([np.diff(p[2]) for p in parts])
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    slot = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    common = words[slot] == hashes
    text = np.repeat(np.arange(len(lengths)), lengths)
    rare_bounds = np.concatenate(([0], np.cumsum(~common)))[bounds].astype(np.int32)
    return [
        lengths,
        forward_scores(codes, bounds, model, endings),
        np.bincount(text[common], logs[slot[common]], len(lengths)),
        np.bincount(text[common], minlength=len(lengths)),
        pa.ListArray.from_arrays(rare_bounds, pa.array(hashes[~common].view(np.int64))),
    ]


def score_texts(docs: DataFrame, training: Column, *, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) of every document with the model's log10 probability of its text.

    Learns from the rows where ``training`` holds. Words are runs of anything but
    white space, A-Z lower-cased, and are told apart by 64-bit hashes; a null text is
    an empty one, which is its end token alone. Added columns: ``n_tokens``;
    ``n_known``, tokens seen in training; ``train_tokens``; ``base_score``, from
    smoothed word frequencies alone; ``score``. They replace columns of the same
    name. Without training rows no word is known and both scores are 0.
    """
    keep = list(docs.columns if keep is None else keep)
    spark = docs.sparkSession
    learned = docs.where(training)
    counts = learned.select(F.col(text).cast("string")).mapInArrow(_count_words, _COUNTED)
    counts = stored(counts.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    groups = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    n_all, n_words = sum(g["n"] for g in groups), sum(g["words"] for g in groups)
    whole = n_all + 0.5 * (n_words + 1)
    # An ending stands for its known words and one unknown one.
    endings = np.full(END + 1, 0.5 / whole)
    for g in groups:
        endings[g["ending"]] += (g["n"] + 0.5 * g["words"]) / whole

    coded = stored(map_texts(learned, text, [], _CODED, _codes), "coded-texts")
    n_texts = coded.count()
    draw = F.pmod(F.xxhash64("codes"), F.lit(1_000_003)) < F.lit(1_000_003 * SAMPLE_TEXTS // max(1, n_texts))
    # Two bytes hold a token.
    places = F.greatest(F.lit(1), F.length("codes") / 2 - (SAMPLE_TOKENS - 1)).cast("long")
    first = (1 + 2 * F.pmod(F.xxhash64("codes", F.lit("excerpt")), places)).cast("int")
    excerpts = coded.where(draw).select(F.substring("codes", first, F.lit(2 * SAMPLE_TOKENS))).distinct()
    model = first_model(sorted(bytes(r[0]) for r in excerpts.limit(2 * SAMPLE_TEXTS).collect()))
    for _ in range(PASSES if n_texts else 0):
        model = _passed(coded, model)

    table = counts.where(F.col("n") * (1 << 20) >= n_all).select("word", "n").toArrow()
    words = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    logs = np.log10((table.column("n").to_numpy()[order] + 0.5) / whole) if n_all else np.zeros(0)
    words = words[order] if n_all else np.zeros(0, np.uint64)
    if not len(words):
        words, logs = np.zeros(1, np.uint64), np.zeros(1)
    shared = spark.sparkContext.broadcast((words, logs, model, endings.astype(np.float32)))
    kept = [c for c in keep if c not in ("n_tokens", "n_known", "train_tokens", "base_score", "score")]
    source = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(kept)], F.col(text).alias("text"))
    scored = map_texts(source, "text", [f"k{i}" for i in range(len(kept))], _PARTS, lambda t: _score_parts(t, shared.value))
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")

    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / whole)).alias("uncommon"), F.count("n").alias("n_uncommon"))
    base = F.col("common") + F.coalesce("uncommon", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        *[F.col(f"k{i}").alias(c) for i, c in enumerate(kept)],
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_uncommon", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gained")).alias("score"),
    )


def _codes(texts: pa.StringArray) -> list:
    return [[codes[a:b].tobytes() for _, codes, bounds in tokens(texts) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]]


def _passed(coded: DataFrame, model: tuple) -> tuple:
    """One Baum-Welch pass over all coded texts."""
    shared = coded.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((END + 2 + STATES + 1, STATES))
        for batch in batches:
            for block in _blocks(batch.column(0).to_pylist()):
                totals += expected_counts(*block, shared.value)
        columns = [pa.array(np.arange(len(totals), dtype=np.int32)), *[pa.array(np.ascontiguousarray(totals[:, k])) for k in range(STATES)]]
        yield pa.RecordBatch.from_arrays(columns, ["part", *[f"s{k}" for k in range(STATES)]])

    rows = coded.mapInArrow(expect, _EXPECTED).groupBy("part").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)]).collect()
    totals = np.zeros((END + 2 + STATES + 1, STATES))
    for row in rows:
        totals[row[0]] = row[1:]
    return updated(totals)
