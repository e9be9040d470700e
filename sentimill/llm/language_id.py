"""Language identification by cross-parsing: how few known phrases a text needs.

A suffix automaton holds every substring of a language's sample. Reading a text,
it follows the longest match; where none goes on, a phrase ends and the next
begins. Text in the sample's language has long phrases, so the language with the
fewest phrases wins. Each phrase points into the sample and so costs the
logarithm of its length, which turns phrase counts into probabilities.

Texts are parsed side by side, one letter of each per step. Beyond ``STRETCH``
bytes a text is parsed in stretches, each of which adds at most one phrase.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.llm.arrays import byte_slices
from sentimill.llm.sampling import sample_per_label
from sentimill.llm.tables import map_texts

# Letters of labelled text per language, taken in pieces from that many documents.
SAMPLE_LETTERS, SAMPLE_DOCUMENTS = 40_000, 200
# Bound on the parsing table that every task gets; with very many languages each has a smaller sample.
TABLE_BYTES = 512 << 20
STRETCH = 4096
UNKNOWN = "und"

_PREDICTED = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

# Bytes of lower-case letters and of non-ASCII characters stand for themselves; all else parts words.
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[97:123] = True
_IS_LETTER[128:] = True


def letters_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' letters with one space before each word, and their new bounds."""
    letter = _IS_LETTER[data]
    starts = np.zeros(len(data), bool)
    starts[1:] = letter[1:] & ~letter[:-1]
    kept = letter.copy()
    kept[:-1] |= starts[1:]
    return np.where(letter, data, 32).astype(np.uint8)[kept], np.concatenate(([0], np.cumsum(kept)))[bounds]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    return moves


def parsing_table(samples: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbol of each byte, start state per sample, next states by state and symbol).

    A state is the offset of its row. A negative entry ends a phrase; its complement
    is the state after the first symbol of the next one.
    """
    used = sorted(set(b"".join(samples)))
    symbols = np.full(256, len(used), np.int32)
    symbols[used] = np.arange(len(used))
    width = len(used) + 1
    starts, rows = [], 0
    tables = []
    for sample in samples:
        moves = suffix_automaton(sample)
        starts.append(rows * width)
        table = np.full((len(moves), width), -1, np.int64)
        for state, following in enumerate(moves):
            for symbol, target in following.items():
                table[state, symbols[symbol]] = target
        table = np.where(table >= 0, (table + rows) * width, -1)
        restart = np.where(table[0] >= 0, table[0], starts[-1])
        tables.append(np.where(table >= 0, table, ~restart[None, :]))
        rows += len(moves)
    return symbols, np.array(starts, np.int32), np.concatenate(tables).astype(np.int32).ravel()


def count_phrases(data: np.ndarray, bounds: np.ndarray, tables: tuple) -> np.ndarray:
    """Phrases that each text (column) needs by each sample (row)."""
    symbols, starts, moves = tables
    coded = symbols[data]
    lengths = np.diff(bounds)
    pieces = -(-lengths // STRETCH)
    text = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = bounds[:-1][text] + number * STRETCH
    size = np.minimum(STRETCH, bounds[1:][text] - first)
    order = np.argsort(-size, kind="stable")
    text, first, size = text[order], first[order], size[order]
    going = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), "right")
    state = np.repeat(starts[:, None], len(text), 1)
    # The phrase a stretch ends in counts as well.
    phrases = np.ones((len(starts), len(text)), np.int32)
    for step, n in enumerate(going.tolist()):
        moved = moves[state[:, :n] + coded[first[:n] + step]]
        ended = moved >> 31
        state[:, :n] = moved ^ ended
        phrases[:, :n] -= ended
    return np.stack([np.bincount(text, row, len(lengths)) for row in phrases])


def _predict(texts: pa.StringArray, languages: list[str], tables: tuple, cost: float) -> list:
    named, scores = [], []
    for _, data, bounds in byte_slices(texts):
        counts = count_phrases(*letters_of(data, bounds), tables)
        best = counts.argmin(0)
        weights = np.exp(-cost * (counts - counts.min(0)))
        named += [languages[k] for k in best]
        scores += (1 / weights.sum(0)).tolist()
    return [named, scores]


def identify_language(
    docs: DataFrame, labelled: DataFrame, *, text: str = "text", lang: str = "lang", keep: Sequence[str] | None = None
) -> DataFrame:
    """``keep`` (default: all columns) of every document with ``lang_pred`` and ``score``.

    Learns from the rows of ``labelled`` that have a text and a language, of which
    it takes a bounded sample, an equal share of each piece drawn; ties go to the first language by name. ``score`` is
    the language's probability among those learned. A null text or one without a
    letter gets ``und`` and 0, as does every text when nothing is labelled. The new
    columns replace columns of the same name.
    """
    keep = list(docs.columns if keep is None else keep)
    rows = labelled.select(F.col(lang).alias("lang"), F.lower(text).alias("text")).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    piece = -(-SAMPLE_LETTERS // SAMPLE_DOCUMENTS)
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - 2 * piece) / 2)).cast("int")
    sampled = sample_per_label(rows.select("lang", F.substring("text", middle, F.lit(2 * piece)).alias("piece")), "lang", "piece", SAMPLE_DOCUMENTS)
    by_language: dict[str, list[bytes]] = {}
    for row in sorted(sampled.distinct().collect()):
        data = np.frombuffer(row["piece"].encode(), np.uint8)
        by_language.setdefault(row["lang"], []).append(letters_of(data, np.array([0, len(data)]))[0].tobytes())
    languages = sorted(by_language)
    columns = [c for c in keep if c not in _PREDICTED.names]
    if not languages:
        return docs.select(*columns, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    # A letter makes at most two states, each with four bytes per symbol.
    symbols = len(set().union(*(part for parts in by_language.values() for part in parts))) + 2
    room = min(SAMPLE_LETTERS, TABLE_BYTES // (8 * symbols * len(languages)))
    samples = [b" ".join(part[: -(-room // len(parts)) - 1] for part in parts) for _, parts in sorted(by_language.items())]
    shared = docs.sparkSession.sparkContext.broadcast(parsing_table(samples))
    cost = math.log(max(2, max(map(len, samples))))
    source = docs.select(*columns, F.lower(text).alias("_lowered"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_written"))
    found = map_texts(source, "_lowered", [*columns, "_written"], _PREDICTED, lambda t: _predict(t, languages, shared.value, cost))
    return found.select(
        *columns,
        F.when(F.col("_written"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_written"), F.col("score")).otherwise(0.0).alias("score"),
    )
