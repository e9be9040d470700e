"""Benchmark decontamination: find training text that repeats passages of test items.

The items' word windows, normalised and hashed, form a set that every task gets
by broadcast. A task hashes each window of its documents, looks it up, compares
the words behind a hit, and marks the words covered. Documents are never
shuffled. When the items exceed ``ITEM_BYTES`` they are handled block by block,
each in a further pass over the documents. Every pass but the last is stored and
its windows are freed, so one block at a time is in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.llm.arrays import ALPHANUMERIC, Words, byte_slices, find_words, window_hashes, window_starts, word_hashes
from sentimill.llm.tables import map_texts
from sentimill.storage import stored

WINDOW = 13
# Item text broadcast in one pass, in characters; its window tables take about 30 times as much.
ITEM_BYTES = 1_000_000

_SPANS = "array<struct<start:int,end:int>>"
_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(_SPAN)),
])


def item_windows(items: Sequence[tuple[str, str]], window: int) -> dict:
    """By window length: the sorted window hashes, and per hash the words and the items behind it."""
    found: dict[int, dict[int, dict[bytes, set[str]]]] = {}
    for item, text in items:
        for _, data, bounds in byte_slices(pa.array([text], pa.string())):
            words = find_words(data, bounds, ALPHANUMERIC)
            length = min(window, len(words.start))
            if length:
                for at, value in enumerate(window_hashes(word_hashes(words), length)):
                    found.setdefault(length, {}).setdefault(int(value), {}).setdefault(joined(words, at, length), set()).add(item)
    return {length: (np.array(sorted(table), np.uint64), table) for length, table in sorted(found.items())}


def joined(words: Words, at: int, length: int) -> bytes:
    """The ``length`` words from ``at`` on, one space between them."""
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.start[at : at + length], words.end[at : at + length], strict=True))


def _search(texts: pa.StringArray, windows: dict) -> list:
    n_words, n_hit, items, spans = [], [], [], []
    for _, data, bounds in byte_slices(texts):
        words = find_words(data, bounds, ALPHANUMERIC)
        hashes = word_hashes(words)
        edges = np.zeros(len(hashes) + 1, np.int64)
        found: dict[int, set[str]] = {}
        for length, (known, table) in windows.items():
            values = window_hashes(hashes, length)
            slots = np.minimum(np.searchsorted(known, values), len(known) - 1)
            hits = np.flatnonzero(known[slots] == values)
            hits = hits[np.isin(hits, window_starts(words.offsets, length))] if len(hits) else hits
            for at in hits.tolist():
                if named := table[int(values[at])].get(joined(words, at, length)):
                    edges[at] += 1
                    edges[at + length] -= 1
                    found.setdefault(int(np.searchsorted(words.offsets, at, "right")) - 1, set()).update(named)
        covered = np.cumsum(edges[:-1]) > 0
        counts = np.diff(words.offsets)
        n_words += counts.tolist()
        for text, count in enumerate(counts.tolist()):
            if text not in found:
                n_hit.append(0)
                items.append([])
                spans.append([])
                continue
            first = words.offsets[text]
            inside = np.flatnonzero(np.diff(np.concatenate(([0], covered[first : first + count].view(np.int8), [0]))))
            n_hit.append(int((inside[1::2] - inside[::2]).sum()))
            items.append(sorted(found[text]))
            whole = data[bounds[text] : bounds[text + 1]]
            characters = np.concatenate(([0], np.cumsum((whole & 0xC0) != 0x80)))
            spans.append([
                {"start": int(characters[words.start[first + a] - bounds[text]]), "end": int(characters[words.end[first + b - 1] - bounds[text]])}
                for a, b in zip(inside[::2], inside[1::2], strict=True)
            ])
    return [n_words, n_hit, items, spans]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    keep: Sequence[str] | None = None,
    window: int = WINDOW,
    block: int = ITEM_BYTES,
) -> DataFrame:
    """``keep`` (default: all columns) of every document, with what it shares with the items.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    An item's windows are its runs of ``window`` words; a shorter item is one
    window. Added columns: ``n_words``; ``n_hit``, the words inside any occurrence
    of a window; ``items``, the ids of the items found; ``spans``, the covered
    stretches as character positions. They replace columns of the same name.

    A null or empty text has no words. Items without words or without an id match
    nothing; repeated items count once. An empty benchmark leaves all counts 0.
    """
    keep = list(docs.columns if keep is None else keep)
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block))
    found = None
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        windows = docs.sparkSession.sparkContext.broadcast(item_windows([tuple(r) for r in part], window))
        source = docs if found is None else found.withColumnsRenamed({n: f"{n}_before" for n in _FOUND.names})
        # Joining the hits of two passes reads the text, so it stays until the last one is joined.
        kept = [*keep, *([] if text in keep or blocks == 1 else [text])]
        before = [] if found is None else [f"{n}_before" for n in _FOUND.names]
        found = map_texts(source, text, [*kept, *before], _FOUND, lambda texts, w=windows: _search(texts, w.value))
        if before:
            found = _merged(found, text).drop(*before)
        if k < blocks - 1:
            found = stored(found, "contamination-pass")
            windows.destroy()
    return found.select(*[c for c in keep if c not in _FOUND.names], *_FOUND.names)


def _between(text: str, start: Column, end: Column) -> Column:
    """The text from one character position to another; empty if the second is not behind the first."""
    return F.substring(text, start + 1, end - start)


def _merged(df: DataFrame, text: str) -> DataFrame:
    """Hits of this pass joined with those of the passes before; words hit twice count once.

    Stretches without a word between them are one, as they are within a pass.
    """
    word = F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    ordered = F.array_sort(F.concat("spans", "spans_before"))
    union = F.aggregate(
        ordered,
        F.array().cast(_SPANS),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.regexp_count(_between(text, F.element_at(done, -1)["end"], s["start"]), word) == 0),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    inside = F.aggregate(
        F.col("spans"),
        F.lit(0).cast("long"),
        lambda n, s: n + F.regexp_count(_between(text, s["start"], s["end"]), word),
    )
    merged = df.withColumn("items", F.array_sort(F.array_union("items", "items_before"))).withColumn("spans", union)
    return merged.withColumn("n_hit", inside)


def is_contaminated(one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` with the found stretches cut out."""
    cut = F.aggregate(
        spans,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda s, x: F.struct(F.concat(s["done"], F.substring(text, s["at"] + 1, x["start"] - s["at"])).alias("done"), x["end"].alias("at")),
    )
    return F.concat(cut["done"], F.substring(text, cut["at"] + 1, F.length(text)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` without those whose words are to a twentieth or more test passages; columns and texts unchanged."""
    marked = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text).alias("text"))
    found = find_contamination(marked, benchmark, keep=["doc"])
    return found.where(~is_contaminated()).select("doc.*")
