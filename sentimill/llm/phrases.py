"""Phrases of two to four words that stand together more often than their parts suggest.

A prefix of one to three words keys a *stripe*: a counter of the words that follow
it. Tasks build the stripes of the text they read and Spark adds them up entry by
entry, before the shuffle and after it, so that even a prefix of a third of all text
meets in no single task. The merged stripes hold all that mining needs: an entry is
the count of a phrase, a stripe's sum the count of its prefix, and its largest entry
tells whether one longer phrase accounts for the prefix.

Stripes would be huge if they named every rare follower. So phrases are first counted
by hash, one pass for each length, following only phrases whose parts were frequent in
the pass before. Frequent hashes set bits in a table of fixed size. A collision may
let a rare phrase pass for a frequent one, which costs work but changes no count, and
never the reverse: the stripes count words, not hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentimill.llm.arrays import byte_slices, find_words, mix, numbered, word_hashes
from sentimill.llm.tables import pieces
from sentimill.storage import stored

# Words end at spaces and tabs; phrases do not reach over punctuation or line ends.
_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD_BYTES = ~_PIECE_ENDS
_WORD_BYTES[[0x20, 0x09]] = False

# Bytes of the table of frequent phrases, whatever the number of phrases.
TABLE_BYTES = 1 << 23
MAX_WORDS = 4
# Bytes of text handled at once.
SLICE_BYTES = 4 << 20
NO_LANGUAGE = "und"
# Groups in which each language's phrases are ranked first, so that no task sorts them all.
RANKING_PARTS = 64

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Slice:
    """Words of some texts, and where marked phrases of growing length start."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, languages: np.ndarray, frequent: np.ndarray):
        self.words = find_words(data, bounds, _WORD_BYTES)
        self.frequent = frequent
        text = self.words.text_of
        piece = np.searchsorted(np.flatnonzero(_PIECE_ENDS[data]), self.words.start)
        # Whether the next word continues the piece of this one.
        self.goes_on = np.append((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), False)[: len(text)]
        self.of_word = word_hashes(self.words)
        self.size, self.marked = 1, np.ones(len(text), bool)
        self.hashes = mix(languages[text] + self.of_word)

    def grow(self) -> np.ndarray:
        """Hashes of the phrases one word longer that hold only marked ones; their starts are marked if they are."""
        self.marked = self.goes_on & self.marked & np.append(self.marked[1:], False)[: len(self.marked)]
        at = np.flatnonzero(self.marked)
        found = mix(self.hashes[at] * _FACTOR + self.of_word[at + self.size])
        self.hashes[at] = found
        self.size += 1
        cell = found % np.uint64(8 * TABLE_BYTES)
        self.marked[at] = (self.frequent[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def slices(batch: pa.RecordBatch, frequent: np.ndarray) -> Iterator[tuple[Slice, pa.StringArray, np.ndarray]]:
    """The texts of a batch (lang, text), with their distinct languages and each word's language."""
    for part in pieces(batch):
        lang = part.column(0).dictionary_encode()
        names, of_text = lang.dictionary, lang.indices.to_numpy()
        seeds = mix(np.array([crc32(name.encode()) for name in names.to_pylist()], np.uint64))
        for first, data, bounds in byte_slices(part.column(1), SLICE_BYTES):
            here = of_text[first : first + len(bounds) - 1]
            found = Slice(data, bounds, seeds[here], frequent)
            if len(found.marked):
                yield found, names, here[found.words.text_of]


def stripes(found: Slice, names: pa.StringArray, spoken: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counters (lang, prefix, next, n) of what follows the prefixes of each length.

    Where the piece ends or no marked phrase goes on, the prefix counts under the
    empty word, so that a stripe's sum is the prefix's count.
    """
    number, vocabulary = numbered(found.words)
    none, wide = len(vocabulary), len(vocabulary) + 1
    listed = pa.concat_arrays([vocabulary, pa.array([""], pa.string())])
    # A prefix is numbered by the number of its shorter prefix, in the end its language, and its last word.
    prefix, shorter = spoken.astype(np.int64), {}
    for size in range(1, MAX_WORDS):
        at = np.flatnonzero(found.marked)
        prefix[at] = prefix[at] * wide + number[at + size - 1]
        if size > 1:
            shorter[size], prefix[at] = np.unique(prefix[at], return_inverse=True)
        found.grow()
        following = np.where(found.marked[at], number[np.minimum(at + size, len(number) - 1)], none)
        keys, counts = np.unique(prefix[at] * wide + following, return_counts=True)
        starts = np.flatnonzero(np.diff(keys // wide, prepend=-1))
        of, words = keys[starts] // wide, []
        for k in range(size, 0, -1):
            of = shorter[k][of] if k > 1 else of
            words.insert(0, vocabulary.take(pa.array(of % wide)))
            of = of // wide
        offsets = pa.array(np.append(starts, len(keys)).astype(np.int32))
        counters = [pa.ListArray.from_arrays(offsets, v) for v in (listed.take(pa.array(keys % wide)), pa.array(counts))]
        columns = [names.take(pa.array(of)), pc.binary_join_element_wise(*words, " "), *counters]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "next", "n"])


def mark_frequent(docs: DataFrame, size: int, frequent: np.ndarray, min_count: int) -> np.ndarray:
    """``frequent`` with bits for the phrases of ``size`` words seen ``min_count`` times; no more than the table reaches the driver."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, _, _ in slices(batch, shared.value):
                while found.size < size:
                    hashes = found.grow()
                columns = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "n"])

    seen = docs.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    # The remainder by a power of two is the same for signed and unsigned numbers.
    bit = F.col("hash").bitwiseAND(8 * TABLE_BYTES - 1)
    cells = seen.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(hash & 63 AS int))")).alias("bits")).toArrow()
    table = frequent.copy().view(np.int64)
    table[cells["cell"].to_numpy()] |= cells["bits"].to_numpy()
    shared.destroy()
    return table.view(np.uint8)


def merged_stripes(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, prefix, next, n) over all of ``docs`` (lang, text); followers seen less than ``min_count`` times count under the empty word."""
    frequent = np.zeros(TABLE_BYTES, np.uint8)
    for size in range(2, MAX_WORDS + 1):
        frequent = mark_frequent(docs, size, frequent, min_count)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in slices(batch, shared.value):
                yield from stripes(*found)

    built = docs.mapInArrow(run, "lang string, prefix string, next array<string>, n array<bigint>")
    entries = built.select("lang", "prefix", F.inline(F.arrays_zip("next", "n")))
    entries = entries.groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n"))
    followed = F.when(F.col("n") >= min_count, F.col("next")).otherwise("")
    return stored(entries.groupBy("lang", "prefix", followed.alias("next")).agg(F.sum("n").alias("n")), "stripes")


def mine_phrases(docs: DataFrame, *, text: str = "text", lang: str = "lang", min_count: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts it falls into at its weakest
    cut, and ``n`` all words of the language. The score, 2,000,000 a / (l + r) rounded
    down, is a million for words that never occur apart. Phrases rarer than
    ``min_count`` are left out, and so are those that stand inside one longer phrase in
    ``covered`` of 100 cases. A-Z are lower-cased. Null texts have no words; a null
    language is ``und``. Equal scores are ordered by count, then by phrase. An empty
    table gives no rows; other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    merged = merged_stripes(docs, min_count)
    totals = merged.where(~F.contains("prefix", F.lit(" "))).groupBy("lang").agg(F.sum("n").alias("n"))

    # Each prefix with its count and its most frequent continuation.
    continued = F.max(F.when(F.col("next") != "", F.col("n")))
    parts = merged.groupBy("lang", "prefix").agg(F.sum("n").alias("count"), continued.alias("longer"))
    parts = stored(parts.where(F.col("count") >= min_count), "phrase-parts")
    phrases = merged.where("next <> ''").select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.col("n").alias("a"))
    phrases = stored(phrases.withColumn("size", F.size(F.split("phrase", " "))), "phrases")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - size)")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("prefix").alias(side), F.col("count").alias(count)), ["lang", side])
    score = F.expr("(2000000 * CAST(a AS decimal(20, 0))) DIV (l + r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest.alias("weakest")).select("lang", "phrase", "a", "weakest.*").drop("cut")

    after_first = F.expr("substring_index(phrase, ' ', 1 - size)")
    ending = phrases.where("size > 2").groupBy("lang", after_first.alias("phrase")).agg(F.max("a").alias("longer"))
    beginning = parts.select("lang", F.col("prefix").alias("phrase"), "longer")
    longest = ending.unionByName(beginning).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(longest.where("longer IS NOT NULL"), ["lang", "phrase"], "left")
    free = free.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).drop("longer")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))
    best = free.withColumn("rank", F.row_number().over(part.orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
