"""How much the sources of a language differ in their words, and in which.

Each source's term counts are held in segment trees: a leaf is the count of one term,
an inner node the two halves of its stretch of terms. Nodes are hash-consed: equal
stretches of counts are one node, wherever they stand and whichever source they come
from. As most terms are missing from most sources, a few nodes stand for most of a
tree. Two sources are compared by walking down both trees at once and pricing each
pair of nodes only once, however often the pair occurs.

A language's terms are dealt over blocks, and each block has trees of its own, whose
prices add up. A task holds one block: a bounded number of terms times sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentimill.llm.arrays import byte_slices, find_words, numbered
from sentimill.llm.tables import PIECE_BYTES, pieces
from sentimill.storage import stored

# Letters A-Z and a-z and every character beyond ASCII.
_TERM_BYTES = np.zeros(256, bool)
_TERM_BYTES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Counts, terms times sources, that a block holds at most; a block has one term at least.
BLOCK_COUNTS = 1 << 20
PRECISION = 1_000_000_000


def count_terms(texts: pa.StringArray, groups: pa.StructArray) -> Iterator[pa.RecordBatch]:
    """Per group (lang, source): its terms with their occurrences and the texts that hold them."""
    keys = np.array([f"{len(g['lang'])} {g['lang']}{g['source']}" for g in groups.to_pylist()], object)
    _, example, group = np.unique(keys, return_index=True, return_inverse=True)
    for first, data, bounds in byte_slices(texts, PIECE_BYTES):
        words = find_words(data, bounds, _TERM_BYTES)
        number, vocabulary = numbered(words)
        width = max(1, len(vocabulary))
        in_text, counts = np.unique(words.text_of * width + number, return_counts=True)
        keys, entry = np.unique(group[first + in_text // width] * width + in_text % width, return_inverse=True)
        present = np.unique(group[first : first + len(bounds) - 1])
        offsets = pa.array(np.searchsorted(keys, np.append(present, len(example)) * width).astype(np.int32))
        columns = vocabulary.take(pa.array(keys % width)), pa.array(np.bincount(entry, counts, len(keys)).astype(np.int64)), pa.array(np.bincount(entry, minlength=len(keys)))
        lists = [pa.ListArray.from_arrays(offsets, c) for c in columns]
        named = groups.take(pa.array(example[present]))
        yield pa.RecordBatch.from_arrays([*named.flatten(), *lists], ["lang", "source", "term", "n", "docs"])


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hash-consed segment trees over the rows of ``counts``.

    Returns the distinct counts that the leaves stand for, the (left, right) children
    of every inner node by level from the leaves up, and each row's root. Row lengths
    are filled up to a power of two with leaf -1, which stands for no term.
    """
    values, leaves = np.unique(counts, return_inverse=True)
    size = 1 << max(0, counts.shape[1] - 1).bit_length()
    nodes = np.full((len(counts), size), -1)
    nodes[:, : counts.shape[1]] = leaves.reshape(counts.shape)
    levels = []
    while nodes.shape[1] > 1:
        known = int(nodes.max()) + 2
        pairs, nodes = np.unique((nodes[:, ::2] + 1) * known + nodes[:, 1::2] + 1, return_inverse=True)
        nodes = nodes.reshape(len(counts), -1)
        levels.append(np.stack([pairs // known - 1, pairs % known - 1], 1))
    return values, levels, nodes[:, 0]


def priced(levels: list[np.ndarray], root: int, others: np.ndarray, price) -> np.ndarray:
    """Price of one tree against each of ``others``: the sum of ``price(other, leaf, leaf)`` over their terms.

    Each pair of nodes is visited once per other tree.
    """
    other, a, b = np.arange(len(others)), np.full(len(others), root), others
    above = []
    for children in reversed(levels):
        left, right = (np.stack([other, children[a, side], children[b, side]]) for side in (0, 1))
        wide = int(max(left[1:].max(), right[1:].max())) + 2
        keys = np.concatenate([(o * wide + x + 1) * wide + y + 1 for o, x, y in (left, right)])
        pairs, back = np.unique(keys, return_inverse=True)
        above.append(back.reshape(2, -1))
        other, a, b = pairs // wide // wide, pairs // wide % wide - 1, pairs % wide - 1
    sums = np.where(a < 0, 0, price(other, a, b))
    for back in reversed(above):
        sums = sums[back].sum(0)
    return sums


def _shares(values: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed share of each count in ``total``, in billionths and at least 1, as whole numbers."""
    return np.array([1 + PRECISION * (int(c) + 1) // (total + terms) for c in values], np.int64)


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compare_block(table: pa.Table, top: int) -> pa.Table:
    """Partial prices of all pairs of sources in one block, and the ``top`` terms that set each source apart."""
    about = table.filter(pc.is_null(table["term"])).to_pylist()[0]
    sources, sizes = zip(*sorted((e["source"], e["n"]) for e in about["counts"]), strict=True)
    names = pa.array(sources, pa.string())
    table = table.filter(pc.is_valid(table["term"])).combine_chunks()
    parts = []
    if len(table):
        lists = table["counts"].combine_chunks()
        source, n = lists.flatten().flatten()
        counts = np.zeros((len(sources) + 1, len(table)), np.int64)
        counts[pc.index_in(source, names).to_numpy(), pc.list_parent_indices(lists).to_numpy()] = n.to_numpy()
        counts[-1] = counts.sum(0)
        by_name = np.argsort(pc.sort_indices(table["term"]).to_numpy())
        # The most frequent terms first: the rest is then absent from most sources at a stretch.
        order = np.lexsort((by_name, -counts[-1]))
        counts, by_name, terms = counts[:, order], by_name[order], table["term"].combine_chunks().take(pa.array(order))
        values, levels, roots = shared_trees(counts)
        shares = np.stack([_shares(values, total, about["terms"]) for total in (*sizes, sum(sizes))])
        whole = shares[-1, np.searchsorted(values, counts[-1])]
        for i in range(len(sources)):
            sums = priced(levels, roots[i], roots[:-1], lambda other, a, b: _excess(shares[i, a], shares[other, b]))
            parts.append((i, "pair", names, sums))
            own = shares[i, np.searchsorted(values, counts[i])]
            apart = np.flatnonzero((counts[i] > 0) & (own > whole))
            value = _excess(own[apart], whole[apart])
            first = np.lexsort((by_name[apart], -value))[:top]
            parts.append((i, "term", terms.take(pa.array(apart[first])), value[first]))
    else:
        parts = [(i, "pair", names, np.zeros(len(sources), np.int64)) for i in range(len(sources))]
    out = pa.concat_tables(
        pa.table({"lang": pa.repeat(about["lang"], len(v)), "source": pa.repeat(sources[i], len(v)), "part": pa.repeat(part, len(v)), "item": item, "value": v})
        for i, part, item, v in parts
    )
    return out.filter((pc.field("part") == "term") | (pc.field("source") != pc.field("item")))


def compare_sources(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 3, top: int = 200
) -> DataFrame:
    """lang, source, part, item, value and rank: how each source differs from the others of its language.

    Part ``pair`` has a row for each other source: the chi-square distance of their
    term shares, summed over all terms that ``min_docs`` documents of the language
    hold. Part ``term`` has the ``top`` terms that a source uses more than its language
    does. Shares are smoothed by one occurrence and counted in billionths, rounded
    down, so all figures are whole numbers. Terms are runs of letters with A-Z
    lower-cased. Null texts, languages and sources count as empty. A source without
    terms is compared like any other; a language of one source has no pairs. An
    empty table gives no rows; other columns are ignored.
    """

    def given(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield from count_terms(piece.column(1), piece.column(0))

    texts = docs.select(F.struct(given(lang).alias("lang"), given(source).alias("source")).alias("group"), given(text).alias("text"))
    found = texts.mapInArrow(run, "lang string, source string, term array<string>, n array<bigint>, docs array<bigint>")
    # A source without terms keeps a row without a term.
    counted = found.select("lang", "source", F.inline_outer(F.arrays_zip("term", "n", "docs")))
    counted = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    by_source = F.collect_list(F.struct("source", "n"))
    terms = counted.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), by_source.alias("counts"))
    terms = stored(terms.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")

    used = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = counted.select("lang", "source").distinct().join(used, ["lang", "source"], "left").fillna(0, "n")
    languages = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "n")).alias("counts"))
    languages = languages.join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").fillna(0, "terms")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") * (F.size("counts") + 1) / BLOCK_COUNTS)).cast("int")
    languages = stored(languages.withColumn("blocks", blocks), "languages")

    dealt = terms.join(languages.select("lang", "blocks"), "lang")
    dealt = dealt.select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "term", "counts", F.lit(None).cast("long").alias("terms"))
    about = languages.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(None).cast("string").alias("term"), "counts", "terms")
    schema = "lang string, source string, part string, item string, value bigint"
    compared = dealt.unionByName(about).groupBy("lang", "block").applyInArrow(lambda t: _compare_block(t, top), schema)
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), F.asc("item"))
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
