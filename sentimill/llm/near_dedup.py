"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes a set of hashed word shingles, and 140 minima of it. Bands
   of five minima give 28 bucket keys; of every minimum only the two low bits are
   kept, packed into five integers.
2. Documents of equal sets form a class and go on as one.
3. Classes that share a bucket are joined to the smallest of it, never to each
   other. The components of that graph hold every pair that shares a bucket.
4. Within a component, packed signatures are compared by counting equal bits,
   corrected for minima that agree in two bits by chance. Large components are cut
   into blocks, and each pair of blocks is a task of its own.
5. Texts are fetched only for classes that may reach the threshold with another of
   their pair of blocks, and compared on the full sets. Only a spanning forest of
   the links found leaves a task.

Two sets of similarity 0.85 share no bucket with a probability of 1e-7, two of
0.8 with one of 2e-5. The bit estimate lets through all that lies less than
``MARGIN``, seven standard deviations, below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.llm.arrays import NON_SPACE, byte_slices, find_words, mix, window_hashes, word_hashes
from sentimill.llm.components import connected_components
from sentimill.llm.tables import located, map_texts, small_side, unused
from sentimill.storage import stored

BANDS, ROWS = 28, 5
MARGIN = 0.25
# Classes per block, and their shingles; a task holds at most two blocks of texts.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 20
# Shingles compared at once, as columns of a matrix.
COLUMNS = 4096

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)

_SIGNATURE = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_a", T.LongType()),
    T.StructField("set_b", T.LongType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
    T.StructField("bits", T.ArrayType(T.LongType())),
])


def shingle_sets(texts: pa.StringArray, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words; of all its words if it has fewer."""
    for _, data, bounds in byte_slices(texts):
        words = find_words(data, bounds, NON_SPACE)
        hashes = word_hashes(words)
        windows = window_hashes(hashes, size)
        for first, last in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
            if last - first >= size:
                yield np.unique(windows[first : last - size + 1])
            else:
                yield window_hashes(hashes[first:last], last - first) if last > first else hashes[:0]


def _signatures(texts: pa.StringArray, size: int) -> list:
    sets = list(shingle_sets(texts, size))
    counts = np.array([len(s) for s in sets])
    out = {"n": counts, "a": np.zeros(len(sets), np.uint64), "b": np.zeros(len(sets), np.uint64)}
    minima = np.zeros((len(sets), BANDS * ROWS), np.uint32)
    full = np.flatnonzero(counts)
    # Some hundred thousand shingles at a time stay in the processor's cache.
    for part in np.array_split(full, max(1, int(counts.sum()) >> 17)) if len(full) else []:
        if len(part):
            values = np.concatenate([sets[i] for i in part])
            starts = np.concatenate(([0], np.cumsum(counts[part])[:-1]))
            out["a"][part] = np.add.reduceat(mix(values), starts)
            out["b"][part] = np.add.reduceat(mix(values ^ np.uint64(0x5DEECE66D)), starts)
            short = (values >> np.uint64(32)).astype(np.uint32)
            for k in range(BANDS * ROWS):
                minima[part, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], starts)
    wide = minima.astype(np.uint64)
    bands = np.arange(BANDS, dtype=np.uint64)[None, :]
    for k in range(ROWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + wide[:, k::ROWS])
    low = np.zeros((len(sets), -(-BANDS * ROWS // 32)), np.uint64)
    for k in range(BANDS * ROWS):
        low[:, k // 32] |= (wide[:, k] & np.uint64(3)) << np.uint64(2 * (k % 32))
    return [counts, out["a"].view(np.int64), out["b"].view(np.int64), _rows(bands), _rows(low)]


def _rows(matrix: np.ndarray) -> pa.Array:
    """A list array with one list per row of an unsigned matrix."""
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(bounds, pa.array(np.ascontiguousarray(matrix).view(np.int64).ravel()))


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of every row of ``left`` to every row of ``right``, from packed two-bit minima."""
    differ = np.zeros((len(left), len(right)), np.uint16)
    for k in range(left.shape[1]):
        unequal = left[:, None, k] ^ right[None, :, k]
        differ += np.bitwise_count((unequal | (unequal >> np.uint64(1))) & np.uint64(0x5555555555555555))
    by_chance = 0.25
    return (1 - differ / (BANDS * ROWS) - by_chance) / (1 - by_chance)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    values, codes, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one set only is in no intersection.
    columns = np.cumsum(seen > 1) - 1
    kept = (seen > 1)[codes]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[kept]
    column = columns[codes][kept]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        total += part @ part.T
    return total.astype(np.float64)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of a graph given as a symmetric matrix."""
    left = np.ones(len(linked), bool)
    edges = []
    while left.any():
        front = [int(np.flatnonzero(left)[0])]
        left[front[0]] = False
        while front:
            at = front.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            edges += [(at, int(x)) for x in new]
            front += new.tolist()
    return edges


def _maybe_linked(table: pa.Table, percent: int) -> np.ndarray:
    """Which rows of one pair of blocks their signatures do not tell apart, as a symmetric matrix.

    Rows of the same block are compared only where the block is paired with itself.
    """
    bits = pc.list_flatten(table.column("bits")).to_numpy().reshape(table.num_rows, -1).view(np.uint64)
    near = estimated_similarity(bits, bits) >= percent / 100 - MARGIN
    if table.column("low")[0] != table.column("high")[0]:
        own = table.column("own").to_numpy()
        near &= own[:, None] != own[None, :]
    np.fill_diagonal(near, False)
    return near


def _candidates(table: pa.Table, percent: int) -> pa.Table:
    """The rows of one pair of blocks that may be linked to another."""
    return table.filter(pa.array(_maybe_linked(table, percent).any(1)))


def _links(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Spanning links of one pair of blocks."""
    nodes = table.column("node")
    near = _maybe_linked(table, percent)
    rows = np.flatnonzero(near.any(1))
    edges = []
    if len(rows):
        texts = table.column("text").take(pa.array(rows)).combine_chunks().fill_null("")
        sets = list(shingle_sets(texts, size))
        common = _common(sets)
        counts = np.array([len(s) for s in sets], np.float64)
        linked = (100 + percent) * common >= percent * (counts[:, None] + counts[None, :])
        edges = _forest(linked & near[np.ix_(rows, rows)])
    a, b = (pa.array([rows[e[k]] for e in edges], pa.int64()) for k in (0, 1))
    return pa.table({"a": nodes.take(a), "b": nodes.take(b)})


def find_near_copies(
    docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: id, ``place``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``shingle``-word runs (A-Z lower-cased)
    have a Jaccard similarity of at least ``percent`` hundredths. ``component_id`` is
    the smallest id reachable over links; that document is kept. A text of fewer
    words is one shingle; a null text, or one without words, has none and is linked
    with nothing. Rows that repeat an id count as one document and share its fate.
    A null id stays unlinked and kept. An empty table gives no rows; other columns
    are ignored. ``docs`` must come from files.
    """
    keep = docs.schema[id]
    placed = located(docs.select(F.col(id).alias("id"), F.col(text).alias("text"))).select("id", F.col("_place").alias("place"), "text")
    signed = stored(map_texts(placed, "text", ["id", "place"], _SIGNATURE, lambda t: _signatures(t, shingle)), "minhash")
    sets = ["n_shingles", "set_a", "set_b"]
    usable = signed.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    first = F.min(F.struct("id", "place", "bands", "bits"))
    classes = stored(usable.groupBy(*sets).agg(first.alias("first")).select(*sets, F.col("first.id").alias("node"), "first.*").drop("id"), "set-classes")

    buckets = classes.select("node", F.explode("bands").alias("band"))
    centres = buckets.groupBy("band").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    clusters = connected_components(buckets.join(centres, "band").select("node", "centre"))

    members = stored(classes.select("node", "place", "bits", "n_shingles").join(clusters, "node"), "cluster-members")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sized = members.groupBy("component").agg(blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    paired = members.join(sized, "component").select("component", "node", "place", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    paired = paired.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "place", "bits")
    pair = ["component", "low", "high"]
    near = stored(paired.groupBy(*pair).applyInArrow(lambda t: _candidates(t, percent), paired.schema), "near-candidates")
    texts = placed.select("place", "text").join(small_side(near), "place")
    schema = T.StructType([T.StructField("a", keep.dataType), T.StructField("b", keep.dataType)])
    links = texts.groupBy(*pair).applyInArrow(lambda t: _links(t, shingle, percent), schema)
    joined = connected_components(links)

    named = classes.select(*sets, "node").join(joined, "node", "left").select(*sets, F.coalesce("component", "node").alias("component_id"))
    found = signed.select("id", "place", *sets).join(named, sets, "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id), "place", "n_shingles", component.alias("component_id"), (F.col("id").isNull() | (component == F.col("id"))).alias("kept")
    )


def drop_near_copies(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each group of near copies; columns and texts unchanged."""
    place = unused(docs, "_place")
    found = find_near_copies(docs, id=id, text=text, shingle=shingle, percent=percent)
    dropped = stored(found.where(~F.col("kept")).select(F.col("place").alias(place)), "near-copies")
    return located(docs, place).join(small_side(dropped), place, "left_anti").select(*docs.columns)
