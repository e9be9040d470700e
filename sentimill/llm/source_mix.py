"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to repeat or leave out
documents that meet it, the one closest to "every document once" in relative
entropy, with no rate above ``most``, tilts the rates exponentially by length:
``rate = most / (1 + (most - 1) * exp(-tilt * length))``. The tilt is the
solution of a convex problem in one unknown per source, found by Newton steps on
the histogram of document lengths; the sources are solved side by side. Rates
are then rounded to whole copies, carrying what rounding adds or leaves from the
longest documents to the shortest, so a source's total ends within about one
short document of its target.

Lengths share a histogram cell from 4096 words on when their first 12 binary
digits agree. That bounds a source's histogram by some 2,000 cells per doubling
of length, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentimill.llm.tables import located, small_side, unused
from sentimill.storage import stored

WEIGHTS = (3, 1, 2)
STEPS = 60
# Documents ranked together when copies are dealt out within a cell.
RANKED = 1024


def count_words(text: Column) -> Column:
    """Runs of anything but white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Adds ``target`` to one row per source (``key``, ``words``).

    Sources in the order of ``key`` weigh ``weights``, repeating, and share
    ``share`` times all words. No target exceeds ``most`` times its source; the rest
    is shared again by weight. Equivalently every target is ``level * weight`` or its
    ceiling, and the level follows from the sources sorted by ceiling per weight.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy("key")) - 1
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn % len(weights)))
    order = everything.orderBy(F.col("words") / F.col("weight"), "key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ceilings = F.coalesce(F.sum("words").over(before), F.lit(0)) * most
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    weighed = weighed.withColumn("level", (F.sum("words").over(everything) * share - ceilings) / weight_left)
    full = F.col("words") * most <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return weighed.withColumn("target", F.when(full, F.col("words") * most).otherwise(level * F.col("weight")).cast("double")).drop("level")


def _tilt(cells: Column, mean: Column, target: Column, most: int) -> Column:
    """The tilt at which the cells' words, times their rates, meet the target."""
    at_bounds = F.struct(F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"), F.lit(0.0).alias("at"))

    def sums(tilt: Column) -> Column:
        def add(total: Column, cell: Column) -> Column:
            length = cell["words"] / cell["n"] / mean
            rate = _rate(tilt, length, most)
            return F.struct(
                (total["value"] + cell["words"] * rate).alias("value"),
                (total["slope"] + cell["words"] * length * rate * (1 - rate / most)).alias("slope"),
            )

        return F.aggregate(cells, F.struct((-target).alias("value"), F.lit(0.0).alias("slope")), add)

    def step(state: Column, _: Column) -> Column:
        def move(total: Column) -> Column:
            low = F.when(total["value"] < 0, state["at"]).otherwise(state["low"])
            high = F.when(total["value"] < 0, state["high"]).otherwise(state["at"])
            newton = state["at"] - F.try_divide(total["value"], total["slope"])
            at = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
            return F.struct(low.alias("low"), high.alias("high"), at.alias("at"))

        return F.get(F.transform(F.array(sums(state["at"])), move), F.lit(0))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), at_bounds, step)["at"]


def _rate(tilt: Column, length: Column, most: int) -> Column:
    return most / (1 + (most - 1) * F.exp(F.least(-tilt * length, F.lit(700.0))))


def _copies(cells: Column, tilt: Column, mean: Column, full: Column, most: int) -> Column:
    """Whole copies per cell, longest documents first; each cell takes up what the ones before left."""

    def deal(state: Column, cell: Column) -> Column:
        length = cell["words"] / cell["n"]
        wanted = state["left"] + cell["words"] * F.when(full, F.lit(float(most))).otherwise(_rate(tilt, length / mean, most))
        copies = F.greatest(F.lit(0), F.least(cell["n"] * most, F.coalesce(F.round(F.try_divide(wanted, length)), F.lit(0)).cast("long")))
        return F.struct((wanted - copies * length).alias("left"), F.concat(state["copies"], F.array(copies)).alias("copies"))

    return F.aggregate(cells, F.struct(F.lit(0.0).alias("left"), F.array().cast("array<bigint>").alias("copies")), deal)["copies"]


def mix_sources(
    docs: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[int] = WEIGHTS,
    share: float = 1.5,
    most: int = 2,
) -> DataFrame:
    """One row per document: id, ``place``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``size`` counts words, 0 for a null or empty text, which then costs nothing.
    Sources are ordered by code point; documents with a null source form the last
    one. The choice among documents of one length follows a hash of the id, so
    reruns agree. An empty table gives no rows; other columns are ignored.
    """
    size = F.col("size")
    shift = F.pow(F.lit(2), F.greatest(F.lit(0), F.floor(F.log2(F.greatest(size, F.lit(1)))) - 11))
    given = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), F.col(text).alias("text"))
    sized = located(given).select(
        "id",
        F.col("_place").alias("place"),
        F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source")).alias("key"),
        count_words(F.col("text")).alias("size"),
    )
    sized = stored(sized.withColumn("band", (F.floor(size / shift) * shift).cast("long")), "sized-documents")

    cells = sized.groupBy("key", "band").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    cell = F.struct("band", "n", "words")
    sources = cells.groupBy("key").agg(
        F.sum("words").alias("words"), F.sum("n").alias("n"), F.reverse(F.array_sort(F.collect_list(cell))).alias("cells")
    )
    balanced = source_targets(sources, weights, share, most).withColumn("mean", F.greatest(F.col("words") / F.col("n"), F.lit(1e-9)))
    full = F.col("target") >= F.col("words") * most
    balanced = balanced.withColumn("tilt", F.when(~full, _tilt(F.col("cells"), F.col("mean"), F.col("target"), most)))
    balanced = balanced.withColumn("copies", _copies(F.col("cells"), F.col("tilt"), F.col("mean"), full, most))
    dealt = balanced.select("key", F.col("words").alias("source_size"), "target", F.explode(F.arrays_zip("cells", "copies")).alias("c"))
    dealt = stored(dealt.select("key", "source_size", "target", "c.cells.band", "c.cells.n", F.col("c.copies").alias("dealt")), "dealt-copies")

    # Large cells are ranked in parts, each taking its share of the copies.
    joined = sized.join(dealt, ["key", "band"])
    order = F.xxhash64(F.lit("copies"), "id")
    joined = joined.withColumns({"order": order, "part": F.pmod(order, F.ceil(F.col("n") / RANKED))})
    part = Window.partitionBy("key", "band", "part")
    extra = F.round((F.col("dealt") % F.col("n")) * F.count(F.lit(1)).over(part) / F.col("n"))
    copies = F.floor(F.col("dealt") / F.col("n")) + (F.row_number().over(part.orderBy("order", "id", "place")) <= extra).cast("long")
    mixed = joined.withColumn("copies", copies)
    return mixed.select(F.col("id").alias(id), "place", "size", "source_size", "target", "copies", (F.col("copies") * size).alias("taken"))


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``mixed`` says, numbered by ``copy`` from 1."""
    place, numbers = unused(docs, "_place"), unused(docs, "_copies")
    copies = mixed.where("copies > 0").select(F.col("place").alias(place), F.sequence(F.lit(1), F.col("copies").cast("int")).alias(numbers))
    columns = [c for c in docs.columns if c != "copy"]
    return located(docs, place).join(small_side(stored(copies, "copies")), place).select(*columns, F.explode(numbers).alias("copy"))
