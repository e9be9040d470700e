"""Removes passages that repeat across documents, in chunks whose borders the content sets.

A border falls after a line when a rolling hash of the hashes of that line and
the one before it hits one value in ``SPREAD``. Borders so move with the text:
a passage copied to another place, or behind other lines, is cut alike from its
second line on. A line of ``OWN_CHUNK`` words or more is a chunk by itself, so that
passages of two or three such lines are found too.

Borders near a passage's start depend on the lines before it, so single lines are
compared as well. One line may repeat by chance: by itself it goes only where the
repeated lines that follow each other there, blank lines aside, have ``PASSAGE``
words or more together.
Chunks and lines are first compared by hash, which moves no text; those seen more
than once are then compared by their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentimill.llm.tables import located, small_side, unused
from sentimill.storage import stored

SPREAD = 2
OWN_CHUNK = 20
PASSAGE = 50
# Characters for each space beyond which a script is taken to write without them.
UNSPACED = 12
# A line's number is that of its chunk times this, plus its place in the chunk.
_LINES = 1 << 31


def _words(line: Column) -> Column:
    """Number of words: pieces between spaces, or pairs of characters in scripts that write without spaces.

    Such a line is long for its number of spaces, and most of its characters take three bytes.
    """
    length = F.length(line)
    pieces = length - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    return F.when((F.octet_length(line) > 2 * length) & (length > UNSPACED * pieces), F.shiftright(length, 1)).otherwise(pieces)


def chunks_of(text: Column) -> Column:
    """The text's chunks: arrays of lines that, put together, are the text's lines in order."""
    lines = F.split(text, "\n", -1)

    def starts(i: Column, lines: Column) -> Column:
        before = F.get(lines, i - 1)
        rolling = F.xxhash64(F.xxhash64(before), F.xxhash64(F.get(lines, i - 2)))
        return (i == 0) | (F.pmod(rolling, F.lit(SPREAD)) == 0) | (_words(before) >= OWN_CHUNK) | (_words(F.get(lines, i)) >= OWN_CHUNK)

    def cut(lines: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: starts(i, lines))
        ends = F.concat(F.slice(first, 2, F.size(first)), F.array(F.size(lines)))
        return F.zip_with(first, ends, lambda a, b: F.slice(lines, a + 1, b - a))

    # The one-element array lets the lines be split once and used many times.
    return F.get(F.transform(F.array(lines), cut), F.lit(0))


def _unit(chunk: Column, line: Column, n_lines: Column, body: Column) -> Column:
    return F.struct((chunk.cast("long") * _LINES + line).alias("at"), n_lines.alias("n_lines"), body.alias("body"))


def _filled(unit: Column) -> Column:
    return F.trim(F.replace(unit["body"], F.lit("\n"), F.lit(""))) != ""


def _chunk_of(line_number: Column) -> Column:
    return F.shiftright(line_number, 31).cast("int")


def remove_repeats(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents, with every repeated passage left only where it stands first.

    Removed are repeated chunks of two or more lines, and runs of repeated lines with
    ``PASSAGE`` or more words together; blank lines outside such chunks stay.
    The first copy, by id (null last) and position, stays;
    a copy within the same document counts too. Adds ``n_chunks``; ``n_removed``,
    the chunks that lost lines; and ``first_in``, the ids of the documents that keep
    the removed lines. They replace columns of the same name. Null and empty texts stay as they are; an empty table
    gives no rows. ``docs`` must come from files.
    """
    placed = located(docs.select(F.col(id).alias("id"), F.col(text).alias("text"))).withColumn("_chunks", chunks_of(F.col("text")))
    lines = F.flatten(F.transform("_chunks", lambda chunk, at: F.transform(chunk, lambda line, i: _unit(at, i, F.lit(1), line))))
    wholes = F.transform("_chunks", lambda chunk, at: _unit(at, F.lit(0), F.size(chunk), F.array_join(chunk, "\n")))
    # Lines come first, so that ``nth`` counts a document's lines that are not blank.
    units = F.concat(F.filter(lines, _filled), F.filter(wholes, lambda unit: (unit["n_lines"] > 1) & _filled(unit)))
    chunks = placed.select("id", "_place", F.posexplode(units).alias("nth", "unit")).select("*", "unit.*")
    spot = F.struct(F.col("id").isNull().alias("last"), "id", "_place", "at")
    chunks = chunks.select(spot.alias("spot"), "nth", "n_lines", "body")
    chunks = chunks.withColumn("words", _words(F.col("body")) + F.col("n_lines") - 1)
    key = F.struct(F.xxhash64("body").alias("a"), F.xxhash64(F.lit("second"), "body").alias("b")).alias("key")
    spots = stored(chunks.select("spot", "nth", "n_lines", "words", key), "chunk-spots")
    repeats = spots.groupBy("key").agg(F.min("spot").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "first")
    repeats = stored(repeats, "repeated-chunks")

    # Bytes behind equal hashes; copies collapse before the shuffle.
    bodies = chunks.withColumn("key", key).join(small_side(repeats.select("key")), "key", "left_semi")
    texts = bodies.groupBy("key", "body").agg(F.min("spot").alias("first"))
    clashing = stored(texts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "hash-clashes")
    copies = spots.join(repeats, "key")
    if not clashing.isEmpty():
        apart = bodies.join(clashing, "key", "left_semi").join(texts, ["key", "body"]).drop("body")
        copies = copies.join(clashing, "key", "left_anti").unionByName(apart)
    later = copies.where("spot <> first").select("spot._place", "spot.at", "nth", "n_lines", "words", F.col("first.id").alias("first_id"))
    single = later.where("n_lines = 1").withColumn("passage", F.col("nth") - F.row_number().over(Window.partitionBy("_place").orderBy("nth")))
    single = single.withColumn("length", F.sum("words").over(Window.partitionBy("_place", "passage")))
    whole = later.where("n_lines > 1").withColumn("length", F.lit(None).cast("long"))
    # A removed chunk takes its lines along, and each of them names the document that keeps it.
    chunk = Window.partitionBy("_place", _chunk_of(F.col("at")))
    both = single.drop("passage").unionByName(whole).withColumn("in_chunk", F.max("n_lines").over(chunk) > 1)
    gone = F.transform(F.sequence(F.lit(0), F.col("n_lines") - 1), lambda i: F.col("at") + i)
    removed = both.where(F.col("in_chunk") | (F.col("length") >= PASSAGE)).groupBy("_place").agg(
        F.array_distinct(F.flatten(F.collect_list(gone))).alias("_removed"),
        F.array_sort(F.collect_set(F.when(F.col("n_lines") == 1, F.col("first_id")))).alias("first_in"),
    )
    removed = stored(removed, "removed-chunks")

    new = ("n_chunks", "n_removed", "first_in")
    others = [c for c in docs.columns if c not in new]
    place, found, chunked = (unused(docs, name) for name in ("_place", "_found", "_chunks"))
    removed = removed.select(F.col("_place").alias(place), F.struct("_removed", "first_in").alias(found))
    joined = located(docs.select(*others), place).join(small_side(removed, 200_000), place, "left").withColumn(chunked, chunks_of(F.col(text)))
    numbers = F.flatten(F.transform(chunked, lambda chunk, at: F.transform(chunk, lambda _, i: at.cast("long") * _LINES + i)))
    gone = F.col(f"{found}._removed")
    left = F.transform(F.array_except(numbers, gone), lambda n: F.get(F.get(chunked, _chunk_of(n)), (n % _LINES).cast("int")))
    cleaned = F.when(gone.isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    return joined.select(
        *[cleaned.alias(text) if c == text else F.col(c) for c in others],
        F.coalesce(F.size(chunked), F.lit(0)).alias("n_chunks"),
        F.coalesce(F.size(F.array_distinct(F.transform(gone, _chunk_of))), F.lit(0)).alias("n_removed"),
        F.coalesce(f"{found}.first_in", F.array().cast(removed.schema[found].dataType["first_in"].dataType)).alias("first_in"),
    )
