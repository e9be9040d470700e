"""Headerless CSV files: the tweet table and the labeler's phrase corpus.

Writing quotes every field and doubles quotes inside (RFC 4180), keeps leading
and trailing blanks and writes both null and the empty string as an empty field,
since CSV cannot tell them apart. Reading uses multi-line records, so quoted
newlines survive, and drops records that do not fit the schema.

A file with line breaks inside quotes is usually read by one task, because a task
that starts in the middle cannot know whether it starts inside a field. For large
files ``split_files`` finds out: the quotes are counted block by block, and an odd
number before a block means that it starts inside one. This holds if quotes stand
only around fields and doubled within them, as in all files written here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# The seven columns of the typed tweet CSV, integers as bigint.
TWEET_CSV_SCHEMA = StructType(
    [
        StructField("tweet_id", LongType()),
        StructField("user_id", LongType()),
        StructField("text", StringType()),
        StructField("geo_lat", LongType()),
        StructField("geo_long", LongType()),
        StructField("place_full_name", StringType()),
        StructField("place_id", LongType()),
    ]
)

_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
}

_READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "DROPMALFORMED",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
}


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV files; the path must not exist yet."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def _block_records(batches: Iterator[pa.RecordBatch], inside: dict[tuple[int, int], bool]) -> Iterator[pa.RecordBatch]:
    """Put the lines (file, block, quotes, line) of whole blocks together to records.

    ``inside`` tells which blocks start within quotes. A record that reaches over
    blocks comes in parts with their ``file`` and ``block``; ``starts`` marks its first.
    """

    def rows(records: pa.Array, *place: int | bool) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.bool_())
        columns = [pa.array([value] * len(records), t) for value, t in zip(place or (None,) * 3, types, strict=True)]
        return pa.RecordBatch.from_arrays([records, *columns], ["record", "file", "block", "starts"])

    def closed(open_lines: list[str], *place: int | bool) -> pa.RecordBatch:
        return rows(pa.array(["\n".join(open_lines)]), *place)

    # The record being read: the block it is in, its lines there, and whether it started there.
    at, quoted, lines, starts = None, False, [], True
    for batch in batches:
        files, blocks, quotes = (c.to_numpy() for c in batch.columns[:3])
        firsts = np.flatnonzero(np.append(True, (np.diff(files) != 0) | (np.diff(blocks) != 0))) if len(files) else []
        for first, last in zip(firsts, [*firsts[1:], len(files)], strict=True):
            here = int(files[first]), int(blocks[first])
            if here != at:
                if lines:
                    yield closed(lines, *at, starts)
                if here not in inside:
                    raise RuntimeError("the file was divided anew while it was read; read it again")
                at, quoted, lines, starts = here, inside[here], [], not inside[here]
            after = (quoted + np.cumsum(quotes[first:last])) % 2 == 1
            single = ~np.append(quoted, after[:-1]) & ~after
            text = batch.column(3).slice(first, last - first)
            yield rows(text.filter(pa.array(single)))
            for i in np.flatnonzero(~single):
                lines.append(text[i].as_py())
                if not after[i]:
                    yield closed(lines) if starts else closed(lines, *at, starts)
                    lines, starts = [], True
            quoted = bool(after[-1])
    if lines:
        yield closed(lines, *at, starts)


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """The records (``record``) of CSV files, each file read by as many tasks as it has blocks."""
    text = spark.read.option("lineSep", "\n").text(path)
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    place = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    lines = text.select(*place, quotes.cast("long").alias("quotes"), "value")
    # One number for each block, so a few bytes for a hundred megabytes of text.
    inside, file, quoted = {}, None, False
    for row in lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes")).orderBy("file", "block").collect():
        quoted = quoted and row["file"] == file
        inside[row["file"], row["block"]] = quoted
        file, quoted = row["file"], quoted ^ (row["quotes"] % 2 == 1)
    records = lines.mapInArrow(lambda batches: _block_records(batches, inside), "record string, file long, block long, starts boolean")

    # The few records that reach over blocks; a block's last record starts after its first ends.
    in_order = Window.partitionBy("file").orderBy("block", "starts")
    parts = records.where("file IS NOT NULL").withColumn("number", F.count_if("starts").over(in_order))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "record"))), lambda part: part["record"]), "\n")
    joined = parts.groupBy("file", "number").agg(joined.alias("record"))
    return records.where("file IS NULL").select("record").unionByName(joined.select("record"))


def _parsed(records: DataFrame, schema: StructType) -> DataFrame:
    """The records that fit ``schema``."""
    options = {k: v for k, v in _READ_OPTIONS.items() if k not in ("multiLine", "mode")}
    damaged = StructField("_damaged", StringType())
    fields = F.from_csv("record", StructType([*schema.fields, damaged]).toDDL(), {**options, "columnNameOfCorruptRecord": damaged.name})
    return records.where("record <> ''").select(fields.alias("r")).where("r._damaged IS NULL").select(*[f"r.{name}" for name in schema.names])


def read_typed_csv(spark: SparkSession, path: str, schema: StructType = TWEET_CSV_SCHEMA, split_files: bool = False) -> DataFrame:
    """Read headerless CSV with an explicit schema, dropping malformed records.

    With ``split_files`` several tasks share a large file.
    """
    if split_files:
        return _parsed(split_records(spark, path), schema)
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)


def read_untyped_csv(spark: SparkSession, path: str, fields: int | None = None, split_files: bool = False) -> DataFrame:
    """Read headerless CSV as positional string columns ``_c0``, ``_c1``, ...

    With ``fields`` the columns are given, as empty files need, and records of another
    number of fields are dropped; without it the first record decides. With
    ``split_files``, which needs ``fields``, several tasks share a large file.
    """
    if split_files:
        return _parsed(split_records(spark, path), StructType([StructField(f"_c{i}", StringType()) for i in range(fields)]))
    reader = spark.read.options(**_READ_OPTIONS)
    if fields is not None:
        reader = reader.schema(", ".join(f"_c{i} string" for i in range(fields)))
    return reader.csv(path)


def rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Name positional columns in order."""
    return df.toDF(*names)
