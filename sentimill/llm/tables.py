"""Shared steps: tables kept between jobs, and columns computed from text by NumPy code."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

import sentimill.llm

# Functions travel to the executors with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sentimill.llm)

# Bytes of text handed to a computation at once, so that its memory does not follow the batch.
PIECE_BYTES = 12 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch whose last column is text into runs of rows of about ``PIECE_BYTES``."""
    texts = batch.column(batch.num_columns - 1)
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def map_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    added: T.StructType,
    compute: Callable[[pa.StringArray], list],
) -> DataFrame:
    """The columns ``keep`` of ``df`` followed by the columns ``added``.

    ``compute`` gets up to ``PIECE_BYTES`` of texts, or one longer text, null as
    empty, and returns one array or list per added column. An added column replaces a kept one of the
    same name. Rows never leave their partition.
    """
    keep = [c for c in keep if c not in added.names]
    schema = T.StructType([df.schema[c] for c in keep] + added.fields)
    types = to_arrow_schema(added).types
    renamed = df.select(*[df[c].alias(f"k{i}") for i, c in enumerate(keep)], df[text].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                texts = piece.column(piece.num_columns - 1).fill_null("")
                new = [pa.array(v, t) if not isinstance(v, pa.Array) else v for v, t in zip(compute(texts), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], *new], names=schema.names)

    return renamed.mapInArrow(run, schema)


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` bears it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def located(docs: DataFrame, name: str = "_place") -> DataFrame:
    """``docs`` with the place of each row in its files, which tells rows apart even when ids repeat.

    ``docs`` must come from files and only have been filtered or projected since.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select("*", place.alias(name))


def small_side(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``rows`` rows; else joined by shuffle.

    For a narrow stored table, so that counting is cheap and the bound on rows bounds the bytes.
    """
    return F.broadcast(df) if df.count() <= rows else df
