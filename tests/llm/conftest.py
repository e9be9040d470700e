"""Document tables that the tests write: the operators tell rows apart by their place in files."""

from __future__ import annotations

import pytest

from sentimill.storage import new_location

WORDS = "the of and river stone light over under seven green walk talk bread moon water hill song dark open sea".split()


def prose(seed: int, n: int) -> str:
    """``n`` words that differ from one seed to the next."""
    return " ".join(f"{WORDS[(seed * 7 + i * i * 3 + i) % len(WORDS)]}{(seed + i * seed) % 13 if i % 3 else ''}" for i in range(n))


@pytest.fixture
def table(spark):
    """Writes rows as a Parquet table of several files and reads it."""

    def write(rows, schema="doc_id long, text string, source string, kept string, n_words string"):
        folder = new_location(spark, "test-documents")
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(folder)
        return spark.read.parquet(folder)

    return write


@pytest.fixture
def odd_rows():
    """Null, empty, blank, repeated and very long texts; two extra columns bear names that operators add."""
    long = prose(5, 30_000)
    texts = [None, "", " \n\t", "One Text", "one text", "ONE TEXT", "Ünï cødé", "ünï cødé", long, long, prose(1, 80), prose(2, 80), prose(1, 80) + " end"]
    return [(i, text, None if i % 5 == 0 else f"s{i % 2}", "x", "y") for i, text in enumerate(texts)]
