"""Large CSV files with line breaks inside quotes, read by many tasks."""

from __future__ import annotations

import pytest

from sentimill.sources import csv_files
from sentimill.sources.tables import read_table
from tests.helpers import spark_rows


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_one_file_is_read_by_many_tasks(spark, mid_dir, scratch, small_blocks):
    tweets = read_table(spark, mid_dir, "tweets").select(*csv_files.TWEET_CSV_SCHEMA.names)
    csv_files.write_headerless_csv(tweets.coalesce(1), f"{scratch}/tweets")
    whole = csv_files.read_typed_csv(spark, f"{scratch}/tweets")
    split = csv_files.read_typed_csv(spark, f"{scratch}/tweets", split_files=True)
    assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 100
    assert spark_rows(split) == spark_rows(whole)


def test_records_over_several_blocks_and_malformed_ones(spark, scratch, small_blocks):
    # Made-up records: fields longer than a block, with quotes and line breaks anywhere.
    texts = ["\n" * 7000, 'a "b"\n' * 900, "x" * 8000, '"', '""\n"', "", "plain", ",\n,", "\r\n"] * 3
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "a string, b string")
    csv_files.write_headerless_csv(rows.coalesce(1), f"{scratch}/good")
    spark.createDataFrame([("1,2,3",), ("",), ("4,5",), ("6",)], "value string").coalesce(1).write.text(f"{scratch}/bad")
    got = csv_files.read_untyped_csv(spark, f"{scratch}/*", fields=2, split_files=True)
    assert sorted(map(tuple, got.collect())) == sorted([(str(i), t or None) for i, t in enumerate(texts)] + [("4", "5")], key=lambda r: (r[0], r[1] or ""))
    typed = csv_files.read_typed_csv(spark, f"{scratch}/bad", csv_files.StructType([csv_files.StructField(c, csv_files.LongType()) for c in "ab"]), split_files=True)
    assert typed.collect() == [(4, 5)]
