"""Shares per place against DuckDB, and the spelling chosen for each place."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentimill.plans import keywords
from tests.helpers import assert_same_rows, duck


def test_place_share(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        got = keywords.place_share(spark, data_dir)
        assert_same_rows(got.drop("place"), duck(data_dir), keywords.PLACE_SHARE_SQL)
        # The shown name is a trimmed spelling that occurs for that place.
        names = got.select("place_id", "place").where(F.col("place").isNotNull())
        tweets = spark.read.parquet(f"{data_dir}/tweets.parquet").select("place_id", F.trim("place_full_name").alias("place"))
        assert names.exceptAll(names.join(tweets.distinct(), ["place_id", "place"], "left_semi")).count() == 0
