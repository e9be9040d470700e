"""Tables kept between jobs last as long as the application, and no longer."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

PROGRAM = """
import sys
from pathlib import Path
from pyspark.sql import SparkSession
from sentimill.storage import new_location, stored

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
kept = new_location(spark, "results")
spark.range(3).write.parquet(kept)
table = stored(spark.range(5), "numbers")
assert table.count() == 5 and len(list(Path(sys.argv[1]).rglob("_SUCCESS"))) == 2
spark.stop()
"""


def test_stored_tables_go_with_the_application(tmp_path):
    root = Path(__file__).resolve().parents[1]
    subprocess.run([sys.executable, "-c", PROGRAM, str(tmp_path)], cwd=root, check=True, timeout=120)
    assert [p.relative_to(tmp_path).parts[:2] for p in tmp_path.rglob("_SUCCESS")] == [("sentimill", "results")]
