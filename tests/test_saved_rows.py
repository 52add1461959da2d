"""Rows saved for numbering go once nothing refers to them, if the session is started that way."""

import subprocess
import sys

SCRIPT = """
import gc, os, sys, time
from pyspark.sql import SparkSession
from campuslake.operators.keys import assign_ids

folder = sys.argv[1]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
    .config("spark.checkpoint.dir", folder).config("spark.cleaner.referenceTracking.cleanCheckpoints", "true").getOrCreate()
)
size = lambda: sum(os.path.getsize(os.path.join(top, name)) for top, _, names in os.walk(folder) for name in names)
numbered = assign_ids(spark.range(200_000), ["id"], "number")
assert numbered.count() == 200_000
before = size()
del numbered
for _ in range(60):
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    time.sleep(0.5)
    if size() < before / 10:
        break
print("size", before, size())
"""


def test_saved_rows_are_removed(tmp_path):
    run = subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path)], capture_output=True, text=True, timeout=300)
    before, after = map(int, run.stdout.split("size")[1].split())
    assert before > 500_000 and after < before / 10
