"""Heavy hitters with bounded memory: candidates from a sketch, then exact counts.

Spark's frequent-items summary keeps a number of counters set by the share, whatever the
number of distinct keys, and misses no key above it. Its candidates, a set of proven size,
are then counted exactly in a second scan with a broadcast semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding more than `share` of the non-NULL rows, with exact counts."""
    rows = df.select(key).where(F.col(key).isNotNull())
    total = rows.count()
    candidates = rows.stat.freqItems([key], share / 2).select(F.explode(f"{key}_freqItems").alias(key))
    exact = rows.join(F.broadcast(candidates), key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return exact.where(F.col("count") > F.lit(share * total))
