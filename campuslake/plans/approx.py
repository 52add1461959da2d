"""Approximate variants of the usage metrics for very large logs.

Distinct counts use the HyperLogLog sketch of hll_sketch_agg, quantiles the
Greenwald-Khanna sketch (percentile_approx); both merge partial states map-side, so
memory per group is fixed however many rows it has. Heavy users come from mergeable
frequency summaries.

The HyperLogLog sketch keeps the hashed values themselves while a group has few of them
(it switches to registers only past a few hundred), so small groups are counted
exactly; with 2^DISTINCT_LG_K registers the relative standard error of large groups is
about 1.04 / sqrt(2^DISTINCT_LG_K), 0.8% for 14, in 2^DISTINCT_LG_K / 2 bytes per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.operators.sketches import heavy_hitters
from campuslake.plans.engagement import latencies

# log2 of the number of registers of the distinct-count sketch.
DISTINCT_LG_K = 14


def approx_distinct(col: str):
    """Estimated number of distinct non-null values of col, from a mergeable sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, DISTINCT_LG_K))
# Rank accuracy of the quantile sketch: errors stay within 1 / QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 1000


def approx_daily_active_users(user_actions: DataFrame, user: str = "tg_id") -> DataFrame:
    return (
        user_actions.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(approx_distinct(user).alias("dau_approx"))
    )


def approx_command_users(user_actions: DataFrame, user: str = "tg_id") -> DataFrame:
    return (
        user_actions.where(F.col("action_type") == "COMMAND")
        .groupBy("command_name")
        .agg(F.count(F.lit(1)).alias("uses"), approx_distinct(user).alias("users_approx"))
    )


def approx_latency_quantiles(user_actions: DataFrame) -> DataFrame:
    q = F.percentile_approx("latency_ms", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        latencies(user_actions)
        .where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("date"), "command_name")
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
        .select("date", "command_name", "calls", F.col("_q")[0].cast("long").alias("p50_ms"), F.col("_q")[1].cast("long").alias("p95_ms"))
    )


def approx_heavy_users(action_feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding more than `share` of all feed rows (repeats included)."""
    return heavy_hitters(action_feed, "tg_id", share).select("tg_id", F.col("count").alias("count_approx"))
