"""Gap-based sessions and next-event pairs that stay balanced under a hot key.

A window over all of one user's events puts a user holding a third of the rows in a
single task. Both operators here first work inside slices of a user's time, which split a
busy user over many tasks, and then stitch neighbouring slices together using only a
few summary rows per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))


def gap_sessions(
    events: DataFrame, key: str, ts: str, gap_seconds: int, sums: dict[str, Column] | None = None
) -> DataFrame:
    """Sessions per key: a new session starts when the gap to the previous event exceeds
    gap_seconds (equal timestamps stay together).

    Returns key, session_start, session_end, events and one column per entry of
    `sums` (a Column evaluated per event and summed over the session). Slices are as long as
    the gap, so the events of one always belong to one session and are summed up unsorted.
    """
    sums = sums or {}
    gap_us = gap_seconds * 1_000_000
    ev = events.select(key, ts, *[c.alias(n) for n, c in sums.items()]).withColumn(_SLICE, F.floor(_micros(ts) / max(gap_us, 1)))
    frags = ev.groupBy(key, _SLICE).agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.count(F.lit(1)).alias("events"),
        *[F.sum(n).alias(n) for n in sums],
    )
    by_key = Window.partitionBy(key).orderBy("_start")
    frags = frags.withColumn("_prev_end", F.lag("_end").over(by_key)).withColumn(
        "_brk", (F.col("_prev_end").isNull() | (F.timestamp_diff("MICROSECOND", F.col("_prev_end"), F.col("_start")) > gap_us)).cast("int")
    ).withColumn("_session", F.sum("_brk").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    return frags.groupBy(key, "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("events").alias("events"), *[F.sum(n).alias(n) for n in sums],
    ).drop("_session")


def next_event_pairs(
    events: DataFrame, key: str, ts: str, tiebreak: str | None, value: str, within_seconds: int
) -> DataFrame:
    """(key, from_value, to_value) for each event and the key's next event, when the next
    one follows within within_seconds. Events are ordered by (ts, tiebreak); pass
    tiebreak=None when (key, ts) is already unique.

    Slices are an hour long, or within_seconds if that is more, so a partner is in the same
    slice or the next one: pairs inside a slice come from `lead`, and across slices from
    each slice's last and the following slice's first event.
    """
    limit_us = within_seconds * 1_000_000
    slice_us = max(limit_us, 3_600_000_000)
    ties = [tiebreak] if tiebreak else []
    ev = events.select(key, ts, *ties, value).withColumn(_SLICE, F.floor(_micros(ts) / slice_us))
    in_slice = Window.partitionBy(key, _SLICE).orderBy(ts, *ties)
    inner = (
        ev.withColumn("_to", F.lead(value).over(in_slice))
        .withColumn("_to_ts", F.lead(ts).over(in_slice))
        .where(F.col("_to_ts").isNotNull())
        .where(F.timestamp_diff("MICROSECOND", F.col(ts), F.col("_to_ts")) <= limit_us)
        .select(key, F.col(value).alias("from_value"), F.col("_to").alias("to_value"))
    )
    order = F.struct(F.col(ts).alias("t"), *[F.col(c).alias("k") for c in ties], F.col(value).alias("v"))
    ends = ev.groupBy(key, _SLICE).agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    cur = ends.select(key, F.col(_SLICE).alias("_s"), F.col("_last.t").alias("_lt"), F.col("_last.v").alias("from_value"))
    nxt = ends.select(
        key, (F.col(_SLICE) - 1).alias("_s"),
        F.col("_first.t").alias("_ft"), F.col("_first.v").alias("to_value"),
    )
    across = (
        cur.join(nxt, [key, "_s"])
        .where(F.timestamp_diff("MICROSECOND", F.col("_lt"), F.col("_ft")) <= limit_us)
        .select(key, "from_value", "to_value")
    )
    return inner.unionByName(across)
