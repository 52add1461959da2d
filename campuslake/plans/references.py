"""Feed values that match nothing, which the load drops or blanks, and what was likely meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.operators.quality import union_all
from campuslake.plans.normalise import group_names
from campuslake.sources.feeds import Feeds


def _written(parts: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(p).cast("string"), F.lit("null")) for p in parts])


def unmatched(source: str, values: DataFrame, partners: DataFrame, parts: list[str], suggest: bool = True) -> DataFrame:
    """Values (made of `parts`) without an equal partner: source, value, feed_rows, suggestion.

    Repeats are counted before any join, so a value that fills much of a feed is one row
    by then. The suggestion is the smallest partner that differs in case and outer spaces
    only. A value or partner with a NULL part equals nothing.
    """
    counted = values.groupBy(*parts).agg(F.count(F.lit(1)).alias("feed_rows"))
    missing = counted.join(partners.select(*parts), parts, "left_anti")
    if suggest:
        folded = {f"_{p}": F.lower(F.trim(F.col(p))) for p in parts}
        alike = partners.withColumns(folded).groupBy(*folded).agg(F.min(_written(parts)).alias("suggestion"))
        missing = missing.withColumns(folded).join(alike, list(folded), "left")
    else:
        missing = missing.withColumn("suggestion", F.lit(None).cast("string"))
    # Different parts can read the same once joined by the bar.
    return missing.groupBy(F.lit(source).alias("source"), _written(parts).alias("value")).agg(
        F.sum("feed_rows").alias("feed_rows"), F.min("suggestion").alias("suggestion")
    )


def unmatched_references(feeds: Feeds) -> DataFrame:
    """Unknown accounts, groups and rooms of all feeds. Online lessons have no room to match."""
    def named(feed: DataFrame, column: str) -> DataFrame:
        return feed.select(F.col(column).alias("name")).where(F.col("name") != "")

    groups = group_names(feeds.users)
    room = ["building", "auditorium_number"]
    in_room = feeds.lessons.where(F.col("building").isNotNull() | F.col("auditorium_number").isNotNull())
    accounts = feeds.actions.where(F.col("tg_id").isNotNull())
    return union_all([
        unmatched("action_feed.tg_id", accounts, feeds.users, ["tg_id"], suggest=False),
        unmatched("lesson_feed.group_name", named(feeds.lessons, "group_name"), groups, ["name"]),
        unmatched("group_change_feed.new_group_name", named(feeds.group_changes, "new_group_name"), groups, ["name"]),
        unmatched("user_feed.group_name", named(feeds.users, "group_name"), named(feeds.lessons, "group_name"), ["name"]),
        unmatched("lesson_feed.room", in_room, feeds.auditoriums, room),
    ])


# Reference SQL (DuckDB dialect).
UNMATCHED_REFERENCES_SQL = """
WITH held AS (
  SELECT 'action_feed.tg_id' AS source, 'account' AS kind, CAST(tg_id AS VARCHAR) AS a, '' AS b FROM action_feed WHERE tg_id IS NOT NULL
  UNION ALL SELECT 'lesson_feed.group_name', 'group', group_name, '' FROM lesson_feed WHERE group_name <> ''
  UNION ALL SELECT 'group_change_feed.new_group_name', 'group', new_group_name, '' FROM group_change_feed WHERE new_group_name <> ''
  UNION ALL SELECT 'user_feed.group_name', 'taught', group_name, '' FROM user_feed WHERE group_name <> ''
  UNION ALL SELECT 'lesson_feed.room', 'room', building, auditorium_number FROM lesson_feed
    WHERE building IS NOT NULL OR auditorium_number IS NOT NULL
),
known AS (
  SELECT DISTINCT 'account' AS kind, CAST(tg_id AS VARCHAR) AS a, '' AS b FROM user_feed
  UNION SELECT 'group', group_name, '' FROM user_feed WHERE group_name <> ''
  UNION SELECT 'taught', group_name, '' FROM lesson_feed WHERE group_name <> ''
  UNION SELECT 'room', building, auditorium_number FROM auditorium_feed
),
missing AS (
  SELECT source, kind, a, b, count(*) AS feed_rows FROM held h
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = h.kind AND k.a = h.a AND k.b = h.b) GROUP BY ALL
)
SELECT source, CASE WHEN kind = 'room' THEN coalesce(a, 'null') || '|' || coalesce(b, 'null') ELSE a END AS value, feed_rows,
       (SELECT min(CASE WHEN k.kind = 'room' THEN k.a || '|' || k.b ELSE k.a END) FROM known k
        WHERE k.kind = m.kind AND k.kind <> 'account' AND lower(trim(k.a)) = lower(trim(m.a)) AND lower(trim(k.b)) = lower(trim(m.b))) AS suggestion
FROM missing m
"""
