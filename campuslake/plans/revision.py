"""A revised timetable export brought into the stored star.

An export holds the whole timetable, so lessons it lacks are gone. It is compared with the
stored lessons, and only dates whose lessons, groups or student numbers differ are written
again, with the rollups of their weeks and months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_LOAD_TS, date_key, lit_ts, month_start, week_start
from campuslake.operators.keys import assign_ids
from campuslake.operators.quality import union_all
from campuslake.plans import jobs
from campuslake.plans.normalise import subject_names
from campuslake.plans.star import (
    FACT_LESSON_COLUMNS, agg_monthly_subject_metrics, agg_weekly_group_metrics, feed_lesson_fact_rows, feed_lesson_groups,
    feed_lesson_totals, key_date,
)
from campuslake.session import ensure_checkpoint_dir
from campuslake.sources.tables import TableStore

# Two fact rows are the same lesson if these are equal, nulls included.
LESSON = ["date_key", "lesson_time_key", "subject_key", "lesson_type", "auditorium_key"]


def week_key() -> Column:
    """The week_key of a date_key."""
    return date_key(week_start(key_date("date_key")))


def month_key() -> Column:
    return date_key(month_start(key_date("date_key")))


def add_subjects(subjects: DataFrame, lesson_feed: DataFrame) -> DataFrame | None:
    """The subject dimension with the feed's new subjects under unused keys and ids; None if there are none."""
    known = subjects.select(F.col("subject_name").alias("name"))
    new = subject_names(lesson_feed).where("name <> ''").join(known, "name", "left_anti")
    if new.isEmpty():
        return None
    top = subjects.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ["subject_key", "subject_id"]]).first()
    numbered = assign_ids(new, ["name"], "_nth")
    return subjects.unionByName(numbered.select(
        (F.col("_nth") + top["subject_key"]).alias("subject_key"), (F.col("_nth") + top["subject_id"]).alias("subject_id"),
        F.col("name").alias("subject_name"),
    ))


def delivered_lessons(lesson_feed: DataFrame, star: dict[str, DataFrame], load_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The feed's fact rows and their groups, both by lesson_id, with keys from the stored dimensions.

    Rooms, groups and users without a source id have left the feeds and match nothing.
    """
    rooms, groups = star["dim_auditorium"].where("auditorium_id IS NOT NULL"), star["dim_group"].where("group_id IS NOT NULL")
    members = star["dim_user"].where("is_current AND user_id IS NOT NULL").join(groups.select("group_key", "group_name"), "group_key")
    lesson_groups = feed_lesson_groups(lesson_feed, rooms, star["dim_lesson_time"], groups, members)
    facts = feed_lesson_fact_rows(feed_lesson_totals(lesson_groups), star["dim_subject"], rooms, star["dim_lesson_time"], load_ts)
    links = lesson_groups.where("students IS NOT NULL").join(groups.select("group_name", "group_key"), "group_name")
    return facts, links.select("lesson_id", "group_key")


def lessons_and_links(facts: DataFrame, links: DataFrame, lesson: str) -> DataFrame:
    """One row per lesson, with its totals, and one per lesson and group; `lesson` joins the two.

    `key` is the row's stored key, if it has one.
    """
    def key(df: DataFrame, name: str) -> Column:
        return (F.col(name) if name in df.columns else F.lit(None).cast("long")).alias("key")

    totals = F.struct("total_groups", "total_students").alias("totals")
    lessons = facts.select(*LESSON, F.lit(None).cast("long").alias("group_key"), key(facts, "lesson_key"), totals)
    linked = links.join(facts.select(lesson, *LESSON), lesson)
    none = F.struct(F.lit(0).cast("long").alias("total_groups"), F.lit(0).cast("long").alias("total_students")).alias("totals")
    return lessons.unionByName(linked.select(*LESSON, "group_key", key(links, "bridge_key"), none))


def compare(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Each lesson, and each lesson and group, once: its stored key and its totals `old` and `new`, null where absent."""
    both = stored.withColumn("_stored", F.lit(True)).unionByName(delivered.withColumn("_stored", F.lit(False)))
    return both.groupBy(*LESSON, "group_key").agg(
        F.max("key").alias("key"),
        F.max(F.when(F.col("_stored"), F.col("totals"))).alias("old"), F.max(F.when(~F.col("_stored"), F.col("totals"))).alias("new"),
    )


def changed_dates(compared: DataFrame) -> DataFrame:
    """date_key and the numbers of lessons kept, added and removed, for dates with any difference."""
    lesson, old, new = F.col("group_key").isNull(), F.col("old").isNotNull(), F.col("new").isNotNull()
    return (
        compared.groupBy("date_key")
        .agg(
            F.count_if(lesson & old & new).alias("kept"), F.count_if(lesson & ~old).alias("added"), F.count_if(lesson & ~new).alias("removed"),
            F.bool_or(~F.col("old").eqNullSafe(F.col("new"))).alias("_differs"),
        )
        .where("_differs").drop("_differs")
    )


def _keep_or_number(rows: DataFrame, order: list[str], key: str, top: int) -> DataFrame:
    """Rows with their stored key as `key`, the others numbered after `top`."""
    fresh = assign_ids(rows.where("key IS NULL").drop("key"), order, key, start=top + 1)
    return rows.where("key IS NOT NULL").withColumnRenamed("key", key).unionByName(fresh)


def revised_facts(compared: DataFrame, days: list[int], load_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """fact_lessons and the dated bridge of some dates; lessons and links found again keep their keys."""
    lesson = F.col("group_key").isNull()
    top = compared.agg(*[F.coalesce(F.max(F.when(c, F.col("key"))), F.lit(0)).alias(n) for n, c in [("lesson", lesson), ("link", ~lesson)]]).first()
    current = compared.where(F.col("date_key").isin(days) & F.col("new").isNotNull())
    lessons = _keep_or_number(current.where(lesson), LESSON, "lesson_key", top["lesson"])
    facts = lessons.select("*", "new.*", F.col("auditorium_key").isNull().alias("is_online"), lit_ts(load_ts).alias("load_date"))
    links, of = current.where(~lesson).alias("link"), lessons.alias("lesson")
    linked = links.join(of, [F.col(f"link.{c}").eqNullSafe(F.col(f"lesson.{c}")) for c in LESSON])
    pairs = linked.select("link.key", "lesson.lesson_key", "link.group_key", "link.date_key")
    return facts.select(*FACT_LESSON_COLUMNS), _keep_or_number(pairs, ["lesson_key", "group_key"], "bridge_key", top["link"])


def load_revised_timetable(
    store: TableStore, lesson_feed: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS, corrected: bool = False
) -> DataFrame:
    """Bring the stored star up to date with a whole timetable export; return the rewritten dates.

    Each has lesson_date and how many lessons were kept, added and removed. Lessons without a
    date are on no timetable and are left out. All tables change together at the end: a load
    that stops leaves the star as it was, and loading an export again rewrites nothing.
    `corrected` must be as the star was built.
    """
    ensure_checkpoint_dir(store.spark)
    folders = before = store.release_folders("star")
    star = {name: jobs.read_stored(store, name, folders) for name in jobs.STAR_ORDER if name.startswith("dim_")}
    grown = add_subjects(star["dim_subject"], lesson_feed)
    if grown is not None:
        folders = folders | {"dim_subject": jobs.write_folder(store, "dim_subject", grown)}
        star["dim_subject"] = jobs.read_stored(store, "dim_subject", folders)

    stored = lessons_and_links(*[jobs.read_stored(store, n, folders) for n in ["fact_lessons", "bridge_group_lesson"]], "lesson_key")
    delivered = lessons_and_links(*delivered_lessons(lesson_feed, star, load_ts), "lesson_id")
    compared = compare(*[side.where("date_key IS NOT NULL") for side in [stored, delivered]]).checkpoint()
    changed = changed_dates(compared)
    periods = changed.select("date_key", week_key().alias("week"), month_key().alias("month")).collect()  # one row per date
    if periods:
        days, weeks, months = ({r[c] for r in periods} for c in ["date_key", "week", "month"])
        facts, bridge = revised_facts(compared, sorted(days), load_ts)
        folders = jobs.replace_slices(store, folders, "fact_lessons", days, facts)
        folders = jobs.replace_slices(store, folders, "bridge_group_lesson", days, bridge)
        weekly, monthly = rollups(store, folders, weeks, months, load_ts, corrected)
        folders = jobs.replace_slices(store, folders, "agg_weekly_group_metrics", weeks, weekly)
        folders = jobs.replace_slices(store, folders, "agg_monthly_subject_metrics", months, monthly)
        folders = folders | {"star_orphans": store.write("star_orphans", _orphans(store, folders))}
    if folders != before:
        store.publish("star", folders)
    return changed.select(key_date("date_key").alias("lesson_date"), "kept", "added", "removed")


def rollups(
    store: TableStore, folders: dict[str, str], weeks: set[int], months: set[int], load_ts: dt.datetime, corrected: bool
) -> tuple[DataFrame, DataFrame]:
    """The weekly and the monthly rollup of some weeks and months, reading the facts of those only."""
    def within(name: str, period: Column, values: set[int]) -> DataFrame:
        return jobs.read_stored(store, name, folders, dated=True).where(period.isin(sorted(values)))

    bridge = within("bridge_group_lesson", week_key(), weeks).drop("date_key")
    weekly = agg_weekly_group_metrics(
        bridge, within("fact_lessons", week_key(), weeks), jobs.read_stored(store, "dim_user", folders),
        within("fact_user_actions", week_key(), weeks), load_ts, corrected,
    )
    monthly = agg_monthly_subject_metrics(
        within("fact_lessons", month_key(), months), within("bridge_group_lesson", month_key(), months).drop("date_key"), load_ts, corrected
    )
    return weekly, monthly


def _orphans(store: TableStore, folders: dict[str, str]) -> DataFrame:
    """star_orphans after a revision; the activity facts, which it doesn't touch, keep theirs."""
    tables = {name: jobs.read_stored(store, name, folders) for name in jobs.STAR_ORDER if name != "fact_user_actions"}
    kept = store.spark.read.parquet(folders["star_orphans"]).where("child_table = 'fact_user_actions'")
    return union_all([jobs.star_orphans(tables), kept])
