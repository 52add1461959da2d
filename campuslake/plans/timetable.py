"""Timetable analytics: clashes, room use, free capacity, oversubscription, lecture
streams and teaching hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.functions.dates import month_start, week_start
from campuslake.operators.components import min_label_components
from campuslake.plans.normalise import NORMALISED_TABLES_SQL
from campuslake.plans.star import STAR_TABLES_SQL

TEACHING_SLOTS_PER_WEEK = 42  # six teaching days of seven slots


def room_double_bookings(lessons: DataFrame) -> DataFrame:
    return (
        lessons.where(F.col("auditorium_id").isNotNull() & F.col("lesson_number").isNotNull())
        .groupBy("auditorium_id", "lesson_date", "lesson_number")
        .agg(F.count(F.lit(1)).alias("lessons"), F.countDistinct("subject_name").alias("subjects"))
        .where(F.col("lessons") >= 2)
    )


def group_timetable_clashes(group_lesson: DataFrame, lessons: DataFrame) -> DataFrame:
    slotted = lessons.where(F.col("lesson_number").isNotNull()).select(F.col("id").alias("lesson_id"), "lesson_date", "lesson_number")
    return (
        group_lesson.join(slotted, "lesson_id")
        .groupBy("group_id", "lesson_date", "lesson_number")
        .agg(F.countDistinct("lesson_id").alias("lessons"))
        .where(F.col("lessons") >= 2)
    )


def _distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a calendar-like column (days, weeks, slots): a short list."""
    return [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()]


def room_utilisation_weekly(auditoriums: DataFrame, lessons: DataFrame) -> DataFrame:
    """Occupied share of each room's 42 weekly slots, for every room and lesson week."""
    weeks = _distinct_values(lessons.select(week_start("lesson_date").alias("week_start")), "week_start")
    grid = auditoriums.select(
        F.col("id").alias("auditorium_id"),
        F.explode(F.array(*[F.lit(w) for w in weeks]) if weeks else F.array().cast("array<date>")).alias("week_start"),
    )
    occupied = (
        lessons.where(F.col("auditorium_id").isNotNull() & F.col("lesson_number").between(1, 7))
        .select("auditorium_id", "lesson_date", "lesson_number")
        .distinct()
        .groupBy("auditorium_id", week_start("lesson_date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("occupied_slots"))
    )
    return grid.join(occupied, ["auditorium_id", "week_start"], "left").select(
        "auditorium_id", "week_start", F.coalesce("occupied_slots", F.lit(0)).cast("long").alias("occupied_slots"),
        (F.coalesce("occupied_slots", F.lit(0)) / TEACHING_SLOTS_PER_WEEK).cast("double").alias("utilisation"),
    )


def free_room_counts_by_slot(auditoriums: DataFrame, lessons: DataFrame, dim_lesson_time: DataFrame) -> DataFrame:
    """Free rooms and seats per (teaching day, slot, building)."""
    days = _distinct_values(lessons, "lesson_date")
    slots = _distinct_values(dim_lesson_time, "lesson_number")
    rooms = auditoriums.select(F.col("id").alias("auditorium_id"), "building", "capacity")
    totals = rooms.groupBy("building").agg(F.count(F.lit(1)).alias("_rooms"), F.sum("capacity").alias("_seats"))
    grid = totals.select(
        "building", "_rooms", "_seats",
        F.explode(F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")).alias("lesson_date"),
    ).select("*", F.explode(F.array(*[F.lit(s) for s in slots]) if slots else F.array().cast("array<int>")).alias("lesson_number"))
    busy = (
        lessons.where(F.col("auditorium_id").isNotNull())
        .select("auditorium_id", "lesson_date", "lesson_number")
        .distinct()
        .join(rooms, "auditorium_id")
        .groupBy("lesson_date", "lesson_number", "building")
        .agg(F.count(F.lit(1)).alias("_busy"), F.sum("capacity").alias("_busy_seats"))
    )
    return grid.join(busy, ["lesson_date", "lesson_number", "building"], "left").select(
        "lesson_date", F.col("lesson_number").cast("int"), "building",
        (F.col("_rooms") - F.coalesce("_busy", F.lit(0))).cast("long").alias("free_rooms"),
        (F.coalesce("_seats", F.lit(0)) - F.coalesce("_busy_seats", F.lit(0))).cast("long").alias("free_seats"),
    )


def room_capacity_shortfall(fact_lessons: DataFrame, dim_auditorium: DataFrame) -> DataFrame:
    return (
        fact_lessons.join(dim_auditorium.select("auditorium_key", "capacity"), "auditorium_key")
        .where(F.col("capacity").isNotNull() & (F.col("total_students") > F.col("capacity")))
        .select("lesson_key", "auditorium_key", "capacity", "total_students",
                (F.col("total_students") - F.col("capacity")).cast("long").alias("shortfall"))
    )


def lecture_streams(groups: DataFrame, group_lesson: DataFrame) -> DataFrame:
    """Connected sets of groups that share lessons, directly or through other groups."""
    comps = min_label_components(
        groups.select(F.col("id").alias("node")),
        group_lesson.select(F.col("group_id").alias("node"), F.col("lesson_id").alias("container")),
    )
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("stream_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("group_id"), F.col("component").alias("stream_id"), "stream_size"
    )


def _seconds_of_day(c: str):
    parts = F.split(F.col(c), ":")
    return parts[0].cast("int") * 3600 + parts[1].cast("int") * 60 + parts[2].cast("int")


def group_subject_hours(group_lesson: DataFrame, lessons: DataFrame, dim_lesson_time: DataFrame) -> DataFrame:
    """Lessons and teaching minutes per group, subject, month and lesson type."""
    slots = dim_lesson_time.select(
        "lesson_number", ((_seconds_of_day("end_time") - _seconds_of_day("start_time")) / 60).cast("long").alias("_minutes")
    )
    return (
        group_lesson.join(lessons.withColumnRenamed("id", "lesson_id"), "lesson_id")
        .join(F.broadcast(slots), "lesson_number")  # the slot table is a handful of rows
        .groupBy("group_id", "subject_name", month_start("lesson_date").alias("month_start"), "lesson_type")
        .agg(F.countDistinct("lesson_id").alias("lessons"), F.sum("_minutes").alias("minutes"))
    )


_N = "WITH " + NORMALISED_TABLES_SQL

# Reference SQL (DuckDB dialect) for the timetable analytics.
ROOM_DOUBLE_BOOKINGS_SQL = _N + """
SELECT auditorium_id, lesson_date, lesson_number, count(*) AS lessons, count(DISTINCT subject_name) AS subjects
FROM lessons WHERE auditorium_id IS NOT NULL AND lesson_number IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

ROOM_UTILISATION_WEEKLY_SQL = _N + """,
weeks AS (SELECT DISTINCT date_trunc('week', lesson_date)::DATE AS week_start FROM lessons),
occ AS (SELECT auditorium_id, date_trunc('week', lesson_date)::DATE AS week_start, count(DISTINCT (lesson_date, lesson_number)) AS n
        FROM lessons WHERE auditorium_id IS NOT NULL AND lesson_number BETWEEN 1 AND 7 GROUP BY 1, 2)
SELECT a.id AS auditorium_id, w.week_start, coalesce(o.n, 0) AS occupied_slots, coalesce(o.n, 0) / 42 AS utilisation
FROM auditoriums a CROSS JOIN weeks w LEFT JOIN occ o ON o.auditorium_id = a.id AND o.week_start = w.week_start"""

FREE_ROOM_COUNTS_BY_SLOT_SQL = _N + "," + STAR_TABLES_SQL + """,
grid AS (SELECT d.lesson_date, s.lesson_number, b.building FROM (SELECT DISTINCT lesson_date FROM lessons) d
         CROSS JOIN (SELECT lesson_number FROM dim_lesson_time) s CROSS JOIN (SELECT DISTINCT building FROM auditoriums) b)
SELECT g.lesson_date, g.lesson_number, g.building,
       count(a.id) AS free_rooms, coalesce(sum(a.capacity), 0) AS free_seats
FROM grid g LEFT JOIN auditoriums a ON a.building IS NOT DISTINCT FROM g.building
  AND NOT EXISTS (SELECT 1 FROM lessons l WHERE l.auditorium_id = a.id AND l.lesson_date = g.lesson_date AND l.lesson_number = g.lesson_number)
GROUP BY 1, 2, 3"""
