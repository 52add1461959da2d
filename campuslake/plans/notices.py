"""What the chat bot sends: each group's classes per day, and what changed in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.operators.ordering import min_key

# Copies of a changed day, so that the members of a very large group are served by several tasks.
NOTICE_SPREAD = 8

CLASS_COLUMNS = ["lesson_number", "subject_name", "lesson_type", "building", "auditorium_number"]


def group_day_timetable(links: DataFrame, rooms: DataFrame, slots: DataFrame) -> DataFrame:
    """group_name, lesson_date and the day's classes in order of slot, then lesson.

    `links` has one row per group and lesson it attends, with the room as a struct
    (normalise.lesson_link_rows). Lessons in one slot are ordered like their ids: by
    subject, type and room, online last. An online class has no room, and a slot outside
    the slot table no times.
    """
    place = rooms.select(F.struct("building", "auditorium_number").alias("_room"), F.col("name").alias("room_name"), "floor")
    known = (
        links.join(place, "_room", "left")
        .join(F.broadcast(slots.select("lesson_number", "start_time", "end_time")), "lesson_number", "left")  # at most seven slots
        .withColumn("building", F.col("_room.building"))
    )
    shown = F.struct("lesson_number", "start_time", "end_time", "subject_name", "lesson_type", "room_name", "building", "floor")
    order = min_key("lesson_number", "subject_name", "lesson_type", "building", "_room.auditorium_number")
    classes = F.sort_array(F.collect_list(F.struct(*order, shown.alias("shown"))))
    return known.groupBy("group_name", "lesson_date").agg(F.transform(classes, lambda c: c["shown"]).alias("classes"))


def _class_list(only: Column) -> Column:
    """The classes for which `only` holds, ordered by their columns with NULLs last."""
    entry = F.struct(*min_key(*CLASS_COLUMNS), F.struct(*CLASS_COLUMNS).alias("shown"))
    return F.transform(F.sort_array(F.collect_list(F.when(only, entry))), lambda c: c["shown"])


def timetable_change_notices(old: DataFrame, new: DataFrame, accounts: DataFrame) -> DataFrame:
    """One notice per user and day on which their group's classes differ between two exports.

    Both exports go through one aggregate that tells for each distinct class which of them
    hold it, so unchanged classes are gone before anything is joined to the users.
    """
    columns = ["group_name", "lesson_date", *CLASS_COLUMNS]
    both = old.select(*columns, F.lit(True).alias("_old")).unionByName(new.select(*columns, F.lit(False).alias("_old")))
    changed = (
        both.where(F.col("group_name") != "")
        .groupBy(*columns)
        .agg(F.max("_old").alias("_any_old"), F.min("_old").alias("_all_old"))
        .where(F.col("_any_old") == F.col("_all_old"))
        .groupBy("group_name", "lesson_date")
        .agg(_class_list(~F.col("_all_old")).alias("added"), _class_list(F.col("_all_old")).alias("removed"))
    )
    spread = changed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(NOTICE_SPREAD - 1))))
    members = accounts.select("tg_id", "group_name", F.pmod(F.hash("tg_id"), F.lit(NOTICE_SPREAD)).alias("_part"))
    return members.join(spread, ["group_name", "_part"]).select("tg_id", "lesson_date", "added", "removed")
