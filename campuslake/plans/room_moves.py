"""New rooms for lessons whose room is too small or taken by another lesson.

Lessons choose from the largest down, each the smallest free room that holds it. Written
as one sequence per slot, from the largest size down with rooms before lessons of the same
size, that is bracket matching: a free room opens a bracket, and a lesson closes the one
opened last. Brackets that match sit at the same nesting depth with nothing at that depth
in between. Depths are running sums, so the choice needs no loop over the lessons and no
task that holds a whole slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT = ["date_key", "lesson_time_key"]


def _free_rooms(placed: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rooms with seats where no lesson stays, for each slot in which a lesson must move.

    Slots are calendar days times daily slots, a short list whatever the data's size.
    """
    slots = placed.where(~F.col("stays")).select(F.struct(*SLOT).alias("slot")).distinct()
    wanted = [F.struct(F.lit(r.slot[0]).alias(SLOT[0]), F.lit(r.slot[1]).cast("long").alias(SLOT[1])) for r in slots.collect()]
    seated = rooms.where(F.col("capacity") >= 1)
    if not wanted:
        return seated.limit(0).select(F.lit(0).alias(SLOT[0]), F.lit(0).cast("long").alias(SLOT[1]), "auditorium_key", "capacity")
    grid = seated.withColumn("slot", F.explode(F.array(*wanted))).select("slot.*", "auditorium_key", "capacity")
    return grid.join(placed.where("stays").select(*SLOT, "auditorium_key"), [*SLOT, "auditorium_key"], "left_anti")


def room_reassignment_plan(fact_lessons: DataFrame, dim_auditorium: DataFrame) -> DataFrame:
    """lesson_key, old and new auditorium_key and total_students of each lesson that must move.

    In each booked room the largest lesson that fits stays (then the smaller lesson_key); a
    room of unknown capacity fits any lesson booked in it but takes none from elsewhere.
    new_auditorium_key is NULL when no sufficient room is left.
    """
    rooms = dim_auditorium.select("auditorium_key", "capacity")
    fits = F.col("capacity").isNull() | (F.col("capacity") >= F.col("total_students"))
    by_claim = Window.partitionBy(*SLOT, "auditorium_key").orderBy(F.desc("fits"), F.desc("total_students"), "lesson_key")
    placed = (
        fact_lessons.select(*SLOT, "lesson_key", "auditorium_key", "total_students")
        .join(rooms, "auditorium_key")
        .withColumn("fits", fits)
        .withColumn("stays", F.col("fits") & (F.row_number().over(by_claim) == 1))
    )
    moving = placed.where(~F.col("stays")).select(
        *SLOT, F.col("total_students").cast("long").alias("size"), "lesson_key", "auditorium_key", F.col("lesson_key").alias("turn")
    )
    free = _free_rooms(placed, rooms).select(
        *SLOT, F.col("capacity").cast("long").alias("size"), F.lit(None).cast("long").alias("lesson_key"), "auditorium_key",
        (-F.col("auditorium_key")).alias("turn"),
    )
    is_room = F.col("lesson_key").isNull()
    brackets = free.unionByName(moving).withColumn("is_room", is_room)
    ranked = brackets.withColumn("nth", F.row_number().over(Window.partitionBy(*SLOT, "size", "is_room").orderBy("turn")))

    larger = Window.partitionBy(*SLOT).orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = brackets.groupBy(*SLOT, "size").agg(
        F.count_if("is_room").alias("opened"), F.count_if(~F.col("is_room")).alias("closed")
    ).withColumn("above", F.coalesce(F.sum(F.col("opened") - F.col("closed")).over(larger), F.lit(0)))
    depth = F.col("above") + F.when(F.col("is_room"), F.col("nth")).otherwise(F.col("opened") - F.col("nth") + 1)
    same_depth = Window.partitionBy(*SLOT, "depth").orderBy(F.desc("size"), F.desc("is_room"), "nth")
    matched = (
        ranked.join(sizes.drop("closed"), [*SLOT, "size"])
        .withColumn("depth", depth)
        .withColumn("new_auditorium_key", F.lag(F.when(F.col("is_room"), F.col("auditorium_key"))).over(same_depth))
    )
    return matched.where(~F.col("is_room")).select(
        "lesson_key", F.col("auditorium_key").alias("old_auditorium_key"), "new_auditorium_key", F.col("size").alias("total_students")
    )
