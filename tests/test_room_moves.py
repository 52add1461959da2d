"""Room moves against the choice made one lesson at a time."""

import random
from collections import defaultdict

from campuslake import configure
from campuslake.plans.room_moves import room_reassignment_plan


def one_by_one(lessons, rooms):
    capacity, plan = dict(rooms), []
    by_slot = defaultdict(list)
    for slot_date, slot, lesson, room, students in lessons:
        if room is not None:
            by_slot[slot_date, slot].append((students, lesson, room))
    for booked in by_slot.values():
        stays = {}
        for students, lesson, room in sorted(booked, key=lambda b: (-b[0], b[1])):
            if room not in stays and (capacity[room] is None or capacity[room] >= students):
                stays[room] = lesson
        taken = set(stays)
        for students, lesson, room in sorted(booked, key=lambda b: (-b[0], b[1])):
            if stays.get(room) == lesson:
                continue
            free = [(c, r) for r, c in rooms if c is not None and c >= max(students, 1) and r not in taken]
            new = min(free)[1] if free else None
            taken.add(new)
            plan.append((lesson, room, new, students))
    return sorted(plan)


def test_every_lesson_gets_the_room_it_would_choose_in_turn(spark):
    configure(spark)
    rng = random.Random(5)
    rooms = [(key, rng.choice([None, 0, 1, 5, 5, 10, 20, 20, 30])) for key in range(1, 31)]
    lessons = [
        (20260601 + rng.randrange(3), rng.randrange(1, 4), key, rng.choice([None, *range(1, 21)]), rng.choice([0, 1, 4, 5, 6, 10, 15, 20, 25, 40]))
        for key in range(1, 301)
    ]
    facts = spark.createDataFrame(lessons, "date_key int, lesson_time_key long, lesson_key long, auditorium_key long, total_students long")
    plan = room_reassignment_plan(facts, spark.createDataFrame(rooms, "auditorium_key long, capacity int"))
    want = one_by_one(lessons, rooms)
    assert sorted(map(tuple, plan.collect())) == want
    assert {None} < {new for _, _, new, _ in want}


def test_nothing_moves_when_all_fits(spark):
    facts = spark.createDataFrame([(20260601, 1, 1, 1, 5)], "date_key int, lesson_time_key long, lesson_key long, auditorium_key long, total_students long")
    assert room_reassignment_plan(facts, spark.createDataFrame([(1, 5)], "auditorium_key long, capacity int")).collect() == []
