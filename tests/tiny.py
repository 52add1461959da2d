"""A made-up university small enough to work out every result by hand."""

import datetime as dt
import os

from campuslake.sources.feeds import FEED_SCHEMAS

T, D = dt.datetime, dt.date

ROWS = {
    "lesson_time_feed": [(1, "08:00:00", "09:30:00"), (2, "10:00:00", "11:00:00"), (1, "08:00:00", "09:30:00")],
    "auditorium_feed": [("Hall", "101", "A", 1, 2, "LECTURE_HALL"), ("Lab", "7", "B", 2, 30, "LABORATORY")],
    "user_feed": [
        (1, "24-MATH", True, T(2026, 6, 1, 9)), (2, "24-MATH", False, T(2026, 6, 1, 10)), (3, "25-BIO", False, T(2026, 6, 2, 9)),
        (4, None, False, T(2026, 5, 1, 9)),
    ],
    # Tuesday to Thursday of one week; the lecture is shared, the practice is online.
    "lesson_feed": [
        ("24-MATH", "Algebra", "LECTURE", "A", "101", 1, D(2026, 6, 16)), ("25-BIO", "Algebra", "LECTURE", "A", "101", 1, D(2026, 6, 16)),
        ("25-BIO", "Botany", "LAB", "B", "7", 2, D(2026, 6, 17)), ("24-MATH", "Algebra", "PRACTICE", None, None, 1, D(2026, 6, 18)),
        ("24-MATH", "Chess", "SEMINAR", "B", "7", 1, D(2026, 6, 18)),
    ],
    "action_feed": [
        (1, "COMMAND", "/now", T(2026, 6, 15, 10), None), (1, "API_CALL", "get_now", T(2026, 6, 15, 10, 0, 30), None),
        (1, "COMMAND", "/day", T(2026, 6, 16, 9), None), (1, "COMMAND", "/day", T(2026, 6, 16, 9), None),
        (2, "COMMAND", "/now", T(2026, 6, 16, 9, 30), None), (3, "COMMAND", "/now", T(2026, 5, 10, 8), None),
        (99, "COMMAND", "/now", T(2026, 6, 16, 8), None),
    ],
    "group_change_feed": [(1, 2, "25-BIO", D(2026, 6, 20)), (2, 99, "25-BIO", D(2026, 6, 20)), (3, 3, None, D(2026, 6, 21))],
}


def write_feeds(spark, folder: str, **changed) -> str:
    """Write the feeds as Parquet, some with other rows, and return the folder."""
    for name, rows in {**ROWS, **changed}.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
