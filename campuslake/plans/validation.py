"""Data-quality jobs over the feeds and the normalised tables, and rule-keeping deletes.

The rules are the ones the warehouse schema declares: required columns, primary and
unique keys, row rules, the two label sets, declared text lengths and formats, and
references between tables. The delete jobs apply the declared cascade and set-null
behaviour to whole tables and return new snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.functions.metadata import json_valid
from campuslake.operators.quality import (
    duplicate_keys, duplicate_summary, enum_violations, format_violations, null_violations, orphans,
    predicate_violations, union_all,
)
from campuslake.plans.normalise import NORMALISED_TABLES_SQL, Normalised
from campuslake.plans.star import CLOCK_TIME
from campuslake.sources.feeds import Feeds

# Labels of the two enumerations, in declaration order.
LESSON_TYPES = ["UNKNOWN", "LECTURE", "PRACTICE", "SEMINAR", "LAB", "EXAM"]
AUDITORIUM_TYPES = [
    "CLASSROOM", "LECTURE_HALL", "COMPUTER_LAB", "LABORATORY", "SEMINAR_ROOM", "SPORTS_HALL", "GYM",
    "CONFERENCE_ROOM",
]

# Declared maximum lengths (characters) of feed text columns.
TEXT_LIMITS = {
    "auditorium_feed": {"name": 100, "building": 100, "auditorium_number": 20},
    "lesson_feed": {"subject_name": 100, "auditorium_number": 20},
    "action_feed": {"action_type": 50, "command_name": 50},
}


def check_not_null(norm: Normalised) -> DataFrame:
    return union_all([
        null_violations(norm.lesson_time, "lesson_time", ["lesson_number", "start_time", "end_time"], "lesson_number"),
        null_violations(norm.auditoriums, "auditoriums", ["name", "building", "floor", "type"], "id"),
        null_violations(norm.users, "users", ["tg_id", "is_admin", "created_at"], "id"),
        null_violations(norm.subjects, "subjects", ["name"], "id"),
        null_violations(norm.groups, "groups", ["name"], "id"),
        null_violations(norm.lessons, "lessons", ["subject_name", "lesson_date"], "id"),
        null_violations(norm.user_actions, "user_actions", ["user_id", "action_type", "timestamp"], "id"),
    ])


def check_unique(norm: Normalised) -> DataFrame:
    keys = [
        ("lesson_time", ["lesson_number"]),
        ("groups", ["name"]),
        ("subjects", ["name"]),
        ("auditoriums", ["building", "auditorium_number"]),
        ("users", ["tg_id"]),
        ("group_lesson", ["group_id", "lesson_id"]),
    ] + [(t, ["id"]) for t in ["groups", "subjects", "auditoriums", "users", "lessons", "user_actions"]]
    return union_all(duplicate_keys(norm.table(t), t, k) for t, k in keys)


def check_predicate(norm: Normalised) -> DataFrame:
    return union_all([
        predicate_violations(norm.groups, "groups", {"name_not_empty": F.col("name") != ""}, "id"),
        predicate_violations(norm.subjects, "subjects", {"name_not_empty": F.col("name") != ""}, "id"),
        predicate_violations(norm.auditoriums, "auditoriums", {
            "floor_positive": F.col("floor") > 0,
            "capacity_positive": F.col("capacity").isNull() | (F.col("capacity") > 0),
        }, "id"),
        predicate_violations(norm.lesson_time, "lesson_time", {
            "number_range": F.col("lesson_number").between(1, 7),
            "time_order": F.col("start_time") < F.col("end_time"),
        }, "lesson_number"),
    ])


def check_enum(norm: Normalised) -> DataFrame:
    return union_all([
        enum_violations(norm.lessons, "lessons", "lesson_type", LESSON_TYPES, "id"),
        enum_violations(norm.auditoriums, "auditoriums", "type", AUDITORIUM_TYPES, "id"),
    ])


def _too_long(limits: dict[str, int]) -> dict[str, Column]:
    return {c: F.char_length(F.col(c)) > n for c, n in limits.items()}


def check_types(feeds: Feeds) -> DataFrame:
    def bad_time(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).rlike(CLOCK_TIME)

    actions = _too_long(TEXT_LIMITS["action_feed"])
    actions["metadata"] = ~json_valid("metadata")
    return union_all([
        format_violations(feeds.auditoriums, "auditorium_feed", _too_long(TEXT_LIMITS["auditorium_feed"])),
        format_violations(feeds.lessons, "lesson_feed", _too_long(TEXT_LIMITS["lesson_feed"])),
        format_violations(feeds.actions, "action_feed", actions),
        format_violations(feeds.lesson_time, "lesson_time_feed", {"start_time": bad_time("start_time"), "end_time": bad_time("end_time")}),
    ])


def check_foreign_key(norm: Normalised) -> DataFrame:
    return union_all([
        orphans(norm.users, "users", "group_id", norm.groups, "id", "id"),
        orphans(norm.lessons, "lessons", "subject_name", norm.subjects, "name", "id"),
        orphans(norm.lessons, "lessons", "auditorium_id", norm.auditoriums, "id", "id"),
        orphans(norm.lessons, "lessons", "lesson_number", norm.lesson_time, "lesson_number", "id"),
        orphans(norm.group_lesson, "group_lesson", "group_id", norm.groups, "id", "lesson_id"),
        orphans(norm.group_lesson, "group_lesson", "lesson_id", norm.lessons, "id", "lesson_id"),
        orphans(norm.user_actions, "user_actions", "user_id", norm.users, "id", "id"),
    ])


def quarantine(feed_breaches: DataFrame, norm: Normalised) -> DataFrame:
    """All rule breaches in one table: rule family, table and a description of the row.

    feed_breaches is the result of check_types, which runs before the tables are loaded.
    """
    def tag(df: DataFrame, rule: str, table: Column, detail: Column) -> DataFrame:
        return df.select(F.lit(rule).alias("rule"), table.alias("table_name"), detail.alias("detail"))

    return union_all([
        tag(feed_breaches, "check_types", F.col("feed"), F.concat_ws("=", "column_name", "value")),
        tag(check_not_null(norm), "check_not_null", F.col("table_name"), F.concat_ws(" row ", "column_name", F.col("row_id").cast("string"))),
        tag(check_unique(norm), "check_unique", F.col("table_name"), F.concat_ws("=", "key_columns", "key_value")),
        tag(check_predicate(norm), "check_predicate", F.col("table_name"), F.concat_ws(" row ", "rule", F.col("row_id").cast("string"))),
        tag(check_enum(norm), "check_enum", F.col("table_name"), F.concat_ws("=", F.col("row_id").cast("string"), "value")),
        tag(check_foreign_key(norm), "check_foreign_key", F.col("child_table"), F.concat_ws("=", "child_column", "value")),
    ])


FEED_KEYS = {
    "lesson_time_feed": ["lesson_number"],
    "auditorium_feed": ["building", "auditorium_number"],
    "user_feed": ["tg_id"],
    "lesson_feed": ["group_name", "subject_name", "lesson_type", "building", "auditorium_number", "lesson_number", "lesson_date"],
    "action_feed": ["tg_id", "action_type", "timestamp"],
    "group_change_feed": ["seq"],
}


def feed_duplicate_summary(feeds: Feeds) -> DataFrame:
    return union_all(duplicate_summary(feeds[name], name, key) for name, key in FEED_KEYS.items())


def delete_cascade(
    norm: Normalised, subject_names: DataFrame, group_ids: DataFrame, user_ids: DataFrame
) -> dict[str, DataFrame]:
    """The eight tables after deleting subjects (by name), groups and users (by id).

    A subject takes its lessons and their links with it, a group its links, a user
    their actions. Users of a deleted group stay without a group. Each argument is a
    one-column DataFrame of keys.
    """
    names = subject_names.toDF("subject_name").where(F.col("subject_name").isNotNull()).distinct()
    gids = group_ids.toDF("group_id").distinct()
    uids = user_ids.toDF("user_id").distinct()
    lessons = norm.lessons.join(names, "subject_name", "left_anti")
    gone_lessons = norm.lessons.join(names, "subject_name", "left_semi").select(F.col("id").alias("lesson_id"))
    users = (
        norm.users.join(uids.withColumnRenamed("user_id", "id"), "id", "left_anti")
        .join(gids.withColumn("_gone", F.lit(True)), "group_id", "left")
        .withColumn("group_id", F.when(F.col("_gone").isNull(), F.col("group_id")))
    )
    return {
        "groups": norm.groups.join(gids.withColumnRenamed("group_id", "id"), "id", "left_anti"),
        "subjects": norm.subjects.join(names.withColumnRenamed("subject_name", "name"), "name", "left_anti"),
        "auditoriums": norm.auditoriums,
        "users": users.select(*norm.users.columns),
        "lesson_time": norm.lesson_time,
        "lessons": lessons.select(*norm.lessons.columns),
        "group_lesson": norm.group_lesson.join(gone_lessons, "lesson_id", "left_anti").join(gids, "group_id", "left_anti").select(*norm.group_lesson.columns),
        "user_actions": norm.user_actions.join(uids, "user_id", "left_anti").select(*norm.user_actions.columns),
    }


CASCADE_CHANGED = ["groups", "subjects", "users", "lessons", "group_lesson", "user_actions"]


def delete_set_null(
    norm: Normalised, group_ids: DataFrame, auditorium_ids: DataFrame, lesson_numbers: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete groups, rooms and slots, clearing the references to them.

    Returns the changed tables (users, lessons and the three parents) and one row per
    cleared reference: table_name, row_id, column_name, old_value.
    """
    gids = group_ids.toDF("_gid").distinct().withColumn("_g_hit", F.lit(True))
    aids = auditorium_ids.toDF("_aid").distinct().withColumn("_a_hit", F.lit(True))
    nums = lesson_numbers.toDF("_num").distinct().withColumn("_n_hit", F.lit(True))

    users = norm.users.join(gids, F.col("group_id") == F.col("_gid"), "left")
    lessons = (
        norm.lessons.join(aids, F.col("auditorium_id") == F.col("_aid"), "left")
        .join(nums, F.col("lesson_number") == F.col("_num"), "left")
    )
    changes = union_all([
        users.where(F.col("_g_hit")).select(
            F.lit("users").alias("table_name"), F.col("id").alias("row_id"), F.lit("group_id").alias("column_name"),
            F.col("group_id").cast("string").alias("old_value"),
        ),
        lessons.where(F.col("_a_hit")).select(
            F.lit("lessons").alias("table_name"), F.col("id").alias("row_id"), F.lit("auditorium_id").alias("column_name"),
            F.col("auditorium_id").cast("string").alias("old_value"),
        ),
        lessons.where(F.col("_n_hit")).select(
            F.lit("lessons").alias("table_name"), F.col("id").alias("row_id"), F.lit("lesson_number").alias("column_name"),
            F.col("lesson_number").cast("string").alias("old_value"),
        ),
    ])
    tables = {
        "users": users.withColumn("group_id", F.when(F.col("_g_hit"), F.lit(None)).otherwise(F.col("group_id")).cast("long")).select(*norm.users.columns),
        "lessons": lessons.withColumn("auditorium_id", F.when(F.col("_a_hit"), F.lit(None)).otherwise(F.col("auditorium_id")).cast("long"))
        .withColumn("lesson_number", F.when(F.col("_n_hit"), F.lit(None)).otherwise(F.col("lesson_number")).cast("int"))
        .select(*norm.lessons.columns),
        "groups": norm.groups.join(gids, F.col("id") == F.col("_gid"), "left_anti"),
        "auditoriums": norm.auditoriums.join(aids, F.col("id") == F.col("_aid"), "left_anti"),
        "lesson_time": norm.lesson_time.join(nums, F.col("lesson_number") == F.col("_num"), "left_anti"),
    }
    return tables, changes


_N = "WITH " + NORMALISED_TABLES_SQL

# Reference SQL for the checks that plain SQL can state (DuckDB dialect).
CHECK_NOT_NULL_SQL = _N + """
SELECT 'lesson_time' AS table_name, c AS column_name, CAST(lesson_number AS BIGINT) AS row_id FROM lesson_time,
  (VALUES ('lesson_number'), ('start_time'), ('end_time')) v(c)
  WHERE (c = 'lesson_number' AND lesson_number IS NULL) OR (c = 'start_time' AND start_time IS NULL) OR (c = 'end_time' AND end_time IS NULL)
UNION ALL SELECT 'auditoriums', 'name', id FROM auditoriums WHERE name IS NULL
UNION ALL SELECT 'auditoriums', 'building', id FROM auditoriums WHERE building IS NULL
UNION ALL SELECT 'auditoriums', 'floor', id FROM auditoriums WHERE floor IS NULL
UNION ALL SELECT 'auditoriums', 'type', id FROM auditoriums WHERE type IS NULL
UNION ALL SELECT 'users', 'tg_id', id FROM users WHERE tg_id IS NULL
UNION ALL SELECT 'users', 'is_admin', id FROM users WHERE is_admin IS NULL
UNION ALL SELECT 'users', 'created_at', id FROM users WHERE created_at IS NULL
UNION ALL SELECT 'subjects', 'name', id FROM subjects WHERE name IS NULL
UNION ALL SELECT 'groups', 'name', id FROM groups WHERE name IS NULL
UNION ALL SELECT 'lessons', 'subject_name', id FROM lessons WHERE subject_name IS NULL
UNION ALL SELECT 'lessons', 'lesson_date', id FROM lessons WHERE lesson_date IS NULL
UNION ALL SELECT 'user_actions', 'user_id', id FROM user_actions WHERE user_id IS NULL
UNION ALL SELECT 'user_actions', 'action_type', id FROM user_actions WHERE action_type IS NULL
UNION ALL SELECT 'user_actions', 'timestamp', id FROM user_actions WHERE "timestamp" IS NULL"""

CHECK_PREDICATE_SQL = _N + """
SELECT 'groups' AS table_name, 'name_not_empty' AS rule, id AS row_id FROM groups WHERE name = ''
UNION ALL SELECT 'subjects', 'name_not_empty', id FROM subjects WHERE name = ''
UNION ALL SELECT 'auditoriums', 'floor_positive', id FROM auditoriums WHERE floor <= 0
UNION ALL SELECT 'auditoriums', 'capacity_positive', id FROM auditoriums WHERE capacity <= 0
UNION ALL SELECT DISTINCT 'lesson_time', 'number_range', CAST(lesson_number AS BIGINT) FROM lesson_time WHERE lesson_number NOT BETWEEN 1 AND 7
UNION ALL SELECT DISTINCT 'lesson_time', 'time_order', CAST(lesson_number AS BIGINT) FROM lesson_time WHERE NOT (start_time < end_time)"""

CHECK_ENUM_SQL = _N + """
SELECT 'lessons' AS table_name, id AS row_id, lesson_type AS value FROM lessons
  WHERE lesson_type NOT IN ('UNKNOWN', 'LECTURE', 'PRACTICE', 'SEMINAR', 'LAB', 'EXAM')
UNION ALL SELECT 'auditoriums', id, type FROM auditoriums
  WHERE type NOT IN ('CLASSROOM', 'LECTURE_HALL', 'COMPUTER_LAB', 'LABORATORY', 'SEMINAR_ROOM', 'SPORTS_HALL', 'GYM', 'CONFERENCE_ROOM')"""

CHECK_TYPES_SQL = """
SELECT 'auditorium_feed' AS feed, c AS column_name, v AS value FROM (
  SELECT 'name' AS c, name AS v, 100 AS n FROM auditorium_feed
  UNION ALL SELECT 'building', building, 100 FROM auditorium_feed
  UNION ALL SELECT 'auditorium_number', auditorium_number, 20 FROM auditorium_feed) WHERE length(v) > n
UNION ALL SELECT 'lesson_feed', c, v FROM (
  SELECT 'subject_name' AS c, subject_name AS v, 100 AS n FROM lesson_feed
  UNION ALL SELECT 'auditorium_number', auditorium_number, 20 FROM lesson_feed) WHERE length(v) > n
UNION ALL SELECT 'action_feed', c, v FROM (
  SELECT 'action_type' AS c, action_type AS v, 50 AS n FROM action_feed
  UNION ALL SELECT 'command_name', command_name, 50 FROM action_feed) WHERE length(v) > n
UNION ALL SELECT 'action_feed', 'metadata', metadata FROM action_feed WHERE metadata IS NOT NULL AND NOT json_valid(metadata)
UNION ALL SELECT 'lesson_time_feed', c, v FROM (
  SELECT 'start_time' AS c, start_time AS v FROM lesson_time_feed UNION ALL SELECT 'end_time', end_time FROM lesson_time_feed)
  WHERE v IS NOT NULL AND NOT regexp_full_match(v, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"""

FEED_DUPLICATE_SUMMARY_SQL = """
WITH s AS (
  SELECT 'lesson_time_feed' AS feed, (SELECT count(*) FROM lesson_time_feed) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM lesson_time_feed)) AS distinct_rows,
         (SELECT count(*) FROM (SELECT lesson_number FROM (SELECT DISTINCT * FROM lesson_time_feed) GROUP BY lesson_number HAVING count(*) > 1)) AS conflicting_keys
  UNION ALL SELECT 'auditorium_feed', (SELECT count(*) FROM auditorium_feed), (SELECT count(*) FROM (SELECT DISTINCT * FROM auditorium_feed)),
         (SELECT count(*) FROM (SELECT building, auditorium_number FROM (SELECT DISTINCT * FROM auditorium_feed) GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'user_feed', (SELECT count(*) FROM user_feed), (SELECT count(*) FROM (SELECT DISTINCT * FROM user_feed)),
         (SELECT count(*) FROM (SELECT tg_id FROM (SELECT DISTINCT * FROM user_feed) GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'lesson_feed', (SELECT count(*) FROM lesson_feed), (SELECT count(*) FROM (SELECT DISTINCT * FROM lesson_feed)), 0
  UNION ALL SELECT 'action_feed', (SELECT count(*) FROM action_feed), (SELECT count(*) FROM (SELECT DISTINCT * FROM action_feed)),
         (SELECT count(*) FROM (SELECT tg_id, action_type, "timestamp" FROM (SELECT DISTINCT * FROM action_feed) GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'group_change_feed', (SELECT count(*) FROM group_change_feed), (SELECT count(*) FROM (SELECT DISTINCT * FROM group_change_feed)),
         (SELECT count(*) FROM (SELECT seq FROM (SELECT DISTINCT * FROM group_change_feed) GROUP BY ALL HAVING count(*) > 1))
)
SELECT feed, rows, distinct_rows, rows - distinct_rows AS repeated_rows, conflicting_keys FROM s"""
