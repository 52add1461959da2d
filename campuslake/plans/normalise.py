"""Feeds → the eight normalised tables.

Each loader deduplicates, resolves references and numbers rows 1..n in a stated total
order, so that a rerun on the same feeds yields the same ids. Deduplication runs as a
partial aggregate (first_per_key) and numbering as a range-partitioned pass
(assign_ids); neither sends a hot key's rows to one task.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_LOAD_TS, lit_ts
from campuslake.operators.dedup import first_of_gathered, first_per_key
from campuslake.operators.keys import assign_ids, ids_are_dense
from campuslake.sources.feeds import Feeds

TABLE_ORDER = [
    "groups", "subjects", "auditoriums", "users",
    "lesson_time", "lessons", "group_lesson", "user_actions",
]


def load_lesson_time(feed: DataFrame) -> DataFrame:
    """Distinct slot rows, carried unchanged; rule breaches are left to the checks."""
    return feed.select("lesson_number", "start_time", "end_time").distinct()


def room_rows(feed: DataFrame) -> DataFrame:
    """The rows of load_auditoriums before numbering: one per (building, number)."""
    return first_per_key(feed, ["building", "auditorium_number"], ["name", "floor", "capacity", "type"], small_groups=True)


def load_auditoriums(feed: DataFrame) -> DataFrame:
    """One room per (building, auditorium_number), NULLs equal; ids in that order."""
    numbered = assign_ids(room_rows(feed), ["building", "auditorium_number"])
    return numbered.select("id", "name", "auditorium_number", "building", "floor", "capacity", "type")


def group_names(user_feed: DataFrame) -> DataFrame:
    """Distinct, non-empty group names of the user feed, as `name`."""
    return (
        user_feed.select(F.col("group_name").alias("name"))
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
    )


def load_groups(user_feed: DataFrame) -> DataFrame:
    """Distinct, non-empty group names of the user feed, numbered by name."""
    return assign_ids(group_names(user_feed), ["name"]).select("id", "name")


def load_accounts(user_feed: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """One row per account (tg_id) with the attributes load_users keeps, before numbering.

    Among an account's rows the kept one has an unknown admin flag first, then admins,
    then the rest; then the smallest group name (empty names count as none, so they
    sort like NULL, last) and the earliest registration. Ordering by group name is the
    same as ordering by group id, since groups are numbered by name. Reports that only
    count or label users read this table and need no user ids.
    """
    admin_rank = (
        F.when(F.col("is_admin").isNull(), 0).when(F.col("is_admin"), 1).otherwise(2)
    )
    rows = user_feed.where(F.col("tg_id").isNotNull()).select(
        "tg_id",
        F.when(F.col("group_name") != "", F.col("group_name")).alias("group_name"),
        "is_admin", "created_at", admin_rank.alias("_admin_rank"),
    )
    first = first_per_key(rows, ["tg_id"], ["_admin_rank", "group_name", "created_at"], small_groups=True)
    return first.select(
        "tg_id", "group_name", "is_admin",
        F.coalesce(F.col("created_at"), lit_ts(load_ts)).alias("created_at"),
    )


def number_accounts(accounts: DataFrame, groups: DataFrame) -> DataFrame:
    """The users table: accounts numbered by tg_id, with their group resolved to its id."""
    numbered = assign_ids(accounts, ["tg_id"])
    return numbered.join(
        groups.select(F.col("name").alias("group_name"), F.col("id").alias("group_id")), "group_name", "left"
    ).select("id", "tg_id", "group_id", "is_admin", "created_at")


def load_users(user_feed: DataFrame, groups: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """One user per account: an unknown admin flag first, then admins, then the rest."""
    return number_accounts(load_accounts(user_feed, load_ts), groups)


def subject_names(lesson_feed: DataFrame) -> DataFrame:
    """Distinct subject names, NULL and empty included, as `name`."""
    return lesson_feed.select(F.col("subject_name").alias("name")).distinct()


def load_subjects(lesson_feed: DataFrame) -> DataFrame:
    """Distinct subject names, NULL and empty included, numbered by name."""
    return assign_ids(subject_names(lesson_feed), ["name"]).select("id", "name")


def resolve_rooms(lesson_feed: DataFrame, auditoriums: DataFrame) -> DataFrame:
    """Lesson feed rows with auditorium_id: exact building and number match, else NULL."""
    rooms = auditoriums.select("building", "auditorium_number", F.col("id").alias("auditorium_id"))
    return lesson_feed.join(rooms, ["building", "auditorium_number"], "left")


LESSON_COLUMNS = ["subject_name", "lesson_type", "auditorium_id", "lesson_number", "lesson_date"]
LESSON_ORDER = ["lesson_date", "lesson_number", "subject_name", "lesson_type", "auditorium_id"]


def load_lessons(resolved: DataFrame) -> DataFrame:
    """One lesson per distinct (subject, type, room, slot, date), NULLs equal."""
    distinct = resolved.select(*LESSON_COLUMNS).distinct()
    return assign_ids(distinct, LESSON_ORDER).select("id", *LESSON_COLUMNS)


def load_group_lesson(resolved: DataFrame, groups: DataFrame, lessons: DataFrame) -> DataFrame:
    """Distinct (group_id, lesson_id) links; only the room matches NULL to NULL."""
    fed = (
        resolved.join(groups.select(F.col("name").alias("group_name"), F.col("id").alias("group_id")), "group_name")
        .select("group_id", *LESSON_COLUMNS)
        .distinct()
        .alias("f")
    )
    les = lessons.alias("l")
    cond = [
        F.col("f.subject_name") == F.col("l.subject_name"),
        F.col("f.lesson_type") == F.col("l.lesson_type"),
        F.col("f.lesson_number") == F.col("l.lesson_number"),
        F.col("f.lesson_date") == F.col("l.lesson_date"),
        F.col("f.auditorium_id").eqNullSafe(F.col("l.auditorium_id")),
    ]
    return fed.join(les, cond).select(F.col("f.group_id").alias("group_id"), F.col("l.id").alias("lesson_id")).distinct()


def lesson_link_rows(lesson_feed: DataFrame, rooms: DataFrame, user_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of load_lessons and load_group_lesson without ids, for counting.

    A room id stands for one (building, auditorium_number) of the room table, so the
    matched pair (NULL when the lesson's room matches no room) identifies the room as
    well as the id does. A link needs its group among the group names and a lesson
    whose subject, type, slot and date are set, as the id join requires.
    """
    matched = rooms.select(
        "building", "auditorium_number", F.struct("building", "auditorium_number").alias("_room")
    )
    resolved = lesson_feed.join(matched, ["building", "auditorium_number"], "left")
    tuple_cols = ["subject_name", "lesson_type", "_room", "lesson_number", "lesson_date"]
    lessons = resolved.select(*tuple_cols).distinct()
    keyed = F.col("subject_name").isNotNull() & F.col("lesson_type").isNotNull()
    keyed = keyed & F.col("lesson_number").isNotNull() & F.col("lesson_date").isNotNull()
    links = (
        resolved.where(keyed)
        .join(group_names(user_feed).withColumnRenamed("name", "group_name"), "group_name")
        .select("group_name", *tuple_cols)
        .distinct()
    )
    return lessons, links


def dedup_account_actions(action_feed: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Actions of known accounts, one per (tg_id, type, instant); smallest command wins.

    The rows of load_user_actions keyed by account instead of user id. A user id is a
    one-to-one renaming of a known tg_id, so deduplicating on the account gives the same
    rows, and reports that only count users need no ids at all. A filter on the
    timestamp passes through the deduplicating aggregate (it is a grouping key) and
    the semi join down to the feed scan.
    """
    known = user_feed.select("tg_id").where(F.col("tg_id").isNotNull())
    rows = action_feed.join(known, "tg_id", "left_semi").select(
        "tg_id", "action_type", "command_name", "timestamp", "metadata"
    )
    return first_per_key(rows, ["tg_id", "action_type", "timestamp"], ["command_name", "metadata"], small_groups=True)


ACTION_KEY = ["user_id", "action_type", "timestamp"]


def with_user_ids(account_actions: DataFrame, users: DataFrame) -> DataFrame:
    """Actions of known accounts with the account replaced by its user id."""
    return account_actions.join(users.select("tg_id", F.col("id").alias("user_id")), "tg_id").select(
        "user_id", "action_type", "command_name", "timestamp", "metadata"
    )


def dedup_user_actions(action_feed: DataFrame, users: DataFrame) -> DataFrame:
    """Actions of known accounts, one per (user, type, instant); smallest command wins."""
    rows = with_user_ids(action_feed, users)
    return first_per_key(rows, ACTION_KEY, ["command_name", "metadata"], small_groups=True)


def load_user_actions(action_feed: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of dedup_user_actions numbered by (user, type, instant).

    Both need equal keys together and one shuffle by ranges of the key serves both, so the
    metadata text, most of the log's size, moves only once.
    """
    rows = with_user_ids(action_feed, users)
    first = assign_ids(rows, ACTION_KEY, reduce=lambda ranged: first_of_gathered(ranged, ACTION_KEY, ["command_name", "metadata"]))
    return first.select("id", "user_id", "action_type", "command_name", "timestamp", "metadata")


class Normalised:
    """The eight normalised tables of one set of feeds, each built on first use.

    Besides the tables it offers two id-free views used by reports that only count or
    label users: `accounts` (one row per known tg_id) and `account_actions` (the
    deduplicated actions keyed by tg_id). They skip the numbering passes entirely.
    """

    def __init__(self, feeds: Feeds, load_ts: dt.datetime = DEFAULT_LOAD_TS):
        self.feeds = feeds
        self.load_ts = load_ts
        self._given: frozenset[str] = frozenset()

    @cached_property
    def lesson_time(self) -> DataFrame:
        return load_lesson_time(self.feeds.lesson_time)

    @cached_property
    def auditoriums(self) -> DataFrame:
        return load_auditoriums(self.feeds.auditoriums)

    @cached_property
    def groups(self) -> DataFrame:
        return load_groups(self.feeds.users)

    @cached_property
    def accounts(self) -> DataFrame:
        """tg_id, group_name, is_admin, created_at: the users table without ids."""
        if "users" in self._given:
            names = self.groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
            return self.users.join(names, "group_id", "left").select("tg_id", "group_name", "is_admin", "created_at")
        return load_accounts(self.feeds.users, self.load_ts)

    @cached_property
    def users(self) -> DataFrame:
        return number_accounts(self.accounts, self.groups)

    @cached_property
    def subjects(self) -> DataFrame:
        return load_subjects(self.feeds.lessons)

    @cached_property
    def resolved_lessons(self) -> DataFrame:
        return resolve_rooms(self.feeds.lessons, self.auditoriums)

    @cached_property
    def lessons(self) -> DataFrame:
        return load_lessons(self.resolved_lessons)

    @cached_property
    def group_lesson(self) -> DataFrame:
        return load_group_lesson(self.resolved_lessons, self.groups, self.lessons)

    @cached_property
    def group_lessons(self) -> DataFrame:
        """group_name, lesson_type and lesson_date of every row of group_lesson, without ids."""
        if self._given:
            names = self.groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
            linked = self.group_lesson.join(self.lessons.withColumnRenamed("id", "lesson_id"), "lesson_id").join(names, "group_id")
        else:
            linked = lesson_link_rows(self.feeds.lessons, room_rows(self.feeds.auditoriums), self.feeds.users)[1]
        return linked.select("group_name", "lesson_type", "lesson_date")

    @cached_property
    def rooms(self) -> DataFrame:
        """The auditoriums, known by building and number instead of an id."""
        return self.auditoriums.drop("id") if self._given else room_rows(self.feeds.auditoriums)

    @cached_property
    def room_bookings(self) -> DataFrame:
        """Building, number, date and slot of the lessons that name a room."""
        lessons = self.feeds.lessons
        if self._given:
            rooms = self.auditoriums.select(F.col("id").alias("auditorium_id"), "building", "auditorium_number")
            lessons = self.lessons.join(rooms, "auditorium_id")
        return lessons.select("building", "auditorium_number", "lesson_date", "lesson_number")

    @cached_property
    def user_actions(self) -> DataFrame:
        return load_user_actions(self.feeds.actions, self.users)

    @cached_property
    def account_actions(self) -> DataFrame:
        """tg_id, action_type, command_name, timestamp, metadata: user_actions without ids."""
        if "user_actions" in self._given:
            return self.user_actions.join(
                self.users.select(F.col("id").alias("user_id"), "tg_id"), "user_id"
            ).select("tg_id", "action_type", "command_name", "timestamp", "metadata")
        return dedup_account_actions(self.feeds.actions, self.feeds.users)

    @cached_property
    def actions(self) -> DataFrame:
        """The rows of user_actions without ids, for jobs that do not need them."""
        if "user_actions" in self.__dict__:
            return self.__dict__["user_actions"].drop("id")
        return with_user_ids(self.account_actions, self.users)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def from_feeds(self) -> bool:
        """Whether every table is derived from the feeds."""
        return not self._given

    def built_here(self, name: str) -> bool:
        """Whether table `name` is derived from the feeds here rather than handed in."""
        return name not in self._given

    def ids_dense(self, name: str) -> bool:
        """Whether table `name` has ids 1..n without gaps.

        Tables built here are numbered 1..n by construction; tables handed in (for
        example read back after deletes) are checked with one aggregate.
        """
        if name not in self._given:
            return True
        known = self.__dict__.setdefault("_dense", {})
        if name not in known:
            known[name] = ids_are_dense(self.table(name))
        return known[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_ORDER}

    def row_sets(self) -> dict[str, DataFrame]:
        """For each table, frames with the same rows minus the ids, in TABLE_ORDER.

        Counting these gives the table sizes without any numbering pass. Tables handed
        in are used as they are.
        """
        if self._given:
            return self.tables()
        f = self.feeds
        lessons, links = lesson_link_rows(f.lessons, room_rows(f.auditoriums), f.users)
        return {
            "groups": group_names(f.users),
            "subjects": subject_names(f.lessons),
            "auditoriums": room_rows(f.auditoriums),
            "users": self.accounts,
            "lesson_time": self.lesson_time,
            "lessons": lessons,
            "group_lesson": links,
            "user_actions": self.account_actions,
        }

    @classmethod
    def from_tables(cls, feeds: Feeds, tables: dict[str, DataFrame], load_ts: dt.datetime = DEFAULT_LOAD_TS) -> "Normalised":
        """Wrap tables that were already loaded (for example read back from storage)."""
        norm = cls(feeds, load_ts)
        for name, df in tables.items():
            norm.__dict__[name] = df
        norm._given = frozenset(tables)
        return norm


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table in the given order: table_name, row_count and 'name: count'."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "row_count",
        F.concat(F.col("table_name"), F.lit(": "), F.col("row_count").cast("string")).alias("line"),
    )


# Reference definition of the normalised tables in plain SQL (DuckDB dialect) with the
# default load time, used by the tests as an independent statement of the loaders.
NORMALISED_TABLES_SQL = """
auditoriums AS (
  SELECT row_number() OVER (ORDER BY building ASC NULLS LAST, auditorium_number ASC NULLS LAST) AS id,
         name, auditorium_number, building, floor, capacity, type
  FROM (SELECT *, row_number() OVER (PARTITION BY building, auditorium_number
          ORDER BY name NULLS LAST, floor NULLS LAST, capacity NULLS LAST, type NULLS LAST) AS rn
        FROM auditorium_feed) WHERE rn = 1
),
groups AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name
  FROM (SELECT DISTINCT group_name AS name FROM user_feed WHERE group_name IS NOT NULL AND group_name <> '')
),
users AS (
  SELECT row_number() OVER (ORDER BY tg_id) AS id, tg_id, group_id, is_admin,
         coalesce(created_at, TIMESTAMP '2026-06-17 00:00:00') AS created_at
  FROM (SELECT f.tg_id, g.id AS group_id, f.is_admin, f.created_at,
               row_number() OVER (PARTITION BY f.tg_id ORDER BY
                 CASE WHEN f.is_admin IS NULL THEN 0 WHEN f.is_admin THEN 1 ELSE 2 END,
                 g.id NULLS LAST, f.created_at NULLS LAST) AS rn
        FROM user_feed f LEFT JOIN groups g ON f.group_name = g.name
        WHERE f.tg_id IS NOT NULL) WHERE rn = 1
),
subjects AS (
  SELECT row_number() OVER (ORDER BY name NULLS LAST) AS id, name
  FROM (SELECT DISTINCT subject_name AS name FROM lesson_feed)
),
lesson_time AS (SELECT DISTINCT lesson_number, start_time, end_time FROM lesson_time_feed),
resolved AS (
  SELECT f.*, a.id AS auditorium_id FROM lesson_feed f
  LEFT JOIN auditoriums a ON f.building = a.building AND f.auditorium_number = a.auditorium_number
),
lessons AS (
  SELECT row_number() OVER (ORDER BY lesson_date NULLS LAST, lesson_number NULLS LAST, subject_name NULLS LAST,
                                     lesson_type NULLS LAST, auditorium_id NULLS LAST) AS id,
         subject_name, lesson_type, auditorium_id, lesson_number, lesson_date
  FROM (SELECT DISTINCT subject_name, lesson_type, auditorium_id, lesson_number, lesson_date FROM resolved)
),
user_actions AS (
  SELECT row_number() OVER (ORDER BY user_id, action_type NULLS LAST, "timestamp" NULLS LAST) AS id,
         user_id, action_type, command_name, "timestamp", metadata
  FROM (SELECT u.id AS user_id, a.action_type, a.command_name, a."timestamp", a.metadata,
               row_number() OVER (PARTITION BY u.id, a.action_type, a."timestamp"
                                  ORDER BY a.command_name NULLS LAST, a.metadata NULLS LAST) AS rn
        FROM action_feed a JOIN users u ON a.tg_id = u.tg_id) WHERE rn = 1
)
"""
