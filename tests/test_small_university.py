"""Loads, reports, facts and deletes on a made-up university, against results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campuslake import configure
from campuslake import entrypoints as q
from campuslake.functions.dates import DEFAULT_AS_OF, DEFAULT_LOAD_TS
from campuslake.plans import jobs, validation
from campuslake.plans.normalise import Normalised
from campuslake.sources.feeds import Feeds
from campuslake.sources.tables import TableStore
from tests.tiny import ROWS, write_feeds

EXPECTED = {
    "load_group_lesson": [(1, 1), (1, 3), (1, 4), (2, 1), (2, 2)],
    "dau": [("2026-06-15", 1), ("2026-06-16", 2)],
    "wau": [(2,)],
    "mau": [(2,)],
    "top_active_users": [(1, "24-MATH", 3, 2), (2, "24-MATH", 1, 1)],
    "command_popularity": [("/day", 1, 1), ("/now", 2, 2)],
    "command_usage_by_hour": [(10, "/now", 1), (9, "/day", 1), (9, "/now", 1)],
    "group_weekly_load": [("24-MATH", 3, 1, 1, 0), ("25-BIO", 2, 1, 0, 1)],
    "free_auditoriums": [("Hall", "A", 1, 2, "LECTURE_HALL"), ("Lab", "B", 2, 30, "LABORATORY")],
    "daily_registrations": [("2026-06-01", 2), ("2026-06-02", 1)],
    "users_per_group": [("24-MATH", 2), ("25-BIO", 1), ("No Group", 1)],
    "fact_lessons": [
        (1, 20260616, 1, 1, 1, "LECTURE", 2, 3, False), (2, 20260617, 2, 2, 2, "LAB", 1, 1, False),
        (3, 20260618, 1, None, 1, "PRACTICE", 1, 2, True), (4, 20260618, 3, 2, 1, "SEMINAR", 1, 2, False),
    ],
    "bridge_group_lesson": [(1, 1, 1), (2, 1, 2), (3, 2, 2), (4, 3, 1), (5, 4, 1)],
    "fact_user_actions": [
        (1, 20260510, 3, 2, "COMMAND", 1, 1, 0, 1, 0), (2, 20260615, 1, 1, "API_CALL", 1, 0, 1, 0, 0),
        (3, 20260615, 1, 1, "COMMAND", 1, 1, 0, 1, 0), (4, 20260616, 1, 1, "COMMAND", 1, 1, 0, 1, 0),
        (5, 20260616, 2, 1, "COMMAND", 1, 1, 0, 1, 0),
    ],
    # Group 1 has three lessons and four member actions, so the inflated total is twelve.
    "agg_weekly_group_metrics": [(20260615, 1, 3, 1, 1, 0, 1, 2, 2, "2.33", 2, 12), (20260615, 2, 2, 1, 0, 1, 0, 2, 2, "2.00", 0, 0)],
    "agg_weekly_group_metrics_corrected": [(20260615, 1, 3, 1, 1, 0, 1, 2, 2, "2.33", 2, 4), (20260615, 2, 2, 1, 0, 1, 0, 2, 2, "2.00", 0, 0)],
    # The shared lecture's three students count once for each of its two groups, or once.
    "agg_monthly_subject_metrics": [(20260601, 1, 2, 2, 8, 1), (20260601, 2, 1, 1, 1, 1), (20260601, 3, 1, 1, 2, 1)],
    "agg_monthly_subject_metrics_corrected": [(20260601, 1, 2, 2, 5, 1), (20260601, 2, 1, 1, 1, 1), (20260601, 3, 1, 1, 2, 1)],
    "group_timetable_clashes": [(1, "2026-06-18", 1, 2)],
    "group_subject_hours": [
        (1, "Algebra", "2026-06-01", "LECTURE", 1, 90), (1, "Algebra", "2026-06-01", "PRACTICE", 1, 90),
        (1, "Chess", "2026-06-01", "SEMINAR", 1, 90), (2, "Algebra", "2026-06-01", "LECTURE", 1, 90), (2, "Botany", "2026-06-01", "LAB", 1, 60),
    ],
    "room_capacity_shortfall": [(1, 1, 2, 3, 1)],
    "lecture_streams": [(1, 1, 2), (2, 1, 2)],
    "check_unique": [],
    "check_foreign_key": [],
    "check_scd2_history": [],
    "delete_cascade": [
        ("auditoriums", 2), ("group_lesson", 1), ("groups", 1), ("lesson_time", 2), ("lessons", 2), ("subjects", 2), ("user_actions", 2), ("users", 3),
    ],
    "delete_set_null": [("lessons", 1, "auditorium_id", "1"), ("users", 1, "group_id", "1"), ("users", 2, "group_id", "1")],
    "apply_group_changes": [
        (1, 1, 1, 1, True, "2026-06-01", None, True), (2, 2, 2, 1, False, "2026-06-01", "2026-06-19", False),
        (3, 3, 3, 2, False, "2026-06-02", "2026-06-20", False), (4, 4, 4, None, False, "2026-05-01", None, True),
        (5, 2, 2, 2, False, "2026-06-20", None, True), (6, 3, 3, None, False, "2026-06-21", None, True),
    ],
    "dim_user_as_of": [(1, 1, 1), (4, 4, None), (5, 2, 2), (6, 3, None)],
    "approx_command_users": [("/day", 1, 1), ("/now", 3, 3)],
    "ingest_normalised_tables": [
        ("auditoriums", 2), ("group_lesson", 5), ("groups", 2), ("lesson_time", 2), ("lessons", 4), ("subjects", 3), ("user_actions", 5), ("users", 4),
    ],
    "report_pack": [
        ("command_popularity", 2), ("command_usage_by_hour", 3), ("daily_registrations", 2), ("dau", 2), ("free_auditoriums", 2),
        ("group_weekly_load", 2), ("mau", 1), ("top_active_users", 2), ("users_per_group", 3), ("wau", 1),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    configure(spark)
    return write_feeds(spark, str(tmp_path_factory.mktemp("tiny")))


def plain(frame):
    """Rows as sorted tuples without load times; dates and decimals as text."""
    rows = frame.drop("load_date").collect()
    return sorted((tuple(v if v is None or isinstance(v, (int, str)) else str(v) for v in r) for r in rows), key=str)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_result(spark, tiny_dir, name):
    assert plain(getattr(q, name)(spark, tiny_dir)) == sorted(EXPECTED[name], key=str)


def test_row_counts_in_load_order(spark, tiny_dir):
    rows = q.table_row_counts(spark, tiny_dir).collect()
    assert [r["line"] for r in rows] == [
        "groups: 2", "subjects: 3", "auditoriums: 2", "users: 4", "lesson_time: 2", "lessons: 4", "group_lesson: 5", "user_actions: 5"
    ]


def test_users_of_a_deleted_group_lose_it(spark, tiny_dir):
    norm = Normalised(Feeds(spark, tiny_dir))
    none = spark.createDataFrame([], "id long")
    tables = validation.delete_cascade(norm, none.select(F.col("id").cast("string")), spark.createDataFrame([(1,)], "id long"), none)
    assert plain(tables["users"].select("tg_id", "group_id")) == [(1, None), (2, None), (3, 2), (4, None)]


def test_warehouse_rebuild_keeps_keys(spark, tiny_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))

    def build(folder):
        jobs.build_star_schema(Normalised(Feeds(spark, folder), DEFAULT_LOAD_TS), store, DEFAULT_AS_OF, DEFAULT_LOAD_TS)
        groups = {r["group_name"]: r["group_key"] for r in store.read("dim_group").collect()}
        users = {r["tg_id"]: (r["user_key"], r["group_key"]) for r in store.read("dim_user").collect()}
        return groups, users, store.read("fact_lessons").count(), store.read("star_orphans").count()

    first = build(tiny_dir)
    assert build(tiny_dir) == first
    # A group and an account that sort before all others shift every source id.
    more = write_feeds(spark, str(tmp_path / "more"), user_feed=[*ROWS["user_feed"], (0, "23-ART", False, dt.datetime(2026, 6, 3))])
    groups, users, lessons, orphans = build(more)
    assert groups == first[0] | {"23-ART": 3} and users == first[1] | {0: (5, 3)}
    assert (lessons, orphans) == first[2:]


def test_interrupted_load_leaves_the_previous_one(spark, tiny_dir, tmp_path, monkeypatch):
    store, feeds = TableStore(spark, str(tmp_path / "store")), Feeds(spark, tiny_dir)
    assert jobs.ingest_normalised_tables(feeds, store, DEFAULT_LOAD_TS)[1]
    fewer = Feeds(spark, write_feeds(spark, str(tmp_path / "fewer"), user_feed=ROWS["user_feed"][:1]))
    write, written = store.write, []

    def failing(name, df, *args):
        written.append(name)
        if name == "lessons":
            raise OSError("disk gone")
        return write(name, df, *args)

    monkeypatch.setattr(store, "write", failing)
    with pytest.raises(OSError, match="disk gone"):
        jobs.ingest_normalised_tables(fewer, store, DEFAULT_LOAD_TS)
    assert "users" in written and jobs.normalised_from_store(feeds, store, DEFAULT_LOAD_TS).users.count() == 4


def test_breaches_reach_the_caller(spark, tmp_path):
    feeds = Feeds(spark, write_feeds(spark, str(tmp_path / "feeds"), lesson_time_feed=[(1, "08:00:00\n", "09:30:00")]))
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(jobs.LoadBreaches):
        jobs.ingest_normalised_tables(feeds, store, DEFAULT_LOAD_TS, strict=True)
    assert store.read_release("normalised", "quarantine").where("rule = 'check_types'").count() == 1
    assert store.read_release("normalised", "users").count() == 4
