"""Timetables and change notices for the chat bot, on a made-up university."""

import datetime as dt
import os

import pytest

from campuslake import configure
from campuslake import entrypoints as q
from campuslake.plans.normalise import load_accounts
from campuslake.plans.notices import timetable_change_notices
from campuslake.sources.feeds import LESSON_FEED, Feeds
from tests.tiny import ROWS, write_feeds

DAY = dt.date(2026, 6, 18)


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    configure(spark)
    return write_feeds(spark, str(tmp_path_factory.mktemp("tiny")))


def test_a_days_classes_in_order(spark, tiny):
    days = {(r["group_name"], r["lesson_date"]): [tuple(c) for c in r["classes"]] for r in q.group_day_timetable(spark, tiny).collect()}
    assert len(days) == 4
    assert days["24-MATH", DAY] == [
        (1, "08:00:00", "09:30:00", "Algebra", "PRACTICE", None, None, None),
        (1, "08:00:00", "09:30:00", "Chess", "SEMINAR", "Lab", "B", 2),
    ]


def test_timetables_hold_every_link_once(spark, data_root):
    for folder in ["sf0.01", "odd"]:
        path = os.path.join(data_root, folder)
        listed = q.group_day_timetable(spark, path).selectExpr("sum(size(classes)) AS n").first()["n"]
        assert listed == q.load_group_lesson(spark, path).count()


def test_no_timetables_without_lessons(spark, tmp_path):
    assert q.group_day_timetable(spark, write_feeds(spark, str(tmp_path), lesson_feed=[])).collect() == []


def test_notices_name_added_removed_and_moved_classes(spark, tiny):
    feeds = Feeds(spark, tiny)
    accounts = load_accounts(feeds.users)
    moved = [r if r[1] != "Chess" else (*r[:5], 2, r[6]) for r in ROWS["lesson_feed"] if r[1] != "Botany"]
    new = spark.createDataFrame([*moved, moved[0]], LESSON_FEED)
    chess = ("Chess", "SEMINAR", "B", "7")
    got = {(r["tg_id"], r["lesson_date"]): ([tuple(c) for c in r["added"]], [tuple(c) for c in r["removed"]])
           for r in timetable_change_notices(feeds.lessons, new, accounts).collect()}
    assert got == {
        (1, DAY): ([(2, *chess)], [(1, *chess)]), (2, DAY): ([(2, *chess)], [(1, *chess)]),
        (3, dt.date(2026, 6, 17)): ([], [(2, "Botany", "LAB", "B", "7")]),
    }
    assert timetable_change_notices(new, new, accounts).collect() == []


def test_missing_values_come_last_in_a_notice(spark, tiny):
    classes = [(None, "A"), (2, None), (2, "a"), (2, "B")]
    new = spark.createDataFrame([("25-BIO", s, None, None, None, n, DAY) for n, s in classes], LESSON_FEED)
    row = timetable_change_notices(new.limit(0), new, load_accounts(Feeds(spark, tiny).users)).first()
    assert [c[:2] for c in map(tuple, row["added"])] == [(2, "B"), (2, "a"), (2, None), (None, "A")]
