"""A revised timetable changes only its dates and leaves the star a fresh build would give."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campuslake import configure
from campuslake.functions.dates import DEFAULT_AS_OF, DEFAULT_LOAD_TS
from campuslake.plans import jobs, revision
from campuslake.plans.normalise import Normalised
from campuslake.sources.feeds import FEED_SCHEMAS, Feeds
from campuslake.sources.tables import TableStore
from tests.oracle import assert_same_bag, rows_of
from tests.tiny import ROWS, write_feeds

D = dt.date
NAMES = {"dim_subject": ("subject_key", "subject_name"), "dim_group": ("group_key", "group_name")}
# The lecture loses a group, the laboratory stays, Chess makes way for Drama, and a Monday is new.
REVISED = [
    ("24-MATH", "Algebra", "LECTURE", "A", "101", 1, D(2026, 6, 16)), ("25-BIO", "Botany", "LAB", "B", "7", 2, D(2026, 6, 17)),
    ("25-BIO", "Botany", "LAB", "B", "7", 2, D(2026, 6, 17)), ("24-MATH", "Algebra", "PRACTICE", None, None, 1, D(2026, 6, 18)),
    ("24-MATH", "Drama", "SEMINAR", "B", "7", 1, D(2026, 6, 18)), ("25-BIO", "Drama", None, "B", "7", 2, D(2026, 7, 6)),
]


def star_by_name(store) -> dict[str, list]:
    """The lesson tables with names for subject and group keys, and lessons told apart by what they are."""
    def named(df):
        for dim, (key, name) in NAMES.items():
            if key in df.columns:
                df = df.join(jobs.star_table(store, dim).select(key, name), key, "left").drop(key)
        return df

    facts = named(jobs.star_table(store, "fact_lessons"))
    bridge = named(jobs.star_table(store, "bridge_group_lesson")).drop("bridge_key").join(facts, "lesson_key").drop("lesson_key")
    rollups = {n: named(jobs.star_table(store, n)) for n in ["agg_weekly_group_metrics", "agg_monthly_subject_metrics"]}
    tables = {"facts": facts.drop("lesson_key"), "bridge": bridge, **rollups}
    return {name: rows_of(df.select(*sorted(df.columns))) for name, df in tables.items()}


def build(feeds, lessons, folder):
    store = TableStore(feeds.spark, str(folder))
    others = {name: feeds[name] for name in FEED_SCHEMAS if name in ROWS and name != "lesson_feed"}
    jobs.build_star_schema(Normalised(Feeds.from_frames(feeds.spark, others | {"lesson_feed": lessons})), store, DEFAULT_AS_OF, DEFAULT_LOAD_TS)
    return store


def assert_equal_to_a_fresh_build(store, feeds, lessons, folder):
    got, want = star_by_name(store), star_by_name(build(feeds, lessons, folder))
    for name, rows in want.items():
        assert_same_bag(got[name], rows)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    configure(spark)
    return Feeds(spark, write_feeds(spark, str(tmp_path_factory.mktemp("tiny"))))


def test_only_changed_dates_are_rewritten(spark, feeds, tmp_path, monkeypatch):
    store = build(feeds, feeds.lessons, tmp_path / "store")
    before, keys = store.release_folders("star"), {tuple(r) for r in jobs.star_table(store, "fact_lessons").select("date_key", "subject_key", "lesson_key").collect()}
    delivery = spark.createDataFrame(REVISED, FEED_SCHEMAS["lesson_feed"])

    publish = store.publish
    monkeypatch.setattr(store, "publish", lambda *_: (_ for _ in ()).throw(OSError("disk gone")))
    with pytest.raises(OSError, match="disk gone"):
        revision.load_revised_timetable(store, delivery)
    assert store.release_folders("star") == before
    monkeypatch.setattr(store, "publish", publish)

    changed = revision.load_revised_timetable(store, delivery).collect()
    assert sorted(map(tuple, changed)) == [(D(2026, 6, 16), 1, 0, 0), (D(2026, 6, 18), 1, 1, 1), (D(2026, 7, 6), 0, 1, 0)]
    assert_equal_to_a_fresh_build(store, feeds, delivery, tmp_path / "fresh")

    after = store.release_folders("star")
    assert after["fact_lessons/date_key=20260617"] == before["fact_lessons"] != after["fact_lessons/date_key=20260618"]
    facts = jobs.star_table(store, "fact_lessons")
    kept = {tuple(r) for r in facts.select("date_key", "subject_key", "lesson_key").collect()} & keys
    assert len(kept) == 3 and facts.where("lesson_key > 4").count() == 2
    assert jobs.star_table(store, "dim_subject").where("subject_name = 'Drama'").first()["subject_key"] == 4
    assert revision.load_revised_timetable(store, delivery).isEmpty() and store.release_folders("star") == after


def test_a_timetable_may_become_empty_and_return(spark, feeds, tmp_path):
    store = build(feeds, feeds.lessons, tmp_path / "store")
    removed = revision.load_revised_timetable(store, feeds.lessons.limit(0)).agg(F.sum("removed"), F.sum("kept")).first()
    assert tuple(removed) == (4, 0)
    assert all(jobs.star_table(store, n).isEmpty() for n in ["fact_lessons", "bridge_group_lesson", "agg_weekly_group_metrics"])
    assert revision.load_revised_timetable(store, feeds.lessons).agg(F.sum("added")).first()[0] == 4
    assert_equal_to_a_fresh_build(store, feeds, feeds.lessons, tmp_path / "fresh")


def test_rows_with_nulls_and_repeats(spark, odd_dir, tmp_path):
    odd = Feeds(configure(spark), odd_dir)
    store = build(odd, odd.lessons.where(F.dayofmonth("lesson_date") % 3 != 0), tmp_path / "store")
    delivery = odd.lessons.where(F.dayofmonth("lesson_date") % 4 != 0)
    revision.load_revised_timetable(store, delivery)
    assert_equal_to_a_fresh_build(store, odd, delivery, tmp_path / "fresh")
