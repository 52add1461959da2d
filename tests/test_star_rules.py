"""Each declared rule of the star is reported once it is broken, and only then."""

import pytest
from pyspark.sql import functions as F

from campuslake import configure
from campuslake.functions.dates import DEFAULT_AS_OF, DEFAULT_LOAD_TS
from campuslake.plans import jobs, star_rules
from campuslake.plans.normalise import Normalised
from campuslake.sources.feeds import Feeds
from campuslake.sources.tables import TableStore
from tests.tiny import write_feeds

REFERENCES = {
    ("fact_lessons", "date_key"), ("fact_lessons", "subject_key"), ("fact_lessons", "auditorium_key"), ("fact_lessons", "lesson_time_key"),
    ("fact_user_actions", "date_key"), ("fact_user_actions", "user_key"), ("fact_user_actions", "group_key"), ("dim_user", "group_key"),
    ("bridge_group_lesson", "group_key"), ("agg_weekly_group_metrics", "group_key"), ("agg_monthly_subject_metrics", "subject_key"),
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    configure(spark)
    feeds = Feeds(spark, write_feeds(spark, str(tmp_path_factory.mktemp("tiny"))))
    store = TableStore(spark, str(tmp_path_factory.mktemp("store")))
    jobs.build_star_schema(Normalised(feeds), store, DEFAULT_AS_OF, DEFAULT_LOAD_TS)
    return feeds, store


@pytest.fixture
def tables(built):
    return {name: jobs.star_table(built[1], name) for name in jobs.STAR_ORDER}


def broken(tables):
    return sorted(tuple(r) for r in star_rules.check_star_rules(tables).collect())


def test_every_reference_is_checked(spark, tables):
    assert broken(tables) == [] and jobs.star_orphans(tables).isEmpty()
    assert {(name, column) for name, column, _ in star_rules.references(tables)} == REFERENCES
    empty = {name: df.limit(0) if name.startswith("dim_") and name != "dim_user" else df for name, df in tables.items()}
    found = {(t, c) for t, rule, c, _ in broken(empty | {"dim_user": tables["dim_user"].withColumn("user_key", -F.col("user_key"))}) if rule == "foreign_key"}
    assert found == REFERENCES
    lost = {(r["child_table"], r["child_column"]) for r in jobs.star_orphans(empty).collect()}
    assert lost == REFERENCES - {("fact_user_actions", "user_key")}


def test_repeated_keys_and_missing_values(tables):
    damaged = tables | {
        "bridge_group_lesson": tables["bridge_group_lesson"].unionByName(tables["bridge_group_lesson"].where("bridge_key = 1").withColumn("bridge_key", F.lit(99))),
        "agg_monthly_subject_metrics": tables["agg_monthly_subject_metrics"].unionByName(tables["agg_monthly_subject_metrics"].where("subject_key = 1")),
        "fact_lessons": tables["fact_lessons"].withColumn("subject_key", F.when(F.col("lesson_key") > 1, F.col("subject_key"))).withColumn("auditorium_key", F.lit(None)),
    }
    assert broken(damaged) == [
        ("agg_monthly_subject_metrics", "unique", "month_key,subject_key", 2), ("bridge_group_lesson", "unique", "lesson_key,group_key", 2),
        ("fact_lessons", "not_null", "subject_key", 1),
    ]


def test_a_stopped_build_leaves_the_previous_star(built, monkeypatch):
    feeds, store = built
    before = store.release_folders("star")
    monkeypatch.setattr(jobs, "star_orphans", lambda _: (_ for _ in ()).throw(OSError("disk gone")))
    with pytest.raises(OSError, match="disk gone"):
        jobs.build_star_schema(Normalised(feeds), store, DEFAULT_AS_OF, DEFAULT_LOAD_TS)
    assert store.release_folders("star") == before and jobs.star_table(store, "fact_lessons").count() == 4


def test_a_report_on_some_dates_reads_only_those(built):
    facts = jobs.star_table(built[1], "fact_user_actions").where("date_key between 20260601 and 20260615")
    assert len(facts.inputFiles()) > 1 and "PartitionFilters: [isnotnull(date_key" in facts._jdf.queryExecution().toString()
    assert facts.select("date_key").distinct().collect() == [(20260615,)]
