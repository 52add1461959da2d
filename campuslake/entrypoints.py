"""One function per query, each taking (spark, data_dir) and returning a DataFrame.

data_dir is a folder holding the feeds as `<feed>.parquet`. Every function applies the
session settings the jobs need, reads the feeds it uses and runs the plan with its
default parameters; call the functions in `campuslake.plans` directly for others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.plans import approx, engagement, history, jobs, models, normalise, notices, references, reports, room_moves, star, timetable, usage_replies, validation
from campuslake.functions.dates import DEFAULT_AS_OF, DEFAULT_LOAD_TS
from campuslake.session import configure, work_dir
from campuslake.sources.feeds import Feeds
from campuslake.sources.tables import TableStore


def _normalised(spark: SparkSession, data_dir: str) -> normalise.Normalised:
    configure(spark)
    return normalise.Normalised(Feeds(spark, data_dir))


# Normalised tables

def load_lesson_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised(spark, data_dir).lesson_time


def load_auditoriums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised(spark, data_dir).auditoriums


def load_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised(spark, data_dir).groups


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised(spark, data_dir).users


def load_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised(spark, data_dir).subjects


def load_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised(spark, data_dir).lessons


def load_group_lesson(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised(spark, data_dir).group_lesson


def load_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised(spark, data_dir).user_actions


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise.table_row_counts(_normalised(spark, data_dir).row_sets())


# Reports

def dau(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dau(_normalised(spark, data_dir).account_actions)


def wau(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wau(_normalised(spark, data_dir).account_actions)


def mau(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mau(_normalised(spark, data_dir).account_actions)


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    return reports.top_active_users(n.account_actions, n.accounts)


def command_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.command_popularity(_normalised(spark, data_dir).account_actions)


def command_usage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.command_usage_by_hour(_normalised(spark, data_dir).account_actions)


def group_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.group_weekly_load(_normalised(spark, data_dir).group_lessons)


def free_auditoriums(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    return reports.free_auditoriums(n.rooms, n.room_bookings)


def daily_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_registrations(_normalised(spark, data_dir).accounts)


def users_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.users_per_group(_normalised(spark, data_dir).accounts)


# Star schema

def _star(spark: SparkSession, data_dir: str) -> star.Star:
    return star.Star(_normalised(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).dim_date


def dim_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).dim_group


def dim_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).dim_subject


def dim_auditorium(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).dim_auditorium


def dim_lesson_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).dim_lesson_time


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).dim_user


def fact_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).fact_lessons


def bridge_group_lesson(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).bridge_group_lesson


def fact_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).fact_user_actions


def agg_weekly_group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).agg_weekly_group_metrics()


def agg_weekly_group_metrics_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).agg_weekly_group_metrics(corrected=True)


def agg_monthly_subject_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).agg_monthly_subject_metrics()


def agg_monthly_subject_metrics_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).agg_monthly_subject_metrics(corrected=True)


# Validation and deletes

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_not_null(_normalised(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_unique(_normalised(spark, data_dir))


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_predicate(_normalised(spark, data_dir))


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_enum(_normalised(spark, data_dir))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return validation.check_types(Feeds(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_foreign_key(_normalised(spark, data_dir))


def feed_duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return validation.feed_duplicate_summary(Feeds(spark, data_dir))


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return references.unmatched_references(Feeds(spark, data_dir))


def _ids(spark: SparkSession, values: list[int], name: str) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} bigint")


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the subject with id 1, the group with id 1 and the user with id 1."""
    n = _normalised(spark, data_dir)
    store = TableStore(spark, work_dir(spark, "delete_cascade"))
    first_subject = n.subjects.where(F.col("id") == 1).select("name")
    return jobs.run_delete_cascade(n, store, first_subject, _ids(spark, [1], "group_id"), _ids(spark, [1], "user_id"))


def delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the group with id 1, the room with id 1 and slot 7."""
    n = _normalised(spark, data_dir)
    store = TableStore(spark, work_dir(spark, "delete_set_null"))
    return jobs.run_delete_set_null(
        n, store, _ids(spark, [1], "group_id"), _ids(spark, [1], "auditorium_id"),
        spark.createDataFrame([(7,)], "lesson_number int"),
    )


# Type-2 history

def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return history.apply_group_changes(s.dim_user, s.dim_group, s.norm.feeds.group_changes)


def apply_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    store = TableStore(spark, work_dir(spark, "apply_group_changes"))
    return jobs.apply_group_changes(store, s.dim_user, s.dim_group, s.norm.feeds.group_changes)


def dim_user_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.dim_user_as_of(_history(spark, data_dir))


def check_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.check_scd2_history(_history(spark, data_dir))


def actions_by_historical_group(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    hist = history.apply_group_changes(s.dim_user, s.dim_group, s.norm.feeds.group_changes)
    return history.actions_by_historical_group(s.norm.account_actions, hist, user="tg_id")


# Engagement

def rolling_mau(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.rolling_mau(_normalised(spark, data_dir).account_actions)


def stickiness_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.stickiness_ratio(engagement.rolling_mau(_normalised(spark, data_dir).account_actions))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    return engagement.weekly_retention_cohorts(n.accounts, n.account_actions)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    return engagement.user_sessions(n.account_actions, user="tg_id", users=n.users)


def command_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.command_transitions(_normalised(spark, data_dir).account_actions)


def command_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.command_response_latency(_normalised(spark, data_dir).account_actions)


def hourly_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.hourly_activity_heatmap(_normalised(spark, data_dir).account_actions)


def top_commands_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    members = n.accounts.join(n.groups.select(F.col("name").alias("group_name"), F.col("id").alias("group_id")), "group_name")
    return engagement.top_commands_per_group(n.account_actions, members)


def activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    return engagement.activation_rate(n.accounts, n.account_actions)


def error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.error_rate_daily(_normalised(spark, data_dir).account_actions)


def requested_date_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.requested_date_lookahead(_normalised(spark, data_dir).account_actions)


# Timetable

def room_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable.room_double_bookings(_normalised(spark, data_dir).lessons)


def group_timetable_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    return timetable.group_timetable_clashes(n.group_lesson, n.lessons)


def room_utilisation_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    return timetable.room_utilisation_weekly(n.auditoriums, n.lessons)


def free_room_counts_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return timetable.free_room_counts_by_slot(s.norm.auditoriums, s.norm.lessons, s.dim_lesson_time)


def room_capacity_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return timetable.room_capacity_shortfall(s.fact_lessons, s.dim_auditorium)


def lecture_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    return timetable.lecture_streams(n.groups, n.group_lesson)


def group_subject_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return timetable.group_subject_hours(s.norm.group_lesson, s.norm.lessons, s.dim_lesson_time)


def group_day_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    rooms = normalise.room_rows(n.feeds.auditoriums)
    _, links = normalise.lesson_link_rows(n.feeds.lessons, rooms, n.feeds.users)
    timetables = notices.group_day_timetable(links, rooms, star.valid_slots(n.lesson_time))
    return jobs.publish_timetables(TableStore(spark, work_dir(spark, "group_day_timetable")), timetables)


def room_reassignment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return room_moves.room_reassignment_plan(s.fact_lessons, s.dim_auditorium)


def my_stats_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    store = TableStore(spark, work_dir(spark, "my_stats_replies"))
    return usage_replies.store_replies(store, usage_replies.my_stats_replies(n.account_actions, n.accounts))


# Approximate metrics

def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(_normalised(spark, data_dir).account_actions)


def approx_command_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_command_users(_normalised(spark, data_dir).account_actions)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_latency_quantiles(_normalised(spark, data_dir).account_actions)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return approx.approx_heavy_users(Feeds(spark, data_dir).actions)


# Writing jobs

def ingest_normalised_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    store = TableStore(spark, work_dir(spark, "ingest_normalised_tables"))
    counts, _ok = jobs.ingest_normalised_tables(Feeds(spark, data_dir), store, DEFAULT_LOAD_TS)
    return counts


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    feeds = Feeds(spark, data_dir)
    store = TableStore(spark, work_dir(spark, "build_star_schema"))
    jobs.ingest_normalised_tables(feeds, store, DEFAULT_LOAD_TS)
    norm = jobs.normalised_from_store(feeds, store, DEFAULT_LOAD_TS)
    return jobs.build_star_schema(norm, store, DEFAULT_AS_OF, DEFAULT_LOAD_TS)


def report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    feeds = Feeds(spark, data_dir)
    store = TableStore(spark, work_dir(spark, "report_pack"))
    jobs.ingest_normalised_tables(feeds, store, DEFAULT_LOAD_TS)
    norm = jobs.normalised_from_store(feeds, store, DEFAULT_LOAD_TS)
    return jobs.report_pack(norm, store, DEFAULT_AS_OF)


# Models

def user_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    return models.user_churn_model(n.account_actions, user="tg_id", users=n.users)


def user_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalised(spark, data_dir)
    return models.user_activity_segments(n.account_actions, user="tg_id", users=n.users)


def daily_activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return models.daily_activity_anomalies(Feeds(spark, data_dir).actions)
