"""Group membership history: the type-2 user dimension over time.

Group changes are resolved to the user's current version and the target group's key,
then applied in one pass (operators.scd2). Activity can then be credited to the group a
user belonged to on the day, which the daily activity fact (credited to the current
version) does not do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.operators.scd2 import apply_changes, history_violations, versions_on

DEFAULT_ON_DATE = dt.date(2026, 7, 1)


def resolve_changes(changes: DataFrame, dim_user: DataFrame, dim_group: DataFrame, applied_through: int | None = None) -> DataFrame:
    """Changes of known accounts with the target group's key (NULL when absent or unknown).

    Changes with seq at or below applied_through were applied by an earlier run and
    are skipped, which makes a rerun over the same change feed a no-op.
    """
    if applied_through is not None:
        changes = changes.where(F.col("seq") > applied_through)
    current = dim_user.where(F.col("is_current")).select("tg_id", "user_id")
    groups = dim_group.select(F.col("group_name").alias("new_group_name"), F.col("group_key").alias("new_group_key"))
    return (
        changes.where(F.col("tg_id").isNotNull())
        .join(current, "tg_id")
        .join(groups, "new_group_name", "left")
        .select("user_id", "seq", "new_group_key", "change_date")
    )


def apply_group_changes(
    dim_user: DataFrame, dim_group: DataFrame, changes: DataFrame, applied_through: int | None = None
) -> DataFrame:
    """The user dimension after applying the change feed in seq order."""
    start = dim_user.agg(F.coalesce(F.max("user_key"), F.lit(0)).alias("m")).first()["m"] + 1
    return apply_changes(dim_user, resolve_changes(changes, dim_user, dim_group, applied_through), start)


def last_applied_seq(changes: DataFrame) -> int | None:
    return changes.agg(F.max("seq").alias("m")).first()["m"]


def dim_user_as_of(history: DataFrame, on_date: dt.date = DEFAULT_ON_DATE) -> DataFrame:
    return versions_on(history, on_date).select("user_key", "user_id", "group_key")


def check_scd2_history(history: DataFrame) -> DataFrame:
    return history_violations(history)


def actions_by_historical_group(user_actions: DataFrame, history: DataFrame, user: str = "user_id") -> DataFrame:
    """Daily actions and active users per group, by the group held on the action's day.

    Actions are first counted per (user, day). Each such row meets its user once, with all
    the user's versions in a list, so rows are neither multiplied nor sorted to find the
    version held, and a day's active users are its rows. `user` names
    the actor column shared with the history rows (user_id, or tg_id for account-keyed
    actions, which then need no user ids at all).
    """
    daily = (
        user_actions.where(F.col("timestamp").isNotNull())
        .groupBy(user, F.to_date("timestamp").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    versions = history.groupBy(user).agg(F.collect_list(F.struct("valid_from", "user_key", "group_key")).alias("versions"))
    held = F.array_max(F.filter("versions", lambda v: v["valid_from"] <= F.col("activity_date")))
    version = F.coalesce(held, F.array_min("versions"))
    credited = daily.join(versions, user).select("activity_date", "n", version["group_key"].alias("group_key"))
    return credited.groupBy("activity_date", "group_key").agg(
        F.sum("n").alias("actions"), F.count(F.lit(1)).alias("active_users")
    )
