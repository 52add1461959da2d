"""Daily activity facts kept by date, brought up to date as late and new actions arrive.

Facts count distinct commands and elapsed minutes, which can't be added up, so the store
keeps the deduplicated actions beside the facts, both by date. A delivery is merged with the
stored actions of the dates it holds, and only dates with a change are computed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.functions.dates import DEFAULT_LOAD_TS
from campuslake.operators.keys import assign_ids
from campuslake.operators.ordering import min_key
from campuslake.plans.star import FACT_USER_ACTION_COLUMNS, daily_user_activity, key_date
from campuslake.session import ensure_checkpoint_dir
from campuslake.sources.feeds import ACTION_FEED
from campuslake.sources.tables import TableStore

RELEASE = "daily_activity"
ACTIONS, FACTS = "activity_actions", "activity_facts"
DAY = "activity_date"
STORED_ACTIONS = T.StructType([f for f in ACTION_FEED.fields if f.name != "metadata"])
# An action_key is the date key followed by the fact's number within one run.
KEYS_PER_DAY = 10 ** 10


def _days(df: DataFrame) -> list[dt.date]:
    """The dates present: a short list, since a log covers a few hundred days."""
    return [r[0] for r in df.select(DAY).distinct().orderBy(DAY).collect()]


def merge_actions(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per (account, type, instant), smallest command first, and whether it is news.

    `changed` marks actions that were not stored or now have another command.
    """
    both = stored.withColumn("_stored", F.lit(True)).unionByName(delivered.withColumn("_stored", F.lit(False)))
    command = F.struct(*min_key("command_name"))
    merged = both.groupBy("tg_id", "action_type", "timestamp").agg(
        F.min(command).alias("_new"), F.min(F.when(F.col("_stored"), command)).alias("_old")
    )
    return merged.select(
        "tg_id", "action_type", F.col("_new._v0").alias("command_name"), "timestamp",
        F.to_date("timestamp").alias(DAY), (~F.col("_new").eqNullSafe(F.col("_old"))).alias("changed"),
    )


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """activity_date, old_actions and new_actions of the dates whose facts differ, keys aside."""
    values = [c for c in FACT_USER_ACTION_COLUMNS if c not in ("action_key", "load_date")]
    both = old.select(*values, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*values, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    per_fact = both.groupBy(*values).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    return (
        per_fact.groupBy(key_date("date_key").alias(DAY))
        .agg(
            F.sum(F.col("total_actions") * F.col("_old")).alias("old_actions"),
            F.sum(F.col("total_actions") * F.col("_new")).alias("new_actions"),
            F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"),
        )
        .where("_differs").drop("_differs")
    )


def backfill_activity_facts(
    store: TableStore, delivery: DataFrame, dim_user: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Merge delivered actions into the stored daily facts and return the rewritten dates.

    The first delivery fills an empty store. dim_user must keep its keys from one run to the
    next. New folders become visible together at the end, so a run that stops leaves the
    store as it was, and a delivery applied again finds nothing changed.
    """
    ensure_checkpoint_dir(store.spark)
    known = dim_user.where("is_current").select("tg_id")
    delivered = (
        delivery.where(F.col("timestamp").isNotNull() & F.col("action_type").isNotNull())
        .select(*STORED_ACTIONS.names)
        .join(known, "tg_id", "left_semi")
    )
    folders = store.release_folders(RELEASE)
    stored = store.read_days(folders, ACTIONS, _days(delivered.select(F.to_date("timestamp").alias(DAY))), STORED_ACTIONS)
    merged = merge_actions(stored, delivered).checkpoint()
    touched = _days(merged.where("changed"))
    actions = merged.where(F.col(DAY).isin(touched)).drop("changed")

    numbered = assign_ids(daily_user_activity(actions, dim_user, load_ts, user="tg_id"), ["date_key", "user_key", "action_type"], "_nth")
    facts = numbered.withColumn("action_key", F.col("date_key") * F.lit(KEYS_PER_DAY) + F.col("_nth")).select(*FACT_USER_ACTION_COLUMNS)
    store.write("rewritten_days", changed_days(store.read_days(folders, FACTS, touched, facts.schema), facts))
    rewritten = store.read("rewritten_days")
    if touched:
        days = _days(rewritten)
        dated = facts.withColumn(DAY, key_date("date_key")).where(F.col(DAY).isin(days))
        new_actions = store.write_by_day(ACTIONS, actions, DAY)
        new_facts = store.write_by_day(FACTS, dated, DAY)
        folders |= {f"{ACTIONS}/{d}": f"{new_actions}/{DAY}={d}" for d in touched}
        folders |= {f"{FACTS}/{d}": f"{new_facts}/{DAY}={d}" for d in days}
        store.publish(RELEASE, folders)
    return rewritten


def stored_activity_facts(store: TableStore, schema: T.StructType, days: list[dt.date] | None = None) -> DataFrame:
    """The stored facts of the given dates, or of all."""
    folders = store.release_folders(RELEASE)
    every = [dt.date.fromisoformat(n.split("/")[1]) for n in folders if n.startswith(f"{FACTS}/")]
    return store.read_days(folders, FACTS, every if days is None else days, schema)
