"""Erasing accounts from every stored table, as a privacy request demands.

The accounts and their actions go; figures that counted them are corrected; ids, keys and
load dates of everything else stay. Snapshots that a release no longer uses would still hold
the accounts, so they go too.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_LOAD_TS
from campuslake.plans import jobs
from campuslake.plans.normalise import TABLE_ORDER
from campuslake.plans.revision import rollups
from campuslake.session import ensure_checkpoint_dir
from campuslake.sources.tables import TableStore

log = logging.getLogger(__name__)

# The tables that hold accounts or what they did, by release.
PERSONAL = {"normalised": ["users", "user_actions"], "star": ["dim_user", "fact_user_actions"]}


def erase_accounts(store: TableStore, accounts: DataFrame, corrected: bool = False) -> DataFrame:
    """Erase the accounts listed by tg_id from the stored normalised and star tables.

    Returns table_name, deleted_rows and changed_rows of every table. Unknown, repeated and
    null accounts change nothing, and neither does a request applied again. Each layer's
    tables change together, so a run that stops can be repeated. `corrected` must be as the
    star was built.

    Only snapshots written through this store object are deleted. Those of earlier runs are
    logged, and `superseded_snapshots` lists them, for whoever keeps the folder to remove.
    """
    ensure_checkpoint_dir(store.spark)
    erased = accounts.select("tg_id").where("tg_id IS NOT NULL").distinct()
    changes = _erase_normalised(store, erased) | _erase_star(store, erased, corrected)
    left = [folder for folder in superseded_snapshots(store) if not store.discard(folder)]
    if left:
        log.warning("snapshots of earlier runs may still hold erased accounts; remove them: %s", ", ".join(left))
    rows = [(name, *changes.get(name, (0, 0))) for name in [*TABLE_ORDER, *jobs.STAR_ORDER]]
    return store.spark.createDataFrame(rows, "table_name string, deleted_rows long, changed_rows long")


def superseded_snapshots(store: TableStore) -> list[str]:
    """Folders with accounts or actions that neither layer's newest release uses.

    A snapshot with some slices in use is listed by its other slices. Snapshots that another
    release still reads are left out.
    """
    current = {release: store.release_folders(release) for release in store.releases()}
    used = {f"{folder}/{name.split('/')[1]}" if "/" in name else folder for folders in current.values() for name, folder in folders.items()}
    found = []
    for name in [name for names in PERSONAL.values() for name in names]:
        for snapshot in store.snapshots(name):
            slices = [f"{snapshot}/{s}" for s in store.slices(snapshot)]
            if snapshot not in used:
                found += [s for s in slices if s not in used] if used & set(slices) else [snapshot]
    return found


def _erase_normalised(store: TableStore, erased: DataFrame) -> dict[str, tuple[int, int]]:
    folders = store.release_folders("normalised")
    users, actions = [store.spark.read.parquet(folders[name]) for name in PERSONAL["normalised"]]
    ids = users.join(erased, "tg_id", "left_semi").select(F.col("id").alias("user_id"))
    if ids.isEmpty():
        return {}
    left = {"users": users.join(erased, "tg_id", "left_anti"), "user_actions": actions.join(ids, "user_id", "left_anti")}
    before = {"users": users, "user_actions": actions}
    written = {name: store.write(name, df.select(*before[name].columns)) for name, df in left.items()}
    deleted = {name: (before[name].count() - store.spark.read.parquet(path).count(), 0) for name, path in written.items()}
    store.publish("normalised", folders | written)
    return deleted


def _days(df: DataFrame) -> set[int]:
    """The date keys present: a few hundred."""
    return {r[0] for r in df.select("date_key").distinct().collect()}


def _monday(day: int) -> int:
    date = dt.datetime.strptime(str(day), "%Y%m%d")
    return int((date - dt.timedelta(days=date.weekday())).strftime("%Y%m%d"))


def _erase_star(store: TableStore, erased: DataFrame, corrected: bool) -> dict[str, tuple[int, int]]:
    """Rewrite the users and those dates, weeks and months that counted an erased one."""
    before = store.release_folders("star")
    users, activity, facts = [jobs.read_stored(store, name, before) for name in ["dim_user", "fact_user_actions", "fact_lessons"]]
    gone = users.join(erased, "tg_id", "left_semi").select("user_key", "group_key", "is_current").checkpoint()
    if gone.isEmpty():
        return {}
    folders = before | {"dim_user": store.write("dim_user", users.join(erased, "tg_id", "left_anti").select(*users.columns))}
    changes = {"dim_user": (gone.count(), 0)}

    keys = gone.select("user_key").distinct()
    theirs = activity.join(keys, "user_key", "left_semi")
    active = _days(theirs)
    if active:
        rest = activity.where(F.col("date_key").isin(sorted(active))).join(keys, "user_key", "left_anti")
        folders = jobs.replace_slices(store, folders, "fact_user_actions", active, rest.select(*activity.columns))
        changes["fact_user_actions"] = (theirs.count(), 0)

    lost = gone.where("is_current AND group_key IS NOT NULL").groupBy("group_key").agg(F.count(F.lit(1)).alias("_lost"))
    bridge = jobs.read_stored(store, "bridge_group_lesson", before, dated=True)
    fewer = bridge.join(lost, "group_key").groupBy("date_key", "lesson_key").agg(F.sum("_lost").alias("_lost")).checkpoint()
    taught = _days(fewer)
    if taught:
        students = F.col("total_students") - F.coalesce("_lost", F.lit(0))
        corrected_facts = facts.where(F.col("date_key").isin(sorted(taught))).join(fewer.drop("date_key"), "lesson_key", "left")
        folders = jobs.replace_slices(
            store, folders, "fact_lessons", taught, corrected_facts.withColumn("total_students", students).select(*facts.columns)
        )
        changes["fact_lessons"] = (0, fewer.count())

    weeks, months = {_monday(d) for d in active | taught}, {d // 100 * 100 + 1 for d in taught}
    periods = {"agg_weekly_group_metrics": weeks, "agg_monthly_subject_metrics": months}
    for (name, values), rollup in zip(periods.items(), rollups(store, folders, weeks, months, DEFAULT_LOAD_TS, corrected)):
        stored = jobs.read_stored(store, name, before)
        old, key = stored.where(F.col(stored.columns[0]).isin(sorted(values))), stored.columns[:2]
        new = rollup.drop("load_date").join(old.select(*key, "load_date"), key).select(*stored.columns)
        folders = jobs.replace_slices(store, folders, name, values, new)
        changes[name] = (0, jobs.read_stored(store, name, folders).subtract(stored).count())
    store.publish("star", folders)
    return changes
