"""Jobs that write tables: loads, warehouse builds, report packs, deletes and appends.

Every job writes into a TableStore under a folder the caller names, as new snapshots,
and returns a small summary read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.operators.keys import continue_ids
from campuslake.operators.quality import orphans, union_all
from campuslake.plans import history, star_rules, validation
from campuslake.plans.normalise import TABLE_ORDER, Normalised, load_auditoriums, load_groups, load_users, table_row_counts
from campuslake.sources.tables import TableStore

log = logging.getLogger(__name__)


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    return table_row_counts(tables).select("table_name", "row_count")


def run_delete_cascade(
    norm: Normalised, store: TableStore, subject_names: DataFrame, group_ids: DataFrame, user_ids: DataFrame
) -> DataFrame:
    """Delete with cascade, write snapshots of the changed tables, return row counts."""
    tables = validation.delete_cascade(norm, subject_names, group_ids, user_ids)
    after = {}
    for name in TABLE_ORDER:
        if name in validation.CASCADE_CHANGED:
            store.write(name, tables[name])
            after[name] = store.read(name)
        else:
            after[name] = tables[name]
    return _counts(after)


def run_delete_set_null(
    norm: Normalised, store: TableStore, group_ids: DataFrame, auditorium_ids: DataFrame, lesson_numbers: DataFrame
) -> DataFrame:
    """Delete parents with set-null, write the changed tables, return the cleared references."""
    tables, changes = validation.delete_set_null(norm, group_ids, auditorium_ids, lesson_numbers)
    store.write("set_null_changes", changes)
    for name, df in tables.items():
        store.write(name, df)
    return store.read("set_null_changes")


class LoadBreaches(RuntimeError):
    """A finished load whose quarantine table is not empty."""


def ingest_normalised_tables(feeds, store: TableStore, load_ts: dt.datetime, strict: bool = False) -> tuple[DataFrame, bool]:
    """Load the eight normalised tables and a quarantine of rule breaches.

    Feed types are checked first, the other rules on the written tables. All tables become
    visible together, so a load that stops half way leaves the previous one in place. They
    are published whatever the breaches, which the quarantine lists with rule and table
    names. Ids follow total orders, so a rerun on the same feeds writes identical tables.
    Returns the row counts and whether the quarantine is empty; with `strict`, breaches
    raise LoadBreaches once everything is published.
    """
    store.write("feed_breaches", validation.check_types(feeds))
    norm = Normalised(feeds, load_ts)
    written = {name: store.write(name, norm.table(name)) for name in TABLE_ORDER}
    tables = {name: store.spark.read.parquet(path) for name, path in written.items()}
    loaded = Normalised.from_tables(feeds, tables, load_ts)
    written["quarantine"] = store.write("quarantine", validation.quarantine(store.read("feed_breaches"), loaded))
    store.publish("normalised", written)
    ok = store.spark.read.parquet(written["quarantine"]).isEmpty()
    if not ok:
        message = f"load finished with rule breaches; see the quarantine table under {store.root}"
        if strict:
            raise LoadBreaches(message)
        log.warning(message)
    return _counts(tables), ok


def normalised_from_store(feeds, store: TableStore, load_ts: dt.datetime) -> Normalised:
    folders = store.release_folders("normalised")
    return Normalised.from_tables(feeds, {name: store.spark.read.parquet(folders[name]) for name in TABLE_ORDER}, load_ts)


STAR_ORDER = [
    "dim_date", "dim_group", "dim_subject", "dim_auditorium", "dim_lesson_time", "dim_user",
    "fact_lessons", "bridge_group_lesson", "fact_user_actions", "agg_weekly_group_metrics", "agg_monthly_subject_metrics",
]


def build_star_schema(norm: Normalised, store: TableStore, as_of: dt.date, load_ts: dt.datetime, corrected: bool = False) -> DataFrame:
    """Write the eleven star tables, dimensions first, each read back by its dependants.

    Facts whose keys miss a dimension are written to `star_orphans` rather than dropped
    silently. Dimensions are only extended with members not yet stored, and facts and
    rollups are rewritten whole, so a rerun adds no duplicates. All tables become visible
    together: until then readers of `star_table`, and a repeated run, see the previous star.
    """
    stored, folders = store.release_folders("star"), {}

    def put(name: str, df: DataFrame) -> DataFrame:
        if name in NATURAL_KEYS and name in stored:
            df = grown_dimension(read_folder(store, name, stored[name]), df, NATURAL_KEYS[name], DIMENSION_KEYS[name], SOURCE_IDS[name])
        folders[name] = write_folder(store, name, df)
        return read_folder(store, name, folders[name])

    _store_star(norm, put, as_of, load_ts, corrected)
    tables = {name: read_folder(store, name, folders[name]) for name in STAR_ORDER}
    folders["star_orphans"] = store.write("star_orphans", star_orphans(tables))
    store.publish("star", folders)
    return _counts(tables)


# Tables that grow with time are stored in slices, a folder per date, week or month, so that a
# report on one month reads that month only and a change replaces only the slices it touches.
# Given here are the slice's column and the schema, for a table without rows.
SLICED = {
    "fact_lessons": (
        "date_key", "lesson_key long, date_key int, subject_key long, auditorium_key long, lesson_time_key long, lesson_type string,"
        " total_groups long, total_students long, is_online boolean, load_date timestamp_ntz",
    ),
    "bridge_group_lesson": ("date_key", "bridge_key long, lesson_key long, group_key long"),
    "fact_user_actions": (
        "date_key", "action_key long, date_key int, user_key long, group_key long, action_type string, total_actions long,"
        " total_commands long, total_api_calls long, unique_commands_used long, session_duration_minutes int, load_date timestamp_ntz",
    ),
    "agg_weekly_group_metrics": (
        "week_key", "week_key int, group_key long, total_lessons long, total_lectures long, total_practices long, total_labs long,"
        " total_seminars long, unique_subjects long, unique_auditoriums long, avg_students_per_lesson decimal(10,2), active_users long,"
        " total_user_actions long, load_date timestamp_ntz",
    ),
    "agg_monthly_subject_metrics": (
        "month_key", "month_key int, subject_key long, total_lessons long, total_groups long, total_students long,"
        " unique_auditoriums long, load_date timestamp_ntz",
    ),
}


def write_folder(store: TableStore, name: str, df: DataFrame) -> str:
    """Write the next snapshot of a warehouse table and return its folder."""
    return store.write_by_day(name, df, SLICED[name][0]) if name in SLICED else store.write(name, df)


def read_folder(store: TableStore, name: str, folder: str, slices: list[str] | None = None, dated: bool = False) -> DataFrame:
    """A warehouse table, or some of its slices, from one snapshot's folder, columns in their declared order.

    `dated` adds the slice's column to a table that doesn't declare it.
    """
    if name not in SLICED:
        return store.spark.read.parquet(folder)
    by, ddl = SLICED[name]
    declared = T.StructType.fromDDL(ddl)
    schema = declared if by in declared.names else T.StructType([*declared.fields, T.StructField(by, T.IntegerType())])
    paths = [folder] if slices is None else [f"{folder}/{s}" for s in slices]
    rows = store.spark.read.schema(schema).option("basePath", folder).parquet(*paths)
    return rows.select(*(schema if dated else declared).names)


def read_stored(store: TableStore, name: str, folders: dict[str, str], dated: bool = False) -> DataFrame:
    """A warehouse table of a release, whose slices may come from several snapshots."""
    if name in folders:
        return read_folder(store, name, folders[name], dated=dated)
    snapshots: dict[str, list[str]] = {}
    for entry, folder in folders.items():
        if entry.startswith(f"{name}/"):
            snapshots.setdefault(folder, []).append(entry.split("/")[1])
    if not snapshots:
        raise KeyError(f"the release holds no table {name}")
    return union_all([read_folder(store, name, folder, slices, dated) for folder, slices in sorted(snapshots.items())])


def replace_slices(store: TableStore, folders: dict[str, str], name: str, values: list[int], df: DataFrame) -> dict[str, str]:
    """Write df and return the release's folders with it in place of the slices of these values.

    A table left without any slice keeps the new, empty snapshot as its folder.
    """
    gone = {f"{name}/{SLICED[name][0]}={v}" for v in values}
    whole = folders.get(name)
    kept = {f"{name}/{s}": whole for s in store.slices(whole)} if whole else {k: v for k, v in folders.items() if k.startswith(f"{name}/")}
    written = write_folder(store, name, df)
    slices = {k: v for k, v in kept.items() if k not in gone} | {f"{name}/{s}": written for s in store.slices(written)}
    others = {k: v for k, v in folders.items() if k.split("/")[0] != name}
    return others | (slices or {name: written})


def star_table(store: TableStore, name: str) -> DataFrame:
    """A table of the newest complete star."""
    return read_stored(store, name, store.release_folders("star"))


def _store_star(norm: Normalised, put: Callable[[str, DataFrame], DataFrame], as_of: dt.date, load_ts: dt.datetime, corrected: bool) -> None:
    """Store each star table with `put`, which returns it as stored, for those that build on it."""
    from campuslake.plans.star import Star, agg_monthly_subject_metrics, agg_weekly_group_metrics

    star = Star(norm, as_of=as_of, load_ts=load_ts)
    for name in ["dim_date", "dim_group", "dim_subject", "dim_auditorium", "dim_lesson_time", "dim_user", "fact_lessons_by_source"]:
        setattr(star, name, put(name, getattr(star, name)))
    facts = put("fact_lessons", star.fact_lessons)
    bridge = put("bridge_group_lesson", star.dated_bridge)
    activity = put("fact_user_actions", star.fact_user_actions)
    put("agg_weekly_group_metrics", agg_weekly_group_metrics(bridge, facts, star.dim_user, activity, load_ts, corrected))
    put("agg_monthly_subject_metrics", agg_monthly_subject_metrics(facts, bridge, load_ts, corrected))


def rebuild_warehouse(feeds, store: TableStore, as_of: dt.date, load_ts: dt.datetime) -> DataFrame:
    """Build all normalised and star tables afresh and open each to SQL under its name.

    The nineteen tables replace the previous ones together, once all are stored. Returns
    layer, table_name and row_count, counted in SQL by those names.
    """
    folders = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        folders[name] = write_folder(store, name, df)
        return read_folder(store, name, folders[name])

    norm = Normalised(feeds, load_ts)
    for name in TABLE_ORDER:  # a table builds on the stored copies of those before it
        setattr(norm, name, put(name, norm.table(name)))
    _store_star(Normalised.from_tables(feeds, norm.tables(), load_ts), put, as_of, load_ts, corrected=False)
    layers = {"normalised": TABLE_ORDER, "star": STAR_ORDER}
    store.publish("warehouse", {name: folders[name] for names in layers.values() for name in names})
    open_warehouse(store)
    return union_all([
        store.spark.sql(f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM `{name}`")
        for layer, names in layers.items() for name in names
    ])


def open_warehouse(store: TableStore) -> None:
    """Make every table of the newest warehouse a view of its name in this session."""
    for name, folder in store.release_folders("warehouse").items():
        read_folder(store, name, folder).createOrReplaceTempView(name)


DEFAULTED_COLUMNS = {"users": ["is_admin", "created_at"], "auditoriums": ["type"]}


def load_partial_exports(store: TableStore, users: DataFrame, rooms: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Store users and auditoriums from exports whose missing columns hold their defaults.

    Returns how often each value of a column with a default occurs in the stored tables:
    table_name, column_name, value (a time as its date) and row_count.
    """
    groups = load_groups(users)
    store.write_release("partial_exports", {"users": load_users(users, groups, load_ts), "auditoriums": load_auditoriums(rooms)})
    counts = []
    for table, columns in DEFAULTED_COLUMNS.items():
        stored = store.read_release("partial_exports", table)
        for c in columns:
            value = F.to_date(c) if stored.schema[c].dataType == T.TimestampNTZType() else F.col(c)
            rows = stored.groupBy(value.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
            counts.append(rows.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "value", "row_count"))
    return union_all(counts)


def publish_timetables(store: TableStore, timetables: DataFrame) -> DataFrame:
    """Store the groups' daily timetables by date, so that a day's answers are read alone."""
    store.write_by_day("group_day_timetable", timetables, "lesson_date")
    return store.read("group_day_timetable", timetables.schema).select(*timetables.columns)


# What identifies a member of each dimension from one load to the next. Source ids are
# dense ranks and shift when members are added, so they can't.
NATURAL_KEYS = {
    "dim_group": ["group_name"], "dim_subject": ["subject_name"], "dim_auditorium": ["building", "auditorium_number"],
    "dim_lesson_time": ["lesson_number"], "dim_user": ["tg_id"],
}
DIMENSION_KEYS = {
    "dim_group": "group_key", "dim_subject": "subject_key", "dim_auditorium": "auditorium_key", "dim_lesson_time": "lesson_time_key",
    "dim_user": "user_key",
}
SOURCE_IDS = {
    "dim_group": "group_id", "dim_subject": "subject_id", "dim_auditorium": "auditorium_id", "dim_lesson_time": "lesson_number",
    "dim_user": "user_id",
}


def grown_dimension(stored: DataFrame, loaded: DataFrame, natural: list[str], key: str, source_id: str) -> DataFrame:
    """The stored dimension extended by a new load.

    Members found again keep their key and take the load's attributes and source id, new
    members are keyed after the current maximum in source id order, and members the load
    lacks stay without a source id, so that no fact can reach them by a reused id.
    """
    known = stored.select(*[F.col(c).alias(f"_{c}") for c in natural], F.col(key).alias("_key"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in natural]
    matched = loaded.drop(key).join(known, same, "left").drop(*[f"_{c}" for c in natural])
    found = matched.where(F.col("_key").isNotNull()).withColumnRenamed("_key", key)
    fresh = continue_ids(stored, matched.where(F.col("_key").isNull()).drop("_key"), [source_id], key)
    present = loaded.select(*[F.col(c).alias(f"_{c}") for c in natural])
    gone = stored.join(present, same, "left_anti")
    if source_id not in natural:
        gone = gone.withColumn(source_id, F.lit(None).cast(stored.schema[source_id].dataType))
    columns = stored.columns
    return found.select(*columns).unionByName(fresh.select(*columns)).unionByName(gone.select(*columns))


def star_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Star rows whose keys are missing from their dimensions, for every declared reference."""
    return union_all([
        orphans(tables[name], name, column, tables[parent], column, tables[name].columns[0])
        for name, column, parent in star_rules.references(tables)
    ])


REPORTS = [
    "dau", "wau", "mau", "top_active_users", "command_popularity", "command_usage_by_hour",
    "group_weekly_load", "free_auditoriums", "daily_registrations", "users_per_group",
]


def report_pack(norm: Normalised, store: TableStore, as_of: dt.date) -> DataFrame:
    """Run the ten reports for one as_of and write each; return their row counts."""
    from campuslake.plans import reports as r

    results = {
        "dau": r.dau(norm.account_actions, as_of),
        "wau": r.wau(norm.account_actions, as_of),
        "mau": r.mau(norm.account_actions, as_of),
        "top_active_users": r.top_active_users(norm.account_actions, norm.accounts, as_of),
        "command_popularity": r.command_popularity(norm.account_actions, as_of),
        "command_usage_by_hour": r.command_usage_by_hour(norm.account_actions, as_of),
        "group_weekly_load": r.group_weekly_load(norm.group_lessons, as_of),
        "free_auditoriums": r.free_auditoriums(norm.rooms, norm.room_bookings, as_of),
        "daily_registrations": r.daily_registrations(norm.accounts, as_of),
        "users_per_group": r.users_per_group(norm.accounts),
    }
    for name in REPORTS:
        store.write(name, results[name])
    counts = table_row_counts({name: store.read(name) for name in REPORTS})
    return counts.select(F.col("table_name").alias("report_name"), "row_count")


def incremental_action_load(store: TableStore, batch_actions: DataFrame, users: DataFrame, batch_name: str) -> DataFrame:
    """Append a batch of feed actions to the stored action table.

    Batch rows are resolved and deduplicated like the full load; keys already stored are
    skipped (only stored rows of the batch's time span are read for that), and new rows are numbered after the stored maximum in load order. The batch
    is written as one named part: a rerun of an unfinished batch rewrites that part, and
    a rerun of a committed batch finds every key present and adds nothing.
    """
    from campuslake.operators.keys import assign_ids
    from campuslake.plans.normalise import dedup_user_actions

    stored = store.read_parts("user_actions")
    done = set(store.committed_parts("user_actions"))
    if batch_name in done:
        return stored
    fresh = dedup_user_actions(batch_actions, users)
    key = ["user_id", "action_type", "timestamp"]
    if stored is not None:
        span = batch_actions.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).first()
        within = F.col("timestamp").between(F.lit(span["first"]).cast("timestamp_ntz"), F.lit(span["last"]).cast("timestamp_ntz"))
        present = stored.where(within | F.col("timestamp").isNull()).select(*key)
        fresh = fresh.alias("f").join(
            present.alias("p"), [F.col(f"f.{k}").eqNullSafe(F.col(f"p.{k}")) for k in key], "left_anti"
        )
        start = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"] + 1
    else:
        start = 1
    numbered = assign_ids(fresh, key, start=start).select("id", "user_id", "action_type", "command_name", "timestamp", "metadata")
    store.write_part("user_actions", batch_name, numbered)
    return store.read_parts("user_actions")


# How each dimension recognises a member it already holds, its key and its source id.
DIMENSION_MEMBERS = {
    "subject": ("subject_name", "subject_key", "subject_id"),
    "auditorium": ("auditorium_id", "auditorium_key", "auditorium_id"),
    "group": ("group_id", "group_key", "group_id"),
}


def refresh_dimensions(store: TableStore, existing: dict[str, DataFrame], incoming: dict[str, DataFrame]) -> DataFrame:
    """Grow each dimension with members not yet present, keeping existing keys, and write it.

    New members are keyed after the current maximum in ascending source id. Returns
    one row per member afterwards: dimension, member_key, source_id.
    """
    out = []
    for dim, (match, key, source) in DIMENSION_MEMBERS.items():
        fresh = incoming[dim].drop(key).join(existing[dim].select(match), match, "left_anti")
        numbered = continue_ids(existing[dim], fresh, [source], key)
        store.write(f"dim_{dim}", existing[dim].unionByName(numbered.select(*existing[dim].columns)))
        out.append(store.read(f"dim_{dim}").select(
            F.lit(dim).alias("dimension"), F.col(key).alias("member_key"), F.col(source).cast("long").alias("source_id")
        ))
    return union_all(out)


def apply_group_changes(store: TableStore, dim_user: DataFrame, dim_group: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed to the stored user history and write the next snapshot.

    The first run starts from dim_user. Each snapshot is published together with the last
    seq it contains, so a rerun applies only later changes, and readers see the earlier
    snapshot until both are complete.
    """
    applied = None
    if store.has_release("user_history"):
        dim_user = store.read_release("user_history", "dim_user")
        applied = store.read_release("user_history", "applied_changes").first()["seq"]
    grown = history.apply_group_changes(dim_user, dim_group, changes, applied)
    last = changes.agg(F.greatest(F.max("seq"), F.lit(applied).cast("long")).alias("seq"))
    store.write_release("user_history", {"dim_user": grown, "applied_changes": last})
    return store.read_release("user_history", "dim_user")
