"""Streaming ingest of bot actions and the metrics kept live from them.

The action feed arrives as Parquet files in a folder, read in order with the declared
schema. Every job keeps its progress in a checkpoint folder, so a restarted job
resumes after the last committed micro-batch. Sinks written with foreachBatch name each
output part after its batch id and overwrite it: a batch replayed after a failure
rewrites the same part instead of adding a second copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.functions.metadata import int_field
from campuslake.operators.dedup import first_per_key
from campuslake.operators.keys import assign_ids
from campuslake.operators.sessions import gap_sessions
from campuslake.sources.feeds import ACTION_FEED
from campuslake.sources.tables import TableStore

ACTION_KEY = ["user_id", "action_type", "timestamp"]
ACTION_COLUMNS = ["user_id", "action_type", "command_name", "timestamp", "metadata"]


def action_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The action feed as a stream of Parquet files; a batch takes all files that arrived."""
    return spark.readStream.schema(ACTION_FEED).parquet(source_dir)


def event_time(c: str):
    """Watermarks need zoned timestamps; with the session zone at UTC the wall-clock
    value converts exactly."""
    return F.col(c).cast("timestamp")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_actions(spark: SparkSession, source_dir: str, users: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Append each micro-batch's new actions of known users to the action table.

    Rows with a NULL account, action type or timestamp go to `action_rejects`. Within a
    batch each (user, type, instant) keeps its first row as in the batch load; the
    table's reader resolves keys repeated across batches the same way.
    """
    accounts = users.select("tg_id", F.col("id").alias("user_id"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        complete = F.col("tg_id").isNotNull() & F.col("action_type").isNotNull() & F.col("timestamp").isNotNull()
        store.write_part("action_rejects", f"{batch_id:012d}", batch.where(~complete))
        known = batch.where(complete).join(accounts, "tg_id").select(*ACTION_COLUMNS)
        store.write_part("action_parts", f"{batch_id:012d}", first_per_key(known, ACTION_KEY, ["command_name", "metadata"]))

    _run(action_stream(spark, source_dir).writeStream.foreachBatch(write_batch), checkpoint)


def ingested_actions(store: TableStore) -> DataFrame:
    """The action table: one row per key over all committed parts, numbered by key."""
    parts = store.read_parts("action_parts")
    rows = first_per_key(parts, ACTION_KEY, ["command_name", "metadata"])
    return assign_ids(rows, ACTION_KEY).select("id", *ACTION_COLUMNS)


def daily_active_users(spark: SparkSession, source_dir: str, users: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Keep distinct active users per date up to date; each batch rewrites the table.

    Streaming state holds the (date, user) pairs seen, so repeats and late rows of any
    age are absorbed without dropping data.
    """
    accounts = users.select("tg_id", F.col("id").alias("user_id"))
    pairs = (
        action_stream(spark, source_dir)
        .where(F.col("timestamp").isNotNull())
        .join(accounts, "tg_id")
        .select(F.to_date("timestamp").alias("date"), "user_id")
        .dropDuplicates(["date", "user_id"])
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("dau"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_part("dau_versions", f"{batch_id:012d}", batch.withColumn("_batch", F.lit(batch_id)))

    _run(pairs.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def latest_by_key(parts: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """The newest value per key across update-mode batch parts."""
    newest = F.max(F.struct(F.col("_batch"), *[F.col(c) for c in value_cols])).alias("_v")
    return parts.groupBy(*key).agg(newest).select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def hourly_command_counts(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str) -> None:
    """Commands per one-hour tumbling window and command name, from raw feed rows."""
    counts = (
        action_stream(spark, source_dir)
        .where((F.col("action_type") == "COMMAND") & F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", "1 hour").alias("w"), "command_name")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), "command_name", "count")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_part("hourly_versions", f"{batch_id:012d}", batch.withColumn("_batch", F.lit(batch_id)))

    _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


SESSION_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("action_type", T.StringType()), T.StructField("timestamp", T.TimestampNTZType()),
])
SESSION_PIECES = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("session_start", T.TimestampNTZType()), T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("actions", T.LongType()), T.StructField("commands", T.LongType()),
])


def user_sessions(spark: SparkSession, source_dir: str, users: DataFrame, store: TableStore, checkpoint: str, gap_minutes: int = 30) -> None:
    """Gap sessions kept up to date as actions arrive, late ones included.

    Actions and the sessions' pieces, cut at midnight, are stored by date. A batch merges its
    actions into the dates they fall on and cuts only those dates again; `close_sessions`
    joins the pieces. Both tables change together, and a repeated batch changes nothing.
    """
    accounts = users.select("tg_id", F.col("id").alias("user_id"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("timestamp").isNotNull()).join(accounts, "tg_id").select(*SESSION_EVENTS.names)
        days = [r.day for r in known.select(F.to_date("timestamp").alias("day")).distinct().collect()]
        if not days:
            return
        folders = store.release_folders("sessions")
        events = store.read_days(folders, "session_events", days, SESSION_EVENTS).unionByName(known).distinct()
        written = store.write_by_day("session_events", events.withColumn("day", F.to_date("timestamp")), "day")
        stored = spark.read.parquet(written).withColumn("user_day", F.struct("user_id", "day"))
        pieces = gap_sessions(
            stored, "user_day", "timestamp", gap_minutes * 60,
            {"commands": F.when(F.col("action_type") == "COMMAND", 1).otherwise(0).cast("long")},
        ).select("user_day.*", "session_start", "session_end", F.col("events").alias("actions"), "commands")
        cut = store.write_by_day("session_pieces", pieces, "day")
        folders |= {f"session_events/{d}": f"{written}/day={d}" for d in days}
        folders |= {f"session_pieces/{d}": f"{cut}/day={d}" for d in days}
        store.publish("sessions", folders)

    _run(action_stream(spark, source_dir).writeStream.foreachBatch(write_batch), checkpoint)


def close_sessions(store: TableStore, until: dt.datetime | None = None, gap_minutes: int = 30) -> DataFrame:
    """Write the sessions no action after `until` can extend, or all once the stream has ended."""
    folders = store.release_folders("sessions")
    days = [dt.date.fromisoformat(name.split("/")[1]) for name in folders if name.startswith("session_pieces/")]
    pieces = store.read_days(folders, "session_pieces", days, SESSION_PIECES)
    by_user = Window.partitionBy("user_id").orderBy("session_start")
    gap = gap_minutes * 60_000_000
    apart = F.timestamp_diff("MICROSECOND", F.lag("session_end").over(by_user), F.col("session_start")) > gap
    numbered = pieces.withColumn("_starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_session", F.sum("_starts").over(by_user))
    sessions = numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("actions").alias("actions"), F.sum("commands").alias("commands"),
    ).withColumn("duration_seconds", F.floor(F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / 1_000_000).cast("long"))
    if until is not None:
        sessions = sessions.where(F.timestamp_diff("MICROSECOND", F.col("session_end"), F.lit(until).cast("timestamp_ntz")) > gap)
    store.write("closed_sessions", sessions.drop("_session"))
    return store.read("closed_sessions")


def dedup_with_watermark(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str, delay: str = "1 hour") -> None:
    """Drop repeats of (account, type, instant) while bounding state with a watermark.

    A row is kept once per key; state for a key is dropped once the event-time watermark
    (latest timestamp seen minus `delay`) passes it, and rows older than the watermark
    are discarded as too late.
    """
    rows = (
        action_stream(spark, source_dir)
        .where(F.col("timestamp").isNotNull())
        .withColumn("_event_time", event_time("timestamp"))
        .withWatermark("_event_time", delay)
        .dropDuplicatesWithinWatermark(["tg_id", "action_type", "timestamp"])
        .drop("_event_time")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_part("deduplicated_actions", f"{batch_id:012d}", batch)

    _run(rows.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint)


LATENCY_CALLS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("latency_ms", T.LongType()), T.StructField("batch", T.LongType()),
])
LATENCY_WINDOWS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("calls", T.LongType()), T.StructField("median_ms", T.LongType()),
])


def latency_by_window(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str, window: str = "5 minutes") -> None:
    """Keep the median API latency of each window up to date, however late its calls arrive.

    Calls and medians are stored by the date their window starts on. A batch merges its calls
    into those dates and computes only their windows again, so an alert neither waits for a
    window to close nor misses the last ones. A repeated batch replaces its own calls. The
    batch's latencies are stored before anything else, so that its JSON is parsed only once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        found = (
            batch.where((F.col("action_type") == "API_CALL") & F.col("timestamp").isNotNull())
            .select(F.window("timestamp", window).alias("w"), int_field("metadata", "latency_ms").alias("latency_ms"))
            .where(F.col("latency_ms").isNotNull())
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "latency_ms", F.lit(batch_id).cast("long").alias("batch"))
        )
        arrived = store.write("latency_arrivals", found)
        new = spark.read.schema(LATENCY_CALLS).parquet(arrived)
        days = [r.day for r in new.select(F.to_date("window_start").alias("day")).distinct().collect()]
        if not days:
            return
        folders = store.release_folders("latency")
        before = store.read_days(folders, "latency_calls", days, LATENCY_CALLS).where(F.col("batch") != batch_id)
        calls = before.unionByName(new).withColumn("day", F.to_date("window_start"))
        written = store.write_by_day("latency_calls", calls, "day")
        medians = spark.read.parquet(written).groupBy("day", "window_start", "window_end").agg(
            F.count(F.lit(1)).alias("calls"), F.percentile_approx("latency_ms", 0.5, 1000).cast("long").alias("median_ms")
        )
        computed = store.write_by_day("latency_windows", medians, "day")
        folders |= {f"latency_calls/{d}": f"{written}/day={d}" for d in days}
        folders |= {f"latency_windows/{d}": f"{computed}/day={d}" for d in days}
        store.publish("latency", folders)
        store.discard(arrived)

    _run(action_stream(spark, source_dir).writeStream.foreachBatch(write_batch), checkpoint)


def latency_alerts(store: TableStore, threshold_ms: int = 300) -> DataFrame:
    """The windows whose median latency over all calls so far exceeds threshold_ms."""
    folders = store.release_folders("latency")
    days = [dt.date.fromisoformat(name.split("/")[1]) for name in folders if name.startswith("latency_windows/")]
    current = store.read_days(folders, "latency_windows", days, LATENCY_WINDOWS)
    return current.where(F.col("median_ms") > threshold_ms).withColumn("threshold_ms", F.lit(threshold_ms).cast("long"))
