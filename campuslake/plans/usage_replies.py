"""What the chat bot answers to /my_stats: each user's own usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.sources.tables import TableStore

TABLE = "my_stats_replies"
FOLDERS = 64


def my_stats_replies(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per account: actions, active_days, longest_streak, favourite_command, last_action.

    A streak is a run of dates that each have an action. Actions are counted per account, day
    and command first, mostly where they are read, so a busy account is a few
    thousand rows by the time its own are brought together.
    """
    command = F.when(F.col("action_type") == "COMMAND", F.col("command_name"))
    daily = (
        account_actions.where(F.col("timestamp").isNotNull())
        .groupBy("tg_id", F.to_date("timestamp").alias("day"), command.alias("command"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last"))
    )
    used = daily.where(F.col("command").isNotNull()).groupBy("tg_id", "command").agg(F.sum("n").alias("n"))
    favourite = used.groupBy("tg_id").agg(F.min(F.struct(-F.col("n"), F.col("command"))).getField("command").alias("favourite_command"))
    days = daily.groupBy("tg_id", "day").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    # Dates of one streak less their place among the user's dates give the same date.
    start = F.date_sub("day", F.row_number().over(Window.partitionBy("tg_id").orderBy("day")))
    streaks = days.withColumn("start", start).groupBy("tg_id", "start").agg(F.count(F.lit(1)).alias("days"), F.sum("n").alias("n"), F.max("last").alias("last"))
    usage = streaks.groupBy("tg_id").agg(
        F.sum("n").alias("actions"), F.sum("days").alias("active_days"), F.max("days").alias("longest_streak"), F.max("last").alias("last_action")
    )
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("actions", "active_days", "longest_streak")]
    found = accounts.select("tg_id").join(usage, "tg_id", "left").join(favourite, "tg_id", "left")
    return found.select("tg_id", *zero, "favourite_command", "last_action")


def _folder(tg_id: str | Column) -> Column:
    return F.pmod(F.xxhash64(tg_id), F.lit(FOLDERS)).cast("int")


def store_replies(store: TableStore, replies: DataFrame) -> DataFrame:
    """Store the replies in folders by a hash of the account, sorted inside, and return them as stored."""
    placed = replies.withColumn("folder", _folder("tg_id"))
    store.write(TABLE, placed.repartition("folder").sortWithinPartitions("folder", "tg_id"), partition_by=["folder"])
    return store.read(TABLE, placed.schema).select(*replies.columns)


def reply_to(store: TableStore, tg_id: int) -> DataFrame:
    """One account's reply; only its folder is read, and of that only the files' matching parts."""
    account = F.lit(tg_id).cast("long")
    return store.read(TABLE).where((F.col("folder") == _folder(account)) & (F.col("tg_id") == account)).drop("folder")
