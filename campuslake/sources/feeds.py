"""The six raw feeds, their declared schemas, and readers that enforce them.

Feeds arrive untrimmed, undeduplicated and unvalidated. Reading binds each column to
its declared type by name and selects only the declared columns, so a scan never reads
more than the feed's own columns and later projections prune further.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.functions.dates import DEFAULT_LOAD_TS

LESSON_TIME_FEED = T.StructType([
    T.StructField("lesson_number", T.IntegerType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
])

AUDITORIUM_FEED = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("auditorium_number", T.StringType()),
    T.StructField("building", T.StringType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("type", T.StringType()),
])

USER_FEED = T.StructType([
    T.StructField("tg_id", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("is_admin", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

LESSON_FEED = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("subject_name", T.StringType()),
    T.StructField("lesson_type", T.StringType()),
    T.StructField("building", T.StringType()),
    T.StructField("auditorium_number", T.StringType()),
    T.StructField("lesson_number", T.IntegerType()),
    T.StructField("lesson_date", T.DateType()),
])

ACTION_FEED = T.StructType([
    T.StructField("tg_id", T.LongType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("command_name", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("metadata", T.StringType()),
])

GROUP_CHANGE_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tg_id", T.LongType()),
    T.StructField("new_group_name", T.StringType()),
    T.StructField("change_date", T.DateType()),
])

FEED_SCHEMAS: dict[str, T.StructType] = {
    "lesson_time_feed": LESSON_TIME_FEED,
    "auditorium_feed": AUDITORIUM_FEED,
    "user_feed": USER_FEED,
    "lesson_feed": LESSON_FEED,
    "action_feed": ACTION_FEED,
    "group_change_feed": GROUP_CHANGE_FEED,
}


def column_defaults(name: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> dict[str, object]:
    """What a column holds in every row of an export that lacks it; other columns are null then.

    A null in a column that the export has is a value like any other and stays null.
    """
    return {"user_feed": {"is_admin": False, "created_at": load_ts}, "auditorium_feed": {"type": "CLASSROOM"}}.get(name, {})


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed stored as Parquet under data_dir with its declared schema.

    The schema is handed to the reader, so no job runs to infer it from the files'
    footers, and a file whose column types contradict it fails the read.
    """
    schema = FEED_SCHEMAS[name]
    return conform(spark.read.schema(schema).parquet(feed_path(data_dir, name)), schema)


class Feeds:
    """Lazy access to the feeds of one data folder; each feed is read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.data_dir, name)
        return self._cache[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Feeds":
        feeds = cls(spark, "")
        for name, df in frames.items():
            feeds._cache[name] = conform(df, FEED_SCHEMAS[name])
        return feeds

    lesson_time = property(lambda self: self["lesson_time_feed"])
    auditoriums = property(lambda self: self["auditorium_feed"])
    users = property(lambda self: self["user_feed"])
    lessons = property(lambda self: self["lesson_feed"])
    actions = property(lambda self: self["action_feed"])
    group_changes = property(lambda self: self["group_change_feed"])
