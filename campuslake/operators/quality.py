"""Integrity rules as table-level jobs: each returns the violating rows as a DataFrame.

A database rejects a bad row as it is written; here whole tables are checked after a
load, so a run can report every breach at once and quarantine them. Every check is a
single scan (plus one aggregate or anti join), whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _violated(named: dict[str, Column]) -> Column:
    """An array of the names whose condition holds, for one explode per scan."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in named.items()]), lambda x: x.isNotNull())


def null_violations(df: DataFrame, table: str, columns: list[str], row_id: str | Column) -> DataFrame:
    """(table_name, column_name, row_id) for each required column holding NULL."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(_violated({c: F.col(c).isNull() for c in columns})).alias("column_name"),
        rid.cast("long").alias("row_id"),
    )


def duplicate_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values held by more than one row; keys containing NULL never conflict."""
    complete = df
    for c in key:
        complete = complete.where(F.col(c).isNotNull())
    return (
        complete.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in key]).alias("key_value"),
            "occurrences",
        )
    )


def predicate_violations(df: DataFrame, table: str, rules: dict[str, Column], row_id: str | Column) -> DataFrame:
    """(table_name, rule, row_id) for each rule that is false; unknown (NULL) passes."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    broken = {name: ~F.coalesce(pred, F.lit(True)) for name, pred in rules.items()}
    return df.select(
        F.lit(table).alias("table_name"), F.explode(_violated(broken)).alias("rule"), rid.cast("long").alias("row_id")
    ).distinct()


def enum_violations(df: DataFrame, table: str, column: str, labels: list[str], row_id: str) -> DataFrame:
    """(table_name, row_id, value) where the value is not exactly one of labels."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(labels)).select(
        F.lit(table).alias("table_name"), F.col(row_id).cast("long").alias("row_id"), F.col(column).alias("value")
    )


def orphans(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str, row_id: str
) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return (
        child.where(F.col(column).isNotNull())
        .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
        .select(
            F.lit(table).alias("child_table"), F.lit(column).alias("child_column"),
            F.col(row_id).cast("long").alias("row_id"), F.col(column).cast("string").alias("value"),
        )
    )


def format_violations(df: DataFrame, feed: str, rules: dict[str, Column]) -> DataFrame:
    """(feed, column_name, value) for each column whose rule fails, one per feed row."""
    return df.select(
        F.lit(feed).alias("feed"),
        F.explode(
            F.filter(
                F.array(*[F.when(bad, F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))) for c, bad in rules.items()]),
                lambda x: x.isNotNull(),
            )
        ).alias("_bad"),
    ).select("feed", F.col("_bad.c").alias("column_name"), F.col("_bad.v").alias("value"))


def duplicate_summary(df: DataFrame, feed: str, key: list[str]) -> DataFrame:
    """rows, distinct_rows, repeated_rows and keys held by two or more distinct rows."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = distinct.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    conflicts = (
        distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
        .agg(F.count(F.lit(1)).alias("conflicting_keys"))
    )
    t = totals.select(F.lit(feed).alias("feed"), F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows")
    c = conflicts.select(F.lit(feed).alias("feed"), "conflicting_keys")
    row = t.join(c, "feed")
    return row.select(
        "feed", F.col("rows").cast("long").alias("rows"), "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"), "conflicting_keys",
    )
