"""Places of rows within their group, found without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.operators.keys import assign_ids


def with_places(rows: DataFrame, group: str, order: list[str | Column], folder: str) -> DataFrame:
    """Rows with `place` (from 0) in their group under `order`, and the group's `size`.

    Rows of all groups are numbered together in ranges, groups in ascending order with null
    first; a row's place is its number less that of its group's first row. `folder` gets one row per group.
    Rows that tie on the order must be interchangeable.
    """
    numbered = assign_ids(rows, [F.asc_nulls_first(group), *order], "_number", start=0)
    numbered.groupBy(F.col(group).alias("_group")).agg(
        F.min("_number").alias("_first"), F.count(F.lit(1)).alias("size")
    ).write.parquet(folder)
    # Read back, so that the size of the file decides how it is joined.
    groups = rows.sparkSession.read.parquet(folder)
    placed = numbered.join(groups, F.col(group).eqNullSafe(F.col("_group")))
    return placed.withColumn("place", F.col("_number") - F.col("_first")).drop("_number", "_first", "_group")
