"""Dense, repeatable surrogate keys and key-preserving appends.

A global row_number() runs in a single task, and monotonically_increasing_id() is
neither dense nor repeatable. `assign_ids` numbers rows 1..n in a total order with two
cheap passes instead: the rows are range-partitioned on the order (so a hot key is split
over several tasks), sorted within each partition, and numbered by their position in
the partition plus the number of rows in all earlier partitions. The per-partition
counts form a table with one row per partition, so broadcasting it is bounded by the
partition count, not by the data.

Range bounds come from sampling, and the order in which shuffled rows arrive is not
fixed, so two evaluations of the same plan may cut the ranges differently. The tagged
rows are therefore written once with a reliable checkpoint, and both the counts and the
numbering read that copy; it also survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.operators.ordering import ascending
from campuslake.session import ensure_checkpoint_dir

_PID = "_ids_pid"
_POS = "_ids_pos"


def assign_ids(
    df: DataFrame,
    order: list[str | Column],
    id_col: str = "id",
    start: int | Column = 1,
    num_partitions: int | None = None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add id_col numbering the rows start, start+1, ... in the given order.

    `order` holds column names (ascending, NULLs last) or explicit sort orders. For the
    result to be repeatable the order must be total: rows that tie on it must be
    identical. `start` may be a literal or a one-row-per-partition-safe Column such as
    a literal derived from a scalar. `reduce` is applied to the rows once ranged: rows
    equal in `order` are then together, so grouping by the same columns needs no further shuffle.
    """
    sort = [o if isinstance(o, Column) else ascending(o)[0] for o in order]
    base = start if isinstance(start, Column) else F.lit(start)
    # Without a number Spark merges small neighbouring ranges, which keeps their order.
    ranged = df.repartitionByRange(num_partitions, *sort) if num_partitions else df.repartitionByRange(*sort)
    ranged = (reduce(ranged) if reduce else ranged).sortWithinPartitions(*sort).withColumn(_PID, F.spark_partition_id())
    ensure_checkpoint_dir(df.sparkSession)
    tagged = ranged.withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    ).checkpoint(eager=True)
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias("_ids_n"))
        .select(_PID, F.coalesce(F.sum("_ids_n").over(before), F.lit(0)).alias("_ids_off"))
    )
    out = tagged.join(F.broadcast(offsets), _PID).withColumn(
        id_col, (base.cast("long") + F.col("_ids_off") + F.col(_POS)).cast("long")
    )
    return out.drop(_PID, _POS, "_ids_off")


def ids_are_dense(df: DataFrame, id_col: str = "id") -> bool:
    """True when the (unique) values of id_col are exactly 1..n for the n rows.

    One aggregate over the column; used to tell whether a table read back from storage
    still has the gap-free ids its loader gave it.
    """
    r = df.agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("lo"), F.max(id_col).alias("hi")).first()
    return r["n"] == 0 or (r["lo"] == 1 and r["hi"] == r["n"])


def key_from_id(df: DataFrame, id_col: str, key_col: str, ids_dense: bool) -> DataFrame:
    """Add key_col numbering the rows 1..n in id_col order.

    When the ids are already 1..n (ids_dense), the rank of a row is its id, so the key
    is the id and no numbering pass runs; otherwise the rows are numbered by assign_ids.
    """
    if ids_dense:
        return df.withColumn(key_col, F.col(id_col).cast("long"))
    return assign_ids(df, [id_col], id_col=key_col)


def next_id_after(existing: DataFrame, id_col: str = "id") -> Column:
    """A scalar column: one more than the largest id in `existing`, or 1 when empty."""
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m"))
    return F.lit(top.first()["m"] + 1)


def continue_ids(
    existing: DataFrame, new: DataFrame, order: list[str | Column], id_col: str = "id"
) -> DataFrame:
    """Number `new` rows after the largest id already in `existing`."""
    return assign_ids(new, order, id_col=id_col, start=next_id_after(existing, id_col))


def insert_if_absent(
    target: DataFrame,
    incoming: DataFrame,
    key: list[str],
    order: list[str | Column],
    id_col: str,
) -> DataFrame:
    """Append rows of `incoming` whose key is not in `target`, keeping target's keys.

    Repeats of a key inside `incoming` are added once (the first in `order`). New rows
    are numbered after the largest existing id in ascending `order`.
    """
    from campuslake.operators.dedup import first_per_key

    fresh = first_per_key(incoming.join(target.select(*key), key, "left_anti"), key, order)
    cols = target.columns
    numbered = continue_ids(target, fresh.drop(id_col) if id_col in fresh.columns else fresh, order, id_col)
    return target.unionByName(numbered.select(*cols))
