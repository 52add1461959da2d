"""First row per key, as an aggregate.

Keeping one row per key with a window function sends every row of a key to one task,
so a key holding a third of the rows becomes a third of the work in one task. Taking
the minimum of a struct whose leading fields are the order instead lets every map task
reduce its rows to one per key before the shuffle.

That map-side step only pays when keys repeat a lot. A minimum over a struct holding
strings cannot use Spark's hash aggregate, so the partial step sorts each input split.
When keys are nearly unique (deduplicating a log on account, type and instant, where
only exact repeats collide) it removes almost nothing, and `small_groups=True` skips it:
the rows are hash-partitioned on the key first and the whole aggregate runs after the
shuffle, spread over all reducers. A busy account does not skew that shuffle as long as
the key also holds a finely varying column such as the timestamp.

Where equal keys are together already and whole rows are wanted, `first_of_gathered` finds
the first ones with one sort, without building a struct for every row and column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.operators.ordering import ascending, min_key


def first_per_key(df: DataFrame, key: list[str], order: list[str | Column], small_groups: bool = False) -> DataFrame:
    """One row per distinct `key` (NULLs equal): the first under `order`.

    `order` lists columns compared ascending with NULLs last; pass derived Columns for
    other directions. When the order does not cover every column, rows that tie on it
    must be interchangeable for the result to be repeatable. Set `small_groups` when a
    key has only a few rows (see the module notes).

    Each payload column is its own aggregate. The i-th order column of the first row is
    the minimum over the first i+1 order fields alone, since the least full tuple starts
    with the least prefix; other columns take the minimum over the whole order plus the
    column. Spark drops aggregates nobody reads, so a caller that only needs, say, the
    first order column never reads or shuffles the later ones.
    """
    payload = [c for c in df.columns if c not in key]
    fields = min_key(*order)
    names = [o if isinstance(o, str) else None for o in order]
    aggs = []
    for c in payload:
        if c in names:
            i = names.index(c)
            aggs.append(F.min(F.struct(*fields[: 2 * (i + 1)])).getField(f"_v{i}").alias(c))
        else:
            aggs.append(F.min(F.struct(*fields, F.col(c).alias("_p"))).getField("_p").alias(c))
    source = df.repartition(*key) if small_groups else df
    return source.groupBy(*key).agg(*aggs).select(*df.columns)


def first_of_gathered(df: DataFrame, key: list[str], order: list[str | Column]) -> DataFrame:
    """The rows of first_per_key, for rows that are partitioned by `key` already.

    Ties on `order` must be identical rows. Use it only for keys of a few rows each.
    """
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*ascending(*order)))
    return df.withColumn("_place", place).where("_place = 1").drop("_place")
