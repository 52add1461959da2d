"""Sort orders with explicit NULL placement.

SQL engines disagree on where NULLs go in a descending sort, so every order in
the library states it. `ascending` and `descending` build sort orders for orderBy and
range partitioning; `min_key` builds the struct fields whose minimum is the first row
under the same order, which lets "first row per key" run as a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascending(*cols: str | Column) -> list[Column]:
    """Ascending, NULLs last, for each column."""
    return [col(c).asc_nulls_last() for c in cols]


def descending(*cols: str | Column) -> list[Column]:
    """Descending, NULLs last, for each column."""
    return [col(c).desc_nulls_last() for c in cols]


def min_key(*cols: str | Column) -> list[Column]:
    """Struct fields that compare like an ascending, NULLs-last order on cols."""
    fields: list[Column] = []
    for i, c in enumerate(cols):
        c = col(c)
        fields.append(c.isNull().alias(f"_n{i}"))
        fields.append(c.alias(f"_v{i}"))
    return fields
