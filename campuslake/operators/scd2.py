"""Type-2 history: apply a whole table of changes in one windowed pass.

Applying changes one call at a time, in `seq` order, compares each change with the
user's current value and skips it when equal. Because a skipped change leaves the
current value equal to its own, "equal to the current value" is the same as "equal to
the previous change's value (or the starting value for the first)", which `lag` gives
for all changes at once. `lead` over the kept changes then closes each version the day
before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslake.operators.keys import assign_ids

HISTORY_COLUMNS = ["user_key", "user_id", "tg_id", "group_key", "is_admin", "valid_from", "valid_to", "is_current"]


def apply_changes(history: DataFrame, changes: DataFrame, start_key: int) -> DataFrame:
    """Apply resolved changes to a type-2 history.

    `history` has HISTORY_COLUMNS. `changes` has user_id, seq, new_group_key (NULL
    means no group) and change_date, for known users only. New versions get keys from
    start_key upward in seq order. Returns the whole history afterwards.
    """
    current = history.where(F.col("is_current"))
    by_user = Window.partitionBy("user_id").orderBy("seq")
    steps = changes.join(current.select("user_id", F.col("group_key").alias("_start_group")), "user_id").withColumn(
        "_first", F.row_number().over(by_user) == 1
    )
    # The first change compares with the starting value, which may itself be NULL.
    prev = F.when(F.col("_first"), F.col("_start_group")).otherwise(F.lag("new_group_key").over(by_user))
    kept = steps.withColumn("_prev", prev).where(~F.col("new_group_key").eqNullSafe(F.col("_prev")))
    kept = kept.withColumn("_next_date", F.lead("change_date").over(by_user)).withColumn(
        "_first_kept", F.row_number().over(by_user) == 1
    )

    keyed = assign_ids(kept.select("user_id", "seq", "new_group_key", "change_date", "_next_date"), ["seq"], id_col="user_key", start=start_key)
    new_versions = keyed.join(current.select("user_id", "tg_id", "is_admin"), "user_id").select(
        "user_key", "user_id", "tg_id", F.col("new_group_key").alias("group_key"), "is_admin",
        F.col("change_date").alias("valid_from"),
        F.date_sub("_next_date", 1).alias("valid_to"),
        F.col("_next_date").isNull().alias("is_current"),
    )
    closing = kept.where(F.col("_first_kept")).select("user_id", F.date_sub("change_date", 1).alias("_close_on"))
    old = history.join(closing, "user_id", "left").select(
        "user_key", "user_id", "tg_id", "group_key", "is_admin", "valid_from",
        F.when(F.col("is_current") & F.col("_close_on").isNotNull(), F.col("_close_on")).otherwise(F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & F.col("_close_on").isNull()).alias("is_current"),
    )
    return old.unionByName(new_versions.select(*HISTORY_COLUMNS))


def versions_on(history: DataFrame, on_date) -> DataFrame:
    """History rows valid on a date (valid_to NULL means open-ended)."""
    d = F.lit(on_date).cast("date")
    return history.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d <= F.col("valid_to"))))


_FAR_FUTURE = "9999-12-31"


def history_violations(history: DataFrame) -> DataFrame:
    """(user_id, rule, versions) for each broken rule of a user's type-2 history.

    current_count: not exactly one current row. inverted: valid_to before valid_from.
    overlap: two versions share a day. gap: consecutive versions by valid_from leave a
    day uncovered.
    """
    ordered = Window.partitionBy("user_id").orderBy("valid_from", "user_key")
    end = F.coalesce(F.col("valid_to"), F.lit(_FAR_FUTURE).cast("date"))
    non_empty = F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from"))
    rows = history.select(
        "user_id", "user_key", "valid_from", "valid_to", "is_current",
        F.when(non_empty, end).alias("_end"),
    )
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    day_before = F.date_sub("valid_from", 1)
    # A gap before an earlier version is that version's own, so days are checked from there on.
    rows = rows.withColumn("_covered_to", F.max("_end").over(earlier)).withColumn(
        "_checked_to", F.max(F.greatest("_end", day_before)).over(earlier)
    )
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_current"), 1)).alias("_currents"),
        F.max((F.col("valid_to") < F.col("valid_from")).cast("int")).alias("_inverted"),
        F.max((non_empty & (F.col("valid_from") <= F.col("_covered_to"))).cast("int")).alias("_overlap"),
        F.max((day_before > F.col("_checked_to")).cast("int")).alias("_gap"),
    )
    broken = F.filter(
        F.array(
            F.when(F.col("_currents") != 1, F.lit("current_count")),
            F.when(F.col("_inverted") == 1, F.lit("inverted")),
            F.when(F.col("_overlap") == 1, F.lit("overlap")),
            F.when(F.col("_gap") == 1, F.lit("gap")),
        ),
        lambda x: x.isNotNull(),
    )
    return per_user.select("user_id", F.explode(broken).alias("rule"), "versions")
