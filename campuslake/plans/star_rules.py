"""Rules of the stored star tables: required columns, unique keys and references to dimensions.

Nothing enforces them as rows are written, so they are checked on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.operators.quality import union_all

# Columns that may be null, anywhere or in one table.
OPTIONAL = {
    "auditorium_number", "capacity", "valid_to", "lesson_type", "is_online", "session_duration_minutes", "avg_students_per_lesson",
    "fact_lessons.auditorium_key", "dim_user.group_key", "fact_user_actions.group_key",
}
# Unique besides each table's key, which is its first column, or the first two of a rollup.
ALSO_UNIQUE = {
    "dim_date": [["full_date"]], "dim_subject": [["subject_name"]], "dim_lesson_time": [["lesson_number"]],
    "bridge_group_lesson": [["lesson_key", "group_key"]],
}


def references(tables: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """Table, column and dimension of every reference: a dimension's key held by another table."""
    parents = {df.columns[0]: name for name, df in tables.items() if name.startswith("dim_")}
    return [(name, c, parents[c]) for name, df in tables.items() for c in df.columns if c in parents and parents[c] != name]


def _broken(counts: DataFrame, table: str, rule: str, columns: str) -> DataFrame:
    return counts.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(columns).alias("column_names"), "broken_rows")


def missing_values(df: DataFrame, table: str) -> DataFrame:
    """Rows with a null in each required column, counted in one scan."""
    required = [c for c in df.columns if c not in OPTIONAL and f"{table}.{c}" not in OPTIONAL]
    nulls = F.array(*[F.struct(F.lit(c).alias("c"), F.count_if(F.col(c).isNull()).alias("n")) for c in required])
    found = df.agg(nulls.alias("nulls")).select(F.inline("nulls"))
    return found.select(F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), F.col("c").alias("column_names"), F.col("n").alias("broken_rows"))


def shared_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Rows whose key another row has too; keys that hold a null never conflict."""
    copies = df.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return _broken(copies.agg(F.sum("rows").alias("broken_rows")), table, "unique", ",".join(key))


def missing_members(df: DataFrame, table: str, column: str, dimension: DataFrame) -> DataFrame:
    """Rows whose reference has no member in its dimension; null refers to none."""
    lost = df.where(F.col(column).isNotNull()).join(dimension.select(column), column, "left_anti")
    return _broken(lost.agg(F.count(F.lit(1)).alias("broken_rows")), table, "foreign_key", column)


def check_star_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, rule, column_names and broken_rows for every broken rule of the star."""
    checks = [missing_values(df, name) for name, df in tables.items()]
    for name, df in tables.items():
        own = df.columns[: 2 if name.startswith("agg_") else 1]
        checks += [shared_keys(df, name, key) for key in [own, *ALSO_UNIQUE.get(name, [])]]
    checks += [missing_members(tables[name], name, column, tables[parent]) for name, column, parent in references(tables)]
    return union_all(checks).where("broken_rows > 0")
