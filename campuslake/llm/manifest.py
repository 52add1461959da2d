"""Merkle tree over a table: one digest vouches for every row, with a short proof for each.

Every row becomes a leaf. The leaves of one group (say, a language) are hashed in runs of
eight, level by level, until one digest remains, and the groups' digests are hashed the
same way into the root. A row's path is what stood beside its ancestors; with it anyone
can recompute the root from the row alone.

Each level is one window query: a node finds the rest of its run at fixed offsets before
and after itself, masked by its place in the run and the run's length, and the first node
of a run hashes the parent. A window holds the runs of a stretch of nodes, never a whole
group, so a group with most of the rows is spread like any other. Paths are then handed
down from the root, each level joined to one an eighth of its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.llm.places import with_places
from campuslake.session import work_dir

RUN = 8
# Nodes in a window: whole runs, few enough to spread a group over many tasks.
STRETCH = RUN**3


def record_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of the fields, each as its length in bytes, a colon and its text; null is `-`.

    The lengths keep records apart whose fields join to the same text.
    """
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash_runs(nodes: DataFrame) -> DataFrame:
    """Nodes with what stands `before` and `after` them in their run; the first has the `parent`.

    A tree of one node is finished and passes its digest on.
    """
    near = Window.partitionBy("tree", F.floor(F.col("place") / STRETCH)).orderBy("place")
    slot = F.col("place") % RUN
    length = F.least(F.lit(RUN), F.col("size") - F.col("place") + slot)
    before = [F.when(slot >= i, F.lag("digest", i).over(near)) for i in range(RUN - 1, 0, -1)]
    after = [F.when(slot + i < length, F.lead("digest", i).over(near)) for i in range(1, RUN)]
    joined = nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})
    parent = F.when(F.col("size") == 1, F.col("digest")).when(slot == 0, F.sha2(F.concat("digest", "after"), 256))
    return joined.withColumn("parent", parent)


def _grow(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Hashed levels from the leaves up, and tree, place and digest of every tree's root.

    Leaves have tree, place, digest and size, the number in their tree. Each level is
    written before the next one reads it.
    """
    levels, nodes, largest = [], leaves, leaves.agg(F.max("size")).first()[0] or 0
    while not levels or largest > 1:
        at = f"{folder}/{len(levels)}"
        _hash_runs(nodes).write.option("compression", "zstd").parquet(at)
        levels.append(leaves.sparkSession.read.parquet(at))
        nodes = levels[-1].where("parent is not null").select(
            "tree", F.expr(f"place div {RUN}").alias("place"), F.ceil(F.col("size") / RUN).alias("size"), F.col("parent").alias("digest")
        )
        largest = -(-largest // RUN)
    return levels, nodes.select("tree", "place", "digest")


def _hand_down(levels: list[DataFrame], roots: DataFrame, carried: list[str]) -> DataFrame:
    """Leaves with the `path` and carried columns of their tree's root, the path led on to the leaf."""
    known = roots
    for level in reversed(levels):
        above = known.select("tree", F.col("place").alias("up"), F.col("path").alias("rest"), *carried)
        step = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array())
        known = level.withColumn("up", F.expr(f"place div {RUN}")).join(above, ["tree", "up"]).withColumn("path", F.concat(step, "rest"))
    return known


def build_manifest(records: DataFrame, group: str, order: list[str | Column], leaf: str) -> DataFrame:
    """The records with `subroot` of their group, `root` of the table and `path` between leaf and root.

    `leaf` names the column with each record's digest; it breaks ties of `order` in a group.
    Null is a group of its own and the first one. path lists, from the leaf up, the joined
    digests before and after the ancestor in each run. An empty table gives an empty result.
    """
    spark = records.sparkSession
    folder = work_dir(spark, "manifest")
    # Structs keep the records' own names apart, and let a null group equal itself in joins.
    rows = with_places(records, group, [*order, leaf], f"{folder}/groups")
    row = F.struct(*records.columns).alias("row")
    leaves = rows.select(row, F.struct(F.col(group).alias("name")).alias("tree"), "place", "size", F.col(leaf).alias("digest"))
    levels, subroots = _grow(leaves, f"{folder}/levels")

    whole = with_places(subroots.select("tree", "digest", F.lit(0).alias("all")), "all", ["tree"], f"{folder}/whole")
    tops, root = _grow(whole.select(F.col("tree").alias("group"), F.lit(0).alias("tree"), "place", "size", "digest"), f"{folder}/tops")
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    start = root.select("tree", "place", nothing.alias("path"), F.col("digest").alias("root"))
    groups = _hand_down(tops, start, ["root"]).select(
        F.col("group").alias("tree"), F.lit(0).alias("place"), "path", "root", F.col("digest").alias("subroot")
    )
    return _hand_down(levels, groups, ["root", "subroot"]).select("row.*", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
