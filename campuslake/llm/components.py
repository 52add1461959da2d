"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.session import work_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable from it) of every linked node.

    links: two long columns. Each round hangs every node's larger neighbours, and then the
    node itself, on its smallest neighbour, until only stars around the smallest nodes
    remain. That takes about as many rounds as the logarithm of the longest chain, and
    the number of links never grows. Every round is written to the shared folder.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    a, b = (F.col(name) for name in links.columns)
    links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct().write.parquet(f"{folder}/0")
    links, turn = spark.read.parquet(f"{folder}/0"), 0
    while True:
        turn += 1
        # Larger neighbours move to the smallest of a node and its neighbours.
        smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        stars = links.join(smallest, links["low"] == smallest["node"], "left").select(
            "high", F.coalesce("least", "low").alias("low")
        )
        # A node with several smaller neighbours ties them all to the smallest one.
        stars = stars.distinct()
        lowest = stars.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        tied = (
            stars.join(lowest, stars["high"] == lowest["node"])
            .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
            .select("link.*")
            .where("high > low")
            .distinct()
        )
        tied.write.parquet(f"{folder}/{turn}")
        after = spark.read.parquet(f"{folder}/{turn}")
        roots = after.select(F.col("low").alias("high")).distinct()
        several = after.groupBy("high").count().where("count > 1")
        settled = after.join(roots, "high", "left_semi").isEmpty() and several.isEmpty()
        links = after
        if settled:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
