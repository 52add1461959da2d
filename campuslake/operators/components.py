"""Connected components of a bipartite membership graph by min-label propagation.

Linking every pair of members that share a container would emit all pairs inside a
large container; propagating labels over (member, container) edges keeps the work
linear in the edges. Each round gives every container the smallest label of its
members and every member the smallest label of its containers, and then lets every
member take the label of its label: a label is always a smaller member of the same
component, so this shortcut keeps the result and cuts the rounds a long chain needs.
Rounds stop when no label changes, which happens within the component diameter plus
one. Every round is checkpointed, so lineage stays short and a lost executor only
repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.session import ensure_checkpoint_dir


def min_label_components(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """nodes: one column `node`; edges: columns `node`, `container`.

    Returns node, component (the smallest node of its component). Nodes without edges
    are their own component. Rounds run until no label changes; `max_rounds`, when
    given, makes a graph that needs more rounds an error rather than a partial result.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    edges = edges.select("node", "container").distinct().checkpoint(eager=True)
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        rounds += 1
        container_label = edges.join(labels, "node").groupBy("container").agg(F.min("label").alias("clabel"))
        offered = edges.join(container_label, "container").groupBy("node").agg(F.min("clabel").alias("offer"))
        spread = labels.join(offered, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce("offer", F.col("label"))).alias("label"), F.col("label").alias("_old")
        )
        hop = spread.select(F.col("node").alias("label"), F.col("label").alias("_hop"))
        updated = (
            spread.join(hop, "label", "left")
            .select("node", F.least(F.col("label"), F.coalesce("_hop", F.col("label"))).alias("label"), "_old")
            .withColumn("_changed", F.col("label") < F.col("_old"))
            .drop("_old")
            .checkpoint(eager=True)
        )
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
