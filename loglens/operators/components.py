"""Connected components of nodes that share a group.

Two nodes are linked when they belong to the same group (for phones: the same
site in the same hour).  Pairs within a group are never listed: a busy group
with m members would give m² pairs.  Instead labels flow over the
node-group incidence table, which has one row per membership.  Each round:

1. each group takes the smallest label of its members, and each node the
   smallest label of its groups;
2. hooking: a node's old label (itself a node) also takes the smaller new
   label, so whole trees move at once;
3. pointer jumping: each node takes the label of its label.

Labels only decrease and always name a node of the same component, so the
loop stops when a round changes nothing, at the smallest node of each
component.  Hooking and jumping cut the rounds to a few even on long chains.
Every round is written to the shared folder and read back, which keeps the
lineage short, so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import discard, materialize


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Rows (node, component, size); component is the smallest node of its component."""
    edges = materialize(memberships.select(F.col(node).alias("n"), F.col(group).alias("g"))
                        .dropDuplicates(["n", "g"]), "components-edges")
    labels = materialize(edges.select("n").distinct().withColumn("label", F.col("n")), "components-labels")

    changed = True
    while changed:
        group_min = (edges.join(labels, "n").groupBy("g")
                     .agg(F.min("label").alias("glabel")))
        node_min = (edges.join(group_min, "g").groupBy("n")
                    .agg(F.min("glabel").alias("cand")))
        step = labels.join(node_min, "n").select(
            "n", F.col("label").alias("old"), F.least("cand", "label").alias("label"))
        hooks = (step.where(F.col("label") < F.col("old"))
                 .groupBy(F.col("old").alias("hooked")).agg(F.min("label").alias("hook"))
                 .withColumnRenamed("hooked", "n"))
        hooked = step.join(hooks, "n", "left").select(
            "n", "old", F.least("label", F.coalesce("hook", "label")).alias("label"))
        jumped = hooked.alias("a").join(
            hooked.alias("b"), F.col("a.label") == F.col("b.n"), "left").select(
            F.col("a.n").alias("n"), F.col("a.old").alias("old"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        # Carry a change flag into the saved round so the convergence test is a
        # scan of it, not another join.
        updated = materialize(
            jumped.select("n", "label", (F.col("label") != F.col("old")).alias("changed")),
            "components-round")
        discard(labels)
        labels = updated
        changed = not labels.where("changed").isEmpty()

    discard(edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select(F.col("n").alias(node), F.col("label").alias("component"), "size")
