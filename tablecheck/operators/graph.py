"""Connected components of a bipartite node-key graph by min-label propagation.

Rows (nodes) are linked when they share a key. Instead of emitting the pairs of
rows within a key (quadratic in a key's size), every round takes the minimum
label per key and then the minimum label per node, both as partially
aggregated group-bys, so a key shared by a large share of the rows costs no
more than a count over it; pointer jumping (a node takes its label's label)
makes long chains converge in a logarithmic number of rounds. Rounds repeat
until no label changes; each round's labels are checkpointed to cut the
growing lineage.

Before the rounds, every node is merged into the first node of one of its keys. Only nodes
that hold several keys link such groups, so the rounds exchange those links and not all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.session import work_root


def connected_components(edges: DataFrame, node: str = "node", key: str = "key",
                         stats: dict | None = None) -> DataFrame:
    """``edges`` (node, key) with comparable node ids. Returns (node, component): the
    smallest node id of each node's component, for every node that shares a key with
    another node (nodes alone in all their keys are their own component and left out).

    Keys held by a single node link nothing and are dropped before the first round,
    so the rounds only touch the rows that take part in a link. ``stats``, when given,
    receives the number of rounds and of the links that each round exchanges.
    """
    work_root(edges.sparkSession)
    links = edges.select(F.col(node).alias("n"), F.col(key).alias("k"))
    # The smallest node of a key stands for it from here on: keys may be long texts.
    shared = links.groupBy("k").agg(F.min("n").alias("_first"), F.max("n").alias("_last")).where("_first < _last")
    links = links.join(shared, "k").select("n", F.col("_first").alias("k")).checkpoint()
    merged = links.groupBy("n").agg(F.min("k").alias("group"), F.max("k").alias("_last")).checkpoint()
    bridges = links.join(merged.where("group < _last"), "n").where("group < k")
    links = bridges.select(F.explode(F.array("k", "group")).alias("n"), F.col("group").alias("k")).distinct().checkpoint()
    labels = links.groupBy("n").agg(F.min("k").alias("label"))
    rounds = 0
    while True:
        rounds += 1
        by_key = links.join(labels, "n").groupBy("k").agg(F.min("label").alias("key_label"))
        proposed = links.join(by_key, "k").groupBy("n").agg(F.min("key_label").alias("proposed"))
        stepped = (labels.join(proposed, "n", "left")
                   .select("n", F.least("label", F.coalesce("proposed", "label")).alias("label"),
                           (F.col("proposed") < F.col("label")).alias("_changed")))
        # Pointer jumping: a node also takes the label of the node its label names, so a
        # long chain shrinks geometrically instead of by one hop per round.
        jumps = labels.select(F.col("n").alias("label"), F.col("label").alias("_via"))
        updated = (stepped.join(jumps, "label", "left")
                   .select("n", F.least("label", F.coalesce("_via", "label")).alias("label"),
                           (F.col("_changed") | F.coalesce(F.col("_via") < F.col("label"), F.lit(False)))
                           .alias("_changed")))
        # A reliable checkpoint in the shared folder: the next round starts from stored
        # labels, and a lost executor never recomputes earlier rounds.
        updated = updated.checkpoint()
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            if stats is not None:
                stats |= {"rounds": rounds, "links": links.count()}
            return (merged.join(labels.select(F.col("n").alias("group"), "label"), "group", "left")
                    .select(F.col("n").alias(node), F.coalesce("label", "group").alias("component")))
