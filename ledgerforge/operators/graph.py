"""Graph operators as iterated DataFrame joins.

Chains (manager links, opening-trade links) are resolved by pointer
jumping: every unresolved node replaces its pointer by its pointer's
pointer, so a chain of length L resolves in about log2(L) joins. Connected
components use min-label propagation over star-shaped edges (each member of
a key group links to the group's smallest member, never all pairs).

Every round is checkpointed to the shared checkpoint folder: it cuts the
lineage that grows with each round and makes a lost executor recompute one
round instead of all of them. The loop itself only reads one count per
round on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.session import ensure_checkpoint_dir


def resolve_chains(state: DataFrame) -> DataFrame:
    """Follow pointers until each node reaches a terminal.

    ``state`` has columns node, nxt, dist (int), done (bool), root, broken
    (bool). A done row already knows its root, distance and broken flag; an
    open row points to ``nxt`` at distance ``dist``. Open rows whose
    pointer leads into a cycle never finish: they come back with
    ``done = false`` and the caller decides what they mean.
    """
    ensure_checkpoint_dir(state.sparkSession)
    cols = ["node", "nxt", "dist", "done", "root", "broken"]
    state = state.select(*cols).checkpoint(eager=True)
    open_count = state.filter(~F.col("done")).count()
    while open_count > 0:
        target = state.select(*[F.col(c).alias(f"t_{c}") for c in cols])
        # finished rows share few roots; only open ones are dealt out by their pointer
        stepped = state.filter(~F.col("done")).join(target, F.col("nxt") == F.col("t_node"), "left")
        moved = F.col("t_node").isNotNull()
        state = stepped.select(
            "node",
            F.when(moved, F.col("t_nxt")).otherwise(F.col("nxt")).alias("nxt"),
            F.when(moved, F.col("dist") + F.col("t_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(moved, F.col("t_done")).otherwise(F.col("done")).alias("done"),
            F.when(moved, F.col("t_root")).otherwise(F.col("root")).alias("root"),
            F.when(moved, F.col("t_broken")).otherwise(F.col("broken")).alias("broken"),
        ).unionByName(state.filter("done")).checkpoint(eager=True)
        now_open = state.filter(~F.col("done")).count()
        if now_open == open_count:
            # nothing resolved in a whole round: what is left loops forever
            break
        open_count = now_open
    return state


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component.

    ``nodes`` has column ``v``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough). Labels start as the node itself and repeatedly
    take the smallest label among neighbours, then the label of their
    label (a pointer jump), until no label changes.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True))
    labels = nodes.select("v", F.col("v").alias("lab")).distinct().checkpoint(eager=True)
    changed = 1
    while changed:
        cand = both.join(labels.withColumnRenamed("v", "src"), "src").select(
            F.col("dst").alias("v"), "lab")
        merged = labels.unionByName(cand).groupBy("v").agg(F.min("lab").alias("lab"))
        hop = merged.select(F.col("v").alias("lab"), F.col("lab").alias("lab2"))
        jumped = (merged.join(hop, "lab", "left")
                  .select("v", F.least("lab", F.coalesce("lab2", "lab")).alias("lab"))
                  .checkpoint(eager=True))
        changed = (jumped.join(labels.withColumnRenamed("lab", "old"), "v")
                   .filter(F.col("lab") != F.col("old")).limit(1).count())
        labels = jumped
    return labels
