"""Shared beginnings of conversations as a trie, rolled up by centroid decomposition.

A node is a sequence of first turns; conversations that begin with it are its
members. Totals over a node's subtree are not passed up level by level, which
takes as many steps as the longest conversation has turns. Instead every
component of the forest of parent edges is split at its centroid: the deepest
node with at least half of the component's turns at or below it. All nodes
with so many lie on the way from the centroid to the component's top, and
what the centroid's subtree holds is added to each of them. What is left are
components of at most half the size, so a few dozen steps do for any table.

Spark splits components until each fits a task, whatever first turn a third
of all conversations share; the rest of the recursion runs inside tasks on
whole components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.storage import stored
from ledgerforge.operators.windows import running_total

#: Turns at or below the nodes of a component that one task splits on its own.
TASK_TURNS = 10_000
ROOT = "0:0"
_VALUES = ["leaf", "saved"]
_KEPT = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, node string"


def _walks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's way down the trie: a row per turn, and one for the root.

    A node's name is its depth and the sum of one random number for each turn,
    drawn by the turn's place and content. Sums run along a conversation
    however long it is.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.md5(F.concat_ws(":", F.length(role), role, text)).alias("content"),
        F.length(text).cast("bigint").alias("chars"), F.lit(1).cast("bigint").alias("one"))
    rows = running_total(rows, ["conv_id"], ["turn", "content"], "one", "depth")

    def part(start: int):
        return F.conv(F.substring(F.md5(F.concat_ws(":", "depth", "content")), start, 12), 16, 10).cast("decimal(15,0)")

    rows = rows.select("conv_id", "depth", "chars", (part(1) * F.lit(10 ** 15).cast("decimal(16,0)") + part(13))
                       .cast("decimal(30,0)").alias("drawn"))
    rows = running_total(rows, ["conv_id"], ["depth"], "drawn", "sum").select(
        "conv_id", "depth", "chars", F.concat_ws(":", "depth", "sum").alias("node"),
        F.concat_ws(":", F.col("depth") - 1, F.col("sum") - F.col("drawn")).alias("parent"))
    rows = stored(rows, "conversation-turns")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(
        conversations.select("conv_id"))
    lengths = (ids.filter("conv_id is not null").distinct()
               .join(rows.groupBy("conv_id").agg(F.max("depth").alias("length")), "conv_id", "left")
               .fillna(0, "length"))
    roots = lengths.selectExpr("conv_id", "0L as depth", "0L as chars", f"'{ROOT}' as node",
                               "cast(null as string) as parent", "length")
    return stored(roots.unionByName(rows.join(lengths, "conv_id")), "conversation-walks")


def _end_digests(walks: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node. They stream by in order, so none is held."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, done = None, None
        for batch in batches:
            out = []
            pairs = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist())
            for name, group in groupby(pairs, key=lambda pair: pair[0]):
                ids = ",".join(str(conv) for _, conv in group).encode()
                if name == node:
                    done.update(b"," + ids)
                else:
                    if node is not None:
                        out.append((node, done.hexdigest()))
                    node, done = name, hashlib.sha256(ids)
            yield _pairs(out)
        if node is not None:
            yield _pairs([(node, done.hexdigest())])

    def _pairs(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in range(2)],
                                          names=["node", "ends_sha256"])

    return (walks.filter("depth = length").select("node", "conv_id").repartition("node")
            .sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node string, ends_sha256 string"))


def _nodes(walks: DataFrame) -> DataFrame:
    """Nodes with their parent's name, members, children, own values and ``below``: turns at or below them."""
    nodes = stored(walks.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"),
        F.sum(F.expr("length - depth + 1")).alias("below")), "conversation-prefixes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    first = nodes.filter("depth = 0").select("conv_id").first()
    parents = nodes.filter("depth > 0").selectExpr("node as parent", "conv_id as parent_conv_id")
    # most nodes can hang directly below the root, whose smallest member is known
    deeper = nodes.filter("depth > 1").join(parents, "parent")
    upper = nodes.filter("depth <= 1").withColumn("parent_conv_id", F.when(
        F.col("depth") == 1, F.lit(first.conv_id if first else None)).cast("bigint"))
    return (upper.unionByName(deeper).join(children, "node", "left").fillna(0, "n_children")
            .selectExpr("*", "cast(n_children = 0 as bigint) as leaf", "(n_convs - 1) * chars as saved"))


def split_component(parent: np.ndarray, depth: np.ndarray, below: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Totals of ``values`` over each node's subtree, by splitting components at their centroids.

    ``parent`` holds the place of each node's parent, or -1 at the top of a
    component; ``below`` is a positive weight summed over the subtree.
    """
    parent, below, totals = parent.copy(), below.copy(), np.zeros_like(values)
    every, alive = np.arange(len(parent)), np.ones(len(parent), bool)

    def tops(parent: np.ndarray) -> np.ndarray:
        top = np.where(parent < 0, every, parent)
        while (top[top] != top).any():
            top = top[top]
        return top

    while alive.any():
        top = tops(parent)
        path = np.flatnonzero(alive & (2 * below >= below[top]))
        path = path[np.lexsort((depth[path], top[path]))]
        centres = path[np.append(top[path][1:] != top[path][:-1], True)]
        centre = np.zeros_like(every)
        centre[top[centres]] = centres
        centre = centre[top]
        apart = parent.copy()
        apart[centres] = -1
        inside = np.flatnonzero(alive & (tops(apart) == centre))
        held = np.zeros_like(values)
        np.add.at(held, centre[inside], values[inside])
        totals[path] += held[centre[path]]
        above = np.setdiff1d(path, centres)
        below[above] -= below[centre[above]]
        alive[centres] = False
        parent = np.where((parent >= 0) & alive[parent], apart, -1)
    return totals


def _split_in_task(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    count = table.num_rows
    names = pa.concat_arrays([pc.cast(table.column(c).combine_chunks(), pa.string()) for c in ("node", "parent")])
    codes = names.dictionary_encode().indices.fill_null(-1).to_numpy()
    place = np.full(codes.max(initial=0) + 2, -1)
    place[codes[:count]] = np.arange(count)
    is_top = pc.equal(table.column("node"), table.column("top")).to_numpy(zero_copy_only=False)
    columns = {name: table.column(name).to_numpy() for name in ("depth", "below", *_VALUES, *(f"sum_{v}" for v in _VALUES))}
    totals = split_component(np.where(is_top, -1, place[codes[count:]]), columns["depth"], columns["below"],
                             np.column_stack([columns[v] for v in _VALUES]))
    kept = table.select([c.split()[0] for c in _KEPT.split(", ")])
    for k, name in enumerate(_VALUES):
        kept = kept.append_column(f"sum_{name}", pa.array(columns[f"sum_{name}"] + totals[:, k]))
    return kept


def _subtree_totals(nodes: DataFrame, walks: DataFrame, task_turns: int) -> DataFrame:
    """``sum_leaf`` and ``sum_saved``: totals of both values over each node's subtree."""
    sums = [f"sum_{v}" for v in _VALUES]
    root = nodes.filter("depth = 0").select("below").first()
    total = root.below if root else 0
    state = stored(nodes.withColumns({"top": F.lit(ROOT), "size": F.lit(total).cast("bigint"),
                                      **{s: F.lit(0).cast("bigint") for s in sums}}), "components")
    columns, settled = state.columns, []
    ways = walks.select("conv_id", F.col("depth").alias("at"), F.col("node").alias("via"), F.col("parent").alias("over"))
    while not (large := state.filter(F.col("size") > task_turns)).isEmpty():
        settled.append(state.filter(F.col("size") <= task_turns))
        centres = stored(large.filter("2 * below >= size").groupBy("top").agg(
            F.max_by(F.struct("node", "depth", "below"), "depth").alias("centre")), "centroids")
        # the node just below the centroid's depth on the way to each node tells whether the centroid is above it
        split = stored(large.join(centres, "top")
                       .withColumn("at", F.least("depth", F.col("centre.depth") + 1)).join(ways, ["conv_id", "at"])
                       .withColumns({"inside": F.col("over").eqNullSafe(F.col("centre.node")),
                                     "is_centre": F.col("node") == F.col("centre.node")}), "split-components")
        held = split.filter("inside or is_centre").groupBy("top").agg(*[F.sum(v).alias(f"held_{v}") for v in _VALUES])
        path = split.filter("2 * below >= size").join(held, "top").withColumns(
            {f"sum_{v}": F.col(f"sum_{v}") + F.col(f"held_{v}") for v in _VALUES})
        settled.append(path.filter("is_centre").withColumns({"top": F.col("node"), "size": F.lit(0).cast("bigint")})
                       .select(*columns))
        rest = (path.filter("not is_centre").withColumn("below", F.col("below") - F.col("centre.below"))
                .unionByName(split.filter("2 * below < size"), allowMissingColumns=True)
                .withColumn("top", F.when(F.col("inside"), F.col("via")).otherwise(F.col("top"))).drop("size"))
        sizes = rest.groupBy("top").agg(F.sum("n_convs").alias("size")).filter(F.col("size") > task_turns)
        state = stored(rest.join(sizes, "top", "left").fillna(1, "size").select(*columns), "components")
    settled.append(state)
    parts = settled[0]
    for part in settled[1:]:
        parts = parts.unionByName(part)
    output = f"{_KEPT}, " + ", ".join(f"{s} bigint" for s in sums)
    done = parts.filter("size = 0").select(*[c.split()[0] for c in output.split(", ")])
    groups = 1 + total // task_turns
    return done.unionByName(parts.filter("size > 0").groupBy(F.pmod(F.xxhash64("top"), F.lit(groups)))
                            .applyInArrow(_split_in_task, output))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      task_turns: int = TASK_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id (the smallest member), depth (turns in the beginning),
    parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes
    in the subtree), saved_tokens (characters of shared turns in the subtree
    that need not be processed again) and ends_sha256 (digest of the members
    that have no further turn).

    Turns are taken in order of ``turn``, NULL first; equal ones in an order
    that depends only on their content. A NULL role or text is empty, rows
    without a conv_id are left out, repeated rows are turns of their own.
    ``conversations`` may name more conversations (conv_id); those without
    turns are members of the root alone. Without any conversation there is
    no node.
    """
    walks = _walks(turns, conversations)
    rows = _subtree_totals(_nodes(walks), walks, task_turns).join(_end_digests(walks), "node", "left")
    return rows.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("sum_leaf").alias("n_leaves"),
                       F.col("sum_saved").alias("saved_tokens"),
                       F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
