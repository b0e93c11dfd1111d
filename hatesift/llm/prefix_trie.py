"""A trie of all conversations, in which those that begin with the same turns share nodes.

It shows what a training run or a prompt cache can save by computing shared
beginnings once. Totals over subtrees come from time-forward processing: nodes
are sorted from the deepest to the root, and each sends its totals ahead to its
parent through a priority queue, where they wait until the parent's turn.

The trie is cut into shards that are processed side by side. A shard is a
subtree with at most about the square root of all turns below it. What is above
the shards is as narrow as that, and is processed in the same way once the
totals of the shards' roots are known. The queues thus stay small enough for
memory, and Spark's sort, which spills to disk, keeps the nodes.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hatesift.llm.common import broadcast_if_small, stored

LEAST_SHARD = 1000    # turns that a shard may hold in any case
IDS_PER_ROW = 1000    # conversation ids that travel together in one row

NODE, PARENT = ["a", "b"], ["parent_a", "parent_b"]
# What the queue needs of each node; ``children``, ``leaves`` and ``saved`` start with what other shards sent.
_WAITING = ["shard", "depth", *NODE, *PARENT, "conv_id", "n_convs", "children", "leaves", "saved"]
_DONE = ["parent_conv_id", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", *NODE, *PARENT]


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn as the end of a prefix of its conversation: its node and parent, depth, and turns that follow.

    A node is named by two 64-bit hashes, each an exclusive or over the turns
    so far with their positions. Names grow with each turn, so long
    conversations take no longer per turn. The root is named 0, 0.
    """
    text = F.coalesce("text", F.lit(""))
    clean = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.coalesce("role", F.lit("")), text).alias("a"),
        F.xxhash64(F.lit("second"), F.coalesce("role", F.lit("")), text).alias("b"), F.length(text).alias("chars"))
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = clean.withColumn("depth", F.row_number().over(order))
    named = placed.select("conv_id", "turn", "depth", "chars",
                          (F.count(F.lit(1)).over(conversation) - F.col("depth")).alias("rest"),
                          *(F.bit_xor(F.xxhash64("depth", name)).over(so_far).alias(name) for name in NODE))
    return named


def _forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals of each node from nodes sorted by shard, falling depth and name.

    A node's own row waits in the queue with its totals, and leaves when its
    parent takes them; the root of a shard leaves at the end, without a parent.
    """
    queue, current, done = [], None, []
    for batch in batches:
        for shard, depth, a, b, pa, pb, conv, n_convs, children, leaves, saved in zip(
                *(batch[c].tolist() for c in _WAITING)):
            if shard != current:
                done += [(None, *row) for *_, row in queue]
                queue, current = [], shard
            while queue and queue[0][:3] == (-depth, a, b):
                row = heapq.heappop(queue)[3]
                done.append((conv, *row))
                children, leaves, saved = children + 1, leaves + row[4], saved + row[5]
            heapq.heappush(queue, (1 - depth, pa, pb, (
                conv, depth, n_convs, children, leaves if children else 1, saved, a, b, pa, pb)))
        yield _finished(done)
        done = []
    yield _finished([(None, *row) for *_, row in queue])


def _finished(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_DONE).astype({"parent_conv_id": "Int64"})


def _subtrees(nodes: DataFrame, shard) -> DataFrame:
    """Finished nodes (see ``_DONE``) of a forest whose trees are told apart by ``shard``."""
    return (nodes.withColumn("shard", shard).select(*_WAITING).repartition("shard")
            .sortWithinPartitions("shard", F.desc("depth"), *NODE)
            .mapInPandas(_forward, ", ".join(f"{c} long" for c in _DONE)))


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted (a, b, conv_id) rows with up to ``IDS_PER_ROW`` ids of a node in one row."""
    for batch in batches:
        if len(batch):
            place = batch.groupby(NODE, sort=False).cumcount() // IDS_PER_ROW
            rows = batch.assign(ids=batch["conv_id"].astype(str)).groupby([*NODE, place], sort=False)
            yield rows.agg(first=("conv_id", "first"), ids=("ids", ",".join)).reset_index()[[*NODE, "first", "ids"]]


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the ids of each node, from rows sorted by node and first id; one row is read at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"].tolist(), batch["b"].tolist(), batch["ids"]):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): a hash of the ids of the conversations that end at each node, joined by commas.

    Ids are sorted and joined by many tasks, so that a node where very many
    conversations end reaches the last step as few rows.
    """
    return (ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
            .mapInPandas(_joined_ids, "a long, b long, first long, ids string")
            .repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInPandas(_digests, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` may list further conv_ids, which have no turns and end at
    the root. Columns: conv_id, the smallest id that begins so; depth, the
    number of turns; parent_conv_id, that of the node one turn shorter (null at
    the root); n_convs, conversations that begin so; n_children; n_leaves and
    saved_tokens, summed over the subtree, where each node saves the characters
    of its last turn for all conversations but one; ends_sha256, a hash of the
    ids of those that end here, sorted and joined by commas.

    Turns are ordered by number, null first, and ties by a hash of what they
    say; a repeated row is a further turn. Null roles and texts are read as
    empty. Rows without a conv_id and other columns are ignored. Without any
    conversation the result is empty. One task orders the turns of one
    conversation, but keeps none of their texts.
    """
    rows = stored(prefixes(turns))
    order = Window.partitionBy("conv_id").orderBy("depth")
    parents = [F.coalesce(F.lag(n).over(order), F.lit(0)).alias(p) for n, p in zip(NODE, PARENT)]
    nodes = (rows.select("*", *parents).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("rest").alias("below"),
        *(F.first(p).alias(p) for p in PARENT)))
    zero = F.lit(0).cast("long")
    nodes = stored(nodes.select("*", zero.alias("children"), zero.alias("leaves"),
                                ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))

    ends = rows.filter("rest = 0").select("conv_id", *NODE)
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", zero.alias("a"), zero.alias("b")))
    ends = stored(ends)
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        "conv_id", F.lit(0).alias("depth"), "n_convs", *(zero.alias(c) for c in [*NODE, *PARENT, "saved"]))

    # cut each conversation's path where few enough turns are left below
    most = max(LEAST_SHARD, math.isqrt(rows.count()))
    top = nodes.filter(F.col("below") > most)
    marked = rows.join(broadcast_if_small(top.select(*NODE, F.lit(True).alias("top"))), NODE, "left")
    shards = (marked.filter("top IS NULL").groupBy("conv_id")
              .agg(F.min_by(F.struct(*NODE), "depth").alias("root")))
    below = stored(_subtrees(nodes.filter(F.col("below") <= most).join(shards, "conv_id"), F.xxhash64("root")))

    sent = below.filter("parent_conv_id IS NULL").groupBy(*(F.col(p).alias(n) for n, p in zip(NODE, PARENT))).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("sent"))
    above = (top.select(*root.columns).unionByName(root).join(sent, NODE, "left")
             .fillna(0, ["children", "leaves", "sent"]).withColumn("saved", F.col("saved") + F.col("sent")))
    above = stored(_subtrees(above, F.lit(0)))

    names = above.select(F.col("conv_id").alias("above_id"), *(F.col(n).alias(p) for n, p in zip(NODE, PARENT)))
    resolved = (below.join(broadcast_if_small(names), PARENT, "left")
                .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id")))
    return (resolved.select(*_DONE).unionByName(above).join(end_digests(ends), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
