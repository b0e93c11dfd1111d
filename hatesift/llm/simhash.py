"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

The 64 bits are cut into two halves. If two fingerprints differ in at most two
bits, one half differs in at most one, so both produce the same key when that
half is indexed once as it is and once per bit with the bit masked out. Equal
keys are found by an equality join and verified on the whole fingerprint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatesift.llm.common import broadcast_if_small, row_key, stored

SHINGLE = 3
SEED = 42
MAX_DISTANCE = 2
HALF = 32
# Keys with more fingerprints than this are resolved by masking two bits at once.
CROWDED = 256

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None) -> int:
    """Signed 64-bit SimHash of a text's three-word shingles; 0 if it has no words."""
    words = (text or "").encode("utf-8").translate(ASCII_LOWER).split()  # at ASCII white space
    if not words:
        return 0
    if len(words) > SHINGLE:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE))))
    else:
        shingles = [b" ".join(words)]
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles]), dtype=np.uint8)
    # how often each byte value occurs at each of the 8 byte positions
    slots = hashes.reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    bits = np.packbits((2 * counts.ravel() > len(slots)).astype(np.uint8))
    return int(bits.view(">i8")[0])


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, content, fp) of every document row; null and empty texts have fingerprint 0.

    ``content`` is a hash of the text as it is.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint, na_action=None).astype("int64")

    return docs.select("doc_id", F.xxhash64("text").alias("content"), fingerprints("text").alias("fp"))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _keys(fingerprints: DataFrame) -> DataFrame:
    """Index rows (key, side, fp): each half as it is and with each bit masked out.

    A key holds the half's remaining bits and which half and bit it stands for.
    ``side`` is the masked bit's value: fingerprints that differ in just that
    bit stand on different sides. An unmasked half has side -1.
    """
    entries = []
    for h in (0, 1):
        half = F.col(f"half{h}")
        entries.append(F.struct(half.bitwiseOR(F.lit((h * 64 + HALF) << HALF)).alias("key"), F.lit(-1).alias("side")))
        entries += [F.struct(
            half.bitwiseAND(F.lit(~(1 << i))).bitwiseOR(F.lit((h * 64 + i) << HALF)).alias("key"),
            F.shiftrightunsigned(half, i).bitwiseAND(F.lit(1)).cast("int").alias("side")) for i in range(HALF)]
    return (fingerprints.select("fp", F.col("fp").bitwiseAND(F.lit((1 << HALF) - 1)).alias("half0"),
                                F.shiftrightunsigned("fp", HALF).alias("half1"))
            .select("fp", F.explode(F.array(*entries)).alias("k")).select("k.*", "fp"))


def _crowded_links(crowded: DataFrame) -> DataFrame:
    """Links among fingerprints of crowded keys, without comparing all pairs.

    Each fingerprint is indexed under every pair of masked bits. At most four
    share such a key, all within two bits, so linking each to the smallest
    keeps every connection; the work grows with the fingerprints, not their pairs.
    """
    masks = F.array(*(F.lit(np.array(~((1 << i) | (1 << j)) & (2**64 - 1), dtype=np.uint64).astype(np.int64).item())
                      for i in range(64) for j in range(i)))
    return (crowded.select("fp", F.explode(masks).alias("mask"))
            .groupBy("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("rest"))
            .agg(F.collect_set("fp").alias("fps")).filter(F.size("fps") > 1)
            .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
            .filter("a != b").distinct())


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all those within two bits.

    ``fingerprints`` has one row per distinct ``fp``.
    """
    # each row becomes 66, so spread the few compact partitions first
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = _keys(fingerprints.repartition(partitions, "fp"))
    shared = stored(keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("side").alias("low"), F.max("side").alias("high"))
        .filter("n > 1 AND (low < high OR low = -1)").select("key", "n"))
    members = stored(keys.join(broadcast_if_small(shared), "key"))
    sparse = members.filter(F.col("n") <= CROWDED)
    left = sparse.filter("side < 1").select("key", "side", F.col("fp").alias("a"))
    right = sparse.filter("side != 0").select("key", F.col("side").alias("other"), F.col("fp").alias("b"))
    pairs = (left.join(right, "key")
             .filter("(side = 0 AND other = 1) OR (side = -1 AND other = -1 AND a < b)")
             .filter(_distance("a", "b") <= MAX_DISTANCE)
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    crowded = members.filter(F.col("n") > CROWDED).select("fp").distinct()
    return pairs.unionByName(_crowded_links(crowded))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two rewrites until nothing changes: link larger neighbours, then
    smaller ones, to the smallest neighbour. Every link keeps its component, and
    the number of rounds grows with the logarithm of the longest chain.
    """
    def to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(smallest, "a")
        if larger:
            moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .unionByName(smallest.select("a", F.col("m").alias("b"))))
        return moved.filter("a != b").select("a", "b").distinct()

    # edges point from the larger to the smaller node
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct())
    state = None
    while True:
        edges = stored(to_smallest(to_smallest(edges, larger=True), larger=False))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, content, fp, component, component_id) per document row, linked within two bits.

    ``component_id`` is the smallest doc_id that can be reached over links, and
    ``component`` the smallest fingerprint.
    Null, empty and wordless texts share fingerprint 0 and are linked like any
    others. Copies are collapsed to one fingerprint before anything is joined.
    Rows with a null doc_id get the group of their text; a group of such rows
    alone has a null component_id. Other columns are ignored.
    """
    prints = stored(with_fingerprints(docs))
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(near_links(nodes))
    named = (parts.join(nodes, parts["node"] == nodes["fp"]).select("fp", "first_id", "component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = stored(named.join(smallest, "component").select("fp", "component", "component_id"))
    groups = stored(nodes.join(linked, "fp", "left")
                    .select("fp", F.coalesce("component", "fp").alias("component"),
                            F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(groups, "fp").select("doc_id", "content", "fp", "component", "component_id")


def first_of_groups(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with the columns of ``docs``.

    It is the one with the smallest doc_id. A group without ids keeps one
    document too, and of a row that repeats exactly one stays.
    """
    groups = stored(near_duplicate_groups(docs).withColumn("key", F.struct(F.col("doc_id").alias("id"), "content")))
    first = stored(groups.filter("doc_id <=> component_id").groupBy("component", "component_id")
                   .agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("n")).select("key", "n"))
    repeated = first.filter("n > 1").select("key")
    # most documents stay, so only the keys of the others are sent around
    others = groups.select("key").join(first, "key", "left_anti").distinct().unionByName(repeated)
    rows = docs.select(row_key().alias("key"), F.struct(*docs.columns).alias("row"))
    kept = rows.join(broadcast_if_small(stored(others)), "key", "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(broadcast_if_small(repeated), "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("row.*")
