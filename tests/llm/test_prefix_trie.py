"""The conversation trie against one built turn by turn, on conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hatesift.llm import prefix_trie as pt

TURN = "conv_id long, turn long, role string, text string, a string, shard string"


def expected(talks):
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256) of each node."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[talks[c][:d]].append(c)
        ends[talks[c]].append(str(c))
    out = []
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in subtree), sum(map(leaf, subtree)),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                    hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [2, 1000])
def test_equals_a_plain_trie(spark, monkeypatch, shard):
    monkeypatch.setattr(pt, "LEAST_SHARD", shard)
    monkeypatch.setattr(pt, "IDS_PER_ROW", 3)
    monkeypatch.setattr(pt.math, "isqrt", lambda n: 0)
    rng = random.Random(3)
    say = lambda: (rng.choice(["user", "bot"]), rng.choice(["", "yes", "no…", "perhaps"]))
    talks = {c: tuple(say() for _ in range(rng.randint(0, 4))) for c in range(60)}
    talks |= {c: talks[5] for c in range(100, 130)}                   # many copies
    talks |= {200: talks[5] + tuple(say() for _ in range(40)), 201: ()}     # a long one, and one without turns
    rows = [(c, None if i == 0 else i, r if r != "bot" or c % 2 else "bot", t or None, "x", "y")
            for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x", "y")], TURN)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    got = pt.prefix_trie(turns, ids)
    assert sorted(map(tuple, got.collect()), key=str) == expected(talks)


def test_empty_and_repeated(spark):
    empty = spark.createDataFrame([], TURN)
    assert pt.prefix_trie(empty).count() == 0
    twice = spark.createDataFrame([(1, 1, None, "a", "", "")] * 2, TURN)
    assert [r["depth"] for r in pt.prefix_trie(twice).orderBy("depth").collect()] == [0, 1, 2]
    assert pt.prefix_trie(empty, twice.select("conv_id")).select("depth", F.col("n_convs")).collect() == [(0, 1)]
