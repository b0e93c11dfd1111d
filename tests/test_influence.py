"""Influence scores against solving the linear equations directly."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from hatesift.operators.influence import influence_scores
from hatesift.plans.campaign_jobs import mention_influence
from tests.test_campaigns import account


def solved(links):
    names = sorted({a for pair in links for a in pair})
    at = {a: i for i, a in enumerate(names)}
    follow = np.zeros((len(names), len(names)))
    for source, target in links:
        follow[at[target], at[source]] = 1
    out = follow.sum(axis=0)
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * follow, np.full(len(names), 0.15 / len(names)))
    return {a: (sum(t == a for _, t in links), scores[at[a]]) for a in names}


def check(got, links):
    want = solved(links)
    rows = {r["account"]: (r["mentioned_by"], r["score"]) for r in got.collect()}
    assert rows.keys() == want.keys()
    assert all(rows[a][0] == want[a][0] and rows[a][1] == pytest.approx(want[a][1], rel=1e-3) for a in want)


@pytest.mark.parametrize("links", [
    {("a", "b")}, {("a", "b"), ("b", "a"), ("c", "a")},
    {(f"n{i}", f"n{i + 1}") for i in range(40)},                                      # a long chain
    {(f"n{i}", f"n{(i + 1) % 9}") for i in range(9)} | {("x", "n0"), ("y", "x")},     # a ring that keeps its readers
])
def test_small_networks(spark, links):
    check(influence_scores(spark.createDataFrame(sorted(links), "source string, target string")), links)


def test_nobody_mentions_anybody(spark):
    assert influence_scores(spark.createDataFrame([], "source string, target string")).count() == 0


def test_network_of_the_corpus(spark, sf0001):
    posts = pq.read_table(f"{sf0001}/tweets.parquet").to_pylist()
    links = {(account(p["tweet_url"]).lower(), m.lower()) for p in posts if p["id"] is not None and account(p["tweet_url"])
             for m in re.findall(r"@([A-Za-z0-9_]+)", p["tweet_text"] or "")}
    check(mention_influence(spark, sf0001), {(a, b) for a, b in links if a != b})
