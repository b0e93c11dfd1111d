"""The naive Bayes jobs against a brute-force NumPy version of the same maths.

Tokens, MurmurHash3 buckets, IDF and the naive Bayes closed form are
recomputed here in plain Python over the sf0.01 tables, independently of Spark.
"""

import math
import os
import re
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest

from hatesift.plans import classification as cl
from tests.conftest import data_root

WIDTH, MIN_DF, SMOOTHING = 150, 5, 1.0


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[:4 * n]):
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str) -> int:
    return murmur3_32(token.encode("utf-8")) % WIDTH


def label_of(votes):
    if votes is None:
        return None
    return 0 if sum(1 for v in votes if v == 0) >= 2 else 1


def counts_of(text):
    v = np.zeros(WIDTH)
    for t in re.findall(r"[a-z0-9_]+", (text or "").lower()):
        v[bucket(t)] += 1
    return v


@pytest.fixture(scope="module")
def expected():
    folder = os.path.join(data_root(), "sf0.01")
    posts = pq.read_table(f"{folder}/tweets.parquet").to_pylist()
    manifest = {r["id"] for r in pq.read_table(f"{folder}/manifest.parquet").to_pylist()}
    lists = pq.read_table(f"{folder}/split_ids.parquet").to_pylist()
    members = {s: {r["id"] for r in lists if r["split"] == s} & manifest for s in ("train", "test")}
    rows = {s: [p for p in posts if p["id"] in members[s] and label_of(p["labels"]) is not None]
            for s in members}
    x = {s: np.array([counts_of(p["tweet_text"]) for p in rows[s]]) for s in rows}
    y = {s: np.array([label_of(p["labels"]) for p in rows[s]]) for s in rows}
    m = len(rows["train"])
    doc_freq = (x["train"] > 0).sum(axis=0)
    idf = np.where(doc_freq >= MIN_DF, np.log((m + 1) / (doc_freq + 1)), 0.0)
    feats = {s: x[s] * idf for s in x}
    pi, theta = [], []
    for c in (0, 1):
        nc = (y["train"] == c).sum()
        pi.append(math.log((nc + SMOOTHING) / (m + 2 * SMOOTHING)))
        s = feats["train"][y["train"] == c].sum(axis=0)
        theta.append(np.log((s + SMOOTHING) / (s.sum() + WIDTH * SMOOTHING)))
    scores = feats["test"] @ np.array(theta).T + np.array(pi)
    prediction = (scores[:, 1] > scores[:, 0]).astype(float)
    return dict(rows=rows, y=y, doc_freq=doc_freq, idf=idf, m=m, pi=pi, theta=theta,
                scores=scores, prediction=prediction, folder=folder)


def test_known_buckets():
    assert [bucket(t) for t in ("a", "the", "a_b", "data", "spark", "hello", "pipeline")] == \
        [67, 17, 21, 145, 36, 39, 3]


def test_idf_weights(spark, expected):
    got = sorted(cl.idf_weights(spark, expected["folder"]).collect())
    assert [r["doc_freq"] for r in got] == list(expected["doc_freq"])
    assert all(r["num_docs"] == expected["m"] for r in got)
    assert np.allclose([r["weight"] for r in got], expected["idf"])


def test_parameters(spark, expected):
    got = cl.naive_bayes_parameters(spark, expected["folder"]).collect()
    for r in got:
        assert r["log_prior"] == pytest.approx(expected["pi"][r["label"]])
        assert r["log_likelihood"] == pytest.approx(expected["theta"][r["label"]][r["bucket"]])


def test_test_scores_and_predictions(spark, expected):
    got = sorted((r["id"], r["label"], round(r["score_0"], 6), round(r["score_1"], 6),
                  r["prediction"])
                 for r in cl.score_test_split_naive_bayes(spark, expected["folder"]).collect())
    want = sorted((p["id"], int(y), round(s[0], 6), round(s[1], 6), pr)
                  for p, y, s, pr in zip(expected["rows"]["test"], expected["y"]["test"],
                                         expected["scores"], expected["prediction"]))
    assert got == want


def test_accuracy_row_and_weighted_f1(spark, expected):
    y, pred = expected["y"]["test"], expected["prediction"]
    acc = (pred == y).mean()
    row = cl.test_accuracy_naive_bayes(spark, expected["folder"]).first()
    assert (row["n_train"], row["n_test"]) == (expected["m"], len(y))
    assert row["accuracy"] == pytest.approx(acc)
    f1 = 0.0
    for c in (0, 1):
        tp = ((pred == c) & (y == c)).sum()
        denom = (y == c).sum() + (pred == c).sum()
        f1 += (y == c).mean() * (2 * tp / denom if denom else 0.0)
    got = cl.weighted_f1_naive_bayes(spark, expected["folder"]).first()
    assert got["weighted_f1"] == pytest.approx(f1) and got["accuracy"] == pytest.approx(acc)


def test_width_sweep_reproduces_the_default_width(spark, expected):
    rows = {r["num_features"]: r for r in cl.hash_width_sweep(spark, expected["folder"]).collect()}
    assert set(rows) == {150, 1024, 65536}
    default = cl.weighted_f1_naive_bayes(spark, expected["folder"]).first()
    assert rows[150]["accuracy"] == pytest.approx(default["accuracy"])
    assert rows[150]["weighted_f1"] == pytest.approx(default["weighted_f1"])
    assert all(r["n_test"] == len(expected["y"]["test"]) for r in rows.values())
