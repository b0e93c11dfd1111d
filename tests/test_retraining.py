"""Jobs that train on other rows, against plain refits in NumPy on the sf0.001 tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from hatesift.operators import bucket_totals as bt
from hatesift.operators import features as fx
from hatesift.operators.model_store import load_published, publish, published_version
from hatesift.plans import feed_jobs, retraining
from tests.test_naive_bayes_brute_force import MIN_DF, WIDTH, counts_of, label_of


def fit(x, y):
    """(bias, weights) such that bias + counts @ weights is the score of class 1 minus that of class 0."""
    docs = (x > 0).sum(axis=0)
    idf = np.where(docs >= MIN_DF, np.log((len(x) + 1) / (docs + 1)), 0.0)
    theta = [np.log((x[y == c].sum(axis=0) * idf + 1) / ((x[y == c].sum(axis=0) * idf).sum() + WIDTH)) for c in (0, 1)]
    return math.log(((y == 1).sum() + 1) / ((y == 0).sum() + 1)), idf * (theta[1] - theta[0])


def judge(model, x):
    return (model[0] + x @ model[1] > 0).astype(int)


def weighted_f1(y, p):
    f1 = lambda c: 2 * ((y == c) & (p == c)).sum() / max(1, (y == c).sum() + (p == c).sum())
    return sum((y == c).mean() * f1(c) for c in (0, 1))


@pytest.fixture(scope="module")
def tables(sf0001):
    read = lambda name: pq.read_table(f"{sf0001}/{name}.parquet").to_pylist()
    manifest, lists = {r["id"] for r in read("manifest")}, read("split_ids")
    posts = [dict(p, y=label_of(p["labels"]), x=counts_of(p["tweet_text"])) for p in read("tweets")
             if p["id"] in manifest and p["labels"] is not None]
    members = {s: {r["id"] for r in lists if r["split"] == s} for s in ("train", "val", "test")}
    return posts, members


def matrix(rows):
    return np.array([p["x"] for p in rows]).reshape(-1, WIDTH), np.array([p["y"] for p in rows])


def test_suspect_labels_equal_refits(spark, sf0001, tables):
    posts, members = tables
    train = [p for p in posts if p["id"] in members["train"]]
    x, y = matrix(train)
    ids = np.array([p["id"] for p in train])
    want = defaultdict(list)
    for i in dict.fromkeys(ids):
        bias, weights = fit(x[ids != i], y[ids != i])
        for k in np.flatnonzero(ids == i):
            margin = bias + x[k] @ weights
            if (margin > 0) != y[k]:
                want[i].append(margin)
    got = defaultdict(list)
    for r in retraining.suspect_labels(spark, sf0001).collect():
        assert r["label"] == label_of(r["labels"])
        got[r["id"]].append(r["margin"])
    assert got.keys() == want.keys()
    assert all(sorted(got[i]) == pytest.approx(sorted(want[i]), abs=1e-8) for i in want)


def test_left_out_models_of_odd_rows(spark):
    # made-up rows: an id with two texts and both labels, a repeated id without a token, a missing text, a missing id
    rows = [("a", "x y y", 0), ("a", "y z", 1), ("b", "", 0), ("b", None, 1), ("c", None, 1), (None, "x", 0),
            *((f"id{i}", f"x y z w{i % 3}", i % 2) for i in range(12))]
    counted = fx.add_counts(spark.createDataFrame(rows, "id string, tweet_text string, label int"))
    judged = bt.leave_one_out(counted).withColumn("margin", bt.margin(fx.COUNTS_COL, "odds", "prior"))
    x, y = np.array([counts_of(text) for _, text, _ in rows]), np.array([label for *_, label in rows])
    want = []
    for k, (i, text, label) in enumerate(rows):
        if i is not None:
            bias, weights = fit(*(part[[other != i for other, *_ in rows]] for part in (x, y)))
            want.append((i, text or "", label, bias + x[k] @ weights))
    got = sorted((r["id"], r["tweet_text"] or "", r["label"], r["margin"]) for r in judged.collect())
    assert [r[:3] for r in got] == [r[:3] for r in sorted(want)]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in sorted(want)], abs=1e-9)


def test_suspect_labels_deal_out_counts_of_repeated_ids_only(spark, sf0001):
    plan = retraining.suspect_labels(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "bucket" in line for line in plan.splitlines()) == 1
    assert "LeftSemi" in plan


def test_monthly_backtest_equals_refits(spark, sf0001, tables):
    months = defaultdict(list)
    for p in tables[0]:
        months[p["created_at"].date().replace(day=1)].append(p)
    want, before = {}, []
    for month in sorted(months):
        if before:
            x, y = matrix(months[month])
            p = judge(fit(*matrix(before)), x)
            want[month] = (len(before), len(y), (p == y).mean(), weighted_f1(y, p))
        before += months[month]
    got = {r["month"]: tuple(r)[1:] for r in retraining.monthly_retraining_backtest(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    assert all(got[m] == pytest.approx(want[m]) for m in want)


def test_retraining_publishes_the_better_model(spark, sf0001, tables, scratch):
    posts, members = tables
    part = {s: [p for p in posts if p["id"] in members[s]] for s in members}
    latest = {}
    for r in sorted(feed_jobs.validated_feed_records(spark, sf0001).collect(),
                    key=lambda r: (r["arrived_at"], r["file_name"], r["line_no"])):
        latest[r["id"]] = {"id": r["id"], "x": counts_of(r["tweet_text"]), "y": label_of(r["labels"])}
    new = [r for i, r in latest.items() if i not in members["val"] | members["test"]]
    refreshed = [p for p in part["train"] if p["id"] not in {r["id"] for r in new}] + new
    want = {}
    for name, rows in (("current", part["train"]), ("refreshed", refreshed)):
        model = fit(*matrix(rows))
        (vx, vy), (tx, ty) = matrix(part["val"]), matrix(part["test"])
        want[name] = (len(rows), weighted_f1(vy, judge(model, vx)), (judge(model, tx) == ty).mean())
    got = {r["model"]: r for r in retraining.retrain_with_feed(spark, sf0001, scratch).collect()}
    assert {n: tuple(r)[1:4] for n, r in got.items()} == {n: pytest.approx(w) for n, w in want.items()}
    better = "refreshed" if want["refreshed"][1] > want["current"][1] else "current"
    assert [n for n, r in got.items() if r["published"]] == [better]

    # scoring jobs load what was published, and a later publication replaces it
    assert published_version(spark, scratch).endswith(better)
    texts = spark.createDataFrame([(p["tweet_text"],) for p in part["test"]], "tweet_text string")
    hits = Counter(int(r["prediction"]) for r in load_published(spark, scratch).transform(texts).collect())
    tx, _ = matrix(part["test"])
    assert hits == Counter(judge(fit(*matrix(refreshed if better == "refreshed" else part["train"])), tx).tolist())
    other = published_version(spark, scratch).rsplit("-", 1)[0] + ("-current" if better == "refreshed" else "-refreshed")
    publish(spark, scratch, other)
    assert published_version(spark, scratch) == other


def test_an_empty_store_has_nothing_to_load(spark, scratch):
    assert published_version(spark, scratch) is None
    with pytest.raises(ValueError, match="no model"):
        load_published(spark, scratch)


def test_retraining_keeps_no_texts_beside_the_counts(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(retraining, "new_run_dir", lambda spark, job: f"{scratch}/{job}-1")
    retraining.retrain_with_feed(spark, sf0001)
    assert set(spark.read.parquet(f"{scratch}/retrain-1/counts").columns) == {"split", "label", "rawFeatures", "renewed"}
