"""Accounts, campaigns and split groups against plain Python, on the odd tables and on posts made up for the test."""

import datetime as dt
import math
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from hatesift import schemas
from hatesift.operators import bursts, campaigns
from hatesift.operators.components import shared_key_groups
from hatesift.plans import campaign_jobs as cj
from hatesift.sources.tables import read_posts

START = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)


def fold(text):
    return " ".join((text or "").lower().split())


def rows_of(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def account(url):
    found = re.match(r"[A-Za-z][\w+.-]*://[^/]+/([^/?#]+)", url or "")
    return found and found[1]


def post(i, at, who, text="", img=None):
    """An invented post, ``at`` seconds after the start."""
    return (i, img, [0, 0, 0], f"https://social.example/{who}/status/{i}", text, None, START + dt.timedelta(seconds=at))


def test_ids_that_share_keys(spark):
    rng = random.Random(1)
    chain = [(f"c{i:03d}", f"k{j}") for i in range(40) for j in (i, i + 1)]            # one long chain
    pairs = chain + [(f"h{i}", "hot") for i in range(300)] + [(f"s{i}", f"alone{i}") for i in range(9)] + [(None, "hot"), ("h1", None)]
    rng.shuffle(pairs)
    got = dict(map(tuple, shared_key_groups(spark.createDataFrame(pairs, "id string, key string")).collect()))
    assert got == {**{f"c{i:03d}": "c000" for i in range(40)}, **{f"h{i}": "h0" for i in range(300)}}


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_leakage_free_splits(spark, request, folder):
    folder = request.getfixturevalue(folder)
    posts, manifest = rows_of(folder, "tweets"), {r["id"] for r in rows_of(folder, "manifest")}
    listed = defaultdict(set)
    for r in rows_of(folder, "split_ids"):
        if r["id"] in manifest:
            listed[r["id"]].add(r["split"])
    texts = defaultdict(set)
    for p in posts:
        if p["id"] in listed:
            texts[p["id"]] |= {fold(p["tweet_text"])} if p["tweet_text"] is not None else set()
    parent = {i: i for i in texts}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    first = {}
    for i, own in texts.items():
        for t in own:
            parent[find(i)] = find(first.setdefault(t, i))
    groups = defaultdict(set)
    for i in texts:
        groups[find(i)] |= listed[i]
    best = {g: next(s for s in ("test", "val", "train") if s in found) for g, found in groups.items()}
    got = cj.leakage_free_splits(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted((i, best[find(i)]) for i in texts)


def test_rolling_active_accounts(spark, sf0001):
    by_day = defaultdict(set)
    posts = [p for p in rows_of(sf0001, "tweets") if p["id"] is not None]
    for p in posts:
        by_day[p["created_at"].date()] |= {account(p["tweet_url"])} - {None}
    first = min(by_day)
    got = {r["day"]: r for r in cj.rolling_active_accounts(spark, sf0001).collect()}
    assert set(got) == {first + dt.timedelta(i) for i in range((max(by_day) - first).days + 1)}
    for day, r in got.items():
        for span in (7, 28):
            exact = len(set().union(*(by_day.get(day - dt.timedelta(i), set()) for i in range(span))))
            assert abs(r[f"accounts_{span}d"] - exact) <= 0.1 * exact


def test_coordinated_contents(spark):
    rng = random.Random(5)
    rows = [post(i, rng.choice([0, 7000, 86400]) + rng.randint(0, 1500), f"u{rng.randint(0, 5)}",
                 rng.choice(["Same  text", "same TEXT ", "", f"own {i}"]), rng.choice([None, "img", "pic"])) for i in range(150)]
    rows += rows[:20] + [post(900, 0, "solo", "mine"), post(901, 5, "solo", "mine"), post(902, 600, "a", "edge"), post(903, 1200, "b", "edge")]
    contents = defaultdict(set)
    for i, img, _, url, text, _, at in rows:
        for kind, content in (("image", img), ("text", fold(text) or None)):
            if content:
                contents[kind, content].add((at, account(url), str(i)))
    want = set()
    for key, found in contents.items():
        spans = []
        for at, _, _ in found:
            inside = [f for f in found if at <= f[0] <= at + dt.timedelta(minutes=10)]
            spans.append((len({f[1] for f in inside}), -at.timestamp(), at, len({f[2] for f in inside})))
        accounts, _, at, ids = max(spans)
        if accounts > 1:
            want.add((*key, at.replace(tzinfo=None), accounts, ids))
    posts = spark.createDataFrame([(str(r[0]), *r[1:]) for r in rows], schemas.POST_SCHEMA)
    got = [tuple(r) for r in campaigns.coordinated_contents(posts).collect()]
    assert len(got) == len(want) >= 4 and set(got) == want


def best_bursts(days, tagged, total, entry):
    """All choices of disjoint runs of days, by dynamic programming over every first and last day."""
    share = math.log1p(sum(tagged) / total)
    weigh = lambda a, b: sum(tagged[a:b]) * math.log(2) - sum(days[a:b]) * share
    best = [(0.0, 0, ())]
    for b in range(1, len(days) + 1):
        options = [best[-1]] + [(best[a][0] + weigh(a, b) - entry, best[a][1] - (b - a), (*best[a][2], (a, b - 1))) for a in range(b)]
        best.append(max(options, key=lambda o: (round(o[0], 9), o[1])))
    return best[-1][2]


def test_hashtag_bursts(spark):
    rng = random.Random(2)
    rows, counts = [], []
    for day in range(60):
        busy = {"#Flood": 12 if day in (7, 8, 10, 40) else day % 9 == 0, "#daily": 3, "#rare": day == 30}
        n = rng.randint(15, 40)
        for k in range(n if day != 9 else 0):
            text = " ".join(tag for tag, times in busy.items() if k < times)
            rows.append(post(len(rows), day * 86400 + k, "u", text + " #flood" * (k % 2 and "#Flood" in text)))
        counts.append((n if day != 9 else 0, {t.lower(): min(int(m), n) if day != 9 else 0 for t, m in busy.items()}))
    posts = spark.createDataFrame([(str(r[0]), *r[1:]) for r in rows + rows[:50]], schemas.POST_SCHEMA)
    got = {(r["hashtag"], (r["first_day"] - START.date()).days, (r["last_day"] - START.date()).days): r
           for r in bursts.hashtag_bursts(posts).collect()}
    days, want = [n for n, _ in counts], set()
    for tag in ("#flood", "#daily", "#rare"):
        want |= {(tag[1:], a, b) for a, b in best_bursts(days, [c[tag] for _, c in counts], len(rows), math.log(60))}
    assert got.keys() == want and len(want) >= 2
    for (tag, a, b), r in got.items():
        assert r["posts"] == sum(c["#" + tag] for _, c in counts[a:b + 1]) and r["weight"] > math.log(60)
    assert bursts.hashtag_bursts(posts.limit(0)).count() == 0


def test_one_content_is_dealt_by_time(spark, sf0001, monkeypatch):
    """All posts of a much posted image must not meet in one task, also when the join before is a shuffle."""
    monkeypatch.setattr(campaigns, "POSTS_PER_TASK", 10)
    posts = read_posts(spark, f"{sf0001}/tweets.parquet")
    plan = campaigns.coordinated_contents(posts)._jdf.queryExecution().executedPlan().toString()
    dealt = re.search(r"hashpartitioning\(kind#\d+, content#\d+, slot#\d+L?, (\d+)\)", plan)
    assert dealt and int(dealt[1]) >= posts.count() / 10
