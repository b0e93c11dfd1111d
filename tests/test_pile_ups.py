"""Alerts to accounts whose hate posts pile up, against plain loops. All posts are made up for the tests."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from hatesift import schemas
from hatesift.operators import feed as fd
from hatesift.operators import pile_ups as pu
from hatesift.streaming import feed_stream as fs
from tests.test_streaming import _drop_last_commit, _land

START, GAP = dt.datetime(2019, 1, 1), dt.timedelta(days=7)


def made_up_feed(seed, lines=400):
    """(id, account, created, arrived, hate): few accounts and times on whole days, so that ties and exact gaps occur."""
    rng = random.Random(seed)
    rows = []
    for _ in range(lines):
        created = START + dt.timedelta(days=rng.randrange(250))
        arrived = created + dt.timedelta(days=rng.choice([0, 0, 0, 1, 5, 20, 31, 32]), hours=rng.choice([0, 0, -2]))
        rows.append((str(rng.randrange(300)), rng.choice("aabcdefg"), created, arrived, rng.random() < 0.6))
    return rows


def as_feed(spark, rows):
    lines = [(f"f{n % 3}", n, arrived, json.dumps({
        "id": i, "tweet_text": "x", "tweet_url": f"https://t.example/{account}/status/{i}", "labels": [hate, hate, 0],
        "created_at": created.strftime("%Y-%m-%dT%H:%M:%SZ")})) for n, (i, account, created, arrived, hate) in
        enumerate((i, a, c, r, int(h)) for i, a, c, r, h in rows)]
    return spark.createDataFrame(lines, "file_name string, line_no long, arrived_at timestamp, line string").select(
        *schemas.FEED_SCHEMA.fieldNames())


def runs(posts):
    """Posts (created, arrived) split where the gap is too long; only runs of three or more."""
    found = []
    for post in sorted(posts):
        if found and post[0] - found[-1][-1][0] <= GAP:
            found[-1].append(post)
        else:
            found.append([post])
    return [run for run in found if len(run) >= 3]


def brute_pile_ups(rows):
    firsts = {}
    for n, (i, account, created, arrived, hate) in enumerate(rows):
        if arrived - created <= dt.timedelta(days=31):
            firsts[i, created] = min(firsts.get((i, created), (dt.datetime.max,)), (arrived, f"f{n % 3}", n, account, hate))
    by_account = {}
    for (_, created), (arrived, _, _, account, hate) in firsts.items():
        if hate:
            by_account.setdefault(account, []).append((created, arrived))
    return sorted((account, run[0][0], run[-1][0], len(run), min(
        t for _, t in run if runs([p for p in run if p[1] <= t]))) for account, posts in by_account.items() for run in runs(posts))


def collected(df):
    return sorted(tuple(r) for r in df.select("account", "first_post", "last_post", "posts", "alerted_at").collect())


def records(feed):
    return pu.account_posts(fd.valid_records(fd.scan_feed_lines(feed)))


def test_pile_ups_equal_a_plain_loop(spark):
    # hate needs two votes that are not 0
    for seed in range(3):
        rows = made_up_feed(seed)
        got = collected(pu.pile_ups(records(as_feed(spark, rows))))
        assert got == brute_pile_ups(rows) and got
    assert pu.pile_ups(records(as_feed(spark, rows).limit(0))).count() == 0


def test_alerts_are_sent_once_and_as_soon_as_possible(spark, scratch):
    rows = made_up_feed(7, 300)
    os.makedirs(f"{scratch}/inbox")
    target = f"{scratch}/target"
    files = _land(spark, as_feed(spark, rows), f"{scratch}/staged")

    def run():
        fs.start_alerts(fs.read_feed_stream(spark, f"{scratch}/inbox", "*.parquet", 1), target)

    want, known = [], []
    for k, path in enumerate(files):
        os.rename(path, f"{scratch}/inbox/landed-{k}.parquet")
        run()
        seen = pu.pile_ups(records(spark.read.parquet(f"{scratch}/inbox")))
        now = collected(seen)
        want += [p for p in now if not any(p[0] == q[0] and p[1] <= q[1] <= p[2] for q in known)]
        known = now
    assert collected(fs.read_alerts(spark, target)) == sorted(want) and len(want) > 3
    _drop_last_commit(target)
    run()
    assert collected(fs.read_alerts(spark, target)) == sorted(want)
    assert collected(fs.read_pile_ups(spark, target)) == known == brute_pile_ups(rows)


def test_an_account_with_most_posts_is_reduced_first(spark):
    """Before the posts of an account are put in order, only a few are left for each week."""
    day = F.timestamp_micros(F.lit(1_550_000_000_000_000) + F.col("id") * 1_000_000)
    posts = spark.range(50_000).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"), day.alias("arrived_at"),
                                       F.col("id").cast("string"), F.unix_micros(day).alias("at"), F.lit("a").alias("account"),
                                       F.lit(True).alias("hate"))
    (row,) = pu.pile_ups(posts).collect()
    assert row["posts"] == 50_000 and row["alerted_at"] == row["first_post"] + dt.timedelta(seconds=2)
