import datetime as dt

import pytest
from pyspark.sql import functions as F

from hatesift import schemas
from hatesift.operators import feed as fd

T0 = dt.datetime(2019, 1, 1, 0, 0, 0)

# Made-up landed lines covering every outcome; none is real data.
LINES = [
    ('{"id": "1", "labels": [0, 0, 1], "tweet_text": "fine", "created_at": "2018-12-31T23:00:00Z"}', "valid"),
    ('{"id": 22, "labels": [1, 1, 1], "tweet_text": "numeric id", "lang": "en"}', "valid"),
    ('{"id": "3", "labels": ["0", "1", "0"], "tweet_text": "string votes"}', "malformed"),
    ('{id: "4", "labels": [0, 0, 0], "tweet_text": "unquoted key"}', "malformed"),
    ('{"id": "5", "labels": [0, 0, 0], "tweet_text": "trailing"}}', "malformed"),
    ('{"id": "6", "labels": [0, 0, 0], "tweet_text": "trunc', "malformed"),
    ('{bad', "malformed"),
    ('{"id": "7", "labels": [0, 0, 0], "tweet_text": "x", "created_at": "2018-12-31 23:00:00"}', "malformed"),
    ('{"id": "7b", "labels": [0, 0, 0], "tweet_text": "x", "created_at": 12345}', "malformed"),
    ('[{"id": "8"}]', "malformed"),
    ('{"id": "8b", "labels": [0, 0, 0], "tweet_text": "x"}]', "malformed"),
    ('{"id": "8c", "labels": [0, 0, 0], "tweet_text": "x"} {"id": "8d"}', "malformed"),
    ('{"labels": [0, 0, 0], "tweet_text": "no id"}', "missing_id"),
    ('{"id": "9", "labels": [0, 0, 0], "tweet_text": null}', "missing_text"),
    ('{"id": "10", "labels": [0, null, 0], "tweet_text": "null vote"}', "bad_votes"),
    ('{"id": "11", "labels": [0, 6, 0], "tweet_text": "bad code"}', "bad_votes"),
    ('{"id": "12", "tweet_text": "no votes"}', "bad_votes"),
    ('{"id": "13", "labels": [0, 0], "tweet_text": "two votes"}', "bad_votes"),
    ('{"id": "14", "labels": [2, 2, 2], "tweet_text": "caf\\u00e9 \\ud83d\\ude02  kept  "}', "valid"),
    ("", "blank"),
    ("   ", "blank"),
]


def _feed(spark, lines=LINES, start=T0):
    rows = [("inbox/f.jsonl", i + 1, start + dt.timedelta(minutes=i), line)
            for i, (line, _) in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.FEED_SCHEMA)


def test_scan_flags_corrupt_lines_and_keeps_text(spark):
    scanned = {r["line_no"]: r for r in fd.scan_feed_lines(_feed(spark)).collect()}
    assert len(scanned) == len(LINES) - 2
    for i, (_, outcome) in enumerate(LINES):
        if outcome == "blank":
            continue
        r = scanned[i + 1]
        assert r["corrupt"] == (outcome == "malformed"), LINES[i]
        if r["corrupt"]:
            assert all(r[c] is None for c in schemas.POST_COLUMNS)
    def line_no(fragment):
        return next(i + 1 for i, (text, _) in enumerate(LINES) if fragment in text)

    assert scanned[line_no("numeric id")]["id"] == "22"
    assert scanned[line_no("caf")]["tweet_text"] == "café 😂  kept  "
    assert scanned[line_no('"fine"')]["created_at"] == dt.datetime(2018, 12, 31, 23, 0, 0)


@pytest.mark.parametrize("keep", [fd.valid_records, fd.quarantined_lines])
def test_choosing_lines_by_outcome_does_not_parse_them_again(spark, keep):
    plan = keep(fd.scan_feed_lines(_feed(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line.split("(")[0] and "from_json" in line]


def test_quarantine_and_valid_records_partition_non_blank_lines(spark):
    scanned = fd.scan_feed_lines(_feed(spark))
    quarantine = {r["line_no"]: r["reason"] for r in fd.quarantined_lines(scanned).collect()}
    valid = {r["line_no"] for r in fd.valid_records(scanned).collect()}
    assert not (set(quarantine) & valid)
    for i, (_, outcome) in enumerate(LINES):
        if outcome == "blank":
            assert i + 1 not in quarantine and i + 1 not in valid
        elif outcome == "valid":
            assert i + 1 in valid
        else:
            assert quarantine[i + 1] == outcome


def test_file_summary_counts(spark):
    s = fd.feed_file_summary(_feed(spark)).first()
    assert s["lines"] == len(LINES) and s["blank"] == 2
    assert s["corrupt"] == sum(o == "malformed" for _, o in LINES)
    assert s["valid"] == sum(o == "valid" for _, o in LINES)
    assert s["valid"] + s["corrupt"] + s["blank"] <= s["lines"]


def _post(pid, votes, text, created=None):
    return (pid, None, votes, None, text, None, created)


def test_upsert_latest_arrival_wins_and_keeps_created_at(spark):
    posts = spark.createDataFrame([
        _post("1", [0, 0, 0], "old one", T0), _post("1", [0, 0, 0], "old one", T0),
        _post("2", [1, 1, 1], "untouched", T0), _post(None, [0, 0, 0], "no id", T0),
    ], schemas.POST_SCHEMA)
    lines = [
        ('{"id": "1", "labels": [1, 1, 0], "tweet_text": "second"}', "valid"),
        ('{"id": "1", "labels": [0, 1, 0], "tweet_text": "third"}', "valid"),
        ('{"id": "3", "labels": [0, 0, 0], "tweet_text": "new", "created_at": "2019-02-01T00:00:00Z"}', "valid"),
        ('{"id": "3", "labels": [5, 5, 5], "tweet_text": "replaced"}', "valid"),
        ('{"id": "2", "labels": [0, 0, 9], "tweet_text": "invalid"}', "bad_votes"),
    ]
    feed = _feed(spark, lines)
    merged = {r["id"]: r for r in fd.upsert_feed(posts, feed).collect()}
    assert set(merged) == {"1", "2", "3"}
    assert merged["1"]["tweet_text"] == "third" and merged["1"]["created_at"] == T0
    assert merged["1"]["source"] == "feed" and merged["1"]["updated_at"] == T0 + dt.timedelta(minutes=1)
    assert merged["2"]["source"] == "corpus" and merged["2"]["updated_at"] is None
    assert merged["3"]["tweet_text"] == "replaced"
    assert merged["3"]["created_at"] == dt.datetime(2019, 2, 1)
    again = fd.merge_latest(fd.upsert_feed(posts, feed),
                            fd.latest_records(fd.valid_records(fd.scan_feed_lines(feed))))
    assert sorted(again.collect()) == sorted(fd.upsert_feed(posts, feed).collect())
    early = {r["id"]: r for r in fd.snapshot_as_of(posts, feed, T0 + dt.timedelta(seconds=30)).collect()}
    assert early["1"]["tweet_text"] == "second" and "3" not in early
    late = fd.snapshot_as_of(posts, feed, T0 + dt.timedelta(days=1))
    assert sorted(late.collect()) == sorted(fd.upsert_feed(posts, feed).collect())


def test_label_change_audit(spark):
    posts = spark.createDataFrame([_post("1", [0, 0, 0], "a"), _post("1", None, "a"),
                                   _post("2", [1, 1, 0], "b")], schemas.POST_SCHEMA)
    lines = [('{"id": "1", "labels": [1, 1, 0], "tweet_text": "x"}', "valid"),
             ('{"id": "2", "labels": [2, 2, 2], "tweet_text": "y"}', "valid"),
             ('{"id": "9", "labels": [1, 1, 1], "tweet_text": "z"}', "valid")]
    rows = fd.label_change_audit(posts, _feed(spark, lines)).collect()
    assert [(r["id"], r["old_labels"], r["new_label"]) for r in rows] == [("1", [0], 1)]


def test_lag_report(spark):
    lines = [('{"id": "1", "labels": [0, 0, 0], "tweet_text": "a", "created_at": "2018-12-29T00:00:00Z"}', "valid"),
             ('{"id": "2", "labels": [0, 0, 0], "tweet_text": "b", "created_at": "2018-12-31T23:59:59Z"}', "valid"),
             ('{bad', "malformed")]
    r = fd.feed_arrival_lag_report(_feed(spark, lines)).first()
    assert (r["lines"], r["valid"], r["late"]) == (3, 2, 1)
    assert r["max_lag_seconds"] == 3 * 86400
    assert r["day"] == T0.date()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_valid_and_quarantine_cover_the_landed_feed(spark, data):
    from tests.conftest import data_root
    from hatesift.sources.tables import read_feed

    feed = read_feed(spark, f"{data_root()}/{data}/tweet_feed.parquet")
    scanned = fd.scan_feed_lines(feed)
    non_blank = feed.filter(~fd.is_blank("line")).count()
    assert fd.valid_records(scanned).count() + fd.quarantined_lines(scanned).count() == non_blank
    assert scanned.filter(F.col("corrupt")).count() > 0
