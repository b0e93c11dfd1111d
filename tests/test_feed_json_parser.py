"""Feed parsing and validation against Python's own JSON parser, line by line."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from hatesift.operators import feed as fd
from hatesift.sources.tables import read_feed
from tests.conftest import data_root

STRING_FIELDS = ("img_url", "tweet_url", "tweet_text")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:?00)$")


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def expected_outcome(line: str):
    """(corrupt, id, reason) for a non-blank line, straight from the rules."""
    try:
        obj = json.loads(line)
    except ValueError:
        return True, None, "malformed"
    if not isinstance(obj, dict):
        return True, None, "malformed"
    labels, names = obj.get("labels"), obj.get("labels_str")
    bad = (
        (labels is not None and (not isinstance(labels, list)
                                 or any(v is not None and not _is_int(v) for v in labels)))
        or (names is not None and (not isinstance(names, list)
                                   or any(v is not None and not isinstance(v, str) for v in names)))
        or any(obj.get(f) is not None and not isinstance(obj.get(f), str) for f in STRING_FIELDS)
        or (obj.get("id") is not None and not (isinstance(obj["id"], str) or _is_int(obj["id"])))
        or (obj.get("created_at") is not None
            and not (isinstance(obj["created_at"], str) and ISO.match(obj["created_at"]))))
    if bad:
        return True, None, "malformed"
    pid = obj.get("id")
    pid = str(pid) if pid is not None else None
    if pid is None:
        return False, None, "missing_id"
    if obj.get("tweet_text") is None:
        return False, pid, "missing_text"
    if not (isinstance(labels, list) and len(labels) == 3
            and all(_is_int(v) and 0 <= v <= 5 for v in labels)):
        return False, pid, "bad_votes"
    return False, pid, None


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_scan_and_quarantine_match_python_json(spark, data):
    path = os.path.join(data_root(), data, "tweet_feed.parquet")
    want = {}
    for r in pq.read_table(path).to_pylist():
        if r["line"] is None or not r["line"].strip():
            continue
        want[(r["file_name"], r["line_no"])] = expected_outcome(r["line"])
    scanned = fd.scan_feed_lines(read_feed(spark, path))
    got_scan = {(r["file_name"], r["line_no"]): (r["corrupt"], r["id"]) for r in scanned.collect()}
    assert got_scan == {k: v[:2] for k, v in want.items()}
    got_reason = {(r["file_name"], r["line_no"]): r["reason"]
                  for r in fd.quarantined_lines(scanned).collect()}
    assert got_reason == {k: v[2] for k, v in want.items() if v[2] is not None}


# Made up for the test: each line breaks one rule of the feed format.
BROKEN_LINES = [
    '{"id":"1","tweet_text":5}', '{"id":"1","tweet_text":{"a":1}}', '{"id":true}', '{"id":"1","img_url":false}',
    '{"id":"1","labels_str":[1,2]}', "{'id':'1'}", '{"id":"1","created_at":"2018-13-45T99:00:00Z"}',
    '{"id":"1"}],[{"q":1}', '{"id":"1"},0],{}', '{"id":"1"} x', '{"id":"1"},{"id":"2"}', '["1"]', '{"id":"1","id":"2"}',
    '{"id":"1","labels":[0,"1",2]}', '{"id":"1","labels":[0,1.5,2]}',
]
SOUND_LINES = {
    '{"id":12,"labels":[0,null,1],"labels_str":[],"unknown":{"a":[1]}}': "12",
    ' {"id":"a","labels":[],"created_at":"2018-01-02T03:04:05Z"} ': "a",
    '{"id":null,"labels":null}': None, "{}": None,
    '{"id":"b","x":1,"x":2}': "b", '{"id":"c","x":{"y":1,"y":[2]}}': "c",
    '{"id":' + "1234567890" * 5 + "}": "1234567890" * 5, '{"id":-7}': "-7", '{"id":1.0}': "1.0",
}


def test_lines_that_break_one_rule_are_malformed(spark):
    lines = [*BROKEN_LINES, *SOUND_LINES, "", " \t", "  "]
    feed = spark.createDataFrame([("f", i, None, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no long, arrived_at timestamp, line string")
    got = {r["line"]: (r["corrupt"], r["id"]) for r in fd.scan_feed_lines(feed).collect()}
    assert got == {**{line: (True, None) for line in BROKEN_LINES},
                   **{line: (False, i) for line, i in SOUND_LINES.items()}}
