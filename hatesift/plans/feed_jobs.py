"""Batch jobs over the landed feed and the corpus file layout."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatesift.functions.time import instant
from hatesift.operators import feed as fd
from hatesift.plans.common import load_inputs, write_table
from hatesift.session import new_run_dir
from hatesift.sources import files

DEFAULT_SNAPSHOT_INSTANT = dt.datetime(2019, 7, 1, 0, 0, 0)


def scan_feed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank landed line parsed with the post schema, corrupt lines flagged."""
    scanned = fd.scan_feed_lines(load_inputs(spark, data_dir).feed)
    return scanned.select("file_name", "line_no", "corrupt", *fd.POST_COLUMNS)


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot become records, written to a quarantine table."""
    scanned = fd.scan_feed_lines(load_inputs(spark, data_dir).feed)
    return write_table(fd.quarantined_lines(scanned),
                       f"{new_run_dir(spark, 'quarantine')}/quarantine")


def validated_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that pass validation, as typed records with their position."""
    return fd.valid_records(fd.scan_feed_lines(load_inputs(spark, data_dir).feed))


def upsert_into_table(spark: SparkSession, data_dir: str, target: str,
                      arrived_by=None) -> DataFrame:
    """Quarantine bad lines and write the merged corpus under ``target``.

    The merge is a pure function of the corpus and the feed (a corpus id with
    several versions keeps its greatest row), so re-running with the same
    inputs writes the same rows. ``target`` must not exist yet.
    """
    src = load_inputs(spark, data_dir)
    feed = src.feed
    if arrived_by is not None:
        feed = feed.filter(F.col("arrived_at") <= instant(arrived_by))
    # Both outputs come from the same parsed lines: parse once, keep them for the two writes.
    scanned = fd.scan_feed_lines(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(fd.quarantined_lines(scanned), f"{target}/quarantine")
        merged = fd.merge_latest(src.posts, fd.latest_records(fd.valid_records(scanned)))
        return write_table(merged, f"{target}/corpus")
    finally:
        scanned.unpersist()


def upsert_feed_into_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus merged with the latest valid feed record per id, written with its quarantine."""
    return upsert_into_table(spark, data_dir, new_run_dir(spark, "upsert"))


def corpus_snapshot_as_of(spark: SparkSession, data_dir: str,
                          instant=DEFAULT_SNAPSHOT_INSTANT) -> DataFrame:
    """The merged corpus as it stood at ``instant`` (UTC): later arrivals ignored."""
    src = load_inputs(spark, data_dir)
    return fd.snapshot_as_of(src.posts, src.feed, instant)


def label_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose latest feed record brings a binary label none of their corpus rows had."""
    src = load_inputs(spark, data_dir)
    return fd.label_change_audit(src.posts, src.feed)


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, blank, corrupt and valid counts and the arrival window."""
    return fd.feed_file_summary(load_inputs(spark, data_dir).feed)


def feed_arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: lines, valid records, late records and the largest lag."""
    return fd.feed_arrival_lag_report(load_inputs(spark, data_dir).feed)


def export_corpus_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posts, manifest and split lists in the corpus file layout; lines per file."""
    src = load_inputs(spark, data_dir)
    paths = files.write_corpus_layout(src.posts, src.manifest, src.split_ids,
                                      new_run_dir(spark, "corpus_layout"))
    return files.count_layout_lines(spark, paths)


# --- the results stated in SQL (DuckDB) -----------------------------------------
# What the feed reports return, restated over views named after the tables.
# A line is corrupt when DuckDB's JSON parser rejects it, when it is not an
# object, when a present field has the wrong JSON type, or when created_at is
# not ISO-8601 UTC text.

_INT_TYPES = "'BIGINT', 'UBIGINT'"


def _typed(field: str, types: str) -> str:
    return f"coalesce(json_type(line, '$.{field}') IN ({types}, 'NULL'), true)"


def _array_of(field: str, types: str) -> str:
    return (f"coalesce(json_type(line, '$.{field}') = 'NULL', true) OR "
            f"(json_type(line, '$.{field}') = 'ARRAY' AND len(list_filter("
            f"json_extract(line, '$.{field}[*]'), lambda e: json_type(e) NOT IN ({types}, 'NULL'))) = 0)")


PARSED_FEED_SQL = f"""
SELECT file_name, line_no, arrived_at, line, corrupt,
       CASE WHEN NOT corrupt THEN json_extract_string(line, '$.id') END AS id,
       CASE WHEN NOT corrupt THEN json_extract_string(line, '$.img_url') END AS img_url,
       CASE WHEN NOT corrupt THEN CAST(json_extract(line, '$.labels') AS BIGINT[]) END AS labels,
       CASE WHEN NOT corrupt THEN json_extract_string(line, '$.tweet_url') END AS tweet_url,
       CASE WHEN NOT corrupt THEN json_extract_string(line, '$.tweet_text') END AS tweet_text,
       CASE WHEN NOT corrupt THEN CAST(json_extract(line, '$.labels_str') AS VARCHAR[]) END
         AS labels_str,
       CASE WHEN NOT corrupt THEN CAST(json_extract_string(line, '$.created_at') AS TIMESTAMPTZ)
         END AS created_at
FROM (
  SELECT *, NOT CASE WHEN coalesce(json_valid(line), false) THEN (
    json_type(line) = 'OBJECT'
    AND {_typed('id', "'VARCHAR', 'BIGINT', 'UBIGINT'")}
    AND {_typed('img_url', "'VARCHAR'")} AND {_typed('tweet_url', "'VARCHAR'")}
    AND {_typed('tweet_text', "'VARCHAR'")}
    AND ({_array_of('labels', _INT_TYPES)}) AND ({_array_of('labels_str', "'VARCHAR'")})
    AND (coalesce(json_type(line, '$.created_at') = 'NULL', true)
         OR (json_type(line, '$.created_at') = 'VARCHAR' AND regexp_matches(
             json_extract_string(line, '$.created_at'),
             '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]00:?00)$')))
  ) ELSE false END AS corrupt
  FROM tweet_feed WHERE NOT regexp_matches(line, '^\\s*$'))"""

_REASON = """CASE WHEN corrupt THEN 'malformed' WHEN id IS NULL THEN 'missing_id'
  WHEN tweet_text IS NULL THEN 'missing_text'
  WHEN labels IS NULL OR len(labels) <> 3
       OR len(list_filter(labels, lambda v: v IS NULL OR v < 0 OR v > 5)) > 0 THEN 'bad_votes'
  END"""

CLASSIFIED_FEED_SQL = f"SELECT *, {_REASON} AS reason FROM ({PARSED_FEED_SQL})"

SCAN_FEED_JSON_SQL = f"""
SELECT file_name, line_no, corrupt, id, img_url, labels, tweet_url, tweet_text, labels_str,
       created_at FROM ({PARSED_FEED_SQL})"""

QUARANTINE_FEED_LINES_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NOT NULL"""

VALIDATED_FEED_RECORDS_SQL = f"""
SELECT file_name, line_no, arrived_at, id, img_url, labels, tweet_url, tweet_text, labels_str,
       created_at FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL"""

FEED_FILE_SUMMARY_SQL = f"""
SELECT f.file_name, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(f.line, '^\\s*$')) AS blank,
       count(*) FILTER (WHERE c.corrupt) AS corrupt,
       count(*) FILTER (WHERE c.reason IS NULL AND c.line_no IS NOT NULL) AS valid,
       min(f.arrived_at) AS first_arrival, max(f.arrived_at) AS last_arrival
FROM tweet_feed f LEFT JOIN ({CLASSIFIED_FEED_SQL}) c
  ON c.file_name = f.file_name AND c.line_no = f.line_no
GROUP BY f.file_name"""

FEED_ARRIVAL_LAG_REPORT_SQL = f"""
WITH v AS (SELECT arrived_at, created_at FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL),
lines AS (SELECT CAST(arrived_at AS DATE) AS day, count(*) AS lines FROM tweet_feed GROUP BY 1),
valid AS (
  SELECT CAST(arrived_at AS DATE) AS day, count(*) AS valid,
         count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(created_at) > 86400000000) AS late,
         CAST(floor(max(epoch_us(arrived_at) - epoch_us(created_at)) / 1000000) AS BIGINT)
           AS max_lag_seconds
  FROM v GROUP BY 1)
SELECT l.day, l.lines, coalesce(v.valid, 0) AS valid, coalesce(v.late, 0) AS late,
       v.max_lag_seconds
FROM lines l LEFT JOIN valid v USING (day)"""

LATEST_FEED_RECORDS_SQL = f"""
SELECT id, arg_max({{'labels': labels, 'img_url': img_url, 'created_at': created_at,
                     'arrived_at': arrived_at}}, (arrived_at, file_name, line_no)) AS r
FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL GROUP BY id"""

LABEL_CHANGE_AUDIT_SQL = f"""
WITH old AS (
  SELECT id, list_sort(list_distinct(list(
    CASE WHEN labels IS NULL THEN NULL
         WHEN len(list_filter(labels, lambda x: x = 0)) >= 2 THEN 0 ELSE 1 END))) AS old_labels
  FROM tweets WHERE id IS NOT NULL GROUP BY id),
new AS (
  SELECT id, CASE WHEN len(list_filter(r.labels, lambda x: x = 0)) >= 2 THEN 0 ELSE 1 END
           AS new_label, r.arrived_at AS changed_at
  FROM ({LATEST_FEED_RECORDS_SQL}))
SELECT o.id, CAST(o.old_labels AS INTEGER[]) AS old_labels, n.new_label, n.changed_at
FROM old o JOIN new n USING (id)
WHERE NOT list_contains(o.old_labels, n.new_label)"""

EXPORT_CORPUS_LAYOUT_SQL = """
SELECT 'info_texts.json' AS file, count(*) AS lines FROM tweets
UNION ALL SELECT 'texts_list.txt', count(*) FROM manifest
UNION ALL SELECT 'splits/' || v.s || '.txt', (SELECT count(*) FROM split_ids WHERE split = v.s)
FROM (VALUES ('train'), ('val'), ('test')) v(s)"""
