"""Streaming jobs over the landed feed table, each run to the end of the available input.

Each job streams the ``tweet_feed`` Parquet table of a data folder into a
fresh run folder and returns the resulting table. The same functions in
``hatesift.streaming.feed_stream`` run continuously against a landing folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from hatesift.plans.classification import (
    NAIVE_BAYES_MODEL_SQL, fit_text_model, token_buckets_sql,
)
from hatesift.plans.feed_jobs import CLASSIFIED_FEED_SQL
from hatesift.plans.common import load_inputs
from hatesift.session import new_run_dir
from hatesift.sources.tables import DataPaths
from hatesift.streaming import feed_stream as fs


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # Streams take folders or patterns; as a pattern, the table may be one file or a folder of files.
    folder, name = DataPaths(data_dir).feed.rsplit("/", 1)
    return fs.read_feed_stream(spark, f"{folder}/{{{name}}}")


def stream_upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the corpus (quarantine plus latest record per id) and write the corpus table."""
    target = new_run_dir(spark, "stream_upsert")
    fs.start_upsert(_feed(spark, data_dir), target)
    return fs.write_corpus_snapshot(spark, load_inputs(spark, data_dir).posts, target)


def publish_corpus_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a corpus that keeps one version per arrival day, and list the versions."""
    target = new_run_dir(spark, "corpus_versions")
    fs.start_versions(_feed(spark, data_dir), load_inputs(spark, data_dir).posts, target)
    return fs.list_versions(spark, target)


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, keeping the first arrival and arrival count of every distinct line."""
    target = new_run_dir(spark, "stream_dedup")
    fs.start_dedup(_feed(spark, data_dir), target)
    return fs.read_dedup(spark, target)


def stream_daily_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and count ids per UTC day of writing and label, latest record winning."""
    target = new_run_dir(spark, "stream_daily_counts")
    fs.start_latest_labels(_feed(spark, data_dir), target, require_created_at=True)
    return fs.read_daily_label_counts(spark, target)


def stream_image_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and count posts and hate posts per image, latest record per id winning."""
    target = new_run_dir(spark, "stream_image_counts")
    fs.start_latest_labels(_feed(spark, data_dir), target, require_created_at=False)
    return fs.read_image_counts(spark, target)


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed feed records with the saved naive Bayes text model."""
    target = new_run_dir(spark, "stream_score")
    fit_text_model(spark, data_dir, f"{target}/model")
    model = PipelineModel.load(f"{target}/model")
    fs.start_scoring(_feed(spark, data_dir), model, target)
    return spark.read.parquet(f"{target}/scores")


def stream_hate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, alerting to accounts whose hate posts pile up within days, and list the pile-ups."""
    target = new_run_dir(spark, "stream_hate_alerts")
    fs.start_alerts(_feed(spark, data_dir), target)
    return fs.read_pile_ups(spark, target)


# --- the results stated in SQL (DuckDB) -----------------------------------------
# A stream over the whole feed ends with the batch result; these constants
# state that result over views named after the tables.

_LABEL_OF = ("CASE WHEN len(list_filter({v}, lambda x: x = 0)) >= 2 THEN 0 ELSE 1 END")
_ORDER = "(arrived_at, file_name, line_no)"

STREAM_DEDUP_FEED_SQL = f"""
SELECT arg_min(file_name, {_ORDER}) AS file_name, arg_min(line_no, {_ORDER}) AS line_no,
       min(arrived_at) AS arrived_at, count(*) AS copies
FROM tweet_feed WHERE NOT regexp_matches(line, '^\\s*$') GROUP BY line"""

STREAM_DAILY_LABEL_COUNTS_SQL = f"""
WITH latest AS (
  SELECT id, arg_max({{'day': CAST(created_at AS DATE), 'labels': labels}}, {_ORDER}) AS r
  FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL AND created_at IS NOT NULL GROUP BY id)
SELECT r.day AS day, {_LABEL_OF.format(v='r.labels')} AS label, count(*) AS posts
FROM latest GROUP BY ALL"""

STREAM_IMAGE_COUNTS_SQL = f"""
WITH latest AS (
  SELECT id, arg_max({{'img_url': img_url, 'labels': labels}}, {_ORDER}) AS r
  FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL GROUP BY id)
SELECT r.img_url AS img_url, count(*) AS posts,
       count(*) FILTER (WHERE {_LABEL_OF.format(v='r.labels')} = 1) AS hate_posts
FROM latest WHERE r.img_url IS NOT NULL GROUP BY 1"""

STREAM_SCORE_FEED_SQL = f"""
WITH {NAIVE_BAYES_MODEL_SQL},
feed AS (SELECT file_name, line_no, id, tweet_text FROM ({CLASSIFIED_FEED_SQL})
         WHERE reason IS NULL),
feed_buckets AS ({token_buckets_sql('feed')}),
feed_cells AS (
  SELECT f.file_name, f.line_no, b.bucket, count(*) AS cnt
  FROM (SELECT file_name, line_no, unnest(regexp_extract_all(
          lower(coalesce(tweet_text, '')), '[a-z0-9_]+')) AS t FROM feed) f
  JOIN feed_buckets b USING (t) GROUP BY ALL),
feed_scores AS (
  SELECT c.file_name, c.line_no, p.label, sum(c.cnt * i.w * p.log_likelihood) AS dot
  FROM feed_cells c JOIN idf i USING (bucket) JOIN params p USING (bucket) GROUP BY ALL),
priors AS (SELECT DISTINCT label, log_prior FROM params)
SELECT f.file_name, f.line_no, f.id,
       CASE WHEN (SELECT log_prior FROM priors WHERE label = 1) + coalesce(s1.dot, 0)
               > (SELECT log_prior FROM priors WHERE label = 0) + coalesce(s0.dot, 0)
            THEN 1.0 ELSE 0.0 END AS prediction
FROM feed f
LEFT JOIN feed_scores s0 ON s0.file_name = f.file_name AND s0.line_no = f.line_no AND s0.label = 0
LEFT JOIN feed_scores s1 ON s1.file_name = f.file_name AND s1.line_no = f.line_no AND s1.label = 1"""

STREAM_HATE_ALERTS_SQL = f"""
WITH firsts AS (
  SELECT id, created_at, arg_min({{'account': account, 'arrived_at': arrived_at, 'labels': labels}}, {_ORDER}) AS p
  FROM (SELECT *, regexp_extract(tweet_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)', 1) AS account
        FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL)
  WHERE account <> '' AND arrived_at <= created_at + INTERVAL 31 DAY GROUP BY ALL),
hate AS (
  SELECT id, created_at, p.account AS account, p.arrived_at AS arrived_at,
         row_number() OVER (PARTITION BY p.account ORDER BY created_at, id) AS n,
         lag(created_at) OVER (PARTITION BY p.account ORDER BY created_at, id) AS previous
  FROM firsts WHERE {_LABEL_OF.format(v='p.labels')} = 1),
runs AS (
  SELECT *, count(*) FILTER (WHERE previous IS NULL OR created_at > previous + INTERVAL 7 DAY)
            OVER (PARTITION BY account ORDER BY n) AS run FROM hate),
alerts AS (
  SELECT b.account, b.run, min(greatest(a.arrived_at, b.arrived_at, c.arrived_at)) AS alerted_at
  FROM runs b JOIN runs a ON a.account = b.account AND a.n < b.n AND b.created_at <= a.created_at + INTERVAL 7 DAY
  JOIN runs c ON c.account = b.account AND c.n > b.n AND c.created_at <= b.created_at + INTERVAL 7 DAY GROUP BY ALL)
SELECT account, min(created_at) AS first_post, max(created_at) AS last_post, count(*) AS posts,
       any_value(alerted_at) AS alerted_at
FROM runs JOIN alerts USING (account, run) GROUP BY account, run"""
