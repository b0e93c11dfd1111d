"""The landed feed as a stream: parse, validate, quarantine, upsert and score.

Each job reads landed feed rows (file_name, line_no, arrived_at, line) from a
folder of Parquet files as they appear, and records its progress in a
checkpoint folder, so it can stop and resume at any point.

Exactly-once output comes from two mechanisms:

* stateless outputs (quarantine, scores) use the Parquet file sink, whose
  commit log never exposes a batch twice;
* stateful outputs run a streaming aggregation per key in update mode and
  write each micro-batch's changed keys with ``foreachBatch`` into the folder
  ``batch_id=<epoch>/attempt=<unique id>``. A batch replayed after a stop
  (written but not yet committed) holds the same rows, and readers take one
  attempt per batch, so it is applied once and nothing is ever deleted.

Reading a stateful output resolves the newest emitted row per key, the
merge-on-read view of the table. Snapshots of the merged corpus keep such reads
short: they are written now and then, and only newer batches are merged. Latest-record logic is the same ``max_by``
aggregation as the batch jobs, so a stream over the whole feed ends with the
batch result, in whatever micro-batches it arrived. Records are never dropped
for lateness: the per-id state is what makes late replacements count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hatesift import schemas
from hatesift.functions.labels import majority_label
from hatesift.functions.time import utc_day
from hatesift.operators import feed as fd
from hatesift.operators import pile_ups as pu
from hatesift.sources.tables import read_if_written

BATCH_COL = "batch_id"
ATTEMPT_COL = "attempt"
# Beside a stream's output: the attempts whose files were all written.
COMPLETE_SUFFIX = "-complete"


def read_feed_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed rows from Parquet files appearing under ``source_dir``."""
    reader = spark.readStream.schema(schemas.FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _epoch_writer(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.parquet(f"{path}/{BATCH_COL}={epoch_id}/{ATTEMPT_COL}={attempt}")
        (batch.sparkSession.createDataFrame([(epoch_id, attempt)], f"{BATCH_COL} long, {ATTEMPT_COL} string")
         .coalesce(1).write.mode("append").parquet(path + COMPLETE_SUFFIX))
    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by ``foreachBatch``: one complete attempt per micro-batch.

    An attempt cut short by a stop is never recorded as complete, so its files are ignored.
    """
    rows = spark.read.parquet(path)
    first = spark.read.parquet(path + COMPLETE_SUFFIX).groupBy(BATCH_COL).agg(F.min(ATTEMPT_COL).alias(ATTEMPT_COL))
    return rows.join(first, [BATCH_COL, ATTEMPT_COL], "left_semi").drop(ATTEMPT_COL)


def _run(writer, every: str | None, path: str | None = None):
    """Start a stream; without ``every`` process what is available and wait for it.

    With ``every`` (a processing-time interval such as "1 minute") the query
    keeps running and is returned, to be stopped and restarted at will.
    """
    if every:
        return writer.trigger(processingTime=every).start(path)
    query = writer.trigger(availableNow=True).start(path)
    query.awaitTermination()
    return query


def run_keyed_updates(updates: DataFrame, output: str, checkpoint: str,
                      every: str | None = None):
    """Run a keyed streaming aggregation, writing each micro-batch's changed keys."""
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(_epoch_writer(output))
              .option("checkpointLocation", checkpoint))
    return _run(writer, every)


def run_append(rows: DataFrame, output: str, checkpoint: str, every: str | None = None, partition_by: tuple = ()):
    """Run a stateless stream into an exactly-once Parquet file sink."""
    writer = (rows.writeStream.outputMode("append").format("parquet").partitionBy(*partition_by)
              .option("checkpointLocation", checkpoint))
    return _run(writer, every, output)


def newest_per_key(spark: SparkSession, path: str, key: list, order: list, after: int = -1) -> DataFrame:
    """The newest emitted row per key across the micro-batches later than ``after``."""
    rows = read_batches(spark, path).filter(F.col(BATCH_COL) > after)
    payload = [c for c in rows.columns if c not in key and c != BATCH_COL]
    ordering = F.struct(*[F.col(c) for c in order], F.col(BATCH_COL))
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*payload), ordering).alias("r"))
    return newest.select(*key, *[F.col(f"r.{c}").alias(c) for c in payload])


# --- upsert ---------------------------------------------------------------------

def start_upsert(stream: DataFrame, target: str, every: str | None = None) -> list:
    """Quarantine bad lines and keep the latest valid record per id, under ``target``."""
    scanned = fd.scan_feed_lines(stream)
    return [run_append(fd.quarantined_lines(scanned), f"{target}/quarantine",
                       f"{target}/_checkpoints/quarantine", every),
            run_keyed_updates(fd.latest_records(fd.valid_records(scanned)), f"{target}/latest",
                              f"{target}/_checkpoints/latest", every)]


SNAPSHOTS = f"{BATCH_COL} long, folder string"


def _newest_snapshot(spark: SparkSession, path: str):
    """(last batch, folder) of the newest complete table under ``path``, or None."""
    return read_if_written(spark, path + COMPLETE_SUFFIX, SNAPSHOTS).orderBy(F.desc(BATCH_COL), "folder").first()


def _write_snapshot(table: DataFrame, path: str, last_batch: int) -> DataFrame:
    """Write a table to a new folder under ``path``; it counts once it is complete."""
    spark, folder = table.sparkSession, uuid.uuid4().hex
    table.write.parquet(f"{path}/{folder}")
    (spark.createDataFrame([(last_batch, folder)], SNAPSHOTS)
     .coalesce(1).write.mode("append").parquet(path + COMPLETE_SUFFIX))
    return spark.read.parquet(f"{path}/{folder}")


def read_upserted_corpus(spark: SparkSession, posts: DataFrame, target: str) -> DataFrame:
    """The corpus with the latest streamed record of every id.

    It is the newest snapshot with the batches written since; without a
    snapshot, ``posts`` with all batches.
    """
    snapshot = _newest_snapshot(spark, f"{target}/corpus")
    corpus = spark.read.parquet(f"{target}/corpus/{snapshot['folder']}") if snapshot else fd.as_corpus(posts)
    after = snapshot[BATCH_COL] if snapshot else -1
    return fd.apply_latest(corpus, newest_per_key(spark, f"{target}/latest", ["id"], ["updated_at"], after))


def write_corpus_snapshot(spark: SparkSession, posts: DataFrame, target: str) -> DataFrame:
    """Write the corpus as it stands to a new table under ``target`` and return it.

    Later reads and snapshots start from it and open only newer batches. A
    snapshot counts once it is complete; one cut short by a stop is ignored.
    Batches that end while it is written are left to the next one. Without new
    batches the last snapshot is returned.
    """
    last = spark.read.parquet(f"{target}/latest{COMPLETE_SUFFIX}").agg(F.max(BATCH_COL)).first()[0]
    snapshot = _newest_snapshot(spark, f"{target}/corpus")
    if snapshot and snapshot[BATCH_COL] >= last:
        return spark.read.parquet(f"{target}/corpus/{snapshot['folder']}")
    return _write_snapshot(read_upserted_corpus(spark, posts, target), f"{target}/corpus", last)


# --- daily versions ---------------------------------------------------------------

def start_versions(stream: DataFrame, posts: DataFrame, target: str, every: str | None = None):
    """Add the feed's valid records to a corpus with one lasting version per UTC day of arrival.

    The posts that the corpus starts with are stored on the first start. Records
    are stored by day and never rewritten, so later days leave earlier versions
    as they are.
    """
    if _newest_snapshot(stream.sparkSession, f"{target}/first") is None:
        _write_snapshot(posts.filter(F.col("id").isNotNull()), f"{target}/first", 0)
    records = fd.valid_records(fd.scan_feed_lines(stream)).withColumn("version", utc_day("arrived_at"))
    return run_append(records, f"{target}/records", f"{target}/_checkpoints/records", every, ("version",))


def _first_posts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/first/{_newest_snapshot(spark, f'{target}/first')['folder']}")


def read_version(spark: SparkSession, target: str, day) -> DataFrame:
    """The corpus at the end of a UTC day; only the records of that day and earlier ones are opened."""
    records = spark.read.parquet(f"{target}/records").filter(F.col("version") <= F.lit(day).cast("date"))
    return fd.merge_latest(_first_posts(spark, target), fd.latest_records(records))


def list_versions(spark: SparkSession, target: str) -> DataFrame:
    """(version, posts, added, replaced): per day the ids in the corpus, and how many were new or replaced."""
    first = _first_posts(spark, target).select("id").distinct()
    days = spark.read.parquet(f"{target}/records").select("id", "version").distinct()
    new = (days.groupBy("id").agg(F.min("version").alias("version")).join(first, "id", "left_anti")
           .groupBy("version").agg(F.count(F.lit(1)).alias("added")))
    counted = days.groupBy("version").agg(F.count(F.lit(1)).alias("ids")).join(new, "version", "left").fillna(0, ["added"])
    # one row per day, so one task can add them up
    so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select("version", (F.lit(first.count()) + F.sum("added").over(so_far)).alias("posts"), "added",
                          (F.col("ids") - F.col("added")).alias("replaced"))


# --- dedup ----------------------------------------------------------------------

def start_dedup(stream: DataFrame, target: str, every: str | None = None):
    """First arrival and arrival count of every distinct non-blank line."""
    lines = stream.filter(~fd.is_blank("line"))
    first = F.min_by(F.struct("file_name", "line_no", "arrived_at"),
                     F.struct("arrived_at", "file_name", "line_no"))
    updates = lines.groupBy("line").agg(first.alias("first"),
                                        F.count(F.lit(1)).alias("copies"))
    return run_keyed_updates(updates, f"{target}/lines", f"{target}/_checkpoints/lines", every)


def read_dedup(spark: SparkSession, target: str) -> DataFrame:
    """First arrival (file, line, time) and copies of every distinct line seen by the stream."""
    newest = newest_per_key(spark, f"{target}/lines", ["line"], ["copies"])
    return newest.select("first.file_name", "first.line_no", "first.arrived_at", "copies")


# --- per-id label state: daily counts and image counts ------------------------------

def start_latest_labels(stream: DataFrame, target: str, require_created_at: bool,
                        every: str | None = None):
    """Per id, the day, image and label of its latest valid record."""
    records = fd.valid_records(fd.scan_feed_lines(stream))
    if require_created_at:
        records = records.filter(F.col("created_at").isNotNull())
    key = F.struct("arrived_at", "file_name", "line_no")
    updates = records.groupBy("id").agg(
        F.max_by(F.struct(utc_day("created_at").alias("day"), F.col("img_url"),
                          majority_label("labels").alias("label")), key).alias("rec"),
        F.max(key).alias("arrival"))
    return run_keyed_updates(updates, f"{target}/ids", f"{target}/_checkpoints/ids", every)


def _latest_labels(spark: SparkSession, target: str) -> DataFrame:
    newest = newest_per_key(spark, f"{target}/ids", ["id"], ["arrival"])
    return newest.select("id", "rec.day", "rec.img_url", "rec.label")


def read_daily_label_counts(spark: SparkSession, target: str) -> DataFrame:
    """Ids per UTC day of writing and label, from the streamed per-id state."""
    return (_latest_labels(spark, target).groupBy("day", "label")
            .agg(F.count(F.lit(1)).alias("posts")))


def read_image_counts(spark: SparkSession, target: str) -> DataFrame:
    """Posts and hate posts per image, from the streamed per-id state."""
    return (_latest_labels(spark, target).filter(F.col("img_url").isNotNull())
            .groupBy("img_url")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(F.col("label") == 1).alias("hate_posts")))


# --- scoring --------------------------------------------------------------------

def start_scoring(stream: DataFrame, model, target: str, every: str | None = None):
    """Score every valid record with a fitted text pipeline, once."""
    records = fd.valid_records(fd.scan_feed_lines(stream))
    scored = model.transform(records).select(
        "file_name", "line_no", "id", F.col("prediction").cast("double"))
    return run_append(scored, f"{target}/scores", f"{target}/_checkpoints/scores", every)


# --- alerts -----------------------------------------------------------------------

def start_alerts(stream: DataFrame, target: str, every: str | None = None):
    """Alert to accounts whose hate posts pile up, in the micro-batch that brings the third post.

    Each batch is stored and compared with what is near it in time. A pile-up is
    alerted to if there was none without the batch, so it is alerted to once,
    however it grows. Three gaps around the batch hold every post that decides this.
    """
    posts, alerts = f"{target}/posts", f"{target}/alerts"

    def write(batch: DataFrame, epoch_id: int) -> None:
        _epoch_writer(posts)(batch, epoch_id)
        stored = read_batches(batch.sparkSession, posts).filter(F.col(BATCH_COL) <= epoch_id)
        new = stored.filter(F.col(BATCH_COL) == epoch_id)
        start, end = new.agg(F.coalesce(F.min("at"), F.lit(0)), F.coalesce(F.max("at"), F.lit(0))).first()
        near = (stored.filter(F.col("at").between(start - 3 * pu.GAP, end + 3 * pu.GAP))
                .join(new.select("account").distinct(), "account", "left_semi"))
        known = pu.pile_ups(near.filter(F.col(BATCH_COL) < epoch_id)).select(
            F.col("account").alias("known_account"), F.col("first_post").alias("known_post"))
        grown = F.expr("account = known_account AND known_post BETWEEN first_post AND last_post")
        _epoch_writer(alerts)(pu.pile_ups(near).join(known, grown, "left_anti"), epoch_id)

    writer = (pu.account_posts(fd.valid_records(fd.scan_feed_lines(stream))).writeStream
              .foreachBatch(write).option("checkpointLocation", f"{target}/_checkpoints/posts"))
    return _run(writer, every)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts as they were sent: each pile-up as it stood in the batch that completed it."""
    return read_batches(spark, f"{target}/alerts")


def read_pile_ups(spark: SparkSession, target: str) -> DataFrame:
    """All pile-ups as they stand now, late posts included."""
    return pu.pile_ups(read_batches(spark, f"{target}/posts"))
