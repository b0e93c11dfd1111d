import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hatesift.operators import feed as fd
from hatesift.sources.tables import read_feed, read_posts
from hatesift.streaming import feed_stream as fs
from tests.conftest import data_root


def _land(spark, feed, folder, parts=4):
    """Write the feed as ``parts`` single Parquet files in arrival order."""
    ordered = feed.withColumn("_k", F.ntile(parts).over(
        Window.orderBy("arrived_at", "file_name", "line_no")))
    files = []
    for k in range(1, parts + 1):
        out = f"{folder}/batch-{k:03d}"
        ordered.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(out)
        part = next(n for n in os.listdir(out) if n.endswith(".parquet"))
        files.append(f"{out}/{part}")
    return files


def _stream_in_stages(spark, scratch, start, parts=4, data="sf0.01"):
    """Land half the files, run, land the rest, run again, then replay the last batch."""
    feed = read_feed(spark, f"{data_root()}/{data}/tweet_feed.parquet")
    staged = _land(spark, feed, f"{scratch}/staged", parts)
    inbox, target = f"{scratch}/inbox", f"{scratch}/target"
    os.makedirs(inbox)
    for k, path in enumerate(staged):
        os.rename(path, f"{inbox}/landed-{k:03d}.parquet")
        if k in (parts // 2 - 1, parts - 1):
            start(fs.read_feed_stream(spark, inbox, file_glob="*.parquet",
                                      max_files_per_trigger=1), target)
    return feed, target


def _drop_last_commit(target):
    """Forget the last committed batch, as if the job stopped after writing it."""
    for sub in os.listdir(f"{target}/_checkpoints"):
        commits = f"{target}/_checkpoints/{sub}/commits"
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        os.remove(f"{commits}/{last}")
        if os.path.exists(f"{commits}/.{last}.crc"):
            os.remove(f"{commits}/.{last}.crc")


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_stream_upsert_equals_batch_after_restarts_and_replay(spark, scratch, data):
    feed, target = _stream_in_stages(spark, scratch, fs.start_upsert, data=data)
    _drop_last_commit(target)
    fs.start_upsert(fs.read_feed_stream(spark, f"{scratch}/inbox", file_glob="*.parquet"), target)
    posts = read_posts(spark, f"{data_root()}/{data}/tweets.parquet")
    streamed = fs.read_upserted_corpus(spark, posts, target)
    batch = fd.upsert_feed(posts, feed)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert quarantine.exceptAll(fd.quarantined_lines(fd.scan_feed_lines(feed))).count() == 0
    assert quarantine.count() == fd.quarantined_lines(fd.scan_feed_lines(feed)).count()


def test_stream_dedup_keeps_first_arrival(spark, scratch):
    feed, target = _stream_in_stages(spark, scratch, fs.start_dedup)
    got = fs.read_dedup(spark, target)
    lines = feed.filter(~fd.is_blank("line"))
    first = (lines.groupBy("line").agg(
        F.min_by(F.struct("file_name", "line_no", "arrived_at"),
                 F.struct("arrived_at", "file_name", "line_no")).alias("f"),
        F.count(F.lit(1)).alias("copies"))
        .select("f.file_name", "f.line_no", "f.arrived_at", "copies"))
    assert got.count() == first.count()
    assert got.exceptAll(first).count() == 0
    assert got.filter(F.col("copies") > 1).count() > 0


def test_stream_label_counts_follow_replacements(spark, scratch):
    feed, target = _stream_in_stages(spark, scratch,
                                     lambda s, t: fs.start_latest_labels(s, t, False))
    records = fd.valid_records(fd.scan_feed_lines(feed))
    latest = fd.latest_records(records).select("id", "rec.img_url", "rec.labels")
    want = (latest.filter(F.col("img_url").isNotNull()).groupBy("img_url")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(F.size(F.filter("labels", lambda x: x == 0)) < 2).alias("hate_posts")))
    got = fs.read_image_counts(spark, target)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_continuous_upsert_can_stop_and_resume(spark, scratch):
    feed = read_feed(spark, f"{data_root()}/sf0.01/tweet_feed.parquet")
    files = _land(spark, feed, f"{scratch}/staged", 2)
    inbox, target = f"{scratch}/inbox", f"{scratch}/target"
    os.makedirs(inbox)
    os.rename(files[0], f"{inbox}/landed-001.parquet")
    queries = fs.start_upsert(fs.read_feed_stream(spark, inbox, file_glob="*.parquet"),
                              target, every="1 second")
    for q in queries:
        q.processAllAvailable()
        q.stop()
    os.rename(files[1], f"{inbox}/landed-002.parquet")
    for q in fs.start_upsert(fs.read_feed_stream(spark, inbox, file_glob="*.parquet"),
                             target, every="1 second"):
        q.processAllAvailable()
        q.stop()
    posts = read_posts(spark, f"{data_root()}/sf0.01/tweets.parquet")
    streamed = fs.read_upserted_corpus(spark, posts, target)
    assert streamed.exceptAll(fd.upsert_feed(posts, feed)).count() == 0
    assert streamed.count() == fd.upsert_feed(posts, feed).count()


def test_stream_daily_counts_keep_late_records(spark, scratch):
    feed, target = _stream_in_stages(spark, scratch,
                                     lambda s, t: fs.start_latest_labels(s, t, True))
    _drop_last_commit(target)
    fs.start_latest_labels(fs.read_feed_stream(spark, f"{scratch}/inbox", file_glob="*.parquet"),
                           target, True)
    records = (fd.valid_records(fd.scan_feed_lines(feed))
               .filter(F.col("created_at").isNotNull()))
    latest = fd.latest_records(records).select("rec.created_at", "rec.labels")
    want = (latest.groupBy(F.to_date("created_at").alias("day"),
                           F.when(F.size(F.filter("labels", lambda x: x == 0)) >= 2, 0)
                           .otherwise(1).alias("label"))
            .agg(F.count(F.lit(1)).alias("posts")))
    got = fs.read_daily_label_counts(spark, target)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    late = records.filter(F.col("arrived_at") > F.col("created_at") + F.expr("INTERVAL 1 DAY"))
    assert late.count() > 0


def test_stream_scoring_scores_every_valid_line_once(spark, scratch):
    from pyspark.ml import PipelineModel

    from hatesift.plans.classification import fit_text_model

    folder = f"{data_root()}/sf0.01"
    fit_text_model(spark, folder, f"{scratch}/model")
    model = PipelineModel.load(f"{scratch}/model")
    feed, target = _stream_in_stages(spark, scratch,
                                     lambda s, t: fs.start_scoring(s, model, t))
    _drop_last_commit(target)
    fs.start_scoring(fs.read_feed_stream(spark, f"{scratch}/inbox", file_glob="*.parquet"),
                     model, target)
    scores = spark.read.parquet(f"{target}/scores")
    valid = fd.valid_records(fd.scan_feed_lines(feed))
    assert scores.count() == valid.count()
    assert scores.select("file_name", "line_no").distinct().count() == valid.count()
    batch = model.transform(valid).select("file_name", "line_no", "id",
                                          F.col("prediction").cast("double"))
    assert scores.exceptAll(batch).count() == 0


def test_half_written_attempt_is_ignored(spark, scratch):
    """A batch is written twice; the first attempt (its rows are made up) was cut short by a stop."""
    from hatesift.streaming import feed_stream

    out = f"{scratch}/out"
    spark.range(3).write.parquet(f"{out}/batch_id=0/attempt=0")
    feed_stream._epoch_writer(out)(spark.range(10), 0)
    assert feed_stream.read_batches(spark, out).count() == 10


def test_corpus_snapshots_equal_the_batch_merge(spark, scratch):
    posts = read_posts(spark, f"{data_root()}/odd/tweets.parquet")
    tables = []

    def run(stream, target):
        fs.start_upsert(stream, target)
        tables.append(fs.write_corpus_snapshot(spark, posts, target))

    feed, target = _stream_in_stages(spark, scratch, run, data="odd")
    want = fd.upsert_feed(posts, feed)
    assert tables[0].exceptAll(want).count() > 0      # half of the feed had landed
    assert tables[1].exceptAll(want).count() == 0 and tables[1].count() == want.count()
    # a replayed batch changes nothing, and without new batches no table is written
    _drop_last_commit(target)
    run(fs.read_feed_stream(spark, f"{scratch}/inbox", file_glob="*.parquet"), target)
    assert tables[2].inputFiles() == tables[1].inputFiles()
    assert fs.read_upserted_corpus(spark, posts, target).exceptAll(want).count() == 0


def test_daily_versions_last(spark, scratch):
    posts = read_posts(spark, f"{data_root()}/sf0.001/tweets.parquet")
    early = {}

    def run(stream, target):
        fs.start_versions(stream, posts, target)
        if not early:
            early.update({r["version"]: r for r in fs.list_versions(spark, target).collect()})

    feed, target = _stream_in_stages(spark, scratch, run, data="sf0.001")
    versions = fs.list_versions(spark, target).orderBy("version").collect()
    assert versions[0]["posts"] - versions[0]["added"] == posts.select("id").dropna().distinct().count()
    assert all(b["posts"] == a["posts"] + b["added"] for a, b in zip(versions, versions[1:]))
    last_early = max(early)                           # its day may have gone on after the stop
    assert all(v == early[v["version"]] for v in versions if v["version"] < last_early)
    for v in versions[:: max(1, len(versions) // 3)]:
        table = fs.read_version(spark, target, v["version"])
        as_of = fd.snapshot_as_of(posts, feed, f"{v['version']}T23:59:59.999999")
        assert table.count() == as_of.count() == v["posts"] and table.exceptAll(as_of).count() == 0
