"""The streaming jobs on a feed table that is a folder of files, as Spark writes tables. All posts are made up for the tests."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from hatesift import schemas
from hatesift.plans import stream_jobs
from tests.test_pile_ups import as_feed, made_up_feed


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    """The same tables twice: the feed as one file, and as a folder of files."""
    posts = [(f"p{n}", None, [n % 2, n % 2, 0], f"https://t.example/a/status/{n}", "x good" if n % 2 else "y bad", None,
              dt.datetime(2019, 1, 1)) for n in range(20)]
    tables = {
        "tweets": spark.createDataFrame(posts, schemas.POST_SCHEMA),
        "manifest": spark.createDataFrame([(p[0],) for p in posts], schemas.ID_LIST_SCHEMA),
        "split_ids": spark.createDataFrame([(p[0], "train") for p in posts], schemas.SPLIT_IDS_SCHEMA),
    }
    feed = as_feed(spark, made_up_feed(3))
    folders = [str(tmp_path_factory.mktemp(name)) for name in ("file", "folder")]
    for folder in folders:
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}.parquet")
    pq.write_table(feed.toArrow(), f"{folders[0]}/tweet_feed.parquet")
    feed.repartition(3).write.parquet(f"{folders[1]}/tweet_feed.parquet")
    return folders


@pytest.fixture
def few_partitions(spark):
    """Streams keep state per partition, which takes time and is not needed for a few rows."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("job", [
    "publish_corpus_versions",
    "stream_dedup_feed",
    "stream_hate_alerts",
    "stream_daily_label_counts",
    "stream_image_counts",
    "stream_upsert_feed",
    "stream_score_feed",
])
def test_feed_may_be_a_folder_of_files(spark, layouts, few_partitions, job):
    file, folder = (getattr(stream_jobs, job)(spark, data_dir) for data_dir in layouts)
    assert sorted(map(str, folder.collect())) == sorted(map(str, file.collect()))
    assert job == "stream_image_counts" or not folder.isEmpty()  # these posts have no images
