"""The pipeline's stages on small invented tables with nulls, repeated rows and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_other_operators import labelled_rows

CLASHING = ("key", "row", "score", "content", "n", "component", "repeats", "cut", "fp")


def say(name, n=60):
    """An invented text of words that no other name has."""
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture
def folder(spark, documents, scratch):
    """Labelled documents, clean ones, copies and benchmark passages, all made up for the test."""
    rows = [(i, text) for i, text, _ in labelled_rows(400)]
    rows += [(1000, say("a")), (1001, say("a")), (None, say("a")), (1002, say("b")), (1002, say("b")),
             (1003, say("c")), (1003, say("d")), (None, say("e")), (None, say("f")), (None, say("f")),
             (1004, say("g") + " " + say("item", 30)), (None, say("h") + " " + say("item", 30)), (1005, None), (1006, "")]
    docs = documents(rows)
    for name in CLASHING:
        docs = docs.withColumn(name, F.lit("x"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, y) for i, _, y in labelled_rows(400)] + [(None, None)], "doc_id long, toxic int"
                          ).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, say("item", 30)), (None, None)], "item_id long, text string"
                          ).write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    toxic = {i for i, _, y in labelled_rows(400) if y}
    kept = corpus_pipeline.drop_toxic(spark, docs, folder).cache()
    assert kept.columns == docs.columns and kept.filter("score != 'x'").count() == 0
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in docs.collect()} - toxic

    single = corpus_pipeline.drop_near_duplicates(spark, docs.filter("doc_id IS NULL OR doc_id >= 1000"), folder)
    want = [(1000, "a0"), (1002, "b0"), (1003, "c0"), (1003, "d0"), (1004, "g0"), (None, "e0"), (None, "f0"), (None, "h0")]
    got = [(r["doc_id"], (r["text"] or "").split(" ")[0]) for r in single.collect()]
    assert single.columns == docs.columns
    assert sorted(got, key=str) == sorted([*want, (1005, "")], key=str)

    clean = corpus_pipeline.drop_contaminated(spark, single, folder)
    assert clean.columns == docs.columns
    assert {r["text"] for r in single.collect()} - {r["text"] for r in clean.collect()} == {
        say(name) + " " + say("item", 30) for name in "gh"}


def test_whole_run(spark, folder):
    assert "TOKENIZER_DIR" in os.environ
    pieces = corpus_pipeline.run(spark, folder)
    toxic = {i for i, _, y in labelled_rows(400) if y}
    assert {r["doc_id"] for r in pieces.collect()} == ({*range(400)} - toxic) | {1000, 1002, 1003, 1005, None}
    sizes = {r["n"] for r in pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()}
    assert all(n == 1024 or n & (n - 1) == 0 for n in sizes)


def test_run_on_empty_tables(spark, folder, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_python_workers_get_few_documents_at_a_time(spark, folder, stage):
    def sizes(batches):
        for batch in batches:
            yield batch.iloc[:1].assign(id=len(batch))

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    try:
        stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
        rows = spark.range(0, 2000, 1, 1).mapInPandas(sizes, "id long")
        assert max(r["id"] for r in rows.collect()) <= 1000
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
