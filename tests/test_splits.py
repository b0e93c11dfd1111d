from hatesift.operators.splits import (
    eligible_split_ids, labelled_split_records, select_split_records,
)


def _lists(spark):
    # Made-up ids: repeats, padding, a leading zero and a null.
    records = spark.createDataFrame(
        [(i, [0, 0, 1]) for i in ["1", "2", "2", "3", "4", "05", None]],
        "id string, labels array<bigint>")
    manifest = spark.createDataFrame([(i,) for i in ["1", "1", "2", "4", "5", "9"]], "id string")
    split = spark.createDataFrame([(i, "train") for i in ["1", "2", "2", "3", "4 ", "5", "9"]]
                                  + [("2", "test")], "id string, split string")
    return records, manifest, split


def test_eligible_ids_keep_manifest_repeats(spark):
    _, manifest, split = _lists(spark)
    got = sorted(r["id"] for r in eligible_split_ids(manifest, split, ["train"]).collect())
    assert got == ["1", "1", "2", "5", "9"]


def test_split_records_exact_match_and_no_multiplication(spark):
    records, manifest, split = _lists(spark)
    got = sorted(r["id"] for r in select_split_records(records, manifest, split, "train").collect())
    assert got == ["1", "2", "2"]
    both = labelled_split_records(records, manifest, split, ["train", "test"])
    pairs = sorted((r["split"], r["id"]) for r in both.collect())
    assert pairs == [("test", "2"), ("test", "2"), ("train", "1"), ("train", "2"), ("train", "2")]


def test_adding_list_lines_never_removes_rows(spark):
    records, manifest, split = _lists(spark)
    before = select_split_records(records, manifest, split, "train").count()
    more = split.unionByName(spark.createDataFrame([("3", "train"), ("1", "train")], split.schema))
    assert select_split_records(records, manifest.union(manifest), more, "train").count() >= before


def test_split_plan_stays_in_the_jvm(spark):
    records, manifest, split = _lists(spark)
    plan = labelled_split_records(records, manifest, split)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
