"""Naive Bayes from sums per hash bucket, for jobs that need many models of nearly the same rows.

The model of ``classify_tweets_naive_bayes`` depends on its training rows only
through a few sums: rows per class, and per bucket the tokens of each class and
the rows that have any. Leaving rows out, or adding a month, changes these sums,
so a new model costs a subtraction or an addition instead of a fit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hatesift.operators import features as fx
from hatesift.session import new_run_dir

SMOOTHING = 1.0


def bucket_cells(rows: DataFrame, keep: list) -> DataFrame:
    """(keep..., bucket, tokens_0, tokens_1, docs) per row and bucket hit; ``keep`` must not hold ``label``."""
    cells = fx.explode_vector(rows, fx.COUNTS_COL, [*keep, "label"], value_col="count")
    tokens = [F.when(F.col("label") == c, F.col("count")).otherwise(0.0).alias(f"tokens_{c}") for c in (0, 1)]
    return cells.select(*keep, "bucket", *tokens, F.lit(1).cast("long").alias("docs"))


def add_up(cells: DataFrame, by: list) -> DataFrame:
    """Sums of bucket cells, or of class counts, per group."""
    names = [c for c in ("tokens_0", "tokens_1", "docs", "rows_0", "rows_1") if c in cells.columns]
    return cells.groupBy(*by).agg(*(F.sum(c).alias(c) for c in names))


def class_rows(rows: DataFrame, by: list) -> DataFrame:
    """Rows of each class (rows_0, rows_1) per group."""
    return rows.groupBy(*by).agg(*(F.count_if(F.col("label") == c).alias(f"rows_{c}") for c in (0, 1)))


def idf(n_rows: Column, docs: Column) -> Column:
    """Inverse document frequency, 0 for buckets in too few rows."""
    return F.when(docs >= fx.MIN_DOC_FREQ, F.ln((n_rows + 1) / (docs + 1))).otherwise(0.0)


def log_odds(weight: Column, tokens_0: Column, tokens_1: Column, total_0: Column, total_1: Column) -> Column:
    """What one token of a bucket adds to the score of class 1 over that of class 0.

    ``total_c`` is the sum of weighted tokens of class c over all buckets.
    """
    likelihood = lambda tokens, total: F.ln(weight * tokens + SMOOTHING) - F.ln(total + SMOOTHING * fx.NUM_FEATURES)
    return weight * (likelihood(tokens_1, total_1) - likelihood(tokens_0, total_0))


def prior_odds(rows_0: Column, rows_1: Column) -> Column:
    """Log prior of class 1 minus that of class 0."""
    return F.ln(rows_1 + SMOOTHING) - F.ln(rows_0 + SMOOTHING)


def margin(counts: str, odds: str, prior: str) -> Column:
    """Score of class 1 minus that of class 0, from a count vector and a map of log odds per bucket."""
    vector = F.unwrap_udt(F.col(counts))
    terms = F.zip_with(vector["indices"], vector["values"],
                       lambda bucket, n: n * F.coalesce(F.try_element_at(F.col(odds), bucket), F.lit(0.0)))
    return F.col(prior) + F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def sums_of_repeated_ids(rows: DataFrame) -> DataFrame:
    """(id, rows_0, rows_1, cells) for ids with several rows; ``cells`` is null if none of them has a token.

    The ids are written first, so that Spark knows how few they are before it
    joins all rows with them.
    """
    path = f"{new_run_dir(rows.sparkSession, 'repeated_ids')}/ids"
    class_rows(rows, ["id"]).filter("rows_0 + rows_1 > 1").write.parquet(path)
    repeated = rows.sparkSession.read.parquet(path)
    sums = add_up(bucket_cells(rows.join(repeated, "id", "left_semi"), ["id"]), ["id", "bucket"])
    cells = F.collect_list(F.struct("bucket", "tokens_0", "tokens_1", "docs")).alias("cells")
    return repeated.join(sums.groupBy("id").agg(cells), "id", "left")


def add_models(own: DataFrame, totals: dict, n_all: Row) -> DataFrame:
    """Append ``model`` (odds, prior), fitted on all rows but those that ``rows_0``, ``rows_1`` and ``cells`` sum up.

    ``totals`` has the sums of all rows per bucket, and ``n_all`` their number per class.

    Only the buckets in ``cells`` are worked on. For all others the sums stay,
    and only the number of rows in their IDF changes, so that their weighted
    tokens add up to ln(rows + 1) * tokens - tokens * ln(docs + 1).
    """
    by_bucket = {name: F.lit([totals[b][name] if b in totals else zero for b in range(fx.NUM_FEATURES)])
                 for name, zero in (("tokens_0", 0.0), ("tokens_1", 0.0), ("docs", 0))}
    in_all = lambda cell, name: F.get(by_bucket[name], cell["bucket"])
    common = [r for r in totals.values() if r["docs"] >= fx.MIN_DOC_FREQ]
    left = [F.lit(n_all[f"rows_{c}"]) - F.col(f"rows_{c}") for c in (0, 1)]
    n_rows = left[0] + left[1]

    weighted = F.transform("cells", lambda x: F.struct(
        x["bucket"].alias("bucket"), idf(n_rows, in_all(x, "docs") - x["docs"]).alias("weight"),
        idf(n_rows, in_all(x, "docs")).alias("before"),
        *((in_all(x, f"tokens_{c}") - x[f"tokens_{c}"]).alias(f"rest_{c}") for c in (0, 1))))

    def total(c: int) -> Column:
        tokens = f"tokens_{c}"
        plain = math.fsum(r[tokens] for r in common)
        logged = math.fsum(r[tokens] * math.log(r["docs"] + 1) for r in common)
        return F.greatest(F.lit(0.0), F.aggregate(
            "cells", F.ln(n_rows + 1) * plain - logged,
            lambda so_far, x: so_far + x["weight"] * x[f"rest_{c}"] - x["before"] * in_all(x, tokens)))

    odds = F.map_from_entries(F.transform("cells", lambda x: F.struct(
        x["bucket"], log_odds(x["weight"], x["rest_0"], x["rest_1"], F.col("total_0"), F.col("total_1")))))
    summed = own.withColumn("cells", weighted).withColumns({f"total_{c}": total(c) for c in (0, 1)})
    # as a generated column, as Spark would otherwise work out the totals again for each bucket, and the model
    # again for each filter
    return summed.withColumn("model", F.explode(F.array(F.struct(odds.alias("odds"), prior_odds(*left).alias("prior")))))


def leave_one_out(rows: DataFrame) -> DataFrame:
    """``rows`` with an id, each with ``odds`` and ``prior`` of the model fitted on the rows of all other ids.

    A row that is the only one of its id brings all that its model needs. Ids
    with several rows get their models first, one each.
    """
    # one row per bucket, and one row in all: so few numbers, whatever the rows, that they become part of the plan
    totals = {r["bucket"]: r for r in add_up(bucket_cells(rows, []), ["bucket"]).collect()}
    n_all = class_rows(rows, []).first()
    known = add_models(sums_of_repeated_ids(rows), totals, n_all).select("id", F.col("model").alias("known"))

    vector, is_class = F.unwrap_udt(F.col(fx.COUNTS_COL)), [F.col("label") == c for c in (0, 1)]
    cells = F.zip_with(vector["indices"], vector["values"], lambda bucket, n: F.struct(
        bucket.alias("bucket"), *(F.when(is_class[c], n).otherwise(0.0).alias(f"tokens_{c}") for c in (0, 1)),
        F.lit(1).alias("docs")))
    own = rows.filter("id IS NOT NULL").join(known, "id", "left").select(
        *rows.columns, "known", F.when(F.col("known").isNull(), cells).alias("cells"),
        *(is_class[c].cast("long").alias(f"rows_{c}") for c in (0, 1)))
    model = F.coalesce("known", "model")
    return add_models(own, totals, n_all).select(*rows.columns, *(model[name].alias(name) for name in ("odds", "prior")))


def monthly_models(rows: DataFrame) -> DataFrame:
    """(month, n_train, odds, prior): for each month with rows the model fitted on all earlier months.

    The sums are kept per month and bucket, and added up over the months; that
    table has a few thousand rows, however many posts there are.
    """
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = class_rows(rows, ["month"]).select(
        "month", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("rows_0", "rows_1")))
    grid = months.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(fx.NUM_FEATURES - 1))))
    sums = add_up(bucket_cells(rows, ["month"]), ["month", "bucket"])
    per_bucket = Window.partitionBy("bucket").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    names = ("tokens_0", "tokens_1", "docs")
    running = grid.join(sums, ["month", "bucket"], "left").select(
        "month", "bucket", "rows_0", "rows_1", *(F.coalesce(F.sum(c).over(per_bucket), F.lit(0)).alias(c) for c in names))
    weighted = running.withColumn("weight", idf(F.col("rows_0") + F.col("rows_1"), F.col("docs")))
    month = Window.partitionBy("month")
    totals = [F.sum(F.col("weight") * F.col(f"tokens_{c}")).over(month) for c in (0, 1)]
    odds = log_odds(F.col("weight"), F.col("tokens_0"), F.col("tokens_1"), F.col("total_0"), F.col("total_1"))
    return (weighted.withColumn("total_0", totals[0]).withColumn("total_1", totals[1])
            .groupBy("month", "rows_0", "rows_1").agg(F.map_from_entries(F.collect_list(F.struct("bucket", odds))).alias("odds"))
            .filter(F.col("rows_0") + F.col("rows_1") > 0)
            .select("month", (F.col("rows_0") + F.col("rows_1")).alias("n_train"), "odds",
                    prior_odds(F.col("rows_0"), F.col("rows_1")).alias("prior")))
