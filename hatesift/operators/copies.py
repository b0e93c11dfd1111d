"""Telling apart rows that repeat exactly, however the table is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one row that a single task writes out.
BLOCK = 10_000


def numbered_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``copy``, which counts the copies of each distinct row from 0.

    Equal rows are counted and written out again, so the numbers depend on the
    rows alone, not on files or partitions. A row with very many copies is
    written out by many tasks.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    few = counted.filter(F.col("copies") <= BLOCK).withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    many = (counted.filter(F.col("copies") > BLOCK)
            .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1,
                                                      F.lit(BLOCK).cast("long"))))
            .repartition("first", *rows.columns)
            .withColumn("copy", F.explode(F.sequence(
                F.col("first"), F.least(F.col("first") + BLOCK, F.col("copies")) - 1)))
            .drop("first"))
    return few.unionByName(many).drop("copies")
