"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatesift.session import work_root

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    Later steps, and retries after a lost executor, read the stored rows. Spark
    removes the files when nothing refers to them any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


# Tables up to this many narrow rows (about 100 MB) are broadcast.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a table for broadcasting if it is small enough; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between runs of ``separators``; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it.

    Spark copies a column's definition to wherever it is used: into filters
    pushed below a projection, and into lambda bodies, where it would run for
    every element. A value bound by a lambda is not copied.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def neighbours(values: Column, distance: int, combine) -> Column:
    """``combine(v[i], v[i + distance])`` for every i that has such a partner."""
    def pairs(v: Column) -> Column:
        n = F.greatest(F.size(v) - distance, F.lit(0))
        return F.zip_with(F.slice(v, F.lit(1), n), F.slice(v, F.lit(1 + distance), n), combine)

    return bound(values, pairs)


def over_windows(values: Column, length: int, combine) -> Column:
    """One value for each run of ``length`` consecutive ``values``.

    Runs of 1, 2, 4, ... are built by combining two halves, and the last step
    combines two that may overlap, so the cost grows with log(length).
    """
    span = 1
    while span < length:
        step = min(span, length - span)
        values, span = neighbours(values, step, combine), span + step
    return values


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Identity of a document row that also tells apart rows with a null or repeated id."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("content"))
