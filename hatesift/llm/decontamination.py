"""Finding benchmark passages in training documents by winnowed fingerprints.

Of every ``WINNOW`` consecutive k-gram hashes the smallest is kept, so any
shared run of ``WINDOW`` words leaves at least one equal fingerprint on both
sides. Documents that share one are then compared with the benchmark word by
word, and every occurrence of a benchmark window marks the words it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatesift.llm.common import (
    ascii_lower, bound, broadcast_if_small, over_windows, row_key, split_words, stored,
)

# Everything in ASCII but letters and digits separates words.
WORD_SEPARATORS = r"[\x00-/:-@\[-`{-\x7f]+"
WINDOW = 10
KGRAM = 4
WINNOW = WINDOW - KGRAM + 1


def _fingerprints(text: Column, short_lengths=()) -> Column:
    """Winnowed k-gram hashes of a text, and all its n-gram hashes for each short length.

    Upper-casing the whole text first can only make words equal, never
    different, so no shared run is missed; the comparison that follows is exact.
    """
    def prints(hashes: Column) -> Column:
        grams = lambda n: over_windows(hashes, n, lambda a, b: F.xxhash64(a, b))
        kept = F.array_distinct(over_windows(grams(KGRAM), WINNOW, lambda a, b: F.least(a, b)))
        return F.array_union(kept, F.flatten(F.array(*map(grams, short_lengths)))) if short_lengths else kept

    return bound(F.transform(split_words(F.upper(text), WORD_SEPARATORS), lambda w: F.xxhash64(w)), prints)


def _windows(words: Column, length: Column) -> Column:
    """Every run of ``length`` words as (start, length, text); none if there are fewer."""
    def runs(w: Column) -> Column:
        last = F.size(w) - length
        return F.when((last >= 0) & (length > 0), F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            i.alias("start"), length.alias("length"), F.array_join(F.slice(w, i + 1, length), " ").alias("text"))))

    return bound(words, runs)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document row: ``n_words``, ``n_hit`` words inside benchmark windows, and the ``items`` found.

    A benchmark window is ``WINDOW`` consecutive words of an item, or the whole
    item if it has fewer. Null and empty texts have no words and match nothing.
    Rows that repeat an id are judged by their own text. An item without an id
    marks words but is not listed. Other columns are ignored. ``key`` is the
    row's ``row_key``.
    """
    items = (benchmark.select("item_id", split_words(ascii_lower(F.col("text")), WORD_SEPARATORS).alias("words"))
             .filter(F.size("words") > 0)
             .withColumn("length", F.least(F.size("words"), F.lit(WINDOW))))
    short = [r["length"] for r in items.filter(F.col("length") < WINDOW).select("length").distinct().collect()]
    windows = broadcast_if_small(
        items.select("item_id", F.explode_outer(_windows(F.col("words"), F.col("length"))).alias("w"))
        .filter("w IS NOT NULL").groupBy(F.col("w.text").alias("window")).agg(F.collect_set("item_id").alias("ids")))
    # explode_outer, as explode would first compute everything once more to drop empty arrays
    prints = F.explode_outer(_fingerprints(F.col("text"), short)).alias("print")
    known = broadcast_if_small(benchmark.select(prints).filter("print IS NOT NULL").distinct())

    keyed = docs.select(row_key().alias("key"), "doc_id", "text")
    suspects = broadcast_if_small(stored(
        keyed.select("key", prints).join(known, "print", "left_semi").select("key").distinct()))
    lengths = F.array(*(F.lit(n) for n in sorted({*short, WINDOW})))
    found = (keyed.join(suspects, "key", "left_semi").dropDuplicates(["key"])
             .select("key", split_words(ascii_lower(F.col("text")), WORD_SEPARATORS).alias("words"))
             .select("key", "words", F.explode(lengths).alias("length"))
             .select("key", F.explode_outer(_windows(F.col("words"), F.col("length"))).alias("w"))
             .select("key", "w.start", "w.length", F.col("w.text").alias("window"))
             .join(windows, "window")
             .groupBy("key").agg(
                 F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_set("ids"))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["start"] + s["length"]).alias("end"),
            (acc["n"] + F.greatest(s["start"] + s["length"] - F.greatest(acc["end"], s["start"]), F.lit(0)))
            .alias("n")),
        lambda acc: acc["n"])
    found = found.select("key", covered.alias("n_hit"), "items")
    n_words = F.size(split_words(F.col("text"), WORD_SEPARATORS)).cast("long")
    return (keyed.select("key", "doc_id", n_words.alias("n_words"))
            .join(found, "key", "left")
            .select("key", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.expr("array()")).alias("items")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark window; same columns, repeated and null ids told apart by text."""
    hits = benchmark_hits(docs, benchmark).filter("n_hit > 0").select("key")
    rows = docs.select(row_key().alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(hits, "key", "left_anti").select("row.*")
