"""Quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a policy (a named set of rules) is applied by a
bitwise AND, and the effect of adding or dropping a rule can be counted without
reading any text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatesift.llm.common import bound, neighbours, over_windows, split_words

WORD_SEPARATORS = r"[ \t-\r]+"
BLANK = " \t\n\x0b\x0c\r"
WINDOW = 8

# Rule name -> condition under which a document fails it. The position in the
# dictionary is the rule's bit: append new rules, never reorder.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "10 * n_exclamations > 3 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

# Policy version -> the rules that reject a document.
POLICIES = {
    "base": ("too_short", "repeated_passages"),
    "2": tuple(RULES),
}


def rule_mask(rules) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def _repeat_words(words: Column) -> Column:
    """How many words lie in 8-word windows that ``words`` holds more than once."""
    def repeated_starts(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        # equal windows stand side by side
        starts = bound(placed, lambda p: F.sort_array(F.transform(F.filter(
            p, lambda x, j: same(x, F.get(p, j + 1)) | same(x, F.get(p, j - 1))), lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), starts)

    def covered(starts: Column) -> Column:
        new = neighbours(starts, 1, lambda a, b: F.least(b - a, F.lit(WINDOW)))
        return F.when(F.size(starts) > 0, F.aggregate(new, F.lit(WINDOW), lambda total, n: total + n)).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = over_windows(hashes, WINDOW, lambda a, b: F.xxhash64(a, b))
    return bound(bound(windows, repeated_starts), covered).cast("long")


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One ledger row per document row: measurements and the ``failures`` bit mask.

    Words are runs of anything but ASCII white space. A null text counts as
    empty: all measurements are 0 and it fails ``too_short``. Repeated rows are
    judged one by one; other columns of ``docs`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANK)) != "")
    df = docs.select("doc_id", text.alias("text")).withColumn(
        "words", split_words(F.col("text"), WORD_SEPARATORS)).withColumn("lines", lines)
    df = df.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"))
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0))
            for i, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return df.withColumn("failures", failures)


def apply_policy(ledger: DataFrame, version: str = "2") -> DataFrame:
    """Add ``base_failed`` and the verdict ``kept`` of one policy version to a ledger."""
    failed = lambda name: F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[name]))) != 0
    return (ledger.withColumn("base_failed", failed("base"))
            .withColumn("kept", ~failed("base") & ~failed(version)))


def policy_ablation(ledger: DataFrame, version: str = "2") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    ``rejected_alone`` is how many more documents would be kept without the rule.
    """
    mask = rule_mask(POLICIES[version])
    per_mask = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).alias("bit"))
                                for name in POLICIES[version])))
    return (per_mask.select("failed", "n", rules.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))
                       .otherwise(0)).alias("rejected"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))
                       .otherwise(0)).alias("rejected_alone")))
