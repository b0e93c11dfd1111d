"""Ingesting the landed JSON Lines feed into the corpus.

Every landed line is parsed by Spark's JSON reader, and its fields are checked
against the declared JSON types. A line is *corrupt* when it is not exactly one
JSON object (one that names a post field twice is none), when a post field holds the wrong JSON type (a string vote, say), or when ``created_at`` is
not an ISO-8601 UTC time. A corrupt line keeps its position and gets all-null
fields, so nothing fails the job.

A *valid record* is a non-corrupt line with an id, a text and exactly three
non-null votes, each a code from 0 to 5. Everything else that is not blank is
quarantined with the first reason it fails.

The merge is "latest arrival wins" per post id, ordered by (arrived_at,
file_name, line_no). It is an aggregation (``max_by``) rather than a window,
so a hot id is reduced map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatesift import schemas
from hatesift.functions import time as time_fn
from hatesift.functions.labels import has_three_valid_votes, majority_label

ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:?00)$"
BLANK_PATTERN = r"(?U)^[\s\x1c-\x1f]*$"  # any Unicode white space
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
POSITION = ["file_name", "line_no"]
ARRIVAL_ORDER = ["arrived_at", "file_name", "line_no"]
POST_COLUMNS = schemas.POST_COLUMNS


def is_blank(line: str = "line") -> Column:
    """True for a null line or one holding only white space."""
    return F.col(line).isNull() | F.col(line).rlike(BLANK_PATTERN)


def parse_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Append ``corrupt`` and the typed post fields parsed from a JSON Lines text column.

    The line is parsed as the first element of an array that ends with the
    line's own hash. If that hash is the second element, the line was exactly
    one JSON value, with nothing after it. Post fields are kept as variants, which
    know their JSON type; other fields are skipped, whatever they hold.
    """
    text = F.col(line)
    seal = F.xxhash64(text)
    row = ", ".join([*(f"{name}: variant" for name in POST_COLUMNS), "_seal: bigint"])
    sealed = F.concat(F.lit("["), text, F.lit(',{"_seal":'), seal.cast("string"), F.lit("}]"))
    parsed = df.select("*", F.from_json(sealed, f"array<struct<{row}>>", STRICT_JSON).alias("_json"), seal.alias("_seal"))
    post = F.get("_json", F.lit(0))

    def value(name: str, kind: str) -> Column:
        return F.try_variant_get(post[name], "$", kind)

    keys = F.json_object_keys(line)
    known = F.array_compact(F.transform(keys, lambda key: F.when(key.isin(POST_COLUMNS), key)))
    once = (F.size(keys) == F.size(F.array_distinct(keys))) | (F.size(known) == F.size(F.array_distinct(known)))
    complete = ((F.size("_json") == 2) & post.isNotNull() & (F.get("_json", F.lit(1))["_seal"] == F.col("_seal")) & once)
    typed = [F.coalesce(F.schema_of_variant(post[name]).rlike(f"^({allowed}|VOID)$"), F.lit(True))
             for name, allowed in schemas.FEED_JSON_TYPES.items()]
    created = value("created_at", "string")
    instant = F.try_to_timestamp(created)
    is_time = created.isNull() | (created.rlike(ISO_UTC_PATTERN) & instant.isNotNull())
    valid = F.coalesce(reduce(Column.__and__, [complete, *typed, is_time]), F.lit(False))
    # a number as id keeps all its digits only if it is read as text from the start
    digits = F.from_json(text, "id string", STRICT_JSON)["id"]
    special = {"created_at": instant,
               "id": F.when(F.schema_of_variant(post["id"]).isin("STRING", "VOID"), value("id", "string")).otherwise(digits)}
    fields = [special.get(f.name, value(f.name, f.dataType.simpleString())).alias(f.name) for f in schemas.POST_FIELDS]
    checked = parsed.select(*df.columns, F.when(valid, F.struct(*fields)).alias("_post"))
    # Spark copies a filter on a computed column below the parse, and then parses a line again for each field it
    # tests; a filter on a generated column stays above
    posts = checked.withColumn("_post", F.explode(F.array("_post")))
    return posts.select(*df.columns, F.col("_post").isNull().alias("corrupt"),
                        *[F.col("_post")[name].alias(name) for name in POST_COLUMNS])


def scan_feed_lines(feed: DataFrame) -> DataFrame:
    """One row per non-blank landed line: position, arrival, corrupt flag and post fields."""
    return parse_lines(feed.filter(~is_blank("line")).select(*POSITION, "arrived_at", "line"))


def rejection_reason() -> Column:
    """The first reason a scanned line cannot become a record, or null when it is valid."""
    return (F.when(F.col("corrupt"), F.lit("malformed"))
            .when(F.col("id").isNull(), F.lit("missing_id"))
            .when(F.col("tweet_text").isNull(), F.lit("missing_text"))
            .when(~has_three_valid_votes("labels"), F.lit("bad_votes")))


def classify_lines(scanned: DataFrame) -> DataFrame:
    """Scanned lines with the ``reason`` they fail validation (null when valid)."""
    return scanned.withColumn("reason", rejection_reason())


def valid_records(scanned: DataFrame) -> DataFrame:
    """Scanned lines that pass validation, as typed post records with their position."""
    return (classify_lines(scanned).filter(F.col("reason").isNull())
            .select(*POSITION, "arrived_at", *POST_COLUMNS))


def quarantined_lines(scanned: DataFrame) -> DataFrame:
    """Scanned lines that fail validation, verbatim, with the first failing reason."""
    return (classify_lines(scanned).filter(F.col("reason").isNotNull())
            .select(*POSITION, "line", "reason"))


def line_outcomes(feed: DataFrame) -> DataFrame:
    """Every landed line with its outcome flags: blank, corrupt and valid."""
    blank = is_blank("line")
    scanned = parse_lines(feed.withColumn("blank", blank))
    valid = (~F.col("blank") & ~F.col("corrupt")
             & F.col("id").isNotNull() & F.col("tweet_text").isNotNull()
             & has_three_valid_votes("labels"))
    return scanned.select(
        *feed.columns, "blank",
        (~F.col("blank") & F.col("corrupt")).alias("corrupt"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        *POST_COLUMNS)


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """Per landed file: lines by outcome and the arrival window."""
    return (line_outcomes(feed).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank"),
        F.count_if("corrupt").alias("corrupt"),
        F.count_if("valid").alias("valid"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival")))


def feed_arrival_lag_report(feed: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per arrival day: lines, valid records, late records and the largest lag in seconds."""
    o = line_outcomes(feed)
    lag_micros = F.when(F.col("valid") & F.col("created_at").isNotNull(),
                        F.unix_micros("arrived_at") - F.unix_micros("created_at"))
    return (o.groupBy(time_fn.utc_day("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valid").alias("valid"),
        F.count_if(lag_micros > late_after_seconds * 1_000_000).alias("late"),
        F.floor(F.max(lag_micros) / 1_000_000).cast("long").alias("max_lag_seconds")))


# --- merging into the corpus -------------------------------------------------

def _arrival_key() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def latest_records(records: DataFrame, fields=POST_COLUMNS) -> DataFrame:
    """Per post id, the latest valid record and the latest non-null created_at.

    Output: id, rec (the given post fields), created_at (the last non-null one in
    arrival order), updated_at (the winning arrival time).
    """
    key = _arrival_key()
    return records.groupBy("id").agg(
        F.max_by(F.struct(*fields), key).alias("rec"),
        F.max_by(F.col("created_at"),
                 F.when(F.col("created_at").isNotNull(), key)).alias("created_at"),
        F.max(key)["arrived_at"].alias("updated_at"))


def corpus_versions(posts: DataFrame) -> DataFrame:
    """One deterministic version per corpus id (the greatest row), so a re-run picks the same one."""
    return (posts.filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.max(F.struct(*POST_COLUMNS)).alias("base")))


def as_corpus(posts: DataFrame) -> DataFrame:
    """Posts as rows of the merged corpus: one per id, with ``source`` 'corpus' and no ``updated_at``."""
    return corpus_versions(posts).select("id", *(F.col(f"base.{c}").alias(c) for c in POST_COLUMNS if c != "id"),
                                         F.lit("corpus").alias("source"), F.lit(None).cast("timestamp").alias("updated_at"))


def apply_latest(corpus: DataFrame, latest: DataFrame) -> DataFrame:
    """A merged corpus with each id's latest feed record (see ``latest_records``) replacing its row.

    A feed record with no created_at keeps the one it replaces.
    """
    changed = latest.select("id", F.struct("rec", "created_at", "updated_at").alias("new"))
    from_feed, cols = F.col("new").isNotNull(), [F.col("id")]
    for name in POST_COLUMNS:
        if name == "created_at":
            cols.append(F.coalesce("new.created_at", "created_at").alias(name))
        elif name != "id":
            cols.append(F.when(from_feed, F.col(f"new.rec.{name}")).otherwise(F.col(name)).alias(name))
    return corpus.join(changed, "id", "full_outer").select(
        *cols, F.when(from_feed, F.lit("feed")).otherwise(F.col("source")).alias("source"),
        F.coalesce("new.updated_at", "updated_at").alias("updated_at"))


def merge_latest(posts: DataFrame, latest: DataFrame) -> DataFrame:
    """The corpus with each id's latest feed record replacing its row.

    Every output row carries ``source`` ('feed' or 'corpus') and ``updated_at``.
    """
    return apply_latest(as_corpus(posts), latest)


def upsert_feed(posts: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the valid records of a landed feed into the corpus, latest arrival winning."""
    return merge_latest(posts, latest_records(valid_records(scan_feed_lines(feed))))


def snapshot_as_of(posts: DataFrame, feed: DataFrame, instant) -> DataFrame:
    """The merged corpus as it stood at ``instant``: only lines arrived by then count."""
    arrived = feed.filter(F.col("arrived_at") <= time_fn.instant(instant))
    return upsert_feed(posts, arrived)


def label_change_audit(posts: DataFrame, feed: DataFrame) -> DataFrame:
    """Ids whose latest feed record carries a binary label none of their corpus rows had."""
    old = (posts.filter(F.col("id").isNotNull())
           .groupBy("id").agg(F.array_sort(F.collect_set(majority_label("labels")))
                              .alias("old_labels")))
    key = _arrival_key()
    new = (valid_records(scan_feed_lines(feed)).groupBy("id").agg(
        F.max_by(F.struct(majority_label("labels").alias("label"),
                          F.col("arrived_at")), key).alias("w")))
    return (old.join(new, "id", "inner")
            .select("id", "old_labels", F.col("w.label").alias("new_label"),
                    F.col("w.arrived_at").alias("changed_at"))
            .filter(~F.array_contains("old_labels", F.col("new_label"))))
