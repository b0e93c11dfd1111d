"""Verdicts on page addresses: written rules first, then learned path templates.

Addresses no rule covers are judged by the template of their path. Per host the
paths form a tree; segments that vary (numbers, long codes, or a level with
nearly as many values as pages) become wildcards, branches whose share of bad
labels does not differ from their host's are merged into it, and a template is
rejected when most of its labelled pages are bad, smoothed towards its parent.
A label that holds for part of a host's paths says nothing about the others: it
counts only in the branches it covers, and a branch without evidence is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatesift.llm.common import ascii_lower, stored

# (host, path, verdict): fits the host and its subdomains where the path starts so.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Host name parts that label a page as bad for learning, whatever its path.
BAD_HOST_PARTS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")

WILDCARD = "*"
MIN_VALUES = 20      # a level needs this many values before it can be a wildcard,
PAGES_PER_VALUE = 3  # and fewer pages per value than this
PRIOR_PAGES = 10     # weight of the parent's purity, in pages
MERGE_Z = 2.0        # branches within this many standard errors of their host are merged


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of an address; both are empty without a ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _rule(rules, value) -> Column:
    """``value(rule)`` of the longest rule that fits the columns host and path, else null."""
    found = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host))
                    & F.col("path").startswith(path), F.lit(value((host, path, verdict))))
             for host, path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*found, F.lit(None).cast("string"))


def _reach(rule) -> str:
    """How far a rule's verdict speaks for other pages of a host (see ``path_templates``)."""
    path = rule[1]
    return "0" if path in ("", "/") else "1" if path.count("/") == 2 and path.endswith("/") else "2"


def _segments() -> Column:
    """Path segments with numbers and long codes already generalised."""
    parts = F.array_remove(F.split("path", "/"), "")
    return F.transform(parts, lambda s: F.when(s.rlike(r"^[0-9a-fA-F-]{16,}$"), F.lit(WILDCARD))
                       .otherwise(F.regexp_replace(s, "[0-9]+", "#")))


def _sums(by: list[str], templates: DataFrame, known: str, bad: str, **more) -> DataFrame:
    return templates.groupBy(*by).agg(F.sum("pages").alias("pages"), F.sum(known).alias("known"), F.sum(bad).alias("bad"),
                                      *(column.alias(name) for name, column in more.items()))


def path_templates(pages: DataFrame) -> DataFrame:
    """The learned templates: (host, first, rest) -> ``template`` and ``badness``.

    ``pages`` needs host, path segments ``first`` and ``rest``, a label ``bad``
    (1, 0 or null), and the ``reach`` of the label: 0 if it holds for the whole
    host, 1 for all that has the same first segment, 2 for less. Only counts per
    distinct path shape are joined.
    """
    within = lambda reach: F.when(F.col("reach") <= reach, F.col("bad"))
    templates = stored(pages.groupBy("host", "first", "rest").agg(
        F.count(F.lit(1)).alias("pages"),
        *(F.count(within(i)).alias(f"known{i}") for i in range(3)),
        *(F.coalesce(F.sum(within(i)), F.lit(0)).alias(f"bad{i}") for i in range(3))))
    total = templates.agg(((F.sum("bad0") + 1) / (F.sum("known0") + 2)).alias("p")).first()["p"]
    smooth = lambda parent: (F.col("bad") + PRIOR_PAGES * parent) / (F.col("known") + PRIOR_PAGES)
    varies = lambda values: (F.col(values) >= MIN_VALUES) & (F.col("pages") < PAGES_PER_VALUE * F.col(values))

    hosts = _sums(["host"], templates, "known0", "bad0", firsts=F.count_distinct("first"))
    # other hosts' labels alone never get a host blocked
    hosts = hosts.select("host", varies("firsts").alias("any_first"),
                         smooth(F.lit(min(total if total is not None else 0.5, 0.5))).alias("host_badness"))
    tree = templates.join(hosts, "host").withColumn(
        "branch", F.when(F.col("any_first"), F.lit(WILDCARD)).otherwise(F.col("first")))
    # a wildcard stands for several branches, so labels of one of them don't count in it
    for name in ("known", "bad"):
        tree = tree.withColumns({f"{name}{i}": F.when(F.col("any_first"), F.col(f"{name}0")).otherwise(F.col(f"{name}{i}"))
                                 for i in (1, 2)})
    branches = _sums(["host", "branch"], tree, "known1", "bad1", rests=F.count_distinct("rest"),
                     parent=F.first("host_badness"))
    error = F.sqrt(F.col("parent") * (1 - F.col("parent")) / F.greatest("known", F.lit(1)))
    merged = F.abs(F.col("bad") / F.greatest("known", F.lit(1)) - F.col("parent")) <= MERGE_Z * error
    branches = branches.select(
        "host", "branch", varies("rests").alias("any_rest"),
        F.when(merged | (F.col("known") == 0), F.col("parent")).otherwise(smooth(F.col("parent"))).alias("branch_badness"))
    tree = tree.join(branches, ["host", "branch"]).withColumn(
        "leaf", F.when(F.col("any_rest"), F.lit(WILDCARD)).otherwise(F.col("rest")))
    tree = tree.withColumns({name: F.when(F.col("any_rest"), F.col(f"{name}1")).otherwise(F.col(f"{name}2"))
                             for name in ("known", "bad")})
    leaves = _sums(["host", "branch", "leaf"], tree, "known", "bad", parent=F.first("branch_badness"))
    leaves = leaves.select("host", "branch", "leaf", smooth(F.col("parent")).alias("badness"))
    return tree.join(leaves, ["host", "branch", "leaf"]).select(
        "host", "first", "rest", "badness",
        F.concat(F.lit("/"), F.concat_ws("/", F.nullif("branch", F.lit("")), F.nullif("leaf", F.lit("")))).alias("template"))


def judge_urls(pages: DataFrame, rules=RULES, bad_host_parts=BAD_HOST_PARTS) -> DataFrame:
    """One row per page: host, path, the ``rule`` that fits, ``verdict``, ``template`` and ``badness``.

    The verdict is the rule's; without one it is ``block`` if the template's
    smoothed share of bad labels is over one half, else ``allow``. Labels are
    the rules' own verdicts and the listed host name parts. A null or malformed
    address has an empty host and path and is judged like any other template.
    Repeated pages are judged alike; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    part = r"(^|[.-])(" + "|".join(bad_host_parts) + r")([.-]|$)"
    df = pages.select("page_id", host.alias("host"), path.alias("path"))
    df = df.select("*", _rule(rules, lambda r: r[0] + r[1]).alias("rule"),
                   _rule(rules, lambda r: r[2]).alias("ruled"), _rule(rules, _reach).cast("int").alias("rule_reach"),
                   _segments().alias("segments"))
    df = df.select(
        "page_id", "host", "path", "rule", "ruled",
        F.coalesce(F.get("segments", F.lit(0)), F.lit("")).alias("first"),
        F.array_join(F.slice("segments", 2, F.greatest(F.size("segments"), F.lit(1))), "/").alias("rest"),
        F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "block").cast("int"))
        .when(F.col("host").rlike(part), F.lit(1)).alias("bad"),
        F.coalesce("rule_reach", F.lit(0)).alias("reach"))
    templates = stored(path_templates(df))
    return (df.join(templates, ["host", "first", "rest"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("badness") > 0.5, F.lit("block"))
                               .otherwise(F.lit("allow"))).alias("verdict"), "template", "badness"))
