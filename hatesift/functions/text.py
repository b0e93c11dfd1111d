"""Text expressions: word tokens, hashtags, mentions and post accounts.

All are built from Spark SQL string and regex functions (JVM-side, no UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and underscores; every other
# character (punctuation, emoji, accented and non-Latin letters) separates.
WORD_PATTERN = r"[a-z0-9_]+"
TAG_BODY = r"[A-Za-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Lower-cased word tokens in text order, repeats kept; null text gives [].

    The text is lower-cased first (Unicode rules), then split at every
    character outside ``[a-z0-9_]``; empty pieces are dropped.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _tags(text, marker: str) -> Column:
    found = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")),
                                 F.lit(f"{marker}({TAG_BODY})"), 1)
    return F.transform(found, lambda t: F.lower(t))


def hashtags(text) -> Column:
    """Lower-cased hashtags: '#' then the longest run of ASCII word characters."""
    return _tags(text, "#")


def mentions(text) -> Column:
    """Lower-cased @mentions: '@' then the longest run of ASCII word characters."""
    return _tags(text, "@")


def account_from_url(url) -> Column:
    """The path segment after the host of a post link (the posting account), case kept."""
    handle = F.regexp_extract(_col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)", 1)
    return F.when(handle != "", handle)


def normalized_text(text) -> Column:
    """Lower-cased text with white-space runs made one space and the ends trimmed."""
    squeezed = F.regexp_replace(F.lower(_col(text)), r"\s+", " ")
    return F.regexp_replace(squeezed, r"^ | $", "")


def folded_text(text) -> Column:
    """As ``normalized_text``, with every kind of Unicode white space."""
    return F.btrim(F.regexp_replace(F.lower(_col(text)), r"(?U)\s+", " "))
