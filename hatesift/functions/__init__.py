"""Column expressions: labels from votes, tokens and tags from text, UTC calendar fields."""

from hatesift.functions.labels import (
    count_of, has_three_valid_votes, majority_category, majority_label, vote_pattern,
)
from hatesift.functions.text import (
    account_from_url, hashtags, mentions, normalized_text, tokens,
)
from hatesift.functions.time import instant, utc_day, utc_week_start

__all__ = [
    "count_of", "has_three_valid_votes", "majority_category", "majority_label", "vote_pattern",
    "account_from_url", "hashtags", "mentions", "normalized_text", "tokens",
    "instant", "utc_day", "utc_week_start",
]
