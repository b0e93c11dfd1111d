"""Readers and writers for the corpus, the id lists and the landed feed."""

from hatesift.sources.tables import (
    DataPaths, read_feed, read_manifest, read_posts, read_split_ids,
    read_vote_codes,
)

__all__ = [
    "DataPaths", "read_feed", "read_manifest", "read_posts", "read_split_ids",
    "read_vote_codes",
]
