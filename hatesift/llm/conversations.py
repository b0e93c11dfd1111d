"""Keeping the longest logged version of each conversation and rendering it for training.

Chat logs often store a conversation again after every turn. A running hash
over the turns names each prefix of a conversation; one whose full hash is a
prefix of a longer conversation is a snapshot of it and is left out. Each turn
adds to the hash of the one before, so the work grows with the turns alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatesift.llm.common import stored
from hatesift.llm.prefix_trie import NODE, prefixes

START, END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no other one continues: conv_id, ordered ``turns`` and ``copies``.

    Of equal conversations the smallest id stays and ``copies`` counts them.
    Turns are ordered by number, then role and text; a turn row that repeats
    exactly counts once, and a null role or text equals an empty one. Rows
    without a conv_id belong to no conversation and are left out. Other columns
    are ignored.
    """
    turns = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct()
    hashed = stored(prefixes(turns).select("conv_id", "rest", *NODE))
    full = hashed.filter("rest = 0").groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    longest = full.join(hashed.filter("rest > 0").select(*NODE).distinct(), NODE, "left_anti").drop(*NODE)
    return (turns.join(longest, "conv_id").groupBy("conv_id", "copies")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", "turns", "copies"))


def render_chat(conversations: DataFrame) -> DataFrame:
    """Add ``rendered``: the turns as one training text with role markers.

    A marker inside a turn's own text is broken up with a space, so that no
    text can open or close a turn. Null roles and texts render as empty.
    """
    clean = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    lines = F.transform("turns", lambda t: F.concat(
        F.lit(START), clean(t["role"]), F.lit("\n"), clean(t["text"]), F.lit(END)))
    return conversations.select("conv_id", F.size("turns").cast("long").alias("n_turns"), "copies",
                                F.array_join(lines, "\n").alias("rendered"))
