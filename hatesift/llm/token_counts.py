"""Counting greedy longest-match word pieces without building them.

The vocabulary is a trie of bytes. Each node also knows what happens when the
next byte has no edge: how many pieces the bytes read so far break into before
a rest remains that is on the trie again, and where that rest ends. One pass
over a word then counts its pieces in time linear in its length.
"""

from __future__ import annotations

import base64
import functools
from collections import deque

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words whose counts one Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


class PieceCounter(dict):
    """Maps a word to its number of greedy pieces; looks every distinct word up once.

    ``vocabulary`` holds pieces as bytes and must contain all 256 single bytes,
    so that every word can be cut.
    """

    def __init__(self, vocabulary):
        super().__init__()
        if missing := {bytes([b]) for b in range(256)} - set(vocabulary):
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        self.edges: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in self.edges[node]:
                    self.edges[node][byte] = len(self.edges)
                    self.edges.append({})
                    ends.append(False)
                node = self.edges[node][byte]
            ends[node] = node > 0
        self._link(ends)

    def _link(self, ends: list[bool]) -> None:
        """Failure links and popped-piece counts, from the root outwards."""
        self.fail, self.popped = [0] * len(self.edges), [0] * len(self.edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.edges[parent].items():
                if ends[node]:
                    self.popped[node] = 1  # the whole node is a piece, nothing remains
                else:
                    at, pieces = self.fail[parent], self.popped[parent]
                    while byte not in self.edges[at]:
                        pieces += self.popped[at]
                        at = self.fail[at]
                    self.fail[node], self.popped[node] = self.edges[at][byte], pieces
                queue.append(node)

    def count(self, word: bytes) -> int:
        """Pieces of one word."""
        edges, node, pieces = self.edges, 0, 0
        for byte in word:
            while (after := edges[node].get(byte)) is None:
                pieces += self.popped[node]
                node = self.fail[node]
            node = after
        while node:
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = pieces = self.count(b" " + word)
        return pieces


@functools.lru_cache(maxsize=2)
def load_counter(path: str) -> PieceCounter:
    """The counter for a vocabulary file with one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return PieceCounter([base64.b64decode(line.split()[0]) for line in lines if line.strip()])


def token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, n_words, n_tokens, tokens_per_word) of every document row.

    Words are separated by ASCII white space, and each is cut greedily with a
    leading blank, as vocabularies of running text store them. Null and empty
    texts have 0 words, 0 tokens and a null ratio. Other columns are ignored.
    The file is sent to the executors by Spark.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary_path)
    name = vocabulary_path.rsplit("/", 1)[-1]

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        counter = load_counter(SparkFiles.get(name))
        words = [(text or "").encode("utf-8").split() for text in texts]
        return pd.DataFrame({"n_words": [len(w) for w in words],
                             "n_tokens": [sum(map(counter.__getitem__, w)) for w in words]})

    return (docs.select("doc_id", counts("text").alias("n")).select("doc_id", "n.*")
            .withColumn("tokens_per_word", F.try_divide(F.col("n_tokens"), F.col("n_words"))))
