"""Packing tokenized documents into training sequences of fixed length.

Each partition packs its documents as they stream by and keeps a fixed number
of windows open. A document's full-length pieces become sequences at once; its
rest goes into the open window it fills best. If it fits nowhere, the fullest
window is topped up with the rest's first ids and emitted. What stays open at
the end of the partitions is merged in groups of bounded size.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from array import array

import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hatesift.llm.common import stored

SEQUENCE = 1024
OPEN_WINDOWS = 32
MERGED_PARTITIONS = 256   # open windows of so many partitions are merged in one task
REMEMBERED_SEGMENTS = 250_000
ID_BYTES = 4
END_ID = bytes(ID_BYTES)
MARKER = "<|endoftext|>"
# How running text is cut into the units that byte-pair merges never cross.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class _Irregular(Exception):
    """A segment that can't be tokenized apart from its neighbours."""


class SegmentIds(dict):
    """Token ids (as bytes) of the text between two single blanks, the leading blank included.

    Tokens never cross from a non-blank character to a blank, so a text can be
    cut there and repeated segments need to be tokenized only once.
    """

    def __init__(self, folder: str):
        super().__init__()
        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("segments", pat_str=UNITS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, segment: str) -> bytes:
        if not segment or segment[-1].isspace() or MARKER in segment:
            raise _Irregular
        return array("I", self.encoding.encode_ordinary(segment)).tobytes()

    def __missing__(self, segment: str) -> bytes:
        ids = self.encode(" " + segment if segment else segment)
        if len(self) >= REMEMBERED_SEGMENTS:
            self.clear()
        self[segment] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """All ids of a text, 4 bytes each."""
        first, *rest = text.split(" ")
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, rest))
        except _Irregular:
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()


@functools.lru_cache(maxsize=1)
def segment_ids(folder: str) -> SegmentIds:
    """The token ids table of this Python worker, kept from task to task."""
    return SegmentIds(folder)


class Packer:
    """Open windows of one task; finished sequences go to ``rows``, as tuples like ``PIECES``."""

    def __init__(self, first_sequence: int):
        self.next, self.rows, self.open = first_sequence, [], []

    def _emit(self, window: list) -> None:
        at = 0
        for doc_id, start, ids, total in window:
            n = len(ids) // ID_BYTES
            self.rows.append((doc_id, start, n, zlib.crc32(ids), total, self.next, at))
            at += n
        self.next += 1

    def add(self, doc_id, start: int, ids: bytes, total: int) -> None:
        """Place one run of a document's ids."""
        full = SEQUENCE * ID_BYTES
        while len(ids) >= full:
            self._emit([(doc_id, start, ids[:full], total)])
            start, ids = start + SEQUENCE, ids[full:]
        while ids:
            fitting = [w for w in self.open if w[0] >= len(ids)]
            if fitting:
                best = min(fitting, key=lambda w: w[0])
                cut = len(ids)
            elif len(self.open) < OPEN_WINDOWS:
                best, cut = [full, []], len(ids)
                self.open.append(best)
            else:
                best = min(self.open, key=lambda w: w[0])
                cut = best[0]
            best[0] -= cut
            best[1].append((doc_id, start, ids[:cut], total))
            start, ids = start + cut // ID_BYTES, ids[cut:]
            if not best[0]:
                self._emit(best[1])
                self.open.remove(best)

    def left(self) -> list[tuple]:
        """Pieces of the windows still open."""
        return [piece for _, window in self.open for piece in window]

    def close(self) -> None:
        """Join the open windows into full sequences; the last rest becomes sequences of 512, 256, ... ids."""
        pieces, self.open = self.left(), []
        total = sum(len(p[2]) for p in pieces) // ID_BYTES
        sizes = [SEQUENCE] * (total // SEQUENCE) + [1 << b for b in range(10, -1, -1) if (total % SEQUENCE) >> b & 1]
        pieces.reverse()
        for size in sizes:
            window, room = [], size * ID_BYTES
            while room:
                doc_id, start, ids, doc_tokens = pieces.pop()
                window.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    pieces.append((doc_id, start + room // ID_BYTES, ids[room:], doc_tokens))
                room -= min(room, len(ids))
            self._emit(window)


def _frame(rows: list[tuple], **more) -> pd.DataFrame:
    names = [column.split()[0] for column in PIECES.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"}).assign(**more)


def pack_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row per piece of a document: where its ids start, and where they lie in which sequence.

    A document is its text's token ids and a closing id 0; a null text counts
    as empty, so every document row has at least one piece. Repeated rows are
    packed one by one, and other columns are ignored. Sequences hold 1024 ids,
    but for a few of a smaller power of two at the end; none needs padding.
    ``tokenizer_dir`` must be readable on every executor.
    """
    def pack(batches):
        part = TaskContext.get().partitionId()
        packer, ids = Packer(part << 36), segment_ids(tokenizer_dir)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                all_ids = (ids.of_text(text) if text else b"") + END_ID
                packer.add(None if doc_id is pd.NA else doc_id, 0, all_ids, len(all_ids) // ID_BYTES)
            yield _frame(packer.rows, part=None, ids=None)
            packer.rows = []
        left = [(doc_id, start, len(i) // ID_BYTES, 0, total, 0, 0) for doc_id, start, i, total in packer.left()]
        yield _frame(left, part=part, ids=[piece[2] for piece in packer.left()])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        packer = Packer((1 << 62) + (int(group["part"].iloc[0]) // MERGED_PARTITIONS << 36))
        packer.open = [[0, [(None if pd.isna(d) else int(d), s, bytes(i), t) for d, s, i, t in
                            zip(group["doc_id"], group["start"], group["ids"], group["doc_tokens"])]]]
        packer.close()
        return _frame(packer.rows)

    placed = stored(docs.select("doc_id", "text").mapInPandas(pack, f"{PIECES}, part long, ids binary"))
    left = placed.filter("part IS NOT NULL")
    merged = left.groupBy(F.expr(f"part div {MERGED_PARTITIONS}")).applyInPandas(merge, PIECES)
    return placed.filter("part IS NULL").drop("part", "ids").unionByName(merged)
