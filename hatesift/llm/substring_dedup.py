"""Removing passages that already stand earlier in the corpus.

A passage is a run of at least ``WINDOW`` words. Every window of that length is
hashed, and the windows are exchanged in compact blocks: a window's bucket is
given by the smallest k-gram hash inside it, so neighbouring windows mostly
travel together as one run, and each block holds the first occurrence of a
window among a few hundred documents only. The first occurrence in a bucket is
the first in the corpus; all others are marked for removal.

A short line shared by many documents draws the windows around it into one
bucket, though they differ. Buckets that grow too large this way are split by the
hash of the whole window, which keeps equal windows together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 20
KGRAM = 10
BLOCK_BYTES = 1 << 20     # text hashed at a time
BUCKET_BYTES = 8 << 20    # text per bucket of the exchange
BYTES_PER_WINDOW = 3      # a bucket with more windows than this allows is split

WORD_BASE, GRAM_BASE, WINDOW_BASE = (np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _runs_hashed(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, modulo 2**64."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(base, len(values)), dtype=np.uint64)])
    return _mix((sums[ends] - sums[starts]) * _powers(inverse, len(values) + 1)[starts])


def word_spans(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are not ASCII white space."""
    codes = np.frombuffer(raw, np.uint8)
    inside = np.concatenate([[False], (codes != 32) & ((codes < 9) | (codes > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Index where a new run starts: some column changes there (each is constant in a run)."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


def _later(hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether an equal hash has a smaller place."""
    order = np.argsort(hashes, kind="stable")
    groups = _runs(hashes[order])
    first = np.repeat(np.minimum.reduceat(place[order], groups), _lengths(groups, len(order))) if len(order) else place
    later = np.empty(len(order), bool)
    later[order] = place[order] > first
    return later


def _ranks(doc_ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
    """The place of each document in the order of the corpus, shifted to leave room for word positions."""
    order = np.lexsort((versions, doc_ids))
    starts = _runs(doc_ids[order], versions[order])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(np.arange(len(starts)), _lengths(starts, len(order)))
    return ranks << 32


def _block_windows(doc_ids: np.ndarray, versions: np.ndarray, texts: list[bytes], buckets: int):
    """Every window of some documents: word position, document, start in it, hash, bucket, and whether it came before."""
    raw = b"\n".join(texts)
    begins, ends = word_spans(raw)
    codes = np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    doc = np.searchsorted(offsets, begins, side="right") - 1
    if len(doc) < WINDOW:
        return None
    words = _runs_hashed(codes, begins, ends, WORD_BASE)
    at = np.arange(len(words) - WINDOW + 1)
    grams = np.arange(len(words) - KGRAM + 1)
    smallest = np.lib.stride_tricks.sliding_window_view(
        _runs_hashed(words, grams, grams + KGRAM, GRAM_BASE), WINDOW - KGRAM + 1).min(axis=1)
    at = at[doc[at] == doc[at + WINDOW - 1]]
    hashes = _runs_hashed(words, at, at + WINDOW, WINDOW_BASE)
    bucket, doc_at = (smallest[at] % np.uint64(buckets)).astype(np.int64), doc[at]
    starts = at - np.searchsorted(doc, doc_at)
    return at, doc_at, starts, hashes, bucket, _later(hashes, _ranks(doc_ids, versions)[doc_at] | starts)


def _block_sizes(doc_ids: np.ndarray, versions: np.ndarray, texts: list[bytes], buckets: int):
    """(bucket, number of windows to compare there) for some documents."""
    if windows := _block_windows(doc_ids, versions, texts, buckets):
        *_, bucket, seen = windows
        yield from zip(*(x.tolist() for x in np.unique(bucket[~seen], return_counts=True)))


def _block_rows(doc_ids: np.ndarray, versions: np.ndarray, texts: list[bytes], buckets: int,
                parts: dict[int, tuple[int, int]]):
    """The windows of some documents as one row per bucket (see ``_EXCHANGE``).

    ``parts`` gives the first and the number of the buckets that replace an oversized one.
    """
    windows = _block_windows(doc_ids, versions, texts, buckets)
    if windows is None:
        return
    at, doc_at, starts, hashes, bucket, seen = windows
    for b in parts.keys() & np.unique(bucket).tolist():
        split, (first, n) = bucket == b, parts[b]
        bucket[split] = first + ((hashes[split] >> np.uint64(24)) % np.uint64(n)).astype(np.int64)
    # known repeats need no comparison, so they are dealt out by document
    bucket = np.where(seen, (_mix(doc_ids.astype(np.uint64) + np.arange(len(doc_ids), dtype=np.uint64))
                             % np.uint64(buckets)).astype(np.int64)[doc_at], bucket)
    runs = _runs(at - np.arange(len(at)), doc_at, bucket, seen)
    order = np.argsort(bucket[runs], kind="stable")
    lengths = _lengths(runs, len(at))
    by_window = np.argsort(bucket, kind="stable")
    by_window = by_window[~seen[by_window]]
    sorted_buckets = bucket[by_window]
    for group in np.split(order, _runs(bucket[runs[order]])[1:]) if len(order) else ():
        first, b = runs[group], int(bucket[runs[group[0]]])
        own = hashes[by_window[slice(*np.searchsorted(sorted_buckets, (b, b + 1)))]]
        yield (b, doc_ids[doc_at[first]].tobytes(), versions[doc_at[first]].tobytes(),
               starts[first].astype(np.int32).tobytes(), lengths[group].astype(np.int32).tobytes(),
               seen[first].tobytes(), own.view(np.uint8).reshape(-1, 8)[:, :7].tobytes())


# Runs of neighbouring windows, column by column: document, start and length, and
# whether all are known to be repeats. The hashes of the other windows follow with
# 7 of their 8 bytes, which is plenty to tell the windows of one bucket apart.
_EXCHANGE = pa.schema([("bucket", pa.int64()), *(
    (name, pa.binary()) for name in ("doc_ids", "versions", "starts", "lengths", "seen", "hashes"))])
_SIZES = pa.schema([("bucket", pa.int64()), ("windows", pa.int64())])
_SPANS = "order_id long, version long, start int, length int"


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in schema)


def _blocks(sizes: np.ndarray) -> np.ndarray:
    """Where to cut documents of the given sizes into blocks of about ``BLOCK_BYTES``."""
    return np.append(_runs(np.cumsum(sizes) // BLOCK_BYTES), len(sizes))


def _by_block(rows_of, schema: pa.Schema, *args):
    """Apply ``rows_of(doc_ids, versions, texts, *args)`` to blocks of documents.

    Texts stay in Arrow's own buffers until their block's turn.
    """
    def hashed(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            ids, versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("order_id", "version"))
            cuts = _blocks(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else ()
            for a, b in zip(cuts[:-1], cuts[1:]):
                rows = list(zip(*rows_of(ids[a:b], versions[a:b], texts[a:b].to_pylist(), *args)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, schema)], schema=schema)
    return hashed


def windows_by_bucket(texts: DataFrame) -> DataFrame:
    """The windows of all texts (order_id, version, text) in buckets of limited size, see ``_EXCHANGE``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, most = 1 + size // BUCKET_BYTES, BUCKET_BYTES // BYTES_PER_WINDOW
    sizes = (texts.mapInArrow(_by_block(_block_sizes, _SIZES, buckets), _ddl(_SIZES))
             .groupBy("bucket").agg(F.sum("windows").alias("windows")).filter(F.col("windows") > most))
    parts, total = {}, buckets
    for r in sizes.collect():
        parts[r["bucket"]] = total, 1 + r["windows"] // most
        total += parts[r["bucket"]][1]
    return texts.mapInArrow(_by_block(_block_rows, _EXCHANGE, buckets, parts), _ddl(_EXCHANGE))


def _repeats_in_bucket(blocks: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows that are not the first of their kind: document, start, length."""
    column = lambda name, kind: np.frombuffer(b"".join(blocks[name]), kind)
    ids, versions = column("doc_ids", np.int64), column("versions", np.int64)
    starts, lengths = column("starts", np.int32), column("lengths", np.int32)
    seen = column("seen", np.bool_)
    fresh = np.flatnonzero(~seen)
    run = np.repeat(fresh, lengths[fresh])
    before = np.cumsum(lengths[fresh]) - lengths[fresh]
    at = starts[run] + np.arange(len(run)) - np.repeat(before, lengths[fresh])
    raw = np.zeros((len(run), 8), np.uint8)
    raw[:, :7] = column("hashes", np.uint8).reshape(-1, 7)
    later = np.flatnonzero(_later(raw.view(np.uint64).ravel(), _ranks(ids, versions)[run] | at))
    first = _runs(later - np.arange(len(later)), run[later])
    owner = run[later[first]]
    return pd.DataFrame({
        "order_id": np.concatenate([ids[seen], ids[owner]]), "version": np.concatenate([versions[seen], versions[owner]]),
        "start": np.concatenate([starts[seen], at[later[first]]]).astype(np.int32),
        "length": np.concatenate([lengths[seen], _lengths(first, len(later))]).astype(np.int32)})


def with_repeats(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with ``repeats``: runs (start, length) of 20-word windows that start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    text. Documents without an id come last; they, and rows that share an id,
    are ordered by a hash of the text. Rows equal in both don't precede each
    other, so a repeated row keeps its text. Null texts have no words.
    ``repeats`` is null where nothing repeats.
    """
    ordered = docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("order_id"), F.xxhash64("text").alias("version"),
                          F.struct(*docs.columns).alias("row"))
    spans = (windows_by_bucket(ordered.select("order_id", "version", "row.text").filter("text IS NOT NULL"))
             .groupBy("bucket").applyInPandas(_repeats_in_bucket, _SPANS)
             .groupBy("order_id", "version").agg(F.collect_list(F.struct("start", "length")).alias("repeats")))
    return ordered.join(spans, ["order_id", "version"], "left").select("row", "repeats")


def split_repeats(text: str | None, repeats) -> tuple[int, int, list[bytes]]:
    """(words, removed words, kept stretches of text) for one document and its ``repeats``."""
    raw = (text or "").encode("utf-8")
    if repeats is None or not len(repeats):
        return len(raw.split()), 0, [raw]
    begins, ends = word_spans(raw)
    change = np.zeros(len(begins) + 1, np.int64)
    for run in repeats:
        change[run["start"]] += 1
        change[run["start"] + run["length"] + WINDOW - 1] -= 1
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    first = _runs(kept - np.arange(len(kept)))
    last = kept[first + _lengths(first, len(kept)) - 1] if len(kept) else kept
    return len(begins), len(begins) - len(kept), [raw[a:b] for a, b in zip(begins[kept[first]], ends[last])]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus; same columns.

    A text without repeats is left exactly as it is. Documents of which nothing
    is left are dropped; those that had no words to begin with stay. ``n_chars``
    is brought up to date if there is such a column.
    """
    @F.pandas_udf("string")
    def shortened(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        return pd.Series([b" ".join(split_repeats(t, r)[2]).decode("utf-8") for t, r in zip(texts, repeats)], dtype=object)

    clean = F.col("repeats").isNull()
    cut = (with_repeats(docs).withColumn("cut", F.when(~clean, shortened("row.text", "repeats")))
           .filter(clean | (F.col("cut") != "")))
    new = {"text": F.col("cut"), "n_chars": F.length("cut")}
    return cut.select(*(F.when(clean, F.col("row")[c]).otherwise(new[c]).cast(docs.schema[c].dataType).alias(c)
                        if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document row: doc_id, n_words, n_removed, and the SHA-256 of the kept words joined by blanks."""
    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def digests(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = [split_repeats(t, r) for t, r in zip(texts, repeats)]
        return pd.DataFrame({
            "n_words": [r[0] for r in rows], "n_removed": [r[1] for r in rows],
            "kept_sha256": [hashlib.sha256(b" ".join(b" ".join(r[2]).split())).hexdigest() for r in rows]})

    found = with_repeats(docs.select("doc_id", "text"))
    return found.select("row.doc_id", digests("row.text", "repeats").alias("d")).select("doc_id", "d.*")
