"""Operators with an exact result, compared with plain loops over small invented rows."""
import hashlib
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from hatesift.llm import decontamination, quality_rules, simhash, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeated_passages(spark, documents, corpus, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 5000)
    docs = documents(corpus).repartition(5)
    got = {r["doc_id"]: r for r in substring_dedup.repeat_digests(docs).collect()}
    seen, assert_removed = set(), 0
    for i, text in enumerate(corpus):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))
        assert got[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        assert_removed += len(gone)
    assert assert_removed > 500


def test_a_common_short_line_does_not_fill_one_bucket(spark, monkeypatch):
    """Windows around a shared line of 19 words differ, but most have their smallest k-gram in it."""
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 30_000)
    line = " ".join(f"line{i}" for i in range(19))
    own = lambda doc, side: " ".join(f"{side}{doc}x{i}" for i in range(12))
    rows = [(i, 0, f"{own(i, 'a')} {line} {own(i, 'b')}") for i in range(3000)]
    texts = spark.createDataFrame(rows, "order_id long, version int, text string")
    sizes = [r["n"] for r in substring_dedup.windows_by_bucket(texts).groupBy("bucket").agg(
        (F.sum(F.octet_length("hashes")) / 7).alias("n")).collect()]
    assert sum(sizes) == 3000 * (12 + 19 + 12 - 19)
    assert max(sizes) < 12_000


def test_removal_keeps_clean_rows_and_columns(documents):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = {r["doc_id"]: r for r in substring_dedup.remove_repeats(
        documents([passage, passage, f"new  {passage}\nend", None, "", "clean \n text"])).collect()}
    assert set(rows) == {0, 2, 3, 4, 5}
    assert (rows[2]["text"], rows[2]["n_chars"]) == ("new end", 7)
    assert rows[5]["text"] == "clean \n text" and rows[3]["text"] is None and rows[2]["source"] == "made up"


def test_texts_without_ids_are_told_apart(documents):
    """Each of several texts without an id has its own runs; a shared passage stays in exactly one."""
    passage = " ".join(f"w{i}" for i in range(30))
    texts = [" ".join([f"own{i}x{j}" for j in range(5 * i)] + [passage]) for i in range(8)]
    rows = substring_dedup.repeat_digests(documents([(None, t) for t in texts])).collect()
    assert sorted(r["n_words"] for r in rows) == [30 + 5 * i for i in range(8)]
    assert sorted(r["n_removed"] for r in rows) == [0] + [30] * 7


def brute_fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """Group of each position: smallest position reachable over fingerprints within two bits."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if group[j] < group[i] and bin(a ^ b).count("1") <= 2:
                    group[i], changed = group[j], True
    return group


def test_near_duplicates(documents, corpus):
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents(corpus)).collect()}
    prints = [brute_fingerprint(t) for t in corpus]
    assert [got[i]["fp"] % 2**64 for i in range(len(corpus))] == prints
    assert [got[i]["component_id"] for i in range(len(corpus))] == smallest_reachable(prints)


@pytest.mark.parametrize("crowded", [2, 256])
def test_links_of_close_fingerprints(spark, crowded, monkeypatch):
    """Chains and dense clusters, by pairwise comparison and by masking two bits."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    chain = [0]
    for bit in range(0, 62, 2):
        chain.append(chain[-1] | 3 << bit)
    cluster = [0xABCDEF0123456789 ^ (1 << i) ^ (1 << j) for i in range(8) for j in range(40, 44)]
    prints = sorted({*chain, *cluster, 0x5555555555555555, 2**64 - 1})
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    parts = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    expected = defaultdict(set)
    for p, g in zip(signed, smallest_reachable(prints)):
        expected[g].add(p)
    found = defaultdict(set)
    for p in signed:
        found[parts.get(p, p)].add(p)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_quality_ledger(documents, corpus):
    texts = [*corpus, "a b\nc\n\na b\n \n \nc", "#tag <b>*x*</b> | $5 & 10%", "é ß\n" * 12]
    ledger = quality_rules.apply_policy(quality_rules.quality_ledger(documents(texts)))
    got = {r["doc_id"]: r for r in ledger.collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated)), text
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_policy_ablation(documents):
    fine = " ".join(f"word{i}" for i in range(30))
    ledger = quality_rules.quality_ledger(documents([fine, "short", "short !!!", fine.replace(" ", "!! ")]))
    rows = {r["rule"]: (r["rejected"], r["rejected_alone"]) for r in quality_rules.policy_ablation(ledger).collect()}
    assert rows["too_short"] == (2, 1) and rows["shouting"] == (2, 1) and rows["symbols"] == (0, 0)


def brute_hits(text, items):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    words, hit, found = find(text), set(), set()
    for item, passage in items:
        parts = find(passage)
        n = min(10, len(parts))
        windows = {tuple(parts[i:i + n]) for i in range(len(parts) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(words), len(hit), found


def test_benchmark_hits(spark, documents, corpus):
    long = [t for t in corpus if t and len(t.split()) > 30]
    items = [(7, " ".join(long[0].split()[5:25]).upper()), (8, ", ".join(long[3].split()[:10])), (9, "one"), (10, ""),
             (11, None), (12, " ".join(long[5].split()[3:7])), (7, " ".join(long[6].split()[:14])), (13, long[8])]
    texts = [*corpus, "ONE-one two", "Önè one"]
    hits = decontamination.benchmark_hits(documents(texts), spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: r for r in hits.collect()}
    for i, text in enumerate(texts):
        assert (got[i]["n_words"], got[i]["n_hit"], set(got[i]["items"])) == brute_hits(text, items)
    assert sum(r["n_hit"] > 0 for r in got.values()) > 5


@pytest.mark.parametrize("operator", [
    substring_dedup.repeat_digests, simhash.near_duplicate_groups, quality_rules.quality_ledger,
    lambda docs: decontamination.benchmark_hits(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
])
def test_empty_null_and_repeated_rows(documents, operator):
    """Every row gets a result, whatever is null or repeated, and whatever other columns are called."""
    text = " ".join(f"t{i}" for i in range(40))
    docs = documents([(1, text), (1, text), (None, text), (None, None), (2, "")])
    for extra in ("key", "fp", "order_id", "version", "repeats", "words", "bucket", "n_words", "component_id"):
        docs = docs.withColumn(extra, F.lit("x"))
    assert operator(docs).count() == 5
    assert operator(docs.limit(0)).count() == 0
