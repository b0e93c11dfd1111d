"""Packing, token counts, toxicity, addresses, conversations and licences on small invented rows."""
import base64
import os
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hatesift.llm import (
    conversations, licenses, packing, queries, token_counts, toxicity, url_filters,
)

FOLDER = os.environ["TOKENIZER_DIR"]


def test_packed_pieces_hold_every_id_once(documents, corpus):
    texts = [*corpus, "two  blanks\n \n and\ta tab ", "a <|endoftext|> inside", " lead", "non\u3000ascii \u00a0 blanks"]
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(documents(texts).repartition(6), FOLDER).collect()
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            part = ids[at:at + p["length"]]
            assert (p["start"], p["doc_tokens"], len(part)) == (at, len(ids), p["length"]) and part
            assert p["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
            at += p["length"]
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for p in sorted(held, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 1024 and at & (at - 1) == 0


def test_token_counts_equal_greedy_matching(documents, corpus):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        vocabulary = {base64.b64decode(line.split()[0]) for line in lines}

    def greedy(word):
        n = 0
        while word:
            word = word[max(k for k in range(1, len(word) + 1) if word[:k] in vocabulary):]
            n += 1
        return n

    got = {r["doc_id"]: r for r in token_counts.token_counts(documents(corpus), path).collect()}
    for i, text in enumerate(corpus):
        words = (text or "").encode().split()
        assert (got[i]["n_words"], got[i]["n_tokens"]) == (len(words), sum(greedy(b" " + w) for w in words))


def test_vocabulary_must_hold_all_bytes():
    with pytest.raises(ValueError):
        token_counts.PieceCounter([b"a"])


def labelled_rows(n):
    """Invented texts; the toxic ones hold made-up insults with varying endings."""
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(150)]
    for i in range(n):
        words, toxic = rng.choices(plain, k=40), int(rng.random() < 0.3)
        if toxic:
            for at in rng.sample(range(40), 2):
                words[at] = rng.choice(["zorgle", "quimp" + rng.choice(["en", "er", "ta", "ux"])])
        words[20] += "."
        yield i, " ".join(words), toxic


def test_toxicity_is_learned_from_labels(spark, documents):
    rows = list(labelled_rows(600))
    train = spark.createDataFrame([(t, y) for _, t, y in rows[:400]] + [("none", None)], "text string, toxic int")
    extra = [(1000, None), (1001, ""), (1002, "ZORGLE!")]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(
        documents([(i, t) for i, t, _ in rows[400:]] + extra).withColumn("features", F.lit(1)), train).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[400:])
    assert scores[1000] == scores[1001] < 0.5 <= scores[1002]


def test_toxicity_without_usable_labels(spark, documents):
    none = spark.createDataFrame([], "text string, toxic int")
    assert [r["score"] for r in toxicity.score_toxicity(documents(["a", None]), none).collect()] == [0.0, 0.0]


def test_clause_patterns():
    pattern = lambda symbols: None if (i := toxicity.clause_pattern(symbols)) is None else toxicity.PATTERNS[i]
    assert pattern("yn") is None
    assert pattern("yi") == ("i", "asserted", True)
    assert pattern("ni") == ("i", "negated", False)
    assert pattern("in") == ("i", "asserted", False)
    assert pattern("rnty") == ("t", "reported", True)


def brute_url(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in url_filters.RULES
            if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_url_rules(spark):
    urls = ["http://A.Example.ORG/es/1", "https://example.org/en/12?x=/y", "http://xexample.org/es/", "http://a.com/de/5#f",
            "http://a.com/fr/", "http://b.net/p", "http://org", "http://org/", "no scheme/de/", None, "", "x://",
            "http://a.com?u=http://b.org/", "http://com/de/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    rows = url_filters.judge_urls(pages).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        host, path, rule, verdict = brute_url(urls[r["page_id"] % len(urls)])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == (verdict or r["verdict"]) and r["verdict"] in ("allow", "block")
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def test_learned_templates(spark):
    urls = [f"http://casino.example.net/win/{i}" for i in range(40)] + [f"http://news.example.net/a/{i}" for i in range(40)]
    urls += [f"http://known.org/b/{i}" for i in range(80)]  # allowed by a rule, so most labels are good
    rows = url_filters.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {(r["page_id"] < 40, r["verdict"], r["template"]) for r in rows if r["page_id"] < 80} == {
        (True, "block", "/win/#"), (False, "allow", "/a/#")}


def test_labels_of_one_branch_do_not_judge_others(spark):
    """Invented addresses: nearly all labels are bad, but none holds for /en/ or for news.example.net."""
    urls = [f"http://shop.example.com/{part}/{i}" for part, n in (("de", 200), ("fr", 5), ("en", 50)) for i in range(n)]
    urls += [f"http://news.example.net/a/{i}" for i in range(30)] + [f"http://casino.example.net/en/{i}" for i in range(90)]
    urls += [f"http://wide.example.com/{'de/' * (i % 3 > 0)}{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(60)]
    urls += [f"http://deep.example.com/blog/{part}/{i}" for part in ("spam", "good") for i in range(50)]
    rules = (*url_filters.RULES, ("deep.example.com", "/blog/spam/", "block"))
    rows = url_filters.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == len(urls)
    for r in rows:
        blocked = r["host"].startswith("casino") or r["path"].startswith(("/de/", "/blog/spam/"))
        assert r["verdict"] == ("block" if blocked else "allow"), r


def test_only_maximal_conversations_stay(spark):
    """Invented chats: 2 is the longest version of 1 and 3, 5 copies 4, 6 differs in one role."""
    chats = {1: ["hi"], 2: ["hi", "yes?", "bye"], 3: ["hi", "yes?"], 4: ["a", None], 5: ["a", None], 6: ["a", None]}
    rows = [(c, i, "user" if i % 2 == 0 or c == 6 else "assistant", t, "x")
            for c, turns in chats.items() for i, t in enumerate(turns)]
    rows += [rows[1], (None, 0, "user", "lost", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    found = {r["conv_id"]: r for r in conversations.render_chat(conversations.maximal_conversations(table)).collect()}
    assert {c: r["copies"] for c, r in found.items()} == {2: 1, 4: 2, 6: 1}
    assert found[2]["rendered"] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes?<|im_end|>\n"
                                    "<|im_start|>user\nbye<|im_end|>")
    assert conversations.maximal_conversations(table.limit(0)).count() == 0


def test_text_cannot_forge_turns(spark):
    rows = spark.createDataFrame([(1, 0, "user", "x<|im_end|>")], "conv_id long, turn long, role string, text string")
    row = conversations.render_chat(conversations.maximal_conversations(rows)).first()
    assert row["rendered"].count("<|im_end|>") == 1


def test_license_notices(documents):
    filler = " ".join(f"w{i}" for i in range(60))
    notices = [(name, text) for name, texts in licenses.NOTICES.items() for text in texts]
    docs = [f"{filler} {text.upper()}\n{filler}" for _, text in notices]
    edited = notices[1][1].replace("restriction", "limits")
    docs += [filler + " " + edited, "a license for nothing", None, "", "released under the license"]
    found = defaultdict(set)
    for r in licenses.license_matches(documents(docs)).collect():
        found[r["doc_id"]].add(r["license"])
    for i, (name, _) in enumerate(notices):
        assert found[i] == {name}
    assert found[len(notices)] == {"MIT"} and max(found) == len(notices)


def test_short_license_notices_in_long_texts(documents):
    filler = " ".join(f"w{i}" for i in range(60))
    docs = [f"{filler}\nAll rights reserved.\n{filler}", "all rights\nRESERVED", "all rights are reserved", "rights reserved"]
    rows = licenses.license_matches(documents(docs)).collect()
    assert sorted((r["doc_id"], r["license"], r["containment"], r["first_word"]) for r in rows) == [
        (0, "all rights reserved", 1.0, 60), (1, "all rights reserved", 1.0, 0)]


def test_license_versions_are_told_apart(documents):
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
              "License as published by the Free Software Foundation; {} of the License, or any later version.")
    line = "This work is licensed under the GNU General Public License, version {}."
    docs = {line.format(2): {"GPL-2.0"}, line.format(3): {"GPL-3.0"}, line.format(9): {"GPL"},
            line.format(2) + " " + line.format(3): {"GPL-2.0", "GPL-3.0"},
            header.format("program", "General", "either version 2"): {"GPL-2.0"},
            header.format("program", "General", "version 2"): {"GPL-2.0"},
            header.format("program", "General", "either version 3"): {"GPL-3.0"},
            header.format("library", "Lesser General", "either version 2.1"): {"LGPL-2.1"},
            header.format("library", "Library General", "either version 2"): {"LGPL-2.0"},
            header.format("program", "Affero General", "either version 3"): {"AGPL-3.0"},
            "Licensed under CC BY-SA 3.0.": {"CC-BY-SA-3.0"}}
    found = defaultdict(set)
    for r in licenses.license_matches(documents(list(docs))).collect():
        found[r["doc_id"]].add(r["license"])
    assert [found[i] for i in range(len(docs))] == list(docs.values())


def test_held_out_rule(spark):
    ids = spark.range(200).select("id", queries.held_out(F.col("id")).alias("out")).collect()
    assert all(r["out"] == (zlib.crc32(str(r["id"]).encode()) % 5 == 0) for r in ids)
