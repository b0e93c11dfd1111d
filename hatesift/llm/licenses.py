"""Finding known licence notices in documents, also when slightly reworded.

Notices are compared by their five-word shingles (a shorter notice is one
shingle). The shingles of a document that stand in some notice are looked up in
an index, and a notice is found where a window a little longer than itself holds
enough of its shingles.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatesift.llm.common import bound, row_key, split_words

SHINGLE = 5
MIN_CONTAINMENT = 0.8
# A version number such as 2.1 is one word, and 2.0 the same word as 2.
WORD_SEPARATORS = r"[\x00-\-/:-`{-\x7f]+|(?<![0-9])\.|\.(?![0-9])|(?<=[0-9])\.0(?!\.?[0-9])"

CC_LICENSES = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivs", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivs",
}
CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
# (licence, name in its notices, version); without a version for texts that name none.
GNU_LICENSES = (
    *(("GPL", "General", v) for v in (None, "1.0", "2.0", "3.0")),
    *(("LGPL", "Lesser General", v) for v in (None, "2.0", "2.1", "3.0")),
    ("LGPL", "Library General", "2.0"),
    *(("AGPL", "Affero General", v) for v in (None, "3.0")),
)


def _gnu_notices() -> dict[str, tuple]:
    found: dict[str, tuple] = {}
    for code, name, version in GNU_LICENSES:
        number = version and version.removesuffix(".0")
        key = f"{code}-{version}" if version else code
        found[key] = found.get(key, ()) + (
            f"This work is licensed under the GNU {name} Public License" + (f", version {number}." if version else "."),
            "free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} Public License as published by the Free Software Foundation"
            + (f", either version {number} of the License" if version else ""))
    return found


def _cc_notices() -> dict[str, tuple]:
    title = lambda code, version: CC_LICENSES[code].replace("Derivs", "Derivatives" if version == "4.0" else "Derivs")
    return {f"CC-{code}-{version}": (
        f"Licensed under CC {code} {version}.",
        f"This work is licensed under a Creative Commons {title(code, version)} {version} {kind} License.")
        for code in CC_LICENSES for version, kind in CC_VERSIONS.items()}


# Short public notices by which texts declare their licence.
NOTICES = {
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    "Apache-1.1": ("Licensed under the Apache License, Version 1.1.",),
    **_gnu_notices(),
    **_cc_notices(),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1",),
    "ISC": ("Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "Zlib": ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "EPL-1.0": ("made available under the terms of the Eclipse Public License v1.0",),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0",
                "made available under the terms of the Eclipse Public License v. 2.0"),
    "CC0-1.0": ("Licensed under CC0 1.0.",
                "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "public domain": ("This work is in the public domain.",),
    "all rights reserved": ("All rights reserved.",),
}


def _words(text: str) -> list[str]:
    return [w for w in re.split(WORD_SEPARATORS, text.lower()) if w]


def _shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}


def telling_shingles(notices: dict) -> list[list[list[int]]]:
    """For each notice, sets of its shingles (by position) of which a match needs one each.

    One set holds the notice's version number. The others tell the notice from
    those of other licences that hold enough of it to pass for it.
    """
    texts = [(name, _words(text)) for name, group in notices.items() for text in group]
    everything = [(name, _shingles(words)) for name, words in texts]
    found = []
    for name, words in texts:
        own = [tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))]
        numbers = {w for w in words if any(c.isdigit() for c in w)}
        sets = [[i for i, s in enumerate(own) if numbers and numbers <= set(s)]]
        for other, shingles in everything:
            rest = [i for i, s in enumerate(own) if s not in shingles]
            if other != name and len(rest) <= (1 - MIN_CONTAINMENT) * len(own):
                sets.append(rest)
        found.append([list(s) for s in {tuple(s) for s in sets if s}])
    return found


def marker_words(notices: dict) -> list[str]:
    """Few words such that any text holding ``MIN_CONTAINMENT`` of a notice has one of them.

    For each notice they stand in more shingles than a match may lack.
    """
    chosen: list[str] = []
    texts = [_shingles(_words(t)) for group in notices.values() for t in group]
    enough = lambda shingles: sum(any(w in s for w in chosen) for s in shingles) > (1 - MIN_CONTAINMENT) * len(shingles)
    while missing := [s for s in texts if not enough(s)]:
        counts = Counter(w for shingles in missing for w in {w for s in shingles for w in s} if w not in chosen)
        chosen.append(max(counts, key=lambda w: (len(w) > 5, counts[w], len(w), w)))
    return chosen


def _notice_table(spark: SparkSession, notices: dict) -> DataFrame:
    """One row per notice: its shingles, those that tell it from others, and its windows.

    Windows are 1.25 notice lengths long, and start every ``step`` words.
    """
    texts = [(name, text) for name, group in notices.items() for text in group]
    rows = [(i, *text, telling) for i, (text, telling) in enumerate(zip(texts, telling_shingles(notices)))]
    df = (spark.createDataFrame(rows, "notice int, license string, text string, telling array<array<int>>")
          .withColumn("words", _split("text")).withColumn("length", F.size("words"))
          .withColumn("n", F.least("length", F.lit(SHINGLE)))
          .withColumn("shingles", _hashes(F.col("words"), F.col("n"))))
    quarter = F.floor(F.col("length") / 4).cast("int")
    telling = F.transform("telling", lambda positions: F.transform(positions, lambda i: F.get("shingles", i)))
    return df.select("notice", "license", "n", F.array_distinct("shingles").alias("shingles"), telling.alias("telling"),
                     (F.col("length") + quarter - F.col("n") + 1).alias("size"),
                     F.greatest(quarter, F.lit(1)).alias("step"))


def _split(text: str) -> Column:
    return split_words(F.lower(text), WORD_SEPARATORS)


def _hashes(words: Column, n: Column) -> Column:
    """Hash of every run of ``n`` words, in order; none if there are fewer words."""
    return bound(words, lambda w: F.transform(
        F.slice(F.sequence(F.lit(1), F.size(w) + 1), 1, F.greatest(F.size(w) - n + 1, F.lit(0))),
        lambda i: F.xxhash64(F.slice(w, i, n))))


def license_matches(docs: DataFrame, notices: dict = NOTICES) -> DataFrame:
    """One row per document row and licence found: doc_id, license, containment, first_word.

    ``containment`` is the largest share of a notice's shingles found in one
    window, ``first_word`` the position of the first such window. A licence
    without a version is reported only if no version of it is found. Texts without
    a notice (null and empty ones too) have no row. Repeated rows with the same
    id and text count once. ``notices`` is a short list and is broadcast; other
    columns are ignored.
    """
    table = _notice_table(docs.sparkSession, notices)
    index = table.select("notice", "n", "size", "step", F.explode("shingles").alias("hash"))
    known: dict[int, set[int]] = {}
    for row in index.select("n", "hash").distinct().collect():
        known.setdefault(row["n"], set()).add(row["hash"])

    def found(words: Column) -> Column:
        """Position and hash of the shingles that stand in a notice."""
        return F.concat(*(F.filter(
            F.transform(_hashes(words, F.lit(n)), lambda h, i: F.struct(i.alias("at"), h.alias("hash"))),
            lambda s: s["hash"].isin(*hashes)) for n, hashes in sorted(known.items())))

    shingles = (docs.filter(F.lower("text").rlike("|".join(marker_words(notices))))
                .select(row_key().alias("key"), F.explode(bound(_split("text"), found)).alias("s"))
                .select("key", "s.at", "s.hash"))
    first = F.greatest(F.ceil((F.col("at") - F.col("size") + 1) / F.col("step")), F.lit(0))
    windows = (shingles.join(F.broadcast(index.drop("n")), "hash")
               .withColumn("window", F.explode(F.sequence(first, F.floor(F.col("at") / F.col("step")))))
               .groupBy("key", "notice", (F.col("window") * F.col("step")).alias("start"))
               .agg(F.collect_set("hash").alias("part"))
               .join(F.broadcast(table.select("notice", "license", "shingles", "telling")), "notice"))
    matches = (windows.withColumn("share", F.size("part") / F.size("shingles"))
               .filter((F.col("share") >= MIN_CONTAINMENT) & F.forall("telling", lambda t: F.arrays_overlap(t, "part")))
               .groupBy("key", "license").agg(F.max("share").alias("containment"), F.min("start").alias("first_word"))
               .groupBy("key").agg(F.collect_list(F.struct("license", "containment", "first_word")).alias("found")))
    versions = lambda m: F.exists("found", lambda o: F.startswith(o["license"], F.concat(m["license"], F.lit("-"))))
    return (matches.select("key", F.explode(F.filter("found", lambda m: ~versions(m))).alias("m"))
            .select(F.col("key.id").alias("doc_id"), "m.*"))
