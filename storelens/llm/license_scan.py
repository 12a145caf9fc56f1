"""Find the licence of every file: its own notice, else the nearest licence file above it.

A text is cut where lines, sentences and clauses end. Every run of consecutive
pieces is compared with licence notices by the cosine of their TF-IDF vectors, so
notices are found however they wrap and whatever shares their line. Runs grow until
they are longer than every notice. Licence files are also compared as a whole with
full licence texts. Document frequencies are counted over all files. A run can only
reach the threshold if it holds one of a notice's heaviest words, so all others are
skipped before any vector is built. Files without a notice inherit from the closest
directory that holds a licence file, found by joining the distinct directories'
ancestors. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.catalog import let
from storelens.llm.common import stored

REDISTRIBUTION = "Redistribution and use in source and binary forms, with or without modification, are permitted"
RESERVED = "All rights reserved."
#: Versions of the GNU licences: name, title, and version as their notices put it.
GNU = [
    ("AGPL-3.0", "Affero General", "version 3"), ("GPL-2.0", "General", "version 2"), ("GPL-3.0", "General", "version 3"),
    ("LGPL-2.1", "Lesser General", "version 2.1"), ("LGPL-3.0", "Lesser General", "version 3"),
]
#: Licence and the wording of a notice.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", REDISTRIBUTION),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("proprietary", RESERVED),
    *((f"CC-{short}-4.0", f"Creative Commons {name} 4.0 International Public License") for short, name in
      [("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-SA", "Attribution-ShareAlike")]),
    *((name, f"it under the terms of the GNU {title} Public License as published by the Free Software Foundation, either {version} of the License")
      for name, title, version in GNU),
    *((name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
       f"{title} Public License as published by the Free Software Foundation, either {version} of the License, or (at your option) any later version.")
      for name, title, version in GNU),
]
#: Wording that stands beside several licences; it decides only where nothing clearer is found, the lower number first.
VAGUE = {REDISTRIBUTION: 1, RESERVED: 2}
SIMILARITY = 0.8
BETWEEN_WORDS = "[^a-z0-9]+"
CLAUSE_END = r"[.,;:!?][^a-z0-9\s]*\s"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), BETWEEN_WORDS), lambda w: w != "")


def _split(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


def full_texts() -> list[tuple[str, str]]:
    """Licence and full text, from the files beside this module."""
    return [(file.stem, file.read_text()) for file in sorted((Path(__file__).parent / "licences").glob("*.txt"))]


def word_weights(files: DataFrame, texts: list[str]) -> tuple[dict[str, float], float]:
    """Inverse document frequency of every word of ``texts``, and that of a word no file has."""
    vocabulary = sorted({w for text in texts for w in _split(text)})
    used = F.array_intersect(_words(F.col("text")), F.split(F.lit(" ".join(vocabulary)), " "))
    counts = {r.word: r["count"] for r in files.select(F.explode(used).alias("word")).groupBy("word").count().collect()}
    total = files.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1 for w in vocabulary}, math.log(total + 1) + 1


def runs(text: Column, longest: int, needed: list[str]) -> Column:
    """The words of every run of consecutive pieces that holds a needed word.

    A run ends with the piece that takes it past ``longest`` words.
    """
    pieces = F.regexp_replace(F.regexp_replace(F.lower(text), CLAUSE_END, "\n"), r"[^a-z0-9\n]+", " ")
    marked = F.filter(F.split(F.regexp_replace(pieces, r"[ \n]*\n[ \n]*", " \n "), " "), lambda w: w != "")

    def between(words: Column, cuts: Column) -> Column:
        def starting(cut: Column, i: Column) -> Column:
            ends = F.filter(F.slice(cuts, i + 2, longest + 1), lambda end, k: F.element_at(cuts, i + k + 1) - cut - k <= longest)
            found = F.transform(ends, lambda end: F.slice(words, cut + 1, end - cut - 1))
            return F.filter(found, lambda run: F.arrays_overlap(run, F.split(F.lit(" ".join(needed)), " ")))

        return F.flatten(F.transform(cuts, starting))

    def cuts(words: Column) -> Column:
        marks = F.array_compact(F.transform(words, lambda w, i: F.when(w == "\n", i + 1)))
        return F.concat(F.array(F.lit(0)), marks, F.array(F.size(words) + 1))

    return let(marked, lambda words: let(cuts(words), lambda found: between(words, found)))


def heaviest_words(vector: dict[str, float], similarity: float) -> set[str]:
    """Words of a unit vector without which no cosine can reach ``similarity``."""
    rest, needed = sum(x * x for x in vector.values()), set()
    for word, x in sorted(vector.items(), key=lambda item: (-item[1], item[0])):
        if math.sqrt(max(rest, 0.0)) < similarity - 1e-9:
            break
        needed.add(word)
        rest -= x * x
    return needed


def own_notices(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, similarity: float = SIMILARITY) -> DataFrame:
    """(path, licence, cosine): the best notice or full text of each file that has one; ties go to the first licence by name."""
    full = full_texts()
    weights, unseen = word_weights(files, [text for _, text in notices + full])
    rows, needed = [], set()
    for number, (licence, text) in enumerate(notices + full):
        counts, whole = Counter(_split(text)), number >= len(notices)
        norm = math.sqrt(sum((n * weights[w]) ** 2 for w, n in counts.items()))
        vector = {w: n * weights[w] / norm for w, n in counts.items()}
        if not whole:
            needed |= heaviest_words(vector, similarity)
        rows += [(number, licence, VAGUE.get(text, 0), whole, w, x) for w, x in vector.items()]
    terms = files.sparkSession.createDataFrame(rows, "notice int, licence string, vague int, whole boolean, word string, weight double")
    idf = files.sparkSession.createDataFrame(list(weights.items()), "word string, idf double")

    longest = max((len(_split(text)) for _, text in notices), default=0)
    candidate = rf"(?i)(^|[^a-z0-9])({'|'.join(sorted(needed))})($|[^a-z0-9])"
    version = F.xxhash64("text").alias("version")
    parts = files.where(F.col("text").rlike(candidate)).select(
        "path", version, F.lit(False).alias("whole"), F.posexplode(runs(F.col("text"), longest, sorted(needed))).alias("part", "words")
    ).unionByName(files.where(_is_licence_file(F.col("path"))).select(
        "path", version, F.lit(True).alias("whole"), F.lit(0).alias("part"), _words(F.col("text")).alias("words")
    ))
    key = ["path", "version", "whole", "part"]
    words = (
        parts.select(*key, F.explode("words").alias("word")).where(F.col("word") != "\n")
        .groupBy(*key, "word").agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(idf), "word", "left").withColumn("x", F.col("n") * F.coalesce("idf", F.lit(unseen)))
    )
    words = stored(words, "notice-words")
    norms = words.groupBy(*key).agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"))
    products = words.join(F.broadcast(terms), ["word", "whole"]).groupBy(*key, "notice", "licence", "vague").agg(F.sum(F.col("x") * F.col("weight")).alias("product"))
    matched = products.join(norms, key).select("path", "licence", "vague", F.round(F.col("product") / F.col("norm"), 9).alias("cosine"))
    best = matched.where(F.col("cosine") >= similarity).groupBy("path", "licence", "vague").agg(F.max("cosine").alias("cosine"))
    return best.groupBy("path").agg(F.min_by(F.struct("licence", "cosine"), F.struct("vague", -F.col("cosine"), "licence")).alias("best")).select("path", "best.*")


def _is_licence_file(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1).rlike(LICENCE_FILE)


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, similarity: float = SIMILARITY) -> DataFrame:
    """(path, licence, cosine, found_in) for every row of ``files`` (path, text).

    ``found_in`` is the path that holds the notice, null with the licence where
    there is none. Null texts have no notice; a null path gets no licence.
    Repeated paths share the best notice among them. An empty table gives no
    rows; other columns are ignored.
    """
    files = files.select("path", "text")
    own = stored(own_notices(files, notices, similarity), "own-notices")
    directory = _directory(F.col("path"))
    sources = (
        own.where(_is_licence_file(F.col("path"))).groupBy(directory.alias("above"))
        .agg(F.min_by(F.struct("licence", "cosine", "path"), F.struct(-F.col("cosine"), "licence", "path")).alias("source"))
    )
    directories = files.where("path is not null").select(directory.alias("directory")).distinct()
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = stored(
        directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(sources, "above")
        .groupBy("directory").agg(F.max_by("source", F.length("above")).alias("source")),
        "inherited",
    )
    paths = files.select("path", directory.alias("directory"))
    found = paths.join(own, "path", "left").join(nearest, "directory", "left")
    return found.select(
        "path", F.coalesce("licence", "source.licence").alias("licence"), F.coalesce("cosine", "source.cosine").alias("cosine"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("source.path")).alias("found_in"),
    )
