import math
import re
from collections import Counter

from storelens.llm.license_scan import NOTICES, full_texts, scan_licences

FILES = [  # Files made up for the test.
    ("a/LICENSE", "Some title\nReleased under the MIT License."),
    ("a/x.py", "print(1)"),
    ("a/b/c/deep.py", None),
    ("a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3.\nMore."),
    ("a/b/own.py", "# Licensed under the Apache License, Version 2.0.\ncode " * 2),
    ("a/bc/y.py", "the license of a dog is not under any version"),
    ("z/none.py", "word " * 30_000),
    ("z/notes.txt", "license"),
    ("root.txt", ""),
    (None, "Licensed under CC BY-NC 4.0."),
    ("a/x.py", "print(1)"),
]


def plain(files):
    """Cosine of every line with every notice, then a walk up the folders."""
    words = lambda text: [w for w in re.split("[^a-z0-9]+", (text or "").lower()) if w]
    n, df = len(files), Counter(w for _, t in files for w in set(words(t)))
    known = {w for _, t in NOTICES for w in words(t)}
    idf = lambda w: math.log((n + 1) / (df[w] + 1)) + 1 if w in known else math.log(n + 1) + 1

    def cosine(a, b):
        a, b = ({w: k * idf(w) for w, k in Counter(words(x)).items()} for x in (a, b))
        norm = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
        return round(sum(x * b.get(w, 0) for w, x in a.items()) / norm, 9) if norm else 0

    own = {}
    for path, text in files:
        ranked = sorted((-cosine(line, notice), licence) for line in (text or "").split("\n") for licence, notice in NOTICES)
        if path and ranked[0][0] <= -0.8:
            own[path] = ranked[0][1]
    out = {}
    for path, _ in files:
        found = (own.get(path), path if path in own else None)
        folder = path
        while path and not found[0] and folder:
            folder = folder.rpartition("/")[0]
            held = [p for p in own if p.rpartition("/")[0] == folder and re.match("(?i)licen[cs]e|copying", p.rpartition("/")[2])]
            found = (own[held[0]], held[0]) if held else found
        out[path] = found
    return out


def test_equals_plain_walk(spark):
    df = spark.createDataFrame([(p, t, "x", 1.0) for p, t in FILES], "path string, text string, licence string, cosine double")
    rows = scan_licences(df).collect()
    assert len(rows) == len(FILES)
    expected = plain(FILES)
    assert {r.path: (r.licence, r.found_in) for r in rows if r.path} == {p: v for p, v in expected.items() if p}
    assert expected["a/b/c/deep.py"] == ("GPL-3.0", "a/b/COPYING.txt") and expected["a/bc/y.py"] == ("MIT", "a/LICENSE")
    assert scan_licences(df.limit(0)).collect() == []


def test_wrapped_and_shared_notices_and_full_texts(spark):
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
import os"""
    go = """// Copyright 2009 The Go Authors. All rights reserved.
// Use of this source code is governed by a BSD-style
// license that can be found in the LICENSE file.

package main"""
    files = {  # Files made up for the test.
        "h/three.py": (gnu.format(3), "GPL-3.0"), "h/two.py": (gnu.format(2), "GPL-2.0"), "h/main.go": (go, "BSD-3-Clause"),
        "h/one_line.py": (gnu.format(3).replace("\n# ", " "), "GPL-3.0"),
        "h/acme.c": ("/* Copyright (c) 2020 Acme Inc. All rights reserved. */", "proprietary"),
        "h/after.c": ("This tool sorts the mail of a whole office. Released under the MIT License. Enjoy!", "MIT"),
        "h/narrow.c": ("Licensed under\nthe Apache\nLicense,\nVersion 2.0.", "Apache-2.0"),
        "h/none.c": ("The version of this program sorts mail, and all of it is free.", None),
    }
    for licence, text in full_texts():
        files |= {f"{licence}/LICENSE": (f"Copyright (c) 2020 Acme Inc. All rights reserved.\n\n{text}", licence), f"{licence}/src/x.c": ("int x;", licence)}
    rows = scan_licences(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")).collect()
    assert {r.path: r.licence for r in rows} == {p: licence for p, (_, licence) in files.items()}
