"""Quality scores, URL rules and licence scans."""

from __future__ import annotations

import random
import textwrap

from weft.llm.licences import KNOWN_LICENCES, known_digests, scan_licences
from weft.llm.quality import score_documents, train
from weft.llm.url_filter import judge_urls


def test_quality_on_held_out_documents(spark, documents):
    pick = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        good = i % 5 != 0
        words = ["".join(pick.choice("abcdeiou") for _ in range(pick.randint(2, 8))) for _ in range(60)]
        rows.append((i, " ".join(words if good else [w + "$$$" for w in words])))
        labels.append((i, int(good)))
    docs = spark.createDataFrame([(*row, False, 0) for row in rows], "doc_id long, text string, good boolean, _id int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    model = train(docs, marks)
    held = score_documents(docs, model).where("held_out").join(marks, "doc_id").collect()
    assert len(held) > 200 and sum(r["predicted"] == r["quality"] for r in held) >= 0.95 * len(held)
    odd = score_documents(documents, model)
    assert odd.where("score BETWEEN 0 AND 1").count() == documents.count()
    assert train(docs.where("false"), marks) is None
    assert {r["score"] for r in score_documents(documents, None).collect()} == {0.5}


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), (None, "/", "block"),
                                   ("org", "/fr", "block")], "host string, path string, verdict string")
    want = {"http://A.Example.NET/en/1": ("example.net/en/", "allow"), "https://example.net/de?x=/en/": ("net/", "block"),
            "http://example.net": (None, "allow"), "http://notexample.net/en/": ("net/", "block"),
            "ftp://b.org/france": ("org/fr", "block"), "b.net/": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate([*want, *want])],
                                  "page_id long, url string, host string")
    got = [(r["rule"], r["verdict"]) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [*want.values()] * 2
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules.where("false")).collect()} == {"allow"}


def test_licences(spark, documents, no_documents):
    known = known_digests(spark, KNOWN_LICENCES)
    isc = dict((name, text) for name, text in KNOWN_LICENCES)["ISC"]
    texts = ["Copyright (c) 2020 Someone\n\n" + isc.upper().replace(",", " ,"), "Own words.\nReleased under the MIT licence\nmore",
             "Released under the MIT License, mostly", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["licence"], r["notices"]) for r in scan_licences(docs, known).collect()}
    assert got == {0: ("ISC", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}
    assert scan_licences(documents, known).count() == documents.count()
    assert scan_licences(no_documents, known).count() == 0


BSD_2_CLAUSE = """BSD 2-Clause License

Copyright (c) 2020, Someone

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def test_full_licence_texts(spark):
    known = known_digests(spark, KNOWN_LICENCES)
    docs = spark.createDataFrame([(0, BSD_2_CLAUSE)], "doc_id long, text string")
    assert [r["licence"] for r in scan_licences(docs, known).collect()] == ["BSD-2-Clause"]
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only",
            "MPL-2.0"} <= {r["licence"] for r in known.collect()}


def test_licence_files_with_titles(spark):
    texts = dict((name, text) for name, text in KNOWN_LICENCES if "\n" in text)
    files = [("MIT", "MIT License\n\nCopyright (c) 2020 Someone\n\n" + texts["MIT"]),
             ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n" + texts["MIT"]),
             ("ISC", "ISC License\n\nCopyright (c) 2020, Someone\n\n" + texts["ISC"]), ("MIT", texts["MIT"])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(files)], "doc_id long, text string")
    got = scan_licences(docs, known_digests(spark, KNOWN_LICENCES)).orderBy("doc_id").collect()
    assert [r["licence"] for r in got] == [name for name, _ in files]


def test_licences_wrapped_at_any_width(spark):
    texts = dict((name, text) for name, text in KNOWN_LICENCES if "\n" in text) | {"BSD-2-Clause": BSD_2_CLAUSE}
    rows = [(name, "\n\n".join(textwrap.fill(" ".join(part.split()), width) for part in text.split("\n\n")))
            for name, text in texts.items() for width in range(60, 101)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = scan_licences(docs, known_digests(spark, KNOWN_LICENCES)).orderBy("doc_id").collect()
    assert [r["licence"] for r in got] == [name for name, _ in rows]
