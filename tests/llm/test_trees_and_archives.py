"""Licence inheritance and revisit resolution on small made-up file trees and archives."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidemark.llm.license_templates import APACHE_HEADER, BSD_TEXT, BSD_THIRD, GPL_HEADER, ISC_TEXT, MIT_TEXT, TEMPLATES
from tidemark.llm.licenses import notice_matches, scan_licenses
from tidemark.llm.revisits import canonical_url, resolve_revisits


def test_own_notice_wins_then_the_nearest_licence_file(spark):
    files = [("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/x.py", "text"), ("a/b/c/LICENSE", "head\nReleased under the MIT License."),
             ("a/b/c/d/y.py", None), ("a/b/c/d/z.py", "code\nLicensed under CC BY-NC 4.0.\nmore"), ("q/x.py", "we hold a driving license and many other long words in this sentence"),
             ("LICENSE.txt", "no notice"), (None, "Released under the MIT License."), ("a/b/x.py", "text")]
    words = [(f"other/{i}", "the under of text license" if i % 2 else "plain words") for i in range(30)]
    table = spark.createDataFrame([(p, t, 1) for p, t in files + words], "path string, text string, license int")
    got = {r.path: (r.license, r.found_in) for r in scan_licenses(spark, table).collect()}
    assert got["a/LICENSE"] == ("Apache-2.0", "a/LICENSE") and got["a/b/x.py"] == ("Apache-2.0", "a/LICENSE")
    assert got["a/b/c/d/y.py"] == ("MIT", "a/b/c/LICENSE") and got["a/b/c/d/z.py"] == ("CC-BY-NC-4.0", "a/b/c/d/z.py")
    assert got["q/x.py"] == got["LICENSE.txt"] == got[None] == (None, None)
    assert scan_licenses(spark, table).count() == len(files) + len(words)
    assert scan_licenses(spark, table.limit(0)).count() == 0


def test_licence_file_at_the_root_holds_for_all_below(spark):
    files = [("LICENSE", "Released under the MIT License."), ("src/a.py", "code"), ("b.py", "code"), ("c/COPYING", "Licensed under CC BY 4.0"), ("c/d/e.py", None)]
    words = [(f"other/{i}", "the under of text license" if i % 2 else "plain words") for i in range(30)]
    got = {r.path: r.found_in for r in scan_licenses(spark, spark.createDataFrame(files + words, "path string, text string")).collect()}
    assert [got[p] for p, _ in files] == ["LICENSE", "LICENSE", "LICENSE", "c/COPYING", "c/COPYING"]


#: Files made up for the tests, with the licence that each states.
STATED = {
    "This project is licensed under the MIT License": "MIT",
    "Copyright 2020 Example. Released under the MIT License.": "MIT",
    "Released under the MIT License by Example": "MIT",
    "# Licensed under the Apache\n# License, Version 2.0 by us\nimport this": "Apache-2.0",
    "// SPDX-License-Identifier: MIT OR Zlib */\ncode": "MIT OR Zlib",
    "# " + APACHE_HEADER.strip().replace("\n", "\n# ") + "\n\nimport this": "Apache-2.0",
    "/*\n * Copyright Example\n *" + GPL_HEADER.format(kind="Lesser General", version=3) + "\n */\n\ncode": "LGPL-3.0",
    "Copyright (c) 2021 Example\n" + MIT_TEXT: "MIT",
    "Copyright (c) 2021 Example\n" + ISC_TEXT: "ISC",
    "Copyright (c) 2021 Example\n" + BSD_TEXT.format(third=""): "BSD-2-Clause",
    "Copyright (c) 2021 Example\n" + BSD_TEXT.format(third=BSD_THIRD): "BSD-3-Clause",
    "Licensed under the Zlib license": None,
    "The MIT License is popular among those who write small tools for others and give them away to everybody": None,
    "permission " + "and many plain words without any notice " * 20_000: None,
}


@pytest.fixture(scope="module")
def stated(spark):
    rows = [(f"f{i}", text) for i, text in enumerate(STATED)] + [(f"plain/{i}", f"the text under is of no project {i}") for i in range(400)]
    return spark.createDataFrame(rows, "path string, text string")


def test_notices_headers_and_licence_texts_are_told_apart(spark, stated):
    got = {r.path: r.license for r in scan_licenses(spark, stated).collect()}
    assert [got[f"f{i}"] for i in range(len(STATED))] == list(STATED.values())


def test_similarity_is_the_cosine_of_weighted_words(spark, stated):
    """One-line notices against a plain computation."""
    def terms(text):
        return Counter(re.findall("[a-z0-9]+", text.lower()))

    texts = [terms(r.text) for r in stated.collect()]
    known = set().union(*(terms(t[2]) for t in TEMPLATES))

    def weigh(text):
        idf = {w: math.log((len(texts) + 1) / (sum(w in t for t in texts) + 1)) + 1 for w in [*terms(text), "license"]}
        return {w: n * (idf[w] if w in known else min(idf[w], idf["license"])) for w, n in terms(text).items()}

    def cosine(a, b):
        return sum(a[w] * b.get(w, 0) for w in a) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    got = {r.path: r.similarity for r in notice_matches(spark, stated, 0.1).collect()}
    for i, text in enumerate(list(STATED)[:3]):
        want = max(cosine(weigh(text), weigh(t[2])) for t in TEMPLATES if set(t[1].split()) <= set(terms(text)))
        assert got[f"f{i}"] == pytest.approx(want, abs=1e-6)


def test_spellings_of_one_page_are_equal(spark):
    urls = ["http://www.Example.com/a/?b=2&a=1&utm_source=x#top", "https://example.com:443/a?a=1&b=2", "example.com/a/?ref=y&a=1&b=2", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()]
    assert got == ["example.com/a?a=1&b=2"] * 3 + [None]


def test_revisits_match_a_plain_search(spark):
    start = datetime(2024, 1, 1)
    rows = [(f"s{i}", "response", f"http://e.com/{i % 3}", start + timedelta(minutes=37 * i), {"etag": f"t{i % 4}", "expires": "0", "server": "s"}, f"p{i}") for i in range(40)]
    rows += [(f"v{i}", "revisit", f"https://www.e.com/{i % 4}/", start + timedelta(minutes=53 * i), {"etag": f"W/t{i % 4}", "expires": "9", "server": "no"}, None) for i in range(30)]
    rows += [("n1", "revisit", None, start, None, None), ("n2", "revisit", "http://e.com/1", None, None, None), ("n3", "revisit", "http://e.com/1", start + timedelta(days=9), None, None)]
    table = spark.createDataFrame(rows, "record_id string, type string, url string, date timestamp, headers map<string, string>, payload string")
    got = {r.record_id: r for r in resolve_revisits(spark, table).collect()}
    assert len(got) == 33 and got["n1"].outcome == got["n2"].outcome == "missing" and got["n3"].outcome == "unchecked"
    for i in range(30):
        earlier = [k for k in range(40) if k % 3 == i % 4 and 37 * k < 53 * i]
        row = got[f"v{i}"]
        if not earlier:
            assert row.outcome == "missing" and row.source_id is None
            continue
        assert row.source_id == f"s{earlier[-1]}"
        assert row.outcome == ("match" if earlier[-1] % 4 == i % 4 else "changed")
        if row.outcome == "match":
            assert row.payload == f"p{earlier[-1]}" and row.headers == {"etag": f"W/t{i % 4}", "expires": "9", "server": "s"}
    assert resolve_revisits(spark, table.limit(0)).count() == 0
