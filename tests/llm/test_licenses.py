"""Templates accept exactly the texts whose mandatory wording matches."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from vitrina.llm.licenses import NOTICES, PHRASES, Template, scan_licenses
from vitrina.llm.words import words_of


def length(wording: str, text: str) -> int:
    words = words_of(pa.array([text]))
    return Template("x", wording).match(words, 0, len(words.hash))


def test_optional_and_replaceable_regions():
    rule = "permission to use [and copy [freely]] this {0-2} is granted"
    assert length(rule, "permission to use this is granted") == 6
    assert length(rule, "Permission to use and copy, this X Y is GRANTED") == 10
    assert length(rule, "permission to use and copy freely this software is granted and more") == 10
    for text in ("permission to use freely this is granted", "permission to use this a b c is granted",
                 "permission to use this is", "permission to copy this is granted", ""):
        assert length(rule, text) == 0
    assert length("a b {1-3}", "a b") == 0 and length("a b {1-3}", "a b c d e f") == 5


def test_templates_must_be_anchored():
    for wording in ("[a] b c", "a {0-3} b", "a", "a b [c"):
        with pytest.raises(ValueError):
            Template("x", wording)


def test_whole_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = scan_licenses(documents, PHRASES + NOTICES).collect()
    assert len(rows) == documents.count()
    found = 0
    for r in rows:
        text = re.sub("[A-Z]+", lambda m: m.group().lower(), r.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        assert r.n_words == len(words)
        wanted = sorted((k, t.name) for t in PHRASES for k in range(len(words))
                        if words[k:k + t.mandatory] == t.wording.split())
        got = sorted((m.word, m.name) for m in r.matches if m.name.startswith("phrase-"))
        assert got == wanted
        found += len(got)
    assert found


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (2, "CC-BY NC " * 3000, None), (2, "CC-BY NC " * 3000, None)],
                               "doc_id long, text string, matches string")
    rows = scan_licenses(df, PHRASES).collect()
    assert sorted((r.doc_id, r.n_words, len(r.matches)) for r in rows) == [(1, 0, 0), (1, 0, 0), (2, 9000, 3000), (2, 9000, 3000)]
    assert scan_licenses(df.limit(0), PHRASES).collect() == []


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the “Software”), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software."""


@pytest.mark.parametrize("text,labels", [
    ("Mozilla Public License, v. 2.0", {"mpl-2"}), ("Mozilla Public License Version 2.0", {"mpl-2"}),
    ("Mozilla Public License Version 1.1", set()), ("Mozilla Public License", set()),
    ("GNU General Public License v2.0", {"gpl-2"}), ("GNU General Public License version 3", {"gpl-3"}),
    ("GNU General Public License as published by the Free Software Foundation; either version 2 of the License", {"gpl-2"}),
    ("GNU General Public License version 1", set()), ("GNU Affero General Public License v3", {"agpl-3"}),
    ("Creative Commons Attribution 4.0 International", {"cc-by"}), ("Creative Commons Attribution-ShareAlike 4.0", {"cc-by-sa"}),
    ("Creative Commons Attribution-NonCommercial 4.0 International", {"cc-by-nc"}), ("CC0 1.0 Universal", {"cc0"}),
    (MIT, {"mit"}), (MIT.replace("“Software”", "'Software'"), {"mit"}), (MIT.replace("“Software”", "„ Software “"), {"mit"}),
    (MIT.replace("without restriction", "with restrictions"), set()),
    (BSD, {"bsd"}), (BSD + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
     or promote products derived from this software without specific prior written permission.""", {"bsd", "bsd-3"}),
    ("This is free and unencumbered software released into the public domain.", {"unlicense"}),
    ("This is free software released into the public domain.", set()),
])
def test_real_wording_and_near_misses(text, labels):
    words = words_of(pa.array([text]))
    assert {t.label for t in NOTICES if t.match(words, 0, len(words.hash))} == labels


def test_exact_phrases_count_quotation_marks():
    words = words_of(pa.array(["under the “MIT” license"]))
    assert not PHRASES[0].match(words, 0, 4)
    assert Template("x", "under the mit license").match(words, 0, 4) == 4
