"""Licence wording in texts, found by templates with optional and replaceable regions.

A template is written in a small markup over words::

    permission to use [and copy] this software {0-12} is granted

``[...]`` may be left out and ``{a-b}`` stands for a to b words of any kind; all other words are
mandatory and must stand exactly so, though typographic quotation marks around words don't
matter unless a template is ``exact``.  Each template is compiled into an automaton over
words.  Candidate places are found for a whole batch at once by the two words a template
begins with; only there do the automata run, on the whole text that follows.

Defined cases: null and empty texts have no words and no matches; repeated rows match alike;
places are counted from 0 in words, and every place is reported, overlapping ones too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vitrina.llm.words import Words, text_slices, words_of

ANY = None
_QUOTES = "\N{LEFT DOUBLE QUOTATION MARK}\N{RIGHT DOUBLE QUOTATION MARK}\N{LEFT SINGLE QUOTATION MARK}" \
          "\N{RIGHT SINGLE QUOTATION MARK}\N{DOUBLE LOW-9 QUOTATION MARK}"


@dataclass
class Template:
    """``label`` is what a match says about the text; ``name`` tells templates of one label apart."""

    label: str
    wording: str
    name: str = ""
    exact: bool = False
    mandatory: int = field(init=False)
    begins: tuple[str, str] = field(init=False)

    def __post_init__(self):
        self.name = self.name or self.label
        parts = re.findall(r"\[|\]|\{\d+-\d+\}|[^\s\[\]{}]+", self.wording)
        self.edges: list[dict[str | None, set[int]]] = [{}]
        self.skips: list[set[int]] = [set()]
        opened: list[int] = []
        self.mandatory = 0
        at = 0
        for part in parts:
            if part == "[":
                opened.append(at)
            elif part == "]":
                self.skips[opened.pop()].add(at)
            elif part[0] == "{":
                least, most = map(int, part[1:-1].split("-"))
                reached = []
                for k in range(most):
                    if k >= least:
                        reached.append(at)
                    at = self._step(at, ANY)
                for state in reached:
                    self.skips[state].add(at)
            else:
                self.mandatory += not opened
                at = self._step(at, part)
        self.accepts = at
        if opened or len(parts) < 2 or any(p[0] in "[{" for p in parts[:2]):
            raise ValueError(f"a template begins with two mandatory words and closes its brackets: {self.wording}")
        self.begins = (parts[0], parts[1])

    def _step(self, state: int, word: str | None) -> int:
        self.edges.append({})
        self.skips.append(set())
        self.edges[state].setdefault(word, set()).add(len(self.edges) - 1)
        return len(self.edges) - 1

    def _closed(self, states: set[int]) -> set[int]:
        todo, found = list(states), set(states)
        while todo:
            new = self.skips[todo.pop()] - found
            found |= new
            todo += new
        return found

    def match(self, words: Words, begin: int, end: int) -> int:
        """How many words from ``begin`` on match, as many as can; 0 if none do."""
        states, longest = self._closed({0}), 0
        for k in range(begin, end):
            word = words.text(k) if self.exact else words.text(k).strip(_QUOTES)
            if not word:  # a quotation mark that stands alone
                continue
            states = self._closed({to for s in states for key in (word, ANY) for to in self.edges[s].get(key, ())})
            if not states:
                break
            if self.accepts in states:
                longest = k - begin + 1
        return longest


#: Short phrases that name a licence.
PHRASES = [
    Template("mit", "under the mit license", "phrase-mit", exact=True),
    Template("apache-2", "apache license version 2", "phrase-apache-2", exact=True),
    Template("cc-by-nc", "cc by nc", "phrase-cc-by-nc", exact=True),
]

_PUBLISHED = "[as published by the free software foundation] [either] [version] [v]"

#: Notices and licence texts, with the regions that differ between copies marked.
NOTICES = [
    Template("gpl-2", f"gnu general public license {_PUBLISHED} 2"),
    Template("gpl-2", "gnu general public license v2", "short-gpl-2"),
    Template("gpl-3", f"gnu general public license {_PUBLISHED} 3"),
    Template("gpl-3", "gnu general public license v3", "short-gpl-3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl-3", f"gnu affero general public license {_PUBLISHED} 3"),
    Template("agpl-3", "gnu affero general public license v3", "short-agpl-3"),
    Template("mpl-2", "mozilla public license [version] [v] 2"),
    Template("cc-by", "creative commons attribution 4 0 international"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-sa", "creative commons attribution sharealike", "notice-cc-by-sa"),
    Template("cc-by-nc", "creative commons attribution noncommercial", "notice-cc-by-nc"),
    Template("cc0", "cc0 1 0 universal"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
             "compliance with the license", "notice-apache-2"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction including "
             "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
             "of the software and to permit persons to whom the software is furnished to do so subject to the "
             "following conditions the above copyright notice and this permission notice [including the next "
             "paragraph] shall be included in all copies or substantial portions of the software", "text-mit"),
    Template("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without fee "
             "is hereby granted provided that the above copyright notice and this permission notice appear in all "
             "copies"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met [1] redistributions of source code must retain the above "
             "copyright notice"),
    Template("bsd-3", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met [1] redistributions of source code must retain the above "
             "copyright notice this list of conditions and the following disclaimer [2] redistributions in binary form "
             "must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
             "documentation and or other materials provided with the distribution [3] neither the name of {1-12} nor the "
             "names of its contributors may be used to endorse or promote products derived from this software without "
             "specific prior written permission"),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the "
             "authors be held liable for any damages arising from the use of this software"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("copyright", "copyright c {1-8} all rights reserved"),
]

MATCH = T.StructType([T.StructField("name", T.StringType()), T.StructField("label", T.StringType()),
                      T.StructField("word", T.LongType()), T.StructField("n_words", T.LongType()),
                      T.StructField("mandatory", T.LongType())])


def scan_licenses(texts: DataFrame, templates: list[Template], text: str = "text") -> DataFrame:
    """``texts`` with ``n_words`` and ``matches``: name, label, first word, length in words and
    number of mandatory words of every match.  Columns of these names are replaced."""
    kept = [f for f in texts.schema.fields if f.name not in {"n_words", "matches"}]
    schema = T.StructType([*kept, T.StructField("n_words", T.LongType(), False),
                           T.StructField("matches", T.ArrayType(MATCH), False)])
    arrow = pa.struct([("name", pa.string()), ("label", pa.string()), *((n, pa.int64()) for n in MATCH.names[2:])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = words_of(pa.array([" ".join(t.begins) for t in templates])).hash.reshape(-1, 2)
        for batch in text_slices(batches, text):
            words = words_of(batch.column(text))
            found = []
            for template, (one, two) in zip(templates, starts):
                for at in np.flatnonzero((words.hash[:-1] == one) & (words.hash[1:] == two)).tolist():
                    row = int(np.searchsorted(words.first, at, "right")) - 1
                    if length := template.match(words, at, int(words.first[row + 1])):
                        found.append((row, at - int(words.first[row]), template.name, template.label, length, template.mandatory))
            found.sort()
            offsets = np.searchsorted([f[0] for f in found], np.arange(batch.num_rows + 1)).astype(np.int32)
            matches = pa.array([{"name": n, "label": b, "word": w, "n_words": k, "mandatory": m}
                                for _, w, n, b, k, m in found], arrow)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(np.diff(words.first)),
                 pa.ListArray.from_arrays(pa.array(offsets), matches)], names=schema.names)

    return texts.select(*[f.name for f in kept]).mapInArrow(run, schema)
