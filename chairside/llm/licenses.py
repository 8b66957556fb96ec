"""Find licence names, notices and full licence texts by templates.

A template is the wording of a licence with two kinds of markup: ``[...]`` may be
left out, and ``<what:9>`` stands for one to nine words of any kind. All other
words must occur exactly, in order. The templates are compiled into one
automaton over words, which reads a text from each place where a template can
begin and drops out at the first word that none of them allows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chairside.llm.text import ALPHANUMERIC, Texts, slices


@dataclass(frozen=True)
class Template:
    """``named`` marks a bare name of a licence, as against a notice or text that grants it."""

    label: str
    wording: str
    named: bool = False


NAMES = [
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
]

WARRANTY = """
this software is provided [by <holders:12>] as is and any express or implied warranties including but not limited to
the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall
<holders:12> be liable for any direct indirect incidental special exemplary or consequential damages including but not
limited to procurement of substitute goods or services loss of use data or profits or business interruption however
caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise
arising in any way out of the use of this software even if advised of the possibility of such damage
"""
BSD = """
redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met [1] redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice
this list of conditions and the following disclaimer in the documentation and or other materials provided with the
distribution
"""

#: Public licence wordings.
TEXTS = [
    Template("mit", """
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright
        notice and this permission notice [including the next paragraph] shall be included in all copies or substantial
        portions of the software [the software is provided as is without warranty of any kind express or implied
        including but not limited to the warranties of merchantability fitness for a particular purpose and
        noninfringement in no event shall <holders:12> be liable for any claim damages or other liability whether in an
        action of contract tort or otherwise arising from out of or in connection with the software or the use or other
        dealings in the software]"""),
    Template("isc", """
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies"""),
    Template("bsd-2-clause", BSD + WARRANTY),
    Template("bsd-3-clause", BSD + """
        [3] neither the name of <holders:12> nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission""" + WARRANTY),
    Template("zlib", """
        this software is provided as is without any express or implied warranty in no event will the authors be held
        liable for any damages arising from the use of this software permission is granted to anyone to use this software
        for any purpose including commercial applications and to alter it and redistribute it freely"""),
    Template("apache-2.0", """
        licensed under the apache license version 2 0 [the license] [you may not use this file except in compliance with
        the license you may obtain a copy of the license at <address:8>]"""),
    Template("gpl", """
        this program is free software you can redistribute it and or modify it under the terms of the gnu general public
        license as published by the free software foundation [either version <number:2> of the license] [or at your
        option any later version]"""),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("mit", "[this <work:4> is] [released] [licensed] [distributed] under the [terms of the] mit license"),
]
TEXTS += [
    Template(f"{family}-{version}.0", f"[this <work:4> is] licensed under the gnu {name} public license [gpl] [lgpl] [agpl] version {version} [0] [or [any] later]")
    for family, name, versions in (("gpl", "general", "23"), ("lgpl", "lesser general", "3"), ("agpl", "affero general", "3"))
    for version in versions
]
TEXTS += [
    Template(f"cc-{'-'.join(code.split())}-{version[0]}.0", f"[this <work:4> is] licensed under [a] [the] {name} {version} [international] [license]")
    for version in ("3 0", "4 0")
    for code, long in (
        ("by", "attribution"),
        ("by sa", "attribution sharealike"),
        ("by nd", "attribution noderivatives"),
        ("by nc", "attribution noncommercial"),
        ("by nc sa", "attribution noncommercial sharealike"),
        ("by nc nd", "attribution noncommercial noderivatives"),
    )
    for name in (f"cc {code}", f"creative commons {long}")
]
SPDX_IDS = ("MIT", "ISC", "Zlib", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0")
TEXTS += [Template(name.lower(), f"spdx license identifier {name}") for name in SPDX_IDS]

ANY = -1


class Automaton:
    """Templates as one automaton over word numbers; 0 stands for all words that no template names.

    ``takes[p]`` is the word that leads from place p to p + 1, ``skips[p]`` the places reached without a word. Sets of
    places become states when a text first needs them.
    """

    def __init__(self, templates: Iterable[Template]):
        self.templates = list(templates)
        self.words: dict[str, int] = {}
        self.takes: list[int | None] = []
        self.skips: dict[int, list[int]] = {}
        self.ends: dict[int, int] = {}
        #: How many words each template insists on.
        self.fixed = [0] * len(self.templates)
        starts = [self._add(k, t.wording) for k, t in enumerate(self.templates)]
        self.sets: list[frozenset[int]] = []
        self.accepts: list[list[int]] = []
        self.moves: list[dict[int, int]] = []
        self.known: dict[frozenset[int], int] = {}
        self.start = self._state(starts)
        self.keys = Texts.of(pa.array([" ".join(self.words)])).spans(ALPHANUMERIC).fingerprints()
        self.order = np.argsort(self.keys)
        self.begins = self._beginnings()

    def _add(self, k: int, wording: str) -> int:
        start, opened = len(self.takes), []
        for part in re.findall(r"[\[\]]|<[^>]*>|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", wording.lower()):
            here = len(self.takes)
            if part == "[":
                opened.append(here)
            elif part == "]":
                self.skips.setdefault(opened.pop(), []).append(here)
            elif part[0] == "<":
                most = int(part[1:-1].split(":")[1])
                self.takes += [ANY] * most
                for p in range(here + 1, here + most):
                    self.skips.setdefault(p, []).append(here + most)
            else:
                self.takes.append(self.words.setdefault(part, len(self.words) + 1))
                self.fixed[k] += not opened
        self.ends[len(self.takes)] = k
        self.takes.append(None)
        return start

    def _state(self, places: Iterable[int]) -> int:
        """The number of the state for these places and all that can be reached without a word; -1 for none."""
        reached, todo = set(), list(places)
        while todo:
            p = todo.pop()
            if p not in reached:
                reached.add(p)
                todo += self.skips.get(p, [])
        if not reached:
            return -1
        held = frozenset(reached)
        if held not in self.known:
            self.known[held] = len(self.sets)
            self.sets.append(held)
            self.accepts.append([self.ends[p] for p in held if p in self.ends])
            self.moves.append({})
        return self.known[held]

    def step(self, state: int, word: int) -> int:
        after = self.moves[state].get(word)
        if after is None:
            after = self._state([p + 1 for p in self.sets[state] if self.takes[p] == ANY or self.takes[p] == word])
            self.moves[state][word] = after
        return after

    def _beginnings(self) -> np.ndarray:
        """For each two words, whether a template can begin with them, or already ends after the first."""
        n = len(self.words) + 1
        out = np.zeros((n, n), bool)
        for first in range(n):
            state = self.step(self.start, first)
            if state >= 0:
                out[first] = True if self.accepts[state] else [self.step(state, second) >= 0 for second in range(n)]
        return out

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Word numbers of fingerprints."""
        at = np.minimum(np.searchsorted(self.keys, keys, sorter=self.order), len(self.keys) - 1)
        return np.where(self.keys[self.order[at]] == keys, self.order[at] + 1, 0)

    def matches(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """(template, first word, end) of each template's longest match at each place, without those inside another of the same template."""
        found, reach = [], {}
        after = np.append(words[1:], 0)
        for start in np.flatnonzero(self.begins[words, after]).tolist():
            state, at, longest = self.start, start, {}
            while at < len(words) and (state := self.step(state, int(words[at]))) >= 0:
                at += 1
                for k in self.accepts[state]:
                    longest[k] = at
            for k, end in sorted(longest.items()):
                if end > reach.get(k, 0):
                    reach[k] = end
                    found.append((k, start, end))
        return found


MATCH = pa.struct([("label", pa.string()), ("named", pa.bool_()), ("first_word", pa.int64()), ("end_word", pa.int64())])


def find_licenses(docs: DataFrame, templates: Iterable[Template] = (*NAMES, *TEXTS), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_words, matches and score.

    ``matches`` lists label, named, first_word and end_word (words from 0 on, end excluded) of all templates found, by
    first word. ``score`` is n / (n + 2) for the n mandatory words of the longest wording found, 0 without any. Letter
    case and everything but letters, digits and characters beyond ASCII is ignored. Null, empty and wordless texts have
    no words and no matches; texts of any length are read whole. Repeated rows are searched each by itself, and other
    columns of ``docs`` are left out, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Automaton(templates))
    rows = docs.select(docs[id_col].alias("__id"), docs[text_col].alias("__text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for part, texts in slices(batches, "__text"):
            spans = texts.spans(ALPHANUMERIC)
            words, of = automaton.numbers(spans.fingerprints()), spans.of
            # most texts hold no word pair that begins a template
            after = np.append(words[1:], 0)[: len(words)]
            after[of[1:-1][(of[1:-1] > 0) & (of[1:-1] <= len(words))] - 1] = 0
            worth = np.diff(np.searchsorted(np.flatnonzero(automaton.begins[words, after]), of)) > 0
            found = [automaton.matches(words[of[i] : of[i + 1]]) if worth[i] else [] for i in range(len(texts))]
            longest = np.array([max((automaton.fixed[k] for k, *_ in f), default=0) for f in found], float)
            told = [[{"label": automaton.templates[k].label, "named": automaton.templates[k].named, "first_word": a, "end_word": b} for k, a, b in f] for f in found]
            yield pa.RecordBatch.from_pydict({"__id": part.column(0), "n_words": np.diff(of), "matches": pa.array(told, pa.list_(MATCH)), "score": longest / (longest + 2)})

    schema = f"__id {rows.schema['__id'].dataType.simpleString()}, n_words long, matches array<struct<label: string, named: boolean, first_word: long, end_word: long>>, score double"
    return rows.mapInArrow(search, schema).withColumnRenamed("__id", id_col)
