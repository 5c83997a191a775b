"""License notices in documents, found with a suffix automaton over template texts.

All templates go into one generalised suffix automaton of their words.  Each
document is streamed through it once, which gives its matching statistics: for
every word, the longest run of words ending there that some template holds.  Long
runs are then chained by template: matches that follow one another both in the
document and in the template, with small gaps, make up one covered span.  A span
that covers enough of its template is reported, so notices with changed or missing
words are still found.  Templates that share much text, as those of one family do, can
claim the same span; the one that is covered best has it.  A license's bare name
counts wherever it stands whole.

Defined results: a null or empty text has no words and no licenses.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.corpus import documents

# Names by which the licenses are called in running text.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening notices of common licenses.
NOTICES = {
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International License.""",
    "lgpl": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version. This library is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
        the GNU Lesser General Public License for more details.""",
    "agpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
}

MIN_RUN = 4  # words of a match that can start or extend a chain
MAX_GAP = 8  # words between two matches of a chain
MIN_COVERED = 0.5

SPANS = "n_words long, names array<struct<label: string, start: long>>, notices array<struct<label: string, start: long, end: long, covered: double>>"

# Letters and digits in lower case, bytes beyond ASCII as they are, all else a space.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


@dataclass
class State:
    """Runs of words that end at the same places of the templates."""

    longest: int = 0
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: set[int] = field(default_factory=set)


class TemplateAutomaton:
    """Generalised suffix automaton of template texts; templates are told apart by numbers that no word has."""

    def __init__(self, names: dict[str, str], notices: dict[str, str]):
        self.vocabulary: dict[bytes, int] = {}
        self.states = [State()]
        self.notice_at: dict[int, tuple[str, int, int]] = {}  # end position: label, words before it and in all
        last, position = 0, 0
        for number, (label, text) in enumerate(notices.items()):
            words = words_of(text)
            for i, word in enumerate(words):
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary) + 1), position)
                self.notice_at[position] = (label, i, len(words))
                position += 1
            last = self._extend(last, -1 - number, position)
            position += 1
        phrases = {tuple(words_of(name)): label for name, label in names.items()}
        for number, phrase in enumerate(phrases):
            for word in phrase:
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary) + 1), position)
                position += 1
            last = self._extend(last, -1 - len(notices) - number, position)
            position += 1
        for state in sorted(range(1, len(self.states)), key=lambda s: -self.states[s].longest):
            self.states[self.states[state].link].ends |= self.states[state].ends
        # For each state, the names that end wherever its runs do, shortest first.
        self.names: list[list[tuple[int, str]]] = [[] for _ in self.states]
        at_name = {}
        for phrase, label in phrases.items():
            state = 0
            for word in phrase:
                state = self.states[state].next[self.vocabulary[word]]
            at_name[state] = (len(phrase), label)
        for state in sorted(range(1, len(self.states)), key=lambda s: self.states[s].longest):
            own = [at_name[state]] if state in at_name else []
            self.names[state] = self.names[self.states[state].link] + own

    def _extend(self, last: int, word: int, position: int) -> int:
        states = self.states
        new = len(states)
        states.append(State(states[last].longest + 1, ends={position}))
        at = last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
            return new
        target = states[at].next[word]
        if states[at].longest + 1 == states[target].longest:
            states[new].link = target
            return new
        copy = len(states)
        states.append(State(states[at].longest + 1, states[target].link, dict(states[target].next)))
        states[target].link = states[new].link = copy
        while at >= 0 and states[at].next.get(word) == target:
            states[at].next[word] = copy
            at = states[at].link
        return new

    def scan(self, text: str | None) -> dict:
        """Word count, places of license names and covered notices of one text."""
        words = words_of(text)
        numbers = list(map(self.vocabulary.get, words, [0] * len(words)))
        known = np.flatnonzero(np.diff(np.array([0, *numbers, 0]) > 0))
        names, runs = [], defaultdict(list)
        for first, after in zip(known[::2].tolist(), known[1::2].tolist()):
            if after - first > 1:  # no name and no long run is a single word
                self._stream(numbers, first, after, names, runs)
        return {
            "n_words": len(words),
            "names": [{"label": label, "start": start} for start, label in names],
            "notices": best_covered([n for label, found in sorted(runs.items()) for n in chain(label, found)]),
        }

    def _stream(self, numbers: list[int], first: int, after: int, names: list, runs: dict) -> None:
        states, state, length = self.states, 0, 0
        for i in range(first, after):
            word = numbers[i]
            if length >= MIN_RUN and word not in states[state].next:
                self._keep(state, length, i, runs)
            while state and word not in states[state].next:
                state = states[state].link
                length = states[state].longest
            if word in states[state].next:
                state, length = states[state].next[word], length + 1
            for size, label in self.names[state]:
                if size <= length:
                    names.append((i + 1 - size, label))
        if length >= MIN_RUN:
            self._keep(state, length, after, runs)

    def _keep(self, state: int, length: int, end: int, runs: dict) -> None:
        for place in self.states[state].ends:
            if place in self.notice_at:
                label, last, total = self.notice_at[place]
                runs[label].append((end - length, last + 1 - length, length, total))


def chain(label: str, runs: list[tuple[int, int, int, int]]) -> list[dict]:
    """Spans of chained runs (start in the text, start in the template, words, template's words) that cover enough."""
    chains: list[list[int]] = []  # start, end in the text, end in the template, covered words, template's words
    within_reach: list[list[int]] = []
    for start, in_template, length, total in sorted(runs):
        # Runs come in order, so a chain that ended too far before this one can't go on.
        within_reach = [c for c in within_reach if start - c[1] <= MAX_GAP]
        for open_chain in reversed(within_reach):
            gap, step = start - open_chain[1], in_template - open_chain[2]
            if -length < gap <= MAX_GAP and -length < step <= MAX_GAP:
                new = length + min(0, gap, step)
                open_chain[1], open_chain[2] = start + length, in_template + length
                open_chain[3] += new
                break
        else:
            chains.append([start, start + length, in_template + length, length, total])
            within_reach.append(chains[-1])
    return [
        {"label": label, "start": start, "end": end, "covered": min(1.0, covered / total)}
        for start, end, _, covered, total in chains
        if covered >= MIN_COVERED * total
    ]


def best_covered(notices: list[dict]) -> list[dict]:
    """The notices without those that overlap a better covered one, by label and place."""
    kept: list[dict] = []
    for notice in sorted(notices, key=lambda n: (-n["covered"], n["start"], n["label"])):
        if all(notice["end"] <= k["start"] or k["end"] <= notice["start"] for k in kept):
            kept.append(notice)
    return sorted(kept, key=lambda n: (n["label"], n["start"]))


@lru_cache(maxsize=4)
def _automaton(names: tuple, notices: tuple) -> TemplateAutomaton:
    return TemplateAutomaton(dict(names), dict(notices))


def templates(names: dict[str, str] = LICENSE_NAMES, notices: dict[str, str] = NOTICES) -> TemplateAutomaton:
    """The automaton of these templates, built once in each worker."""
    return _automaton(tuple(names.items()), tuple(notices.items()))


def _scan_all(texts: pa.Array, automaton: TemplateAutomaton) -> pa.Array:
    name = pa.struct([("label", pa.string()), ("start", pa.int64())])
    notice = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
    kind = pa.struct([("n_words", pa.int64()), ("names", pa.list_(name)), ("notices", pa.list_(notice))])
    return pa.array([automaton.scan(t.as_py()) for t in texts], kind)


def license_spans(text: Column, names: dict[str, str] = LICENSE_NAMES, notices: dict[str, str] = NOTICES) -> Column:
    """``SPANS`` of a text column: names and notices with their places, counted in words from 0.

    ``names`` gives a label for each name, ``notices`` a template text for each label.
    """
    return F.arrow_udf(lambda texts: _scan_all(texts, templates(names, notices)), SPANS)(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in every document.  The score is the largest covered share; a name counts whole."""
    found = documents(spark, folder).select("doc_id", license_spans(F.col("text")).alias("found")).select("doc_id", "found.*")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        joined(F.col("names.label")).alias("base_labels"),
        joined(F.concat("names.label", "notices.label")).alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"),
    )
