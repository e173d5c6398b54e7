"""Licence scans: a suffix automaton over the words of licence texts.

The automaton holds every run of words of all templates. A file is streamed
through it once, which gives for each word the longest run of template words
that ends there. Long runs are chained in the order of their template, and a
template counts as present when its chain covers enough of it. The same pass
finds every place of a few fixed phrases.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from textflow.llm.arrays import add_columns

# Phrases whose every place is reported, with their label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Public notices by label: the standard wording that files carry.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("mit", "Released under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
# The Creative Commons licences: what follows "Attribution" in their names.
COMMONS = {
    "cc-by": [""],
    "cc-by-sa": ["-ShareAlike", "-Share Alike"],
    "cc-by-nd": ["-NoDerivatives", "-NoDerivs", "-No Derivatives"],
    "cc-by-nc": ["-NonCommercial", "-Non-Commercial"],
    "cc-by-nc-sa": ["-NonCommercial-ShareAlike", "-Non-Commercial-Share Alike"],
    "cc-by-nc-nd": ["-NonCommercial-NoDerivatives", "-NonCommercial-NoDerivs", "-Non-Commercial-No Derivatives"],
}
for _label, _terms in COMMONS.items():
    TEMPLATES.append((_label, f"Licensed under {_label.upper().replace('CC-', 'CC ')} 4.0"))
    for _term in _terms:
        TEMPLATES.append(
            (_label, f"This work is licensed under a Creative Commons Attribution{_term} 4.0 International License")
        )

# Shortest run of template words that joins a chain, the most file words
# between two runs of a chain, and the share of a template that must be covered.
LEAST_RUN, MOST_GAP, LEAST_COVER = 4, 12, 0.75

# Words are runs of ASCII letters and digits and of all other characters
# beyond ASCII; everything else becomes a space, and A-Z become a-z.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(text: bytes) -> list[bytes]:
    """The lower-case words of a text in UTF-8."""
    return text.translate(_WORD_BYTES).split()


class LicenceAutomaton:
    """A generalised suffix automaton of all templates and phrases."""

    def __init__(self, templates: Sequence[tuple[str, str]], phrases: Mapping[str, str]):
        self.labels = [label for label, _ in templates]
        self.phrase_labels = list(phrases.values())
        texts = [words(t.encode()) for _, t in templates]
        spoken = [words(p.encode()) for p in phrases]
        self.sizes = [len(t) for t in texts]
        self.lone = any(len(p) == 1 for p in spoken)
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        # Per state: where its words first end in each template.
        self.ends: list[dict[int, int]] = [{}]
        for t, text in enumerate([*texts, *spoken]):
            last = 0
            for i, word in enumerate(text):
                last = self._extend(last, self.numbers.setdefault(word, len(self.numbers) + 1))
                if t < len(texts):
                    self.ends[last].setdefault(t, i + 1)
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            for t, end in self.ends[s].items():
                above = self.ends[self.link[s]]
                above[t] = min(end, above.get(t, end))
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.link]
        at = {}
        for p, phrase in enumerate(spoken):
            state = 0
            for word in phrase:
                state = self.next[state][self.numbers[word]]
            at.setdefault(state, []).append((p, len(phrase)))
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.phrases[s] = at.get(s, []) + self.phrases[self.link[s]]

    def _state(self, length: int, link: int, following: dict[int, int], ends: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.ends.append(ends)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``state`` and ``word`` whose longest run is one word
        longer than that of ``state``, parted from a longer one if need be."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.link[old], dict(self.next[old]), {})
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {}, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def runs(self, text: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(place, state, length) of the longest template run that ends at each
        word; words without a run are left out, and so are words alone between
        unknown ones unless a phrase has only one word."""
        numbers = np.fromiter(map(self.numbers.get, text, repeat(0)), np.int32, len(text))
        known = np.flatnonzero(numbers)
        if len(known) and not self.lone:
            pairs = np.diff(known) == 1
            known = known[np.append(pairs, False) | np.append(False, pairs)]
        state = length = 0
        before = -2
        for place, number in zip(known.tolist(), numbers[known].tolist()):
            if place != before + 1:
                state = length = 0
            before = place
            while number not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state][number]
            length += 1
            yield place, state, length

    def scan(self, text: list[bytes]) -> dict:
        """``phrases``: (start, label) of every phrase; ``chains``: (words covered,
        template, first place, last place) of every chain of template runs."""
        found, long = [], []
        for place, state, length in self.runs(text):
            for p, size in self.phrases[state]:
                if size <= length:
                    found.append((place - size + 1, self.phrase_labels[p]))
            if length >= LEAST_RUN:
                if long and long[-1][0] == place - 1 and long[-1][2] == length - 1:
                    long.pop()  # the same run, one word longer
                long.append((place, state, length))
        chains: dict[int, tuple[int, int, int, int]] = {}
        done = []
        for place, state, length in long:
            for t, end in self.ends[state].items():
                covered, first, last_place, last_end = chains.get(t, (0, 0, -1, 0))
                fresh = min(length, end - last_end, place - last_place)
                if covered and fresh > 0 and place - length - last_place <= MOST_GAP:
                    covered += fresh
                else:
                    if covered:
                        done.append((covered, t, first, last_place))
                    covered, first = length, place - length + 1
                chains[t] = covered, first, place, end
        done += [(covered, t, first, last) for t, (covered, first, last, _) in chains.items()]
        return {"phrases": found, "chains": done}

    def notices(self, chains: Sequence[tuple[int, int, int, int]]) -> dict[int, float]:
        """Per template that is present, the largest share of its words that a
        chain covers. Variants of a notice share most words, so a stretch of text
        counts for the template of which it holds the most words."""
        present: dict[int, float] = {}
        owner: dict[int, str] = {}  # label of each word's template
        for covered, t, first, last in sorted(chains, key=lambda c: (-c[0], self.sizes[c[1]], c[1])):
            share = min(1.0, covered / self.sizes[t])
            label, span = self.labels[t], range(first, last + 1)
            if share >= LEAST_COVER and all(owner.get(i, label) == label for i in span):
                owner.update(dict.fromkeys(span, label))
                present[t] = max(share, present.get(t, 0.0))
        return present


def scan_licences(
    docs: DataFrame,
    text_col: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Adds what each text says about its licence:

    - ``n_words``;
    - ``phrases``: (start, label) of every phrase, in the order of the text;
    - ``notices``: (label, cover) of the templates that are covered enough;
    - ``score``: 1 if a phrase occurs, else the largest cover of any template.

    A null text counts as empty. Columns of these names are replaced.
    """

    def compute():
        automaton = LicenceAutomaton(templates, phrases)

        def step(texts: pa.Array) -> list[pa.Array]:
            rows = []
            for text in texts.cast(pa.large_binary()).to_pylist():
                text = words(text or b"")
                scan = automaton.scan(text)
                present = automaton.notices(scan["chains"])
                notices = [{"label": automaton.labels[t], "cover": c} for t, c in present.items()]
                cover = max((min(1.0, n / automaton.sizes[t]) for n, t, _, _ in scan["chains"]), default=0.0)
                spoken = [{"start": s, "label": label} for s, label in sorted(scan["phrases"])]
                rows.append((len(text), spoken, notices, 1.0 if spoken else cover))
            spoken_type = pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))
            notice_type = pa.list_(pa.struct([("label", pa.string()), ("cover", pa.float64())]))
            types = [pa.int64(), spoken_type, notice_type, pa.float64()]
            return [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]

        return step

    fields = T.StructType.fromDDL(
        "n_words long, phrases array<struct<start: long, label: string>>, "
        "notices array<struct<label: string, cover: double>>, score double"
    ).fields
    return add_columns(docs, text_col, fields, compute)
