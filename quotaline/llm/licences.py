"""Licence notices found with a suffix automaton of licence texts.

The automaton accepts every run of words of every template. Streaming a file
through it gives, for each word, the longest run ending there that some template
holds. Long runs that follow each other in the same order as in a template are
chained, and a template counts as present when its chain covers most of it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Common notices by label.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0"],
}

MIN_RUN = 3  # words of a run that may join a chain
MAX_GAP = 8  # words between two runs of a chain
COVERED = 0.8

_GAPS = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().translate(_GAPS).split()


class SuffixAutomaton:
    """Accepts the runs of words of all its templates."""

    def __init__(self, templates: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.templates = templates
        ends: list[set[tuple[int, int]]] = [set()]
        for number, template in enumerate(templates):
            last = 0
            for end, word in enumerate(template, 1):
                last = self._extend(last, word)
                ends += [set() for _ in range(len(self.next) - len(ends))]
                ends[last].add((number, end))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            ends[self.link[state]] |= ends[state]
        #: For each state, the places in templates where its runs end.
        self.ends = [sorted(x) for x in ends]

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:  # another template began like this one
            known = self.next[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._add(self.length[last] + 1, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at < 0:
            self.link[state] = 0
        else:
            known = self.next[at][word]
            self.link[state] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return state

    def _split(self, at: int, word: bytes, known: int) -> int:
        """Give the shorter runs of ``known`` a state of their own."""
        short = self._add(self.length[at] + 1, dict(self.next[known]))
        self.link[short], self.link[known] = self.link[known], short
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def _add(self, length: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def runs(self, text: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each longest run that can't grow to the right."""
        following, lengths, links, known = self.next, self.length, self.link, self.next[0]
        state = size = 0
        for at, word in enumerate(text):
            if word in following[state]:
                state, size = following[state][word], size + 1
                continue
            if not state:
                continue
            yield at, size, state
            if word not in known:
                state = size = 0
                continue
            while word not in following[state]:
                state = links[state]
            state, size = following[state][word], lengths[state] + 1
        if state:
            yield len(text), size, state


class LicenceScanner:
    """Finds phrases and notices in one text."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, list[str]]):
        texts = [(words(p), label, True) for p, label in phrases.items()]
        texts += [(words(t), label, False) for label, group in notices.items() for t in group]
        self.labels = [(len(t), label, phrase) for t, label, phrase in texts]
        self.automaton = SuffixAutomaton([t for t, _, _ in texts])
        self.n_phrases = len(phrases)

    def scan(self, text: str | None) -> tuple:
        """n_words, places of phrases, their labels, all labels, best coverage and (label, start, end) spans."""
        found = words(text)
        places, pieces = set(), {}
        for end, size, state in self.automaton.runs(found):
            for number, (length, label, phrase) in enumerate(self.labels[:self.n_phrases]):
                if length <= size:  # a phrase may stand anywhere in the run
                    template = self.automaton.templates[number]
                    for start in range(end - size, end - length + 1):
                        if found[start] == template[0] and found[start:start + length] == template:
                            places.add((start, number))
            if size >= MIN_RUN:
                for number, stop in self.automaton.ends[state]:
                    if number >= self.n_phrases:
                        pieces.setdefault(number, []).append((end - size, stop - size, size))
        spans = [(self.labels[n][1], start, start + self.labels[n][0]) for start, n in sorted(places)]
        best = 1.0 if places else 0.0
        for number, runs in pieces.items():
            covered, start, end = self._chain(runs)
            share = covered / self.labels[number][0]
            best = max(best, share)
            if share >= COVERED:
                spans.append((self.labels[number][1], start, end))
        base = sorted({self.labels[n][1] for _, n in places})
        starts = sorted(start for start, _ in places)
        return len(found), starts, base, sorted({s[0] for s in spans}), best, spans

    @staticmethod
    def _chain(runs: list[tuple[int, int, int]]) -> tuple[int, int, int]:
        """Covered words, start and end of the best chain of runs in template order."""
        runs.sort()
        longest = max(size for *_, size in runs)
        best: list[tuple[int, int, int]] = []
        for i, (start, at, size) in enumerate(runs):
            own = (size, start, start + size)
            for j in range(bisect_left(runs, (start - MAX_GAP - longest,)), i):
                before, before_at, before_size = runs[j]
                gap, template_gap = start - before - before_size, at - before_at - before_size
                overlap = max(0, -gap, -template_gap)
                if before < start and before_at < at and gap <= MAX_GAP and template_gap <= MAX_GAP and overlap < size:
                    own = max(own, (best[j][0] + size - overlap, best[j][1], start + size))
            best.append(own)
        return max(best)


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``starts`` of phrases, ``base_labels``, ``labels``, ``score``, ``spans``.

    ``score`` is the largest share of a phrase or notice that the text covers. Null
    texts are empty, repeated rows stay, and other columns are not read.
    """
    @F.pandas_udf("n_words long, starts array<long>, base_labels array<string>, labels array<string>, score double, "
                  "spans array<struct<label: string, start_word: long, end_word: long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenceScanner(phrases, notices)
        for texts in batches:
            rows = [scanner.scan(t) for t in texts]
            frame = pd.DataFrame(rows, columns=["n_words", "starts", "base_labels", "labels", "score", "spans"])
            frame["spans"] = [[{"label": a, "start_word": b, "end_word": c} for a, b, c in s] for s in frame["spans"]]
            yield frame

    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("_found")).select(id_col, "_found.*")
