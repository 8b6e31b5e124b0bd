"""Find licence notices, whole or in fragments.

A generalised suffix automaton holds every run of words of every licence template.
Texts are streamed through it word by word; at each word it knows the longest run that
ends there and stands in some template (the matching statistics), and from it the longest
run of each template, in memory that depends on the templates alone.  Long matches that follow each other in the text and in a template
are chained, and a template of which enough is covered counts as found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Short phrases that are a licence statement by themselves, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices by label.
TEMPLATES = {
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "apache-2.0-short": "Licensed under the Apache License, Version 2.0.",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
    "mit-short": "Released under the MIT License.",
}

#: Words of a match that can take part in a chain, and words that may stand between two of them.
LEAST_MATCH, MOST_GAP = 3, 12
#: Share of a template's words that must be covered.
LEAST_COVERED = 0.75

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class Span(NamedTuple):
    """A template's chain in a text: words ``start`` to ``end`` (exclusive) cover a share of it."""

    label: str
    start: int
    end: int
    covered: float


def words(text: str | None) -> Iterator[bytes]:
    """Runs of letters and digits in order, A-Z as a-z."""
    return (m[0] for m in _WORD.finditer((text or "").encode("utf-8", "replace").lower()))


class Automaton:
    """Generalised suffix automaton over the words of phrases and templates."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]) -> None:
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        self.labels = [*phrases.values(), *templates]
        self.lengths = []
        self.n_phrases = len(phrases)
        for k, text in enumerate([*phrases, *templates.values()]):
            last = 0
            for n, word in enumerate(run := list(words(text)), 1):
                last = self._extend(last, word)
                self.ends[last].add((k, n))
            self.lengths.append(len(run))
        for state in sorted(range(1, len(self.size)), key=lambda s: -self.size[s]):
            self.ends[self.link[state]] |= self.ends[state]
        # Phrases that end in a state, provided the match there is as long as the phrase.
        own = {self._state(words(text)): k for k, text in enumerate(phrases)}
        self.phrases: list[tuple[int, ...]] = []
        for state in range(len(self.size)):
            found = []
            while state > 0:
                found += [own[state]] if state in own else []
                state = self.link[state]
            self.phrases.append(tuple(found))
        # Templates that hold a run of a state, with the state of the longest such run.
        self.held: list[dict[int, int]] = [{} for _ in self.size]
        for state in sorted(range(1, len(self.size)), key=lambda s: self.size[s]):
            self.held[state] = self.held[self.link[state]] | {k: state for k, _ in self.ends[state] if k >= self.n_phrases}

    def _state(self, run: Iterator[bytes]) -> int:
        state = 0
        for word in run:
            state = self.step[state][word]
        return state

    def _add(self, size: int, step: dict[bytes, int], link: int) -> int:
        self.step.append(step)
        self.size.append(size)
        self.link.append(link)
        self.ends.append(set())
        return len(self.size) - 1

    def _split(self, state: int, word: bytes, after: int) -> int:
        """State for the runs that reach ``after`` from ``state``, apart from its longer ones."""
        if self.size[after] == self.size[state] + 1:
            return after
        copy = self._add(self.size[state] + 1, dict(self.step[after]), self.link[after])
        self.link[after] = copy
        while state >= 0 and self.step[state].get(word) == after:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new, state = self._add(self.size[last] + 1, {}, 0), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.step[state][word])
        return new

    def scan(self, text: str | None) -> tuple[int, list[tuple[str, int]], list[Span]]:
        """Number of words, (label, start) of every phrase, and the templates found."""
        step, link, size, phrases = self.step, self.link, self.size, self.phrases
        state = length = n = 0
        found: list[tuple[str, int]] = []
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        for word in words(text):
            before = state, length
            if word in step[state]:
                state = step[state][word]
                length += 1
            elif state:
                while state and word not in step[state]:
                    state = link[state]
                length = size[state]
                if word in step[state]:
                    state = step[state][word]
                    length += 1
            if before[1] >= LEAST_MATCH:
                self._chain(chains, n, *before, state, length)
            n += 1
            for k in phrases[state]:
                if length >= self.lengths[k]:
                    found.append((self.labels[k], n - self.lengths[k]))
        self._chain(chains, n, state, length, 0, 0)
        spans = [Span(self.labels[k], a, b, c / self.lengths[k]) for k, rows in chains.items() for a, b, _, c in rows]
        return n, found, sorted((s for s in spans if s.covered >= LEAST_COVERED), key=lambda s: (s.start, s.label))

    def _longest(self, k: int, state: int, length: int) -> int:
        """Words of the longest run of template ``k`` that ends a match of ``length`` words in ``state``."""
        own = self.held[state].get(k, 0)
        return length if own == state else self.size[own]

    def _chain(self, chains: dict[int, list[tuple[int, int, int, int]]], end: int, state: int, length: int, then: int, longer: int) -> None:
        """Add the matches that end before word ``end`` to the last chain of their templates.

        ``state`` and ``length`` are those before that word, ``then`` and ``longer`` those after it: a template's
        match ends where its longest run does not grow, also if another template's goes on.
        A chain is (start, end) in the text, its end in the template, and the words covered.
        """
        for k, own in self.held[state].items():
            run = self._longest(k, state, length)
            if run < LEAST_MATCH or self._longest(k, then, longer) == run + 1:
                continue
            for at in sorted(at for j, at in self.ends[own] if j == k):
                self._add_match(chains.setdefault(k, []), k, end, run, at)

    def _add_match(self, rows: list[tuple[int, int, int, int]], k: int, end: int, length: int, at: int) -> None:
        if rows:
            first, last, reached, covered = rows[-1]
            fresh = min(length, at - reached)
            if fresh > 0 and end - length - last <= MOST_GAP and end > last:
                rows[-1] = (first, end, at, covered + fresh)
                return
            if covered < LEAST_COVERED * self.lengths[k]:
                rows.pop()  # a chain that broke off too early
        rows.append((end - length, end, at, length))


_FOUND = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())]))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``templates`` of every row of ``docs``.

    ``phrases`` are (label, start) of every place where a phrase's words stand in a row;
    ``templates`` are (label, start, end, covered) of the notices found.  Positions count words
    from 0.  A null text counts as empty and has neither.  Each row is scanned on its own,
    repeated ones too; other columns are ignored.
    """
    automaton = Automaton(phrases, templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, spans = zip(*(automaton.scan(t) for t in batch["text"].to_pylist())) if len(batch) else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array(sizes, pa.int64()),
                    pa.array([[{"label": a, "start": b} for a, b in f] for f in found], _FOUND),
                    pa.array([[s._asdict() for s in f] for f in spans], _SPANS),
                ],
                ["doc_id", "n_words", "phrases", "templates"],
            )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, phrases array<struct<label:string,start:long>>, "
        "templates array<struct<label:string,start:long,end:long,covered:double>>"
    )
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
