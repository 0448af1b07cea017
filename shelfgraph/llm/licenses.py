"""Licence names and notices in texts, found with a suffix automaton of whole licences and their notices."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.text import ascii_lower

#: Licence names that count wherever they stand, and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
#: Openings of well-known notices, and their labels.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("eclipse public license", "epl"),
    ("mozilla public license", "mpl"),
    ("boost software license", "boost"),
)
#: The terms that Creative Commons licences combine, as words of their short and long names.
TERMS = {"by": ("attribution",), "nc": ("noncommercial", "non commercial"), "sa": ("sharealike", "share alike"),
         "nd": ("noderivatives", "noderivs", "no derivatives", "no derivs")}
VARIANTS = (("by",), ("by", "sa"), ("by", "nd"), ("by", "nc"), ("by", "nc", "sa"), ("by", "nc", "nd"))
VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
#: Words that make another licence of the one they stand in; no chain of matches passes over them.
TELLING = frozenset(("nc", "sa", "nd", "lesser", "affero", "library", *" ".join(w for t, names in TERMS.items() if t != "by" for w in names).split()))
WORD = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
LEAST_MATCH = 3
LARGEST_GAP = 4
COVERED = 0.7
SENTENCE = 8


def known_notices() -> list[tuple[list[str], str]]:
    """(words, label) of the notices, the names of each Creative Commons licence and each sentence of whole licences.

    Sentences that several licences share tell none of them and are left out, as are those of under
    ``SENTENCE`` words.  The legal code that Creative Commons licences have in common is labelled ``cc``.
    """
    found = {tuple(text.split()): {label} for text, label in NOTICES}
    for terms in VARIANTS:
        label = "-".join(("cc", *terms))
        short = " ".join(("cc", *terms))
        names = [f"licensed under {short}", *(f"{short} {v}" for v in VERSIONS), *(f"licensed under {short} {v}" for v in VERSIONS)]
        for long in product(*(TERMS[t] for t in terms)):
            names.append(" ".join(("creative commons", *long)))
        found |= {tuple(name.split()): {label} for name in names}
    for file in sorted(resources.files("shelfgraph.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        for sentence in re.split(r"(?<=[.;:])\s+|\n\s*\n", file.read_text(encoding="utf-8")):
            words = tuple(WORD.findall(sentence.lower()))
            if len(words) >= SENTENCE and not (file.name == "cc.txt" and TELLING.intersection(words)):
                found.setdefault(words, set()).add(file.name.removesuffix(".txt"))
    return [(list(words), *labels) for words, labels in found.items() if len(labels) == 1]


class SuffixAutomaton:
    """All runs of words of several texts, each state with the texts (as bits) its runs occur in."""

    def __init__(self, texts: list[list[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length, self.texts = [-1], [0], [0]
        for i, words in enumerate(texts):
            last = 0
            for word in words:
                last = self._extend(last, word)
                state = last
                while state > 0 and not self.texts[state] >> i & 1:
                    self.texts[state] |= 1 << i
                    state = self.link[state]

    def _add(self, length: int, link: int, following: dict[str, int], texts: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.texts.append(texts)
        return len(self.next) - 1

    def _split(self, state: int, word: str, target: int) -> int:
        """The state for the runs of ``target`` that ``state`` reaches, apart from its longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]), self.texts[target])
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._add(self.length[last] + 1, 0, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def matches(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """(end, length, texts) of each longest run ending before a word that does not continue it."""
        state = length = 0
        known = self.next[0]
        for at, word in enumerate(words):
            if not length and word not in known:
                continue
            if length and word not in self.next[state]:
                yield at, length, self.texts[state]
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length:
            yield len(words), length, self.texts[state]


def covered_spans(automaton: SuffixAutomaton, notices: list[list[str]], words: list[str]) -> list[tuple[int, int, int, float]]:
    """(notice, first word, end, share of the notice covered) of each chain of long matches."""
    open_chains: dict[int, list[int]] = {}
    done = []
    for end, length, texts in automaton.matches(words):
        if length < LEAST_MATCH:
            continue
        while texts:
            notice = (texts & -texts).bit_length() - 1
            texts &= texts - 1
            chain = open_chains.get(notice)
            if (chain and end - length - chain[1] <= LARGEST_GAP and chain[2] < len(notices[notice])
                    and TELLING.isdisjoint(words[chain[1] : end - length])):
                chain[2] += end - max(chain[1], end - length)
                chain[1] = end
            else:
                if chain:
                    done.append((notice, *chain))
                open_chains[notice] = [end - length, end, length]
    done += [(notice, *chain) for notice, chain in open_chains.items()]
    return [(n, first, end, min(1.0, covered / len(notices[n]))) for n, first, end, covered in done]


@lru_cache(maxsize=1)
def _automaton(notices: tuple[str, ...]) -> SuffixAutomaton:
    return SuffixAutomaton([n.split() for n in notices])


def best_spans(spans: list[tuple[int, int, int, float]], notices: list[list[str]]) -> list[tuple[int, int, int, float]]:
    """The spans that cover most words; others go where over half their words are in a better one."""
    taken, best = set(), []
    for span in sorted(spans, key=lambda s: (-s[3] * len(notices[s[0]]), -s[3], s[1], s[0])):
        own = range(span[1], span[2])
        if 2 * sum(i in taken for i in own) <= len(own):
            taken.update(own)
            best.append(span)
    return sorted(best, key=lambda s: s[1:3])


def license_mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that each whole text names or quotes; one row per row of ``docs``.

    Returns the id, n_words, n_base (how often a phrase of ``PHRASES`` occurs), first_word and
    last_word (smallest and largest start of these, from 0, else null), base_labels, labels (with
    those of quoted notices; both sorted and joined by commas), score (largest share of a notice
    that one span covers) and spans (label, first word, end and share of each quoted notice; of
    notices found in the same words, the one that covers most).
    Words are runs of letters and digits, A-Z in lower case.  A null text is empty.
    """
    known = known_notices()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = [words for words, _ in known]
        automaton = _automaton(tuple(" ".join(words) for words in notices))
        phrases = [(text.split(), label) for text, label in PHRASES]
        span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.list_(span)]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                words = WORD.findall(text or "")
                starts, base = [], set()
                if text and "license" in text:
                    for at, word in enumerate(words):
                        if word == "license":
                            for phrase, label in phrases:
                                if at + 1 >= len(phrase) and words[at + 1 - len(phrase) : at + 1] == phrase:
                                    starts.append(at + 1 - len(phrase))
                                    base.add(label)
                spans = covered_spans(automaton, notices, words)
                quoted = [(known[n][1], first, end, share) for n, first, end, share in best_spans([s for s in spans if s[3] >= COVERED], notices)]
                rows.append((len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                             ",".join(sorted(base | {q[0] for q in quoted})), max((s[3] for s in spans), default=0.0),
                             [dict(zip(("label", "first_word", "end", "covered"), q, strict=True)) for q in quoted]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))], ["id", *names])

    fields = (f"id {dict(docs.dtypes)[id_col]}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, spans array<struct<label: string, first_word: long, end: long, covered: double>>")
    lowered = docs.select(F.col(id_col).alias("id"), ascii_lower(F.coalesce(text_col, F.lit(""))).alias("text"))
    return lowered.mapInArrow(scan, fields).withColumnRenamed("id", id_col)
