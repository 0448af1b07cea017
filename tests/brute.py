"""Plain-Python versions of the search rules, for checking the Spark jobs on small data."""

from __future__ import annotations

import math
import re as stdre
from collections import defaultdict

import regex

WORD = regex.compile(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}_]*")
K1, B = 1.2, 0.75


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


class BruteIndex:
    """Field values per (field, id) -> list of word lists, from flatten_fields rows."""

    def __init__(self, field_rows):
        self.values = defaultdict(list)
        for r in sorted(field_rows, key=lambda r: (r.field, r.id, r.value_idx)):
            self.values[(r.field, r.id)].append(words(r.value))

    def ids(self, field):
        return sorted({i for (f, i), vals in self.values.items() if f == field})

    def dl(self, field, i):
        return sum(len(v) for v in self.values[(field, i)])

    def stats(self, field):
        docs = [i for i in self.ids(field) if self.dl(field, i) > 0]
        n = len(docs)
        avgdl = sum(self.dl(field, i) for i in docs) / n if n else 0.0
        return n, avgdl

    def df(self, field, term):
        return sum(1 for i in self.ids(field) if any(term in v for v in self.values[(field, i)]))

    def idf(self, field, term):
        n, _ = self.stats(field)
        df = self.df(field, term)
        return math.log(1 + (n - df + 0.5) / (df + 0.5))

    def bm25(self, field, i, freq, idf):
        _, avgdl = self.stats(field)
        return idf * freq / (freq + K1 * ((1 - B) + B * self.dl(field, i) / avgdl))

    def term(self, field, term):
        out = {}
        for i in self.ids(field):
            tf = sum(v.count(term) for v in self.values[(field, i)])
            if tf:
                out[i] = self.bm25(field, i, tf, self.idf(field, term))
        return out

    def any(self, field, text):
        out = defaultdict(float)
        for t in dict.fromkeys(words(text)):
            for i, s in self.term(field, t).items():
                out[i] += s
        return dict(out)

    def near(self, field, text, slop):
        ws = words(text)
        if not ws:
            return {}
        out = {}
        idf_sum = sum(self.idf(field, w) for w in ws)
        for i in self.ids(field):
            pf = 0
            for v in self.values[(field, i)]:
                offs = [[q - k for q, x in enumerate(v) if x == w] for k, w in enumerate(ws)]
                for p in offs[0]:
                    if any(all(any(lo <= d <= lo + slop for d in ds) for ds in offs[1:])
                           for lo in range(p - slop, p + 1)):
                        pf += 1
            if pf:
                out[i] = self.bm25(field, i, pf, idf_sum)
        return out

    def constant(self, field, keep):
        return {i: 1.0 for i in self.ids(field) if any(keep(t) for v in self.values[(field, i)] for t in v)}

    def wildcard(self, field, pattern):
        rx = stdre.compile("".join(".*" if c == "*" else "." if c == "?" else stdre.escape(c)
                                   for c in pattern.lower()) + r"\Z", stdre.S)
        return self.constant(field, lambda t: rx.match(t) is not None)


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
