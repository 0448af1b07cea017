"""Text expressions: IRI compaction, literal decoding, words and query normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of a letter or digit followed by letters, marks, digits
# or underscores, matched in lower-cased text.
WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}_]*"


def words(text: Column) -> Column:
    """The words of ``text`` in order, lower-cased; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def term_bucket(term: Column, buckets: int) -> Column:
    """The folder bucket of a word: a hash of it modulo ``buckets`` (a literal word folds to a constant)."""
    return F.pmod(F.xxhash64(term), F.lit(buckets)).cast("int")


def compact_iri(iri: Column, bases: Sequence[str]) -> Column:
    """Remove the longest of ``bases`` that starts ``iri``; other IRIs stay as they are."""
    expr = None
    for base in sorted(set(bases), key=lambda b: (-len(b), b)):
        cond = iri.startswith(base)
        rest = F.substring(iri, len(base) + 1, 1 << 30)
        expr = F.when(cond, rest) if expr is None else expr.when(cond, rest)
    return iri if expr is None else expr.otherwise(iri)


def decode_literal(text: Column) -> Column:
    r"""Decode the escapes ``\t \n \r \" \\ \uXXXX`` of literal text.

    Text without a backslash is returned as it is.  Otherwise a backslash that starts
    none of these escapes stands for itself and is doubled, unescaped quotes are
    escaped, and the text is decoded as a JSON string.
    """
    known = F.regexp_replace(text, r'(?<!\\)((?:\\\\)*)\\(?![\\tnr"]|u[0-9A-Fa-f]{4})', r'$1\\\\')
    quoted = F.regexp_replace(known, r'(?<!\\)((?:\\\\)*)"', r'$1\\"')
    decoded = F.from_json(
        F.concat(F.lit('["'), quoted, F.lit('"]')),
        "array<string>",
        {"allowUnquotedControlChars": "true", "mode": "PERMISSIVE"},
    ).getItem(0)
    return F.when(F.instr(text, "\\") > 0, F.coalesce(decoded, text)).otherwise(text)


def normalize_query(query: Column) -> Column:
    """Lower-cased, trimmed, inner runs of white space collapsed to one space."""
    return F.regexp_replace(F.regexp_replace(F.lower(query), r"^\s+|\s+$", ""), r"\s+", " ")
