"""Escapes and line ends of dump literals (made-up, deliberately odd text)."""

import pytest
from pyspark.sql import functions as F

from shelfgraph.functions.text import decode_literal
from shelfgraph.operators import search
from shelfgraph.sources.dump import classify_lines


@pytest.mark.parametrize("written,meant", [
    (r"say \"hi\" in C:\x", 'say "hi" in C:\\x'), (r"a\/b\b\f", r"a\/b\b\f"), (r"\\x\t\u0041\u12", "\\x\tA\\u12"),
    (r"end\\", "end\\"), ("plain", "plain"), (r'\\\q"', '\\\\q"')])
def test_escapes(spark, written, meant):
    got = spark.createDataFrame([(written,)], "t string").select(decode_literal(F.col("t")))
    assert got.first()[0] == meant


def test_line_ending_in_carriage_return_is_rejected(spark):
    lines = [(i, "f", None, f'<a>\t<b>\t"x"\t.{end}') for i, end in enumerate(("", "\r", " \t"))]
    kinds = classify_lines(spark.createDataFrame(lines, "line_no long, file_name string, file_mtime timestamp, line string"), [])
    assert [r.kind for r in kinds.orderBy("line_no").collect()] == ["statement", "rejected", "statement"]


def test_boolean_search_without_clauses_finds_nothing(spark):
    assert search.match_boolean().count() == 0
