"""Properties: order and repeats of dump lines change nothing; literals survive a round trip."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgraph.operators.catalog import build_catalog
from shelfgraph.operators.entities import entities_by_type
from shelfgraph.sources import dump
from tests import golden
from tests.compare import diff


def _triples(spark, folder, lines):
    golden.write_tables(spark, folder, lines)
    return dump.read_triples(spark, f"{folder}/dump_lines.parquet", f"{folder}/iri_prefixes.parquet")


def test_shuffled_and_repeated_lines_give_the_same_records(spark, scratch):
    lines = golden.dump_lines()
    noisy = lines + random.Random(7).sample(lines, len(lines) // 2)
    random.Random(11).shuffle(noisy)
    base = _triples(spark, f"{scratch}/a", lines)
    other = _triples(spark, f"{scratch}/b", noisy).repartition(5)
    assert not diff(build_catalog(base).collect(), build_catalog(other).collect())
    assert not diff(entities_by_type(base).collect(), entities_by_type(other).collect())


def _escape(text: str) -> str:
    return (text.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n")
            .replace("\r", "\\r").replace("\t", "\\t"))


# Literal text: any characters, with quotes, backslashes and control characters made likely.
TEXT = st.text(alphabet=st.one_of(st.sampled_from(['"', "\\", "\n", "\t", "\r", "@", "^", " ", "é", "ł"]),
                                  st.characters(blacklist_categories=("Cs",))), max_size=40)


@settings(max_examples=25, deadline=None)
@given(texts=st.lists(TEXT, min_size=1, max_size=8), tag=st.sampled_from([None, "en", "en-GB", "de"]))
def test_literals_round_trip(spark, texts, tag):
    ns = golden.NS
    lines = [f"<{ns}m.x{i}>\t<{ns}type.object.name>\t\"{_escape(t)}\"" + (f"@{tag}" if tag else "") + "\t."
             for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, "f", None, line) for i, line in enumerate(lines)],
                               "line_no bigint, file_name string, file_mtime timestamp, line string")
    triples, rejects = dump.parse_triples(df, [ns])
    got = sorted((r.line_no, r.object, r.lang) for r in triples.collect())
    assert rejects.count() == 0
    assert got == [(i, t, tag) for i, t in enumerate(texts)]
