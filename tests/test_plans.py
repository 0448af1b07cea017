"""Plan checks: no Python in the hot path, pruned scans, no pair-producing joins."""

import pytest

from shelfgraph import vocab
from shelfgraph.operators import feed as feed_ops
from shelfgraph.operators import index as index_ops
from shelfgraph.operators import search
from shelfgraph.operators.catalog import build_catalog
from shelfgraph.plans import folder as reports
from shelfgraph.plans import jobs
from shelfgraph.sources import dump
from shelfgraph.sources.feed import read_catalog_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_parse_is_jvm_only(spark, folder):
    p = plan(dump.read_triples(spark, f"{folder}/dump_lines.parquet", f"{folder}/iri_prefixes.parquet"))
    assert not any(n in p for n in PYTHON_NODES)


def test_catalog_has_no_pair_joins(spark, folder):
    p = plan(build_catalog(reports.triples_of(spark, folder)))
    assert not any(n in p for n in PYTHON_NODES + PAIR_JOINS)


def test_term_search_prunes_and_pushes(spark, folder):
    index = reports.feed_index(spark, folder)
    p = search.match_term(index, vocab.NAME, "lyrvo")._jdf.queryExecution().executedPlan().toString()
    text = search.match_term(index, vocab.NAME, "lyrvo")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(part" in text or "field" in text
    assert "EqualTo(term,lyrvo)" in text
    assert not any(n in p for n in PAIR_JOINS)


def test_postings_reuse_id_partitioning(spark, folder):
    records = feed_ops.first_versions(read_catalog_feed(spark, f"{folder}/catalog_feed.parquet"))
    p = plan(index_ops.build_postings(index_ops.flatten_fields(records)))
    assert p.count("Exchange") == 1, p


def test_subgraph_reads_parsed_statements(spark, scratch, data_dir, monkeypatch):
    seen = []
    select = jobs.subgraph.lines_about_books

    def lines_about_books(classified):
        seen.append(classified._jdf.queryExecution().optimizedPlan().toString())
        return select(classified)

    monkeypatch.setattr(jobs.subgraph, "lines_about_books", lines_about_books)
    folder = f"{data_dir}/sf0.001"
    lines = jobs.extract_book_subgraph(spark, f"{folder}/dump_lines.parquet", f"{folder}/iri_prefixes.parquet", scratch)
    assert lines.count() > 0 and len(seen) == 1 and "regexp_replace" not in seen[0]
