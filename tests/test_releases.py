"""From one release of the dump to the next: differences, patches, and an index that follows."""

import pytest
from pyspark.sql import functions as F

from shelfgraph import vocab
from shelfgraph.operators import releases, search
from shelfgraph.operators.catalog import build_catalog
from shelfgraph.plans import folder as reports
from shelfgraph.plans import jobs
from shelfgraph.sources import dump
from tests import golden
from tests.compare import diff

INDEX_TABLES = ("fields", "postings", "doc_lengths", "term_stats", "field_stats")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def catalogs(spark, folder):
    return reports.catalog_of(spark, folder), reports.catalog_of(spark, folder, reports.NEXT_RELEASE)


def _same_tables(one, other):
    for table in INDEX_TABLES:
        # A value's number may differ, and with it a word's position.
        a, b = (getattr(i, table)().drop("value_idx", "positions").collect() for i in (one, other))
        assert not diff(a, b), table


def test_refreshed_index_equals_a_new_one(spark, scratch, catalogs):
    old, new = catalogs
    index = jobs.index_records(spark, old, f"{scratch}/refreshed")
    assert jobs.refresh_index(index, new)
    fresh = jobs.index_records(spark, new, f"{scratch}/fresh")
    _same_tables(index, fresh)
    assert len(index.committed_parts()) == 2
    # The same release again adds nothing; the old one brings everything back.
    assert not jobs.refresh_index(index, new) and len(index.committed_parts()) == 2
    compacted = jobs.compact_index(spark, index.path, f"{scratch}/compacted")
    _same_tables(compacted, fresh)
    assert not jobs.refresh_index(compacted, new)
    assert jobs.refresh_index(index, old)
    _same_tables(index, jobs.index_records(spark, old, f"{scratch}/old"))
    assert jobs.refresh_index(index, new.limit(0)) and index.indexed().count() == index.field_stats().count() == 0


def test_only_differing_books_are_indexed_again(spark, scratch, catalogs):
    old, new = catalogs
    index = jobs.index_records(spark, old, f"{scratch}/index")
    jobs.refresh_index(index, new)
    entered = releases.diff_catalogs(old, new).where("change <> 'removed'")
    part = index.committed_parts()[-1]
    assert not diff(index.read_parts("indexed", [part]).select("id").collect(), entered.select("id").collect())


def test_phrases_after_a_refresh(spark, scratch):
    """Searches find the new record of a changed book, and no word of the old one."""
    golden.write_tables(spark, scratch)
    new = build_catalog(dump.read_triples(spark, f"{scratch}/dump_lines.parquet", f"{scratch}/iri_prefixes.parquet"))
    old = new.where("id <> 'm.b1'").withColumn("names", F.when(F.col("id") == "m.b3", F.array(F.lit("Obsolete treaties"))).otherwise(F.col("names")))
    index = jobs.index_records(spark, old, f"{scratch}/index")
    assert search.match_term(index, vocab.NAME, "obsolete").count() == 1
    jobs.refresh_index(index, new)
    found = {text: search.match_phrase(index, field, text).count() for field, text in (
        (vocab.PUBLICATION_DATE, "2014-03-25"), (vocab.NAME, "the United States of America"), (vocab.AUTHOR, "United States Congress"))}
    assert list(found.values()) == [2, 3, 3]
    assert search.match_term(index, vocab.NAME, "obsolete").count() == 0
    fresh = jobs.index_records(spark, new, f"{scratch}/fresh")
    for find in (lambda i: search.match_any(i, vocab.NAME, "treaties america"), lambda i: search.match_wildcard(i, vocab.NAME, "*a*"),
                 lambda i: search.match_fuzzy(i, vocab.NAME, "treatys"), lambda i: search.search_books(i, vocab.NAME, "america")):
        assert not diff(find(index).collect(), find(fresh).collect())


def test_exchanged_releases_exchange_added_and_removed(spark, catalogs):
    def rows(old, new, renamed=()):
        names = dict(renamed)
        return sorted((r.id, names.get(r.change, r.change), r.changed_columns) for r in releases.diff_catalogs(old, new).collect())

    old, new = catalogs
    assert rows(old, new) == rows(new, old, (("added", "removed"), ("removed", "added")))
    assert {change for _, change, _ in rows(old, new)} == {"added", "removed", "changed"}
    assert rows(old, old) == []


def test_patch_leads_from_one_release_to_the_next(spark, folder, scratch):
    old, new = reports.triples_of(spark, folder), reports.triples_of(spark, folder, reports.NEXT_RELEASE)
    prefixes = f"{folder}/iri_prefixes.parquet"
    patch = jobs.make_release_patch(old, new, prefixes, scratch)
    columns = releases.STATEMENT_COLUMNS
    written = {}
    for change in ("removed", "added"):
        dump.import_text_dump(spark, f"{scratch}/{change}", f"{scratch}/{change}-lines")
        written[change] = dump.read_triples(spark, f"{scratch}/{change}-lines", prefixes).select(*columns)
        assert not diff(written[change].collect(), patch.where(F.col("change") == change).select(*columns).collect())
    patched = old.select(*columns).distinct().exceptAll(written["removed"]).unionByName(written["added"])
    assert not diff(patched.collect(), new.select(*columns).distinct().collect())


def test_statement_lines_survive_parsing(spark, scratch):
    """Made-up statements with everything that needs escaping."""
    bases = ["http://kb.example.org/", "http://kb.example.org/ns/", "http://types.example.org/#"]
    rows = [("m.1", "type.object.name", 'a "b" \\n \\\\ \t c\nd\re ü', True, "en-GB", None), ("_:x1", "p", "_:x2", False, None, None),
            ("m.2", "ns/odd", "http://other.example.net/?a=<b", False, None, None), ("m.3", "year", "-0450", True, None, "gYear"), ("m.4", "p", "", True, None, None)]
    triples = spark.createDataFrame(rows, "subject string, predicate string, object string, is_literal boolean, lang string, datatype string")
    lines = triples.select(F.lit(1).cast("long").alias("line_no"), F.lit("f").alias("file_name"), F.lit(None).cast("timestamp").alias("file_mtime"),
                           dump.statement_line(bases).alias("line"))
    assert not diff(dump.triples_of(dump.classify_lines(lines, bases)).drop("line_no").collect(), rows)
