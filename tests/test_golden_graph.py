"""Catalog, search and lookups on the invented golden graph."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfgraph import vocab
from shelfgraph.operators import search
from shelfgraph.operators.catalog import build_catalog
from shelfgraph.operators.entities import entities_by_type
from shelfgraph.plans import jobs
from shelfgraph.sources import dump
from tests import golden


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    golden.write_tables(spark, path)
    return path


@pytest.fixture(scope="module")
def triples(spark, folder):
    return dump.read_triples(spark, f"{folder}/dump_lines.parquet", f"{folder}/iri_prefixes.parquet")


@pytest.fixture(scope="module")
def catalog(triples):
    return {r.id: r for r in build_catalog(triples).collect()}


@pytest.fixture(scope="module")
def index(spark, triples, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden-index"))
    return jobs.index_records(spark, build_catalog(triples), path)


@pytest.fixture(scope="module")
def store(triples):
    return entities_by_type(triples).cache()


def test_parse_keeps_literals_and_rejects_broken_lines(spark, folder, triples):
    rejects = dump.read_rejects(spark, f"{folder}/dump_lines.parquet", f"{folder}/iri_prefixes.parquet")
    assert [r.line for r in rejects.collect()] == ["broken\tline"]
    desc = triples.where(F.col("predicate") == vocab.DESCRIPTION).first()
    assert desc.object == 'Write to a@b.org, "today".'
    assert desc.lang == "en" and desc.is_literal
    year = triples.where((F.col("subject") == "m.b1") & (F.col("predicate") == vocab.FIRST_PUBLISHED)).first()
    assert (year.object, year.datatype) == ("1787", "gYear")


def test_catalog_rows(catalog):
    assert sorted(catalog) == ["m.b1", "m.b2", "m.b3", "m.b4", "m.b5"]
    b1 = catalog["m.b1"]
    assert b1.names == ["Constitution of the United States of America"]
    assert b1.descriptions == ['Write to a@b.org, "today".']
    assert b1.authors == ["United States Congress"] and b1.genres == ["Law"]
    assert b1.first_published == ["1787"]
    assert [(e.id, e.isbn13, e.publication_dates) for e in b1.editions] == [
        ("m.e1", ["9780000000002", "9780000000019"], ["2014-03-25"])]
    b2 = catalog["m.b2"]
    assert b2.names == ["Laws of the United States of America"]
    assert b2.authors == ["Martha Gray", "United States Congress"]
    assert [(e.id, e.names, e.isbn13, e.publication_dates) for e in b2.editions] == [
        ("m.e2", [], [], ["2014-03-25"]), ("m.e3", [], [], [])]
    assert catalog["m.b3"].first_published == ["1931"]
    assert catalog["m.b4"].authors == ["m.a3", "m.x9"] and catalog["m.b4"].names == ["Dune"]
    assert catalog["m.b5"].authors == ["Martha Gray"]


def _ids(hits):
    return sorted(r.id for r in hits.collect())


@pytest.mark.parametrize("field,text,expected", [
    (vocab.PUBLICATION_DATE, "2014-03-25", ["m.b1", "m.b2"]),
    (vocab.NAME, "the United States of America", ["m.b1", "m.b2", "m.b3"]),
    (vocab.AUTHOR, "United States Congress", ["m.b1", "m.b2", "m.b3"]),
    (vocab.AUTHOR, "Gray United", []),
])
def test_phrases(index, field, text, expected):
    assert _ids(search.match_phrase(index, field, text)) == expected


@pytest.mark.parametrize("field,text,expected", [
    (vocab.NAME, "dune america", ["m.b1", "m.b2", "m.b3", "m.b4", "m.b5"]),
    (vocab.ISBN13, "9780000000019", ["m.b1"]),
    (vocab.AUTHOR, "en", []),
    (vocab.NAME, "verfassung", []),
])
def test_any_word(index, field, text, expected):
    assert _ids(search.match_any(index, field, text)) == expected


def test_search_books_returns_stored_fields(index):
    rows = search.search_books(index, vocab.AUTHOR, "United States Congress", phrase=True).collect()
    assert [r.rank for r in rows] == [1, 2, 3]
    b1 = [r for r in rows if r.id == "m.b1"][0]
    assert b1.names == ["Constitution of the United States of America"]
    assert b1.editions == ["2014-03-25", "9780000000002", "9780000000019"]
    assert search.count_hits(search.match_phrase(index, vocab.AUTHOR, "United States Congress")).first().total == 3


def test_entity_store_counts(store):
    counts = {r.entity_type: r.entities for r in store.groupBy("entity_type").count()
              .withColumnRenamed("count", "entities").collect()}
    assert counts == {"book.book": 6, "book.written_work": 1, "book.book_edition": 4, "book.author": 6}


def test_catalog_in_another_language(spark, triples):
    line = triples.where(F.col("subject") == "m.b1").where(F.col("predicate") == vocab.NAME).limit(1)
    german = line.withColumn("object", F.lit("Verfassung")).withColumn("lang", F.lit("de"))
    book = build_catalog(triples.unionByName(german), lang="de").where("id = 'm.b1'").first()
    assert book.names == ["Verfassung"] and book.descriptions == []
    assert all(a.startswith("m.") for a in book.authors)  # no German name is known


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_text_dump_gives_the_same_triples(spark, folder, triples, tmp_path, end):
    lines = spark.read.parquet(f"{folder}/dump_lines.parquet").orderBy("line_no").collect()
    half = len(lines) // 2
    for name, part, opener in (("a.nt", lines[:half], open), ("b.nt.gz", lines[half:], gzip.open)):
        with opener(tmp_path / name, "wt", encoding="utf-8", newline="") as out:
            out.writelines(r.line + end for r in part)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    try:
        table = dump.import_text_dump(spark, str(tmp_path), str(tmp_path / "table"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = [(r.line_no, r.file_name, r.line) for r in table.orderBy("line_no").collect()]
    assert got == [(i + 1, "a.nt" if i < half else "b.nt.gz", r.line) for i, r in enumerate(lines)]
    parsed = dump.read_triples(spark, str(tmp_path / "table"), f"{folder}/iri_prefixes.parquet")
    assert sorted(map(str, parsed.drop("line_no").collect())) == sorted(map(str, triples.drop("line_no").collect()))
    loaded, rejected = jobs.load_text_dump(spark, str(tmp_path / "*.nt*"), f"{folder}/iri_prefixes.parquet", str(tmp_path / "loaded"))
    assert sorted(map(str, loaded.drop("file_name", "position").collect())) == sorted(map(str, triples.drop("line_no").collect()))
    assert [tuple(r) for r in rejected.collect()] == [("b.nt.gz", len(lines) - half, "broken\tline")]


def test_lines_about_books_give_the_same_catalog(spark, folder, catalog, scratch):
    prefixes = f"{folder}/iri_prefixes.parquet"
    lines = jobs.extract_book_subgraph(spark, f"{folder}/dump_lines.parquet", prefixes, f"{scratch}/once")
    dump.import_text_dump(spark, f"{scratch}/once/text", f"{scratch}/table")
    smaller = dump.read_triples(spark, f"{scratch}/table", prefixes)
    assert {r.id: r for r in build_catalog(smaller).collect()} == catalog
    assert smaller.where("subject in ('m.a5', 'm.a6')").isEmpty()
    again = jobs.extract_book_subgraph(spark, f"{scratch}/table", prefixes, f"{scratch}/twice")
    assert [r.line for r in again.orderBy("line_no").collect()] == [r.line for r in lines.orderBy("line_no").collect()]


def test_entity_store_holds_all_attributes(store):
    by_type = {(r.entity_type, r.id): r.attrs for r in store.collect()}
    book = by_type["book.book", "m.b1"]
    assert book == by_type["book.written_work", "m.b1"]
    assert [tuple(v) for v in book[vocab.NAME]] == [("Constitution of the United States of America", "en"), ("Verfassung", "de")]
    assert [tuple(v) for v in book[vocab.TYPE]] == [("book.book", None), ("book.written_work", None)]
    assert [v.value for v in by_type["book.author", "m.a1"][vocab.WORKS_WRITTEN]] == ["m.b1", "m.b2", "m.b3"]


def test_results_as_documents(index):
    results = search.search_results_json(search.search_books(index, vocab.AUTHOR, "United States Congress", phrase=True)).collect()
    assert [r["rank"] for r in results] == [1, 2, 3]
    documents = {r.id: json.loads(r.json) for r in results}
    assert documents["m.b1"] == {
        "id": ["m.b1"], vocab.NAME: ["Constitution of the United States of America"], vocab.DESCRIPTION: ['Write to a@b.org, "today".'],
        vocab.AUTHOR: ["United States Congress"], vocab.FIRST_PUBLISHED: ["1787"], vocab.EDITIONS: ["2014-03-25", "9780000000002", "9780000000019"]}


def test_fields_are_weighted_and_added_up(index):
    def scores(hits):
        return {r.id: r.score for r in hits.collect()}

    names, authors = scores(search.match_any(index, vocab.NAME, "treaties dune")), scores(search.match_any(index, vocab.AUTHOR, "congress"))
    both = scores(search.match_fields(index, {vocab.NAME: "treaties dune", vocab.AUTHOR: "congress"}, {vocab.NAME: 3.0}))
    assert set(both) == {"m.b1", "m.b2", "m.b3", "m.b4"}
    assert both == pytest.approx({i: 3 * names.get(i, 0) + authors.get(i, 0) for i in both})
