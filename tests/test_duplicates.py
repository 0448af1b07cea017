"""Groups of books under several ids, and the records they are merged into."""

import random

from shelfgraph import schemas
from shelfgraph.operators.components import connected_components
from shelfgraph.operators.duplicates import group_duplicate_books, merge_duplicate_books


def book(key, *editions, name=None):
    return (key, [name or key], [], [], [], [], [(e, [], isbns, []) for e, isbns in editions])


def test_a_long_chain_is_one_group(spark):
    links = [(f"m.{i:04}", f"m.{i + 1:04}") for i in range(999)] + [("x", "y"), ("y", "y"), (None, "x")]
    random.Random(3).shuffle(links)
    roots = {r.id: r.root for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert len(roots) == 1002 and set(roots.values()) == {"m.0000", "x"}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_links_by_edition_and_isbn(spark):
    catalog = spark.createDataFrame([
        book("b3", ("e1", ["978-1 2"])), book("b1", ("e2", ["97812"]), ("e3", [])), book("b2", ("e3", [" - "]), name="Other"),
        book("b4", ("e4", ["-"])), book("b5", ("e5", [""])), book("b6")], schemas.CATALOG)
    groups = group_duplicate_books(catalog)
    assert sorted(map(tuple, groups.collect())) == [(b, "b1", 3) for b in ("b1", "b2", "b3")]
    merged = {r.id: r for r in merge_duplicate_books(catalog, groups).collect()}
    assert sorted(merged) == ["b1", "b4", "b5", "b6"]
    assert merged["b1"].book_ids == ["b1", "b2", "b3"] and merged["b1"].names == ["Other", "b1", "b3"]
    assert [e.id for e in merged["b1"].editions] == ["e1", "e2", "e3"]
    assert merged["b6"].book_ids == ["b6"] and merged["b6"].editions == []
    assert group_duplicate_books(catalog.limit(0)).count() == 0
