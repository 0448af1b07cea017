"""Small checks of the audit and usage reports on made-up rows and on the request log."""

from pyspark.sql import functions as F

from shelfgraph import vocab
from shelfgraph.operators.audit import isbn_checks
from shelfgraph.operators.catalog import catalog_field_coverage
from shelfgraph.plans import folder as reports


def test_isbn_checks_on_made_up_values(spark):
    rows = [("m.e1", vocab.ISBN13, "978-0-306-40615-7"), ("m.e2", vocab.ISBN13, "9780306406157"),
            ("m.e3", vocab.ISBN13, "9780306406158"), ("m.e4", vocab.ISBN13, "12345"),
            ("m.e5", vocab.ISBN13, ""), ("m.e5", vocab.ISBN13, ""), ("m.e6", vocab.NAME, "9780306406157")]
    triples = spark.createDataFrame(rows, "subject string, predicate string, object string")
    got = {r.subject: (r.digits, r.valid) for r in isbn_checks(triples).collect()}
    assert got == {"m.e1": ("9780306406157", True), "m.e2": ("9780306406157", True),
                   "m.e3": ("9780306406158", False), "m.e4": ("12345", False), "m.e5": ("", False)}


def test_catalog_field_coverage_counts_non_empty(spark):
    catalog = spark.createDataFrame(
        [("b1", ["A"], [], None, ["x", "y"], [], []), ("b2", [], ["d"], ["1900"], ["x"], [], [])],
        "id string, names array<string>, descriptions array<string>, first_published array<string>, "
        "authors array<string>, genres array<string>, "
        "editions array<struct<id:string,names:array<string>,isbn13:array<string>,publication_dates:array<string>>>")
    got = {r.column: (r.books, r.values, r.max_values) for r in catalog_field_coverage(catalog).collect()}
    assert got["names"] == (1, 1, 1) and got["authors"] == (2, 3, 2) and got["genres"] == (0, 0, 0)
    assert got["first_published"] == (1, 1, 1)


def test_search_field_usage_adds_up(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    usage = reports.search_field_usage(spark, folder)
    total = usage.agg(F.sum("requests")).first()[0]
    assert total == spark.read.parquet(f"{folder}/search_requests.parquet").count()
    known = {r.field for r in reports.field_stats(spark, folder).collect()}
    for r in usage.collect():
        assert (r.indexed_books > 0) == (r.field in known)


def test_exported_json_parses_back_to_the_catalog(spark, data_dir):
    from shelfgraph import schemas
    from tests.compare import diff

    folder = f"{data_dir}/sf0.01"
    exported = reports.export_catalog_json(spark, folder)
    parsed = exported.select(F.from_json("json", schemas.CATALOG).alias("r")).select("r.*")
    assert not diff(parsed.collect(), reports.build_book_catalog(spark, folder).collect())
    assert exported.select("id").distinct().count() == exported.count()


def test_logged_lookups_equal_brute_force(spark, data_dir):
    import re

    from shelfgraph.operators.entities import author_records, book_summaries

    folder = f"{data_dir}/sf0.01"
    store = reports.store_of(spark, folder)
    books = {r.id: (r.name, r.description) for r in book_summaries(store).collect()}
    authors = [(r.id, r.name, r.works) for r in author_records(store).collect() if r.name is not None]
    expected = []
    for req in spark.read.parquet(f"{folder}/lookup_requests.parquet").collect():
        pats = [req.book_name, req.author_name]
        if all(p is None for p in pats):
            continue
        try:
            for p in pats:
                if p is not None:
                    if p == "":
                        raise re.error("empty")
                    re.compile(p)
        except re.error:
            expected.append((req.request_id, "invalid", None, None, None, None, None, None))
            continue
        if req.book_name is not None:
            for i, (name, desc) in books.items():
                if name is not None and re.search(req.book_name, name):
                    expected.append((req.request_id, "ok", "book", None, None, i, name, desc))
        if req.author_name is not None:
            for a, name, works in authors:
                if re.search(req.author_name, name) and works:
                    found = sorted(w for w in works if w in books)
                    if not found:
                        expected.append((req.request_id, "ok", "author", a, name, None, None, None))
                    for w in found:
                        expected.append((req.request_id, "ok", "author", a, name, w, *books[w]))
    got = [tuple(r) for r in reports.answer_lookup_requests(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
