"""A small invented book graph (made up for the tests) with the edge cases of real dumps."""

from __future__ import annotations

import datetime

NS = "http://rdf.freebase.com/ns/"
XSD = "http://www.w3.org/2001/XMLSchema#"

# subject, predicate, object; bare names become IRIs, xsd:T becomes a datatype IRI.
STATEMENTS = r"""
m.b1 type.object.type book.book
m.b1 type.object.type book.written_work
m.b1 type.object.name "Constitution of the United States of America"@en
m.b1 type.object.name "Verfassung"@de
m.b1 common.topic.description "Write to a@b.org, \"today\"."@en
m.b1 book.written_work.date_of_first_publication "1787"^^xsd:gYear
m.b1 book.written_work.author m.a1
m.b1 book.book.genre m.g1
m.b1 book.book.editions m.e1
m.b2 type.object.type book.book
m.b2 type.object.name "Laws of the United States of America"@en
m.b2 type.object.name "Laws of the United States of America"@en
m.b2 book.written_work.author m.a1
m.b2 book.written_work.author m.a2
m.b2 book.book.editions m.e2
m.b2 book.book.editions m.e3
m.b3 type.object.type book.book
m.b3 type.object.name "Treaties"@en
m.b3 book.written_work.author m.a1
m.b3 book.book.editions m.e4
m.b4 type.object.type book.book
m.b4 type.object.name "Dune"@en
m.b4 book.written_work.author m.a3
m.b4 book.written_work.author m.x9
m.b5 type.object.type book.book
m.b5 type.object.name "America, the United States of"@en
m.b5 book.written_work.author m.a4
m.b6 type.object.type book.book
m.b6 type.object.name "Colour"@en-GB
m.e1 type.object.type book.book_edition
m.e1 book.book_edition.publication_date "2014-03-25"^^xsd:date
m.e1 media_common.cataloged_instance.isbn13 "9780000000002"
m.e1 media_common.cataloged_instance.isbn13 "9780000000019"
m.e2 type.object.type book.book_edition
m.e2 book.book_edition.publication_date "2014-03-25"^^xsd:date
m.e3 type.object.type book.book_edition
m.e4 type.object.type book.book_edition
m.e4 type.object.name "Treaties, Acts of the United States of America"@en
m.e4 book.book_edition.publication_date "2014-03"^^xsd:gYearMonth
m.g1 type.object.type media_common.literary_genre
m.g1 type.object.name "Law"@en
m.a1 type.object.type book.author
m.a1 type.object.name "United States Congress"@en
m.a1 book.author.works_written m.b1
m.a1 book.author.works_written m.b2
m.a1 book.author.works_written m.b3
m.a2 type.object.type book.author
m.a2 type.object.name "Martha Gray"@en
m.a2 book.author.works_written m.b2
m.a2 book.author.works_written m.x8
m.a3 type.object.type book.author
m.a3 type.object.name "Autor"@de
m.a4 type.object.type book.author
m.a4 type.object.name "Martha Gray"@en
m.a4 book.author.works_written m.b5
m.a5 type.object.type book.author
m.a5 type.object.name "Martha Stone"@en
m.a6 type.object.type book.author
m.a6 type.object.name "Martha Vale"@en
m.a6 book.author.works_written m.x7
m.b3 book.written_work.date_of_first_publication "1931"^^xsd:gYear
"""


def _term(t: str) -> str:
    if t.startswith('"'):
        if "^^xsd:" in t:
            text, dtype = t.split("^^xsd:")
            return f"{text}^^<{XSD}{dtype}>"
        return t
    return f"<{NS}{t}>"


def dump_lines() -> list[str]:
    lines = []
    for row in STATEMENTS.strip().splitlines():
        s, p, o = row.split(" ", 2)
        lines.append(f"{_term(s)}\t{_term(p)}\t{_term(o)}\t.")
    # A blank line and a comment are skipped; a line with two fields is rejected.
    return lines + ["", "# comment", "broken\tline"]


def write_tables(spark, folder: str, lines: list[str] | None = None) -> None:
    """Write dump_lines and iri_prefixes for the graph into ``folder``."""
    lines = dump_lines() if lines is None else lines
    when = datetime.datetime(2026, 1, 1)
    spark.createDataFrame([(i, "dump/golden.nt", when, line) for i, line in enumerate(lines)],
                          "line_no bigint, file_name string, file_mtime timestamp, line string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/dump_lines.parquet")
    spark.createDataFrame([("fb", NS), ("xsd", XSD)], "prefix string, iri string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/iri_prefixes.parquet")
