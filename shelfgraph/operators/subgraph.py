"""The part of a dump that is about books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph import vocab
from shelfgraph.operators.triples import subjects_of_type

#: What a book refers to and its catalog record shows.
REFERENCES = (vocab.AUTHOR, vocab.GENRE, vocab.EDITIONS)


def lines_about_books(classified: DataFrame) -> DataFrame:
    """(line_no, file_name, line) of all statements about books, their authors, genres and editions.

    ``classified`` is the output of ``sources.dump.classify_lines``.  The catalog of these lines is that
    of all lines, and extracting from them again changes nothing.
    """
    statements = classified.where("kind = 'statement'")
    books = subjects_of_type(statements, vocab.BOOK)
    links = statements.where(F.col("predicate").isin(*REFERENCES) & ~F.col("is_literal"))
    named = links.join(books, links["subject"] == books["id"], "left_semi").select(F.col("object").alias("id"))
    kept = books.unionByName(named).distinct()
    return statements.join(kept, statements["subject"] == kept["id"], "left_semi").select("line_no", "file_name", "line")


# Reference SQL (DuckDB) over ``dump_lines`` and a ``triples`` view.
BOOK_SUBGRAPH_SQL = """
WITH books AS (SELECT subject AS id FROM triples
               WHERE predicate = 'type.object.type' AND object = 'book.book' AND NOT is_literal),
kept AS (SELECT id FROM books UNION
         SELECT object FROM triples WHERE subject IN (SELECT id FROM books) AND NOT is_literal
             AND predicate IN ('book.written_work.author', 'book.book.genre', 'book.book.editions'))
SELECT line_no, file_name, line FROM dump_lines
WHERE line_no IN (SELECT line_no FROM triples WHERE subject IN (SELECT id FROM kept))
"""
