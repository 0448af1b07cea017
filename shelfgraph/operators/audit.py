"""Audits of the dump: ingestion per file, hot keys, broken and one-sided links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph import vocab
from shelfgraph.operators.triples import english, names_in, subjects_of_type

REPEAT_KEY = ["subject", "predicate", "object", "lang", "datatype"]


def dump_file_summary(classified: DataFrame) -> DataFrame:
    """Per dump file: lines, statements, skipped, rejected, repeats and the line range.

    ``classified`` is the output of ``sources.dump.classify_lines``.  A statement is a
    repeat when the same statement occurs on a line with a smaller line number in
    any file, so a file's repeats are its statements minus the distinct statements
    first seen in it; one hash aggregation over the statement key finds those.
    """
    is_stmt = F.col("kind") == "statement"
    firsts = (classified.where(is_stmt).groupBy(*REPEAT_KEY)
              .agg(F.min_by("file_name", "line_no").alias("file_name"))
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("firsts")))
    per_file = classified.groupBy("file_name").agg(
        F.max("file_mtime").alias("file_mtime"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_stmt, 1)).alias("statements"),
        F.count(F.when(F.col("kind") == "skipped", 1)).alias("skipped"),
        F.count(F.when(F.col("kind") == "rejected", 1)).alias("rejected"),
        F.min("line_no").alias("min_line_no"),
        F.max("line_no").alias("max_line_no"),
    )
    return per_file.join(firsts, "file_name", "left").select(
        "file_name", "file_mtime", "lines", "statements", "skipped", "rejected",
        (F.col("statements") - F.coalesce("firsts", F.lit(0))).alias("repeats"), "min_line_no", "max_line_no")


def smallest_english_name(triples: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, name) with the smallest English name of each id in ``ids`` that has one."""
    names = names_in(triples)
    names = names.join(ids, names.subject == ids[id_col], "left_semi")
    return names.groupBy(F.col("subject").alias(id_col)).agg(F.min("name").alias("name"))


def reference_in_degree(triples: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` entities pointed at by most distinct (subject, predicate) pairs."""
    t = triples
    refs = (t.where(~F.col("is_literal") & (F.col("predicate") != vocab.TYPE))
            .select("subject", "predicate", "object").distinct())
    counts = refs.groupBy("object").agg(
        F.count(F.lit(1)).alias("references"),
        F.countDistinct("subject").alias("subjects"))
    top = counts.orderBy(F.desc("references"), "object").limit(k)
    named = top.join(smallest_english_name(t, top.select("object"), "object"), "object", "left")
    return named.select(
        F.row_number().over(Window.orderBy(F.desc("references"), "object")).alias("rank"),
        "object", "references", "subjects", "name")


def dangling_references(triples: DataFrame) -> DataFrame:
    """References (author, genre, edition, work) to ids that are never a subject."""
    t = triples
    refs = (t.where(F.col("predicate").isin(*vocab.REFERENCE_PREDICATES) & ~F.col("is_literal"))
            .select("subject", "predicate", "object").distinct())
    described = t.select(F.col("subject").alias("described")).distinct()
    return refs.join(described, refs.object == described.described, "left_anti")


def inverse_link_mismatches(triples: DataFrame) -> DataFrame:
    """Book-author links stated only by the book ('book') or only by the author ('author')."""
    iri = triples.where(~F.col("is_literal"))
    by_book = iri.where(F.col("predicate") == vocab.AUTHOR).select(
        F.col("subject").alias("book_id"), F.col("object").alias("author_id"),
        F.lit(True).alias("b"), F.lit(False).alias("w"))
    by_author = iri.where(F.col("predicate") == vocab.WORKS_WRITTEN).select(
        F.col("object").alias("book_id"), F.col("subject").alias("author_id"),
        F.lit(False).alias("b"), F.lit(True).alias("w"))
    pairs = by_book.unionByName(by_author).groupBy("book_id", "author_id").agg(
        F.max("b").alias("b"), F.max("w").alias("w"))
    return pairs.where(F.col("b") != F.col("w")).select(
        "book_id", "author_id", F.when(F.col("b"), "book").otherwise("author").alias("stated_by"))


def namesake_authors(triples: DataFrame) -> DataFrame:
    """English names held by two or more distinct authors, with their sorted ids."""
    authors = subjects_of_type(triples, vocab.AUTHOR_TYPE)
    names = names_in(triples)
    names = names.join(authors, names.subject == authors.id, "left_semi")
    return (names.groupBy("name").agg(
        F.count(F.lit(1)).alias("authors"),
        F.array_sort(F.collect_list("subject")).alias("author_ids"))
        .where(F.col("authors") >= 2))


def shared_isbns(triples: DataFrame) -> DataFrame:
    """ISBN values stated on two or more distinct subjects."""
    isbns = (triples.where(F.col("predicate") == vocab.ISBN13)
             .select(F.col("object").alias("isbn13"), "subject").distinct())
    return (isbns.groupBy("isbn13").agg(
        F.count(F.lit(1)).alias("editions"),
        F.array_sort(F.collect_list("subject")).alias("edition_ids"))
        .where(F.col("editions") >= 2))


def books_missing_attributes(triples: DataFrame) -> DataFrame:
    """Books lacking an English title, English description, author or edition.

    ``in_catalog`` is true exactly when the catalog builder gives the book a row:
    when it has at least one of its six catalog facts.
    """
    pred = F.col("predicate")
    lit_en = F.col("is_literal") & english()
    books = subjects_of_type(triples, vocab.BOOK)
    facts = triples.where(pred.isin(vocab.NAME, vocab.DESCRIPTION, vocab.FIRST_PUBLISHED,
                                    vocab.AUTHOR, vocab.GENRE, vocab.EDITIONS))
    facts = facts.join(books, facts.subject == books.id, "left_semi")
    flags = facts.groupBy(F.col("subject").alias("id")).agg(
        F.max((pred == vocab.NAME) & lit_en).alias("has_name"),
        F.max((pred == vocab.DESCRIPTION) & lit_en).alias("has_description"),
        F.max(pred == vocab.AUTHOR).alias("has_author"),
        F.max(pred == vocab.EDITIONS).alias("has_edition"),
        F.max(pred.isin(vocab.FIRST_PUBLISHED, vocab.GENRE)).alias("has_other"),
    )
    out = books.join(flags, "id", "left").select(
        "id", *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                for c in ("has_name", "has_description", "has_author", "has_edition", "has_other")])
    return out.where(~(F.col("has_name") & F.col("has_description") & F.col("has_author") & F.col("has_edition"))).select(
        "id", "has_name", "has_description", "has_author", "has_edition",
        (F.col("has_name") | F.col("has_description") | F.col("has_author") | F.col("has_edition")
         | F.col("has_other")).alias("in_catalog"))


def prolific_authors(triples: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` author objects named by the most distinct books, with their English name."""
    books = subjects_of_type(triples, vocab.BOOK)
    links = (triples.where(F.col("predicate") == vocab.AUTHOR)
             .select(F.col("subject").alias("book"), F.col("object").alias("author_id")).distinct())
    links = links.join(books, links.book == books.id, "left_semi")
    counts = links.groupBy("author_id").agg(F.count(F.lit(1)).alias("books"))
    top = counts.orderBy(F.desc("books"), "author_id").limit(k)
    named = top.join(smallest_english_name(triples, top.select("author_id"), "author_id"), "author_id", "left")
    return named.select(
        F.row_number().over(Window.orderBy(F.desc("books"), "author_id")).alias("rank"),
        "author_id", "name", "books")


def author_book_titles(triples: DataFrame) -> DataFrame:
    """(book_id, title, author_id, author_name) for English-titled books and their author links."""
    books = subjects_of_type(triples, vocab.BOOK)
    titles = names_in(triples).withColumnRenamed("name", "title")
    titles = titles.join(books, titles.subject == books.id, "left_semi").withColumnRenamed("subject", "book_id")
    links = (triples.where(F.col("predicate") == vocab.AUTHOR)
             .select(F.col("subject").alias("book_id"), F.col("object").alias("author_id")).distinct())
    pairs = titles.join(links, "book_id")
    names = smallest_english_name(triples, pairs.select("author_id").distinct(), "author_id")
    return pairs.join(names, "author_id", "left").select(
        "book_id", "title", "author_id", F.col("name").alias("author_name"))


# Reference SQL (DuckDB) over a ``triples`` view holding the parsed dump.
_BOOKS = """books AS (SELECT DISTINCT subject FROM triples
                  WHERE predicate = 'type.object.type' AND object = 'book.book' AND NOT is_literal)"""
_EN_NAMES = """en_names AS (SELECT subject, min(object) AS name FROM triples
                     WHERE predicate = 'type.object.name' AND is_literal AND lang = 'en' GROUP BY subject)"""

REFERENCE_IN_DEGREE_SQL = f"""
WITH refs AS (SELECT DISTINCT subject, predicate, object FROM triples
              WHERE NOT is_literal AND predicate <> 'type.object.type'),
counts AS (SELECT object, count(*) AS refs, count(DISTINCT subject) AS subjects FROM refs GROUP BY object),
top AS (SELECT *, row_number() OVER (ORDER BY refs DESC, object) AS rk FROM counts QUALIFY rk <= 100),
{_EN_NAMES}
SELECT CAST(rk AS INTEGER) AS rank, object, refs AS "references", subjects, en_names.name AS name
FROM top LEFT JOIN en_names ON en_names.subject = top.object
"""

DANGLING_REFERENCES_SQL = """
SELECT DISTINCT subject, predicate, object FROM triples
WHERE predicate IN ('book.written_work.author', 'book.book.genre', 'book.book.editions', 'book.author.works_written')
  AND NOT is_literal AND object NOT IN (SELECT subject FROM triples)
"""

INVERSE_LINK_MISMATCHES_SQL = """
WITH b AS (SELECT DISTINCT subject AS book_id, object AS author_id FROM triples
           WHERE predicate = 'book.written_work.author' AND NOT is_literal),
w AS (SELECT DISTINCT object AS book_id, subject AS author_id FROM triples
      WHERE predicate = 'book.author.works_written' AND NOT is_literal)
SELECT book_id, author_id, 'book' AS stated_by FROM (SELECT * FROM b EXCEPT SELECT * FROM w)
UNION ALL
SELECT book_id, author_id, 'author' AS stated_by FROM (SELECT * FROM w EXCEPT SELECT * FROM b)
"""

NAMESAKE_AUTHORS_SQL = """
WITH authors AS (SELECT DISTINCT subject FROM triples
                 WHERE predicate = 'type.object.type' AND object = 'book.author' AND NOT is_literal),
names AS (SELECT DISTINCT subject, object AS name FROM triples
          WHERE predicate = 'type.object.name' AND is_literal AND lang = 'en'
            AND subject IN (SELECT subject FROM authors))
SELECT name, count(*) AS authors, list_sort(list(subject)) AS author_ids
FROM names GROUP BY name HAVING count(*) >= 2
"""

SHARED_ISBNS_SQL = """
SELECT object AS isbn13, count(DISTINCT subject) AS editions, list_sort(list(DISTINCT subject)) AS edition_ids
FROM triples WHERE predicate = 'media_common.cataloged_instance.isbn13'
GROUP BY object HAVING count(DISTINCT subject) >= 2
"""

BOOKS_MISSING_ATTRIBUTES_SQL = f"""
WITH {_BOOKS},
flags AS (
    SELECT b.subject AS id,
           coalesce(bool_or(t.predicate = 'type.object.name' AND t.is_literal AND t.lang = 'en'), false) AS has_name,
           coalesce(bool_or(t.predicate = 'common.topic.description' AND t.is_literal AND t.lang = 'en'), false)
               AS has_description,
           coalesce(bool_or(t.predicate = 'book.written_work.author'), false) AS has_author,
           coalesce(bool_or(t.predicate = 'book.book.editions'), false) AS has_edition,
           coalesce(bool_or(t.predicate IN ('book.written_work.date_of_first_publication', 'book.book.genre')), false)
               AS has_other
    FROM books b LEFT JOIN triples t ON t.subject = b.subject
    GROUP BY b.subject
)
SELECT id, has_name, has_description, has_author, has_edition,
       has_name OR has_description OR has_author OR has_edition OR has_other AS in_catalog
FROM flags WHERE NOT (has_name AND has_description AND has_author AND has_edition)
"""

PROLIFIC_AUTHORS_SQL = f"""
WITH {_BOOKS}, {_EN_NAMES},
links AS (SELECT DISTINCT subject AS book, object AS author_id FROM triples
          WHERE predicate = 'book.written_work.author' AND subject IN (SELECT subject FROM books)),
counts AS (SELECT author_id, count(*) AS books FROM links GROUP BY author_id),
top AS (SELECT *, row_number() OVER (ORDER BY books DESC, author_id) AS rk FROM counts QUALIFY rk <= 100)
SELECT CAST(rk AS INTEGER) AS rank, author_id, en_names.name AS name, books
FROM top LEFT JOIN en_names ON en_names.subject = top.author_id
"""

AUTHOR_BOOK_TITLES_SQL = f"""
WITH {_BOOKS}, {_EN_NAMES},
titles AS (SELECT DISTINCT subject AS book_id, object AS title FROM triples
           WHERE predicate = 'type.object.name' AND is_literal AND lang = 'en'
             AND subject IN (SELECT subject FROM books)),
links AS (SELECT DISTINCT subject AS book_id, object AS author_id FROM triples
          WHERE predicate = 'book.written_work.author')
SELECT titles.book_id, title, links.author_id, en_names.name AS author_name
FROM titles JOIN links ON links.book_id = titles.book_id
LEFT JOIN en_names ON en_names.subject = links.author_id
"""


def isbn_checks(triples: DataFrame) -> DataFrame:
    """(subject, isbn13, digits, valid) for every distinct ISBN statement.

    ``digits`` keeps only the digits of the value as written; ``valid`` is true for
    13 digits whose weighted sum (weights 1, 3, 1, 3, ...) is a multiple of 10.
    """
    isbns = (triples.where(F.col("predicate") == vocab.ISBN13)
             .select("subject", F.col("object").alias("isbn13")).distinct())
    digits = F.regexp_replace("isbn13", r"[^0-9]", "")
    weighted = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.length("digits"), F.lit(1))), F.lit(0),
        lambda acc, i: acc + F.coalesce(F.substring(F.col("digits"), i, 1).try_cast("int"), F.lit(0))
        * F.when(i % 2 == 1, F.lit(1)).otherwise(F.lit(3)))
    return isbns.select("subject", "isbn13", digits.alias("digits")).select(
        "subject", "isbn13", "digits",
        ((F.length("digits") == 13) & (weighted % 10 == 0)).alias("valid"))


ISBN_CHECKS_SQL = r"""
WITH i AS (SELECT DISTINCT subject, object AS isbn13 FROM triples
           WHERE predicate = 'media_common.cataloged_instance.isbn13'),
d AS (SELECT subject, isbn13, regexp_replace(isbn13, '[^0-9]', '', 'g') AS digits FROM i)
SELECT subject, isbn13, digits,
       length(digits) = 13 AND
       (SELECT sum(coalesce(TRY_CAST(digits[k] AS INTEGER), 0) * CASE WHEN k % 2 = 1 THEN 1 ELSE 3 END)
        FROM range(1, 14) AS r(k)) % 10 = 0 AS valid
FROM d
"""
