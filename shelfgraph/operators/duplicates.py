"""Books that were entered under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph import schemas
from shelfgraph.operators.catalog import CATALOG_COLUMNS
from shelfgraph.operators.components import connected_components

#: Sorts behind every id, so that the smallest member of a group is always a book.
KEY_MARK = "\U0010FFFF"
HYPHENS_AND_SPACE = r"[\s\p{Z}-]+"
VALUE_COLUMNS = [c for c in CATALOG_COLUMNS if c not in ("id", "editions")]


def group_duplicate_books(catalog: DataFrame) -> DataFrame:
    """(id, group_id, books) for each book that shares an edition or an ISBN with another one.

    Links chain, and ``group_id`` is the smallest id of the group.  Hyphens and white space in ISBNs don't
    count.  Books aren't compared with each other: editions and ISBNs are members of the groups themselves.
    """
    editions = catalog.select("id", F.explode("editions").alias("e"))
    isbns = editions.select("id", F.explode("e.isbn13").alias("isbn")).select("id", F.regexp_replace("isbn", HYPHENS_AND_SPACE, "").alias("isbn"))
    links = editions.select(F.col("id").alias("a"), F.concat(F.lit(f"{KEY_MARK}edition "), "e.id").alias("b")).unionByName(
        isbns.where("isbn <> ''").select(F.col("id").alias("a"), F.concat(F.lit(f"{KEY_MARK}isbn "), "isbn").alias("b")))
    books = connected_components(links).where(~F.col("id").startswith(KEY_MARK))
    sizes = books.groupBy("root").agg(F.count("*").alias("books")).where("books > 1")
    return books.join(sizes, "root").select("id", F.col("root").alias("group_id"), "books")


def merge_duplicate_books(catalog: DataFrame, groups: DataFrame) -> DataFrame:
    """The catalog with one record for each group of ``groups`` (id, group_id) and for each other book.

    A merged record has the smallest id, all ids as ``book_ids``, and all values of its books; an
    edition that several of them list is there once.  Books without duplicates keep their record.
    """
    in_group = catalog.join(groups.select("id", "group_id"), "id")
    values = in_group.select("group_id", "id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("values")) for c in VALUE_COLUMNS])))
    values = values.select("group_id", "column", F.explode("values").alias("value"))
    ids = in_group.select("group_id", F.lit("book_ids").alias("column"), F.col("id").alias("value"))
    editions = (in_group.select("group_id", F.explode("editions").alias("edition"))
                .groupBy("group_id", F.col("edition.id").alias("edition_id")).agg(F.max("edition").alias("edition"))
                .select("group_id", F.lit("editions").alias("column"), F.lit(None).cast("string").alias("value"), "edition"))
    long = values.unionByName(ids).withColumn("edition", F.lit(None).cast(schemas.EDITION)).unionByName(editions)
    merged = long.groupBy(F.col("group_id").alias("id")).agg(
        *[F.array_sort(F.collect_set(F.when(F.col("column") == c, F.col("value")))).alias(c) for c in ["book_ids", *VALUE_COLUMNS]],
        F.array_sort(F.collect_set("edition")).alias("editions"))
    others = catalog.join(groups.select("id"), "id", "left_anti").withColumn("book_ids", F.array("id"))
    columns = ["id", "book_ids", *CATALOG_COLUMNS[1:]]
    return merged.select(*columns).unionByName(others.select(*columns))


# Reference SQL (DuckDB) over a ``catalog`` view.
GROUP_DUPLICATE_BOOKS_SQL = r"""
WITH RECURSIVE e AS (SELECT id, unnest(editions) AS e FROM catalog),
keys AS (
    SELECT DISTINCT id, 'edition ' || e.id AS key FROM e
    UNION SELECT id, 'isbn ' || i FROM (SELECT id, regexp_replace(unnest(e.isbn13), '[\s\p{Z}-]+', '', 'g') AS i FROM e) WHERE i <> ''
),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM keys a JOIN keys b USING (key)),
reached AS (SELECT a AS id, a AS other FROM links UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other),
groups AS (SELECT id, min(other) AS group_id FROM reached GROUP BY id)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS books FROM groups QUALIFY books > 1
"""

# Over ``catalog`` and ``duplicate_groups``, the output of GROUP_DUPLICATE_BOOKS_SQL.
MERGE_DUPLICATE_BOOKS_SQL = """
WITH c AS (SELECT catalog.*, coalesce(g.group_id, catalog.id) AS new_id FROM catalog LEFT JOIN duplicate_groups g USING (id)),
e AS (SELECT new_id, list_sort(list(e)) AS editions FROM (
    SELECT new_id, max(e) AS e FROM (SELECT new_id, unnest(editions) AS e FROM c) GROUP BY new_id, e.id) GROUP BY new_id)
SELECT new_id AS id, list_sort(list(id)) AS book_ids, {columns}, any_value(coalesce(e.editions, [])) AS editions
FROM c LEFT JOIN e USING (new_id) GROUP BY new_id
""".format(columns=", ".join(f"list_sort(list_distinct(flatten(list({c})))) AS {c}" for c in VALUE_COLUMNS))
