"""The book catalog in every language of the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph import schemas, vocab
from shelfgraph.operators.catalog import CATALOG_COLUMNS, REFERENCE_COLUMNS, REFERENCE_SALTS, TEXT_COLUMNS, TEXTS
from shelfgraph.operators.entities import edition_records_of
from shelfgraph.operators.triples import subjects_of_type


def build_catalogs(triples: DataFrame, lang: str | None = None) -> DataFrame:
    """(id, lang, catalog columns): a book's record in each language that its names or descriptions have.

    Each is the record that ``build_catalog`` gives for that language.  All languages are built in one pass: a
    book's facts are repeated for its own languages only, and joined with names of the same tag.
    With ``lang`` only that language is built.
    """
    texts = triples.where(F.col("predicate").isin(*TEXTS) & F.col("is_literal") & F.col("lang").isNotNull())
    if lang is not None:
        texts = texts.where(F.col("lang") == lang)
    books = subjects_of_type(triples, vocab.BOOK)
    own = texts.join(books, texts["subject"] == books["id"], "left_semi").select(
        F.col("subject").alias("id"), "lang", "predicate", F.col("object").alias("value"))
    languages = own.select("id", "lang").distinct()

    facts = triples.where(F.col("predicate").isin(vocab.FIRST_PUBLISHED, vocab.EDITIONS, *REFERENCE_COLUMNS))
    facts = facts.select(F.col("subject").alias("id"), "predicate", "object", "is_literal").distinct().join(languages, "id")
    named = F.col("predicate").isin(*REFERENCE_COLUMNS) & ~F.col("is_literal")
    plain = facts.where(~named & (F.col("predicate") != vocab.EDITIONS)).select("id", "lang", "predicate", F.col("object").alias("value"))

    # References to one author or genre are dealt over several join keys, and so are its names.
    names = texts.where(F.col("predicate") == vocab.NAME).select(F.col("subject").alias("object"), "lang", F.col("object").alias("name")).distinct()
    salted = facts.where(named).withColumn("salt", F.pmod(F.hash("id"), F.lit(REFERENCE_SALTS)))
    targets = salted.select("object").distinct()
    copies = names.join(targets, "object", "left_semi").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(REFERENCE_SALTS - 1))))
    labels = salted.join(copies, ["object", "lang", "salt"], "left").select(
        "id", "lang", "predicate", F.coalesce("name", "object").alias("value"))

    links = facts.where(F.col("predicate") == vocab.EDITIONS).select("id", "lang", F.col("object").alias("edition_id"), "is_literal")
    linked = links.where(~F.col("is_literal")).select(F.col("edition_id").alias("id")).distinct()
    # No text is tagged '', so these records have no names; those follow for each language.
    records = edition_records_of(triples, linked, "").withColumnRenamed("id", "edition_id").drop("names")
    edition_names = names.groupBy(F.col("object").alias("edition_id"), "lang").agg(F.array_sort(F.collect_set("name")).alias("names"))
    editions = links.join(records, "edition_id", "left").join(edition_names, ["edition_id", "lang"], "left")
    empty = F.array().cast("array<string>")
    edition = F.struct(F.col("edition_id").alias("id"), *[
        F.when(F.col("is_literal"), empty).otherwise(F.coalesce(c, empty)).alias(c) for c in ("names", "isbn13", "publication_dates")])
    editions = editions.select("id", "lang", F.lit(vocab.EDITIONS).alias("predicate"), F.lit(None).cast("string").alias("value"),
                               edition.cast(schemas.EDITION).alias("edition"))

    long = own.unionByName(plain).unionByName(labels).withColumn("edition", F.lit(None).cast(schemas.EDITION)).unionByName(editions)
    columns = {**TEXT_COLUMNS, **REFERENCE_COLUMNS}
    return long.groupBy("id", "lang").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("predicate") == p, F.col("value")))).alias(c) for p, c in columns.items()],
        F.array_sort(F.collect_set("edition")).alias("editions")).select("id", "lang", *CATALOG_COLUMNS[1:])


def catalogs_sql(catalog_sql: str) -> str:
    """Reference SQL (DuckDB) over a ``triples`` view: ``catalog_sql``, the catalog in English, for each language in turn.

    A statement is repeated for each language of the dump, with ids that carry the language, and the tag 'en' if it has that language.
    """
    return f"""
    WITH langs AS (SELECT DISTINCT lang AS l FROM triples WHERE lang IS NOT NULL
                   AND predicate IN ('type.object.name', 'common.topic.description')),
    marked AS (
        SELECT l || ' ' || subject AS subject, predicate,
               CASE WHEN is_literal OR predicate = 'type.object.type' THEN object ELSE l || ' ' || object END AS object,
               is_literal, CASE WHEN lang = l THEN 'en' END AS lang, datatype
        FROM triples, langs),
    c AS ({catalog_sql.replace("FROM triples", "FROM marked")}),
    own AS (SELECT split_part(id, ' ', 1) AS lang, * FROM c WHERE len(names) + len(descriptions) > 0),
    bare AS (SELECT lang, substr(id, len(lang) + 2) AS id, names, descriptions, first_published,
                    list_transform(authors, lambda a: CASE WHEN starts_with(a, lang || ' ') THEN substr(a, len(lang) + 2) ELSE a END) AS authors,
                    list_transform(genres, lambda a: CASE WHEN starts_with(a, lang || ' ') THEN substr(a, len(lang) + 2) ELSE a END) AS genres,
                    list_transform(editions, lambda e: {{'id': CASE WHEN starts_with(e.id, lang || ' ') THEN substr(e.id, len(lang) + 2) ELSE e.id END,
                        'names': e.names, 'isbn13': e.isbn13, 'publication_dates': e.publication_dates}}) AS editions FROM own)
    SELECT id, lang, names, descriptions, first_published, list_sort(authors) AS authors, list_sort(genres) AS genres,
           list_sort(editions) AS editions FROM bare
    """
