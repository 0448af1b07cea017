"""Entities: label lists, edition records, per-subject records and the typed entity store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph import vocab
from shelfgraph.functions.labels import distinct_texts, pick_label
from shelfgraph.operators.triples import filter_language, select_attributes, subjects_of_type, typed_entities

def _empty_strings():
    return F.array().cast("array<string>")


def label_lists(triples: DataFrame) -> DataFrame:
    """(subject, names): sorted distinct English names of every entity that has one."""
    return (filter_language(triples, vocab.NAME).groupBy("subject").agg(F.array_sort(F.collect_set("object")).alias("names")))


def edition_ids(triples: DataFrame) -> DataFrame:
    """Typed editions together with every IRI object of ``book.book.editions`` (distinct ``id``)."""
    typed = subjects_of_type(triples, vocab.EDITION)
    linked = (triples.where((F.col("predicate") == vocab.EDITIONS) & ~F.col("is_literal"))
              .select(F.col("object").alias("id")))
    return typed.unionByName(linked).distinct()


def edition_records_of(triples: DataFrame, ids: DataFrame, lang: str = vocab.ENGLISH) -> DataFrame:
    """One record per id in ``ids``: names in ``lang``, ISBNs and publication dates ([] when none)."""
    pred = F.col("predicate")
    attrs = select_attributes(triples, [vocab.ISBN13, vocab.PUBLICATION_DATE], [vocab.NAME], lang)
    attrs = attrs.join(ids, attrs.subject == ids.id, "left_semi")

    def values_of(p: str):
        return F.array_sort(F.collect_set(F.when(pred == p, F.col("object"))))

    grouped = attrs.groupBy(F.col("subject").alias("id")).agg(
        values_of(vocab.NAME).alias("names"),
        values_of(vocab.ISBN13).alias("isbn13"),
        values_of(vocab.PUBLICATION_DATE).alias("publication_dates"),
    )
    return ids.join(grouped, "id", "left").select(
        "id",
        *[F.coalesce(c, _empty_strings()).alias(c) for c in ("names", "isbn13", "publication_dates")])


def edition_records(triples: DataFrame) -> DataFrame:
    """One record per edition id, keeping editions that have no attribute at all."""
    return edition_records_of(triples, edition_ids(triples))


def entity_records(triples: DataFrame) -> DataFrame:
    """One record per subject: number of distinct facts and predicate -> sorted distinct texts.

    Distinct facts per (subject, predicate) are gathered as sets with partial
    aggregation, so repeated statements are dropped on the map side and a hot
    subject sends one partial set per task, not its rows.
    """
    facts = triples.groupBy("subject", "predicate").agg(
        F.collect_set(F.struct("object", "lang", "datatype")).alias("facts"))
    per_predicate = facts.select(
        "subject", "predicate", F.size("facts").alias("n"),
        F.array_sort(F.array_distinct(F.transform("facts", lambda f: f["object"]))).alias("values"))
    return per_predicate.groupBy("subject").agg(
        F.sum("n").alias("n_triples"),
        F.map_from_entries(F.collect_list(F.struct("predicate", "values"))).alias("attrs"),
    )


def entities_by_type(triples: DataFrame, pattern: str = "book") -> DataFrame:
    """Entity store rows (entity_type, id, attrs) for every type containing ``pattern``.

    ``attrs`` maps each predicate to its distinct (value, lang) structs, sorted by
    value then lang with NULL first; datatypes are dropped.  An entity with two
    matching types gives two rows.
    """
    types = typed_entities(triples, pattern)
    values = triples.join(types.select("id").distinct(), triples.subject == F.col("id"), "left_semi")
    values = values.select("subject", "predicate", F.struct(F.col("object").alias("value"), F.col("lang")).alias("v"))
    per_predicate = values.groupBy("subject", "predicate").agg(F.sort_array(F.collect_set("v")).alias("values"))
    records = per_predicate.groupBy(F.col("subject").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("predicate", "values"))).alias("attrs"))
    return types.join(records, "id").select("entity_type", "id", "attrs")


def book_summaries(entities: DataFrame) -> DataFrame:
    """(id, name, description) of every ``book.book`` entity: smallest English title and description."""
    books = entities.where(F.col("entity_type") == vocab.BOOK)
    return books.select(
        "id",
        pick_label(F.col("attrs"), vocab.NAME).alias("name"),
        pick_label(F.col("attrs"), vocab.DESCRIPTION).alias("description"),
    )


def author_records(entities: DataFrame) -> DataFrame:
    """(id, name, works) of every ``book.author`` entity; name is the smallest English one."""
    authors = entities.where(F.col("entity_type") == vocab.AUTHOR_TYPE)
    return authors.select(
        "id",
        pick_label(F.col("attrs"), vocab.NAME).alias("name"),
        distinct_texts(F.col("attrs"), vocab.WORKS_WRITTEN).alias("works"),
    )


def count_entities_by_type(entities: DataFrame) -> DataFrame:
    """Number of distinct ids filed under each type."""
    return entities.groupBy("entity_type").agg(F.countDistinct("id").alias("entities"))


# Reference SQL (DuckDB) over a ``triples`` view holding the parsed dump.
LABEL_LISTS_SQL = """
SELECT subject, list_sort(list(DISTINCT object)) AS names
FROM triples WHERE predicate = 'type.object.name' AND is_literal AND lang = 'en'
GROUP BY subject
"""

EDITION_RECORDS_SQL = """
WITH ids AS (
    SELECT subject AS id FROM triples
    WHERE predicate = 'type.object.type' AND object = 'book.book_edition' AND NOT is_literal
    UNION
    SELECT object FROM triples WHERE predicate = 'book.book.editions' AND NOT is_literal
)
SELECT id,
       coalesce(list_sort(list(DISTINCT object) FILTER (
           WHERE predicate = 'type.object.name' AND is_literal AND lang = 'en')), []::VARCHAR[]) AS names,
       coalesce(list_sort(list(DISTINCT object) FILTER (
           WHERE predicate = 'media_common.cataloged_instance.isbn13')), []::VARCHAR[]) AS isbn13,
       coalesce(list_sort(list(DISTINCT object) FILTER (
           WHERE predicate = 'book.book_edition.publication_date')), []::VARCHAR[]) AS publication_dates
FROM ids LEFT JOIN triples ON triples.subject = ids.id
GROUP BY id
"""

ENTITY_RECORDS_SQL = """
WITH facts AS (SELECT DISTINCT subject, predicate, object, lang, datatype FROM triples),
per_predicate AS (
    SELECT subject, predicate, count(*) AS n, list_sort(list(DISTINCT object)) AS vals
    FROM facts GROUP BY subject, predicate
)
SELECT subject, sum(n)::BIGINT AS n_triples, map_from_entries(list({'k': predicate, 'v': vals})) AS attrs
FROM per_predicate GROUP BY subject
"""
