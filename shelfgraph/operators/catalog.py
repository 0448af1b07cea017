"""The book catalog: one nested record per book, with references resolved.

Plan: the selected facts of books are cut down to books by a semi-join; author and
genre references are resolved by a left join to English names of only the
referenced ids; edition references by a left join to edition records; everything
is then gathered by one ``groupBy(id)``.  No array is built before that final
aggregation, so a genre or author that many books share is only a frequent join
key, and the join spreads each key over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph import schemas, vocab
from shelfgraph.operators.entities import edition_records_of
from shelfgraph.operators.triples import names_in, select_attributes, subjects_of_type

TEXT_COLUMNS = {
    vocab.NAME: "names",
    vocab.DESCRIPTION: "descriptions",
    vocab.FIRST_PUBLISHED: "first_published",
}
REFERENCE_COLUMNS = {vocab.AUTHOR: "authors", vocab.GENRE: "genres"}
CATALOG_COLUMNS = [f.name for f in schemas.CATALOG.fields]


# Tasks that share the references to one genre or author.
REFERENCE_SALTS = 32

TEXTS = [vocab.NAME, vocab.DESCRIPTION]
BOOK_PREDICATES = [vocab.FIRST_PUBLISHED, vocab.AUTHOR, vocab.GENRE, vocab.EDITIONS]
CATALOG_INPUT_COLUMNS = ["subject", "predicate", "object", "is_literal", "lang"]


def catalog_inputs(triples: DataFrame, lang: str = vocab.ENGLISH) -> DataFrame:
    """The only triples the catalog reads: book types, names and descriptions in ``lang``,
    the four book references and first publication, and edition ISBNs and dates.

    This is a small slice of a dump; staging it once (as a table or checkpoint)
    lets every branch of the catalog plan read it instead of the whole dump.
    """
    plain = [vocab.TYPE, *BOOK_PREDICATES, vocab.ISBN13, vocab.PUBLICATION_DATE]
    is_book = (F.col("object") == vocab.BOOK) & ~F.col("is_literal")
    return (select_attributes(triples, plain, TEXTS, lang)
            .where((F.col("predicate") != vocab.TYPE) | is_book).select(*CATALOG_INPUT_COLUMNS))


def book_facts(triples: DataFrame, only: DataFrame | None = None, lang: str = vocab.ENGLISH) -> DataFrame:
    """Facts of books for the six catalog predicates (texts in ``lang`` only).

    With ``only`` (a frame of ``id``), just the facts of those ids are kept.
    """
    books = subjects_of_type(triples, vocab.BOOK)
    if only is not None:
        books = books.join(only.select("id").distinct(), "id", "left_semi")
    wanted = select_attributes(triples, BOOK_PREDICATES, TEXTS, lang)
    return (wanted.join(books, wanted.subject == books.id, "left_semi")
            .select(F.col("subject").alias("id"), "predicate", "object", "is_literal"))


def resolve_labels(refs: DataFrame, triples: DataFrame, lang: str = vocab.ENGLISH) -> DataFrame:
    """(id, predicate, value): each IRI reference replaced by its names in ``lang``, else kept.

    References to one target are dealt over ``REFERENCE_SALTS`` join keys by their book id,
    and the few names of each target are repeated for every one of these keys.
    """
    targets = refs.select(F.col("object").alias("target")).distinct()
    names = names_in(triples, lang)
    names = names.join(targets, names.subject == targets.target, "left_semi").select(
        F.col("subject").alias("object"), "name", F.explode(F.sequence(F.lit(0), F.lit(REFERENCE_SALTS - 1))).alias("salt"))
    salted = refs.withColumn("salt", F.pmod(F.hash("id"), F.lit(REFERENCE_SALTS)))
    joined = salted.join(names, ["object", "salt"], "left")
    return joined.select("id", "predicate", F.coalesce(F.col("name"), F.col("object")).alias("value"))


def build_catalog(triples: DataFrame, only: DataFrame | None = None, lang: str = vocab.ENGLISH) -> DataFrame:
    """Triples -> ``catalog`` (id, names, descriptions, first_published, authors, genres, editions).

    Names and descriptions are those tagged ``lang``.
    With ``only`` (a frame of ``id``) just those books' records are built.  Repeated
    statements need no separate pass: book facts are made distinct after they are
    cut down to books, and every array is built as a set.  ``triples`` may be the
    whole dump or its :func:`catalog_inputs` slice (the same result, far less to scan).
    """
    t = triples
    facts = book_facts(t, only, lang).distinct()
    pred = F.col("predicate")
    is_ref = pred.isin(*REFERENCE_COLUMNS) & ~F.col("is_literal")

    texts = facts.where(~is_ref & (pred != vocab.EDITIONS)).select("id", "predicate", F.col("object").alias("value"))
    labels = resolve_labels(facts.where(is_ref).select("id", "predicate", "object"), t, lang)

    links = facts.where(pred == vocab.EDITIONS).select("id", F.col("object").alias("edition_id"), "is_literal")
    linked_ids = links.where(~F.col("is_literal")).select(F.col("edition_id").alias("id")).distinct()
    records = edition_records_of(t, linked_ids, lang).withColumnRenamed("id", "edition_id")
    editions = links.join(records, "edition_id", "left").select(
        "id",
        F.lit(vocab.EDITIONS).alias("predicate"),
        F.lit(None).cast("string").alias("value"),
        F.struct(
            F.col("edition_id").alias("id"),
            *[F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c)
              for c in ("names", "isbn13", "publication_dates")],
        ).alias("edition"),
    )
    no_edition = F.lit(None).cast(schemas.EDITION)
    facts_long = (texts.unionByName(labels).select("id", "predicate", "value", no_edition.alias("edition"))
                  .unionByName(editions))

    def column_of(p: str, name: str):
        return F.array_sort(F.collect_set(F.when(pred == p, F.col("value")))).alias(name)

    return facts_long.groupBy("id").agg(
        *[column_of(p, c) for p, c in TEXT_COLUMNS.items()],
        *[column_of(p, c) for p, c in REFERENCE_COLUMNS.items()],
        F.array_sort(F.collect_set("edition")).alias("editions"),
    ).select(*CATALOG_COLUMNS)


def genre_book_counts(catalog: DataFrame) -> DataFrame:
    """Number of catalog books whose genres contain each value."""
    return (catalog.select("id", F.explode(F.array_distinct("genres")).alias("genre"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("books")))


# Reference SQL (DuckDB) over a ``triples`` view holding the parsed dump.
BOOK_CATALOG_SQL = """
WITH t AS (SELECT DISTINCT subject, predicate, object, is_literal, lang, datatype FROM triples),
books AS (SELECT DISTINCT subject AS id FROM t
          WHERE predicate = 'type.object.type' AND object = 'book.book' AND NOT is_literal),
facts AS (
    SELECT subject AS id, predicate, object, is_literal FROM t
    WHERE subject IN (SELECT id FROM books)
      AND ((predicate IN ('type.object.name', 'common.topic.description') AND is_literal AND lang = 'en')
           OR predicate IN ('book.written_work.date_of_first_publication', 'book.written_work.author',
                            'book.book.genre', 'book.book.editions'))
),
names AS (SELECT subject, object AS name FROM t
          WHERE predicate = 'type.object.name' AND is_literal AND lang = 'en'),
vals AS (
    SELECT id, predicate, object AS value FROM facts
    WHERE predicate IN ('type.object.name', 'common.topic.description', 'book.written_work.date_of_first_publication')
       OR (predicate IN ('book.written_work.author', 'book.book.genre') AND is_literal)
    UNION ALL
    SELECT f.id, f.predicate, coalesce(n.name, f.object) FROM facts f LEFT JOIN names n ON n.subject = f.object
    WHERE f.predicate IN ('book.written_work.author', 'book.book.genre') AND NOT f.is_literal
),
edition_ids AS (SELECT DISTINCT object AS eid FROM facts WHERE predicate = 'book.book.editions' AND NOT is_literal),
edition_recs AS (
    SELECT eid,
           coalesce(list_sort(list(DISTINCT object) FILTER (
               WHERE predicate = 'type.object.name' AND is_literal AND lang = 'en')), []::VARCHAR[]) AS names,
           coalesce(list_sort(list(DISTINCT object) FILTER (
               WHERE predicate = 'media_common.cataloged_instance.isbn13')), []::VARCHAR[]) AS isbn13,
           coalesce(list_sort(list(DISTINCT object) FILTER (
               WHERE predicate = 'book.book_edition.publication_date')), []::VARCHAR[]) AS publication_dates
    FROM edition_ids LEFT JOIN t ON t.subject = edition_ids.eid GROUP BY eid
),
editions AS (
    SELECT f.id, {'id': f.object,
                  'names': coalesce(r.names, []::VARCHAR[]),
                  'isbn13': coalesce(r.isbn13, []::VARCHAR[]),
                  'publication_dates': coalesce(r.publication_dates, []::VARCHAR[])} AS e
    FROM facts f LEFT JOIN edition_recs r ON r.eid = f.object AND NOT f.is_literal
    WHERE f.predicate = 'book.book.editions'
),
v AS (
    SELECT id,
           list_sort(list(DISTINCT value) FILTER (WHERE predicate = 'type.object.name')) AS names,
           list_sort(list(DISTINCT value) FILTER (WHERE predicate = 'common.topic.description')) AS descriptions,
           list_sort(list(DISTINCT value) FILTER (
               WHERE predicate = 'book.written_work.date_of_first_publication')) AS first_published,
           list_sort(list(DISTINCT value) FILTER (WHERE predicate = 'book.written_work.author')) AS authors,
           list_sort(list(DISTINCT value) FILTER (WHERE predicate = 'book.book.genre')) AS genres
    FROM vals GROUP BY id
),
e AS (SELECT id, list_sort(list(DISTINCT e)) AS editions FROM editions GROUP BY id)
SELECT ids.id,
       coalesce(v.names, []::VARCHAR[]) AS names,
       coalesce(v.descriptions, []::VARCHAR[]) AS descriptions,
       coalesce(v.first_published, []::VARCHAR[]) AS first_published,
       coalesce(v.authors, []::VARCHAR[]) AS authors,
       coalesce(v.genres, []::VARCHAR[]) AS genres,
       coalesce(e.editions, []) AS editions
FROM (SELECT DISTINCT id FROM facts) ids LEFT JOIN v ON v.id = ids.id LEFT JOIN e ON e.id = ids.id
"""

# Over a ``catalog`` view holding the output of BOOK_CATALOG_SQL.
GENRE_BOOK_COUNTS_SQL = """
SELECT genre, count(DISTINCT id) AS books FROM (SELECT id, unnest(genres) AS genre FROM catalog) GROUP BY genre
"""


def catalog_field_coverage(catalog: DataFrame) -> DataFrame:
    """Per catalog column: books with at least one value, total values, most values in one book."""
    columns = [c for c in CATALOG_COLUMNS if c != "id"]
    long = catalog.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.size(F.coalesce(F.col(c), F.array())).alias("n")) for c in columns])))
    return long.groupBy("column").agg(
        F.count(F.when(F.col("n") > 0, 1)).alias("books"),
        F.sum("n").cast("bigint").alias("values"),
        F.max("n").cast("int").alias("max_values"))


# Over a ``catalog`` view holding the output of BOOK_CATALOG_SQL.
CATALOG_FIELD_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE len({c}) > 0) AS books, "
    f"CAST(sum(len({c})) AS BIGINT) AS \"values\", CAST(max(len({c})) AS INTEGER) AS max_values FROM catalog"
    for c in ("names", "descriptions", "first_published", "authors", "genres", "editions"))
