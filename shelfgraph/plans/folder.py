"""Jobs over a folder of standard tables, one function per report.

A data folder holds the tables ``dump_lines``, ``next_dump_lines`` (the next release of the
dump), ``iri_prefixes``, ``catalog_feed``, ``search_requests`` and ``lookup_requests`` as
``<name>.parquet``.  Each function
here takes ``(spark, folder)``, runs one job over the whole tables and returns its
result as a DataFrame.  Jobs that must write tables write them under the
session's shared work folder (``spark.checkpoint.dir``); staged inputs such as
the parsed dump, the catalog, the entity store and the index are written once per
session and folder and reused by later reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph import storage, vocab
from shelfgraph.operators import audit, authors, duplicates, entities, feed as feed_ops, index as index_ops, lookup
from shelfgraph.operators import releases, requests, search, search_log, spelling, triples as triple_ops
from shelfgraph.operators import catalog as catalog_ops
from shelfgraph.operators.catalog import build_catalog, genre_book_counts as genre_counts
from shelfgraph.plans import jobs
from shelfgraph.sources import catalog_io, dump, entity_store
from shelfgraph.sources.feed import read_catalog_feed, read_lookup_requests, read_search_requests
from shelfgraph.sources.index_store import Index


def table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


NEXT_RELEASE = "next_dump_lines"


def _dump_paths(folder: str, release: str = "dump_lines") -> tuple[str, str]:
    return table(folder, release), table(folder, "iri_prefixes")


# ---------------------------------------------------------------- staged inputs

def staged(spark: SparkSession, folder: str, release: str = "dump_lines") -> tuple[DataFrame, DataFrame]:
    """Triples and rejects of a release of the folder's dump, parsed once per session."""
    d, p = _dump_paths(folder, release)
    return jobs.stage_dump(spark, d, p, storage.job_dir(spark, "lines", d, p))


def triples_of(spark: SparkSession, folder: str, release: str = "dump_lines") -> DataFrame:
    return staged(spark, folder, release)[0]


def catalog_of(spark: SparkSession, folder: str, release: str = "dump_lines") -> DataFrame:
    """The book catalog of a release of the folder's dump (built once per session)."""
    d, p = _dump_paths(folder, release)
    out = storage.job_dir(spark, "catalog", d, p)
    if not storage.is_complete(spark, f"{out}/catalog"):
        inputs = jobs.stage_catalog_inputs(spark, triples_of(spark, folder, release), f"{out}/catalog_inputs")
        catalog_io.write_catalog(build_catalog(inputs), f"{out}/catalog", mode="overwrite")
    return catalog_io.read_catalog(spark, f"{out}/catalog")


def store_of(spark: SparkSession, folder: str, entity_type: str | None = None) -> DataFrame:
    """The entity store (pattern 'book') of the folder's dump, written once per session."""
    d, p = _dump_paths(folder)
    out = storage.job_dir(spark, "entities", d, p)
    if not storage.is_complete(spark, out):
        entity_store.write_entity_store(entities.entities_by_type(triples_of(spark, folder)), out, mode="overwrite")
    return entity_store.read_entity_store(spark, out, entity_type)


def feed_index(spark: SparkSession, folder: str) -> Index:
    """The search index of the folder's catalog feed (built once per session)."""
    f = table(folder, "catalog_feed")
    return jobs.build_search_index(spark, f, storage.job_dir(spark, "index", f))


def dump_index(spark: SparkSession, folder: str, release: str = "dump_lines") -> Index:
    """The search index of a release of the folder's dump (built once per session)."""
    out = storage.job_dir(spark, "dump-index", *_dump_paths(folder, release))
    return jobs.index_records(spark, catalog_of(spark, folder, release), f"{out}/index")


# ---------------------------------------------------------------- dump reports

def read_triples(spark: SparkSession, folder: str) -> DataFrame:
    return triples_of(spark, folder)


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder)[1]


def dedup_triples(spark: SparkSession, folder: str) -> DataFrame:
    return triple_ops.dedup_triples(triples_of(spark, folder))


def shorten_predicates(spark: SparkSession, folder: str) -> DataFrame:
    return triple_ops.shorten_predicates(triples_of(spark, folder))


def subjects_matching_types(spark: SparkSession, folder: str) -> DataFrame:
    return triple_ops.subjects_matching(triples_of(spark, folder))


def preview_triples(spark: SparkSession, folder: str) -> DataFrame:
    return triple_ops.preview(triples_of(spark, folder), 20)


def predicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return triple_ops.predicate_profile(triples_of(spark, folder))


def approx_predicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return triple_ops.approx_predicate_profile(triples_of(spark, folder))


def language_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return triple_ops.language_tag_counts(triples_of(spark, folder))


def dump_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    d, p = _dump_paths(folder)
    classified = dump.classify_lines(dump.read_dump_lines(spark, d), dump.read_prefix_bases(spark, p))
    return audit.dump_file_summary(classified)


def reference_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    return audit.reference_in_degree(triples_of(spark, folder), 100)


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    return audit.dangling_references(triples_of(spark, folder))


def inverse_link_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return audit.inverse_link_mismatches(triples_of(spark, folder))


def namesake_authors(spark: SparkSession, folder: str) -> DataFrame:
    return audit.namesake_authors(triples_of(spark, folder))


def shared_isbns(spark: SparkSession, folder: str) -> DataFrame:
    return audit.shared_isbns(triples_of(spark, folder))


def books_missing_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return audit.books_missing_attributes(triples_of(spark, folder))


def prolific_authors(spark: SparkSession, folder: str) -> DataFrame:
    return audit.prolific_authors(triples_of(spark, folder), 100)


def author_book_titles(spark: SparkSession, folder: str) -> DataFrame:
    return audit.author_book_titles(triples_of(spark, folder))


def label_lists(spark: SparkSession, folder: str) -> DataFrame:
    return entities.label_lists(triples_of(spark, folder))


def edition_records(spark: SparkSession, folder: str) -> DataFrame:
    return entities.edition_records(triples_of(spark, folder))


def entity_records(spark: SparkSession, folder: str) -> DataFrame:
    return entities.entity_records(triples_of(spark, folder))


# ---------------------------------------------------------------- catalog reports

def build_book_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Run the catalog job (parse, quarantine, write Parquet parts) and read the catalog back."""
    d, p = _dump_paths(folder)
    out = storage.job_dir(spark, "catalog-job", d, p)
    return catalog_io.read_catalog(spark, jobs.catalog_job(spark, d, p, out))


def export_catalog_json(spark: SparkSession, folder: str) -> DataFrame:
    d, p = _dump_paths(folder)
    out = storage.job_dir(spark, "catalog-json", d, p)
    path = jobs.export_catalog_json(catalog_of(spark, folder), out)
    exported = spark.read.text(path).select(F.col("value").alias("json"))
    return exported.select(F.get_json_object("json", "$.id").alias("id"), "json")


def catalog_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_ops.catalog_field_coverage(catalog_of(spark, folder))


def isbn_checks(spark: SparkSession, folder: str) -> DataFrame:
    return audit.isbn_checks(triples_of(spark, folder))


def genre_book_counts(spark: SparkSession, folder: str) -> DataFrame:
    return genre_counts(catalog_of(spark, folder))


def group_duplicate_books(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of catalog books that share editions or ISBNs, directly or through others."""
    return duplicates.group_duplicate_books(catalog_of(spark, folder))


def merge_duplicate_books(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog with one record for each group of duplicates, and read it back."""
    catalog = catalog_of(spark, folder)
    merged = duplicates.merge_duplicate_books(catalog, duplicates.group_duplicate_books(catalog))
    return jobs.written(merged, storage.job_dir(spark, "merged-catalog", *_dump_paths(folder)))


def build_multilingual_catalog(spark: SparkSession, folder: str, lang: str | None = None) -> DataFrame:
    """Write the catalog in every language of the dump, partitioned by language, and read all of it or one back."""
    out = storage.job_dir(spark, "multilingual-catalog", *_dump_paths(folder))
    return jobs.multilingual_catalog_job(triples_of(spark, folder), out, lang)


def link_feed_authors(spark: SparkSession, folder: str) -> DataFrame:
    """The authors of current feed records with the dump's author entities of that name."""
    records = feed_ops.latest_versions(read_catalog_feed(spark, table(folder, "catalog_feed")))
    return authors.link_feed_authors(records, triples_of(spark, folder))


def build_author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's names, books, co-authors, genres and active years."""
    return authors.build_author_profiles(triples_of(spark, folder))


def extract_book_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Write the part of the dump that is about books as a dump of its own, and return its lines."""
    d, p = _dump_paths(folder)
    return jobs.extract_book_subgraph(spark, d, p, storage.job_dir(spark, "book-subgraph", d, p))


# ---------------------------------------------------------------- releases of the dump

def catalog_diff_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Books whose catalog record differs between the two releases."""
    return releases.diff_catalogs(catalog_of(spark, folder), catalog_of(spark, folder, NEXT_RELEASE))


def refresh_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Bring an index of the old release up to the next one; returns its postings."""
    out = storage.job_dir(spark, "refreshed-index", *_dump_paths(folder), table(folder, NEXT_RELEASE))
    index = jobs.index_records(spark, catalog_of(spark, folder), out)
    jobs.refresh_index(index, catalog_of(spark, folder, NEXT_RELEASE))
    return index.postings()


def make_release_patch(spark: SparkSession, folder: str) -> DataFrame:
    """Write the statements to remove and to add as dump text files, and return them."""
    d, p = _dump_paths(folder)
    out = storage.job_dir(spark, "release-patch", d, p, table(folder, NEXT_RELEASE))
    return jobs.make_release_patch(triples_of(spark, folder), triples_of(spark, folder, NEXT_RELEASE), p, out)


def compare_release_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Logged searches that the next release answers with other books."""
    return search_log.compare_releases(dump_index(spark, folder), dump_index(spark, folder, NEXT_RELEASE), _search_log(spark, folder))


# ---------------------------------------------------------------- entity store and lookups

def build_entity_store(spark: SparkSession, folder: str) -> DataFrame:
    d, p = _dump_paths(folder)
    out = storage.job_dir(spark, "entity-store-job", d, p)
    return entity_store.read_entity_store(spark, jobs.entity_store_job(spark, d, p, out))


def entities_of_type(spark: SparkSession, folder: str, entity_type: str = vocab.AUTHOR_TYPE) -> DataFrame:
    return store_of(spark, folder, entity_type)


def count_entities_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return entities.count_entities_by_type(store_of(spark, folder))


def book_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return entities.book_summaries(store_of(spark, folder))


def find_books_by_title(spark: SparkSession, folder: str, pattern: str = "Lyrvo") -> DataFrame:
    return lookup.find_books_by_title(store_of(spark, folder), pattern)


def find_authors(spark: SparkSession, folder: str, pattern: str = "Gyxkuxbend") -> DataFrame:
    return lookup.find_authors(store_of(spark, folder), pattern)


def books_by_author(spark: SparkSession, folder: str, pattern: str = "Gyxkuxbend") -> DataFrame:
    return lookup.books_by_author(store_of(spark, folder), pattern)


def find_by_title_or_author(spark: SparkSession, folder: str, title: str | None = "^The Kiendsurk",
                            author: str | None = "Gyxkuxbend") -> DataFrame:
    return lookup.find_by_title_or_author(store_of(spark, folder), title, author)


def lookup_books_by_id(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Summaries for a list of ids; by default every id the dump's author records list as a work."""
    store = store_of(spark, folder)
    if ids is None:
        wanted = entities.author_records(store).select(F.explode("works").alias("id"))
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "id string")
    return lookup.lookup_books(store, wanted)


def dump_to_author_works(spark: SparkSession, folder: str, pattern: str = "Gyxkuxbend") -> DataFrame:
    d, p = _dump_paths(folder)
    return jobs.dump_to_author_works(spark, d, p, storage.job_dir(spark, "author-works", d, p), pattern)


def answer_lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    d, p = _dump_paths(folder)
    store_of(spark, folder)
    store = storage.job_dir(spark, "entities", d, p)
    out = storage.job_dir(spark, "lookup-answers", d, p, table(folder, "lookup_requests"))
    return jobs.answer_lookup_log(spark, store, read_lookup_requests(spark, table(folder, "lookup_requests")), out)


# ---------------------------------------------------------------- index reports

def build_search_index(spark: SparkSession, folder: str) -> DataFrame:
    return feed_index(spark, folder).postings()


def index_dump_catalog(spark: SparkSession, folder: str) -> DataFrame:
    d, p = _dump_paths(folder)
    return jobs.index_dump_catalog(spark, d, p, storage.job_dir(spark, "dump-flows", d, p)).postings()


def append_to_index(spark: SparkSession, folder: str) -> DataFrame:
    f = table(folder, "catalog_feed")
    return jobs.append_to_index(spark, f, storage.job_dir(spark, "appended-index", f)).indexed()


def flatten_fields(spark: SparkSession, folder: str) -> DataFrame:
    return feed_index(spark, folder).fields()


def doc_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return feed_index(spark, folder).doc_lengths()


def term_stats(spark: SparkSession, folder: str) -> DataFrame:
    return feed_index(spark, folder).term_stats()


def field_stats(spark: SparkSession, folder: str) -> DataFrame:
    return feed_index(spark, folder).field_stats().select("field", "n_docs", "avgdl")


def top_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    index = feed_index(spark, folder)
    return index_ops.top_terms(index.term_stats(), index.postings(), k)


def approx_top_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return index_ops.approx_top_terms(feed_index(spark, folder).postings(), k)


def upsert_catalog_feed(spark: SparkSession, folder: str) -> DataFrame:
    f = table(folder, "catalog_feed")
    return jobs.upsert_feed(spark, f, storage.job_dir(spark, "current-feed", f))


def feed_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.feed_change_log(read_catalog_feed(spark, table(folder, "catalog_feed")))


def validate_catalog_feed(spark: SparkSession, folder: str) -> DataFrame:
    f = table(folder, "catalog_feed")
    report = feed_ops.validate_feed(read_catalog_feed(spark, f))
    out = storage.job_dir(spark, "feed-quarantine", f)
    report.where(F.col("status") != "ok").write.mode("overwrite").parquet(out)
    return report


# ---------------------------------------------------------------- searches

def match_term(spark: SparkSession, folder: str, field: str = vocab.NAME, term: str = "lyrvo") -> DataFrame:
    return search.match_term(feed_index(spark, folder), field, term)


def match_any(spark: SparkSession, folder: str, field: str = vocab.DESCRIPTION,
              text: str = "Staidreas gydrieth jouththai") -> DataFrame:
    return search.match_any(feed_index(spark, folder), field, text)


def match_phrase(spark: SparkSession, folder: str, field: str = vocab.NAME,
                 text: str = "Veamdut Lyrvo") -> DataFrame:
    return search.match_phrase(feed_index(spark, folder), field, text)


def match_near(spark: SparkSession, folder: str, field: str = vocab.NAME, text: str = "lyrvo kiendsurk",
               slop: int = 2) -> DataFrame:
    return search.match_near(feed_index(spark, folder), field, text, slop)


def match_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Books titled with 'lyrvo' whose description has 'staidreas', preferring 'kiendsurk', not by 'toumkruth'."""
    index = feed_index(spark, folder)
    return search.match_boolean(
        must=[search.match_term(index, vocab.NAME, "lyrvo"),
              search.match_boolean(should=[search.match_any(index, vocab.DESCRIPTION, "staidreas traixsiend")])],
        should=[search.match_phrase(index, vocab.NAME, "kiendsurk lyrvo")],
        must_not=[search.match_any(index, vocab.AUTHOR, "toumkruth")])


def match_fields(spark: SparkSession, folder: str) -> DataFrame:
    index = feed_index(spark, folder)
    return search.match_fields(index, {vocab.NAME: "lyrvo kiendsurk", vocab.DESCRIPTION: "staidreas"},
                               {vocab.NAME: 2.0})


def match_wildcard(spark: SparkSession, folder: str, field: str = vocab.NAME, pattern: str = "kiend*") -> DataFrame:
    return search.match_wildcard(feed_index(spark, folder), field, pattern)


def match_regexp(spark: SparkSession, folder: str, field: str = vocab.NAME, pattern: str = "ly[a-z]+o") -> DataFrame:
    return search.match_regexp(feed_index(spark, folder), field, pattern)


def match_fuzzy(spark: SparkSession, folder: str, field: str = vocab.NAME, term: str = "lyrva",
                max_edits: int = 2) -> DataFrame:
    return search.match_fuzzy(feed_index(spark, folder), field, term, max_edits)


def match_range(spark: SparkSession, folder: str, field: str = vocab.FIRST_PUBLISHED, lo: str = "1500",
                hi: str = "1600") -> DataFrame:
    return search.match_range(feed_index(spark, folder), field, lo, hi)


def match_all_except(spark: SparkSession, folder: str, field: str = vocab.NAME, text: str = "lyrvo") -> DataFrame:
    return search.match_all_except(feed_index(spark, folder), field, text)


def search_books(spark: SparkSession, folder: str, field: str = vocab.NAME, text: str = "the Kiendsurk",
                 phrase: bool = True, k: int = vocab.DEFAULT_K) -> DataFrame:
    return search.search_books(feed_index(spark, folder), field, text, phrase, k)


def count_search_hits(spark: SparkSession, folder: str, field: str = vocab.DESCRIPTION, text: str = "traixsiend",
                      phrase: bool = False, k: int = vocab.DEFAULT_K) -> DataFrame:
    index = feed_index(spark, folder)
    hits = search.match_phrase(index, field, text) if phrase else search.match_any(index, field, text)
    return search.count_hits(hits, k)


def search_results_json(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_results_json(search_books(spark, folder))


# ---------------------------------------------------------------- request logs

def _search_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_search_requests(spark, table(folder, "search_requests"))


def answer_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    out = storage.job_dir(spark, "search-answers", table(folder, "catalog_feed"), table(folder, "search_requests"))
    return jobs.answer_search_log(feed_index(spark, folder), _search_log(spark, folder), out)


def search_request_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return requests.search_request_hit_counts(feed_index(spark, folder), _search_log(spark, folder))


def zero_hit_queries(spark: SparkSession, folder: str) -> DataFrame:
    log = _search_log(spark, folder)
    return requests.zero_hit_queries(requests.search_request_hit_counts(feed_index(spark, folder), log), log)


def search_field_usage(spark: SparkSession, folder: str) -> DataFrame:
    index, log = feed_index(spark, folder), _search_log(spark, folder)
    return requests.search_field_usage(index, log, requests.search_request_hit_counts(index, log))


def suggest_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """For each searched word that no indexed book has, the nearest word of the field."""
    index = feed_index(spark, folder)
    return spelling.suggest_spellings(_search_log(spark, folder), index.term_stats(), index.field_stats())


def complete_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The table behind search-as-you-type."""
    return search_log.complete_queries(feed_index(spark, folder), _search_log(spark, folder))


def notify_late_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Searches without a match when they were made, and the books that match them since."""
    return search_log.notify_late_matches(feed_index(spark, folder), _search_log(spark, folder))


def facet_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The authors and genres of the books that each logged search finds."""
    return search_log.facet_search_requests(feed_index(spark, folder), _search_log(spark, folder))


def popular_queries(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return requests.popular_queries(_search_log(spark, folder), k)
