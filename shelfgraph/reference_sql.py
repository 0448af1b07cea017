"""Reference SQL for DuckDB, used to test the Spark jobs against a second engine.

The statements live beside the operators they check; this module only composes
them with the shared parts (the parsed dump, the indexed records and the index
tables) into complete queries over the folder's tables registered as views.
"""

from __future__ import annotations

from importlib import resources

from shelfgraph.operators import (audit, authors, catalog, duplicates, entities, feed, index, lookup, multilingual, releases,
                                  requests, search, search_log, spelling, subgraph, triples)


def _sql_file(name: str) -> str:
    return resources.files("shelfgraph.sources").joinpath(name).read_text(encoding="utf-8")


def triples_sql() -> str:
    return _sql_file("dump_triples.sql")


def rejects_sql() -> str:
    return _sql_file("dump_rejects.sql")


def _over_triples(body: str, extra: str = "") -> str:
    return f"WITH triples AS ({triples_sql()}){extra} SELECT * FROM ({body}) AS q"


def _over_releases(body: str) -> str:
    """``body`` over the triples and catalogs of both releases of the dump."""
    new = triples_sql().replace("dump_lines", "next_dump_lines")
    return (f"WITH old_triples AS ({triples_sql()}), new_triples AS ({new}), "
            f"old_catalog AS (WITH triples AS (FROM old_triples) SELECT * FROM ({catalog.BOOK_CATALOG_SQL})), "
            f"new_catalog AS (WITH triples AS (FROM new_triples) SELECT * FROM ({catalog.BOOK_CATALOG_SQL})) "
            f"SELECT * FROM ({body}) AS q")


def _over_index(body: str, records: str = index.INDEXED_RECORDS_SQL) -> str:
    return (f"WITH records AS ({records}), fields AS ({index.FIELDS_SQL}), "
            f"postings AS ({index.POSTINGS_SQL}), doc_lengths AS ({index.DOC_LENGTHS_SQL}), "
            f"term_stats AS ({index.TERM_STATS_SQL}), field_stats AS ({index.FIELD_STATS_SQL}) "
            f"SELECT * FROM ({body}) AS q")


def _over_matches(body: str) -> str:
    return _over_index(f"WITH matches AS ({search_log.MATCHES_SQL}) SELECT * FROM ({body})")


def _quoted(words: list[str]) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


DUMP_FILE_SUMMARY_SQL = """
WITH t AS (SELECT triples.*, d.file_name FROM triples JOIN dump_lines d USING (line_no)),
reps AS (
    SELECT file_name, count(*) FILTER (WHERE line_no > first_line) AS repeats FROM (
        SELECT file_name, line_no,
               min(line_no) OVER (PARTITION BY subject, predicate, object, lang, datatype) AS first_line
        FROM t) GROUP BY file_name
)
SELECT d.file_name, max(d.file_mtime) AS file_mtime, count(*) AS lines,
       count(t.line_no) AS statements,
       count(*) FILTER (WHERE t.line_no IS NULL AND r.line_no IS NULL) AS skipped,
       count(r.line_no) AS rejected,
       coalesce(max(reps.repeats), 0) AS repeats,
       min(d.line_no) AS min_line_no, max(d.line_no) AS max_line_no
FROM dump_lines d LEFT JOIN t USING (line_no) LEFT JOIN rejects r ON r.line_no = d.line_no
LEFT JOIN reps ON reps.file_name = d.file_name
GROUP BY d.file_name
"""


def all_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL giving the same rows as the Spark job (default parameters)."""
    cat = catalog.BOOK_CATALOG_SQL
    match_any_body = search.MATCH_ANY_SQL.format(term_scores=search.TERM_SCORES_SQL.format(
        field="common.topic.description", terms=_quoted(["staidreas", "gydrieth", "jouththai"])))
    match_term_body = "SELECT id, score FROM ({}) AS s".format(search.TERM_SCORES_SQL.format(
        field="type.object.name", terms=_quoted(["lyrvo"])))
    phrase_body = search.PHRASE_SQL.format(field="type.object.name", words=_quoted(["veamdut", "lyrvo"]))
    books_body = search.SEARCH_BOOKS_SQL.format(k=50, hits=search.PHRASE_SQL.format(
        field="type.object.name", words=_quoted(["the", "kiendsurk"])))
    count_body = "SELECT count(*) AS total, least(count(*), 50) AS returned FROM ({}) AS h".format(
        search.MATCH_ANY_SQL.format(term_scores=search.TERM_SCORES_SQL.format(
            field="common.topic.description", terms=_quoted(["traixsiend"]))))
    groups = duplicates.GROUP_DUPLICATE_BOOKS_SQL
    return {
        "group_duplicate_books": _over_triples(groups, f", catalog AS ({cat})"),
        "merge_duplicate_books": _over_triples(duplicates.MERGE_DUPLICATE_BOOKS_SQL, f", catalog AS ({cat}), duplicate_groups AS ({groups})"),
        "build_multilingual_catalog": _over_triples(multilingual.catalogs_sql(cat)),
        "link_feed_authors": _over_triples(authors.LINK_FEED_AUTHORS_SQL, f", records AS ({feed.UPSERT_CATALOG_FEED_SQL})"),
        "extract_book_subgraph": _over_triples(subgraph.BOOK_SUBGRAPH_SQL),
        "catalog_diff_versions": _over_releases(releases.CATALOG_DIFF_SQL),
        "make_release_patch": _over_releases(releases.STATEMENT_DIFF_SQL),
        "refresh_search_index": _over_releases(
            f"WITH records AS (FROM new_catalog), fields AS ({index.FIELDS_SQL}) SELECT * FROM ({index.POSTINGS_SQL})"),
        "build_author_profiles": _over_triples(authors.AUTHOR_PROFILES_SQL),
        "complete_queries": _over_index(f"WITH counts AS ({requests.SEARCH_REQUEST_HIT_COUNTS_SQL}) SELECT * FROM ({search_log.COMPLETE_QUERIES_SQL})"),
        "notify_late_matches": _over_matches(search_log.NOTIFY_LATE_MATCHES_SQL),
        "facet_search_requests": _over_matches(search_log.FACET_SEARCH_REQUESTS_SQL),
        "compare_release_searches": _over_releases(
            f"WITH old_matches AS ({_over_index(search_log.MATCHES_SQL, 'FROM old_catalog')}), "
            f"new_matches AS ({_over_index(search_log.MATCHES_SQL, 'FROM new_catalog')}) SELECT * FROM ({search_log.COMPARE_RELEASES_SQL})"),
        "suggest_spellings": _over_index(spelling.SUGGEST_SPELLINGS_SQL),
        "match_phrase": _over_index(phrase_body),
        "search_books": _over_index(books_body),
        "count_search_hits": _over_index(count_body),
        "read_triples": triples_sql(),
        "quarantine_rejected_lines": rejects_sql(),
        "dedup_triples": _over_triples(triples.DEDUP_TRIPLES_SQL),
        "shorten_predicates": _over_triples(triples.SHORTEN_PREDICATES_SQL),
        "subjects_matching_types": _over_triples(triples.SUBJECTS_MATCHING_TYPES_SQL),
        "preview_triples": _over_triples(triples.PREVIEW_TRIPLES_SQL),
        "predicate_profile": _over_triples(triples.PREDICATE_PROFILE_SQL),
        "language_tag_counts": _over_triples(triples.LANGUAGE_TAG_COUNTS_SQL),
        "label_lists": _over_triples(entities.LABEL_LISTS_SQL),
        "edition_records": _over_triples(entities.EDITION_RECORDS_SQL),
        "entity_records": _over_triples(entities.ENTITY_RECORDS_SQL),
        "reference_in_degree": _over_triples(audit.REFERENCE_IN_DEGREE_SQL),
        "dangling_references": _over_triples(audit.DANGLING_REFERENCES_SQL),
        "inverse_link_mismatches": _over_triples(audit.INVERSE_LINK_MISMATCHES_SQL),
        "namesake_authors": _over_triples(audit.NAMESAKE_AUTHORS_SQL),
        "shared_isbns": _over_triples(audit.SHARED_ISBNS_SQL),
        "books_missing_attributes": _over_triples(audit.BOOKS_MISSING_ATTRIBUTES_SQL),
        "prolific_authors": _over_triples(audit.PROLIFIC_AUTHORS_SQL),
        "author_book_titles": _over_triples(audit.AUTHOR_BOOK_TITLES_SQL),
        "dump_file_summary": _over_triples(DUMP_FILE_SUMMARY_SQL, f", rejects AS ({rejects_sql()})"),
        "build_book_catalog": _over_triples(cat),
        "genre_book_counts": _over_triples(catalog.GENRE_BOOK_COUNTS_SQL, f", catalog AS ({cat})"),
        "catalog_field_coverage": _over_triples(catalog.CATALOG_FIELD_COVERAGE_SQL, f", catalog AS ({cat})"),
        "isbn_checks": _over_triples(audit.ISBN_CHECKS_SQL),
        "book_summaries": _over_triples(lookup.BOOK_SUMMARIES_SQL),
        "find_books_by_title": _over_triples(lookup.FIND_BOOKS_BY_TITLE_SQL.replace("{pattern}", "Lyrvo")),
        "find_authors": _over_triples(lookup.FIND_AUTHORS_SQL.replace("{pattern}", "Gyxkuxbend")),
        "books_by_author": _over_triples(lookup.BOOKS_BY_AUTHOR_SQL.replace("{pattern}", "Gyxkuxbend")),
        "dump_to_author_works": _over_triples(lookup.BOOKS_BY_AUTHOR_SQL.replace("{pattern}", "Gyxkuxbend")),
        "lookup_books_by_id": _over_triples(lookup.LOOKUP_WORKS_SQL),
        "count_entities_by_type": _over_triples(lookup.COUNT_ENTITIES_BY_TYPE_SQL),
        "popular_queries": requests.POPULAR_QUERIES_SQL,
        "search_request_hit_counts": _over_index(requests.SEARCH_REQUEST_HIT_COUNTS_SQL),
        "answer_search_requests": _over_index(requests.ANSWER_SEARCH_REQUESTS_SQL),
        "zero_hit_queries": _over_index(
            f"WITH counts AS ({requests.SEARCH_REQUEST_HIT_COUNTS_SQL}) {requests.ZERO_HIT_QUERIES_SQL}"),
        "upsert_catalog_feed": feed.UPSERT_CATALOG_FEED_SQL,
        "feed_change_log": feed.FEED_CHANGE_LOG_SQL,
        "validate_catalog_feed": feed.VALIDATE_CATALOG_FEED_SQL,
        "flatten_fields": _over_index("SELECT id, field, value_idx, value FROM fields"),
        "build_search_index": _over_index("SELECT field, term, id, tf, positions FROM postings"),
        "doc_lengths": _over_index("SELECT * FROM doc_lengths"),
        "term_stats": _over_index("SELECT * FROM term_stats"),
        "field_stats": _over_index("SELECT * FROM field_stats"),
        "top_terms": _over_index(index.TOP_TERMS_SQL),
        "match_term": _over_index(match_term_body),
        "match_any": _over_index(match_any_body),
    }
