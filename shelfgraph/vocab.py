"""Names of the book vocabulary and constants shared by the jobs."""

# Predicates of the book vocabulary, after IRI compaction.
TYPE = "type.object.type"
NAME = "type.object.name"
DESCRIPTION = "common.topic.description"
FIRST_PUBLISHED = "book.written_work.date_of_first_publication"
AUTHOR = "book.written_work.author"
GENRE = "book.book.genre"
EDITIONS = "book.book.editions"
ISBN13 = "media_common.cataloged_instance.isbn13"
PUBLICATION_DATE = "book.book_edition.publication_date"
WORKS_WRITTEN = "book.author.works_written"

# Types of the book vocabulary.
BOOK = "book.book"
EDITION = "book.book_edition"
AUTHOR_TYPE = "book.author"

# Language of names and descriptions in the catalog; tags are compared exactly.
ENGLISH = "en"

# Predicates whose IRI objects are references to other entities.
REFERENCE_PREDICATES = (AUTHOR, GENRE, EDITIONS, WORKS_WRITTEN)

# Default object patterns of the loose entity selection: editions, authors, genres.
LOOSE_TYPE_PATTERNS = (r"book\.book_edition", r"book\.author", r"book\.book\.genre")

# Index fields: the catalog column each one is filled from.  Edition values are
# hoisted onto the parent book (see operators.index.flatten_fields).
ID_FIELD = "id"
CATALOG_FIELDS = {
    NAME: "names",
    DESCRIPTION: "descriptions",
    FIRST_PUBLISHED: "first_published",
    AUTHOR: "authors",
    GENRE: "genres",
}
# Every field the index holds, in the order records are flattened.
INDEX_FIELDS = (ID_FIELD, NAME, DESCRIPTION, FIRST_PUBLISHED, AUTHOR, GENRE, ISBN13, PUBLICATION_DATE, EDITIONS)

# Stored fields returned with each search hit, and the result column they fill.
STORED_FIELDS = {
    NAME: "names",
    DESCRIPTION: "descriptions",
    AUTHOR: "authors",
    FIRST_PUBLISHED: "first_published",
    EDITIONS: "editions",
}
# Fields of a search result document, in the order the search console prints them.
RESULT_DOCUMENT_FIELDS = (ID_FIELD, NAME, DESCRIPTION, AUTHOR, FIRST_PUBLISHED, EDITIONS)

# BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75

# Default number of hits a search returns.
DEFAULT_K = 50

# Positions of words are value_idx * 2^32 + offset, so a phrase never spans values.
POSITION_SHIFT = 32
OFFSET_MASK = (1 << POSITION_SHIFT) - 1

# Postings and term statistics are foldered by a hash bucket of the term inside each
# field, so a lookup of a few words lists only their buckets.
TERM_BUCKETS = 64
