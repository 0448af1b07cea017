"""Declared schemas of every table the jobs read or write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DUMP_LINES = StructType([
    StructField("line_no", LongType(), False),
    StructField("file_name", StringType(), False),
    StructField("file_mtime", TimestampType(), False),
    StructField("line", StringType(), False),
])

IRI_PREFIXES = StructType([
    StructField("prefix", StringType(), False),
    StructField("iri", StringType(), False),
])

TRIPLES = StructType([
    StructField("line_no", LongType()),
    StructField("subject", StringType()),
    StructField("predicate", StringType()),
    StructField("object", StringType()),
    StructField("is_literal", BooleanType()),
    StructField("lang", StringType()),
    StructField("datatype", StringType()),
])

REJECTS = StructType([
    StructField("line_no", LongType()),
    StructField("file_name", StringType()),
    StructField("line", StringType()),
])

EDITION = StructType([
    StructField("id", StringType()),
    StructField("names", ArrayType(StringType())),
    StructField("isbn13", ArrayType(StringType())),
    StructField("publication_dates", ArrayType(StringType())),
])

CATALOG = StructType([
    StructField("id", StringType()),
    StructField("names", ArrayType(StringType())),
    StructField("descriptions", ArrayType(StringType())),
    StructField("first_published", ArrayType(StringType())),
    StructField("authors", ArrayType(StringType())),
    StructField("genres", ArrayType(StringType())),
    StructField("editions", ArrayType(EDITION)),
])

CATALOG_FEED = StructType([
    StructField("id", StringType(), False),
    StructField("batch_no", LongType(), False),
    StructField("delivered_at", TimestampType(), False),
    *CATALOG.fields[1:],
])

ATTR_VALUE = StructType([
    StructField("value", StringType()),
    StructField("lang", StringType()),
])

ENTITIES = StructType([
    StructField("entity_type", StringType()),
    StructField("id", StringType()),
    StructField("attrs", MapType(StringType(), ArrayType(ATTR_VALUE))),
])

SEARCH_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("submitted_at", TimestampType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("session_ref", StringType()),
    StructField("field", StringType()),
    StructField("query", StringType()),
])

LOOKUP_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("submitted_at", TimestampType(), False),
    StructField("book_name", StringType()),
    StructField("author_name", StringType()),
])

FIELDS = StructType([
    StructField("id", StringType()),
    StructField("field", StringType()),
    StructField("value_idx", IntegerType()),
    StructField("value", StringType()),
])

POSTINGS = StructType([
    StructField("field", StringType()),
    StructField("term", StringType()),
    StructField("id", StringType()),
    StructField("tf", IntegerType()),
    StructField("positions", ArrayType(LongType())),
])

HITS = StructType([
    StructField("id", StringType()),
    StructField("score", DoubleType()),
])
