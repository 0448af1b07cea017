"""Batch jobs with explicit input and output locations.

Each job writes complete tables and can be rerun: a rerun replaces what it wrote
(or, for the index and the merged feed, skips what is already committed).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph import schemas, storage, vocab
from shelfgraph.operators import feed as feed_ops
from shelfgraph.operators import index as index_ops
from shelfgraph.operators import multilingual, releases, subgraph
from shelfgraph.operators.catalog import build_catalog, catalog_inputs
from shelfgraph.operators.entities import entities_by_type
from shelfgraph.operators.lookup import answer_lookups, books_by_author
from shelfgraph.operators.releases import fingerprint
from shelfgraph.operators.requests import answer_search_requests
from shelfgraph.sources import catalog_io, dump, entity_store
from shelfgraph.sources.feed import read_catalog_feed
from shelfgraph.sources.index_store import Index, part_name
from shelfgraph.sources.part_table import PartTable


def stage_dump(spark: SparkSession, dump_path: str, prefixes_path: str, out_dir: str,
               reuse: bool = True) -> tuple[DataFrame, DataFrame]:
    """Parse a dump once into ``out_dir`` (triples and rejects side by side); returns both.

    With ``reuse`` an already committed staging is read instead of parsed again.
    """
    if not (reuse and storage.is_complete(spark, out_dir)):
        dump.stage_dump(spark, dump_path, prefixes_path, out_dir, mode="overwrite")
    return (dump.read_staged_triples(spark, f"{out_dir}/kind=statement"),
            dump.read_staged_rejects(spark, f"{out_dir}/kind=rejected"))


def stage_catalog_inputs(spark: SparkSession, triples: DataFrame, path: str, lang: str = vocab.ENGLISH) -> DataFrame:
    """Write the catalog's slice of the triples once and return it read back."""
    catalog_inputs(triples, lang).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_job(spark: SparkSession, dump_path: str, prefixes_path: str, out_dir: str,
                lang: str = vocab.ENGLISH) -> str:
    """Dump -> ``out_dir/lines`` (triples and rejects) -> ``out_dir/catalog`` (Parquet parts)."""
    triples, _ = stage_dump(spark, dump_path, prefixes_path, f"{out_dir}/lines", reuse=False)
    inputs = stage_catalog_inputs(spark, triples, f"{out_dir}/catalog_inputs", lang)
    catalog_io.write_catalog(build_catalog(inputs, lang=lang), f"{out_dir}/catalog", mode="overwrite")
    return f"{out_dir}/catalog"


def written(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the table of its own folder, replacing an earlier run's, and read it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def multilingual_catalog_job(triples: DataFrame, out_dir: str, lang: str | None = None) -> DataFrame:
    """Write the catalog in every language, or in ``lang`` only, one folder for each; returns the rows written."""
    return written(multilingual.build_catalogs(triples, lang), out_dir, ("lang",))


def extract_book_subgraph(spark: SparkSession, dump_path: str, prefixes_path: str, out_dir: str) -> DataFrame:
    """Write the dump lines about books and what they refer to, as text files and as a table of lines.

    The text files (``out_dir/text``) hold the lines in the order of ``line_no``.  Returns the table.
    """
    classified = dump.classify_lines(dump.read_dump_lines(spark, dump_path), dump.read_prefix_bases(spark, prefixes_path))
    # Finding what books refer to reads the statements several times; they are parsed once.
    parsed = written(classified.where("kind = 'statement'"), f"{out_dir}/parsed")
    lines = written(subgraph.lines_about_books(parsed), f"{out_dir}/lines")
    dump.write_text_dump(lines, f"{out_dir}/text")
    return lines


def make_release_patch(old: DataFrame, new: DataFrame, prefixes_path: str, out_dir: str) -> DataFrame:
    """Write what ``new`` lacks and adds as dump text files in ``out_dir/removed`` and ``out_dir/added``; returns both."""
    patch = written(releases.diff_statements(old, new), f"{out_dir}/changes", ("change",))
    bases = dump.read_prefix_bases(old.sparkSession, prefixes_path)
    for change in ("removed", "added"):
        lines = patch.where(F.col("change") == change).select(dump.statement_line(bases).alias("line"))
        lines.write.mode("overwrite").text(f"{out_dir}/{change}")
    return patch.select("change", *releases.STATEMENT_COLUMNS)


def load_text_dump(spark: SparkSession, text_path: str, prefixes_path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse a dump of text files; returns its triples and its rejected lines, both with file and position."""
    lines = dump.read_text_lines(spark, text_path)
    classified = dump.classify_lines(lines.select(F.col("position").alias("line_no"), "file_name", "file_mtime", "line"),
                                     dump.read_prefix_bases(spark, prefixes_path))
    columns = ["file_name", F.col("line_no").alias("position")]
    kept = classified.where("kind <> 'skipped'").select(
        "kind", *columns, *dump.TRIPLE_COLUMNS[1:], F.when(F.col("kind") == "rejected", F.col("line")).alias("line"))
    parsed = written(kept, out_dir, ("kind",))
    return (parsed.where("kind = 'statement'").drop("kind", "line"),
            parsed.where("kind = 'rejected'").select("file_name", "position", "line"))


def entity_store_job(spark: SparkSession, dump_path: str, prefixes_path: str, out_dir: str,
                     pattern: str = "book") -> str:
    """Dump -> ``out_dir/lines`` -> ``out_dir/entities`` partitioned by type."""
    triples, _ = stage_dump(spark, dump_path, prefixes_path, f"{out_dir}/lines", reuse=False)
    entity_store.write_entity_store(entities_by_type(triples, pattern), f"{out_dir}/entities", mode="overwrite")
    return f"{out_dir}/entities"


def dump_to_author_works(spark: SparkSession, dump_path: str, prefixes_path: str, out_dir: str,
                         pattern: str) -> DataFrame:
    """Dump -> entity store -> authors matching ``pattern`` with their books."""
    if not pattern:
        raise ValueError("the pattern must be a non-empty regular expression")
    store = entity_store_job(spark, dump_path, prefixes_path, out_dir)
    return books_by_author(entity_store.read_entity_store(spark, store), pattern)


def _write_index_part(index: Index, n: int, records: DataFrame, by_id: bool = False,
                      removed: DataFrame | None = None) -> int:
    """Index ``records`` as part ``n`` and write what it changes in the statistics; returns its number of buckets.

    Records are hash-partitioned by id (``by_id`` says they already are), so the
    postings and length aggregations, whose keys contain the id, need no shuffle.
    ``removed`` (part, id) lists records of earlier parts that this part takes out.
    """
    if not by_id:
        records = records.repartition("id")
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    n_records = records.count()
    try:
        fields = index_ops.flatten_fields(records)
        postings = index_ops.build_postings(fields)
        lengths = index_ops.doc_lengths(postings)
        indexed = records.select("id", *[F.col(c) if c in records.columns else F.lit(None).alias(c)
                                         for c in ("batch_no", "delivered_at")], fingerprint(records).alias("fingerprint"))
        indexed = indexed.select("id", F.col("batch_no").cast("bigint"), F.col("delivered_at").cast("timestamp"), "fingerprint")
        buckets = index.write_part(n, fields, postings, lengths, indexed, n_records)
    finally:
        records.unpersist()
    p = part_name(n)
    terms = index_ops.term_stats(index.read_parts("postings", [p]))
    field_stats = index_ops.field_stats(index.read_parts("doc_lengths", [p])).select("field", "n_docs", "sum_dl")
    if removed is not None:
        index.write_removed(n, removed)
        # The removed records' words, made again from their stored values.
        gone = index.read_parts("fields", index.committed_parts()).join(removed, ["part", "id"], "left_semi")
        postings = index_ops.build_postings(gone.select("id", "field", "value_idx", "value"))
        fewer = index_ops.field_stats(index_ops.doc_lengths(postings))
        terms = index_ops.term_stats(postings).select("field", "term", (-F.col("df")).alias("df")).unionByName(terms)
        terms = terms.groupBy("field", "term").agg(F.sum("df").alias("df")).where("df <> 0")
        field_stats = field_stats.unionByName(fewer.select("field", (-F.col("n_docs")).alias("n_docs"), (-F.col("sum_dl")).alias("sum_dl")))
    index.write_stats(n, terms, field_stats, buckets)
    return buckets


def index_records(spark: SparkSession, records: DataFrame, index_path: str, by_id: bool = False) -> Index:
    """Build the index of ``records`` (one per id) unless a complete index exists there.

    An incomplete index is left as it is until the new build is written as a part of its
    own; the commit marker of that part then replaces all earlier ones at once.
    """
    index = Index(spark, index_path)
    if not index.is_complete():
        n = index.next_part()
        index.commit(n, "all", whole=True, buckets=_write_index_part(index, n, records, by_id))
    return index


def refresh_index(index: Index, records: DataFrame) -> bool:
    """Make the index hold exactly ``records`` (one per id), indexing only those that it lacks or has otherwise.

    Records that are gone or differ leave the index, new and changed ones enter it, all with one new part.
    Returns False, and writes nothing, when the index holds these records already.  Each indexed
    record's fingerprint tells whether it differs, so the records it was built from aren't needed.
    """
    spark = index.spark
    new = records.select("id", fingerprint(records).alias("new"))
    changes = index.fingerprints().join(new, "id", "full").where(~F.col("fingerprint").eqNullSafe(F.col("new")))
    staged = storage.run_dir(spark, "index-changes")
    changes.select("part", "id", F.col("new").isNotNull().alias("enters")).write.parquet(staged)
    changes = spark.read.parquet(staged)
    if changes.isEmpty():
        return False
    n = index.next_part()
    entering = records.join(changes.where("enters").select("id"), "id", "left_semi")
    buckets = _write_index_part(index, n, entering, removed=changes.where("part is not null").select(F.col("part").cast("string"), "id"))
    index.commit(n, "refresh", buckets=buckets)
    return True


def build_search_index(spark: SparkSession, feed_path: str, index_path: str) -> Index:
    """Feed -> index of each id's first-delivered version (skipped when complete)."""
    feed = read_catalog_feed(spark, feed_path)
    return index_records(spark, feed_ops.first_versions(feed), index_path, by_id=True)


def index_dump_catalog(spark: SparkSession, dump_path: str, prefixes_path: str, out_dir: str) -> Index:
    """Dump -> catalog -> index, the two flows in sequence."""
    catalog_path = catalog_job(spark, dump_path, prefixes_path, out_dir)
    return index_records(spark, catalog_io.read_catalog(spark, catalog_path), f"{out_dir}/index")


def batch_key(row) -> str:
    return f"{row.delivered_us}|{row.batch_no}"


def feed_batches(feed: DataFrame) -> list:
    """Delivery batches in arrival order (``arrived``, if the feed has it, then delivered_at, then batch_no).

    This is the list of deliveries, one row per batch, not the feed's records.  Times are
    microseconds since 1970, which no time zone changes.
    """
    times = _with_times(feed).select(*BATCH_COLUMNS)
    return times.distinct().orderBy(*BATCH_COLUMNS).collect()


BATCH_COLUMNS = ("arrived_us", "delivered_us", "batch_no")


def _with_times(feed: DataFrame) -> DataFrame:
    arrived = F.unix_micros("arrived") if "arrived" in feed.columns else F.lit(0).cast("bigint")
    return feed.withColumns({"arrived_us": arrived, "delivered_us": F.unix_micros("delivered_at")})


def batch_rows(feed: DataFrame, batch) -> DataFrame:
    """The records of one delivery batch."""
    return feed.where((F.unix_micros("delivered_at") == batch.delivered_us) & (F.col("batch_no") == batch.batch_no))


def numbered_rows(feed: DataFrame, batches: list, first: int) -> DataFrame:
    """The feed's columns and ``n`` for the rows of ``batches``, which are numbered from ``first`` on."""
    numbers = feed.sparkSession.createDataFrame(
        [(*(b[c] for c in BATCH_COLUMNS), n) for n, b in enumerate(batches, first)],
        "arrived_us bigint, delivered_us bigint, batch_no bigint, n int")
    return _with_times(feed).join(F.broadcast(numbers), list(BATCH_COLUMNS)).select(*feed_ops.FEED_COLUMNS, "n")


def applied_batches(index: Index) -> set[str]:
    """Keys of the batches already committed to an index (one per line of each commit marker)."""
    return {key for note in index.commit_notes() for key in note.splitlines()}


def compact_index(spark: SparkSession, index_path: str, out_path: str) -> Index:
    """Rewrite every committed part of an index as the single part of a new index.

    Appends and refreshes leave one part each; the compacted copy holds the same tables
    in one part, whose number of buckets suits their size, and keeps the applied
    batch keys so that later appends still skip those batches.
    """
    source, target = Index(spark, index_path), Index(spark, out_path)
    if target.is_complete():
        return target
    indexed = source.indexed().join(source.fingerprints().drop("part"), "id")
    buckets = target.write_part(0, source.fields(), source.postings_with_lengths(), source.doc_lengths(), indexed, indexed.count())
    target.write_stats(0, source.term_stats(), source.field_stats(), buckets)
    target.commit(0, "\n".join(sorted(applied_batches(source))), buckets=buckets)
    return target
    target.set_layout(source.indexed().count())
    target.write_part(0, source.fields(), source.postings_with_lengths(), source.doc_lengths(), source.indexed())
    target.write_stats(0, source.term_stats(), source.field_stats())
    target.commit(0, "\n".join(sorted(applied_batches(source))))
    return target


def append_batches(index: Index, feed: DataFrame, applied: set[str], source: str = "") -> int:
    """Apply the feed's batches in arrival order, each adding only ids not indexed before it; returns how many were new.

    Every batch becomes a part of its own, with its own postings, field values and statistics, and is committed
    under its key (ended by ``source``).  All parts are written in one pass, so that many small batches cost little more
    than one large one.  ``applied`` holds the keys of batches to skip and is kept up to date here.
    """
    batches = {f"{batch_key(b)}{source and f'|{b.arrived_us}|{source}'}": b for b in feed_batches(feed)}
    batches = {key: b for key, b in batches.items() if key not in applied}
    if not batches:
        return 0
    first = index.free_part()
    records = feed_ops.earliest_rows(numbered_rows(feed, list(batches.values()), first), "n")
    if index.committed_parts():
        records = records.join(index.indexed().select("id"), "id", "left_anti")
    records = records.withColumn("part", F.lpad(F.col("n").cast("string"), len(part_name(0)), "0")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row per batch.
        sizes = [r["count"] for r in records.groupBy("part").count().collect()]
        fields = index_ops.flatten_fields(records)
        postings = index_ops.build_postings(fields)
        indexed = records.select("part", "id", "batch_no", "delivered_at", fingerprint(records).alias("fingerprint"))
        parts = [part_name(n) for n in range(first, first + len(batches))]
        buckets = index.write_parts(parts, records.select("id", "part"), fields, postings, index_ops.doc_lengths(postings), indexed, sizes)
    finally:
        records.unpersist()
    for n, key in enumerate(batches, first):
        index.commit(n, key, buckets=buckets)
    applied |= batches.keys()
    return len(batches)


def append_to_index(spark: SparkSession, feed_path: str, index_path: str) -> Index:
    """Apply feed batches in arrival order, each adding only ids not indexed yet."""
    index = Index(spark, index_path)
    append_batches(index, read_catalog_feed(spark, feed_path), applied_batches(index))
    return index


def current_feed(spark: SparkSession, table_path: str) -> PartTable:
    """The table of the latest version of each delivered record."""
    return PartTable(spark, table_path, schemas.CATALOG_FEED, order=("delivered_at", "batch_no"))


def upsert_feed(spark: SparkSession, feed_path: str, table_path: str) -> DataFrame:
    """Merge all feed batches that a current table (one row per id) lacks into it, in one pass."""
    feed = read_catalog_feed(spark, feed_path)
    table = current_feed(spark, table_path)
    applied = table.applied()
    batches = [b for b in feed_batches(feed) if batch_key(b) not in applied]
    if batches:
        table.merge_all(numbered_rows(feed, batches, 0).withColumnRenamed("n", "part"), [batch_key(b) for b in batches])
    return table.read()


def export_catalog_json(catalog: DataFrame, out_dir: str) -> str:
    """Write the catalog as exactly one JSON Lines file into ``out_dir/catalog_json``."""
    return catalog_io.export_single_file(catalog, f"{out_dir}/catalog_json", mode="overwrite")


def answer_search_log(index: Index, requests: DataFrame, out_dir: str) -> DataFrame:
    """Answer a request log and write the hits table ``out_dir/hits``; returns it read back."""
    answer_search_requests(index, requests).write.mode("overwrite").parquet(f"{out_dir}/hits")
    return index.spark.read.parquet(f"{out_dir}/hits")


def answer_lookup_log(spark: SparkSession, store_path: str, requests: DataFrame, out_dir: str) -> DataFrame:
    """Answer a lookup log against a stored entity store into ``out_dir/answers``."""
    answers = answer_lookups(entity_store.read_entity_store(spark, store_path), requests)
    answers.write.mode("overwrite").parquet(f"{out_dir}/answers")
    return spark.read.parquet(f"{out_dir}/answers")
