"""Feed jobs: batch-by-batch appends and merges equal one-shot builds, and reruns change nothing."""

from pyspark.sql import functions as F

from shelfgraph import schemas
from shelfgraph.operators import feed as feed_ops
from shelfgraph.plans import jobs
from shelfgraph.sources.index_store import Index
from tests.compare import diff


def test_append_equals_build_and_is_idempotent(spark, scratch, data_dir):
    feed_path = f"{data_dir}/sf0.01/catalog_feed.parquet"
    appended = jobs.append_to_index(spark, feed_path, f"{scratch}/appended")
    parts = appended.committed_parts()
    again = jobs.append_to_index(spark, feed_path, f"{scratch}/appended")
    assert again.committed_parts() == parts
    built = jobs.build_search_index(spark, feed_path, f"{scratch}/built")
    for table in ("indexed", "fields", "postings", "doc_lengths", "term_stats", "field_stats"):
        problem = diff(getattr(appended, table)().collect(), getattr(built, table)().collect())
        assert not problem, f"{table}: {problem}"


def test_partial_part_is_ignored(spark, scratch, data_dir):
    feed_path = f"{data_dir}/sf0.001/catalog_feed.parquet"
    index = jobs.build_search_index(spark, feed_path, f"{scratch}/idx")
    before = index.postings().count()
    # An uncommitted part (as a crash would leave) is not read.
    index.postings_with_lengths(with_bucket=True).limit(3) \
        .select("term", "id", "tf", "positions", "dl", "field", "tb") \
        .write.mode("overwrite").partitionBy("field", "tb").parquet(f"{scratch}/idx/postings/part=000099")
    assert Index(spark, f"{scratch}/idx").postings().count() == before
    assert Index(spark, f"{scratch}/empty").is_complete() is False


def test_rebuild_replaces_an_incomplete_index(spark, scratch, data_dir):
    feed_path = f"{data_dir}/sf0.001/catalog_feed.parquet"
    built = jobs.build_search_index(spark, feed_path, f"{scratch}/built")
    broken = jobs.append_to_index(spark, feed_path, f"{scratch}/broken")
    broken.commit(90, "a delivery whose tables are missing")
    rebuilt = jobs.build_search_index(spark, feed_path, f"{scratch}/broken")
    assert rebuilt.is_complete() and rebuilt.committed_parts() == ["000091"]
    for table in ("postings", "term_stats", "field_stats", "indexed"):
        assert not diff(getattr(rebuilt, table)().collect(), getattr(built, table)().collect()), table


def test_upsert_batches_equal_latest_versions(spark, scratch, data_dir):
    feed_path = f"{data_dir}/sf0.01/catalog_feed.parquet"
    feed = spark.read.schema(schemas.CATALOG_FEED).parquet(feed_path)
    current = jobs.upsert_feed(spark, feed_path, f"{scratch}/current").collect()
    assert not diff(current, feed_ops.latest_versions(feed).collect())
    rerun = jobs.upsert_feed(spark, feed_path, f"{scratch}/current").collect()
    assert not diff(rerun, current)
    first = jobs.feed_batches(feed)[0]
    table = jobs.current_feed(spark, f"{scratch}/current")
    assert not table.merge(jobs.batch_rows(feed, first), jobs.batch_key(first))
    table.merge(jobs.batch_rows(feed, first), "the same batch under another key")
    assert not diff(table.read().collect(), current)


def test_compacted_index_equals_appended_one(spark, scratch, data_dir):
    feed_path = f"{data_dir}/sf0.01/catalog_feed.parquet"
    appended = jobs.append_to_index(spark, feed_path, f"{scratch}/appended")
    assert len(appended.committed_parts()) > 1
    compacted = jobs.compact_index(spark, appended.path, f"{scratch}/compacted")
    assert compacted.committed_parts() == ["000000"]
    for table in ("indexed", "fields", "postings", "doc_lengths", "term_stats", "field_stats"):
        problem = diff(getattr(compacted, table)().collect(), getattr(appended, table)().collect())
        assert not problem, f"{table}: {problem}"
    assert jobs.applied_batches(compacted) == jobs.applied_batches(appended)
    again = jobs.append_to_index(spark, feed_path, f"{scratch}/compacted")
    assert again.committed_parts() == ["000000"]


def test_many_deliveries_take_no_more_jobs_than_few(spark, scratch):
    """Deliveries made up for the test: every third record comes again in the next delivery."""
    def jobs_for(deliveries):
        rows = [(f"b{n - (n % 3 == 0)}", n // 4, [f"title {n}"]) for n in range(4 * deliveries)]
        feed = spark.createDataFrame(rows, "id string, batch_no long, names array<string>").withColumn(
            "delivered_at", F.timestamp_seconds(F.col("batch_no") * 86_400))
        path = f"{scratch}/feed-{deliveries}"
        feed.select(*[F.col(f.name) if f.name in feed.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in schemas.CATALOG_FEED]).write.parquet(path)
        spark.sparkContext.setJobGroup(path, "appends")
        index = jobs.append_to_index(spark, path, f"{scratch}/index-{deliveries}")
        assert len(index.committed_parts()) == deliveries
        appends = len(spark.sparkContext.statusTracker().getJobIdsForGroup(path))
        spark.sparkContext.setJobGroup(f"{path}-merges", "merges")
        assert jobs.upsert_feed(spark, path, f"{scratch}/current-{deliveries}").count() == index.indexed().count()
        return appends, len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{path}-merges"))

    few, many = jobs_for(3), jobs_for(12)
    assert many[0] < 2 * few[0]
    assert many[1] < 2 * few[1]
