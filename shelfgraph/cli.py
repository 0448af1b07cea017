"""Command line for the batch and streaming jobs (run with spark-submit).

Examples::

    spark-submit shelfgraph/cli.py catalog --dump s3://kb/dump_lines --prefixes s3://kb/iri_prefixes \\
        --out s3://kb/catalog-run
    spark-submit shelfgraph/cli.py index --feed s3://kb/catalog_feed --index s3://kb/index
    spark-submit shelfgraph/cli.py search --index s3://kb/index --field type.object.name \\
        --text "the united states of america" --phrase
"""

from __future__ import annotations

import argparse
import json
import sys

from shelfgraph.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shelfgraph")
    p.add_argument("--shuffle-partitions", type=int, default=2000)
    p.add_argument("--checkpoint-dir", required=False, default=None,
                   help="shared work folder (defaults to the session's spark.checkpoint.dir)")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("catalog", help="dump -> triples, rejects and the book catalog")
    c.add_argument("--dump", required=True)
    c.add_argument("--prefixes", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--lang", default="en", help="language tag of names and descriptions")

    t = sub.add_parser("import-text", help="text files of statements (.nt, .nt.gz) -> a table of dump lines")
    t.add_argument("--text", required=True)
    t.add_argument("--dump", required=True, help="the table to write")

    e = sub.add_parser("entity-store", help="dump -> entity store partitioned by type")
    e.add_argument("--dump", required=True)
    e.add_argument("--prefixes", required=True)
    e.add_argument("--out", required=True)
    e.add_argument("--pattern", default="book")

    i = sub.add_parser("index", help="feed -> search index (skipped when complete)")
    i.add_argument("--feed", required=True)
    i.add_argument("--index", required=True)

    a = sub.add_parser("append", help="apply feed batches to an index in arrival order")
    a.add_argument("--feed", required=True)
    a.add_argument("--index", required=True)

    s = sub.add_parser("search", help="rank books for one search and print them as JSON lines")
    s.add_argument("--index", required=True)
    s.add_argument("--field", required=True)
    s.add_argument("--text", required=True)
    s.add_argument("--phrase", action="store_true")
    s.add_argument("--k", type=int, default=50)

    r = sub.add_parser("answer-searches", help="answer a search request log into a hits table")
    r.add_argument("--index", required=True)
    r.add_argument("--requests", required=True)
    r.add_argument("--out", required=True)

    lk = sub.add_parser("answer-lookups", help="answer a lookup log against an entity store")
    lk.add_argument("--store", required=True)
    lk.add_argument("--requests", required=True)
    lk.add_argument("--out", required=True)

    st = sub.add_parser("ingest-stream", help="parse dump files as they land (runs until stopped)")
    st.add_argument("--landing", required=True)
    st.add_argument("--prefixes", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    if args.checkpoint_dir:
        spark = build_session(f"shelfgraph-{args.command}", args.shuffle_partitions, args.checkpoint_dir)
    else:
        spark = SparkSession.builder.appName(f"shelfgraph-{args.command}").getOrCreate()

    from shelfgraph.operators import search
    from shelfgraph.plans import jobs
    from shelfgraph.sources.dump import import_text_dump
    from shelfgraph.sources.feed import read_lookup_requests, read_search_requests
    from shelfgraph.sources.index_store import Index
    from shelfgraph.streaming import jobs as streams

    if args.command == "catalog":
        print(jobs.catalog_job(spark, args.dump, args.prefixes, args.out, args.lang))
    elif args.command == "import-text":
        import_text_dump(spark, args.text, args.dump)
    elif args.command == "entity-store":
        print(jobs.entity_store_job(spark, args.dump, args.prefixes, args.out, args.pattern))
    elif args.command == "index":
        print(jobs.build_search_index(spark, args.feed, args.index).path)
    elif args.command == "append":
        print(jobs.append_to_index(spark, args.feed, args.index).committed_parts())
    elif args.command == "search":
        rows = search.search_books(Index(spark, args.index), args.field, args.text, args.phrase, args.k).collect()
        for row in rows:
            print(json.dumps(row.asDict(), ensure_ascii=False))
    elif args.command == "answer-searches":
        jobs.answer_search_log(Index(spark, args.index), read_search_requests(spark, args.requests), args.out)
    elif args.command == "answer-lookups":
        jobs.answer_lookup_log(spark, args.store, read_lookup_requests(spark, args.requests), args.out)
    elif args.command == "ingest-stream":
        streams.ingest_dump(spark, args.landing, args.prefixes, args.out, args.checkpoint,
                            available_now=False).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
