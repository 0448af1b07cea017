"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder) and works on all that the stage before it
kept.  ``run`` writes every stage's result and reads it back, so a lost executor never
costs more than the stage at work.  Decisions belong to rows, not to ids: rows without an id
are judged like all others, and of rows that are there twice one stays.  An empty table gives an empty
result, and columns beside ``doc_id``, ``text`` and ``n_chars`` are passed on whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.llm import decontamination, jobs, line_dedup, near_dedup, packing, quality_rules
from shelfgraph.llm.staging import membership, settled, stage
from shelfgraph.llm.text import words

#: Benchmark items of fewer words are everyday phrases; documents that hold one stay.
LEAST_BENCHMARK_WORDS = 8


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, a stored table, with a number for each row, and that column's name."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return docs.withColumn(key, F.monotonically_increasing_id()), key


def _without(rows: DataFrame, key: str, found: Callable[[], DataFrame]) -> DataFrame:
    """``rows`` without those whose key is in what ``found`` returns; only texts of rows that may be are shuffled."""
    gone = settled(lambda: found().select(key).distinct(), "gone")
    maybe = membership(gone.select(F.xxhash64(key).alias("h")))(F.xxhash64(key))
    return rows.where(~maybe).unionByName(rows.where(maybe).join(gone, key, "left_anti"))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; those without text don't."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", "lang")
    verdicts = quality_rules.quality_verdicts(rows, id_col="row")
    # A filter that needs the row number stays behind the verdict; moved before it, each rule would measure the text again.
    numbered = verdicts.select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return numbered.where("kept and number >= 0").select("row.*")


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand elsewhere already; those left empty go."""
    rows, key = _keyed(docs)
    left = line_dedup.drop_repeated_lines(rows, id_col=key).select(*docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows, key = _keyed(docs)
    return _without(rows, key, lambda: near_dedup.near_duplicates(rows, id_col=key).where("not kept")).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark, short items aside."""
    rows, key = _keyed(docs)
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.size(words(F.col("text"))) >= LEAST_BENCHMARK_WORDS)
    return _without(rows, key, lambda: decontamination.benchmark_passages(rows, benchmark, id_col=key)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every piece of every document, with its place in a training sequence."""
    return packing.pack_documents(docs, jobs.vocabulary_file(), with_ids=True)


STAGES = [
    ("quality rules", good_quality),
    ("line deduplication", new_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
