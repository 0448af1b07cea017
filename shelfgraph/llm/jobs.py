"""Each job over a folder of tables: ``(spark, folder)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.llm import (alignment, decontamination, licenses, line_dedup, main_text, near_dedup, packing, perplexity,
                            perspectives, quality_rules, resampling, toxicity, url_rules)

#: (host, path, verdict)
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat passages of the benchmark."""
    return decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document, its group of near-equal lines and whether it is the one to keep."""
    return line_dedup.line_groups(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measures and the verdict of the quality rules."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents")).drop("failed_rules")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every tokenized document with its place in a training sequence."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary_file())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.toxicity_scores(docs, labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the URL rule that fits it best."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences it names or quotes."""
    return licenses.license_mentions(_table(spark, folder, "documents")).drop("spans")


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is usual for its language."""
    trusted = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return perplexity.perplexity_verdicts(_table(spark, folder, "documents"), trusted)


def participant_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from each participant's side."""
    return perspectives.participant_views(_table(spark, folder, "conversations"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place in a draw of those that resemble the benchmark."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return alignment.align_vocabularies(
        _table(spark, folder, "documents"), lambda: alignment.byte_level_encoder(os.path.join(tokenizers, "byte_bpe_50k.json")),
        lambda: alignment.piece_encoder(os.path.join(tokenizers, "piece_bpe_32k.model")))
