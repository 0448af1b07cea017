"""BM25 relevance (Robertson and Zaragoza, 2009) as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfgraph import vocab


def idf(df: Column, n_docs: Column) -> Column:
    """ln(1 + (N - df + 0.5) / (df + 0.5))."""
    return F.log(F.lit(1.0) + (n_docs - df + 0.5) / (df + 0.5))


def length_norm(dl: Column, avgdl: Column, k1: float = vocab.BM25_K1, b: float = vocab.BM25_B) -> Column:
    """k1 * (1 - b + b * dl / avgdl)."""
    return F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * dl / avgdl)


def bm25(idf_value: Column, tf: Column, dl: Column, avgdl: Column,
         k1: float = vocab.BM25_K1, b: float = vocab.BM25_B) -> Column:
    """idf * tf / (tf + k1 * (1 - b + b * dl / avgdl))."""
    return idf_value * tf / (tf + length_norm(dl, avgdl, k1, b))
