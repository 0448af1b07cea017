"""Which tokens of two vocabularies stand for the same text, counted over a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.packing import CUTS, merge_ranks
from shelfgraph.llm.staging import stage

#: A pair of tokens is frequent if it makes up more than this part of all links; there can't be more than 2**19.
FREQUENT = 1 / 2**19
#: Texts that make up more than one in so many rows are joined in ``SALTS`` pieces.
COMMON, SALTS = 1000, 64

Encoder = tuple[Callable[[str], np.ndarray], list[bytes]]


def byte_level_encoder(vocabulary: str) -> Encoder:
    """Token ids of a text with a space before it, and the bytes of each id, by a byte-level BPE file."""
    import tiktoken

    ranks = merge_ranks(vocabulary)
    encoding = tiktoken.Encoding("vocabulary", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return lambda text: encoding.encode_to_numpy(" " + text), tokens


def piece_encoder(model: str) -> Encoder:
    """Token ids of a text, and the bytes of each id, by a SentencePiece model that begins each text with a space."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)
    tokens = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        tokens.append(bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode())
    return lambda text: np.array(pieces.encode(text, num_threads=1), np.int64), tokens


class Aligner:
    """Cuts texts where tokens of both vocabularies end."""

    def __init__(self, first: Encoder, second: Encoder) -> None:
        self.encoders = first, second
        self.lengths = [np.array([len(t) for t in tokens]) for _, tokens in self.encoders]
        self.tokens = [np.array(tokens, dtype=object) for _, tokens in self.encoders]
        # Each id as it is written inside a group and at the end of its side of the group.
        self.written = [np.array([f"{i}{mark}".encode() for mark in marks for i in range(len(tokens))], dtype=object)
                        for marks, (_, tokens) in zip((",|", ",;"), self.encoders, strict=True)]

    def align(self, text: str) -> tuple[list[np.ndarray], list[np.ndarray], bytes] | None:
        """The ids of both sides, the places on both sides that end together, and the groups in writing.

        None if either side's tokens don't spell out the text with a space before it.
        """
        ids = [np.asarray(encode(text), np.int64) for encode, _ in self.encoders]
        spelt = b" " + text.encode()
        if any(b"".join(tokens[own].tolist()) != spelt for tokens, own in zip(self.tokens, ids, strict=True)):
            return None
        ends = [np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids, strict=True)]
        _, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        # Both sides in one line: a token stands behind all those of its own side and of the other's groups before it.
        line = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
        for side, other in ((0, 1), (1, 0)):
            own, count = np.arange(len(ids[side])), len(self.lengths[side])
            group = np.searchsorted(last[side], own)
            done = np.concatenate([[0], last[other] + 1])
            closes = np.zeros(len(own), np.int64)
            closes[last[side]] = count
            line[own + done[group + side]] = self.written[side][ids[side] + closes]
        return ids, last, b"".join(line.tolist())[:-1]


def _aligned(texts: DataFrame, first: Callable[[], Encoder], second: Callable[[], Encoder]) -> DataFrame:
    """(key, times, n_a, n_b, n_groups, groups_sha256, pairs, counts) of (key, times, text)."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first(), second())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for text in part.column(2):
                    found = aligner.align(text.as_py())
                    if found is None:
                        rows.append((0, 0, 0, "", [], []))
                        continue
                    ids, last, groups = found
                    pairs, counts = np.unique(ids[0][last[0]] << 32 | ids[1][last[1]], return_counts=True)
                    rows.append((len(ids[0]), len(ids[1]), len(last[0]), hashlib.sha256(groups).hexdigest(), pairs, counts))
                kinds = [pa.int64()] * 3 + [pa.string()] + [pa.list_(pa.int64())] * 2
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                    ["key", "times", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "counts"])

    return texts.mapInArrow(align, "key binary, times long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                                   "pairs array<long>, counts array<long>")


def _frequent_links(texts: DataFrame, frequent: pa.Table) -> DataFrame:
    """Sums up each text's links of ``frequent`` pairs (n_best, count_sum) and leaves the others in pairs and counts."""
    pair, total, best = (frequent[c].to_numpy() for c in ("pair", "n", "best"))
    order = np.argsort(pair)
    pair, total, best = pair[order], total[order], best[order]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, times in zip(batch.column("pairs"), batch.column("counts"), strict=True):
                own, times = own.values.to_numpy(), times.values.to_numpy()
                at = np.searchsorted(pair, own).clip(max=len(pair) - 1)
                known = pair[at] == own if len(pair) else np.zeros(len(own), bool)
                at, n = at[known], times[known]
                rows.append((int(n @ best[at]), int(n @ total[at]), own[~known], times[~known]))
            kinds = [pa.int64()] * 2 + [pa.list_(pa.int64())] * 2
            columns = zip(zip(*rows, strict=True), kinds, strict=True) if rows else (((), k) for k in kinds)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array(c, k) for c, k in columns)],
                                             ["key", "n_best", "count_sum", "pairs", "counts"])

    return texts.select("key", "pairs", "counts").mapInArrow(
        add, "key binary, n_best long, count_sum long, pairs array<long>, counts array<long>")


def token_pairs(texts: DataFrame) -> DataFrame:
    """(pair, n, best): how many links of the corpus each pair of ids has, and whether no other has more for its second id.

    ``pair`` is the first id times 2**32 plus the second.
    """
    links = texts.select("times", F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
    pairs = stage(links.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum(F.col("p.counts") * F.col("times")).alias("n")), "pairs")
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    # One row per id of the second vocabulary.
    most = pairs.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return pairs.withColumn("second", second).join(F.broadcast(most), "second").select(
        "pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def align_vocabularies(docs: DataFrame, first: Callable[[], Encoder], second: Callable[[], Encoder],
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens that two vocabularies make of each text; one row per row of ``docs``.

    ``first`` and ``second`` make the encoders in each task (see :func:`byte_level_encoder` and
    :func:`piece_encoder`).  A text is cut into groups wherever tokens of both end; the last tokens of
    a group's two sides are linked.  Returns the id, n_a and n_b (tokens), n_groups, n_links, n_best (links to
    the first id that the second one is most often linked with in the corpus, ties included), count_sum (corpus-wide
    links of each link's pair, summed up) and groups_sha256 (of the groups written as ``a1,a2|b1;a3|b2,b3``).

    Every different text is shuffled, tokenized and aligned once, and counts as often as it occurs.  Null and empty
    texts, and those that a vocabulary can't spell out, have no tokens: zeros and an empty groups_sha256.  Rows
    may repeat or lack an id.  Other columns are ignored.
    """
    key = F.unhex(F.sha2(F.col("text"), 256))
    rows = docs.select(F.col(id_col).alias("id"), F.nullif(F.col(text_col), F.lit("")).alias("text"))
    distinct = rows.where("text is not null").groupBy("text").agg(F.count("*").alias("times"))
    texts = stage(_aligned(distinct.select(key.alias("key"), "times", "text"), first, second), "aligned")

    pairs = stage(token_pairs(texts), "pairs")
    links = pairs.agg(F.sum("n")).first()[0] or 0
    frequent = pairs.where(F.col("n") > links * FREQUENT).toArrow()
    summed = stage(_frequent_links(texts, frequent), "links")
    others = (summed.select("key", F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
              .select("key", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("times")).join(pairs, "pair")
              .groupBy("key").agg(F.sum(F.col("times") * F.col("best")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more")))
    measures = (texts.select("key", "times", "n_a", "n_b", "n_groups", "groups_sha256")
                .join(summed.select("key", "n_best", "count_sum"), "key").join(others, "key", "left"))
    measures = stage(measures.select(
        "key", "times", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256"), "measures")

    # Rows of a very common text, and those without text, are dealt over several join keys.
    size = measures.agg(F.sum("times")).first()[0] or 0
    common = F.broadcast(measures.where(F.col("times") * COMMON > size).select("key", F.lit(SALTS).alias("salts")))
    salt = F.pmod(F.xxhash64("id"), F.when(F.col("key").isNull(), SALTS).otherwise(F.coalesce("salts", F.lit(1))))
    dealt = rows.select("id", key.alias("key")).join(common, "key", "left").select("id", "key", salt.alias("salt"))
    copies = F.when(F.col("times") * COMMON > size, SALTS).otherwise(1)
    measures = measures.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), copies.cast("long") - 1)))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return dealt.join(measures, ["key", "salt"], "left").select(
        F.col("id").alias(id_col), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
