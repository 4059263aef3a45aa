"""Alignment of the tokens that two tokenizers cut a text into.

A byte-level and a piece tokenizer cover the same bytes with different tokens.
Every token points to the token that reaches farthest to the right among those
it overlaps; doubling these pointers for all tokens of a batch at once soon brings
each to the last token of its group, which labels the smallest groups of tokens
that cover the same bytes. Tokens that end a group together are linked, and links
are counted over the whole collection.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import write_table
from adpulse.llm.pieces import SPACE, read_model
from adpulse.llm.token_files import ByteTokenizer
from adpulse.llm.words import slices

#: Pairs with at least one in so many of all links, so no more than this, are looked up by the tasks; others by a join.
COMMON = 20_000

_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>"
_SUMMED = "row bigint, count_sum bigint, n_best bigint, rest array<bigint>"


def group_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The group of each token, those of ``a`` first, numbered from the left.

    ``a`` and ``b`` are the ascending ends of tokens that cover the same bytes.
    """
    over = np.searchsorted(b, a)  # the token of b that holds the last byte of each one of a
    under = np.searchsorted(a, b)
    to = np.concatenate([len(a) + over, np.where(a[under] > b, under, len(a) + np.arange(len(b)))])
    while True:
        far = to[to]
        if (far == to).all():
            break
        to = far
    last = np.zeros(len(a) + len(b), dtype=bool)
    last[to] = True
    return (np.cumsum(last) - 1)[to]


class Vocabulary:
    """Bytes of each token, and its id as it is written before a comma, a bar or a semicolon."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.written = np.array([f"{i}{mark}" for i in range(len(tokens)) for mark in ",|;"], object)

    def covers(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text


def piece_bytes(model) -> list[bytes]:
    """The bytes that each piece stands for; control pieces stand for none."""
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
            else p.replace(SPACE, " ").encode() for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]


def _align(docs: DataFrame, byte_path: str | None, piece_path: str | None) -> DataFrame:
    byte_file, piece_file = read_model(byte_path, "byte_bpe_50k.json"), read_model(piece_path, "piece_bpe_32k.model")

    def run(batches):
        from sentencepiece import SentencePieceProcessor

        bytewise, pieces = ByteTokenizer(byte_file, named=False), SentencePieceProcessor(model_proto=piece_file)
        va, vb = Vocabulary(bytewise.tokens), Vocabulary(piece_bytes(pieces))
        names = np.concatenate([va.written, vb.written])
        for batch, texts in slices(batches):
            texts = texts.to_pylist()
            a, b = bytewise.encode([f" {t}" if t else "" for t in texts]), pieces.encode(texts, num_threads=1)
            for i, text in enumerate(texts):
                covered = f" {text}".encode()
                if not (text and va.covers(a[i], covered) and vb.covers(b[i], covered)):
                    a[i], b[i] = [], []
            n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
            ia, ib = (np.fromiter((i for x in ids for i in x), np.int64, n.sum()) for ids, n in ((a, n_a), (b, n_b)))
            ends_a, ends_b = np.cumsum(va.lengths[ia]), np.cumsum(vb.lengths[ib])
            group = group_ends(ends_a, ends_b) if len(ia) else np.zeros(0, np.int64)
            # The last tokens of each group end together.
            last_a, last_b = (np.flatnonzero(np.diff(g, append=-1)) for g in (group[:len(ia)], group[len(ia):]))
            links = ia[last_a] << 32 | ib[last_b]
            # Tokens by group and tokenizer, each written with what parts it from the next.
            place = 2 * group
            place[len(ia):] += 1
            order = np.argsort(place, kind="stable")
            step = np.diff(place[order], append=place.max(initial=0) + 2)
            mark = np.where(step == 0, 0, np.where(place[order] % 2 == 0, 1, 2))
            written = names[np.concatenate([3 * ia, 3 * ib + len(va.written)])[order] + mark].tolist()
            ends = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
            digests = [hashlib.sha256("".join(written[x:y])[:-1].encode()).hexdigest() if y > x else "" for x, y in zip(ends[:-1], ends[1:])]
            first = np.searchsorted(last_a, np.concatenate([[0], np.cumsum(n_a)])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(np.diff(first).astype(np.int64)),
                 pa.array(digests, pa.string()), pa.ListArray.from_arrays(first, links)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return docs.mapInArrow(run, _ALIGNED)


def _pairs(links: DataFrame) -> DataFrame:
    """(pair, n, best) of each pair of ids: its links, and whether its piece has no pair with more."""
    def run(batches):
        for batch in batches:
            pair, n = np.unique(batch.column("links").flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    counts = links.mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    piece = F.col("pair").bitwiseAND((1 << 32) - 1)
    counts = counts.withColumn("piece", piece)
    most = counts.groupBy("piece").agg(F.max("n").alias("most"))
    return counts.join(most, "piece").select("pair", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best"))


def _sum_common(links: DataFrame, pair: np.ndarray, n: np.ndarray, best: np.ndarray) -> DataFrame:
    """What common pairs (ascending) add to each row, and the row's other links."""
    def run(batches):
        for batch in batches:
            own = batch.column("links")
            ends = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(own).to_numpy())])
            link = own.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pair, link), len(pair) - 1)
            known = pair[at] == link
            sums, bests, others = (np.concatenate([[0], np.cumsum(x)])[ends] for x in (
                np.where(known, n[at], 0), np.where(known, best[at], 0), ~known))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.diff(sums)), pa.array(np.diff(bests)),
                 pa.ListArray.from_arrays(others.astype(np.int32), link[~known])], ["row", "count_sum", "n_best", "rest"])

    return links.mapInArrow(run, _SUMMED)


def align_tokens(spark: SparkSession, docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of each document.

    A space and the text are cut by the byte-level tokenizer (a), the text by
    the piece tokenizer (b), which adds that space. ``n_links`` are the pairs of
    tokens that end together, ``count_sum`` adds up how often the whole
    collection links the same two ids, and ``n_best`` counts the links whose
    piece is linked with no other id more often. The digest is of the groups as
    ``a1,a2|b1;a3|b2``. Null and empty texts, and those that a tokenizer changes,
    have no tokens. Repeated documents count each time.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    aligned = write_table(spark, _align(texts, byte_path, piece_path).withColumn("row", F.monotonically_increasing_id()), "token-groups")
    links = aligned.select("row", "links")
    pairs = write_table(spark, _pairs(links.select("links")), "token-pairs")
    total = aligned.agg(F.sum("n_groups")).first()[0] or 0
    common = F.col("n") * COMMON >= total
    rows = pairs.where(common).orderBy("pair").toPandas()  # COMMON rows at most
    if not len(rows):
        summed = links.select("row", F.lit(0).cast("bigint").alias("count_sum"), F.lit(0).cast("bigint").alias("n_best"), F.col("links").alias("rest"))
    else:
        summed = write_table(spark, _sum_common(links, *(rows[c].to_numpy(np.int64) for c in ("pair", "n", "best"))), "token-sums")
    rest = (summed.select("row", F.explode("rest").alias("pair")).join(pairs.where(~common), "pair")
            .groupBy("row").agg(F.sum("n").alias("more"), F.sum("best").alias("more_best")))
    sums = summed.drop("rest").join(rest, "row", "left").select(
        "row", (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"))
    return aligned.drop("links").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
