"""Near-duplicate documents by SetSketch registers, verified on full shingle sets.

A document is the set of its distinct word shingles. Its sketch holds one
register per hash function: the exponentially spaced step of the smallest
hashed value, so registers merge by maximum and two sets agree in a register
about as often as their similarity. Bands of registers find documents that may
be similar, a likelihood over all registers drops the unlikely pairs, and the
rest are compared on their full sets.

Equal texts are sketched once. Documents that share a band with the same
smallest document form a family, and those unlike it form families of their own; a large family is dealt into blocks that share
its first document, and what a block doesn't connect to that one is compared with the
whole family. A task returns a spanning forest of its links instead of all pairs, so
no link between components is lost.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import small_side, write_table
from adpulse.llm.words import WordBlock, constants, mix, slices
from adpulse.operators.graph import components

BANDS, ROWS = 28, 5
#: Register steps grow by this base; with 16 bits they reach sets of any real size.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: A pair under this estimate isn't compared; far below any threshold in use.
LEAST_LIKELY = 0.3
#: Room for errors of the estimate, more than twice its usual one.
SLACK = 0.1
BLOCK = 500
#: Documents of one band that are grouped again in one task, about.
CROWD = 1000

_HASHES = constants(BANDS * ROWS, 101)
_SKETCH = "doc_id bigint, n_shingles bigint, digest binary, registers binary, bands array<bigint>"


def registers(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of register values per non-empty set."""
    least = np.stack([np.minimum.reduceat(shingles * m, first) for m in _HASHES], axis=1)
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(1 - np.floor(np.log(value) / np.log(BASE)), 0, TOP).astype(np.uint16)


def likely_similarity(x: np.ndarray, y: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets with ``n`` and ``m`` elements, given both sketches."""
    above, below = (x > y).sum(1)[:, None], (x < y).sum(1)[:, None]
    equal = x.shape[1] - above - below
    u = (n / (n + m))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 65)[None, :] * np.minimum(u / v, v / u)
    step = lambda z: -np.log1p(-np.clip(z, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = step(u - v * grid), step(v - u * grid)
    chance = above * np.log(more) + below * np.log(less) + equal * np.log(np.clip(1 - more - less, 1e-12, 1))
    return np.take_along_axis(grid, chance.argmax(1)[:, None], 1)[:, 0]


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Set size, digest of the word sequence, registers and band keys of each document."""
    def run(batches):
        for batch, texts in slices(batches):
            words = WordBlock(texts)
            shingles, first = words.shingles(size)
            ids, full = batch.column("doc_id"), np.flatnonzero(np.diff(first))
            counts = np.zeros(len(texts), np.int64)
            digests, regs, bands = [None] * len(texts), [None] * len(texts), [None] * len(texts)
            if len(full):
                table = registers(shingles, first[full])
                keys = np.zeros((len(full), BANDS), np.uint64)
                for k in range(ROWS):
                    keys = mix(keys * np.uint64(31) + table[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
                for row, i in enumerate(full):
                    counts[i] = len(np.unique(shingles[first[i]:first[i + 1]]))
                    digests[i] = hashlib.blake2b(words.hashes[words.first[i]:words.first[i + 1]].tobytes(),
                                                 digest_size=16).digest()
                    regs[i], bands[i] = table[row].tobytes(), keys[row].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(counts), pa.array(digests, pa.binary()), pa.array(regs, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "registers", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _SKETCH)


def _scored(pairs: DataFrame, own: DataFrame) -> DataFrame:
    """(family, doc_id, alike) with the likely similarity of the two documents."""
    head = own.select(F.col("doc_id").alias("family"), F.col("n_shingles").alias("n"), F.col("registers").alias("r"))

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                        for c in ("registers", "r"))
                n, m = (batch.column(c).to_numpy().astype(float) for c in ("n_shingles", "n"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("family"), batch.column("doc_id"), pa.array(likely_similarity(x, y, n, m))],
                    ["family", "doc_id", "alike"])

    return pairs.join(own, "doc_id").join(head, "family").mapInArrow(score, "family bigint, doc_id bigint, alike double")


def _regroup(settled: float):
    """A function from documents that share a band to (family, doc_id), each document left over leading in turn."""
    def group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
        ids, n = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy().astype(float)
        table = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(len(ids), -1)
        left, heads, members = np.arange(len(ids)), [], []
        while len(left) > 1:
            first, left = left[0], left[1:]
            # Registers agree about as often as the sets are alike; few pairs need the exact estimate.
            alike = np.zeros(len(left))
            maybe = np.flatnonzero((table[left] == table[first]).mean(1) >= LEAST_LIKELY / 2)
            if len(maybe):
                at = left[maybe]
                alike[maybe] = likely_similarity(table[at], table[[first]], n[at], np.full(len(at), n[first]))
            near = left[alike >= LEAST_LIKELY]
            heads.append(np.full(len(near), ids[first]))
            members.append(ids[near])
            left = left[alike < settled]
        none = np.zeros(0, np.int64)
        return pd.DataFrame({"family": np.concatenate([none, *heads]), "doc_id": np.concatenate([none, *members])})

    return group


def _families(spark: SparkSession, sketch: DataFrame, percent: int) -> DataFrame:
    """(family, doc_id): documents that share a band, under the smallest of them that they may be similar to.

    Documents unlike the smallest one of their band are grouped again among themselves. So are those only
    somewhat like it: a document linked to an unlike one is at most ``1 - percent / 100`` more like it.
    """
    settled = LEAST_LIKELY + 1 - percent / 100 + SLACK
    own = sketch.select("doc_id", "n_shingles", "registers")
    keyed, found, before = sketch.select("doc_id", F.explode("bands").alias("band")), [], None
    while True:
        shared = keyed.groupBy("band").agg(F.min("doc_id").alias("family"), F.max("doc_id").alias("last"))
        members = write_table(spark, keyed.join(shared.where("family <> last").select("band", "family"), "band")
                              .where("doc_id <> family").select("band", "family", "doc_id"), "band-members")
        scored = write_table(spark, _scored(members.select("family", "doc_id").distinct(), own), "likely")
        found.append(scored.where(F.col("alike") >= LEAST_LIKELY).select("family", "doc_id"))
        again = scored.where(F.col("alike") < settled).select("family", "doc_id")
        keyed = write_table(spark, members.join(again, ["family", "doc_id"]).select("band", "doc_id"), "bands-left")
        sizes = keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
        most, left = sizes.agg(F.max("n"), F.sum("n")).first()
        # Large groups of near copies go with their first document; what hardly shrinks is unlike throughout.
        if not left or most <= CROWD or (before and 2 * left > before):
            break
        before = left
    if left:
        blocks = F.ceil(F.col("n") / CROWD).cast("int")
        mine = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
        dealt = (keyed.join(sizes.select("band", blocks.alias("blocks")), "band")
                 .select("band", "doc_id", mine.alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
                 .select("band", "doc_id", F.least("i", "j").alias("lo"), F.greatest("i", "j").alias("hi")).join(own, "doc_id"))
        found.append(dealt.groupBy("band", "lo", "hi").applyInPandas(_regroup(settled), "family bigint, doc_id bigint"))
    return reduce(DataFrame.unionByName, found).distinct()


def _links(size: int, percent: int):
    """A function from the documents of two blocks to a spanning forest of their links."""
    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["doc_id", "text"]).sort_values("doc_id")
        ids = group["doc_id"].to_numpy()
        shingles, first = WordBlock(pa.array(group["text"], pa.string())).shingles(size)
        sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]
        sizes = np.array([len(s) for s in sets])
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, common = np.repeat(np.arange(len(ids)), sizes), times > 1
        order = np.cumsum(common) - 1
        row, column = row[common[column]], order[column[common[column]]]
        by = np.argsort(column, kind="stable")
        row, column = row[by], column[by]
        both = np.zeros((len(ids), len(ids)))
        for start in range(0, int(common.sum()), 4096):
            lo, hi = np.searchsorted(column, [start, start + 4096])
            has = np.zeros((len(ids), 4096), np.float32)
            has[row[lo:hi], column[lo:hi] - start] = 1
            both += has @ has.T
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        np.fill_diagonal(linked, True)
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before, label = label, np.where(linked, label[None, :], len(ids)).min(1)
        far = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[far], "b": ids[label[far]]})

    return link


def family_links(spark: SparkSession, families: DataFrame, texts: DataFrame, links) -> DataFrame:
    """(a, b) links that connect all linked documents of each family.

    ``families`` has family, its first document, and the doc_id of each other
    one. A large family is dealt into blocks that all hold its first document, and each
    is compared within itself. Only documents that nothing there connects to the
    first one are then compared with the whole family.
    """
    heads = families.groupBy("family").agg((F.count("*") + 1).alias("n")).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    members = families.join(heads.select("family", "blocks"), "family")
    mine = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    first = heads.select("family", F.col("family").alias("doc_id"), "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    dealt = write_table(spark, members.select("family", "doc_id", "blocks", mine.alias("block")).unionByName(first), "family-blocks")

    def compared(units: DataFrame) -> DataFrame:
        grouped = texts.join(small_side(units), "doc_id").groupBy("family", "lo", "hi")
        return grouped.applyInPandas(lambda key, rows: links(rows).assign(family=key[0]), "a bigint, b bigint, family bigint")

    near = write_table(spark, compared(dealt.select("family", "doc_id", F.col("block").alias("lo"), F.lit(0).alias("hi"))), "block-links")
    large = dealt.where("blocks > 1 and doc_id <> family")
    apart = large.join(near.where("b = family").select("family", F.col("a").alias("doc_id")), ["family", "doc_id"], "left_anti")
    sizes = apart.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("doc_id", F.lit(1)), "pieces").cast("int")
    others = (apart.join(sizes, "family").select("family", "doc_id", piece.alias("lo"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("hi"))
              .unionByName(large.join(sizes, "family").select("family", "doc_id", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("lo"), F.col("block").alias("hi"))))
    others = write_table(spark, others.distinct(), "family-rest")
    return near.select("a", "b").unionByName(compared(others).select("a", "b"))


def near_duplicates(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked when 100 x intersection >= ``percent`` x union of
    their shingle sets; ``component_id`` is the smallest doc_id reachable and
    ``kept`` marks that document. A text without words links with nothing.
    Rows that repeat a doc_id are each compared, and their links are that document's; a row with a
    null doc_id is returned with a null component and kept.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketch = write_table(spark, sketches(texts, size), "sketches")
    leaders = write_table(spark, sketch.where("n_shingles > 0 and doc_id is not null").groupBy("digest", "n_shingles")
                          .agg(F.min("doc_id").alias("leader")), "sketch-leaders")
    own = write_table(spark, sketch.join(small_side(leaders.select(F.col("leader").alias("doc_id"))), "doc_id", "left_semi"), "leading-sketches")
    families = write_table(spark, _families(spark, own, percent), "families")
    links = family_links(spark, families, texts, _links(size, percent))
    found = components(spark, links)
    classes = leaders.join(found, leaders["leader"] == found["node"], "left").select(
        "digest", "n_shingles", F.coalesce("component", "leader").alias("class"))
    component = F.coalesce("class", "doc_id")
    return (sketch.select("doc_id", "n_shingles", "digest").join(classes, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that a kept near copy stands for. Rows with a null doc_id stay."""
    gone = write_table(spark, near_duplicates(spark, docs).where("not kept").select("doc_id"), "near-copies")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
