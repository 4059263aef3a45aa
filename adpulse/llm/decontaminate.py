"""Benchmark decontamination: find test items inside long documents.

Each test item is a set of five-word shingles; a document holds the item when
it contains at least the asked share of them. Items are partitioned by size
class, and a class keeps as many of an item's smallest hashed shingles as
guarantee that a document holding the item shares at least one of them: a
MinHash search for containment that misses nothing, however long the document
is. Every hit is then verified on the item's full shingle set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import write_table
from adpulse.llm.words import PUNCTUATION, WordBlock, slices

#: About this many item shingles are searched for at a time; more items take more passes.
BLOCK_SHINGLES = 2_000_000


class ItemIndex:
    """Sketches and full shingle sets of one block of items."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], percent: int):
        self.ids, self.sets, self.percent = np.array(ids, np.int64), sets, percent
        keys, owners = [], []
        for owner, shingles in enumerate(sets):
            largest = 1 << (len(shingles) - 1).bit_length()  # of the item's size class
            keep = largest * (100 - percent) // 100 + 1
            keys.append(shingles[:keep])  # sets are sorted by hash
            owners.append(np.full(len(keys[-1]), owner))
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.keys >> np.uint64(42)] = True

    def search(self, shingles: np.ndarray, first: np.ndarray) -> list[tuple[int, list[int]]]:
        """(text, ids of the items it holds) for each text that holds any."""
        maybe = np.flatnonzero(self.seen[shingles >> np.uint64(42)])
        lo = np.searchsorted(self.keys, shingles[maybe], "left")
        hi = np.searchsorted(self.keys, shingles[maybe], "right")
        maybe, lo, hi = maybe[hi > lo], lo[hi > lo], hi[hi > lo]
        texts = np.searchsorted(first, maybe, "right") - 1
        found = []
        for text in np.unique(texts):
            at = texts == text
            owners = np.unique(np.concatenate([self.owners[a:b] for a, b in zip(lo[at], hi[at])]))
            whole = np.unique(shingles[first[text]:first[text + 1]])
            items = []
            for owner in owners:
                wanted = self.sets[owner]
                place = np.minimum(np.searchsorted(whole, wanted), len(whole) - 1)
                if 100 * int((whole[place] == wanted).sum()) >= self.percent * len(wanted):
                    items.append(int(self.ids[owner]))
            if items:
                found.append((int(text), sorted(set(items))))
        return found


def _item_sets(items: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch, texts in slices(batches):
            words = WordBlock(texts, PUNCTUATION)
            shingles, first = words.shingles(size)
            long_enough = np.diff(words.first) >= size
            sets = [np.unique(shingles[first[i]:first[i + 1]]).tobytes() if long_enough[i] else None
                    for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(sets, pa.binary())],
                                             ["item_id", "shingles"])

    return (items.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null")
            .mapInArrow(run, "item_id bigint, shingles binary").where("shingles is not null").distinct())


def contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, size: int = 5,
                 percent: int = 80) -> DataFrame:
    """(doc_id, item_ids) of each document that holds at least ``percent`` of an item's shingles.

    ``items`` has item_id and text. Case of A-Z and ASCII punctuation don't
    matter. Items with fewer than ``size`` words say nothing about a leak and
    aren't searched for; documents without a match have no row, and a null text
    matches nothing. Rows that repeat a doc_id, null included, give one row with the items of all.
    """
    sets = _item_sets(items, size).cache()
    total = sets.agg(F.sum(F.length("shingles") / 8)).first()[0] or 0
    blocks = int(total // BLOCK_SHINGLES) + 1
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    out = None
    for block in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        index = ItemIndex([r.item_id for r in rows], [np.frombuffer(r.shingles, np.uint64) for r in rows], percent)

        def run(batches, index=index):
            for batch, part in slices(batches):
                found = index.search(*WordBlock(part, PUNCTUATION).shingles(size))
                ids = batch.column("doc_id").take(pa.array([t for t, _ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([i for _, i in found], pa.list_(pa.int64()))],
                                                 ["doc_id", "item_ids"])

        part = texts.mapInArrow(run, "doc_id bigint, item_ids array<bigint>")
        out = part if out is None else out.unionByName(part)
    sets.unpersist()
    if out is None:
        return spark.createDataFrame([], "doc_id bigint, item_ids array<bigint>")
    return out.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test item. Rows with a null doc_id stay."""
    leaked = write_table(spark, contaminated(spark, docs, items).select("doc_id"), "leaks")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
