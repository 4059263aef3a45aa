"""Passages that documents share, by a sparse suffix array.

Only suffixes that begin at content-selected positions are kept: the minimisers
of a sliding window of words, which a passage has wherever it stands. They are
sorted, each is compared with its neighbours, and matches are extended to the
left and right. Suffixes whose first words occur in one document only are
dropped before the sort. Those of frequent beginnings are sorted in ranges, and
the rows at the ends of the ranges are then compared across them.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import write_table
from adpulse.llm.words import WordBlock, slices

#: A repeated passage has at least so many words.
LEAST_WORDS = 50
#: A minimiser is the smallest of so many neighbouring shingles of GRAM words.
WINDOW, GRAM = 25, 5
#: Words that two suffixes of a passage share at least, and words kept on either side to extend a match.
HEAD = LEAST_WORDS - WINDOW + 1
LEFT, RIGHT = WINDOW - 1, LEAST_WORDS
#: A beginning of more suffixes than this is sorted by several tasks.
OFTEN = 2000


_NEAR = "doc_id bigint, head bigint, at int, before binary, suffix binary"
_SPANS = "doc_id bigint, start int, end int"


def _window_min(x: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each value and the ``size - 1`` after it, as far as they go."""
    top, reach, out = np.uint64(2**64 - 1), 1, x
    while reach < size:
        step = min(reach, size - reach)
        out = np.minimum(out, np.concatenate([out[step:], np.full(min(step, len(out)), top)]))
        reach += step
    return out


def minimisers(words: WordBlock) -> np.ndarray:
    """Positions of words where a smallest shingle of some window begins."""
    grams = words.windows(GRAM)
    least = _window_min(grams, WINDOW)
    # A position counts if it is the smallest of any window that holds it.
    held = ~_window_min(~least[::-1], WINDOW)[::-1]
    return np.flatnonzero(grams == held)


def _suffixes(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch, texts in slices(batches):
            words = WordBlock(texts)
            at = minimisers(words)
            text = np.searchsorted(words.first, at, "right") - 1
            whole = at + HEAD <= words.first[text + 1]
            at, text = at[whole], text[whole]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), batch.column("text_key").take(pa.array(text)),
                 pa.array(words.windows(HEAD)[at].view(np.int64)), pa.array((at - words.first[text]).astype(np.int32))],
                ["doc_id", "text_key", "head", "at"])

    return docs.mapInArrow(run, "doc_id bigint, text_key int, head bigint, at int")


def _around(docs: DataFrame) -> DataFrame:
    """Short hashes of the words before and from each kept suffix."""
    def run(batches):
        for batch, texts in slices(batches):
            words = WordBlock(texts)
            short = np.concatenate([np.zeros(LEFT, np.uint16), words.hashes.astype(np.uint16) | np.uint16(1), np.zeros(RIGHT, np.uint16)])
            own = batch.column("suffixes")
            text = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(own).to_numpy())
            flat = own.flatten()
            at = flat.field("at").to_numpy() + words.first[text]
            index = at[:, None] + np.arange(LEFT + RIGHT)[None, :]
            begin, end = words.first[text][:, None] + LEFT, words.first[text + 1][:, None] + LEFT
            near = np.where((index >= begin) & (index < end), short[index], 0).astype(">u2")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), flat.field("head"), flat.field("at"),
                 pa.array([r.tobytes() for r in near[:, :LEFT]], pa.binary()),
                 pa.array([r.tobytes() for r in near[:, LEFT:]], pa.binary())],
                ["doc_id", "head", "at", "before", "suffix"])

    return docs.mapInArrow(run, _NEAR)


def _common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Number of equal words that each pair of rows begins with."""
    return np.cumprod((x == y) & (x != 0), axis=1).sum(1)


def _runs(head: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Where suffixes of another document or another beginning follow in sorted rows."""
    return np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (doc[1:] != doc[:-1])))


def _extend(batches):
    """Longest match of each suffix with the nearest ones of other documents, if it has the words of a passage.

    Rows arrive sorted. Suffixes of one document that stand together wait
    until the row after them is known; the row before them is kept as well.
    """
    table, seen = None, 0
    for batch in chain(batches, [None]):
        if batch is not None:
            table = pa.Table.from_batches([*(table.to_batches() if table else []), batch]).combine_chunks()
        if not table:
            continue
        head, doc, at = (table.column(c).to_numpy() for c in ("head", "doc_id", "at"))
        runs = _runs(head, doc)
        rows = np.arange(seen, len(head) if batch is None else runs[-1])
        run = np.searchsorted(runs, rows, "right") - 1
        before, suffix = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint16).reshape(len(head), -1)
                          for c in ("before", "suffix"))
        before = before[:, ::-1]
        total, start, end = np.zeros((3, len(rows)), np.int32)
        for other in (runs[run] - 1, np.append(runs[1:], len(head))[run]):
            beside = np.clip(other, 0, len(head) - 1)
            left, right = _common(before[rows], before[beside]), _common(suffix[rows], suffix[beside])
            better = (beside == other) & (head[rows] == head[beside]) & (left + right > total)
            total, start, end = (np.where(better, new, old) for new, old in (
                (left + right, total), (at[rows] - left, start), (at[rows] + right, end)))
        found = total >= LEAST_WORDS
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[rows][found]), pa.array(start[found].astype(np.int32)), pa.array(end[found].astype(np.int32))],
            ["doc_id", "start", "end"])
        kept = max(runs[-1] - 1, 0)
        table, seen = table.slice(kept), runs[-1] - kept


def _extend_range(batches):
    """Matches within a range of sorted rows, and the rows at its ends, whose neighbours may be in other ranges.

    An end is all suffixes of its outermost document that stand together, and the row next to them.
    """
    first, last, open_end = None, None, True

    def watched():
        nonlocal first, last, open_end
        for batch in batches:
            if not batch.num_rows:
                continue
            for begins in (True, False) if open_end else (False,):
                kept = first if begins else last
                table = pa.Table.from_batches([*(kept.to_batches() if kept else []), batch]).combine_chunks()
                runs = _runs(table.column("head").to_numpy(), table.column("doc_id").to_numpy())
                if begins:
                    open_end = len(runs) == 1
                    first = table if open_end else table.slice(0, runs[1] + 1)
                else:
                    last = table.slice(max(runs[-1] - 1, 0))
            yield batch

    names = ["doc_id", "start", "end", "head", "at", "before", "suffix"]
    for found in _extend(watched()):
        n = found.num_rows
        yield pa.RecordBatch.from_arrays(
            [*found.columns, pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())], names)
    for end in (first, last):
        for rows in end.to_batches() if end else []:
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.nulls(rows.num_rows, pa.int32()), pa.nulls(rows.num_rows, pa.int32()),
                 *(rows.column(c) for c in names[3:])], names)


def _frequent_spans(spark: SparkSession, near: DataFrame) -> DataFrame:
    """Matches of suffixes whose beginnings are too frequent for one task."""
    order = ["head", "suffix", "before", "doc_id", "at"]
    # Written, since the ranges are found by a look at the rows before they are dealt out.
    ranges = write_table(spark, near, "frequent-suffixes").repartitionByRange(*order).sortWithinPartitions(*order)
    found = write_table(spark, ranges.mapInArrow(_extend_range, f"{_SPANS}, head bigint, at int, before binary, suffix binary"), "range-matches")
    ends = found.where("head is not null").select("doc_id", "head", "at", "before", "suffix")
    across = ends.repartition("head").sortWithinPartitions(*order).mapInArrow(_extend, _SPANS)
    return found.where("head is null").select("doc_id", "start", "end").unionByName(across)


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_repeated_words, passages) of each document that shares a passage of 50 words or more with another.

    Passages are (start, end) in words, end exclusive, joined where they touch.
    Case of A-Z doesn't matter. Null and short texts share nothing; rows with a
    null doc_id are left out. Rows that repeat a doc_id count as one document: they
    share nothing with each other, and passages may be of any of their texts.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias("text_key"), "text").where(
        "doc_id is not null and text is not null")
    suffixes = write_table(spark, _suffixes(texts), "suffixes")
    # Written, so that the joins below deal out anew and a frequent beginning can be split over tasks.
    shared = write_table(spark, suffixes.groupBy("head").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
              .where("a < b").select("head", (F.col("n") > OFTEN).alias("often")), "beginnings")

    def near(beginnings: DataFrame) -> DataFrame:
        kept = suffixes.join(beginnings.select("head"), "head").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("head", "at")).alias("suffixes"))
        return _around(texts.dropDuplicates(["doc_id", "text_key"]).join(kept, ["doc_id", "text_key"]))

    ordered = near(shared.where("not often")).repartition("head").sortWithinPartitions("head", "suffix", "before", "doc_id", "at")
    spans = ordered.mapInArrow(_extend, _SPANS)
    if not shared.where("often").isEmpty():
        spans = spans.unionByName(_frequent_spans(spark, near(shared.where("often"))))
    joined = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))), F.array().cast("array<struct<start: int, end: int>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"))))
        ).otherwise(F.concat(done, F.array(x))))
    words = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    return spans.groupBy("doc_id").agg(joined.alias("passages")).select("doc_id", words.alias("n_repeated_words"), "passages")
