"""Token ids of a collection as compressed binary files, and their reader.

Ids are coded with one canonical length-limited Huffman code, built from the
counts of all ids. Files are Parquet tables of independent blocks: each block
holds some consecutive documents in ascending doc_id order, their coded ids, and
the bit offset of every 512th id, so a reader can decode any part of any block
with one table and without what comes before it.

Layout below the target folder: ``blocks`` with part and block (their order is
the order of the documents), doc_ids, n_tokens and firsts (ids of the part before
each document), offsets (bits) and payload; and ``code`` with id and length, from
which the canonical code follows.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import write_table
from adpulse.llm.pieces import read_model
from adpulse.llm.words import slices

#: Ids between two bit offsets, and the longest code word.
STEP, LONGEST = 512, 20
BLOCK_BYTES = 1 << 20
#: How byte-level BPE parts a text before it merges.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length in one text is left to the slower library.
LONG_BLANK = 100_000
_BLANK = re.compile(rf"\s{{{LONG_BLANK}}}")

_PACKED = "doc_id bigint, n_tokens bigint, ids binary"
_BLOCKS = ("part int, block int, doc_ids array<bigint>, n_tokens array<bigint>, firsts array<bigint>, "
           "offsets array<bigint>, payload binary")


def _vocabulary(tokenizer: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """Bytes and id of each entry of a byte-level BPE tokenizer file, and name and id of each added token."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    model = json.loads(tokenizer)
    added = {t["content"]: t["id"] for t in model["added_tokens"]}
    if any(t.get(flag) for t in model["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")
    vocab = model["model"]["vocab"]
    return {bytes(map(byte.__getitem__, piece)): i for piece, i in vocab.items() if i not in added.values()}, added


class ByteTokenizer:
    """Encodes texts by a byte-level BPE tokenizer file.

    With ``named``, the name of an added token in a text gets that token's id; else it is ordinary text.
    """

    def __init__(self, tokenizer: bytes, named: bool = True):
        import tiktoken

        ranks, added = _vocabulary(tokenizer)
        # The same vocabulary and merges in a faster library; ids follow the order of the merges.
        fast = tiktoken.Encoding("ids", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self._fast = (lambda text: fast.encode(text, allowed_special="all")) if named else fast.encode_ordinary
        self._file, self._named, self._slow = tokenizer, named, None
        entries = {**{i: piece for piece, i in ranks.items()}, **{i: name.encode() for name, i in added.items()}}
        #: Bytes of each id.
        self.tokens = [entries.get(i, b"") for i in range(max(entries) + 1)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._blank(t) if len(t) >= LONG_BLANK and _BLANK.search(t) else self._fast(t) for t in texts]

    def _blank(self, text: str) -> list[int]:
        """Ids of a text with more white space in a row than the fast library can hold."""
        if self._slow is None:
            from tokenizers import Tokenizer

            self._slow = Tokenizer.from_str(self._file.decode())
            self._slow.encode_special_tokens = not self._named
        return self._slow.encode(text, add_special_tokens=False).ids


def encode_ids(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 0) -> DataFrame:
    """(doc_id, n_tokens, ids) with 32-bit little-endian ids, ``end_id`` last.

    The name of an added token in a text gets that token's id. A null text is empty.
    """
    file = read_model(tokenizer_path, "byte_bpe_50k.json")

    def run(batches):
        tokenizer = ByteTokenizer(file)
        for batch, texts in slices(batches):
            ids = [np.array(found + [end_id], np.uint32).tobytes() for found in tokenizer.encode(texts.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, _PACKED)


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Best code lengths of at most ``longest`` bits for symbols with these counts (package-merge)."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} ids don't fit codes of {longest} bits")
    if n == 1:
        return np.ones(1, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves, packages, is_leaf = counts[order].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(longest):
        both = np.concatenate([leaves, packages])
        by = np.argsort(both, kind="stable")
        is_leaf.append(by < n)
        both = both[by]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(is_leaf):
        singles = int(level[:take].sum())
        lengths[:singles] += 1
        take = 2 * (take - singles)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """A canonical code: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.longest = int(lengths[-1])
        room = np.int64(1) << (self.longest - lengths)
        starts = np.cumsum(room) - room
        self.words, self.lengths = (np.zeros(int(ids.max()) + 1, np.int64) for _ in range(2))
        self.words[ids], self.lengths[ids] = starts >> (self.longest - lengths), lengths
        # By the next bits: id and code length.
        self.table = np.zeros(1 << self.longest, np.uint32)
        self.table[: int(room.sum())] = np.repeat(ids * 32 + lengths, room)

    def encode(self, ids: np.ndarray, first: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Bits of some documents (each from a whole byte), byte where each begins, and bit of each id."""
        lengths = self.lengths[ids]
        total = np.concatenate([[0], np.cumsum(lengths)])
        whole = -(-np.diff(total[first]) // 8)
        begin = np.concatenate([[0], np.cumsum(whole)])
        bit = total[:-1] + np.repeat(8 * begin[:-1] - total[first[:-1]], np.diff(first))
        at, value = bit >> 3, self.words[ids] << (32 - lengths - (bit & 7))
        out = np.zeros(begin[-1] + 4)
        for k in range(4):
            out += np.bincount(at + k, (value >> (24 - 8 * k)) & 255, len(out))
        return out[: begin[-1]].astype(np.uint8).tobytes(), begin, bit

    def decode(self, payload: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of all runs, run i having ``counts[i]`` ids from bit ``offsets[i]``; runs are read side by side."""
        data = np.frombuffer(payload + bytes(4), np.uint8).astype(np.uint32)
        ahead = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        out = np.empty(int(counts.sum()), np.uint32)
        to, order = np.cumsum(counts) - counts, np.argsort(-counts, kind="stable")
        to, bit, left = to[order], offsets[order].astype(np.uint32), counts[order]
        for k in range(int(left[0]) if len(left) else 0):
            live = int(np.searchsorted(-left, -k, side="left"))
            now = bit[:live]
            entry = self.table[(ahead[now >> 3] << (now & 7)) >> (32 - self.longest)]
            out[to[:live] + k] = entry >> 5
            now += entry & 31
        return out


def _runs(n_tokens: np.ndarray) -> np.ndarray:
    """Ids in each run between two offsets, documents one after another."""
    runs = -(-n_tokens // STEP)
    counts = np.full(int(runs.sum()), STEP)
    counts[np.cumsum(runs) - 1] = n_tokens - (runs - 1) * STEP
    return counts


def _flat(column: pa.Array) -> np.ndarray:
    """The ids of all rows, one after another."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(np.uint32) if len(column) else np.zeros(0, np.uint32)


def _bins(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        part = np.bincount(_flat(batch.column("ids")), minlength=len(total))
        part[: len(total)] += total
        total = part
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def write_token_files(spark: SparkSession, encoded: DataFrame, folder: str) -> None:
    """Write (doc_id, n_tokens, ids) to ``folder`` in ascending doc_id order.

    Every document needs one id at least. Repeated doc_ids keep all their rows;
    rows with a null doc_id come first. An empty table gives empty files.
    """
    encoded = write_table(spark, encoded, "token-ids")
    counts = encoded.select("ids").mapInArrow(_bins, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    found = counts.orderBy("id").toPandas()  # as many rows as the vocabulary at most
    ids = found["id"].to_numpy(np.int64)
    lengths = code_lengths(found["n"].to_numpy(np.int64)) if len(ids) else ids
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id bigint, length bigint").write.parquet(f"{folder}/code")

    # Documents are dealt into ranges of doc_id of about equal numbers.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = encoded.where("doc_id is not null").agg(
        F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))

    def code(batches):
        book = Code(ids, lengths) if len(ids) else None  # without ids there is nothing to code
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                first = np.concatenate([[0], np.cumsum(part.column("n_tokens").to_numpy())])
                payload, begin, bit = book.encode(_flat(part.column("ids")), first)
                offsets = [bit[a:b:STEP] - 8 * s for a, b, s in zip(first[:-1], first[1:], begin)]
                own = part.column("doc_id")
                place = np.searchsorted(bounds, own.fill_null(-2**63).to_numpy(), "right").astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place), own, part.column("n_tokens"),
                     pa.array([payload[a:b] for a, b in zip(begin[:-1], begin[1:])], pa.binary()),
                     pa.array(offsets, pa.list_(pa.int64()))], ["part", "doc_id", "n_tokens", "payload", "offsets"])

    def pack(batches):
        part, block, first, rows, size = TaskContext.get().partitionId(), 0, 0, [], 0

        def flush():
            begin = np.cumsum([0, *(len(r[2]) for r in rows)])
            n = np.array([r[1] for r in rows], np.int64)
            offsets = np.concatenate([np.array(r[3]) + 8 * b for r, b in zip(rows, begin)])
            return pa.RecordBatch.from_pylist(
                [{"part": part, "block": block, "doc_ids": [r[0] for r in rows], "n_tokens": n.tolist(),
                  "firsts": (first + np.cumsum(n) - n).tolist(), "offsets": offsets.tolist(),
                  "payload": b"".join(r[2] for r in rows)}],
                pa.schema([("part", pa.int32()), ("block", pa.int32()), *((c, pa.list_(pa.int64())) for c in (
                    "doc_ids", "n_tokens", "firsts", "offsets")), ("payload", pa.binary())]))

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "payload", "offsets"))):
                rows.append(row)
                size += len(row[2])
                if size >= BLOCK_BYTES:
                    yield flush()
                    block, first, rows, size = block + 1, first + sum(r[1] for r in rows), [], 0
        if rows:
            yield flush()

    coded = encoded.mapInArrow(code, "part int, doc_id bigint, n_tokens bigint, payload binary, offsets array<bigint>")
    (coded.repartitionById(len(bounds) + 1, "part").sortWithinPartitions("doc_id")
     .mapInArrow(pack, _BLOCKS).write.parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document; start counts the ids of all documents before it."""
    code = spark.read.parquet(f"{folder}/code").toPandas()
    ids, lengths = (code[c].to_numpy(np.int64) for c in ("id", "length"))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n"))
    before, total = {}, 0
    for row in sizes.orderBy("part").collect():  # one row for each written part
        before[row.part], total = total, total + row.n

    def run(batches):
        book = Code(ids, lengths) if len(ids) else None  # without ids there is nothing to code
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda c: batch.column(c)[row].values
                n = get("n_tokens").to_numpy()
                data = book.decode(batch.column("payload")[row].as_py(), get("offsets").to_numpy(), _runs(n)).tobytes()
                ends = (4 * np.concatenate([[0], np.cumsum(n)])).tolist()
                yield pa.RecordBatch.from_arrays(
                    [get("doc_ids"), pa.array(get("firsts").to_numpy() + before[batch.column("part")[row].as_py()]),
                     pa.array(n), pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")

