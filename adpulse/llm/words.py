"""Vectorised words and shingles of Arrow text batches.

A block of texts is handled as one byte array: words are found with a table of
separator bytes and hashed to 64 bits, and shingles are built from the word
hashes, all with numpy and without a Python loop over words. Letters A-Z are
folded to lower case unless asked otherwise. A null text is an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal inputs stay equal, close inputs spread out."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _GOLDEN + np.uint64(seed)) | np.uint64(1)


#: Separators: ASCII white space only, or everything in ASCII that is no letter or digit.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], dtype=np.uint8)
_SPAN = 64
_BYTE_CODES = constants(_SPAN * 256, 11)
_FAR = constants(1, 13)[0]
_PLACES = constants(64, 17)


def give_back_memory() -> None:
    """Return freed memory to the system, as far as the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text (one row at least).

    Workers live on after a task, so the memory that it and earlier ones no longer use is given back.
    """
    give_back_memory()
    for batch in batches:
        texts = batch.column(column).cast(pa.string()).fill_null("")
        ends = np.cumsum(_lengths(texts))
        at = 0
        while at < batch.num_rows:
            floor = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, floor + limit, side="right")))
            yield batch.slice(at, to - at), texts.slice(at, to - at)
            at = to
        batch = texts = None
    give_back_memory()


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def _lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(_offsets(texts)) if len(texts) else np.zeros(0, np.int64)


class WordBlock:
    """Words of some texts. ``first[i]:first[i + 1]`` are the words of text i."""

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACES, fold: bool = True):
        offsets = _offsets(texts)
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
        self.data, self.offsets = data, offsets - offsets[0]
        self.separator = separators[data]
        before = np.ones(len(data), dtype=bool)
        before[1:] = self.separator[:-1]
        inner = self.offsets[:-1]
        before[inner[inner < len(data)]] = True
        self.starts = np.flatnonzero(before & ~self.separator)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = self._hash(fold)

    def _hash(self, fold: bool) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        origin = self.starts[0]
        part = _LOWER[self.data[origin:]] if fold else self.data[origin:]
        reach = np.diff(self.starts, append=len(self.data))
        place = np.arange(len(part)) - np.repeat(self.starts - origin, reach)
        code = _BYTE_CODES[(place % _SPAN) * 256 + part]
        far = place >= _SPAN
        if far.any():
            code[far] *= np.power(_FAR, (place[far] // _SPAN).astype(np.uint64))
        code[self.separator[origin:]] = 0
        return mix(np.add.reduceat(code, self.starts - origin))

    def windows(self, size: int) -> np.ndarray:
        """For each word, a hash of it and the next ``size - 1`` words, as far as its text goes."""
        ends = np.repeat(self.first[1:], np.diff(self.first))
        index, out = np.arange(len(self.hashes)), np.zeros(len(self.hashes), np.uint64)
        for k in range(size):
            inside = index + k < ends
            out[inside] += self.hashes[index[inside] + k] * _PLACES[k]
        return mix(out)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Shingle hashes, and where each text's begin. A text with fewer words has one, its whole sequence."""
        counts = np.diff(self.first)
        ends, begins = np.repeat(self.first[1:], counts), np.repeat(self.first[:-1], counts)
        index = np.arange(len(self.hashes))
        whole = (index + size <= ends) | (index == begins)
        first = np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(counts - size + 1, 1), 0))])
        return self.windows(size)[whole], first
