"""SentencePiece encoding and decoding with a BPE model, by vectorised merge rounds.

Texts are cut where no piece of the model can cross. The distinct words of a batch lie in one flat
symbol array; every round looks up the rank of each neighbouring pair, finds
the smallest in each word, merges its places from the left and compacts the
array, until no pair of the model is left.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import slices

SPACE = "▁"
#: Parts of a text that no piece joins: cut before a run of spaces, and, if the model allows, around Latin letters.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_SPACED = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_LETTERS = re.compile(f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{SPACE}{_LATIN}]+|{SPACE}+")
_MIXED = re.compile(f"[{_LATIN}][^{SPACE}{_LATIN}]|[^{SPACE}{_LATIN}][{_LATIN}]")
#: Encoded words kept for reuse by a task.
CACHE = 300_000
_NONE = np.int64(1) << 40


class PieceModel:
    """The pieces of a SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        n = source.get_piece_size()
        pieces = [source.id_to_piece(i) for i in range(n)]
        special = [source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i)
                   for i in range(n)]
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(pieces) if source.is_byte(i)}
        ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        if len(self.byte_ids) != 256 or any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("the model must have byte fallback and no piece with a space after other characters")
        self.word = _SPACED if any(map(_MIXED.search, ids)) else _LETTERS
        # Symbols: piece ids, then single characters that pieces hold but that are no pieces.
        self.symbols = dict(ids)
        for char in sorted({c for p in ids for c in p} - ids.keys()):
            self.symbols[char] = n + len(self.symbols)
        self.size = n
        #: Symbol of each character; -1 - code point where pieces don't hold it.
        self.chars = -1 - np.arange(0x110000, dtype=np.int32)
        for p, i in self.symbols.items():
            if len(p) == 1:
                self.chars[ord(p)] = i
        self.width = np.int64(2 * n + len(self.symbols))
        score = np.array([source.get_score(i) for i in range(n)])
        rank = np.empty(n, np.int64)
        rank[np.lexsort((np.arange(n), -score))] = np.arange(n)
        pairs = [(self.symbols[p[:k]] * int(self.width) + self.symbols[p[k:]], i)
                 for p, i in ids.items() for k in range(1, len(p)) if p[:k] in self.symbols and p[k:] in self.symbols]
        pairs.sort()
        self.keys, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.ranks = rank[self.merged]
        self.bytes = [bytes([int(p[3:5], 16)]) if source.is_byte(i) else b"" if source.is_control(i)
                      else b" \xe2\x81\x87 " if source.is_unknown(i) else p.replace(SPACE, " ").encode()
                      for i, p in enumerate(pieces)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = self.keys[at] == key
        return np.where(hit, self.ranks[at], _NONE), self.merged[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit integers, all words together in rounds of merges."""
        sym = self.chars[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        at, done = np.arange(len(sym)), []
        rank, merged = np.full(len(sym), _NONE), np.zeros(len(sym), np.int64)
        fresh = np.arange(len(sym))  # places whose pair with the next symbol is to be looked up
        while len(sym):
            rank[fresh] = _NONE
            fresh = fresh[fresh + 1 < len(sym)]
            fresh = fresh[(word[fresh + 1] == word[fresh]) & (sym[fresh + 1] >= 0) & (sym[fresh] >= 0)]
            rank[fresh], merged[fresh] = self._rank(sym[fresh], sym[fresh + 1])
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(sym)))
            live = least < _NONE
            if not live.all():
                done.append((at[~live], sym[~live], word[~live]))
                sym, word, at, rank, merged, least = (x[live] for x in (sym, word, at, rank, merged, least))
                if not len(sym):
                    break
            place = self._leftmost(np.flatnonzero(rank == least), sym, word, merged, least)
            sym[place] = merged[place]
            stay = np.ones(len(sym), dtype=bool)
            stay[place + 1] = False
            new = place - np.arange(len(place))  # where the merged symbols stand after compaction
            sym, word, at, rank, merged = (x[stay] for x in (sym, word, at, rank, merged))
            fresh = np.concatenate([new, new[new > 0] - 1])
        at, sym, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(at)
        return self._with_bytes(sym[order], word[order], len(words))

    def _leftmost(self, place: np.ndarray, sym: np.ndarray, word: np.ndarray, merged: np.ndarray,
                  least: np.ndarray) -> np.ndarray:
        """The places to merge now: from the left without overlap, all of a word's at once where that is safe."""
        run = np.flatnonzero(np.diff(place, prepend=-2) != 1)
        inside = np.arange(len(place)) - np.repeat(run, np.diff(run, append=len(place)))
        place = place[inside % 2 == 0]
        owner = word[place]
        several = np.zeros(len(place), dtype=bool)
        several[1:] = owner[1:] == owner[:-1]
        if not several.any():
            return place
        # A merge may make a pair that comes before the word's other places: then only its first place is due.
        new, end = merged[place], len(sym)
        early = np.zeros(len(place), dtype=bool)
        for step, left in ((-1, True), (2, False)):
            near = place + step
            ok = (near >= 0) & (near < end)
            near = np.where(ok, near, 0)
            ok &= (word[near] == owner) & (sym[near] >= 0)
            other = sym[near]
            rank, _ = self._rank(*((other, new) if left else (new, other)))
            early |= ok & (rank < least[place])
        before = np.zeros(len(place), dtype=bool)
        before[1:] = several[1:] & (place[1:] == place[:-1] + 2)
        rank, _ = self._rank(new, new)
        early |= before & (rank < least[place])
        risky = np.isin(owner, owner[early])
        return place[~(risky & several)]

    def _with_bytes(self, sym: np.ndarray, word: np.ndarray, n: int) -> list[bytes]:
        """Ids by word; characters without a piece become their UTF-8 bytes."""
        odd = np.flatnonzero((sym < 0) | (sym >= self.size))
        if len(odd):
            spelt = [[self.byte_ids[b] for b in self._char(int(s)).encode("utf-8", "surrogatepass")] for s in sym[odd]]
            times = np.ones(len(sym), np.int64)
            times[odd] = [len(x) for x in spelt]
            begin = np.cumsum(times) - times
            sym, word = np.repeat(sym, times), np.repeat(word, times)
            for at, ids in zip(begin[odd], spelt):
                sym[at:at + len(ids)] = ids
        ids = sym.astype(np.int32).tobytes()
        ends = (4 * np.searchsorted(word, np.arange(n + 1))).tolist()
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def _char(self, symbol: int) -> str:
        return chr(-1 - symbol) if symbol < 0 else next(p for p, i in self.symbols.items() if i == symbol)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


class PieceEncoder:
    """Encodes texts, remembering words."""

    def __init__(self, model: PieceModel):
        self.model, self.known = model, {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        find = self.model.word.findall
        words = [find((SPACE + t).replace(" ", SPACE)) if t else [] for t in texts]
        used = set().union(*words)
        new = [w for w in used if w not in self.known]
        if len(self.known) + len(new) > CACHE:
            self.known, new = {}, list(used)
        if new:
            self.known.update(zip(new, self.model.encode_words(new)))
        get = self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, w)), np.int32) for w in words]


def read_model(path: str | None, name: str) -> bytes:
    """A tokenizer file, read on the driver; by default ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _nested(ids: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, ids) of each document: the ids of its whole text, without begin or end ids.

    A null or empty text has no ids. Rows are independent, so repeated and null
    doc_ids keep their rows.
    """
    model = PieceModel(read_model(model_path, "piece_bpe_32k.model"))  # built once, sent to the tasks

    def run(batches):
        encoder = PieceEncoder(model)
        for batch, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _nested(encoder.encode(texts.to_pylist()))],
                                             ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded text beside the ids. Null ids give an empty text."""
    decode = PieceModel(read_model(model_path, "piece_bpe_32k.model")).decode

    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
            texts = pa.array([decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
