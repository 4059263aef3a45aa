"""N-gram join, source divergence and token alignment against plain versions of what they compute.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from adpulse.llm import source_divergence, token_alignment
from adpulse.llm.token_alignment import align_tokens, group_ends
from adpulse.llm.token_files import ByteTokenizer

# The columns after source are names that the operators use themselves.
DOCS = "doc_id bigint, text string, lang string, source string, part int, unit int, row int, key int, n int"
WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple nutmeg oak pine".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


def with_new_words(text: str, at) -> str:
    words = text.split()
    for k in at:
        words[k] = f"new{k}"
    return " ".join(words)


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 3, 4, 5) for r in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 200)
    near = [(100 + k, with_new_words(base, random.Random(k).sample(range(200), k % 6)), "en", "copies") for k in range(40)]
    odd = [(1, None, "en", None), (2, "", None, "b"), (3, " \t\n", "de", "b"), (4, "one", "en", "b"), (5, "ONE", "en", "b"),
           (6, "one two", "en", ""), (7, "🙂 é ñ ▁ \x00 � Straße 語", "de", "b"), (8, "x" * 5000, "de", "c"), (9, prose(2, 4000), "en", "a"),
           (10, prose(2, 4000) + " end", "en", "a"), (11, "a <|endoftext|> b", "en", "a"), (None, "one two", "en", "a"), (4, "one", "en", "b")]
    return [*near, *odd, *((200 + k, prose(k, 30 + k), "de" if k % 3 else "en", f"s{k % 4}") for k in range(30))]


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def grouped(rows, size: int, percent: int) -> list[tuple]:
    own = [(r[0], shingles(r[1], size)) for r in rows if r[0] is not None]
    group = {i: i for i, _ in own}
    links = [(i, j) for i, x in own for j, y in own if x and y and 100 * len(x & y) >= percent * len(x | y)]
    before = None
    while before != group:
        before = dict(group)
        for i, j in links:
            group[i] = min(group[i], group[j])
    return sorted((i, len(x), group[i]) for i, x in own)


def divergence(rows, top: int) -> list[tuple]:
    count, docs = defaultdict(Counter), defaultdict(Counter)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for _, text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        count[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(n):
            whole = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // whole for t in kept}

        own = {s: shares(n) for (x, s), n in count.items() if x == lang}
        total = shares(sum((n for (x, _), n in count.items() if x == lang), Counter()))
        for s, p in own.items():
            pairs = sorted((-sum((p[t] - q[t])**2 // q[t] for t in kept), o.encode()) for o, q in own.items() if o != s)
            terms = sorted((-((p[t] - total[t])**2 // total[t]), t.encode()) for t in kept if count[lang, s][t] and p[t] > total[t])
            out += [(lang, s, part, item.decode(), -v, k) for part, found in (("pair", pairs), ("term", terms[:top]))
                    for k, (v, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [200, 3])
def test_source_divergence_matches_plain_sums(spark, rows, monkeypatch, top):
    monkeypatch.setattr(source_divergence, "HELD", 50)  # tasks pass counts on in several parts
    found = source_divergence.source_divergence(spark, table(spark, rows), top=top).collect()
    assert sorted(tuple(r) for r in found) == divergence(rows, top)


def test_shares_are_exact_for_large_counts():
    count, total = np.array([1, 7, 10**13 - 1, 10**13]), np.full(4, 10**13)
    assert source_divergence.share(count, total).tolist() == [1 + 10**9 * int(c) // 10**13 for c in count]


def aligned(rows) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    bytewise = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bytewise.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    with open(f"{folder}/byte_bpe_50k.json", "rb") as file:
        spelt = ByteTokenizer(file.read()).tokens
    shown = token_alignment.piece_bytes(pieces)
    out, count = [], Counter()
    for doc_id, text, *_ in rows:
        a, b = (bytewise.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        whole = f" {text}".encode()
        if b"".join(spelt[i] for i in a) != whole or b"".join(shown[i] for i in b) != whole:
            a, b = [], []
        ends = [{sum(len(t[i]) for i in ids[:k + 1]): k + 1 for k in range(len(ids))} for ids, t in ((a[:300], spelt), (b[:300], shown))]
        if max(len(a), len(b)) > 300:
            continue
        groups, i, j = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append((a[i:ends[0][end]], b[j:ends[1][end]]))
            i, j = ends[0][end], ends[1][end]
        count.update((x[-1], y[-1]) for x, y in groups)
        out.append((doc_id, len(a), len(b), groups))
    most = {y: max(n for (_, z), n in count.items() if z == y) for _, y in count}
    digest = lambda groups: hashlib.sha256(";".join("|".join(",".join(map(str, s)) for s in g) for g in groups).encode()).hexdigest() if groups else ""
    return [(i, na, nb, len(g), len(g), sum(count[x[-1], y[-1]] == most[y[-1]] for x, y in g), sum(count[x[-1], y[-1]] for x, y in g), digest(g))
            for i, na, nb, g in out]


@pytest.mark.parametrize("common", [20_000, 40, 1])
def test_alignment_matches_cuts_at_common_ends(spark, rows, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON", common)  # the fewer, the more pairs are joined
    short = [r for r in rows if len(r[1] or "") < 700]
    want = aligned(short)
    assert len(want) == len(short) and sum(w[1] == 0 for w in want) >= 3
    assert sorted(map(str, (tuple(r) for r in align_tokens(spark, table(spark, short)).collect()))) == sorted(map(str, want))


def test_pointer_doubling_labels_long_groups():
    # Tokens that interleave for long: only the last ones end together.
    a, b = np.append(np.arange(2, 2001, 2), 2003), np.append(np.arange(3, 2002, 2), 2003)
    assert (group_ends(a, b) == 0).all()
    assert group_ends(np.array([1, 3, 4]), np.array([3, 4])).tolist() == [0, 0, 1, 0, 1]


def test_long_white_space_is_encoded_as_the_library_does():
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        own = ByteTokenizer(file.read())
    for text in (" " * 1_000_000, "\n" * 1_000_000, "a" + " \n" * 300_000 + "<|endoftext|> b"):
        assert own.encode([text])[0] == library.encode(text, add_special_tokens=False).ids
