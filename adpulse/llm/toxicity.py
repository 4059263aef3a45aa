"""Toxicity by a weighted finite-state pattern grammar.

Three small transducers, for negation, reported speech and targets, each read
the word classes of a clause and mark the insults, slights and threats that
they cover. Composed, they are one transducer that names each match by what
its clause does with it, such as a targeted insult or a negated threat. A
document is scored from the weights of these matches, not from isolated words.

Closed word classes are listed below. Insults, and the weight of each kind of
match, are learned from labelled texts.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import write_table
from adpulse.llm.words import slices

#: Distinct toxic texts that a grammar is fitted on, about.
TOXIC_TEXTS = 1500
#: Start of a word that may stand for all words that begin with it.
STEMS = (4, 5, 6, 7)
#: Other texts in the sample for each toxic one: they show which words toxic texts merely share.
OTHERS = 3
#: An insult is seen after at least so many different words in toxic texts, and after one for each hundred of
#: them; and so many times as often, for their number, as in other texts.
LEAST_SEEN, LEAST_LIFT = 5, 15.0
#: Words that are less clearly toxic than this, by the same measure, are slights, which count for less.
SURE = 300.0
CACHE = 300_000

TARGETS = frozenset("you your yours yourself they them he she du dich dir ihr euch sie tu te toi vous ton tú ti usted ustedes vosotros".split())
THREATS = frozenset("kill hurt destroy burn shoot stab beat hunt crush töten umbringen verletzen vernichten tuer frapper brûler détruire matar golpear quemar destruir".split())
NEGATIONS = frozenset("not never no nobody isn't aren't don't nicht kein keine niemals pas jamais aucun nunca jamás".split())
REPORTS = frozenset("said says told called quoted wrote claimed sagte nannte schrieb dit disait appelé dijo llamó escribió".split())
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, SLIGHT = range(7)

#: Words that can make a match, and what a clause does with them. A match is written as the sum of its
#: word class and one of the marks; the first transducer to mark it decides.
HITS = (INSULT, SLIGHT, THREAT)
PLAIN, AIMED, REPORTED, NEGATED = range(0, 28, 7)
KINDS = tuple(hit + mark for mark in (PLAIN, AIMED, REPORTED, NEGATED) for hit in HITS)
#: Weights before any label is seen, in the same order, and that of no match.
PRIOR, BIAS = np.array([3.0, 1.0, 0.0, 4.0, 1.5, 4.0, 1.0, 0.5, 0.5, 1.0, 0.5, 0.5]), -3.0
#: How firmly weights are held near those.
RIDGE = 0.1
#: Matches of one kind beyond so many add nothing.
MOST = 3
#: Words after a negation that it still covers.
NEGATION_REACH = 3

_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")


class Transducer(NamedTuple):
    """Rewrites symbols one by one. A path counts only if it ends in a final state."""

    starts: tuple[int, ...]
    finals: frozenset[int]
    #: (state, symbol read) to (next state, symbol written)
    arcs: dict[tuple[int, int], tuple[int, int]]

    def then(self, other: Transducer) -> Transducer:
        """The composition: what this one writes is read by ``other``."""
        starts = list(product(self.starts, other.starts))
        number = {pair: i for i, pair in enumerate(starts)}
        symbols, waiting, arcs = {symbol for _, symbol in self.arcs}, list(starts), {}
        while waiting:
            pair = waiting.pop()
            for symbol in symbols:
                mine = self.arcs.get((pair[0], symbol))
                theirs = other.arcs.get((pair[1], mine[1])) if mine else None
                if theirs:
                    after = (mine[0], theirs[0])
                    if after not in number:
                        number[after] = len(number)
                        waiting.append(after)
                    arcs[number[pair], symbol] = number[after], theirs[1]
        finals = frozenset(i for (a, b), i in number.items() if a in self.finals and b in other.finals)
        return Transducer(tuple(range(len(starts))), finals, arcs)

    def write(self, symbols: list[int]) -> list[int]:
        """What the first path that counts writes."""
        for state in self.starts:
            written = []
            for symbol in symbols:
                state, out = self.arcs.get((state, symbol), (None, None))
                if state is None:
                    break
                written.append(out)
            if state in self.finals:
                return written
        return []


def marker(cue: int, mark: int, moves: list[tuple[int | None, int, bool]], starts=(0,), finals=None) -> Transducer:
    """A transducer that marks matches. ``moves`` gives for each state where a word of class ``cue`` leads (None:
    nowhere), where any other word leads, and whether matches are marked there."""
    arcs = {}
    for state, (on_cue, otherwise, marks) in enumerate(moves):
        for symbol in range(NEGATED + 7):
            after = on_cue if symbol == cue else otherwise
            if after is not None:
                arcs[state, symbol] = after, symbol + mark if marks and symbol in HITS else symbol
    return Transducer(starts, frozenset(range(len(moves)) if finals is None else finals), arcs)


#: States count the words that the last negation still covers.
_NEGATION = marker(NEGATION, NEGATED, [(NEGATION_REACH, max(left - 1, 0), left > 0) for left in range(NEGATION_REACH + 1)])
#: Speech is reported from a word such as "said" to the end of the clause.
_REPORT = marker(REPORT, REPORTED, [(1, 0, False), (1, 1, True)])
#: A target counts wherever it stands in the clause: one path has none, the other marks matches and must meet one.
_TARGET = marker(TARGET, AIMED, [(None, 0, False), (2, 1, True), (2, 2, True)], starts=(0, 1), finals=(0, 2))
CLAUSE = _NEGATION.then(_REPORT).then(_TARGET)


class Grammar:
    """Learned insults and slights (words, and stems ending in *), and clause weights."""

    def __init__(self, insults: dict[str, int], weights: np.ndarray = PRIOR, bias: float = BIAS):
        self.insults, self.weights, self.bias = insults, weights, bias

    def word_class(self, word: str) -> int:
        found = {self.insults.get(w) for w in (word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n))} - {None}
        if found:
            return min(found)
        for words, kind in ((NEGATIONS, NEGATION), (TARGETS, TARGET), (REPORTS, REPORT), (THREATS, THREAT)):
            if word in words:
                return kind
        return OTHER

    def matches(self, texts: list[str], known: dict[str, int]) -> np.ndarray:
        """How many matches of each kind each text has. ``known`` remembers word classes."""
        out, column = np.zeros((len(texts), len(KINDS))), {kind: i for i, kind in enumerate(KINDS)}
        hits = set(HITS)
        for row, text in enumerate(texts):
            tokens = _TOKEN.findall(text.lower())
            if len(known) > CACHE:
                known.clear()
            known.update((t, -1 if t in ".!?;\n" else self.word_class(t)) for t in set(tokens) if t not in known)
            classes = [known[t] for t in tokens]
            if not hits.isdisjoint(classes):
                ends = [i for i, c in enumerate(classes) if c < 0] + [len(classes)]
                begin = 0
                for end in ends:
                    clause = classes[begin:end]
                    if not hits.isdisjoint(clause):
                        for symbol in CLAUSE.write(clause):
                            if symbol in column:
                                out[row, column[symbol]] += 1
                    begin = end + 1
        return out

    def score(self, matches: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.minimum(matches, MOST) @ self.weights + self.bias)))

    def fit(self, matches: np.ndarray, toxic: np.ndarray) -> Grammar:
        """Weights by logistic regression, held near the prior ones."""
        x = np.column_stack([np.minimum(matches, MOST), np.ones(len(toxic))])
        prior = np.append(PRIOR, BIAS)
        w = prior.copy()
        for _ in range(25):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(len(w))
            w = w - np.linalg.solve(hessian, x.T @ (p - toxic) + RIDGE * (w - prior))
        return Grammar(self.insults, w[:-1], float(w[-1]))


def labelled_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_TEXTS) -> DataFrame:
    """(text, toxic) of a sample of documents with a label, bounded like the one that ``fit_grammar`` takes.

    It is chosen from ids and hashes, so only the texts in it are moved.
    """
    hashes = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash"))
    known = write_table(spark, hashes.join(labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id"), "labelled-ids")
    counts = {row["toxic"]: row["n"] for row in known.groupBy("toxic").agg(F.count_distinct("hash").alias("n")).collect()}
    share = F.create_map(*(F.lit(x) for toxic, n in counts.items() for x in (
        toxic, int((toxic_texts if toxic == 1 else OTHERS * toxic_texts) / n * 2**20) + 1))) if counts else F.lit(None)
    chosen = known.where(F.pmod("hash", F.lit(2**20)) < (share[F.col("toxic")] if counts else F.lit(0)))
    chosen = write_table(spark, chosen.groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id")), "sampled-ids")
    found = docs.join(F.broadcast(chosen), "doc_id").where(F.xxhash64("text") == F.col("hash"))  # as few rows as the sample has texts
    return write_table(spark, found.select("text", "toxic"), "sampled-texts")


def fit_grammar(labelled: DataFrame, toxic_texts: int = TOXIC_TEXTS) -> Grammar:
    """Learn from (text, toxic 0 or 1); rows with a null in either are left out.

    The sample is chosen by a hash of the text and holds each text once. A word
    counts once for each word it follows, so near copies don't make their own
    words insults. Without labels of both kinds the grammar knows threats only.
    """
    known = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    # Distinct texts, since copies add nothing to the sample.
    counts = {row["toxic"]: row["n"] for row in known.groupBy("toxic").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not (counts.get(0) and counts.get(1)):
        return Grammar({})
    share = F.when(F.col("toxic") == 1, int(toxic_texts / counts[1] * 2**20) + 1).otherwise(
        int(OTHERS * toxic_texts / counts[0] * 2**20) + 1)
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(2**20)) < share).distinct().cache()
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    seen = (sample.select("toxic", words.alias("w"))
            .select("toxic", F.explode(F.arrays_zip("w", F.concat(F.array(F.lit("")), "w").alias("before"))).alias("p"))
            .select("toxic", F.col("p.w").alias("word"), F.col("p.before").alias("before")).where("word is not null").distinct())
    stems = F.array("word", *(F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS))
    evidence = (seen.select("toxic", "before", F.explode(stems).alias("stem")).where("stem is not null")
                .groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    others = sizes.get(0, 0) / max(sizes.get(1, 0), 1)
    rows = evidence.where((F.col("t") >= max(LEAST_SEEN, sizes.get(1, 0) / 100))
                          & (F.col("t") * others >= LEAST_LIFT * F.col("c"))).collect()  # words of a bounded sample
    grammar = Grammar({r.stem: SLIGHT if r.c * SURE > r.t * others else INSULT for r in rows})
    texts = sample.toPandas()
    sample.unpersist()
    return grammar.fit(grammar.matches(texts["text"].tolist(), {}), texts["toxic"].to_numpy(float))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """(doc_id, score, n_matches) of each row, repeated ones and those with a null doc_id too.

    A null text is an empty one, which matches nothing.
    """
    def run(batches):
        known: dict[str, int] = {}
        for batch, texts in slices(batches):
            found = grammar.matches(texts.to_pylist(), known)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(grammar.score(found)), pa.array(found.sum(1).astype(np.int64))],
                ["doc_id", "score", "n_matches"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, score double, n_matches bigint")
