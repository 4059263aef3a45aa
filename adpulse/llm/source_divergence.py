"""How far the word use of each source departs from its language and from the other sources.

Term counts are held as a term-major index: each kept term with the sources that
use it. A source's distance to all others is one row of a sparse matrix product,
in Gustavson's order: the source scatters its terms through the index into a dense
accumulator with a place for each peer, so no pair of postings is ever a row.
A term that a source never uses still has a small share, so the sums start from
what two sources without any term would give and are corrected for each term used.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.components import write_table
from adpulse.llm.words import slices

#: A term is kept if so many documents of its language have it.
LEAST_DOCS = 3
#: Terms listed for each source.
TOP_TERMS = 200
#: Shares are whole numbers of this part of all occurrences.
SCALE_STEPS = 3  # thousands: 1,000,000,000
#: Different terms that a task counts before it passes them on.
HELD = 500_000

_TERM = re.compile(rb"[a-z\x80-\xff]+")
_FOUND = "lang string, source string, item string, value bigint"


def _counted(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) as each task counted them."""
    names = ["lang", "source", "term", "n", "docs"]

    def flush(counts: dict) -> pa.RecordBatch:
        groups = [(group, len(n)) for group, (n, _) in counts.items()]
        size = np.array([k for _, k in groups])
        where = pa.array(np.repeat(np.arange(len(groups)), size))
        terms = [t for n, _ in counts.values() for t in n]
        return pa.RecordBatch.from_arrays(
            [pa.array([g[0] for g, _ in groups], pa.string()).take(where), pa.array([g[1] for g, _ in groups], pa.string()).take(where),
             pa.array(terms, pa.binary()).cast(pa.string()), pa.array([c for n, _ in counts.values() for c in n.values()], pa.int64()),
             pa.array([d[t] for n, d in counts.values() for t in n], pa.int64())], names)

    def run(batches):
        counts = {}
        for batch, texts in slices(batches):
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                                          texts.cast(pa.binary()).to_pylist()):
                terms = _TERM.findall(text.lower())  # of bytes: A-Z only
                n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in counts.values()) > HELD:
                yield flush(counts)
                counts = {}
        if counts:
            yield flush(counts)

    return docs.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(1,000,000,000 x count / total), without overflow; count <= total."""
    out, rest = np.zeros_like(count), count
    for _ in range(SCALE_STEPS):
        whole, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + whole
    return out + 1


def departure(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Peers:
    """The sources of one language, and their distances as far as terms were scattered."""

    def __init__(self, totals: np.ndarray, terms: int):
        self.size = totals + terms
        self.whole = totals.sum() + terms
        self.unused = share(np.ones_like(totals), self.size)
        self.base = departure(self.unused[:, None], self.unused[None, :])
        self.sums = np.zeros_like(self.base)

    def scatter(self, begin: np.ndarray, group: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Add terms, the postings of term i being ``begin[i]:begin[i + 1]``; returns the share of each posting."""
        p, unused, base = share(count + 1, self.size[group]), self.unused, self.base
        n = np.diff(begin)
        self.sums += len(n) * base
        first, length = np.repeat(begin[:-1], n), np.repeat(n, n)
        for own in range(len(unused)):
            at = np.flatnonzero(group == own)
            if not len(at):
                continue
            # Few shares are different, so what one source's use changes is added up by share.
            value, times = np.unique(p[at], return_counts=True)
            self.sums[own] += times @ (departure(value[:, None], unused[None, :]) - base[own])
            self.sums[:, own] += times @ (departure(unused[None, :], value[:, None]) - base[:, own])
            # Terms that a peer uses as well: one row of the product.
            far = length[at]
            to = np.arange(far.sum()) + np.repeat(first[at] - np.cumsum(far) + far, far)
            peer, mine, theirs = group[to], np.repeat(p[at], far), p[to]
            np.add.at(self.sums[own], peer, departure(mine, theirs) - departure(mine, unused[peer])
                      - departure(unused[own], theirs) + base[own, peer])
        return p


def _compared(index: DataFrame, groups: dict[str, tuple[list[str], np.ndarray, int]], top: int) -> DataFrame:
    """Distances to peers as far as each task knows them, and terms (item) that may be among a source's ``top``.

    Rows of peers have a null term.
    """
    names = ["lang", "source", "peer", "item", "value"]

    def run(batches):
        peers = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                part = batch.filter(pa.compute.equal(langs.indices, code))
                sources, totals, terms = groups[lang]
                if lang not in peers:
                    peers[lang] = Peers(totals, terms)
                own, uses = peers[lang], part.column("uses")
                flat = uses.flatten()
                names_used = flat.field("source").dictionary_encode()
                place = np.array([sources.index(s) for s in names_used.dictionary.to_pylist()], np.int64)
                group, count = place[names_used.indices.to_numpy()], flat.field("n").to_numpy()
                begin = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(uses).to_numpy())])
                p = own.scatter(begin, group, count)
                term = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
                q = share(np.add.reduceat(count, begin[:-1]) + 1, np.full(len(begin) - 1, own.whole))[term]
                value = departure(p, q)
                over = np.flatnonzero(p > q)
                over = over[np.lexsort((-value[over], group[over]))]
                first = np.searchsorted(group[over], np.arange(len(sources)))
                last = np.minimum(first + top, np.append(first[1:], len(over))) - 1
                over = over[value[over] >= value[over][last[group[over]]]]  # ties with the last one stay
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(over), pa.string()), pa.array(sources, pa.string()).take(pa.array(group[over])),
                     pa.nulls(len(over), pa.string()), part.column("term").take(pa.array(term[over])), pa.array(value[over])], names)
        for lang, own in peers.items():
            sources = pa.array(groups[lang][0], pa.string())
            a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), sources.take(pa.array(a)), sources.take(pa.array(b)),
                 pa.nulls(len(a), pa.string()), pa.array(own.sums[a, b])], names)

    return index.mapInArrow(run, "lang string, source string, peer string, item string, value bigint")


def source_divergence(spark: SparkSession, docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) of each source of each language.

    Terms are runs of letters, A-Z in lower case, that ``least_docs`` documents
    of a language have. A term's share p in a source is 1 + floor(10^9 x (count +
    1) / (all counts + number of terms)). Part ``pair`` gives the distance to
    each other source, the sum of floor((p - q)^2 / q) over all terms, q being
    the other's share. Part ``term`` gives the ``top`` terms that the source
    uses more than its language does, by the same measure. Nulls in lang, source
    and text count as ''. Repeated rows count each time.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    uses = (_counted(rows).repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    # A posting list has one entry for each source of a language at most.
    index = write_table(spark, uses.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
                        .where(F.col("docs") >= least_docs).select("lang", "term", "uses"), "term-index")
    totals = index.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = index.groupBy("lang").agg(F.count("*").alias("terms"))
    known = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
             .fillna(0, ["total", "terms"]))
    known = write_table(spark, known, "source-totals")
    # One row for each source of a language; the result has one for each two of them.
    groups: dict = {}
    for row in known.orderBy("lang", "source").collect():
        names, sizes, _ = groups.get(row.lang, ([], [], 0))
        groups[row.lang] = ([*names, row.source], [*sizes, row.total], row.terms)
    groups = {lang: (names, np.array(sizes, np.int64), n) for lang, (names, sizes, n) in groups.items()}

    found = write_table(spark, _compared(index, groups, top), "source-distances")
    peers = known.select("lang", "source").join(known.select("lang", F.col("source").alias("peer")), "lang").where("source <> peer")
    sums = found.where("peer is not null").groupBy("lang", "source", "peer").agg(F.sum("value").alias("value"))
    pairs = peers.join(sums, ["lang", "source", "peer"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("peer").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
    listed = found.where("peer is null").select("lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
