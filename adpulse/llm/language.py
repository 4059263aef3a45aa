"""Language identification by known words, backing off to character n-grams.

A word that training texts hold is scored by its log frequency in each language.
An unseen word is scored by its longest known n-grams, from four characters
down to one. A text's language is the one with the highest sum.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from adpulse.llm.components import unused_name
from adpulse.llm.words import slices

#: Distinct training texts of each language that a model is fitted on, about.
TEXTS_PER_LANGUAGE = 1500
LONGEST_GRAM = 4
CACHE = 200_000
_WORD = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Centred log frequencies of words and n-grams in each language."""

    def __init__(self, words: pd.DataFrame, grams: pd.DataFrame):
        self.langs = sorted(set(words["lang"]) | set(grams["lang"]))
        self.words, self.word_rows = self._rows(words, "word")
        self.grams, self.gram_rows = {}, np.zeros((1, len(self.langs)), np.float32)
        for _, part in grams.groupby(grams["gram"].str.len()):
            index, rows = self._rows(part, "gram")
            self.grams.update({g: i + len(self.gram_rows) for g, i in index.items()})
            self.gram_rows = np.concatenate([self.gram_rows, rows])

    def _rows(self, counts: pd.DataFrame, key: str) -> tuple[dict[str, int], np.ndarray]:
        code, keys = pd.factorize(counts[key])
        table = np.zeros((len(keys), len(self.langs)))
        np.add.at(table, (code, np.searchsorted(self.langs, counts["lang"])), counts["n"])
        logs = np.log((table + 0.1) / (table.sum(0) + 0.1 * len(keys)))
        return {k: i for i, k in enumerate(keys)}, (logs - logs.mean(1, keepdims=True)).astype(np.float32)

    def score_words(self, words: list[str]) -> np.ndarray:
        """A row of language scores for each word."""
        out, flat, owners = np.zeros((len(words), len(self.langs)), np.float32), [], []
        for at, word in enumerate(words):
            known = self.words.get(word)
            if known is not None:
                out[at] = self.word_rows[known]
                continue
            spaced = f" {word} "
            for n in range(LONGEST_GRAM, 0, -1):
                hits = [g for i in range(len(spaced) - n + 1) if (g := self.grams.get(spaced[i:i + n]))]
                if hits:
                    flat += hits
                    owners.append((at, len(hits)))
                    break
        if flat:
            at, sizes = np.array(owners).T
            out[at] = np.add.reduceat(self.gram_rows[flat], np.cumsum(sizes) - sizes) / sizes[:, None]
        return out


def fit_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on the text and non-null lang of ``docs``.

    The sample is chosen by a hash of the text and holds each text once, so it
    is bounded whatever the number of documents or copies. A model fitted on no
    text knows no language.
    """
    known = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string").alias("lang"), "text")
    # One row for each language; distinct texts, since copies add nothing to the sample.
    counts = known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()
    if not counts:
        return LanguageModel(pd.DataFrame({"lang": [], "word": [], "n": []}), pd.DataFrame({"lang": [], "gram": [], "n": []}, dtype=str))
    share = F.create_map(*(F.lit(x) for row in counts for x in (row["lang"], int(texts_per_language / row["n"] * 2**20) + 1)))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(2**20)) < share[F.col("lang")]).distinct()
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")).cache())
    spaced = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = F.flatten(F.array(*(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(spaced) - n + 1, F.lit(1))), lambda i, n=n: F.substring(spaced, i, F.lit(n)))
        for n in range(1, LONGEST_GRAM + 1))))
    pieces = (words.select("lang", "n", F.explode(grams).alias("gram")).groupBy("lang", "gram")
              .agg(F.sum("n").alias("n")).where("n > 2"))
    model = LanguageModel(words.where("n > 1").toPandas(), pieces.toPandas())
    words.unpersist()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) added.

    A null text, or one without a letter, is ``und`` with score 0, as is every text
    if the model knows no language. Of equally likely languages the first by name
    is given, and repeated rows are each identified. A text whose
    letters no training text held gets an arbitrary language with a score of
    one part in the number of languages.
    """
    def run(batches):
        index, table, used = {}, np.zeros((2 * CACHE, len(model.langs)), np.float32), 0
        for batch, texts in slices(batches):
            words = [_WORD.findall(t.lower()) for t in texts.to_pylist()]
            distinct = set().union(*words)
            new = [w for w in distinct if w not in index]
            if used + len(new) > CACHE:
                index, new, used = {}, list(distinct), 0
            if used + len(new) > len(table):
                table = np.zeros((2 * len(new), len(model.langs)), np.float32)
            table[used:used + len(new)] = model.score_words(new)
            index.update(zip(new, range(used, used + len(new))))
            used += len(new)
            langs, scores = [], []
            for own in words:
                if not model.langs or not any(c.isalpha() for w in own for c in w):
                    langs.append("und"), scores.append(0.0)
                    continue
                total = table[np.fromiter(map(index.__getitem__, own), np.int64, len(own))].sum(0, dtype=np.float64)
                best = int(total.argmax())
                langs.append(model.langs[best]), scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(run, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """``docs`` whose language is identified with a score of ``least`` or more."""
    own = {c: unused_name(docs, f"own_{c}") for c in ("lang_pred", "score") if c in docs.columns}
    found = identify_languages(docs.withColumnsRenamed(own), model).where((F.col("lang_pred") != "und") & (F.col("score") >= least))
    return found.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))
