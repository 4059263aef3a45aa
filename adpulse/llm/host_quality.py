"""Quality rules judged by host.

Each document is measured and tested against simple rules. A host's share of
failing documents is shrunk towards the share of all hosts with a beta prior
fitted to the hosts themselves, so a host with few documents isn't judged on
them alone, and the host's verdict then holds for its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import write_table
from adpulse.llm.words import WordBlock, constants, mix, slices

MIN_WORDS, MAX_REPEAT_PERCENT, MAX_SYMBOL_PERCENT, MAX_DUP_LINE_PERCENT = 50, 50, 10, 30
#: A host is rejected when most of its documents are expected to fail.
MAX_HOST_FAILURE = 0.5

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPLIT = constants(1, 23)[0]
_WHITE = " \t\n\r\x0b\x0c"


def _sums(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])


def _repeated(words: WordBlock) -> np.ndarray:
    """Words of each text that lie in a three-word window which the text has twice or more."""
    counts = np.diff(words.first)
    text, index = np.repeat(np.arange(len(counts)), counts), np.arange(len(words.hashes))
    full = np.flatnonzero(index + 3 <= words.first[1:][text])
    key = mix(words.windows(3)[full] + text[full].astype(np.uint64) * _SPLIT)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(index) + 2, dtype=bool)
    for k in range(3):
        covered[full[again] + k] = True
    return _sums(covered[:len(index)], words.first)


def _dup_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(_WHITE)]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """Word and line counts of each document, with its host."""
    def run(batches):
        for batch, texts in slices(batches):
            words = WordBlock(texts, fold=False)
            chars = ((words.data & 0xC0) != 0x80) & ~words.separator
            lines = [(_dup_lines(t), t.count("\n") + 1) for t in texts.to_pylist()]
            columns = [np.diff(words.first), _sums(chars, words.offsets), _sums(_SYMBOL[words.data], words.offsets),
                       [x for x, _ in lines], _repeated(words), [x for _, x in lines]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"), *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(host).cast("string").alias("host"), "text").mapInArrow(
        run, "doc_id bigint, host string, n_words bigint, word_chars bigint, n_symbols bigint, "
             "n_dup_lines bigint, n_repeat_words bigint, n_lines bigint")


def host_verdicts(measured: DataFrame) -> DataFrame:
    """(host, n_docs, n_failed, failure_rate, host_kept): rates shrunk with the hosts' own beta prior."""
    hosts = measured.groupBy("host").agg(F.count("*").alias("n_docs"),
                                         F.count(F.when(F.col("failed"), 1)).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_failed") / F.sum("n_docs"), F.var_samp(rate), F.avg(1 / F.col("n_docs"))).first()
    mean, spread, noise = (float(x or 0) for x in total)
    # Moments: what the rates vary by, less what sampling alone explains, sets the prior's weight.
    between = max(spread - mean * (1 - mean) * noise, 1e-4)
    weight = max(mean * (1 - mean) / between - 1, 1.0)
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_kept", shrunk <= MAX_HOST_FAILURE)


def host_rules(spark: SparkSession, docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures, base_failed and kept of each document.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows. A document is kept if it passes that and its host is
    kept. Null and empty texts have no words and fail; documents with a null
    host form one host.
    """
    share = lambda part, whole, percent: 100 * F.col(part) > percent * F.col(whole)
    base = (F.col("n_words") < MIN_WORDS) | share("n_repeat_words", "n_words", MAX_REPEAT_PERCENT)
    measured = write_table(
        spark, measure(docs, host).withColumn("base_failed", base).withColumn(
            "failed", base | share("n_symbols", "word_chars", MAX_SYMBOL_PERCENT)
            | share("n_dup_lines", "n_lines", MAX_DUP_LINE_PERCENT)), "measures")
    verdicts = host_verdicts(measured).select(F.col("host").alias("judged"), "failure_rate", "host_kept")
    return (measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("host_kept")).drop("judged", "failed"))
