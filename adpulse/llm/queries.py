"""The operators applied to the tables of a folder: each a function of (spark, tables_folder)."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.decontaminate import contaminated
from adpulse.llm.host_quality import host_rules
from adpulse.llm.language import fit_languages, identify_languages
from adpulse.llm.near_duplicates import near_duplicates
from adpulse.llm.personal_data import FIXED_KINDS, KINDS, find_personal_data
from adpulse.llm.pieces import decode_pieces, encode_pieces
from adpulse.llm.repeats import repeated_passages
from adpulse.llm.shards import shard
from adpulse.llm.source_divergence import source_divergence
from adpulse.llm.token_alignment import align_tokens
from adpulse.llm.token_files import encode_ids, read_token_files, write_token_files
from adpulse.llm.toxicity import fit_grammar, labelled_sample, score_toxicity
from adpulse.session import new_work_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _fold(parts: int):
    """A steady part of the documents, by doc_id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document; labels of a third of the documents are held out."""
    docs = _table(spark, tables, "documents")
    labels = _table(spark, tables, "labels").where(_fold(3) != 1).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_grammar(labelled_sample(spark, docs.select("doc_id", "text"), labels)))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_matches")


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(spark, _table(spark, tables, "documents"))


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    decoded = decode_pieces(encode_pieces(_table(spark, tables, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Spans of personal data in each document."""
    found = find_personal_data(spark, _table(spark, tables, "documents"))
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans):
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(kinds, s["kind"]).alias("k"), s["start"].alias("s"), s["end"].alias("e"), s["kind"].alias("kind"))))
        return F.concat_ws(",", F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["s"].cast("string"), s["e"].cast("string"))))

    def counted(kind: str):
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id", *(counted(k).alias(f"n_{k}") for k in FIXED_KINDS),
        F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"),
        listed(F.concat("fixed", "found")).alias("spans"),
        F.size(F.concat("fixed", "found")).cast("bigint").alias("n_spans"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return contaminated(spark, _table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are 80% alike."""
    return near_duplicates(spark, _table(spark, tables, "documents"), size=4, percent=80)


def host_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of each document, and whether it and its source pass."""
    return host_rules(spark, _table(spark, tables, "documents"))


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read back from their files."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(spark, encode_ids(_table(spark, tables, "documents")), folder)

    @F.arrow_udf("bigint")
    def crc32(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x.as_buffer()) for x in ids], pa.int64())

    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of each document; a fifth of the documents is held out of the fit."""
    docs = _table(spark, tables, "documents")
    model = fit_languages(docs.where(_fold(5) != 0))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of each document, shards being near equal in bytes."""
    return shard(spark, _table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How far each source's words depart from those of its language and of the other sources."""
    return source_divergence(spark, _table(spark, tables, "documents"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Groups and links between the tokens of the byte-level and the piece tokenizer in each document."""
    return align_tokens(spark, _table(spark, tables, "documents"))
