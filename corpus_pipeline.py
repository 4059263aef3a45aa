"""The corpus pipeline: from raw documents to token ids, one operator a stage.

Each stage is a function of (spark, docs, tables_folder). Its result is written
as Parquet and read back as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import write_table
from adpulse.llm.decontaminate import drop_contaminated
from adpulse.llm.language import fit_languages, keep_identified
from adpulse.llm.near_duplicates import drop_near_duplicates
from adpulse.llm.personal_data import mask_personal_data
from adpulse.llm.pieces import encode_pieces


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs, fit_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(spark, docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(spark, docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(spark, docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document."""
    return encode_pieces(docs).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
