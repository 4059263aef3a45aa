"""Readers for the input tables, always with their declared schemas.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of files).
Passing the schema means Spark never samples files to infer one, and the
scan reads only the columns a query uses (the plan's ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adpulse.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Full scan of one named input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_paths(spark: SparkSession, schema: T.StructType, paths: list[str]) -> DataFrame:
    """Union of the Parquet folders that exist; an empty frame when none does."""
    existing = [p for p in paths if path_exists(spark, p)]
    if not existing:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*existing)
