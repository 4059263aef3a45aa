"""Helpers that the text operators share: written tables, free column names, small sides of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import new_work_dir


def write_table(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back: lineage ends there."""
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


#: Rows of a few numbers that an executor can hold as the small side of a join: some tens of megabytes.
FEW_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """``df``, a written table of narrow rows, to be joined without moving the other side if it has few rows."""
    return F.broadcast(df) if df.count() <= FEW_ROWS else df
