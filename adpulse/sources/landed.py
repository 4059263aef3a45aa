"""Readers of landed fallback files: API records and creative lookups.

Files land as JSON lines (one API record or lookup response per line) or as
Parquet. Both are read with the declared schema, never inferred, so a field
missing from every file still has its column and a malformed line does not
change the types.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import fallback as FB
from adpulse.schemas import CREATIVE_RESPONSES, INSIGHT_RECORDS


def _read(spark: SparkSession, schema, path: str, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unknown landed format {fmt!r}")


def read_insights(spark: SparkSession, path: str, accounts: Sequence[str] | None = None,
                  since: dt.date | None = None, until: dt.date | None = None, fmt: str = "parquet") -> DataFrame:
    """Ad-level daily records of the given accounts whose day lies in the inclusive range.

    Adds ``day``. The account and range filters are plain column predicates,
    so on a table partitioned by account they prune partitions.
    """
    records = FB.with_day(_read(spark, INSIGHT_RECORDS, path, fmt))
    if accounts is not None:
        records = records.where(F.col("account_id").isin(list(accounts)))
    if since is not None and until is not None:
        records = records.where(FB.in_range(F.col("day"), since, until))
    return records


def read_creatives(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Creative lookups: one nested payload and HTTP status per ad and fetch."""
    return _read(spark, CREATIVE_RESPONSES, path, fmt)
