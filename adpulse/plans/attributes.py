"""Creative attributes, dates and the creation filter over the connector rows.

Attributes that depend only on the ad name are computed once per distinct
name (a small set) rather than once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_DATES, DEFAULT_NAMING
from adpulse.functions import naming as N
from adpulse.operators import fact as FA
from adpulse.operators import profile as PR
from adpulse.sources.tables import read_table


def _names(spark: SparkSession, base: str) -> DataFrame:
    return PR.distinct_names(read_table(spark, base, "connector_rows"))


def campaign_taxonomy(spark: SparkSession, base: str) -> DataFrame:
    """Campaign type and format split from each distinct campaign name."""
    camps = read_table(spark, base, "connector_rows").select("campaign").distinct()
    c = F.col("campaign")
    return camps.select("campaign", N.campaign_type(c).alias("Campaign_Type"), N.campaign_format(c).alias("Campaign_Format"))


def ad_name_fields(spark: SparkSession, base: str) -> DataFrame:
    """Positional creative attributes of each distinct ad name."""
    return PR.name_fields(_names(spark, base))


def ad_name_tags(spark: SparkSession, base: str) -> DataFrame:
    """Iteration, creative type, editor and product codes of each distinct ad name."""
    return PR.name_tags(_names(spark, base))


def creative_strategist(spark: SparkSession, base: str) -> DataFrame:
    """Creative strategist of each distinct ad name."""
    return _names(spark, base).select("ad_name", N.strategist(F.col("ad_name"), DEFAULT_NAMING).alias("CreativeStrategist"))


def ad_launch_date(spark: SparkSession, base: str) -> DataFrame:
    """Planned launch date of new-style ads from their week tag."""
    return _names(spark, base).select(
        "ad_name", N.launch_date(F.col("ad_name"), DEFAULT_DATES.as_of, DEFAULT_NAMING).alias("Ad_Launch_Date")
    )


def calendar_columns(spark: SparkSession, base: str) -> DataFrame:
    """Sunday-start week and days since creation per distinct (date, creation time)."""
    pairs = read_table(spark, base, "connector_rows").select("date", "ad_created_time").distinct()
    return FA.calendar_columns(pairs, DEFAULT_DATES.as_of).select(
        "date", "ad_created_time", "Week_First_Day", "Days_Till_Creative_Launched"
    )


def filter_created(spark: SparkSession, base: str) -> DataFrame:
    """Connector rows whose ad was created on or before the run date, or has no creation time."""
    rows = read_table(spark, base, "connector_rows").select("ad_id", "ad_name", "date", "ad_created_time", "synced_at")
    return FA.filter_created(rows, DEFAULT_DATES.as_of)


def first_created_per_name(spark: SparkSession, base: str) -> DataFrame:
    """Earliest creation date per ad name among rows that pass the creation filter."""
    rows = FA.filter_created(read_table(spark, base, "connector_rows"), DEFAULT_DATES.as_of)
    return FA.first_created(rows)
