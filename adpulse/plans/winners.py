"""Winner-tier reports over the connector rows.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected. Every connector row counts,
repeated rows each time, and creation time is not filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_NAMING, DEFAULT_TIERS
from adpulse.functions import naming as N
from adpulse.operators import families
from adpulse.operators import tiers as T
from adpulse.sources.tables import read_table


def connector_running(spark: SparkSession, base: str) -> DataFrame:
    rows = T.metric_rows(read_table(spark, base, "connector_rows"))
    return T.running_totals(T.daily_totals(rows))


def daily_name_totals(spark: SparkSession, base: str) -> DataFrame:
    """Spend, revenue and purchases per ad name and day, pooling ids that share a name."""
    return T.daily_totals(T.metric_rows(read_table(spark, base, "connector_rows"))).select(
        "ad_name", "date", "spend", "revenue", "purchases"
    )


def running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative spend, revenue and conversions per ad name by date."""
    return connector_running(spark, base)


def tier_days(spark: SparkSession, base: str) -> DataFrame:
    """Every day on which a name's cumulative spend and ROAS meet a winner tier."""
    return T.tier_days(connector_running(spark, base)).select(
        "ad_name", "date", "level", "winner_type", "running_spend", "running_revenue", "roas"
    )


def first_achievements(spark: SparkSession, base: str) -> DataFrame:
    """First day each name reached each level, with its cumulative figures."""
    return T.first_achievements(T.tier_days(connector_running(spark, base)))


def highest_level(spark: SparkSession, base: str) -> DataFrame:
    """Each winning name's highest tier and the figures on the day it was first reached."""
    return T.highest_level(first_achievements(spark, base))


def winner_bonus(spark: SparkSession, base: str) -> DataFrame:
    """Bonus owed per ad name for its highest tier (0 for non-winners)."""
    return T.name_levels(connector_running(spark, base))


def tier_counts(spark: SparkSession, base: str) -> DataFrame:
    """Names and bonus total per highest tier, including level 0 for non-winners."""
    return (
        winner_bonus(spark, base)
        .groupBy("highest_level")
        .agg(F.count(F.lit(1)).alias("names"), F.sum("bonus_amount").cast("bigint").alias("bonus_total"))
    )


def lifetime_totals(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime figures per name as peaks of the running sums."""
    return T.lifetime_totals(connector_running(spark, base))


def monthly_max_level(spark: SparkSession, base: str) -> DataFrame:
    """Highest level first reached in each calendar month, per name."""
    return T.monthly_max_level(first_achievements(spark, base))


def daily_queue_replay(spark: SparkSession, base: str) -> DataFrame:
    """Which tier a daily winner run would have queued for each name on which day."""
    return T.queue_replay(connector_running(spark, base))


def weekly_tier_progress(spark: SparkSession, base: str) -> DataFrame:
    """Names that moved up a winner tier in each Sunday-start week, from and to which level."""
    return T.weekly_progress(T.queue_replay(connector_running(spark, base)))


def bonus_by_editor(spark: SparkSession, base: str) -> DataFrame:
    """Winner count and bonus total per editor code parsed from the name."""
    levels = T.name_levels(connector_running(spark, base)).where(F.col("highest_level") > 0)
    return levels.groupBy(N.editor_tag(F.col("ad_name"), DEFAULT_NAMING).alias("editor")).agg(
        F.count(F.lit(1)).alias("winners"), F.sum("bonus_amount").cast("bigint").alias("bonus_total")
    )


def winners_by_angle(spark: SparkSession, base: str) -> DataFrame:
    """Names, winners and level-3 winners per creative angle parsed from the name."""
    levels = T.name_levels(connector_running(spark, base), DEFAULT_TIERS)
    top = len(DEFAULT_TIERS.level_floors)
    return levels.groupBy(N.name_field(F.col("ad_name"), "Angle", DEFAULT_NAMING).alias("angle")).agg(
        F.count(F.lit(1)).alias("names"),
        F.count(F.when(F.col("highest_level") > 0, 1)).alias("winners"),
        F.count(F.when(F.col("highest_level") == top, 1)).alias("level_3"),
    )


def brief_families(spark: SparkSession, base: str) -> DataFrame:
    """Creative briefs grouped with all their iterations, to see which original ideas keep producing winners."""
    return families.brief_families(T.metric_rows(read_table(spark, base, "connector_rows")))
