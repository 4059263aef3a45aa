"""Dashboard reports: months, weeks, rankings, KPIs, hierarchy and per-name profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_DATES
from adpulse.operators import performance as P
from adpulse.operators import profile as PR
from adpulse.operators import tiers as T
from adpulse.operators.budgets import reallocate_budgets
from adpulse.operators.hierarchy import join_hierarchy as hierarchy_join
from adpulse.session import new_work_dir
from adpulse.sources.sinks import write_table
from adpulse.sources.tables import read_table


def _connector(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "connector_rows")


def _monthly(spark: SparkSession, base: str) -> DataFrame:
    return P.monthly_performance(T.daily_totals(T.metric_rows(_connector(spark, base))))


def monthly_performance(spark: SparkSession, base: str) -> DataFrame:
    """Spend and revenue per ad name and calendar month."""
    return _monthly(spark, base)


def monthly_rankings(spark: SparkSession, base: str) -> DataFrame:
    """Revenue rank of each name within each month, among names that spent at least 100."""
    return P.monthly_rankings(_monthly(spark, base))


def top_performer_flags(spark: SparkSession, base: str) -> DataFrame:
    """Whether each ranked name ever led its month's revenue, and in which months."""
    return P.top_performer_flags(_monthly(spark, base))


def kpi_metrics(spark: SparkSession, base: str) -> DataFrame:
    """CTR, CPC, CPA, ROAS and conversion rate per ad name."""
    return P.kpi_metrics(_connector(spark, base))


def criteria_winners(spark: SparkSession, base: str) -> DataFrame:
    """Names passing the KPI rule with CPA <= 40, spend >= 500 and >= 10 conversions."""
    return P.criteria_winners(_connector(spark, base), max_cpa=40, min_spend=500, min_conversions=10)


def weekly_performance(spark: SparkSession, base: str) -> DataFrame:
    """Weekly spend, revenue, purchases and ROAS per ad name, weeks starting Sunday."""
    return P.weekly_performance(_connector(spark, base))


def campaign_kpis(spark: SparkSession, base: str) -> DataFrame:
    """KPIs per account and campaign, accounts taken from the campaign table."""
    return P.campaign_kpis(_connector(spark, base), read_table(spark, base, "campaign_entities"))


def adset_ad_kpis(spark: SparkSession, base: str) -> DataFrame:
    """KPIs per ad set and per ad, with account and names from the hierarchy tables."""
    tables = (read_table(spark, base, f"{level}_entities") for level in ("campaign", "adset", "ad"))
    return P.adset_ad_kpis(_connector(spark, base), *tables)


def current_ad_days(spark: SparkSession, base: str) -> DataFrame:
    """One current row per ad and day of the connector feed, and how many versions it had.

    The kept rows are also written with all connector columns, as a table in a
    fresh work folder, which is what this reads back.
    """
    kept = P.current_ad_days(_connector(spark, base))
    table = write_table(kept, f"{new_work_dir(spark, 'current-ad-days')}/rows")
    return table.select(
        "ad_id", "date", "synced_at", "ad_name", "spend", F.col("action_values_omni_purchase").alias("revenue"),
        F.col("actions_offsite_conversion_fb_pixel_purchase").alias("purchases"), "clicks", "impressions", "versions")


def performance_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Monthly totals by account and campaign with rollup subtotals."""
    return P.performance_by_period(_connector(spark, base), read_table(spark, base, "campaign_entities"))


def creative_fatigue(spark: SparkSession, base: str) -> DataFrame:
    """Running ad names with their click-through rate now and in their best week, to replace tired creatives in time."""
    return P.creative_fatigue(_connector(spark, base), DEFAULT_DATES.as_of)


def join_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Daily ad metrics with ad set, campaign, account and currency from the entity tables."""
    return hierarchy_join(
        _connector(spark, base),
        read_table(spark, base, "ad_entities"),
        read_table(spark, base, "adset_entities"),
        read_table(spark, base, "campaign_entities"),
        read_table(spark, base, "ad_accounts"),
    )


def ad_profile(spark: SparkSession, base: str) -> DataFrame:
    """Deterministic identifying attributes and the latest date per ad name."""
    return PR.ad_profile(_connector(spark, base))


def max_creative_link(spark: SparkSession, base: str) -> DataFrame:
    """Greatest raw creative link per ad name."""
    return PR.max_creative_link(_connector(spark, base))


def platform_url(spark: SparkSession, base: str) -> DataFrame:
    """One ad-platform URL per ad name from the connector's own links."""
    return PR.platform_url(_connector(spark, base)).select(
        "ad_name", F.col("creative_facebook_url")
    )


def budget_reallocation(spark: SparkSession, base: str) -> DataFrame:
    """Daily budgets within each campaign, moved from ad sets that lose money to those that win."""
    return reallocate_budgets(_connector(spark, base), read_table(spark, base, "adset_entities"), DEFAULT_DATES.as_of)
