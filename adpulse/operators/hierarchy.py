"""The campaign -> ad set -> ad hierarchy joined to daily ad metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.performance import count_sum, money_sum


def join_hierarchy(rows: DataFrame, ads: DataFrame, adsets: DataFrame, campaigns: DataFrame,
                   accounts: DataFrame) -> DataFrame:
    """Daily fact per (ad id, date) with its hierarchy taken from the entity tables.

    Metrics are summed before the join. The entity tables are joined to each
    other first, so the ad-days move once, keyed by ad id. A missing link
    leaves it and everything above it NULL.
    """
    daily = rows.groupBy("ad_id", "date").agg(
        money_sum("spend", "spend"),
        money_sum("action_values_omni_purchase", "revenue"),
        count_sum("impressions", "impressions"),
        count_sum("clicks", "clicks"),
    )
    a = ads.select("ad_id", "adset_id", F.col("name").alias("ad_entity_name"))
    s = adsets.select("adset_id", "campaign_id")
    c = campaigns.select("campaign_id", "account_id", F.col("name").alias("campaign_entity_name"))
    acc = accounts.select("account_id", "currency")
    levels = a.join(s, "adset_id", "left").join(c, "campaign_id", "left").join(acc, "account_id", "left")
    return (
        daily.join(levels, "ad_id", "left")
        .select(
            "ad_id", "date", "adset_id", "campaign_id", "account_id", "ad_entity_name",
            "campaign_entity_name", "currency", "spend", "revenue", "impressions", "clicks",
        )
    )
