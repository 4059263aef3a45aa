"""Daily budgets moved from ad sets that lose money to those that win."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_TIERS, TierConfig
from adpulse.operators.performance import current_ad_days
from adpulse.operators.tiers import SUM_MONEY, ratio

BUDGET = "decimal(18,4)"


def reallocate_budgets(rows: DataFrame, adsets: DataFrame, as_of: dt.date, days: int = 14, min_spend: int = 100,
                       share: str = "0.2", tiers: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """The daily budget that each active ad set with a budget should have next.

    An ad set is judged by its last ``days`` days, each ad and day counted once
    by its latest restatement, and only if it spent ``min_spend`` in them. One
    that earned less than it spent gives up ``share`` of its budget. Those that
    earned the return asked of winners share what their campaign frees, in
    proportion to revenue. A campaign's total stays the same to the cent, and
    one without a winning ad set keeps its budgets as they are.
    """
    recent = current_ad_days(rows.where(F.col("date").between(F.date_sub(F.lit(as_of), days - 1), F.lit(as_of))))
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY)
    totals = recent.groupBy("adset_id").agg(money("spend").alias("spend"), money("action_values_omni_purchase").alias("revenue"))
    # A repeated ad set counts as its latest version.
    latest = adsets.groupBy("adset_id").agg(F.max(F.struct("updated_time", "campaign_id", "daily_budget", "status")).alias("v"))
    budgets = latest.where("v.status = 'ACTIVE' and v.daily_budget > 0 and v.campaign_id is not null").select(
        "adset_id", "v.campaign_id", "v.daily_budget")
    spend, revenue = F.coalesce("spend", F.lit(0).cast(SUM_MONEY)), F.coalesce("revenue", F.lit(0).cast(SUM_MONEY))
    judged = budgets.join(totals, "adset_id", "left").select(
        "campaign_id", "adset_id", "daily_budget", spend.alias("recent_spend"), revenue.alias("recent_revenue"))
    enough = F.col("recent_spend") >= min_spend
    wins = enough & (F.col("recent_revenue") >= F.col("recent_spend") * F.lit(tiers.min_roas).cast("decimal(10,4)"))
    loses = enough & (F.col("recent_revenue") < F.col("recent_spend"))

    # A window holds the ad sets of one campaign, not their ads or days.
    campaign = Window.partitionBy("campaign_id")
    so_far = campaign.orderBy("adset_id").rowsBetween(Window.unboundedPreceding, 0)
    won = F.when(wins, F.col("recent_revenue")).otherwise(0)
    given = F.when(loses, F.round(F.col("daily_budget") * F.lit(share).cast("decimal(5,4)"), 2)).otherwise(0)
    shared = judged.select("*", F.sum(won).over(campaign).alias("all_won"), F.sum(won).over(so_far).alias("won_so_far"),
                           won.alias("won"), given.alias("given"), F.sum(given).over(campaign).alias("freed"))
    # Differences of rounded running shares add up to what was freed.
    upto = lambda x: F.round(F.col("freed").cast("double") * ratio(x, F.col("all_won")), 2).cast(BUDGET)
    change = F.when(F.col("all_won") > 0, upto(F.col("won_so_far")) - upto(F.col("won_so_far") - F.col("won")) - F.col("given")).otherwise(0)
    return shared.select(
        "campaign_id", "adset_id", "recent_spend", "recent_revenue", ratio(F.col("recent_revenue"), F.col("recent_spend")).alias("recent_roas"),
        "daily_budget", change.cast(BUDGET).alias("change"), (F.col("daily_budget") + change).cast(BUDGET).alias("new_budget"))
