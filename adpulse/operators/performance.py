"""Period totals, rankings and advertising ratios (KPIs).

Every total here is a plain sum, so the aggregations get a map-side partial
step and shuffle at most one row per (partition, group). Where a grouping key
is a function of another key (an account is a function of its campaign), the
sums are taken on the finer key first and the small result is joined, instead
of joining the raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_TIERS, TierConfig
from adpulse.functions.calendar import month_key, month_start, week_start_sunday
from adpulse.operators.ranking import row_numbers
from adpulse.operators.tiers import SUM_MONEY, ratio


def money_sum(col: str, alias: str) -> Column:
    return F.sum(col).cast(SUM_MONEY).alias(alias)


def count_sum(col: str, alias: str) -> Column:
    return F.sum(col).cast("bigint").alias(alias)


def monthly_performance(daily: DataFrame) -> DataFrame:
    """Spend and revenue per name and ``'YYYY-MM'``, from daily name totals."""
    return daily.groupBy("ad_name", month_key(F.col("date")).alias("month_year")).agg(
        money_sum("spend", "monthly_spend"), money_sum("revenue", "monthly_revenue")
    )


def _ranked_pairs(monthly: DataFrame, cfg: TierConfig) -> DataFrame:
    return monthly.where(F.col("monthly_spend") >= F.lit(cfg.min_monthly_spend))


def monthly_rankings(monthly: DataFrame, cfg: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Rank names by revenue within a month among those that spent enough that month.

    Ties go to the smaller name; NULL revenue ranks last and a NULL name first.
    A month's names are numbered across many tasks (see ``ranking``), not
    sorted in one.
    """
    pairs = _ranked_pairs(monthly, cfg).select("month_year", "ad_name", "monthly_revenue")
    order = [F.col("monthly_revenue").desc_nulls_last(), F.col("ad_name").asc_nulls_first()]
    return row_numbers(pairs, ["month_year"], order, "revenue_rank")


def monthly_leaders(monthly: DataFrame, cfg: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """The rank-1 name of every month, found by an aggregate instead of a month-wide sort.

    ``min`` over a struct orders field by field with NULL first, which encodes
    revenue descending (NULL last) and then name ascending (NULL first).
    """
    key = F.struct(
        F.col("monthly_revenue").isNull().alias("no_revenue"),
        (-F.col("monthly_revenue")).alias("neg_revenue"),
        F.col("ad_name").isNotNull().alias("has_name"),
        F.col("ad_name").alias("ad_name"),
    )
    return (
        _ranked_pairs(monthly, cfg)
        .groupBy("month_year")
        .agg(F.min(key).alias("k"))
        .select("month_year", F.col("k.ad_name").alias("leader"))
    )


def top_performer_flags(monthly: DataFrame, cfg: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Whether each ranked name ever led its month, and those months joined by ``', '``."""
    leaders = monthly_leaders(monthly, cfg)
    ranked = _ranked_pairs(monthly, cfg).select("ad_name", "month_year")
    flagged = ranked.join(
        leaders,
        (ranked["month_year"] == leaders["month_year"]) & ranked["ad_name"].eqNullSafe(leaders["leader"]),
        "left",
    ).select(ranked["ad_name"], ranked["month_year"], leaders["leader"].isNotNull().alias("top"))
    months = F.array_sort(F.collect_list(F.when(F.col("top"), F.col("month_year"))))
    return flagged.groupBy("ad_name").agg(
        F.max(F.col("top").cast("bigint")).alias("was_monthly_top_performer"),
        F.when(F.size(months) > 0, F.array_join(months, ", ")).alias("months_as_top_performer"),
    )


def kpi_columns(spend: str = "spend", revenue: str = "revenue", clicks: str = "clicks",
                impressions: str = "impressions", purchases: str = "purchases") -> dict[str, Column]:
    """Ratios of sums: CTR, CPC, CPA, ROAS and conversion rate."""
    return {
        "ctr": ratio(F.col(clicks), F.col(impressions)),
        "cpc": ratio(F.col(spend), F.col(clicks)),
        "cpa": ratio(F.col(spend), F.col(purchases)),
        "roas": ratio(F.col(revenue), F.col(spend)),
        "conversion_rate": ratio(F.col(purchases), F.col(clicks)),
    }


def connector_sums(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sums of the five KPI inputs of connector rows per ``keys``."""
    return rows.groupBy(*keys).agg(
        money_sum("spend", "spend"),
        money_sum("action_values_omni_purchase", "revenue"),
        count_sum("clicks", "clicks"),
        count_sum("impressions", "impressions"),
        count_sum("actions_offsite_conversion_fb_pixel_purchase", "purchases"),
    )


def adset_ad_kpis(rows: DataFrame, campaigns: DataFrame, adsets: DataFrame, ads: DataFrame) -> DataFrame:
    """KPIs per ad set and per ad, under the ids the rows carry, with names from the hierarchy.

    Ad sets are summed from their ads' sums, so the rows are read and moved once.
    """
    ad_sums = connector_sums(rows, ["campaign_id", "adset_id", "ad_id"])
    amounts, counts = ("spend", "revenue"), ("clicks", "impressions", "purchases")
    adset_sums = ad_sums.groupBy("campaign_id", "adset_id").agg(
        *(money_sum(c, c) for c in amounts), *(count_sum(c, c) for c in counts))
    by_ad = ad_sums.join(ads.select("ad_id", "name"), "ad_id", "left").withColumn("level", F.lit("ad"))
    by_adset = (adset_sums.join(adsets.select("adset_id", "name"), "adset_id", "left")
                .withColumns({"level": F.lit("adset"), "ad_id": F.lit(None).cast("string")}))
    both = by_ad.unionByName(by_adset).join(campaigns.select("campaign_id", "account_id"), "campaign_id", "left")
    return both.select("level", "account_id", "campaign_id", "adset_id", "ad_id", "name", *amounts, *counts,
                       *(k.alias(name) for name, k in kpi_columns().items()))


def kpi_metrics(rows: DataFrame) -> DataFrame:
    """KPIs per ad name."""
    sums = connector_sums(rows, ["ad_name"])
    k = kpi_columns()
    return sums.select(
        "ad_name", "impressions", "clicks", "spend", "purchases", "revenue",
        k["ctr"].alias("ctr"), k["cpc"].alias("cpc"), k["cpa"].alias("cpa"),
        k["roas"].alias("roas"), k["conversion_rate"].alias("conversion_rate"),
    )


def criteria_winners(rows: DataFrame, max_cpa: float, min_spend: float, min_conversions: int,
                     min_ctr: float = 0.02, min_roas: float = 2.0) -> DataFrame:
    """Names passing the KPI winner rule; every threshold must hold and NULL fails."""
    k = kpi_columns()
    sums = connector_sums(rows, ["ad_name"]).select(
        "ad_name", "spend", "purchases", k["ctr"].alias("ctr"), k["roas"].alias("roas"), k["cpa"].alias("cpa")
    )
    ok = (
        (F.col("ctr") >= min_ctr)
        & (F.col("roas") >= min_roas)
        & (F.col("cpa") <= max_cpa)
        & (F.col("spend") >= F.lit(min_spend))
        & (F.col("purchases") >= min_conversions)
    )
    return sums.where(F.coalesce(ok, F.lit(False)))


def weekly_performance(rows: DataFrame) -> DataFrame:
    """Spend, revenue, purchases and ROAS per Sunday-start week and ad name."""
    return (
        rows.groupBy(week_start_sunday(F.col("date")).alias("week_start"), "ad_name")
        .agg(
            money_sum("spend", "spend"),
            money_sum("action_values_omni_purchase", "revenue"),
            count_sum("actions_offsite_conversion_fb_pixel_purchase", "purchases"),
        )
        .withColumn("roas", ratio(F.col("revenue"), F.col("spend")))
    )


def campaign_accounts(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaign_id", "account_id")


def campaign_kpis(rows: DataFrame, campaigns: DataFrame) -> DataFrame:
    """KPIs per (account, campaign), the account taken from the campaign table.

    Sums are taken per campaign first; the campaign table is unique on its id,
    so joining the sums gives the same groups as joining the rows.
    """
    sums = connector_sums(rows, ["campaign_id"])
    k = kpi_columns()
    joined = sums.join(campaign_accounts(campaigns), "campaign_id", "left")
    return joined.select(
        "account_id", "campaign_id", "spend", "revenue", "clicks", "impressions", "purchases",
        k["ctr"].alias("ctr"), k["cpc"].alias("cpc"), k["cpa"].alias("cpa"), k["roas"].alias("roas"),
    )


GRAINS = ("day", "week", "month")


def period_of(date: Column, grain: str) -> Column:
    """Start of the day, Sunday-start week or month containing ``date``."""
    if grain == "day":
        return date
    if grain == "week":
        return week_start_sunday(date)
    if grain == "month":
        return month_start(date)
    raise ValueError(f"grain must be one of {GRAINS}")


def performance_by(rows: DataFrame, dims: Sequence[str], grain: str = "day", subtotals: bool = False) -> DataFrame:
    """Time-series totals and KPIs by day, week or month, broken down by ``dims``.

    With ``subtotals`` the dimensions roll up (each prefix, then the period
    total); ``grouping_level`` counts the rolled-up columns.
    """
    keys = [period_of(F.col("date"), grain).alias("period"), *dims]
    sums = [
        money_sum("spend", "spend"),
        money_sum("action_values_omni_purchase", "revenue"),
        count_sum("clicks", "clicks"),
        count_sum("impressions", "impressions"),
        count_sum("actions_offsite_conversion_fb_pixel_purchase", "purchases"),
    ]
    if subtotals:
        fine = rows.groupBy(*keys).agg(*sums)
        level = sum((F.grouping(c) for c in ["period", *dims]), F.lit(0)).cast("int")
        again = [F.sum(c).cast(SUM_MONEY if c in ("spend", "revenue") else "bigint").alias(c)
                 for c in ("spend", "revenue", "clicks", "impressions", "purchases")]
        out = fine.rollup("period", *dims).agg(level.alias("grouping_level"), *again)
    else:
        out = rows.groupBy(*keys).agg(*sums)
    k = kpi_columns()
    return out.select("*", *[k[name].alias(name) for name in ("ctr", "cpc", "cpa", "roas", "conversion_rate")])


def performance_by_period(rows: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Monthly totals by account and campaign with account, month and grand subtotals.

    ``grouping_level`` counts the rolled-up keys: 0 detail, 1 per account,
    2 per month, 3 grand total.
    """
    fine = rows.groupBy(month_start(F.col("date")).alias("period"), "campaign_id").agg(
        money_sum("spend", "spend"),
        money_sum("action_values_omni_purchase", "revenue"),
        count_sum("clicks", "clicks"),
        count_sum("impressions", "impressions"),
    )
    fine = fine.join(campaign_accounts(campaigns), "campaign_id", "left")
    level = (F.grouping("period") + F.grouping("account_id") + F.grouping("campaign_id")).cast("int")
    return fine.rollup("period", "account_id", "campaign_id").agg(
        level.alias("grouping_level"),
        money_sum("spend", "spend"),
        money_sum("revenue", "revenue"),
        count_sum("clicks", "clicks"),
        count_sum("impressions", "impressions"),
    ).select("period", "account_id", "campaign_id", "grouping_level", "spend", "revenue", "clicks", "impressions")


def current_ad_days(rows: DataFrame) -> DataFrame:
    """The latest synced row of each ad and day, all columns kept, with the number of versions.

    Among rows synced together the greatest spend wins, then revenue,
    purchases, clicks, impressions and name; NULL is lowest. Versions are
    counted over distinct sync times, so repeated rows change nothing.
    """
    order = ("synced_at", "spend", "action_values_omni_purchase", "actions_offsite_conversion_fb_pixel_purchase",
             "clicks", "impressions", "ad_name")
    rest = [c for c in rows.columns if c not in (*order, "ad_id", "date")]
    latest = rows.groupBy("ad_id", "date", "synced_at").agg(F.max(F.struct(*order[1:], *rest)).alias("v"))
    kept = latest.groupBy("ad_id", "date").agg(
        F.max(F.struct("synced_at", "v")).alias("k"), F.count("*").alias("versions"))
    return kept.select(*(F.col(c) if c in ("ad_id", "date") else F.col("k.synced_at") if c == "synced_at" else F.col(f"k.v.{c}")
                         for c in rows.columns), "versions")


def creative_fatigue(rows: DataFrame, as_of: dt.date, min_impressions: int = 1000, recent_days: int = 7) -> DataFrame:
    """How far each running ad name's click-through rate has fallen from that of its best week.

    A week is any seven days that end on a day with rows of the name, and
    counts from ``min_impressions``. Names whose last such week ended more than
    ``recent_days`` ago are no longer running. Windows run over daily sums, so
    a name's rows are added up before they meet in one task.
    """
    totals = {"spend": SUM_MONEY, "clicks": "bigint", "impressions": "bigint"}
    daily = rows.where(F.col("ad_name").isNotNull() & (F.col("date") <= F.lit(as_of))).groupBy("ad_name", "date").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in totals.items()))
    week = Window.partitionBy("ad_name").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    weeks = daily.select("ad_name", "date", *(F.sum(c).over(week).cast(t).alias(c) for c, t in totals.items())).where(
        F.col("impressions") >= min_impressions).withColumn("ctr", ratio(F.col("clicks"), F.col("impressions")))
    ends = weeks.groupBy("ad_name").agg(
        F.max(F.struct("date", "spend", "ctr")).alias("now"), F.min(F.struct((-F.col("ctr")).alias("lost"), "date", "ctr")).alias("best"))
    now, best = F.col("now.ctr"), F.col("best.ctr")
    return ends.where(F.col("now.date") > F.date_sub(F.lit(as_of), recent_days)).select(
        "ad_name", F.col("now.date").alias("current_day"), F.col("now.spend").alias("current_spend"), now.alias("current_ctr"),
        F.col("best.date").alias("best_day"), best.alias("best_ctr"), (1 - ratio(now, best)).alias("decline"))
