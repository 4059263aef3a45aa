"""The per-name winner scorecard.

Every branch is reduced to one row per ad name before it is joined: the
attribute profile (over the distinct attributes of the fact rows), the
tier chain (over daily totals, at most one row per name and day), monthly
leaders and the link lookup. The joins therefore move one row per name, never
fact rows. Names compare null-safely, so the NULL-name group keeps its figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_DATES, DEFAULT_NAMING, DEFAULT_TIERS, NamingConfig, TierConfig
from adpulse.operators import performance as P
from adpulse.operators import tiers as T
from adpulse.operators.profile import earliest_value, name_attributes, versions

# Output columns in order.
SCORECARD_COLUMNS: tuple[str, ...] = (
    "Ad_Name", "Ad_Id", "campaign_id", "campaign_name", "adset_id", "adset_name", "ad_creative_link",
    "Creative_Thumbnail_URL_Fixed", "Creative_Facebook_URL_Fixed", "creative_type", "copywriter",
    "CreativeStrategist", "actor", "editor", "week_tag", "awareness", "angle", "hook", "product",
    "Brief_Number", "lifetime_spend", "lifetime_revenue", "iteration_netnew", "date", "total_lifetime_spend",
    "total_lifetime_revenue", "total_lifetime_conversions", "lifetime_roas", "highest_winner_type",
    "highest_level_num", "highest_level_achieved_date", "spend_at_level", "revenue_at_level",
    "conversions_at_level", "roas_at_level", "reported_spend", "reported_revenue", "reported_roas",
    "is_monthly_highest_flag", "bonus_amount", "was_monthly_top_performer", "months_as_top_performer",
)

# Attributes of the rows: fact column -> scorecard column, each the earliest non-NULL value.
PROFILE_EARLIEST: tuple[tuple[str, str], ...] = (
    ("Ad_Id", "Ad_Id"), ("Campaign_Id", "campaign_id"), ("Campaign_Name", "campaign_name"),
    ("Adset_Id", "adset_id"), ("Adset_Name", "adset_name"),
    ("Creative_Thumbnail_URL_Fixed", "main_thumbnail"), ("Creative_Facebook_URL_Fixed", "main_facebook_url"),
)
# Attributes of the name alone: column of ``name_attributes`` -> scorecard column.
PROFILE_NAMED: tuple[tuple[str, str], ...] = (
    ("CreativeType", "creative_type"), ("Copywriter", "copywriter"), ("Actor", "actor"), ("Editor", "editor"),
    ("Week_Tag", "week_tag"), ("Awareness", "awareness"), ("Angle", "angle"), ("Hook", "hook"), ("Product", "product"),
    ("Brief_Number", "Brief_Number"), ("CreativeStrategist", "CreativeStrategist"), ("Iteration_X_NetNew", "iteration_netnew"),
)


def scorecard_profile(fact: DataFrame, naming: NamingConfig = DEFAULT_NAMING) -> DataFrame:
    """The attributes of each name; ``naming`` is what the fact was built with."""
    seen = versions(fact, ["Ad_Name", *(src for src, _ in PROFILE_EARLIEST), "Ad_Creative_Link"], "Date")
    rows = seen.groupBy("Ad_Name").agg(
        *[earliest_value(src, "first_date", "Ad_Id").alias(dst) for src, dst in PROFILE_EARLIEST],
        F.max("last_date").alias("latest_date"), F.max("Ad_Creative_Link").alias("ad_creative_link"))
    kept = [c for c in rows.columns if c != "Ad_Name"]
    named = name_attributes(rows, DEFAULT_DATES.as_of, "Ad_Name", naming, kept)
    return named.select(F.col("ad_name").alias("Ad_Name"), *kept, *[F.col(src).alias(dst) for src, dst in PROFILE_NAMED])


def _keyed(df: DataFrame, name: str, tag: str) -> DataFrame:
    return df.withColumnRenamed(name, f"_{tag}_name")


def winner_scorecard(fact: DataFrame, links: DataFrame, tiers: TierConfig = DEFAULT_TIERS,
                     naming: NamingConfig = DEFAULT_NAMING) -> DataFrame:
    """The 42-column scorecard, one row per ad name, ordered by name (NULL first)."""
    daily = T.daily_totals(T.metric_rows(fact, "Ad_Name", "Date", T.FACT_METRICS))
    running = T.running_totals(daily)
    firsts = T.first_achievements(T.tier_days(running, tiers))
    highest = _keyed(T.highest_level(firsts), "ad_name", "h")
    lifetime = _keyed(T.lifetime_totals(running), "ad_name", "l")
    month_max = _keyed(T.monthly_max_level(firsts), "ad_name", "m")
    flags = _keyed(P.top_performer_flags(P.monthly_performance(daily), tiers), "ad_name", "f")
    lk = _keyed(links.select("ad_name", "creative_url", "thumbnail_url"), "ad_name", "k")
    b = scorecard_profile(fact, naming)
    name = b["Ad_Name"]
    joined = (
        b.join(lifetime, name.eqNullSafe(lifetime["_l_name"]), "left")
        .join(highest, name.eqNullSafe(highest["_h_name"]), "left")
        .join(month_max, highest["_h_name"].eqNullSafe(month_max["_m_name"])
              & (F.trunc(highest["achieved_date"], "month") == month_max["month_start"]), "left")
        .join(flags, name.eqNullSafe(flags["_f_name"]), "left")
        .join(lk, name == lk["_k_name"], "left")
    )
    monthly_highest = (
        F.col("achieved_date").isNotNull() & (F.col("level") == F.col("month_max_level"))
    )
    cols = {
        "Creative_Thumbnail_URL_Fixed": F.coalesce(F.col("main_thumbnail"), F.col("thumbnail_url")),
        "Creative_Facebook_URL_Fixed": F.coalesce(F.col("main_facebook_url"), F.col("creative_url")),
        "lifetime_spend": F.col("total_lifetime_spend"),
        "lifetime_revenue": F.col("total_lifetime_revenue"),
        "date": F.col("latest_date"),
        "highest_winner_type": F.col("winner_type"),
        "highest_level_num": F.col("level"),
        "highest_level_achieved_date": F.col("achieved_date"),
        "reported_spend": F.col("spend_at_level"),
        "reported_revenue": F.col("revenue_at_level"),
        "reported_roas": F.col("roas_at_level"),
        "is_monthly_highest_flag": F.when(F.coalesce(monthly_highest, F.lit(False)), 1).otherwise(0).cast("bigint"),
        "bonus_amount": T.bonus_of(F.col("level"), tiers),
        "was_monthly_top_performer": F.coalesce(F.col("was_monthly_top_performer"), F.lit(0)).cast("bigint"),
    }
    return joined.select(*[(cols[c] if c in cols else F.col(c)).alias(c) for c in SCORECARD_COLUMNS]).orderBy(
        F.col("Ad_Name").asc_nulls_first()
    )
