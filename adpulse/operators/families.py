"""Families of creative briefs: an original idea with all iterations descended from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_NAMING, DEFAULT_TIERS, NamingConfig, TierConfig
from adpulse.functions import naming as N
from adpulse.operators import tiers as T
from adpulse.operators.graph import components


def brief_families(rows: DataFrame, naming: NamingConfig = DEFAULT_NAMING, tiers: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Briefs, ad names, winners, spend and revenue of each family, named after its smallest brief id.

    ``rows`` has ad_name, date, spend, revenue and purchases. New-style names
    carry their brief and the brief it iterates on; briefs linked through any
    number of such steps are one family, also through a brief without ads of
    its own. Legacy names belong to none. A row without a date counts for the
    sums but makes no winner.
    """
    named = rows.where(N.is_new_style(F.col("ad_name"), naming))
    brief = N.name_field(F.col("ad_name"), "Brief_Number", naming)
    parent = N.name_field(F.col("ad_name"), "Parent_Brief_Id", naming)
    links = named.select(brief.alias("a"), parent.alias("b")).where(N.is_new_style(F.col("b"), naming)).distinct()
    family = components(rows.sparkSession, links)

    daily = T.daily_totals(named)
    levels = T.name_levels(T.running_totals(daily.where("date is not null")), tiers).select("ad_name", "highest_level")
    names = daily.groupBy("ad_name").agg(F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue")).join(levels, "ad_name", "left")
    # One row per brief first, so a large family is no heavy group.
    briefs = names.groupBy(brief.alias("brief")).agg(
        F.count("*").alias("ad_names"), F.count_if(F.col("highest_level") > 0).alias("winners"),
        F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"))
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(T.SUM_MONEY).alias(c)
    return (briefs.join(family, briefs["brief"] == family["node"], "left")
            .groupBy(F.coalesce("component", "brief").alias("family"))
            .agg(F.count("*").alias("briefs"), F.sum("ad_names").alias("ad_names"), F.sum("winners").alias("winners"),
                 money("spend"), money("revenue")))
