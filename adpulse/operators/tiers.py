"""Winner tiers: daily totals, running totals, qualifying days and achievements.

The analytic key is the ad name: every ad id that shares a name is pooled,
across campaigns too, and a NULL name is one group. All operators take a
"metric rows" frame with the columns ``ad_name, date, spend, revenue,
purchases`` (see :func:`metric_rows`).

Plan shape. ``daily_totals`` is a hash aggregate with a map-side partial
step, so a name that holds a third of all rows is cut down to one row per
(partition, day) before the shuffle, and the shuffle itself is spread over
(name, day). The running-total window then shuffles by name only the daily
rows, at most one per calendar day, so no task ever holds more than a name's
day count. Everything after it (achievements, highest level, lifetime peaks)
keeps that hash partitioning by name and adds no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_TIERS, TierConfig

SUM_MONEY = "decimal(28,4)"

# Connector columns behind the three tier metrics.
CONNECTOR_METRICS = {
    "spend": "spend",
    "revenue": "action_values_omni_purchase",
    "purchases": "actions_offsite_conversion_fb_pixel_purchase",
}
# Fact-table columns behind the three tier metrics.
FACT_METRICS = {"spend": "Spend", "revenue": "Revenue", "purchases": "Purchases"}


def metric_rows(df: DataFrame, name: str = "ad_name", date: str = "date",
                metrics: dict[str, str] = CONNECTOR_METRICS) -> DataFrame:
    """Project any daily ad table onto ``ad_name, date, spend, revenue, purchases``."""
    return df.select(
        F.col(name).alias("ad_name"),
        F.col(date).alias("date"),
        F.col(metrics["spend"]).alias("spend"),
        F.col(metrics["revenue"]).alias("revenue"),
        F.col(metrics["purchases"]).alias("purchases"),
    )


def daily_totals(rows: DataFrame) -> DataFrame:
    """Spend, revenue and purchases per ad name and day; an all-NULL sum stays NULL."""
    return rows.groupBy("ad_name", "date").agg(
        F.sum("spend").cast(SUM_MONEY).alias("spend"),
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        F.sum("purchases").cast("bigint").alias("purchases"),
    )


def running_totals(daily: DataFrame) -> DataFrame:
    """Cumulative spend, revenue and conversions per name by date.

    A running total is NULL until the name's first non-NULL daily sum, and a
    NULL daily sum adds nothing.
    """
    w = Window.partitionBy("ad_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "ad_name",
        "date",
        F.sum("spend").over(w).cast(SUM_MONEY).alias("running_spend"),
        F.sum("revenue").over(w).cast(SUM_MONEY).alias("running_revenue"),
        F.sum("purchases").over(w).cast("bigint").alias("running_conversions"),
    )


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def qualifies(spend: Column, revenue: Column, cfg: TierConfig = DEFAULT_TIERS) -> Column:
    """Spend at least the first floor and revenue at least min_roas x spend (exact decimals)."""
    return (spend >= F.lit(cfg.min_spend)) & (revenue >= spend * F.lit(cfg.min_roas).cast("decimal(10,4)"))


def level_of(spend: Column, cfg: TierConfig = DEFAULT_TIERS) -> Column:
    """Number of spend floors reached (1 to len(level_floors))."""
    expr = None
    for level in range(len(cfg.level_floors), 1, -1):
        hit = spend >= F.lit(cfg.level_floors[level - 1])
        expr = F.when(hit, F.lit(level)) if expr is None else expr.when(hit, F.lit(level))
    return (F.lit(1) if expr is None else expr.otherwise(F.lit(1))).cast("bigint")


def winner_label(level: Column) -> Column:
    return F.concat(F.lit("Level "), level.cast("string"), F.lit(" Winner"))


def bonus_of(level: Column, cfg: TierConfig = DEFAULT_TIERS) -> Column:
    """Bonus for a highest level; 0 for none."""
    expr = None
    for lvl, amount in cfg.bonuses:
        hit = level == F.lit(lvl)
        expr = F.when(hit, F.lit(amount)) if expr is None else expr.when(hit, F.lit(amount))
    return expr.otherwise(F.lit(0)).cast("bigint")


def with_levels(running: DataFrame, cfg: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Adds ``level``: the tier of a qualifying day, NULL on other days."""
    ok = qualifies(F.col("running_spend"), F.col("running_revenue"), cfg)
    return running.withColumn("level", F.when(ok, level_of(F.col("running_spend"), cfg)))


def tier_days(running: DataFrame, cfg: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Every qualifying (name, day) with its level, label, running figures and ROAS."""
    return (
        with_levels(running, cfg)
        .where(F.col("level").isNotNull())
        .select(
            "ad_name",
            "date",
            "level",
            winner_label(F.col("level")).alias("winner_type"),
            "running_spend",
            "running_revenue",
            "running_conversions",
            ratio(F.col("running_revenue"), F.col("running_spend")).alias("roas"),
        )
    )


def first_achievements(days: DataFrame) -> DataFrame:
    """First qualifying day of each (name, level) with the running figures on it.

    Levels may be skipped and a later fall in ROAS revokes nothing.
    """
    w = Window.partitionBy("ad_name", "level").orderBy("date")
    return (
        days.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") == 1)
        .select(
            "ad_name",
            "level",
            F.col("date").alias("achieved_date"),
            F.col("running_spend").alias("spend_at_level"),
            F.col("running_revenue").alias("revenue_at_level"),
            F.col("running_conversions").alias("conversions_at_level"),
            F.col("roas").alias("roas_at_level"),
        )
    )


def highest_level(achievements: DataFrame) -> DataFrame:
    """Top achievement per name: highest level, then latest date."""
    w = Window.partitionBy("ad_name").orderBy(F.col("level").desc(), F.col("achieved_date").desc())
    return (
        achievements.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") == 1)
        .select(
            "ad_name",
            "level",
            winner_label(F.col("level")).alias("winner_type"),
            "achieved_date",
            "spend_at_level",
            "revenue_at_level",
            "conversions_at_level",
            "roas_at_level",
        )
    )


def name_levels(running: DataFrame, cfg: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Highest level per name over all its days, 0 for names that never qualified.

    Every name has running rows, so this covers winners and non-winners
    without a join.
    """
    return (
        with_levels(running, cfg)
        .groupBy("ad_name")
        .agg(F.coalesce(F.max("level"), F.lit(0)).cast("bigint").alias("highest_level"))
        .withColumn("bonus_amount", bonus_of(F.col("highest_level"), cfg))
    )


def lifetime_totals(running: DataFrame) -> DataFrame:
    """Peaks of the running sums per name; a refund after the peak does not lower them."""
    return (
        running.groupBy("ad_name")
        .agg(
            F.max("running_spend").alias("total_lifetime_spend"),
            F.max("running_revenue").alias("total_lifetime_revenue"),
            F.max("running_conversions").alias("total_lifetime_conversions"),
        )
        .withColumn("lifetime_roas", ratio(F.col("total_lifetime_revenue"), F.col("total_lifetime_spend")))
    )


def monthly_max_level(achievements: DataFrame) -> DataFrame:
    """Highest level first reached in each calendar month, per name."""
    return achievements.groupBy("ad_name", F.trunc("achieved_date", "month").alias("month_start")).agg(
        F.max("level").cast("bigint").alias("month_max_level")
    )


def queue_replay(running: DataFrame, cfg: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Days on which a daily run would queue a new, higher tier for a name.

    A run on day D queues the highest level reached so far when it exceeds
    every level queued before, which happens exactly on the qualifying days
    whose level beats all earlier qualifying days of the name.
    """
    w = Window.partitionBy("ad_name").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    leveled = with_levels(running, cfg)
    return (
        leveled.withColumn("prior", F.coalesce(F.max("level").over(w), F.lit(0)))
        .where(F.col("level") > F.col("prior"))
        .select(
            "ad_name",
            F.col("date").alias("queued_on"),
            "level",
            winner_label(F.col("level")).alias("winner_type"),
            "running_spend",
            "running_revenue",
        )
    )


def weekly_progress(replay: DataFrame) -> DataFrame:
    """Per Sunday-start week, the names that reached a higher tier in it.

    Built from :func:`queue_replay` rows (days a new, higher tier was
    reached): the week's highest new level, the first day of the week it
    moved up, and the level held before the week (0 if none). The window
    runs per name over at most one row per week.
    """
    weekly = replay.groupBy(
        "ad_name", F.date_sub(F.col("queued_on"), F.dayofweek(F.col("queued_on")) - 1).alias("week_start")
    ).agg(F.max("level").alias("new_level"), F.min("queued_on").alias("first_moved_on"))
    w = Window.partitionBy("ad_name").orderBy("week_start")
    return weekly.select(
        "week_start",
        "ad_name",
        F.coalesce(F.lag("new_level").over(w), F.lit(0)).cast("bigint").alias("previous_level"),
        F.col("new_level").cast("bigint").alias("new_level"),
        "first_moved_on",
    )
