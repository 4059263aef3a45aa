"""The fact build and the fallback normalisation, checked against reports that have SQL.

The per-name columns of the fact must equal the per-name reports (each
matched against DuckDB elsewhere), and fallback rows must survive the trip
through the connector layout unchanged.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from adpulse.operators import tiers as T
from adpulse.operators.scorecard import winner_scorecard
from adpulse.plans import attributes, jobs


def distinct_rows(df):
    return sorted(set(map(tuple, df.collect())), key=repr)


def test_fact_per_name_columns_equal_the_per_name_reports(spark, root):
    base = str(root / "sf0.01")
    fact = jobs.build_fact(spark, base)
    fields = ["Brief_Number", "Hook", "Angle", "Copywriter", "RootCause"]
    got = fact.select(F.col("Ad_Name").alias("ad_name"), *fields, "Adset_First_Created_Time",
                      "CreativeStrategist", "Ad_Launch_Date")
    names = got.select("ad_name").distinct()
    want = (
        attributes.ad_name_fields(spark, base).select("ad_name", *fields)
        .join(attributes.first_created_per_name(spark, base), "ad_name")
        .join(attributes.creative_strategist(spark, base), "ad_name")
        .join(attributes.ad_launch_date(spark, base), "ad_name")
        .join(names, "ad_name", "left_semi")
    )
    assert distinct_rows(got.where(F.col("ad_name").isNotNull())) == distinct_rows(
        want.select(*got.columns).where(F.col("ad_name").isNotNull()))


def test_fact_campaign_columns_equal_the_taxonomy_report(spark, root):
    base = str(root / "sf0.01")
    fact = jobs.build_fact(spark, base).select(F.col("Campaign_Name").alias("campaign"), "Campaign_Type", "Campaign_Format")
    want = attributes.campaign_taxonomy(spark, base).join(fact.select("campaign").distinct(), "campaign", "left_semi")
    assert distinct_rows(fact.where(F.col("campaign").isNotNull())) == distinct_rows(
        want.where(F.col("campaign").isNotNull()))


def test_fallback_rows_round_trip_through_the_connector_layout(spark, root):
    base = str(root / "sf0.001")
    flat = jobs.fallback_flat(spark, base).where("day is not null")  # the connector layout has dated rows only
    imported = jobs.insights_to_import(spark, base)
    a = flat.select("Ad_ID", "Ad_Name", "day", "amount_spent", "Purchases", "Purchases_conversion_value",
                    "Creative_Facebook_URL", "Video_plays")
    b = imported.select("ad_id", "ad_name", "date", "spend", "actions_offsite_conversion_fb_pixel_purchase",
                        "action_values_omni_purchase", "link_url", "video_play_actions_video_view")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    fact = jobs.fallback_into_fact(spark, base)
    assert fact.count() == imported.count()
    assert fact.agg(F.sum("Spend")).first()[0] == imported.agg(F.sum("spend")).first()[0]


def test_scorecard_assembles_the_tier_results(spark, root):
    base = str(root / "sf0.01")
    fact, links = jobs.fact_table(spark, base, tempfile.mkdtemp(prefix="adpulse-card-"))
    card = winner_scorecard(fact, links)
    running = T.running_totals(T.daily_totals(T.metric_rows(fact, "Ad_Name", "Date", T.FACT_METRICS)))
    highest = T.highest_level(T.first_achievements(T.tier_days(running)))
    life = T.lifetime_totals(running)
    got = {r.Ad_Name: (r.total_lifetime_spend, r.highest_level_num, r.highest_level_achieved_date, r.bonus_amount,
                       r.is_monthly_highest_flag) for r in card.collect()}
    levels = {r.ad_name: (r.level, r.achieved_date) for r in highest.collect()}
    spends = {r.ad_name: r.total_lifetime_spend for r in life.collect()}
    bonus = {None: 0, 1: 25, 2: 50, 3: 150}
    want = {n: (spends[n], *levels.get(n, (None, None)), bonus[levels.get(n, (None,))[0]],
                1 if n in levels else 0) for n in spends}
    assert got == want
    names = [r.Ad_Name for r in card.collect()]
    assert names == sorted(names, key=lambda n: (n is not None, n or ""))
