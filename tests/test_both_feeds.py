"""The fact of both feeds on rows built here: an outage of the connector loses no spend."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adpulse.plans import jobs
from adpulse.schemas import TABLES

D = dt.date


def table(spark, folder, name, rows):
    schema = TABLES[name]
    full = [tuple({**dict.fromkeys(schema.fieldNames()), **r}[c] for c in schema.fieldNames()) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


def test_outage_day_lifts_a_name_into_a_tier(spark, tmp_path):
    synced = {"ad_id": "1", "ad_name": "promo", "campaign_id": "c", "spend": Decimal(600), "action_values_omni_purchase": Decimal(1200)}
    landed = {"account_id": "act_1", "ad_id": "1", "ad_name": "promo", "campaign_id": "c", "fetched_at": dt.datetime(2025, 9, 9),
              "page": 0, "pos": 0, "spend": "500", "clicks": "7", "action_values": [("purchase", "900")]}
    table(spark, tmp_path, "campaign_entities", [{"campaign_id": "c", "account_id": "act_1"}])
    table(spark, tmp_path, "creative_responses", [])
    table(spark, tmp_path, "connector_rows", [
        {**synced, "date": D(2025, 9, 1)},
        # Dropped for its creation time, yet it covers its day.
        {**synced, "date": D(2025, 9, 3), "ad_created_time": "2026-05-05"}])
    table(spark, tmp_path, "insight_records", [
        {**landed, "date_start": "2025-09-01"}, {**landed, "date_start": "2025-9-2"}, {**landed, "date_start": "2025-09-03"},
        {**landed, "date_start": "2025-09-02", "spend": "1", "fetched_at": dt.datetime(2025, 9, 8)},
        {**landed, "date_start": "2025-02-30"}, {**landed, "date_start": "2025-09-02", "ad_id": None}])
    rows = jobs.fact_from_both_feeds(spark, str(tmp_path)).orderBy("date").collect()
    assert [(r.source, r.account_id, r.date, r.spend, r.revenue) for r in rows] == [
        ("primary", "act_1", D(2025, 9, 1), 600, 1200), ("fallback", "act_1", D(2025, 9, 2), 500, 900)]
    card = jobs.winner_scorecard(spark, str(tmp_path)).where(F.col("Ad_Name") == "promo").first()
    assert (card.total_lifetime_spend, card.highest_level_num, card.highest_level_achieved_date) == (1100, 1, D(2025, 9, 2))
