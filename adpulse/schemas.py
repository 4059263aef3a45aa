"""Declared schemas of every input and output table.

Readers always pass these schemas; nothing is inferred. Money is
``decimal(18,4)`` in one currency and every timestamp is UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
S, L, D, DT, TS, DBL, I, B = (
    T.StringType(), T.LongType(), T.DecimalType(18, 4), T.DateType(),
    T.TimestampType(), T.DoubleType(), T.IntegerType(), T.BooleanType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACTION_LIST = T.ArrayType(_struct(("action_type", S), ("value", S)))

AD_ACCOUNTS = _struct(
    ("account_id", S), ("account_name", S), ("currency", S), ("timezone_name", S),
    ("account_status", S), ("created_time", TS),
)
CAMPAIGN_ENTITIES = _struct(
    ("campaign_id", S), ("account_id", S), ("name", S), ("objective", S), ("status", S),
    ("created_time", TS), ("updated_time", TS),
)
ADSET_ENTITIES = _struct(
    ("adset_id", S), ("campaign_id", S), ("name", S), ("daily_budget", MONEY), ("status", S),
    ("created_time", TS), ("updated_time", TS),
)
AD_ENTITIES = _struct(
    ("ad_id", S), ("adset_id", S), ("name", S), ("status", S), ("creative_id", S),
    ("created_time", TS), ("updated_time", TS),
)

# Warehouse connector rows: ad x day, no key enforced.
CONNECTOR_ROWS = _struct(
    ("ad_id", S), ("ad_name", S), ("campaign_id", S), ("campaign", S), ("adset_id", S),
    ("adset_name", S), ("ad_created_time", S), ("date", DT), ("creative_thumbnail_url", S),
    ("link_url", S), ("spend", MONEY), ("action_values_omni_purchase", MONEY),
    ("actions_add_to_cart", L), ("actions_initiate_checkout", L),
    ("actions_offsite_conversion_fb_pixel_purchase", L), ("three_second_video_plays", L),
    ("video_avg_time_watched_actions_video_view", DBL), ("video_p100_watched_actions_video_view", L),
    ("video_play_actions_video_view", L), ("clicks", L), ("impressions", L), ("link_clicks", L),
    ("synced_at", TS),
)

# Fallback API records as landed; page and pos give the arrival order in a fetch.
INSIGHT_RECORDS = _struct(
    ("account_id", S), ("campaign_id", S), ("campaign_name", S), ("adset_id", S),
    ("adset_name", S), ("ad_id", S), ("ad_name", S), ("spend", S), ("clicks", S),
    ("impressions", S), ("inline_link_clicks", S), ("date_start", S), ("date_stop", S),
    ("actions", ACTION_LIST), ("action_values", ACTION_LIST), ("cost_per_action_type", ACTION_LIST),
    ("video_play_actions", ACTION_LIST), ("video_p100_watched_actions", ACTION_LIST),
    ("video_avg_time_watched_actions", ACTION_LIST), ("page", I), ("pos", I), ("fetched_at", TS),
)

LINK = _struct(("link", S))
CREATIVE = _struct(
    ("object_story_spec", _struct(("link_data", LINK), ("video_data", LINK))),
    ("effective_object_story_id", S), ("thumbnail_url", S), ("image_url", S),
)
CREATIVE_RESPONSES = _struct(("ad_id", S), ("status", I), ("creative", CREATIVE), ("fetched_at", TS))

# Queue and ledger share 19 columns; the queue adds queued_at, the ledger reported_at.
WINNER_COLUMNS = _struct(
    ("ad_id", S), ("ad_name", S), ("spend", MONEY), ("revenue", MONEY), ("campaign_name", S),
    ("roas", DBL), ("editor", S), ("brief_type", S), ("segment", S), ("creative_facebook_url", S),
    ("achieved_date", DT), ("winner_type", S), ("bonus", L), ("is_same_month_progression", B),
    ("is_cross_month_progression", B), ("previous_level", S), ("previous_achievement_date", DT),
    ("months_since_last_level", L), ("progression_path", S),
)
UNREPORTED_WINNERS = T.StructType(WINNER_COLUMNS.fields + [T.StructField("queued_at", TS, True)])
REPORTED_WINNERS = T.StructType(WINNER_COLUMNS.fields + [T.StructField("reported_at", TS, True)])

ALERT_RECEIPTS = _struct(
    ("receipt_id", L), ("ad_name", S), ("winner_type", S), ("channel", S),
    ("delivery_status", S), ("delivered_at", TS), ("error_text", S),
)

# Staged fallback rows: 27 columns in fixed order.
FLAT = _struct(
    ("Account_ID", S), ("Campaign_ID", S), ("Campaign_name", S), ("Ad_ID", S), ("Ad_Name", S),
    ("Adset_ID", S), ("Adset_Name", S), ("Clicks_all", DBL), ("Link_Clicks", DBL),
    ("amount_spent", MONEY), ("Impressions", DBL), ("Video_plays", L),
    ("Video_plays_at_100_percent", L), ("Three_second_video_plays", L),
    ("Video_average_play_time", DBL), ("Purchases", L), ("Purchases_conversion_value", MONEY),
    ("Initiated_Checkout", L), ("Initiated_Checkout_Value", MONEY), ("Add_to_Cart", L),
    ("Add_to_Cart_Value", MONEY), ("Creative_Facebook_URL", S), ("Country", S), ("Currency", S),
    ("Creative_thumbnail_URL", S), ("Adset_creation_time", TS), ("day", DT),
)

# Alert outbox: one structured record per pending winner, keyed for idempotency.
OUTBOX = _struct(
    ("alert_key", S), ("ad_name", S), ("winner_type", S), ("campaign_name", S), ("spend", MONEY),
    ("revenue", MONEY), ("roas", DBL), ("achieved_date", DT), ("bonus", L),
    ("creative_facebook_url", S), ("payload", S), ("emitted_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "ad_accounts": AD_ACCOUNTS,
    "campaign_entities": CAMPAIGN_ENTITIES,
    "adset_entities": ADSET_ENTITIES,
    "ad_entities": AD_ENTITIES,
    "connector_rows": CONNECTOR_ROWS,
    "insight_records": INSIGHT_RECORDS,
    "creative_responses": CREATIVE_RESPONSES,
    "reported_winners": REPORTED_WINNERS,
    "unreported_winners": UNREPORTED_WINNERS,
    "alert_receipts": ALERT_RECEIPTS,
}
