"""The conformed daily fact table built from connector rows.

The build keeps rows created on or before the run date (or with no creation
time), derives campaign taxonomy, naming-convention fields, tags, calendar
columns and filled creative links, and adds each name's first creation date.

Everything that depends on the ad name alone (about 25 regex and split
expressions, the first creation date and the link lookup) is computed once
per distinct name and joined back on the name. The name-level table is small;
adaptive execution broadcasts it when its measured size allows and otherwise
runs a sort-merge join whose skewed partitions (one evergreen name can hold a
large share of the rows) it splits. A per-name window over the raw rows would
instead put a hot name whole into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_NAMING, NamingConfig
from adpulse.functions import naming as N
from adpulse.functions.calendar import week_start_sunday
from adpulse.functions.parsing import blank_to_null, parse_created_time, utc_date
from adpulse.operators.profile import name_attributes

# Column order of the fact table.
FACT_COLUMNS: tuple[str, ...] = (
    "Ad_Id", "Ad_Name", "Campaign_Id", "Campaign_Name", "Adset_Id", "Adset_Name", "Adset_Created_Time",
    "Campaign_Type", "Campaign_Format", "Brief_Number", "Hook", "Iteration_X_NetNew", "Parent_Brief_Id",
    "Angle", "CreativeType", "Copywriter", "NA_Col", "Editor", "Week_Tag", "Awareness", "Ad_Launch_Date",
    "Product", "SubAngle", "CreativeStrategist", "Actor", "Script", "Mechanism",
    "ScrollStopper_3sec_vid_ID", "Hook_text_3secs_ID", "RootCause", "Creative_Thumbnail_URL_Fixed",
    "Creative_Facebook_URL_Fixed", "Revenue", "Add_to_Cart", "Initiate_Checkout", "Purchases",
    "3SecondVideoPlays", "Average_Play_Time", "VideoPlaysat100", "Video_Plays", "Clicks", "Impressions",
    "Link_Clicks", "Ad_Creative_Link", "Spend", "Ad_Created_Time", "Date", "Week_First_Day",
    "Days_Till_Creative_Launched", "Adset_First_Created_Time",
)

# Connector metric columns and their names in the fact table.
METRIC_RENAMES: tuple[tuple[str, str], ...] = (
    ("action_values_omni_purchase", "Revenue"),
    ("actions_add_to_cart", "Add_to_Cart"),
    ("actions_initiate_checkout", "Initiate_Checkout"),
    ("actions_offsite_conversion_fb_pixel_purchase", "Purchases"),
    ("three_second_video_plays", "3SecondVideoPlays"),
    ("video_avg_time_watched_actions_video_view", "Average_Play_Time"),
    ("video_p100_watched_actions_video_view", "VideoPlaysat100"),
    ("video_play_actions_video_view", "Video_Plays"),
    ("clicks", "Clicks"),
    ("impressions", "Impressions"),
    ("link_clicks", "Link_Clicks"),
)


def created_filter(raw: str = "ad_created_time", as_of: dt.date | None = None):
    """Keep a row when its raw creation time is NULL or parses to a UTC date <= ``as_of``."""
    parsed_day = utc_date(parse_created_time(F.col(raw)))
    return F.col(raw).isNull() | F.coalesce(parsed_day <= F.lit(as_of), F.lit(False))


def filter_created(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows created on or before ``as_of``; unparsable and future creation times are dropped."""
    return rows.where(created_filter(as_of=as_of))


def calendar_columns(rows: DataFrame, as_of: dt.date) -> DataFrame:
    created = parse_created_time(F.col("ad_created_time"))
    return rows.withColumn("Week_First_Day", week_start_sunday(F.col("date"))).withColumn(
        "Days_Till_Creative_Launched", F.datediff(F.lit(as_of), utc_date(created)).cast("bigint")
    )


def first_created(rows: DataFrame) -> DataFrame:
    """UTC date of the earliest parsed creation time per name (NULL when none parses)."""
    return rows.groupBy("ad_name").agg(
        utc_date(F.min(parse_created_time(F.col("ad_created_time")))).alias("Adset_First_Created_Time")
    )


def fill_links(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Fill blank own URLs from the one-link-per-name lookup.

    The row's own trimmed value wins unless it is blank; then the lookup's
    value is used as it is (its ``''`` included). NULL names get no lookup.
    """
    lk = links.select(
        F.col("ad_name").alias("_lk_name"),
        F.col("creative_url").alias("_lk_url"),
        F.col("thumbnail_url").alias("_lk_thumb"),
    )
    joined = rows.join(lk, rows["ad_name"] == lk["_lk_name"], "left")
    return joined.withColumn(
        "Creative_Thumbnail_URL_Fixed", F.coalesce(blank_to_null(F.col("creative_thumbnail_url")), F.col("_lk_thumb"))
    ).withColumn(
        "Creative_Facebook_URL_Fixed", F.coalesce(blank_to_null(F.col("link_url")), F.col("_lk_url"))
    ).drop("_lk_name", "_lk_url", "_lk_thumb")


def name_columns(names: DataFrame, links: DataFrame, as_of: dt.date, cfg: NamingConfig = DEFAULT_NAMING) -> DataFrame:
    """Naming attributes and link lookup of names that come with their first creation date."""
    attrs = name_attributes(names, as_of, "ad_name", cfg, keep=["Adset_First_Created_Time"])
    lk = links.select(
        F.col("ad_name").alias("_lk_name"),
        F.col("creative_url").alias("_lk_url"),
        F.col("thumbnail_url").alias("_lk_thumb"),
    )
    return attrs.join(lk, attrs["ad_name"] == lk["_lk_name"], "left").drop("_lk_name")


def row_columns(kept: DataFrame, as_of: dt.date, extra: Sequence[str] = ()) -> DataFrame:
    """The fact columns that a row tells by itself; blank creative links are NULL, to be filled by name."""
    created = parse_created_time(F.col("ad_created_time"))
    campaign = F.col("campaign")
    cols = {
        "Ad_Id": F.col("ad_id"),
        "Ad_Name": F.col("ad_name"),
        "Campaign_Id": F.col("campaign_id"),
        "Campaign_Name": campaign,
        "Adset_Id": F.col("adset_id"),
        "Adset_Name": F.col("adset_name"),
        "Adset_Created_Time": created,
        "Campaign_Type": N.campaign_type(campaign),
        "Campaign_Format": N.campaign_format(campaign),
        "Creative_Thumbnail_URL_Fixed": blank_to_null(F.col("creative_thumbnail_url")),
        "Creative_Facebook_URL_Fixed": blank_to_null(F.col("link_url")),
        "Ad_Creative_Link": F.col("link_url"),
        "Spend": F.col("spend"),
        "Ad_Created_Time": created,
        "Date": F.col("date"),
        "Week_First_Day": week_start_sunday(F.col("date")),
        "Days_Till_Creative_Launched": F.datediff(F.lit(as_of), utc_date(created)).cast("bigint"),
    }
    for src, dst in METRIC_RENAMES:
        cols[dst] = F.col(src)
    return kept.select(*[c.alias(name) for name, c in cols.items()], *extra)


def join_names(rows: DataFrame, names: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The fact table from :func:`row_columns` and :func:`name_columns`."""
    names = names.withColumnRenamed("ad_name", "_name")
    joined = rows.join(names, rows["Ad_Name"].eqNullSafe(names["_name"]), "left")
    filled = {
        "Creative_Thumbnail_URL_Fixed": F.coalesce("Creative_Thumbnail_URL_Fixed", "_lk_thumb"),
        "Creative_Facebook_URL_Fixed": F.coalesce("Creative_Facebook_URL_Fixed", "_lk_url"),
    }
    return joined.select(*[filled.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS], *extra)


def build_fact(rows: DataFrame, links: DataFrame, as_of: dt.date, cfg: NamingConfig = DEFAULT_NAMING,
               extra: Sequence[str] = ()) -> DataFrame:
    """Connector-layout rows to the 50-column fact table; columns of ``rows`` named in ``extra`` follow."""
    kept = filter_created(rows, as_of)
    return join_names(row_columns(kept, as_of, extra), name_columns(first_created(kept), links, as_of, cfg), extra)
