"""The raw fallback API feed: typed metrics, arrival dedup, gaps, creatives, failover.

Records land as they were fetched: one fetch is an ``(account_id,
fetched_at)`` pair and ``page``/``pos`` give arrival order inside it. All
row logic is column expressions over each record (one narrow stage); the
only shuffles are the dedup and set operations keyed by account, ad and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_INGEST, IngestConfig
from adpulse.functions import actions as A
from adpulse.functions.calendar import day_range
from adpulse.functions.parsing import INTEGER_RE, NUMBER_RE, parse_day, parse_decimal, parse_double, trim_space
from adpulse.schemas import FLAT

ARRIVAL = ("account_id", "ad_id", "page", "pos", "fetched_at")


def with_day(records: DataFrame) -> DataFrame:
    """Adds ``day``: the first ten characters of ``date_start`` as a real date, else NULL."""
    return records.withColumn("day", parse_day(F.col("date_start")))


def null_to_empty(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def scalar_metrics(records: DataFrame) -> DataFrame:
    """Text metrics and start date of every record as typed values (0 for bad numbers)."""
    return records.select(
        "account_id",
        null_to_empty("ad_id").alias("ad_id"),
        null_to_empty("ad_name").alias("ad_name"),
        "page",
        "pos",
        "fetched_at",
        parse_day(F.col("date_start")).alias("day"),
        F.coalesce(parse_decimal(F.col("spend"), 18, 4), F.lit(0).cast("decimal(18,4)")).alias("spend"),
        F.coalesce(parse_double(F.col("clicks")), F.lit(0.0)).alias("clicks"),
        F.coalesce(parse_double(F.col("inline_link_clicks")), F.lit(0.0)).alias("link_clicks"),
        F.coalesce(parse_double(F.col("impressions")), F.lit(0.0)).alias("impressions"),
    )


def count_columns(cfg: IngestConfig = DEFAULT_INGEST) -> dict[str, Column]:
    acts = F.col("actions")
    return {
        "purchases": A.first_count(acts, cfg.purchase_type),
        "add_to_cart": A.first_count(acts, cfg.add_to_cart_type),
        "initiated_checkout": A.first_nonzero_count(acts, cfg.checkout_types),
        "three_second_video_plays": A.first_count(acts, cfg.three_second_view_type),
        "video_plays_at_100_percent": A.first_count(F.col("video_p100_watched_actions"), cfg.p100_type),
    }


def action_counts(records: DataFrame, cfg: IngestConfig = DEFAULT_INGEST) -> DataFrame:
    """Purchase, cart, checkout and video-view counts from each record's action lists."""
    counts = count_columns(cfg)
    return records.select(*ARRIVAL, *[c.alias(n) for n, c in counts.items()])


def value_columns(cfg: IngestConfig = DEFAULT_INGEST) -> dict[str, Column]:
    counts = count_columns(cfg)
    vals, costs = F.col("action_values"), F.col("cost_per_action_type")
    fb = cfg.cost_fallback
    return {
        "purchase_value": A.conversion_value(vals, costs, counts["purchases"], cfg.purchase_value_types, fb),
        "checkout_value": A.conversion_value(vals, costs, counts["initiated_checkout"], cfg.checkout_types, fb),
        "cart_value": A.conversion_value(vals, costs, counts["add_to_cart"], cfg.cart_value_types, fb),
    }


def conversion_values(records: DataFrame, cfg: IngestConfig = DEFAULT_INGEST) -> DataFrame:
    """Purchase, checkout and cart values with the cost-based fallback."""
    return records.select(*ARRIVAL, *[c.alias(n) for n, c in value_columns(cfg).items()])


def video_columns(cfg: IngestConfig = DEFAULT_INGEST) -> dict[str, Column]:
    return {
        "video_plays": A.summed_count(F.col("video_play_actions"), cfg.video_play_type),
        "video_average_play_time": A.summed_value(F.col("video_avg_time_watched_actions")) / F.lit(cfg.play_time_divisor),
    }


def video_metrics(records: DataFrame, cfg: IngestConfig = DEFAULT_INGEST) -> DataFrame:
    """Video plays and average play time in seconds per record."""
    return records.select(*ARRIVAL, *[c.alias(n) for n, c in video_columns(cfg).items()])


def flatten(records: DataFrame, cfg: IngestConfig = DEFAULT_INGEST) -> DataFrame:
    """Records to the 27-column daily ad layout, plus the arrival columns.

    URLs, country and currency start as ``''``; the creation time is NULL.
    """
    counts = count_columns(cfg)
    values = value_columns(cfg)
    video = video_columns(cfg)
    empty = F.lit("")
    cols = {
        "Account_ID": F.col("account_id"),
        "Campaign_ID": null_to_empty("campaign_id"),
        "Campaign_name": null_to_empty("campaign_name"),
        "Ad_ID": null_to_empty("ad_id"),
        "Ad_Name": null_to_empty("ad_name"),
        "Adset_ID": null_to_empty("adset_id"),
        "Adset_Name": null_to_empty("adset_name"),
        "Clicks_all": F.coalesce(parse_double(F.col("clicks")), F.lit(0.0)),
        "Link_Clicks": F.coalesce(parse_double(F.col("inline_link_clicks")), F.lit(0.0)),
        "amount_spent": F.coalesce(parse_decimal(F.col("spend"), 18, 4), F.lit(0).cast("decimal(18,4)")),
        "Impressions": F.coalesce(parse_double(F.col("impressions")), F.lit(0.0)),
        "Video_plays": video["video_plays"],
        "Video_plays_at_100_percent": counts["video_plays_at_100_percent"],
        "Three_second_video_plays": counts["three_second_video_plays"],
        "Video_average_play_time": video["video_average_play_time"],
        "Purchases": counts["purchases"],
        "Purchases_conversion_value": values["purchase_value"],
        "Initiated_Checkout": counts["initiated_checkout"],
        "Initiated_Checkout_Value": values["checkout_value"],
        "Add_to_Cart": counts["add_to_cart"],
        "Add_to_Cart_Value": values["cart_value"],
        "Creative_Facebook_URL": empty,
        "Country": empty,
        "Currency": empty,
        "Creative_thumbnail_URL": empty,
        "Adset_creation_time": F.lit(None).cast("timestamp"),
        "day": parse_day(F.col("date_start")),
    }
    return records.select(
        *[cols[f.name].cast(f.dataType).alias(f.name) for f in FLAT.fields],
        "fetched_at", "page", "pos",
    )


def unreadable(records: DataFrame, cfg: IngestConfig = DEFAULT_INGEST) -> Column:
    """Names of a record's columns whose values the ingest can't read and would load as zero, joined by ``', '``."""
    def bad(value: Column, pattern: str) -> Column:
        return ~F.coalesce(trim_space(value).rlike(pattern), F.lit(False))

    def bad_entry(column: str, types: Sequence[str], pattern: str) -> Column:
        entries = F.coalesce(F.col(column), F.array().cast(records.schema[column].dataType))
        wanted = lambda e: F.coalesce(e["action_type"].isin(list(types)), F.lit(False))
        return F.exists(entries, lambda e: wanted(e) & bad(e["value"], pattern))

    faults = {
        "ad_id": null_to_empty("ad_id") == "",
        **{c: bad(F.col(c), NUMBER_RE) for c in ("spend", "clicks", "impressions")},
        "date_start": parse_day(F.col("date_start")).isNull(),
        "actions": bad_entry("actions", [cfg.purchase_type], INTEGER_RE),
        "action_values": bad_entry("action_values", cfg.purchase_value_types, NUMBER_RE),
    }
    return F.concat_ws(", ", *(F.when(is_bad, F.lit(name)) for name, is_bad in faults.items()))


def _ascending(col: str, descending: bool = False) -> list[Column]:
    """Sort-key fields that order ``col`` ascending (or descending), NULL last, under ``min``."""
    c = F.col(col)
    key = -F.unix_micros(c) if descending and col == "fetched_at" else (-c if descending else c)
    return [c.isNull().alias(f"_null_{col}"), key.alias(f"_key_{col}")]


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    descending: Sequence[str] = ()) -> DataFrame:
    """Keeps one row per ``keys`` (NULL keys group together): the first in ``order``.

    Columns in ``descending`` sort latest first; NULLs sort last. This is an
    aggregate (``min`` over a struct of the sort keys and the row), not a
    window: repeated rows are reduced map-side before the shuffle, so a group
    of copies holding a large share of all rows never lands whole in one
    task. Remaining ties are broken by the rest of the row.
    """
    rest = [c for c in df.columns if c not in keys]
    sort_fields = [f for c in order for f in _ascending(c, c in descending)]
    packed = F.struct(*sort_fields, *[F.col(c).alias(c) for c in rest])
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in rest]
    ).select(*df.columns)


def first_arrivals(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("page", "pos")) -> DataFrame:
    """Keeps the first row to arrive per ``keys``: smallest ``order`` values."""
    return first_per_group(df, keys, order)


def in_range(day: Column, since: dt.date, until: dt.date) -> Column:
    return (day >= F.lit(since)) & (day <= F.lit(until))


def account_days(rows: DataFrame, since: dt.date, until: dt.date, account: str = "account_id",
                 day: str = "day") -> DataFrame:
    """Distinct (account, day) pairs with data inside the range."""
    return (
        rows.where(in_range(F.col(day), since, until))
        .select(F.col(account).alias("account_id"), F.col(day).alias("day"))
        .distinct()
    )


def day_spine(accounts: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """Every account x day of the inclusive range; empty when the range is reversed.

    A generator (``explode``) on each account row, not a join.
    """
    return accounts.select("account_id", F.explode(day_range(since, until)).alias("day"))


def account_day_gaps(rows: DataFrame, since: dt.date, until: dt.date, account: str = "account_id",
                     day: str = "day") -> DataFrame:
    """Days of the range on which an account that has data in it has no row at all."""
    seen = account_days(rows, since, until, account, day)
    spine = day_spine(seen.select("account_id").distinct(), since, until)
    return spine.join(seen, ["account_id", "day"], "left_anti")


def empty_accounts(accounts: DataFrame, rows: DataFrame, since: dt.date, until: dt.date,
                   account: str = "account_id", day: str = "day") -> DataFrame:
    """Requested accounts with no row in the range."""
    seen = account_days(rows, since, until, account, day).select("account_id").distinct()
    return accounts.join(seen, "account_id", "left_anti")


def backfill(fetched: DataFrame, refetched: DataFrame, gaps: DataFrame,
             account: str = "account_id", day: str = "day") -> DataFrame:
    """Adds one re-read of each missing account-day to the fetched rows.

    Only re-read rows of a gap are added; a day that is still empty stays
    empty (no rows are invented) and nothing is retried.
    """
    g = gaps.select(F.col("account_id").alias(account), F.col("day").alias(day))
    return fetched.unionByName(refetched.join(g, [account, day], "left_semi"))


def ads_to_enrich(rows: DataFrame, ad_id: str = "ad_id") -> DataFrame:
    """Distinct non-empty ad ids: the work list for creative lookups."""
    return rows.where(F.col(ad_id).isNotNull() & (F.col(ad_id) != "")).select(F.col(ad_id).alias("ad_id")).distinct()


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest creative lookup (largest ``fetched_at``) of each ad id."""
    return responses.groupBy("ad_id").agg(
        F.max(F.struct("fetched_at", "status", "creative")).alias("r")
    ).select("ad_id", "r.status", "r.creative")


def _present(col: Column) -> Column:
    return F.when(col != "", col)


def creative_urls(responses: DataFrame, cfg: IngestConfig = DEFAULT_INGEST) -> DataFrame:
    """Landing URL and thumbnail of each ad from its latest lookup.

    URL: first non-empty of the link-ad link, the video-ad link and the
    post URL built from the story id. Thumbnail: thumbnail, else image.
    A failed lookup or missing payload gives ``''`` for both.
    """
    latest = latest_responses(responses)
    c = F.col("creative")
    ok = (F.col("status") == 200) & c.isNotNull()
    story = _present(c["effective_object_story_id"])
    url = F.coalesce(
        _present(c["object_story_spec"]["link_data"]["link"]),
        _present(c["object_story_spec"]["video_data"]["link"]),
        F.when(story.isNotNull(), F.concat(F.lit(cfg.story_url_prefix), story)),
        F.lit(""),
    )
    thumb = F.coalesce(_present(c["thumbnail_url"]), _present(c["image_url"]), F.lit(""))
    return latest.select(
        "ad_id",
        F.when(ok, url).otherwise(F.lit("")).alias("creative_url"),
        F.when(ok, thumb).otherwise(F.lit("")).alias("thumbnail_url"),
    )


def enrich_creatives(rows: DataFrame, urls: DataFrame, ad_id: str = "Ad_ID",
                     url_col: str = "Creative_Facebook_URL", thumb_col: str = "Creative_thumbnail_URL") -> DataFrame:
    """Sets both URLs on every row of an ad id; ads without a lookup keep ``''``."""
    u = urls.select(F.col("ad_id").alias("_u_id"), F.col("creative_url").alias("_u_url"),
                    F.col("thumbnail_url").alias("_u_thumb"))
    joined = rows.join(u, rows[ad_id] == u["_u_id"], "left")
    return (
        joined.withColumn(url_col, F.coalesce(F.col("_u_url"), F.col(url_col)))
        .withColumn(thumb_col, F.coalesce(F.col("_u_thumb"), F.col(thumb_col)))
        .drop("_u_id", "_u_url", "_u_thumb")
    )


def link_table(records: DataFrame, urls: DataFrame) -> DataFrame:
    """The creative URL and thumbnail of each ad id that an ad name has had.

    An ad has a record for each of its days, so ids and names are made distinct before they are joined.
    """
    u = urls.select(F.col("ad_id").alias("_u_id"), "creative_url", "thumbnail_url")
    joined = records.select("ad_id", "ad_name").distinct().join(u, F.col("ad_id") == F.col("_u_id"), "left")
    return joined.select(
        "ad_name",
        F.coalesce(F.col("creative_url"), F.lit("")).alias("creative_url"),
        F.coalesce(F.col("thumbnail_url"), F.lit("")).alias("thumbnail_url"),
    )


def one_link_per_name(links: DataFrame) -> DataFrame:
    """One URL pair per name (greatest URL, then thumbnail) so name joins cannot fan out.

    An aggregate, not a per-name sort: a hot name is reduced map-side.
    """
    return links.groupBy("ad_name").agg(F.max(F.struct("creative_url", "thumbnail_url")).alias("m")).select(
        "ad_name", "m.creative_url", "m.thumbnail_url"
    )


def latest_restatement(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the record of the latest fetch, earliest page then pos within it."""
    return first_per_group(records, keys, ["fetched_at", "page", "pos"], descending=["fetched_at"])


def failover(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Primary rows plus fallback rows of the account-days the primary lacks.

    Both frames carry ``account_id`` and ``day``.
    """
    covered = primary.select("account_id", "day").distinct()
    return primary.unionByName(fallback.join(covered, ["account_id", "day"], "left_anti"))


def flat_to_import(flat: DataFrame, *extra: Column) -> DataFrame:
    """Fallback rows in the connector's 22-column layout, so they can feed the fact build; ``extra`` columns follow."""
    return flat.select(
        F.col("Ad_ID").alias("ad_id"),
        F.col("Ad_Name").alias("ad_name"),
        F.col("Campaign_ID").alias("campaign_id"),
        F.col("Campaign_name").alias("campaign"),
        F.col("Adset_ID").alias("adset_id"),
        F.col("Adset_Name").alias("adset_name"),
        F.lit(None).cast("string").alias("ad_created_time"),
        F.col("day").alias("date"),
        F.col("Creative_thumbnail_URL").alias("creative_thumbnail_url"),
        F.col("Creative_Facebook_URL").alias("link_url"),
        F.col("amount_spent").cast("decimal(18,4)").alias("spend"),
        F.col("Purchases_conversion_value").cast("decimal(18,4)").alias("action_values_omni_purchase"),
        F.col("Add_to_Cart").cast("bigint").alias("actions_add_to_cart"),
        F.col("Initiated_Checkout").cast("bigint").alias("actions_initiate_checkout"),
        F.col("Purchases").cast("bigint").alias("actions_offsite_conversion_fb_pixel_purchase"),
        F.col("Three_second_video_plays").cast("bigint").alias("three_second_video_plays"),
        F.col("Video_average_play_time").cast("double").alias("video_avg_time_watched_actions_video_view"),
        F.col("Video_plays_at_100_percent").cast("bigint").alias("video_p100_watched_actions_video_view"),
        F.col("Video_plays").cast("bigint").alias("video_play_actions_video_view"),
        F.col("Clicks_all").try_cast("bigint").alias("clicks"),
        F.col("Impressions").try_cast("bigint").alias("impressions"),
        F.col("Link_Clicks").try_cast("bigint").alias("link_clicks"),
        *extra,
    )
