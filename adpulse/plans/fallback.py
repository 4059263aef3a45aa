"""Reports over the raw fallback feed and the creative lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_DATES
from adpulse.functions.parsing import parse_decimal
from adpulse.operators import fallback as FB
from adpulse.operators.performance import money_sum
from adpulse.session import new_work_dir
from adpulse.sources.sinks import write_table
from adpulse.sources.tables import read_table


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "insight_records")


def insight_scalar_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Typed spend, clicks, link clicks, impressions and day of every landed record."""
    return FB.scalar_metrics(_records(spark, base))


def insight_action_counts(spark: SparkSession, base: str) -> DataFrame:
    """Purchase, cart, checkout and video-view counts of every landed record."""
    return FB.action_counts(_records(spark, base))


def insight_conversion_values(spark: SparkSession, base: str) -> DataFrame:
    """Purchase, checkout and cart values of every landed record."""
    return FB.conversion_values(_records(spark, base))


def insight_video_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Video plays and average play time (seconds) of every landed record."""
    return FB.video_metrics(_records(spark, base))


def quarantine_insights(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Set aside landed records with values that can't be read, so that they aren't loaded as zeros.

    Writes them whole, with the names of their faulty columns, to the table
    ``quarantine`` of the folder, and all others to ``clean``. Returns the
    keys and faults of what was set aside.
    """
    folder = folder or new_work_dir(spark, "quarantine")
    records = _records(spark, base)
    checked = records.withColumn("faults", FB.unreadable(records))
    write_table(checked.where("faults = ''").drop("faults"), f"{folder}/clean")
    aside = write_table(checked.where("faults <> ''"), f"{folder}/quarantine")
    return aside.select("account_id", "fetched_at", "page", "pos", "ad_id", "faults")


def account_day_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Days of the fetch range on which an account with data has no record."""
    d = DEFAULT_DATES
    return FB.account_day_gaps(FB.with_day(_records(spark, base)), d.since, d.until)


def empty_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Requested accounts that returned no record in the fetch range."""
    d = DEFAULT_DATES
    accounts = read_table(spark, base, "ad_accounts").select("account_id", "account_name")
    return FB.empty_accounts(accounts, FB.with_day(_records(spark, base)), d.since, d.until)


def ads_to_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ad ids that need a creative lookup."""
    return FB.ads_to_enrich(_records(spark, base))


def creative_urls(spark: SparkSession, base: str) -> DataFrame:
    """Creative landing URL and thumbnail per ad from its latest lookup."""
    return FB.creative_urls(read_table(spark, base, "creative_responses"))


def enrich_with_creatives(spark: SparkSession, base: str) -> DataFrame:
    """Creative URL and thumbnail on every (account, ad, day) of the fallback records."""
    keys = (
        FB.with_day(_records(spark, base))
        .where(F.col("ad_id").isNotNull() & (F.col("ad_id") != ""))
        .select("account_id", "ad_id", "day")
        .distinct()
    )
    urls = creative_urls(spark, base)
    joined = keys.join(urls, "ad_id", "left")
    return joined.select(
        "account_id", "ad_id", "day",
        F.coalesce(F.col("creative_url"), F.lit("")).alias("creative_url"),
        F.coalesce(F.col("thumbnail_url"), F.lit("")).alias("thumbnail_url"),
    )


def link_lookup(spark: SparkSession, base: str) -> DataFrame:
    """One creative URL and thumbnail per ad name, from the fallback feed."""
    return FB.one_link_per_name(FB.link_table(_records(spark, base), creative_urls(spark, base)))


def one_link_per_name(spark: SparkSession, base: str) -> DataFrame:
    """One creative URL and thumbnail per ad name, so joins on the name cannot fan out."""
    return link_lookup(spark, base)


def failover_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily ad spend from the connector, with the fallback filling account-days it lacks."""
    connector = read_table(spark, base, "connector_rows")
    accounts = read_table(spark, base, "campaign_entities").select("campaign_id", "account_id")
    primary = (
        connector.groupBy("campaign_id", "ad_id", F.col("date").alias("day"))
        .agg(money_sum("spend", "spend"), F.count(F.lit(1)).alias("rows"))
        .join(accounts, "campaign_id", "left")
        .groupBy("account_id", "ad_id", "day")
        .agg(money_sum("spend", "spend"), F.sum("rows").cast("bigint").alias("rows"))
        .withColumn("source", F.lit("primary"))
    )
    records = _records(spark, base).select("account_id", "ad_id", "date_start", "spend", "fetched_at", "page", "pos")
    fallback = FB.with_day(records).where(
        F.col("day").isNotNull() & F.col("ad_id").isNotNull() & (F.col("ad_id") != "")
    )
    fallback = FB.latest_restatement(fallback, ["account_id", "ad_id", "day"]).select(
        "account_id",
        "ad_id",
        "day",
        F.lit("fallback").alias("source"),
        F.coalesce(parse_decimal(F.col("spend"), 18, 4), F.lit(0).cast("decimal(18,4)")).cast("decimal(28,4)").alias("spend"),
        F.lit(1).cast("bigint").alias("rows"),
    )
    return FB.failover(primary.select("account_id", "ad_id", "day", "source", "spend", "rows"), fallback)


def reconcile_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Ads that each feed has per account and day of the fetch range, and the spend only the fallback shows."""
    d = DEFAULT_DATES
    accounts = read_table(spark, base, "campaign_entities").select("campaign_id", "account_id")
    no_spend = F.lit(None).cast("decimal(18,4)")
    connector = (
        read_table(spark, base, "connector_rows").select("campaign_id", "ad_id", F.col("date").alias("day"))
        .where(FB.in_range(F.col("day"), d.since, d.until)).distinct().join(accounts, "campaign_id")
        .select("account_id", "day", "ad_id", F.lit(True).alias("synced"), no_spend.alias("spend"))
    )
    records = _records(spark, base).select("account_id", "ad_id", "date_start", "spend", "fetched_at", "page", "pos")
    records = FB.with_day(records).where(FB.in_range(F.col("day"), d.since, d.until) & (F.col("ad_id") != ""))
    spend = F.coalesce(parse_decimal(F.col("spend"), 18, 4), F.lit(0).cast("decimal(18,4)"))
    fallback = FB.latest_restatement(records, ["account_id", "ad_id", "day"]).select(
        "account_id", "day", "ad_id", F.lit(False).alias("synced"), spend.alias("spend"))
    ads = connector.unionByName(fallback).groupBy("account_id", "day", "ad_id").agg(
        F.max("synced").alias("synced"), F.max("spend").alias("spend"))
    missing = ~F.col("synced")
    sums = ads.groupBy("account_id", "day").agg(
        F.count_if("synced").alias("connector_ads"), F.count("spend").alias("fallback_ads"),
        F.count_if(missing).alias("missing_ads"),
        F.coalesce(F.sum(F.when(missing, F.col("spend"))), F.lit(0)).cast("decimal(28,4)").alias("missing_spend"))
    status = F.when(F.col("connector_ads") == 0, "outage").when(F.col("missing_ads") > 0, "partial").otherwise("complete")
    return sums.withColumn("status", status)


def backfill_missing_days(spark: SparkSession, base: str, since: dt.date | None = None,
                          until: dt.date | None = None) -> DataFrame:
    """Fetched rows of the range plus one re-read of each account-day they miss.

    Records landed by the run's read time (the start of the second day after
    the range) are the fetched rows; fetches landed later are the re-reads.
    From those, only rows of a missing account-day are added, first arrival
    per ad.
    """
    d = DEFAULT_DATES
    since, until = since or d.since, until or d.until
    cutoff = dt.datetime.combine(until + dt.timedelta(days=2), dt.time())
    records = _records(spark, base).select("account_id", "ad_id", "date_start", "fetched_at", "page", "pos")
    rows = FB.with_day(records).withColumn("ad_id", FB.null_to_empty("ad_id"))
    rows = rows.where(FB.in_range(F.col("day"), since, until))
    fetched = rows.where(F.col("fetched_at") < F.lit(cutoff))
    reread = FB.first_arrivals(rows.where(F.col("fetched_at") >= F.lit(cutoff)),
                               ["account_id", "ad_id", "day"], ["fetched_at", "page", "pos"])
    gaps = FB.account_day_gaps(fetched, since, until)
    out = FB.backfill(fetched, reread, gaps)
    return out.select("account_id", "ad_id", "day", "fetched_at", "page", "pos",
                      (F.col("fetched_at") >= F.lit(cutoff)).alias("backfilled"))
