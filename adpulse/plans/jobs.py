"""End-to-end jobs: land and ingest the fallback feed, build the fact, score, queue.

``ingest`` turns landed fallback records and creative lookups into the
27-column daily ad table, deduplicated, gap-checked, backfilled, URL-enriched,
staged as zstd Parquet (one folder per account) and loaded into a raw table
partitioned by account and day. ``land`` keeps the first arrival of each ad
and day within a fetch and stages it by account and day. ``build_fact`` conforms connector-layout rows into the 50-column
fact; ``winner_scorecard`` and ``queue_new_winners`` read that fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from adpulse.config import DEFAULT_DATES, DEFAULT_INGEST, IngestConfig
from adpulse.operators import fact as FA
from adpulse.operators import fallback as FB
from adpulse.operators.scorecard import winner_scorecard as scorecard_of
from adpulse.plans import alerts as AP
from adpulse.plans.fallback import link_lookup
from adpulse.schemas import FLAT, INSIGHT_RECORDS
from adpulse.session import new_work_dir
from adpulse.sources.sinks import materialize, write_table
from adpulse.sources.tables import read_table

# The ingest stages one folder per account (files sorted by day) and loads a raw
# table partitioned by account and day, so a replace rewrites only loaded days.
STAGE_PARTITIONS = ("Account_ID",)
RAW_PARTITIONS = ("Account_ID", "day")


class EmptyAccountsError(RuntimeError):
    """Requested accounts returned no records; nothing was loaded."""


def select_run(records: DataFrame, accounts: Sequence[str] | None, since: dt.date | None,
               until: dt.date | None) -> DataFrame:
    """Records of the requested accounts whose day lies in the inclusive range.

    Records whose start date does not parse stay in (they belong to no day,
    but were returned); with no range every record is selected.
    """
    out = FB.with_day(records)
    if accounts is not None:
        out = out.where(F.col("account_id").isin(list(accounts)))
    if since is not None and until is not None:
        out = out.where(FB.in_range(F.col("day"), since, until) | F.col("day").isNull())
    return out


def write_staged(df: DataFrame, path: str, partitions: Sequence[str], order: Sequence[str] = ()) -> None:
    """zstd Parquet partitioned by ``partitions``, rows sorted by ``order`` within files.

    Range partitioning on the partition and order columns plus the ad id
    keeps each task on a contiguous run of partitions (few files) while
    splitting a hot account or account-day over several tasks.
    """
    keys = [*partitions, *order, "ad_id" if "ad_id" in df.columns else "Ad_ID"]
    (
        df.repartitionByRange(*[F.col(k) for k in keys])
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("compression", "zstd")
        .partitionBy(*partitions)
        .parquet(path)
    )


def load_raw(spark: SparkSession, staged: DataFrame, raw_path: str, partitions: Sequence[str],
             mode: str = "append") -> None:
    """Append staged rows to the raw table, or overwrite only the partitions loaded."""
    writer = staged.write.option("compression", "zstd").partitionBy(*partitions)
    if mode == "replace":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(raw_path)
    elif mode == "append":
        writer.mode("append").parquet(raw_path)
    else:
        raise ValueError(f"unknown load mode {mode!r}")


def land(spark: SparkSession, records: DataFrame, stage_path: str, raw_path: str,
         accounts: Sequence[str] | None = None, since: dt.date | None = None, until: dt.date | None = None,
         mode: str = "append") -> DataFrame:
    """Keep the first arrival of each ad and day within a fetch, stage and load it.

    Returns the staged records read back with their schema.
    """
    run = select_run(records, accounts, since, until).withColumn("ad_id", FB.null_to_empty("ad_id"))
    firsts = FB.first_arrivals(run, ["account_id", "fetched_at", "ad_id", "day"])
    write_staged(firsts, stage_path, ["account_id", "day"])
    schema = StructType([*INSIGHT_RECORDS.fields, StructField("day", DateType(), True)])
    staged = spark.read.schema(schema).parquet(stage_path).select(*schema.fieldNames())
    load_raw(spark, staged, raw_path, ["account_id", "day"], mode)
    return spark.read.schema(schema).parquet(stage_path).select(*schema.fieldNames())


def land_insight_records(spark: SparkSession, base: str) -> DataFrame:
    """Stage and load every landed record's first arrival; returns the kept keys."""
    work = new_work_dir(spark, "land")
    staged = land(spark, read_table(spark, base, "insight_records"), f"{work}/stage", f"{work}/raw")
    return staged.select("account_id", "fetched_at", "ad_id", "day", "page", "pos")


def ingest(spark: SparkSession, records: DataFrame, responses: DataFrame, accounts: DataFrame,
           since: dt.date, until: dt.date, stage_path: str, raw_path: str, mode: str = "append",
           cutoff: dt.datetime | None = None, cfg: IngestConfig = DEFAULT_INGEST) -> DataFrame:
    """The fallback ingest: records and creative lookups to the loaded 27-column table.

    1. Records of the requested accounts in the range; fail before loading
       anything when an account returned none.
    2. Flatten, and keep the first arrival per (account, fetch, ad, day).
    3. With a ``cutoff`` (the time the run read the feed), records landed
       by then are the fetched rows and account-days without any row are
       re-read once from fetches landed after it. Without one, every record
       is a fetched row and gaps are not re-read.
    4. Attach creative URLs, stage as zstd Parquet (one folder per
       account, sorted by day) and load into the raw table, which is
       partitioned by account and day: ``append`` adds rows, ``replace``
       overwrites only the account-days loaded.
    """
    requested = accounts.select("account_id").distinct()
    run = select_run(records, None, since, until).join(requested, "account_id", "left_semi")
    empty = FB.empty_accounts(requested, run, since, until)
    missing = [r["account_id"] for r in empty.orderBy("account_id").collect()]  # at most the accounts asked for
    if missing:
        raise EmptyAccountsError(f"no fallback records for accounts {missing}")
    # Flattened first: no action list is moved or compared from here on.
    flat = FB.flatten(run, cfg)
    fetch = ["Account_ID", "fetched_at", "Ad_ID", "day"]
    if cutoff is None:
        rows = FB.first_arrivals(flat, fetch)
    else:
        fetched = FB.first_arrivals(flat.where(F.col("fetched_at") < F.lit(cutoff)), fetch)
        reread = FB.first_arrivals(flat.where(F.col("fetched_at") >= F.lit(cutoff)),
                                   ["Account_ID", "Ad_ID", "day"], ["fetched_at", "page", "pos"])
        gaps = FB.account_day_gaps(run.where(F.col("fetched_at") < F.lit(cutoff)), since, until)
        rows = FB.backfill(fetched, reread, gaps, "Account_ID")
    urls = FB.creative_urls(responses.where(F.col("ad_id") != ""), cfg)
    enriched = materialize(FB.enrich_creatives(rows, urls).select(*FLAT.fieldNames()))
    write_staged(enriched, stage_path, STAGE_PARTITIONS, ["day"])
    staged = spark.read.schema(FLAT).parquet(stage_path).select(*FLAT.fieldNames())
    load_raw(spark, staged, raw_path, RAW_PARTITIONS, mode)
    return spark.read.schema(FLAT).parquet(stage_path).select(*FLAT.fieldNames())


def run_cutoff(until: dt.date) -> dt.datetime:
    """When a run over a range reads the feed: the start of the second day after it.

    The range's own fetch lands the day after it ends; fetches landed later
    are re-reads.
    """
    return dt.datetime.combine(until + dt.timedelta(days=2), dt.time())


def ingest_insights(spark: SparkSession, base: str) -> DataFrame:
    """Run the fallback ingest over the default fetch range for every known account that ever landed records.

    Accounts that never did are what the ``empty_accounts`` report lists.
    """
    work = new_work_dir(spark, "ingest")
    d = DEFAULT_DATES
    landed = read_table(spark, base, "insight_records").select("account_id").distinct()
    accounts = read_table(spark, base, "ad_accounts").join(landed, "account_id", "left_semi")
    return ingest(
        spark,
        read_table(spark, base, "insight_records"),
        read_table(spark, base, "creative_responses"),
        accounts,
        d.since, d.until, f"{work}/stage", f"{work}/raw", cutoff=run_cutoff(d.until),
    )


def fallback_flat(spark: SparkSession, base: str) -> DataFrame:
    """Fallback records as the URL-enriched 27-column table, one row per account, ad and day.

    A day restated by a later fetch takes that fetch's figures (earliest page
    and position within it), so feeding these rows to the fact build counts
    each ad-day once.
    """
    return enriched_flat(spark, base, FB.flatten(read_table(spark, base, "insight_records")))


def enriched_flat(spark: SparkSession, base: str, flat: DataFrame) -> DataFrame:
    """The latest restatement of each account, ad and day among flattened records, with creative URLs."""
    latest = FB.latest_restatement(flat, ["Account_ID", "Ad_ID", "day"])
    urls = FB.creative_urls(read_table(spark, base, "creative_responses"))
    return FB.enrich_creatives(latest, urls).select(*FLAT.fieldNames())


def insights_to_import(spark: SparkSession, base: str) -> DataFrame:
    """Fallback daily rows in the connector's 22-column layout; that layout has no row without a date."""
    return FB.flat_to_import(fallback_flat(spark, base).where(F.col("day").isNotNull()))


def fallback_into_fact(spark: SparkSession, base: str) -> DataFrame:
    """Fallback rows, normalised to the connector layout, through the fact build."""
    return FA.build_fact(insights_to_import(spark, base), link_lookup(spark, base), DEFAULT_DATES.as_of)


def fill_links(spark: SparkSession, base: str) -> DataFrame:
    """Connector rows with blank URLs filled from the fallback feed's link per name."""
    rows = read_table(spark, base, "connector_rows")
    return FA.fill_links(rows, link_lookup(spark, base)).select(
        "ad_id", "ad_name", "date", "creative_thumbnail_url", "link_url",
        "Creative_Thumbnail_URL_Fixed", "Creative_Facebook_URL_Fixed",
    )


def build_fact(spark: SparkSession, base: str) -> DataFrame:
    """The 50-column daily ad fact table from connector rows and the fallback link lookup."""
    return FA.build_fact(read_table(spark, base, "connector_rows"), link_lookup(spark, base), DEFAULT_DATES.as_of)


def both_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Connector rows and, for account-days the connector lacks, fallback rows in the same layout.

    ``account_id`` and ``source`` (primary or fallback) follow the 22 columns.
    Any connector row covers its account-day, also one that the fact build
    drops later, so no day is counted from both feeds.
    """
    accounts = read_table(spark, base, "campaign_entities").select("campaign_id", "account_id")
    rows = read_table(spark, base, "connector_rows").drop("synced_at")
    primary = rows.join(accounts, "campaign_id", "left").withColumn("source", F.lit("primary"))
    covered = primary.select(F.col("account_id").alias("Account_ID"), F.col("date").alias("day")).distinct()
    flat = FB.flatten(read_table(spark, base, "insight_records")).where(F.col("day").isNotNull() & (F.col("Ad_ID") != ""))
    missing = enriched_flat(spark, base, flat.join(covered, ["Account_ID", "day"], "left_anti"))
    fallback = FB.flat_to_import(missing, F.col("Account_ID").alias("account_id"), F.lit("fallback").alias("source"))
    return primary.select(*fallback.columns).unionByName(fallback)


def fact_table(spark: SparkSession, base: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Build the link lookup and the fact of both feeds once, written as tables under ``work``.

    The fact has the account and the feed of each row besides its 50 columns.
    The scorecard and the queue read the fact in several branches (profile,
    daily totals, URLs); reading a written table lets each branch scan only
    its columns instead of rebuilding the fact.
    """
    links = write_table(link_lookup(spark, base), f"{work}/links")
    built = FA.build_fact(both_feeds(spark, base), links, DEFAULT_DATES.as_of, extra=("account_id", "source"))
    return write_table(built, f"{work}/fact"), links


def fact_from_both_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Write the fact of both feeds, so that a connector outage loses no spend; returns its keys and main metrics."""
    fact, _ = fact_table(spark, base, new_work_dir(spark, "both-feeds"))
    return fact.select(
        "source", "account_id", F.col("Ad_Id").alias("ad_id"), F.col("Ad_Name").alias("ad_name"), F.col("Date").alias("date"),
        F.col("Spend").alias("spend"), F.col("Revenue").alias("revenue"), F.col("Purchases").alias("purchases"))


def winner_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """The 42-column per-name scorecard over the fact table, ordered by name."""
    fact, links = fact_table(spark, base, new_work_dir(spark, "scorecard"))
    return scorecard_of(fact, links)


def queue_new_winners(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Merge each name's new highest tier into the queue (insert-only); returns inserted rows."""
    work = new_work_dir(spark, "queue")
    fact, _ = fact_table(spark, base, work)
    _, inserted = AP.queue_winners(fact, AP.state_over(spark, base, state or work))
    return inserted
