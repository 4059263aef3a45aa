"""What a stream keeps of past batches, so that a batch reads and writes only the names it touches.

Rows are partitioned by a bucket of their ad name and by the batch that brought
them. A batch names its buckets as literals, so reading back its names' history
opens those folders only. Writing a batch replaces its own partitions, so a
replay after a failure changes nothing.

Winner detection needs sums and a few attributes, not raw rows: it keeps one
summary row per name, day and batch (``day_summary``), which ``summary_as_fact``
turns back into rows that every winner job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from adpulse.config import DEFAULT_ALERTS, AlertConfig
from adpulse.functions.parsing import trim_space
from adpulse.operators.profile import on_platform
from adpulse.sources.tables import read_paths

#: Buckets of ad names.
NAME_BUCKETS = 64

SUMMARY = StructType([
    StructField("ad_name", StringType()), StructField("date", DateType()), StructField("spend", DecimalType(28, 4)),
    StructField("revenue", DecimalType(28, 4)), StructField("purchases", LongType()), StructField("first_ad", StringType()),
    StructField("first_campaign", StructType([StructField("ad_id", StringType()), StructField("campaign", StringType())])),
    StructField("url", StringType())])


def name_bucket(name: str = "ad_name") -> Column:
    return F.pmod(F.xxhash64(F.col(name)), F.lit(NAME_BUCKETS)).cast("int")


def touched_buckets(batch: DataFrame) -> list[int]:
    """The buckets of a batch's names: ``NAME_BUCKETS`` at most."""
    return sorted(r[0] for r in batch.select(name_bucket()).distinct().collect())


def keep_batch(rows: DataFrame, history: str, batch_id: int) -> None:
    """Add a batch's rows to the history, in place of what an earlier try of the same batch wrote."""
    (
        rows.withColumns({"name_bucket": name_bucket(), "batch_id": F.lit(batch_id).cast("bigint")})
        .hint("rebalance", F.col("name_bucket"))  # few files for each bucket, and a large bucket over several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("name_bucket", "batch_id")
        .parquet(history)
    )


def read_buckets(spark: SparkSession, history: str, schema: StructType, buckets: list[int]) -> DataFrame:
    """All rows kept of the names in some buckets, with their ``batch_id``; other buckets' files are not opened."""
    stored = StructType([*schema.fields, StructField("name_bucket", IntegerType()), StructField("batch_id", LongType())])
    return read_paths(spark, stored, [history]).where(F.col("name_bucket").isin(buckets)).drop("name_bucket")


def kept_buckets(spark: SparkSession, history: str, batch_id: int) -> list[int]:
    """The buckets that a kept batch has rows in, told by the folders' names."""
    stored = StructType([StructField("name_bucket", IntegerType()), StructField("batch_id", LongType())])
    own = read_paths(spark, stored, [history]).where(F.col("batch_id") == batch_id)
    return sorted(r[0] for r in own.select("name_bucket").distinct().collect())


def of_touched_names(stored: DataFrame, batch_id: int) -> DataFrame:
    """Those stored rows whose name has rows in the latest batch.

    A name's last batch tells it, so its rows are brought together once, as
    its running totals need them anyway.
    """
    last = F.max("batch_id").over(Window.partitionBy("ad_name"))
    return stored.withColumn("last_batch", last).where(F.col("last_batch") == batch_id).drop("last_batch")


def summed(rows: DataFrame) -> DataFrame:
    """Summary rows with one row per name and day."""
    return rows.groupBy("ad_name", "date").agg(
        F.sum("spend").cast("decimal(28,4)").alias("spend"), F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
        F.sum("purchases").alias("purchases"), F.min("first_ad").alias("first_ad"),
        F.min("first_campaign").alias("first_campaign"), F.max("url").alias("url"))


def summary_rows(rows: DataFrame, cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Each connector row as a summary row of its own, with the columns that winner jobs ask for only."""
    url = trim_space(F.col("link_url"))
    return rows.select(
        "ad_name", "date", "spend", F.col("action_values_omni_purchase").alias("revenue"),
        F.col("actions_offsite_conversion_fb_pixel_purchase").alias("purchases"), F.col("ad_id").alias("first_ad"),
        F.when(F.col("campaign").isNotNull(), F.struct("ad_id", "campaign")).alias("first_campaign"),
        F.when(on_platform(url, cfg), url).alias("url"))


def day_summary(rows: DataFrame, cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Connector rows as one row per name and day with all that winner jobs ask of them.

    ``first_ad`` is the smallest ad id, ``first_campaign`` the smallest ad id
    with a campaign name and that name, ``url`` the greatest ad-platform link.
    """
    return summed(summary_rows(rows, cfg))


def summary_as_fact(summary: DataFrame) -> DataFrame:
    """Summary rows as the fact columns the winner jobs read.

    A day whose first ad has no campaign name gives a second row, without
    figures, for the first ad that has one.
    """
    campaign, name = F.col("first_campaign"), F.col("ad_name")
    together = campaign.isNull() | (campaign["ad_id"] == F.col("first_ad"))
    own = F.struct(F.col("first_ad").alias("ad"), F.when(together, campaign["campaign"]).alias("campaign"), F.lit(True).alias("figures"))
    other = F.struct(campaign["ad_id"].alias("ad"), campaign["campaign"].alias("campaign"), F.lit(False).alias("figures"))
    rows = summary.withColumn("r", F.explode(F.when(together, F.array(own)).otherwise(F.array(own, other))))
    figure = lambda c: F.when(F.col("r.figures"), F.col(c))
    return rows.select(
        F.col("r.ad").alias("Ad_Id"), name.alias("Ad_Name"), F.col("r.campaign").alias("Campaign_Name"), F.col("date").alias("Date"),
        figure("spend").alias("Spend"), figure("revenue").alias("Revenue"), figure("purchases").alias("Purchases"),
        figure("url").alias("Creative_Facebook_URL_Fixed"))


def merge_summaries(spark: SparkSession, history: str, target: str) -> None:
    """Write a history of day summaries to a new folder with one row per name and day and few files.

    Run it between two runs of the stream and start the next one on ``target``:
    its batches go on from the last one merged.
    """
    stored = read_paths(spark, StructType([*SUMMARY.fields, StructField("batch_id", LongType())]), [history])
    last = stored.agg(F.max("batch_id")).first()[0]
    if last is not None:
        keep_batch(summed(stored), target, last)
