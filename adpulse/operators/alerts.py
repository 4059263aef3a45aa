"""Winner queue, ledger and alert outbox.

A (name, tier) pair moves from detected to queued to reported. The queue and
ledger are append-only; a queued pair is *pending* while the ledger has no
row with the same ad name and tier label (exact strings, NULL equal to NULL).
All pair logic is joins and aggregates keyed by the pair. The joins sort both
sides (``merge`` hints), so no part of a queue or ledger is sent through Spark's
driver, however often a stream repeats them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_ALERTS, DEFAULT_TIERS, AlertConfig, TierConfig
from adpulse.operators.tiers import bonus_of
from adpulse.schemas import WINNER_COLUMNS

PAIR = ("ad_name", "winner_type")


def decode_ledger_level(label: Column, cfg: AlertConfig = DEFAULT_ALERTS) -> Column:
    """Level of an exact ledger label (``'Level 1'`` ..); other spellings decode to NULL."""
    expr = None
    for text, level in cfg.ledger_level_labels:
        hit = label == F.lit(text)
        expr = F.when(hit, F.lit(level)) if expr is None else expr.when(hit, F.lit(level))
    return expr.cast("bigint")


def reported_max_level(ledger: DataFrame, cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Highest tier already reported per ad name, decoded from the ledger labels."""
    return ledger.groupBy("ad_name").agg(
        F.max(decode_ledger_level(F.col("winner_type"), cfg)).alias("max_level_overall")
    )


def audit_claims(ledger: DataFrame, levels: DataFrame, tiers: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Each name's highest reported level beside its actual one, and the bonus paid too much (negative: too little).

    ``levels`` has ad_name and highest_level. Labels are read in any case and
    spelling, with or without the word Winner; others claim nothing.
    """
    label = F.regexp_extract(F.lower("winner_type"), r"^\s*level ([0-9]+)( winner)?\s*$", 1).try_cast("bigint")
    known = label.between(1, len(tiers.level_floors))
    claims = ledger.where(F.col("ad_name").isNotNull() & known).groupBy("ad_name").agg(F.max(label).alias("claimed_level"))
    actual = F.coalesce("highest_level", F.lit(0)).cast("bigint")
    return claims.join(levels.select("ad_name", "highest_level"), "ad_name", "left").select(
        "ad_name", "claimed_level", actual.alias("actual_level"), (bonus_of(F.col("claimed_level"), tiers) - bonus_of(actual, tiers)).alias("overpaid"))


def new_winners(highest: DataFrame, ledger: DataFrame, cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Highest tiers above anything reported and whose (name, label) is not in the ledger.

    Plain equality on names: a NULL name never matches the ledger.
    """
    hist = reported_max_level(ledger.where(F.col("ad_name").isNotNull()), cfg).withColumnRenamed("ad_name", "_h_name").hint("merge")
    with_hist = highest.join(hist, highest["ad_name"] == hist["_h_name"], "left").drop("_h_name")
    above = with_hist.where(F.col("level") > F.coalesce(F.col("max_level_overall"), F.lit(0)))
    seen = ledger.select(*PAIR).distinct().hint("merge")
    return above.join(
        seen, (above["ad_name"] == seen["ad_name"]) & (above["winner_type"] == seen["winner_type"]), "left_anti"
    ).drop("max_level_overall")


def pair_match(left: DataFrame, right: DataFrame) -> Column:
    return left["ad_name"].eqNullSafe(right["ad_name"]) & left["winner_type"].eqNullSafe(right["winner_type"])


def pending(queue: DataFrame, ledger: DataFrame) -> DataFrame:
    """Queue rows whose pair has no ledger row (null-safe, exact strings)."""
    done = ledger.select(*PAIR).distinct().hint("merge")
    return queue.join(done, pair_match(queue, done), "left_anti")


def pending_alerts(queue: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per pending pair: number of queue rows and the latest ``queued_at``."""
    return pending(queue, ledger).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("queued_rows"), F.max("queued_at").alias("latest_queued_at")
    )


# Columns copied from the latest queue row of a pair into its alert.
ALERT_FIELDS = (
    "campaign_name", "spend", "revenue", "roas", "achieved_date", "bonus", "creative_facebook_url",
)


def latest_queue_rows(rows: DataFrame) -> DataFrame:
    """Per pair, the queue row with the greatest ``queued_at``.

    Ties are broken by the remaining columns so the pick is deterministic.
    """
    others = [c for c in WINNER_COLUMNS.fieldNames() if c not in PAIR]
    latest = rows.groupBy(*PAIR).agg(F.max(F.struct("queued_at", *others)).alias("r"))
    return latest.select(*PAIR, "r.*")


def delivery_summary(receipts: DataFrame, cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Per receipt pair: earliest delivered time (NULL if none delivered) and receipt count."""
    return receipts.groupBy(*PAIR).agg(
        F.min(F.when(F.col("delivery_status") == cfg.delivered_status, F.col("delivered_at"))).alias("first_delivered_at"),
        F.count(F.lit(1)).alias("receipts"),
    )


def acknowledgements(pending_rows: DataFrame, receipts: DataFrame, cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Pending pairs with at least one delivered receipt, with delivery time and receipt count."""
    pairs = pending_rows.select(*PAIR).distinct()
    summary = delivery_summary(receipts, cfg).where(F.col("first_delivered_at").isNotNull()).hint("merge")
    joined = pairs.join(summary, pair_match(pairs, summary), "inner")
    return joined.select(pairs["ad_name"], pairs["winner_type"], "first_delivered_at", "receipts")


def alert_key(name: Column, label: Column) -> Column:
    """Stable idempotency key of a pair; NULL and ``''`` hash differently."""
    parts = [F.coalesce(F.concat(F.lit("v:"), c), F.lit("null")) for c in (name, label)]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def outbox_records(latest: DataFrame, emitted_at: Column) -> DataFrame:
    """One structured alert per pair: key, fields and a JSON payload."""
    payload = F.to_json(F.struct(*PAIR, *ALERT_FIELDS))
    return latest.select(
        alert_key(F.col("ad_name"), F.col("winner_type")).alias("alert_key"),
        *PAIR, *ALERT_FIELDS,
        payload.alias("payload"),
        emitted_at.alias("emitted_at"),
    )


def ledger_rows(latest: DataFrame, acks: DataFrame) -> DataFrame:
    """Ledger rows for acknowledged pairs, copied from their latest queue row."""
    a = acks.select(F.col("ad_name").alias("_a_name"), F.col("winner_type").alias("_a_type"), "first_delivered_at").hint("merge")
    joined = latest.join(a, latest["ad_name"].eqNullSafe(a["_a_name"]) & latest["winner_type"].eqNullSafe(a["_a_type"]))
    return joined.select(*WINNER_COLUMNS.fieldNames(), F.col("first_delivered_at").alias("reported_at"))


def queue_rows(candidates: DataFrame, queued_at: Column, tiers: TierConfig = DEFAULT_TIERS,
               cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Shape winner candidates into the 19 queue columns plus ``queued_at``.

    ``candidates`` carries ``ad_id, ad_name, level, winner_type, achieved_date,
    spend_at_level, revenue_at_level, roas_at_level, campaign_name, editor,
    creative_type, creative_facebook_url``. Figures are those of the
    achievement day; progression fields are fixed values.
    """
    return candidates.select(
        "ad_id",
        "ad_name",
        F.col("spend_at_level").cast("decimal(18,4)").alias("spend"),
        F.col("revenue_at_level").cast("decimal(18,4)").alias("revenue"),
        "campaign_name",
        F.col("roas_at_level").alias("roas"),
        "editor",
        F.col("creative_type").alias("brief_type"),
        F.lit(cfg.segment).alias("segment"),
        "creative_facebook_url",
        "achieved_date",
        "winner_type",
        bonus_of(F.col("level"), tiers).alias("bonus"),
        F.lit(False).alias("is_same_month_progression"),
        F.lit(False).alias("is_cross_month_progression"),
        F.lit(None).cast("string").alias("previous_level"),
        F.lit(None).cast("date").alias("previous_achievement_date"),
        F.lit(None).cast("bigint").alias("months_since_last_level"),
        F.lit(cfg.progression_path).alias("progression_path"),
        queued_at.alias("queued_at"),
    )
