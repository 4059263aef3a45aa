"""Queue new winners, acknowledge deliveries and run the alert cycle.

Jobs that change state write below a fresh folder in the shared checkpoint
folder; the given queue and ledger tables are read-only seeds of the
append-only tables there. Results are materialised before any append so a
returned DataFrame shows what the run did, not a re-evaluation after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_ALERTS, DEFAULT_DATES, DEFAULT_NAMING, DEFAULT_TIERS, AlertConfig, TierConfig
from adpulse.functions import naming as N
from adpulse.functions.parsing import trim_space
from adpulse.operators import alerts as AL
from adpulse.operators import performance as P
from adpulse.operators import profile as PR
from adpulse.operators import tiers as T
from adpulse.schemas import OUTBOX, REPORTED_WINNERS, UNREPORTED_WINNERS, WINNER_COLUMNS
from adpulse.session import new_work_dir
from adpulse.sources.sinks import AppendOnlyTable, materialize, merge_insert_only
from adpulse.sources.tables import read_paths, read_table, table_path

# Keys of a queue that also holds a tier again when its achievement date moves.
DATED_PAIR = (*AL.PAIR, "achieved_date")

#: Most rows of a task, about, when each daily run repeats the rows it sees.
REPEATED_ROWS = 2_000_000


@dataclass
class AlertState:
    """The append-only queue, ledger and outbox of one deployment."""

    queue: AppendOnlyTable
    ledger: AppendOnlyTable
    outbox: AppendOnlyTable


def state_over(spark: SparkSession, base: str, work: str | None = None) -> AlertState:
    """Append-only tables seeded with the queue and ledger found in ``base``.

    What runs add is kept in the folder ``work``: name a lasting one, and the
    next run goes on from there. By default each run has a fresh one.
    """
    work = work or new_work_dir(spark, "alerts")
    return AlertState(
        queue=AppendOnlyTable(spark, UNREPORTED_WINNERS, f"{work}/queue", [table_path(base, "unreported_winners")]),
        ledger=AppendOnlyTable(spark, REPORTED_WINNERS, f"{work}/ledger", [table_path(base, "reported_winners")]),
        outbox=AppendOnlyTable(spark, OUTBOX, f"{work}/outbox"),
    )


def connector_as_fact(rows: DataFrame) -> DataFrame:
    """The fact columns the winner jobs read, taken straight from connector rows."""
    name = F.col("ad_name")
    return rows.select(
        F.col("ad_id").alias("Ad_Id"),
        name.alias("Ad_Name"),
        F.col("campaign").alias("Campaign_Name"),
        F.col("date").alias("Date"),
        F.col("spend").alias("Spend"),
        F.col("action_values_omni_purchase").alias("Revenue"),
        F.col("actions_offsite_conversion_fb_pixel_purchase").alias("Purchases"),
        trim_space(F.col("link_url")).alias("Creative_Facebook_URL_Fixed"),
    )


def new_levels(daily: DataFrame, ledger: DataFrame, tiers: TierConfig = DEFAULT_TIERS,
               cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Each name's highest tier by its daily totals, if above anything reported."""
    highest = T.highest_level(T.first_achievements(T.tier_days(T.running_totals(daily), tiers)))
    return AL.new_winners(highest, ledger, cfg)


def with_queue_attributes(fresh: DataFrame, fact: DataFrame, cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Add what a queue row tells of its ad name: ad id, campaign, editor, creative type and platform URL.

    Few names win, so only their rows are looked at, and their tags are read once for each name.
    """
    name = F.col("ad_name")
    fresh = materialize(fresh)
    names = fresh.select(name.alias("_name")).distinct()
    fact = fact.join(names, fact["Ad_Name"].eqNullSafe(names["_name"]), "left_semi")
    profile = PR.ad_profile(
        fact, "Ad_Name", "Date", "Ad_Id", (("Ad_Id", "ad_id"), ("Campaign_Name", "campaign_name")),
    ).drop("latest_date").withColumnRenamed("ad_name", "_p_name").hint("merge")
    urls = PR.platform_url(fact, "Ad_Name", F.col("Creative_Facebook_URL_Fixed"), cfg).withColumnRenamed("ad_name", "_u_name").hint("merge")
    return (
        fresh.join(profile, fresh["ad_name"].eqNullSafe(profile["_p_name"]), "left")
        .join(urls, fresh["ad_name"].eqNullSafe(urls["_u_name"]), "left")
        .drop("_p_name", "_u_name")
        .withColumns({"editor": N.editor_tag(name, DEFAULT_NAMING), "creative_type": N.creative_type(name, DEFAULT_NAMING)})
    )


def queue_levels(fresh: DataFrame, fact: DataFrame, state: AlertState, tiers: TierConfig = DEFAULT_TIERS,
                 cfg: AlertConfig = DEFAULT_ALERTS,
                 keys: Sequence[str] = AL.PAIR) -> tuple[DataFrame, DataFrame]:
    """Insert-only merge of new levels into the queue; returns (candidates, inserted rows).

    ``fact`` tells the attributes of their names. Rows match null-safely on
    ``keys``: a tier once queued for a name isn't queued again, also after a
    restatement moved its achievement date.
    """
    candidates = materialize(with_queue_attributes(fresh, fact, cfg))
    rows = AL.queue_rows(candidates, F.current_timestamp(), tiers, cfg)
    inserted = merge_insert_only(state.queue, rows, keys, null_safe=True)
    return candidates, inserted


def queue_winners(fact: DataFrame, state: AlertState, tiers: TierConfig = DEFAULT_TIERS,
                  cfg: AlertConfig = DEFAULT_ALERTS,
                  keys: Sequence[str] = AL.PAIR) -> tuple[DataFrame, DataFrame]:
    """Find the new winners of a fact table and queue them, as :func:`queue_levels` does."""
    daily = T.daily_totals(T.metric_rows(fact, "Ad_Name", "Date", T.FACT_METRICS))
    return queue_levels(new_levels(daily, state.ledger.read(), tiers, cfg), fact, state, tiers, cfg, keys)


def reported_max_level(spark: SparkSession, base: str) -> DataFrame:
    """Highest tier already reported per ad name, from the ledger's labels."""
    return AL.reported_max_level(read_table(spark, base, "reported_winners"))


def audit_reported_winners(spark: SparkSession, base: str) -> DataFrame:
    """Reported winners whose level doesn't hold on the current connector rows, and the bonus that cost."""
    current = P.current_ad_days(read_table(spark, base, "connector_rows"))
    levels = T.name_levels(T.running_totals(T.daily_totals(T.metric_rows(current))))
    return AL.audit_claims(read_table(spark, base, "reported_winners"), levels)


def new_winner_keys(spark: SparkSession, base: str) -> DataFrame:
    """New highest tiers per name, merged insert-only into the queue; returns the candidates."""
    state = state_over(spark, base)
    fact = connector_as_fact(read_table(spark, base, "connector_rows"))
    candidates, _ = queue_winners(fact, state, keys=DATED_PAIR)
    return candidates.select("ad_name", "level", "winner_type", "achieved_date")


def pending_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Queued winner pairs not yet acknowledged in the ledger."""
    return AL.pending_alerts(read_table(spark, base, "unreported_winners"), read_table(spark, base, "reported_winners"))


def acknowledge(state: AlertState, receipts: DataFrame, cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Append pending pairs with a delivered receipt to the ledger, once; returns them."""
    pend = AL.pending(state.queue.read(), state.ledger.read())
    acks = materialize(AL.acknowledgements(pend, receipts, cfg))
    rows = AL.ledger_rows(AL.latest_queue_rows(pend), acks)
    merge_insert_only(state.ledger, rows, AL.PAIR, null_safe=True)
    return acks


def acknowledge_deliveries(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Ledger rows appended for pending winners whose alert was delivered."""
    return acknowledge(state_over(spark, base, state), read_table(spark, base, "alert_receipts"))


def alert_cycle_run(state: AlertState, receipts: DataFrame, cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Emit one outbox record per pending pair, then acknowledge delivered pairs.

    The outbox is merged on the pair's key, so a pair is written once; a
    second run emits nothing for pairs acknowledged by the first.
    """
    pend = AL.pending(state.queue.read(), state.ledger.read())
    outbox = materialize(AL.outbox_records(AL.latest_queue_rows(pend), F.current_timestamp()))
    merge_insert_only(state.outbox, outbox, ["alert_key"], null_safe=False)
    acknowledge(state, receipts, cfg)
    return outbox.select("ad_name", "winner_type", *AL.ALERT_FIELDS)


def alert_cycle(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """One alert per pending queued winner; delivered ones are acknowledged in the ledger."""
    return alert_cycle_run(state_over(spark, base, state), read_table(spark, base, "alert_receipts"))


def tiers_by_run(rows: DataFrame, first: dt.date, last: dt.date, tiers: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """The highest tiers that midnight runs from ``first`` to ``last`` find, each at its first run.

    A run sees the rows synced before it. A name's figures change only at runs
    that see new rows of it, so only those are computed. Rows are summed by
    name, day and first run before later runs repeat them, so a name's work is
    bounded by days x runs, however many rows it has. Names are dealt over as
    many tasks as the repeated rows need, which their size before doesn't tell.
    """
    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(T.SUM_MONEY).alias(column)

    seen = F.greatest(F.lit(first), F.date_add(F.to_date("synced_at"), 1))
    metrics = rows.select("ad_name", "date", "spend", F.col("action_values_omni_purchase").alias("revenue"), seen.alias("seen"))
    sums = materialize(metrics.where(F.col("ad_name").isNotNull() & (F.col("seen") <= F.lit(last))).groupBy("ad_name", "date", "seen").agg(
        total("spend"), total("revenue")))
    tasks = sums.count() * ((last - first).days + 1) // REPEATED_ROWS + 1
    runs = sums.repartition(tasks, "ad_name").withColumn("runs", F.collect_set("seen").over(Window.partitionBy("ad_name")))
    repeated = runs.withColumn("run_date", F.explode("runs")).where("run_date >= seen")
    days = repeated.groupBy("ad_name", "run_date", "date").agg(total("spend"), total("revenue"))
    so_far = Window.partitionBy("ad_name", "run_date").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = days.select("ad_name", "run_date", "date", *[
        F.sum(c).over(so_far).cast(T.SUM_MONEY).alias(f"running_{c}") for c in ("spend", "revenue")])
    won = T.with_levels(running, tiers).where(F.col("level").isNotNull())
    reached = won.groupBy("ad_name", "run_date", "level").agg(F.min(F.struct("date", "running_spend", "running_revenue")).alias("on"))
    highest = reached.groupBy("ad_name", "run_date").agg(F.max(F.struct("level", "on")).alias("top"))
    found = highest.groupBy("ad_name", F.col("top.level").alias("level")).agg(F.min(F.struct("run_date", "top.on")).alias("at"))
    spend, revenue = F.col("at.on.running_spend"), F.col("at.on.running_revenue")
    return found.select(
        "ad_name", "level", T.winner_label(F.col("level")).alias("winner_type"), "at.run_date",
        F.col("at.on.date").alias("achieved_date"), spend.alias("spend_at_level"), revenue.alias("revenue_at_level"),
        T.ratio(revenue, spend).alias("roas_at_level"))


def run_winner_days(state: AlertState, rows: DataFrame, first: dt.date, last: dt.date,
                    tiers: TierConfig = DEFAULT_TIERS, cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Queue, alert and report the winners of the daily runs from ``first`` to ``last``; returns the alerted pairs.

    A scheduler passes one day, or all days missed since its last run: both
    leave the same state. Each merge inserts only what its table lacks, so a
    run that stopped halfway can be repeated, and a finished one alerts nothing.
    """
    found = materialize(tiers_by_run(rows, first, last, tiers))
    reported = state.ledger.read().select(*AL.PAIR)
    # The first run also reports what was queued before it, which later runs then find in the ledger.
    reported_later = reported.unionByName(state.queue.read().select(*AL.PAIR))
    fresh = AL.new_winners(found.where(F.col("run_date") == F.lit(first)), reported, cfg).unionByName(
        AL.new_winners(found.where(F.col("run_date") > F.lit(first)), reported_later, cfg))
    visible = rows.where(F.col("synced_at") < F.lit(last).cast("timestamp"))
    candidates = with_queue_attributes(fresh, connector_as_fact(visible), cfg)
    merge_insert_only(state.queue, AL.queue_rows(candidates, F.col("run_date").cast("timestamp"), tiers, cfg), AL.PAIR)

    # Pairs queued by runs are alerted on their day, those queued before by the first run.
    by_runs = read_paths(state.queue.spark, UNREPORTED_WINNERS, [state.queue.path]).groupBy(*AL.PAIR).agg(
        F.min(F.to_date("queued_at")).alias("queued_on"))
    waiting = AL.latest_queue_rows(AL.pending(state.queue.read(), state.ledger.read()))
    run_date = F.least(F.lit(last), F.greatest(F.lit(first), F.col("queued_on")))
    alerted = materialize(
        waiting.join(by_runs, AL.pair_match(waiting, by_runs), "left")
        .select(*[waiting[c] for c in WINNER_COLUMNS.fieldNames()], run_date.alias("run_date")))
    sent_at = F.col("run_date").cast("timestamp")
    merge_insert_only(state.outbox, AL.outbox_records(alerted, sent_at), ["alert_key"], null_safe=False)
    merge_insert_only(state.ledger, alerted.withColumn("reported_at", sent_at).drop("run_date"), AL.PAIR)
    return alerted.select(*AL.PAIR, "run_date")


def scheduled_winner_runs(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Daily winner runs on one lasting queue and ledger: each winner is alerted once, on its run's date."""
    d = DEFAULT_DATES
    return run_winner_days(state_over(spark, base, state), read_table(spark, base, "connector_rows"), d.first_run, d.last_run)
