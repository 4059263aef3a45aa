"""Winner tiers, the queue merge and the alert cycle on rows built here.

Seven ads cover the tier rules: exact thresholds, skipped levels, a tier that
is never revoked, a late qualification, a refund, too little spend and zero
spend. The queue and ledger start from seed folders written by the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adpulse.config import BOTH_LEDGER_SPELLINGS
from adpulse.operators import alerts as AL
from adpulse.operators import performance as P
from adpulse.operators import tiers as T
from adpulse.plans import alerts as AP
from adpulse.schemas import ALERT_RECEIPTS, CONNECTOR_ROWS, REPORTED_WINNERS, UNREPORTED_WINNERS
from adpulse.sources.sinks import AppendOnlyTable

D = dt.date

# (name, ad id, day, spend, revenue)
DAYS = [
    ("steady", "1", D(2025, 1, 10), 600, 1200),
    ("steady", "1", D(2025, 1, 11), 400, 400),
    ("steady", "1", D(2025, 1, 20), 4000, 7400),
    ("steady", "1", D(2025, 2, 5), 15000, 27000),
    ("jumper", "2", D(2025, 1, 15), 3000, 6000),
    ("jumper", "3", D(2025, 1, 15), 3000, 6000),
    ("fader", "4", D(2025, 1, 5), 1000, 2000),
    ("fader", "4", D(2025, 2, 10), 9000, 0),
    ("late", "5", D(2025, 1, 3), 2000, 1000),
    ("late", "5", D(2025, 3, 1), 1000, 5000),
    ("refund", "6", D(2025, 1, 2), 500, 900),
    ("refund", "6", D(2025, 1, 3), 0, -400),
    ("tiny", "7", D(2025, 4, 1), 50, 5000),
    ("zero", "8", D(2025, 4, 2), 0, 0),
]


def connector(spark, days=DAYS):
    names = CONNECTOR_ROWS.fieldNames()
    rows = []
    for name, ad_id, day, spend, revenue in days:
        rec = dict.fromkeys(names)
        rec.update(ad_id=ad_id, ad_name=name, campaign=f"camp {name}", date=day, spend=Decimal(spend),
                   action_values_omni_purchase=Decimal(revenue), actions_offsite_conversion_fb_pixel_purchase=1,
                   link_url=f"https://www.facebook.com/{name}", synced_at=dt.datetime(2025, 6, 1))
        rows.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(rows, CONNECTOR_ROWS)


def chain(spark):
    running = T.running_totals(T.daily_totals(T.metric_rows(connector(spark))))
    firsts = T.first_achievements(T.tier_days(running))
    return running, firsts


def test_first_achievements(spark):
    _, firsts = chain(spark)
    got = {(r.ad_name, r.level): r.achieved_date for r in firsts.collect()}
    assert got == {
        ("steady", 1): D(2025, 1, 11), ("steady", 2): D(2025, 1, 20), ("steady", 3): D(2025, 2, 5),
        ("jumper", 2): D(2025, 1, 15), ("fader", 1): D(2025, 1, 5), ("late", 1): D(2025, 3, 1),
    }


def test_bonus_and_lifetime(spark):
    running, _ = chain(spark)
    bonus = {r.ad_name: r.bonus_amount for r in T.name_levels(running).collect()}
    assert bonus == {"steady": 150, "jumper": 50, "fader": 25, "late": 25, "refund": 0, "tiny": 0, "zero": 0}
    life = {r.ad_name: (r.total_lifetime_revenue, r.lifetime_roas) for r in T.lifetime_totals(running).collect()}
    assert life["refund"] == (Decimal("900.0000"), 1.8)
    assert life["steady"][1] == pytest.approx(1.8)
    assert life["tiny"][1] == 100.0
    assert life["zero"][1] is None


def test_top_performer_months(spark):
    monthly = P.monthly_performance(T.daily_totals(T.metric_rows(connector(spark))))
    got = {r.ad_name: r.months_as_top_performer for r in P.top_performer_flags(monthly).collect()}
    assert got["steady"] == "2025-02"
    assert got["jumper"] == "2025-01"
    assert got["late"] == "2025-03"
    assert got["fader"] is None and got["refund"] is None
    assert "tiny" not in got


def seed(spark, schema, rows, folder):
    path = f"{folder}/seed-{schema.fieldNames()[-1]}"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)
    return path


def ledger_row(name, label):
    rec = dict.fromkeys(REPORTED_WINNERS.fieldNames())
    rec.update(ad_name=name, winner_type=label, bonus=0, reported_at=dt.datetime(2025, 1, 1))
    return tuple(rec[n] for n in REPORTED_WINNERS.fieldNames())


def state(spark, ledger_rows=(), queue_rows=()):
    work = tempfile.mkdtemp(prefix="adpulse-queue-")
    return AP.AlertState(
        queue=AppendOnlyTable(spark, UNREPORTED_WINNERS, f"{work}/queue",
                              [seed(spark, UNREPORTED_WINNERS, list(queue_rows), work)]),
        ledger=AppendOnlyTable(spark, REPORTED_WINNERS, f"{work}/ledger",
                               [seed(spark, REPORTED_WINNERS, list(ledger_rows), work)]),
        outbox=AppendOnlyTable(spark, AP.OUTBOX, f"{work}/outbox"),
    )


def queued(spark, st):
    _, inserted = AP.queue_winners(AP.connector_as_fact(connector(spark)), st)
    return {(r.ad_name, r.winner_type) for r in inserted.collect()}


def test_queue_from_empty_state_then_rerun(spark):
    st = state(spark)
    assert queued(spark, st) == {
        ("steady", "Level 3 Winner"), ("jumper", "Level 2 Winner"), ("fader", "Level 1 Winner"), ("late", "Level 1 Winner"),
    }
    rows = st.queue.read().where(F.col("ad_name") == "steady").first()
    assert rows.spend == Decimal("20000.0000") and rows.bonus == 150 and rows.progression_path == "New Winner"
    assert queued(spark, st) == set()
    assert st.queue.read().count() == 4


@pytest.mark.parametrize("ledger, present, absent", [
    ([("steady", "Level 3 Winner")], set(), {"steady"}),
    ([("steady", "Level 2 Winner")], {("steady", "Level 3 Winner")}, set()),
    ([("fader", "Level 2")], set(), {"fader"}),
    ([("fader", "Level 2 Winner")], {("fader", "Level 1 Winner")}, set()),
])
def test_ledger_rules(spark, ledger, present, absent):
    got = queued(spark, state(spark, [ledger_row(n, t) for n, t in ledger]))
    assert present <= got
    assert not {n for n, _ in got} & absent


def test_queued_winner_with_null_id_is_not_inserted_again(spark):
    rec = dict.fromkeys(UNREPORTED_WINNERS.fieldNames())
    rec.update(ad_id=None, ad_name="jumper", winner_type="Level 2 Winner", achieved_date=D(2025, 1, 15), bonus=50,
               queued_at=dt.datetime(2025, 2, 1))
    st = state(spark, queue_rows=[tuple(rec[n] for n in UNREPORTED_WINNERS.fieldNames())])
    assert ("jumper", "Level 2 Winner") not in queued(spark, st)


def receipt(i, name, label, status, at):
    return (i, name, label, "chat", status, at, None if status == "delivered" else "timeout after retry")


def test_alert_cycle_emits_once_and_acknowledges(spark):
    queue = []
    for name, label, when in [("a", "Level 1 Winner", 1), ("a", "Level 1 Winner", 2), ("b", "Level 2 Winner", 1),
                              (None, "Level 1 Winner", 1), ("c", "Level 3 Winner ", 1)]:
        rec = dict.fromkeys(UNREPORTED_WINNERS.fieldNames())
        rec.update(ad_name=name, winner_type=label, bonus=when, spend=Decimal(when),
                   queued_at=dt.datetime(2025, 2, when))
        queue.append(tuple(rec[n] for n in UNREPORTED_WINNERS.fieldNames()))
    st = state(spark, ledger_rows=[ledger_row("c", "Level 3 Winner ")], queue_rows=queue)
    receipts = spark.createDataFrame([
        receipt(1, "a", "Level 1 Winner", "failed", dt.datetime(2025, 3, 1)),
        receipt(2, "a", "Level 1 Winner", "delivered", dt.datetime(2025, 3, 2)),
        receipt(3, None, "Level 1 Winner", "delivered", dt.datetime(2025, 3, 3)),
        receipt(4, "b", "Level 2 Winner", "timeout", dt.datetime(2025, 3, 4)),
    ], ALERT_RECEIPTS)
    first = {(r.ad_name, r.winner_type): r.bonus for r in AP.alert_cycle_run(st, receipts).collect()}
    assert first == {("a", "Level 1 Winner"): 2, ("b", "Level 2 Winner"): 1, (None, "Level 1 Winner"): 1}
    second = {(r.ad_name, r.winner_type) for r in AP.alert_cycle_run(st, receipts).collect()}
    assert second == {("b", "Level 2 Winner")}
    assert st.outbox.read().count() == 3
    assert st.ledger.read().count() == 3
    again = AP.acknowledge(st, receipts)
    assert again.count() == 0


def test_ledger_can_decode_the_queue_spelling(spark):
    st = state(spark, [ledger_row("fader", "Level 2 Winner")])
    running = T.running_totals(T.daily_totals(T.metric_rows(connector(spark))))
    highest = T.highest_level(T.first_achievements(T.tier_days(running)))
    default = {r.ad_name for r in AL.new_winners(highest, st.ledger.read()).collect()}
    both = {r.ad_name for r in AL.new_winners(highest, st.ledger.read(), BOTH_LEDGER_SPELLINGS).collect()}
    assert "fader" in default and "fader" not in both


def test_daily_runs_alert_each_winner_once(spark, tmp_path):
    """One call over all days, or one call a day, alert the same pairs on the same dates; repeats alert nothing."""
    synced = {"steady": D(2025, 12, 1), "jumper": D(2025, 12, 3), "fader": D(2025, 12, 2), "late": D(2025, 11, 1)}
    when = F.coalesce(*[F.when(F.col("ad_name") == n, F.lit(d)) for n, d in synced.items()], F.lit(D(2026, 2, 1)))
    # The last days of "steady" arrive later than its first ones and lift it from level 2 to level 3.
    when = F.when((F.col("ad_name") == "steady") & (F.col("date") == D(2025, 2, 5)), F.lit(D(2025, 12, 4))).otherwise(when)
    rows = connector(spark).withColumn("synced_at", when.cast("timestamp"))
    want = {("steady", "Level 2 Winner", D(2025, 12, 2)), ("steady", "Level 3 Winner", D(2025, 12, 5)),
            ("jumper", "Level 2 Winner", D(2025, 12, 4)), ("fader", "Level 1 Winner", D(2025, 12, 3)),
            ("late", "Level 1 Winner", D(2025, 12, 1))}

    def state(name):
        tables = ((UNREPORTED_WINNERS, "queue"), (REPORTED_WINNERS, "ledger"), (AP.OUTBOX, "outbox"))
        return AP.AlertState(*[AppendOnlyTable(spark, schema, f"{tmp_path}/{name}/{t}") for schema, t in tables])

    together, daily = state("together"), state("daily")
    assert {tuple(r) for r in AP.run_winner_days(together, rows, D(2025, 12, 1), D(2025, 12, 5)).collect()} == want
    assert AP.run_winner_days(together, rows, D(2025, 12, 1), D(2025, 12, 5)).count() == 0
    alerted = [tuple(r) for d in range(1, 6) for r in AP.run_winner_days(daily, rows, D(2025, 12, d), D(2025, 12, d)).collect()]
    assert sorted(alerted) == sorted(want)
    assert daily.outbox.read().count() == daily.ledger.read().count() == len(want)


def test_daily_runs_deal_names_over_tasks_by_repeated_rows(spark, monkeypatch):
    rows = connector(spark).unionByName(connector(spark).withColumn("synced_at", F.lit(dt.datetime(2025, 12, 3, 5))))
    whole = AP.tiers_by_run(rows, D(2025, 12, 1), D(2025, 12, 5))
    monkeypatch.setattr(AP, "REPEATED_ROWS", 20, raising=False)
    dealt = AP.tiers_by_run(rows, D(2025, 12, 1), D(2025, 12, 5))
    assert dealt.rdd.getNumPartitions() > whole.rdd.getNumPartitions() == 1
    assert sorted(dealt.collect(), key=str) == sorted(whole.collect(), key=str) != []


def test_appends_write_few_files_to_a_partition(spark, tmp_path):
    rows = spark.range(80).selectExpr("id", "cast(id % 2 as int) as day").repartition(8)
    table = AppendOnlyTable(spark, rows.schema, str(tmp_path / "t"), partition_by=("day",))
    table.append(rows)
    assert len(list(tmp_path.glob("t/day=*/*.parquet"))) == 2
    assert table.read().count() == 80


def test_pair_joins_send_no_table_through_the_driver(spark):
    st = state(spark, ledger_rows=[ledger_row("b", "Level 1 Winner")])
    queue, ledger = st.queue.read(), st.ledger.read()
    receipts = spark.createDataFrame([receipt(1, "a", "Level 1 Winner", "delivered", dt.datetime(2025, 3, 1))], ALERT_RECEIPTS)
    acks = AL.acknowledgements(AL.pending(queue, ledger), receipts)
    for joined in (acks, AL.ledger_rows(AL.latest_queue_rows(queue), acks)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
