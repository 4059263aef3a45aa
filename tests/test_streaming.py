"""Streaming jobs over files landed by the test, with late rows and restarts.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import time
from decimal import Decimal

from adpulse.operators import tiers as T
from adpulse.schemas import CONNECTOR_ROWS, INSIGHT_RECORDS
from tests.test_winners import  state

D = dt.date


def connector_row(name, day, spend, synced):
    rec = dict.fromkeys(CONNECTOR_ROWS.fieldNames())
    rec.update(ad_id="1", ad_name=name, date=day, spend=None if spend is None else Decimal(spend),
               action_values_omni_purchase=Decimal(2 * (spend or 0)), synced_at=synced)
    return tuple(rec[n] for n in CONNECTOR_ROWS.fieldNames())


def land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    time.sleep(0.05)


def insight(ad_id, day, fetched, page, pos):
    rec = dict.fromkeys(INSIGHT_RECORDS.fieldNames())
    rec.update(account_id="A", ad_id=ad_id, date_start=day, fetched_at=fetched, page=page, pos=pos)
    return tuple(rec[n] for n in INSIGHT_RECORDS.fieldNames())


def test_a_batch_reads_only_its_names_buckets(spark):
    from adpulse.plans import alerts as AP
    from adpulse.streaming import history as H

    folder = tempfile.mkdtemp(prefix="adpulse-history-") + "/h"
    rows = [connector_row(f"n{i}", D(2025, 1, 1 + i % 3), i, dt.datetime(2025, 1, 9)) for i in range(40)]
    H.keep_batch(H.day_summary(spark.createDataFrame(rows, CONNECTOR_ROWS)), folder, 0)
    again = spark.createDataFrame([connector_row("n7", D(2025, 1, 2), 100, dt.datetime(2025, 1, 9))], CONNECTOR_ROWS)
    for _ in range(2):  # a replay writes the same rows in the same place
        H.keep_batch(H.day_summary(again), folder, 1)
    buckets = H.touched_buckets(again)
    read = H.read_buckets(spark, folder, H.SUMMARY, buckets)
    assert f"PartitionFilters: [isnotnull(name_bucket" in (plan := read._jdf.queryExecution().executedPlan().toString()) and str(buckets[0]) in plan
    assert sorted(r.spend for r in read.where("ad_name = 'n7'").collect()) == [7, 100]
    merged = folder + "-merged"
    H.merge_summaries(spark, folder, merged)
    assert [r.spend for r in H.read_buckets(spark, merged, H.SUMMARY, buckets).where("ad_name = 'n7'").collect()] == [107]
    assert AP.T.daily_totals(AP.T.metric_rows(H.summary_as_fact(read), "Ad_Name", "Date", AP.T.FACT_METRICS)).count() == read.select("ad_name", "date").distinct().count()


def test_day_summaries_tell_winner_jobs_what_raw_rows_do(spark):
    from adpulse.plans import alerts as AP
    from adpulse.streaming import history as H
    from tests.test_reports_on_built_rows import profile_rows

    names = CONNECTOR_ROWS.fieldNames()
    rows = spark.createDataFrame([tuple({**dict.fromkeys(names), **r}[c] for c in names) for r in profile_rows()], CONNECTOR_ROWS)
    wanted = rows.select("ad_name").distinct()

    def told(fact):
        return sorted(map(tuple, AP.with_queue_attributes(wanted, fact).collect()), key=repr)

    assert told(H.summary_as_fact(H.day_summary(rows))) == told(AP.connector_as_fact(rows))


def test_queue_attributes_are_read_for_winning_names_only(spark):
    from adpulse.plans import alerts as AP
    from tests.test_winners import connector

    won = spark.createDataFrame([("late",)], "ad_name string")
    told = AP.with_queue_attributes(won, AP.connector_as_fact(connector(spark)))
    assert [(r.ad_name, r.ad_id, r.campaign_name) for r in told.collect()] == [("late", "5", "camp late")]
    assert "LeftSemi" in told._jdf.queryExecution().optimizedPlan().toString()


def test_touched_names_come_with_all_their_batches(spark):
    from adpulse.streaming import history as H

    folder = tempfile.mkdtemp(prefix="adpulse-history-") + "/h"
    for batch, names in enumerate([("a", "b", None), ("a", None)]):
        rows = [connector_row(n, D(2025, 1, 1), 5, dt.datetime(2025, 1, 9)) for n in names]
        H.keep_batch(H.day_summary(spark.createDataFrame(rows, CONNECTOR_ROWS)), folder, batch)
    stored = H.read_buckets(spark, folder, H.SUMMARY, H.kept_buckets(spark, folder, 1))
    touched = H.of_touched_names(stored, 1).collect()
    assert sorted((r.ad_name or "", r.batch_id) for r in touched) == [("", 0), ("", 1), ("a", 0), ("a", 1)]
