"""Fallback feed: arrival dedup, gaps, creatives, link filling and the ingest job.

All records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adpulse.operators import fact as FA
from adpulse.operators import fallback as FB
from adpulse.plans import jobs
from adpulse.schemas import CONNECTOR_ROWS, CREATIVE_RESPONSES, FLAT, INSIGHT_RECORDS

FETCH = dt.datetime(2025, 3, 4, 2, 0)


def record(account, ad_id, date_start, page, pos, spend="1.5", fetched=FETCH, name="n"):
    rec = dict.fromkeys(INSIGHT_RECORDS.fieldNames())
    rec.update(account_id=account, ad_id=ad_id, ad_name=name, date_start=date_start, page=page, pos=pos,
               spend=spend, fetched_at=fetched, actions=[("purchase", "2")])
    return tuple(rec[n] for n in INSIGHT_RECORDS.fieldNames())


def records(spark, rows):
    return spark.createDataFrame(rows, INSIGHT_RECORDS)


def test_gaps_and_empty_accounts(spark):
    df = FB.with_day(records(spark, [record("A", "1", "2025-03-01", 0, 0), record("A", "2", "2025-03-03", 0, 1),
                                     record("C", "3", "2025-02-27", 0, 0)]))
    since, until = dt.date(2025, 3, 1), dt.date(2025, 3, 3)
    gaps = {(r.account_id, r.day) for r in FB.account_day_gaps(df, since, until).collect()}
    assert gaps == {("A", dt.date(2025, 3, 2))}
    accounts = spark.createDataFrame([("A", "a"), ("B", "b"), ("C", "c")], "account_id string, account_name string")
    assert {r.account_id for r in FB.empty_accounts(accounts, df, since, until).collect()} == {"B", "C"}
    assert FB.account_day_gaps(df, until, since).count() == 0


def test_backfill_adds_one_reread_of_missing_days_only(spark):
    fetched = FB.with_day(records(spark, [record("A", "1", "2025-03-01", 0, 0), record("A", "1", "2025-03-03", 0, 1)]))
    later = FETCH + dt.timedelta(days=5)
    reread = FB.with_day(records(spark, [record("A", "1", "2025-03-02", 0, 0, fetched=later),
                                         record("A", "1", "2025-03-03", 0, 0, fetched=later)]))
    gaps = FB.account_day_gaps(fetched, dt.date(2025, 3, 1), dt.date(2025, 3, 3))
    out = FB.backfill(fetched, reread, gaps)
    assert sorted(r.day for r in out.collect()) == [dt.date(2025, 3, d) for d in (1, 2, 3)]


def response(ad_id, status, creative, fetched=FETCH):
    return (ad_id, status, creative, fetched)


def test_creative_urls(spark):
    df = spark.createDataFrame([
        response("1", 200, ((("",), ("v",)), "s1", None, "i")),
        response("2", 200, (None, "1_2", None, "i")),
        response("3", 500, ((("x",), None), "s", "t", "i")),
        response("4", 200, None),
        response("5", 200, ((("old",), None), None, "t", None), FETCH),
        response("5", 200, ((("new",), None), None, "", None), FETCH + dt.timedelta(days=1)),
        response("6", 200, (((" ",), None), "", "", "")),
    ], CREATIVE_RESPONSES)
    got = {r.ad_id: (r.creative_url, r.thumbnail_url) for r in FB.creative_urls(df).collect()}
    assert got == {
        "1": ("v", "i"), "2": ("https://www.facebook.com/1_2", "i"), "3": ("", ""), "4": ("", ""),
        "5": ("new", ""), "6": (" ", ""),
    }


def test_fill_links(spark):
    names = CONNECTOR_ROWS.fieldNames()

    def row(name, thumb, link):
        rec = dict.fromkeys(names)
        rec.update(ad_id="1", ad_name=name, date=dt.date(2025, 1, 1), creative_thumbnail_url=thumb, link_url=link)
        return tuple(rec[n] for n in names)

    rows = spark.createDataFrame([row("p", " a ", " a "), row("q", " ", " "), row("r", None, None),
                                  row("s", None, None), row(None, None, None)], CONNECTOR_ROWS)
    links = spark.createDataFrame([("p", "b", "b"), ("q", "b", "b"), ("r", "", ""), (None, "z", "z")],
                                  "ad_name string, creative_url string, thumbnail_url string")
    got = {r.ad_name: r.Creative_Facebook_URL_Fixed for r in FA.fill_links(rows, links).collect()}
    assert got == {"p": "a", "q": "b", "r": "", "s": None, None: None}


def test_ingest_fails_on_empty_account_before_loading(spark):
    work = tempfile.mkdtemp(prefix="adpulse-ingest-")
    recs = records(spark, [record("A", "1", "2025-03-01", 0, 0)])
    accounts = spark.createDataFrame([("A",), ("B",)], "account_id string")
    responses = spark.createDataFrame([], CREATIVE_RESPONSES)
    with pytest.raises(jobs.EmptyAccountsError):
        jobs.ingest(spark, recs, responses, accounts, dt.date(2025, 3, 1), dt.date(2025, 3, 1),
                    f"{work}/stage", f"{work}/raw")
    assert not (os.path.exists(f"{work}/stage") or os.path.exists(f"{work}/raw"))


def test_ingest_stages_enriches_and_replaces_only_its_partitions(spark):
    work = tempfile.mkdtemp(prefix="adpulse-ingest-")
    recs = records(spark, [record("A", "1", "2025-03-01", 0, 0), record("A", "1", "2025-03-01", 0, 1),
                           record("A", "2", "2025-03-02", 0, 2, spend="abc")])
    responses = spark.createDataFrame([response("1", 200, ((("L",), None), None, "T", None))], CREATIVE_RESPONSES)
    accounts = spark.createDataFrame([("A",)], "account_id string")
    since, until = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    out = jobs.ingest(spark, recs, responses, accounts, since, until, f"{work}/stage1", f"{work}/raw")
    assert out.columns == FLAT.fieldNames()
    got = {(r.Ad_ID, r.day): (r.Creative_Facebook_URL, str(r.amount_spent), r.Purchases) for r in out.collect()}
    assert got == {("1", dt.date(2025, 3, 1)): ("L", "1.5000", 2), ("2", dt.date(2025, 3, 2)): ("", "0.0000", 2)}
    one_day = recs.where(F.col("date_start") == "2025-03-02")
    jobs.ingest(spark, one_day, responses, accounts, until, until, f"{work}/stage2", f"{work}/raw", mode="replace")
    raw = spark.read.schema(FLAT).parquet(f"{work}/raw")
    assert raw.count() == 2
    jobs.ingest(spark, one_day, responses, accounts, until, until, f"{work}/stage3", f"{work}/raw", mode="append")
    assert spark.read.schema(FLAT).parquet(f"{work}/raw").count() == 3
