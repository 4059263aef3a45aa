"""Operators checked against brute-force versions and worked examples on built rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
import json
import random
import tempfile
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.operators import performance as P
from adpulse.operators.ranking import row_numbers
from adpulse.schemas import CONNECTOR_ROWS
from adpulse.sources.landed import read_creatives, read_insights


def test_row_numbers_match_a_window_across_many_partitions(spark):
    rng = random.Random(7)
    rows = [(f"g{rng.randrange(4)}", rng.choice([None, *range(20)]), f"n{i}") for i in range(3000)]
    rows += [("g0", 5, None), ("g9", None, None)]
    df = spark.createDataFrame(rows, "g string, v int, name string").repartition(13)
    order = [F.col("v").desc_nulls_last(), F.col("name").asc_nulls_first()]
    got = row_numbers(df, ["g"], order, "rk", partitions=17)
    want = df.withColumn("rk", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def connector(spark, rows):
    names = CONNECTOR_ROWS.fieldNames()
    out = []
    for name, camp, day, spend, clicks in rows:
        rec = dict.fromkeys(names)
        rec.update(ad_id="1", ad_name=name, campaign_id=camp, date=day,
                   spend=None if spend is None else Decimal(spend), clicks=clicks, impressions=100)
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, CONNECTOR_ROWS)


def test_performance_by_week_and_rollup(spark):
    d = dt.date
    rows = [("a", "c1", d(2025, 3, 8), 10, 2), ("a", "c1", d(2025, 3, 9), 5, 1), ("b", "c1", d(2025, 3, 9), None, 0),
            ("b", "c2", d(2025, 4, 1), 7, None), (None, None, d(2025, 4, 2), 1, 1)]
    df = connector(spark, rows)
    weekly = {(r.period, r.ad_name): (r.spend, r.clicks) for r in P.performance_by(df, ["ad_name"], "week").collect()}
    assert weekly == {
        (d(2025, 3, 2), "a"): (Decimal("10.0000"), 2), (d(2025, 3, 9), "a"): (Decimal("5.0000"), 1),
        (d(2025, 3, 9), "b"): (None, 0), (d(2025, 3, 30), "b"): (Decimal("7.0000"), None),
        (d(2025, 3, 30), None): (Decimal("1.0000"), 1),
    }
    rolled = P.performance_by(df, ["campaign_id"], "month", subtotals=True).collect()
    by_level = {}
    for r in rolled:
        by_level.setdefault(r.grouping_level, []).append(r)
    assert [r.spend for r in by_level[2]] == [Decimal("23.0000")]
    assert sorted((r.period, r.spend) for r in by_level[1]) == [
        (d(2025, 3, 1), Decimal("15.0000")), (d(2025, 4, 1), Decimal("8.0000"))]
    assert len(by_level[0]) == 3


def test_landed_json_is_read_with_the_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="adpulse-landed-")
    # A made-up API record and a made-up creative lookup response.
    record = {"account_id": "act_1", "ad_id": "9", "spend": "1.5", "date_start": "2025-07-02",
              "actions": [{"action_type": "purchase", "value": "2"}], "page": 0, "pos": 0,
              "fetched_at": "2025-07-03T02:00:00Z", "unknown_field": 1}
    with open(f"{folder}/records.json", "w") as fh:
        fh.write(json.dumps(record) + "\n" + json.dumps({**record, "date_start": "2025-08-02"}) + "\n")
    got = read_insights(spark, f"{folder}/records.json", ["act_1"], dt.date(2025, 7, 1), dt.date(2025, 7, 31), "json")
    assert [(r.ad_id, r.day, r.actions[0].value, r.video_play_actions) for r in got.collect()] == [
        ("9", dt.date(2025, 7, 2), "2", None)]
    with open(f"{folder}/creatives.json", "w") as fh:
        fh.write(json.dumps({"ad_id": "9", "status": 200, "creative": {"thumbnail_url": "t"},
                             "fetched_at": "2025-07-03T02:00:00Z"}) + "\n")
    c = read_creatives(spark, f"{folder}/creatives.json", "json").first()
    assert (c.ad_id, c.status, c.creative.thumbnail_url, c.creative.object_story_spec) == ("9", 200, "t", None)


def test_days_since_creation_uses_the_utc_date(spark):
    from adpulse.operators.fact import calendar_columns

    rows = spark.createDataFrame([(dt.date(2025, 3, 9), "2025-12-01T23:30:00-08:00"), (dt.date(2025, 3, 8), "N/A")],
                                 "date date, ad_created_time string")
    got = [(r.Week_First_Day, r.Days_Till_Creative_Launched)
           for r in calendar_columns(rows, dt.date(2025, 12, 31)).collect()]
    assert got == [(dt.date(2025, 3, 9), 29), (dt.date(2025, 3, 2), None)]
