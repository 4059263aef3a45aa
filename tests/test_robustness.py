"""Rows that are out of range or repeated must not stop or distort a job. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adpulse.functions.actions import conversion_value, summed_count
from adpulse.functions.naming import launch_date
from adpulse.plans import jobs


def test_launch_date_of_any_week_number_a_date_can_hold(spark):
    names = ["B101 - x - WK10", "B101 - x - WK202532", "B101 - x - WK99999999999999", "B101 - x", None]
    rows = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.d for r in rows.select(launch_date(F.col("n"), dt.date(2025, 12, 31)).alias("d")).collect()]
    assert got == [dt.date(2025, 3, 5), dt.date(2025, 1, 1) + dt.timedelta(days=202531 * 7), None, None, None]


def test_oversized_counts_and_costs_leave_other_rows_alone(spark):
    kind = "array<struct<action_type: string, value: string>>"
    big = str(2**63 - 1)
    rows = spark.createDataFrame(
        [(1, [("buy", big), ("buy", big)], [("buy", "99999999")], 2**63 - 1), (2, [("buy", "2"), ("buy", "3")], [("buy", "1.5")], 4)],
        f"id int, actions {kind}, costs {kind}, n bigint")
    got = rows.select("id", summed_count(F.col("actions"), "buy"),
                      conversion_value(F.lit(None), F.col("costs"), F.col("n"), ["buy"])).collect()
    assert [(a, b, float(c)) for a, b, c in got] == [(1, 0, 0.0), (2, 5, 6.0)]


def test_second_run_on_the_same_state_queues_nothing(spark, root, tmp_path):
    first = jobs.queue_new_winners(spark, str(root / "sf0.001"), f"{tmp_path}/state")
    pairs = first.groupBy("ad_name", "winner_type").count()
    assert first.count() > 0 and pairs.where("count > 1").count() == 0
    assert jobs.queue_new_winners(spark, str(root / "sf0.001"), f"{tmp_path}/state").count() == 0
