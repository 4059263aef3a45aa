"""Properties of the jobs on the smallest sample tables.

Results do not depend on the partition count; the fact build never adds
rows; the scorecard has one row per name; with an empty queue and ledger the
queue receives exactly the scorecard's winners; a rerun inserts nothing.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from adpulse.config import DEFAULT_DATES
from adpulse.operators import fact as FA
from adpulse.operators.scorecard import winner_scorecard
from adpulse.plans import alerts as AP
from adpulse.plans import jobs, reporting, winners
from adpulse.schemas import OUTBOX, REPORTED_WINNERS, UNREPORTED_WINNERS
from adpulse.sources.sinks import AppendOnlyTable
from adpulse.sources.tables import read_table


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_do_not_depend_on_partition_count(spark, root):
    base = str(root / "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = {}
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got[n] = [rows_of(winners.highest_level(spark, base)), rows_of(reporting.monthly_rankings(spark, base)),
                      rows_of(winners.daily_queue_replay(spark, base))]
        assert got["3"] == got["11"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_fact_keeps_exactly_the_filtered_rows(spark, root):
    base = str(root / "sf0.001")
    rows = read_table(spark, base, "connector_rows")
    fact = jobs.build_fact(spark, base)
    assert fact.count() == FA.filter_created(rows, DEFAULT_DATES.as_of).count() <= rows.count()
    assert len(fact.columns) == 50


def test_scorecard_has_one_row_per_name_and_queue_matches_its_winners(spark, root):
    base = str(root / "sf0.001")
    work = tempfile.mkdtemp(prefix="adpulse-props-")
    fact, links = jobs.fact_table(spark, base, work)
    card = winner_scorecard(fact, links)
    assert card.count() == fact.select("Ad_Name").distinct().count()
    assert card.select("Ad_Name").distinct().count() == card.count()
    empty = AP.AlertState(
        queue=AppendOnlyTable(spark, UNREPORTED_WINNERS, f"{work}/queue"),
        ledger=AppendOnlyTable(spark, REPORTED_WINNERS, f"{work}/ledger"),
        outbox=AppendOnlyTable(spark, OUTBOX, f"{work}/outbox"),
    )
    _, inserted = AP.queue_winners(fact, empty)
    queued = {(r.ad_name, r.winner_type, r.achieved_date) for r in inserted.collect()}
    carded = {(r.Ad_Name, r.highest_winner_type, r.highest_level_achieved_date)
              for r in card.where(F.col("highest_level_num").isNotNull()).collect()}
    assert queued == carded
    _, again = AP.queue_winners(fact, empty)
    assert again.count() == 0
