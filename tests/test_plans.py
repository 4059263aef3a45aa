"""Physical plans stay in the JVM and partition their work.

No Python evaluation, no cartesian or nested-loop join and no exchange to a
single partition in any report or job; scans read only the columns used.
"""

from __future__ import annotations

import pytest

from adpulse.plans import alerts, attributes, fallback, jobs, reporting, winners
from adpulse.plans.oracle import oracle_queries

BANNED = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin",
          "SinglePartition")
PURE = [n for n in sorted(oracle_queries()) if n not in {
    "land_insight_records", "new_winner_keys", "acknowledge_deliveries", "alert_cycle"}]
MODULES = (winners, reporting, attributes, fallback, alerts, jobs)


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def report(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", PURE + ["build_fact", "winner_scorecard", "fill_links", "insights_to_import"])
def test_plan_has_no_banned_operators(spark, root, name):
    text = plan_text(report(name)(spark, str(root / "sf0.001")))
    assert not [b for b in BANNED if b in text], text


def test_connector_scan_is_pruned(spark, root):
    text = plan_text(winners.daily_name_totals(spark, str(root / "sf0.001")))
    schema = [ln for ln in text.splitlines() if "ReadSchema" in ln][0]
    for col in ("ad_name", "date", "spend", "action_values_omni_purchase",
                "actions_offsite_conversion_fb_pixel_purchase"):
        assert col in schema
    for col in ("link_url", "campaign", "synced_at", "impressions"):
        assert col not in schema


def test_range_filter_reaches_the_fallback_scan(spark, root):
    text = plan_text(fallback.empty_accounts(spark, str(root / "sf0.001")))
    assert "PushedFilters" in text


def test_tier_chain_shuffles_twice(spark, root):
    """Daily totals shuffle once (after a partial aggregate), the windows once by name; nothing else."""
    text = plan_text(winners.highest_level(spark, str(root / "sf0.001")))
    physical = text.split("\n\n(1)")[0]
    assert physical.count("Exchange") == 2
    assert physical.count("HashAggregate") == 2
    assert "WindowGroupLimit" in physical
