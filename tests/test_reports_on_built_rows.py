"""Reports over small tables built here, with results worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as M

import pytest

from adpulse.operators import profile as PR
from adpulse.plans import alerts, fallback, jobs, reporting, winners
from adpulse.schemas import TABLES

D = dt.date
FETCH = dt.datetime(2025, 9, 9)


def write(spark, folder, **tables):
    """Parquet tables with the given rows, columns left out being NULL; other tables are empty."""
    for name, schema in TABLES.items():
        rows = [tuple({**dict.fromkeys(schema.fieldNames()), **r}[c] for c in schema.fieldNames()) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def synced(name, ad, day, spend=None, revenue=None, clicks=None, impressions=None, purchases=None, **more):
    money = lambda x: None if x is None else M(x)
    return {"ad_name": name, "ad_id": ad, "date": day, "spend": money(spend), "action_values_omni_purchase": money(revenue),
            "clicks": clicks, "impressions": impressions, "actions_offsite_conversion_fb_pixel_purchase": purchases,
            "synced_at": dt.datetime(2025, 10, 1), **more}


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def ratios(*values):
    return tuple(None if v is None else pytest.approx(v) for v in values)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    sep = D(2025, 9, 1)
    return write(
        spark, tmp_path_factory.mktemp("tables"),
        connector_rows=[
            # Exactly at each threshold of the KPI rule: 2% clicks, twice the spend, 40 a purchase, 500 spent, 13 purchases.
            synced("edge", "1", sep, 520, 1040, 20, 1000, 13, campaign_id="c1", adset_id="s1"),
            # One purchase fewer, so 43.33 each.
            synced("dear", "2", sep, 520, 1040, 20, 1000, 12, campaign_id="c1", adset_id="s1"),
            # No impression, click or spend to divide by.
            synced("zero", "3", sep, 0, 0, 0, 0, 0, campaign_id="c2", adset_id="s2"),
            synced("null", "4", sep, campaign_id="gone", adset_id="s9"),
            synced(None, "1", D(2025, 9, 6), 10, 5, 1, 10, 1, campaign_id="c1", adset_id="s1"),
            synced(None, "1", D(2025, 9, 7), 30, 15, 1, 10, 1, campaign_id="c1", adset_id="s1"),
        ],
        campaign_entities=[{"campaign_id": "c1", "account_id": "act_1", "name": "First"}, {"campaign_id": "c2", "account_id": "act_9", "name": None}],
        adset_entities=[{"adset_id": "s1", "campaign_id": "c1", "name": "Set"}, {"adset_id": "s2", "campaign_id": "none", "name": "Loose"}],
        ad_entities=[{"ad_id": "1", "adset_id": "s1", "name": "one"}, {"ad_id": "2", "adset_id": "none", "name": None},
                     {"ad_id": "3", "adset_id": "s2", "name": "three"}],
        ad_accounts=[{"account_id": "act_1", "currency": "EUR"}])


def test_kpis_divide_sums_and_leave_zero_denominators_null(spark, base):
    got = {r.ad_name: (r.ctr, r.cpc, r.cpa, r.roas, r.conversion_rate) for r in reporting.kpi_metrics(spark, base).collect()}
    assert got == {"edge": ratios(0.02, 26, 40, 2, 0.65), "dear": ratios(0.02, 26, 520 / 12, 2, 0.6), "zero": (None,) * 5,
                   "null": (None,) * 5, None: ratios(0.1, 20, 20, 0.5, 1)}


def test_kpi_rule_takes_values_exactly_at_its_limits(spark, base):
    assert rows_of(reporting.criteria_winners(spark, base), "ad_name", "spend", "purchases") == [("edge", M("520.0000"), 13)]


def test_weeks_start_on_sunday(spark, base):
    got = [r for r in rows_of(reporting.weekly_performance(spark, base), "ad_name", "week_start", "spend", "roas") if r[0] is None]
    assert got == [(None, D(2025, 8, 31), M("10.0000"), 0.5), (None, D(2025, 9, 7), M("30.0000"), 0.5)]


def test_hierarchy_is_null_from_the_first_missing_link_up(spark, base):
    got = reporting.join_hierarchy(spark, base).where("date = '2025-09-01'")
    assert rows_of(got, "ad_id", "ad_entity_name", "adset_id", "campaign_id", "account_id", "campaign_entity_name", "currency", "spend") == [
        ("1", "one", "s1", "c1", "act_1", "First", "EUR", M("520.0000")), ("2", None, "none", None, None, None, None, M("520.0000")),
        ("3", "three", "s2", "none", None, None, None, M("0.0000")), ("4", None, None, None, None, None, None, None)]


def test_campaign_ad_set_and_ad_kpis(spark, base):
    assert rows_of(reporting.campaign_kpis(spark, base), "account_id", "campaign_id", "spend", "purchases", "cpa") == [
        ("act_1", "c1", M("1080.0000"), 27, 40.0), ("act_9", "c2", M("0.0000"), 0, None), (None, "gone", None, None, None)]
    got = rows_of(reporting.adset_ad_kpis(spark, base), "level", "account_id", "adset_id", "ad_id", "name", "spend")
    assert got == [
        ("ad", "act_1", "s1", "1", "one", M("560.0000")), ("ad", "act_1", "s1", "2", None, M("520.0000")),
        ("ad", "act_9", "s2", "3", "three", M("0.0000")), ("ad", None, "s9", "4", None, None),
        ("adset", "act_1", "s1", None, "Set", M("1080.0000")), ("adset", "act_9", "s2", None, "Loose", M("0.0000")),
        ("adset", None, "s9", None, None, None)]


def profile_rows():
    site, page = "https://www.facebook.com/", "https://facebook.com.example.org/"
    return [
        synced("p", "9", D(2025, 1, 1), campaign=None, adset_name="late id", link_url=f" {site}b "),
        synced("p", "2", D(2025, 1, 1), campaign=None, adset_name=None, link_url=f"{page}z"),
        synced("p", "5", D(2025, 1, 2), campaign="b", adset_name="x"),
        synced("p", "5", D(2025, 1, 2), campaign="a", adset_name="x"),  # same day and ad: the smaller value
        synced("p", "1", D(2025, 1, 3), campaign="earlier id, later day", link_url="https://shop.example.org"),
        synced(None, "7", D(2025, 2, 1), campaign="n"), synced(None, "7", D(2025, 1, 5), campaign=None, link_url=""),
        synced("none", "8", D(2025, 3, 1))]


def test_profile_takes_each_earliest_value_that_is_there(spark, tmp_path):
    base = write(spark, tmp_path, connector_rows=profile_rows())
    assert rows_of(reporting.ad_profile(spark, base), "ad_name", "ad_id", "campaign_name", "adset_name", "latest_date") == [
        ("none", "8", None, None, D(2025, 3, 1)), ("p", "2", "a", "late id", D(2025, 1, 3)), (None, "7", "n", None, D(2025, 2, 1))]
    assert rows_of(reporting.max_creative_link(spark, base)) == [("p", "https://shop.example.org"), (None, "")]
    assert rows_of(reporting.platform_url(spark, base)) == [("p", "https://www.facebook.com/b")]


def test_profile_sorts_no_raw_rows(spark, tmp_path):
    rows = spark.read.schema(TABLES["connector_rows"]).parquet(
        f"{write(spark, tmp_path, connector_rows=profile_rows())}/connector_rows.parquet")
    for report in (PR.ad_profile(rows), PR.max_creative_link(rows), PR.platform_url(rows)):
        plan = report._jdf.queryExecution().sparkPlan().toString().splitlines()
        kinds = [next((k for k in ("SortAggregate", "HashAggregate", "FileScan") if k in line), None) for line in plan]
        kinds = [k for k in kinds if k]
        assert kinds[-2:] == ["HashAggregate", "FileScan"]  # the scan feeds a hash aggregate


def test_versions_of_an_ad_day_and_its_current_row(spark, tmp_path):
    later = {"synced_at": dt.datetime(2025, 11, 1)}
    base = write(spark, tmp_path, connector_rows=[
        synced("a", "1", D(2025, 1, 1), 5), synced("a", "1", D(2025, 1, 1), 5), synced("a", "1", D(2025, 1, 1), 3, **later),
        synced("b", "1", D(2025, 1, 1), None, **later), synced("a", "2", D(2025, 1, 1), 7)])
    assert rows_of(reporting.current_ad_days(spark, base), "ad_id", "ad_name", "spend", "versions") == [
        ("1", "a", M("3.0000"), 2), ("2", "a", M("7.0000"), 1)]


def landed(ad, day, name="n", account="act_1", spend="4", **more):
    return {"account_id": account, "ad_id": ad, "ad_name": name, "date_start": day, "spend": spend, "fetched_at": FETCH, "page": 0,
            "pos": 0, **more}


def response(ad, link, thumb=None, status=200):
    return {"ad_id": ad, "status": status, "creative": ((((link,), None)), None, thumb, None), "fetched_at": FETCH}


def test_links_are_reduced_to_one_for_each_name(spark, tmp_path):
    base = write(spark, tmp_path, insight_records=[
        landed("1", "2025-09-01", "x"), landed("1", "2025-09-02", "x"), landed("2", "2025-09-01", "x"), landed("1", "2025-09-01", "renamed"),
        landed("3", "2025-09-01", "failed"), landed(None, "2025-09-01", None)],
        creative_responses=[response("1", "u1", "t1"), response("2", "u2"), response("3", "u3", status=500)])
    assert rows_of(fallback.one_link_per_name(spark, base)) == [
        ("failed", "", ""), ("renamed", "u1", "t1"), ("x", "u2", ""), (None, "", "")]
    assert rows_of(fallback.enrich_with_creatives(spark, base)) == [
        ("act_1", "1", D(2025, 9, 1), "u1", "t1"), ("act_1", "1", D(2025, 9, 2), "u1", "t1"), ("act_1", "2", D(2025, 9, 1), "u2", ""),
        ("act_1", "3", D(2025, 9, 1), "", "")]


@pytest.fixture(scope="module")
def two_feeds(spark, tmp_path_factory):
    return write(
        spark, tmp_path_factory.mktemp("feeds"), campaign_entities=[{"campaign_id": "c1", "account_id": "act_1"}],
        connector_rows=[synced("a", "1", D(2025, 9, 1), 10, campaign_id="c1"), synced("a", "1", D(2025, 9, 1), 2, campaign_id="c1"),
                        synced("a", "5", D(2025, 9, 4), 1, campaign_id="unknown")],
        insight_records=[
            landed("1", "2025-09-01"), landed("2", "2025-09-01", spend="6"),  # a day that the connector has in part
            landed("1", "2025-09-02", spend="8"), landed("1", "2025-09-02", spend="9", fetched_at=dt.datetime(2025, 9, 10)),
            landed("1", "2025-09-03", spend="abc"), landed("", "2025-09-02"), landed("1", "2025-02-30")])


def test_fallback_fills_only_days_the_connector_lacks(spark, two_feeds):
    assert rows_of(fallback.failover_daily_metrics(spark, two_feeds), "account_id", "ad_id", "day", "source", "spend", "rows") == [
        ("act_1", "1", D(2025, 9, 1), "primary", M("12.0000"), 2), ("act_1", "1", D(2025, 9, 2), "fallback", M("9.0000"), 1),
        ("act_1", "1", D(2025, 9, 3), "fallback", M("0.0000"), 1), (None, "5", D(2025, 9, 4), "primary", M("1.0000"), 1)]


def test_reconciliation_shows_what_an_outage_hides(spark, two_feeds):
    assert rows_of(fallback.reconcile_feeds(spark, two_feeds), "day", "connector_ads", "fallback_ads", "missing_ads", "missing_spend", "status") == [
        (D(2025, 9, 1), 1, 2, 1, M("6.0000"), "partial"), (D(2025, 9, 2), 0, 1, 1, M("9.0000"), "outage"),
        (D(2025, 9, 3), 0, 1, 1, M("0.0000"), "outage")]


def test_landing_keeps_first_arrivals_of_a_fetch(spark, tmp_path):
    again = dt.datetime(2025, 9, 10)
    base = write(spark, tmp_path, insight_records=[
        landed("1", "2025-09-01", page=1), landed("1", "2025-9-1", pos=7), landed("1", "2025-09-01", pos=7), landed(None, "bad", pos=1),
        landed("", "", pos=2), landed("1", "2025-09-01", fetched_at=again)])
    assert rows_of(jobs.land_insight_records(spark, base), "ad_id", "day", "fetched_at", "page", "pos") == [
        ("", None, FETCH, 0, 1), ("1", D(2025, 9, 1), again, 0, 0), ("1", D(2025, 9, 1), FETCH, 0, 7)]


def test_progress_bonuses_and_angles(spark, tmp_path):
    # Made-up names of both naming conventions.
    new, old = "B0001 - Hook - IT - B0000 - Speed - UGC - cw - NA - ED1 - WK10", "plain"
    base = write(spark, tmp_path, connector_rows=[
        synced(new, "1", D(2025, 3, 3), 1000, 1600), synced(new, "1", D(2025, 3, 8), 4000, 6400), synced(new, "1", D(2025, 3, 9), 15000, 24000),
        synced(old, "2", D(2025, 3, 3), 999, 9999), synced(None, "3", D(2025, 3, 4), 1000, 1600)])
    got = rows_of(winners.weekly_tier_progress(spark, base), "ad_name", "week_start", "previous_level", "new_level")
    assert [r for r in got if r[0] == new] == [(new, D(2025, 3, 2), 0, 2), (new, D(2025, 3, 9), 2, 3)]
    assert sum(r.bonus_total for r in winners.bonus_by_editor(spark, base).collect()) == 150 + 25
    angles = winners.winners_by_angle(spark, base).collect()
    assert (sum(r["names"] for r in angles), sum(r.winners for r in angles), sum(r.level_3 for r in angles)) == (3, 2, 1)


def test_pending_alerts_match_pairs_exactly(spark, tmp_path):
    queued = lambda name, label, day: {"ad_name": name, "winner_type": label, "queued_at": dt.datetime(2025, 2, day)}
    base = write(spark, tmp_path,
                 unreported_winners=[queued("a", "Level 1 Winner", 1), queued("a", "Level 1 Winner", 3), queued("b", "Level 1", 1),
                                     queued(None, "Level 1", 1), queued("c", "Level 2 ", 1)],
                 reported_winners=[{"ad_name": "b", "winner_type": "Level 1"}, {"ad_name": None, "winner_type": "Level 1"},
                                   {"ad_name": "c", "winner_type": "Level 2"}])
    assert rows_of(alerts.pending_alerts(spark, base)) == [
        ("a", "Level 1 Winner", 2, dt.datetime(2025, 2, 3)), ("c", "Level 2 ", 1, dt.datetime(2025, 2, 1))]


def test_a_level_reported_by_the_first_run_is_not_alerted_again(spark, tmp_path):
    """'Level 1' waits in the queue; the name reaches level 1 on a later run, and another name on the first one."""
    seen = lambda day: {"synced_at": dt.datetime(2025, 12, day)}
    tables = {"unreported_winners": [{"ad_name": n, "winner_type": "Level 1", "queued_at": dt.datetime(2025, 11, 1)} for n in ("later", "first")],
              "connector_rows": [synced("later", "1", D(2025, 11, 1), 1000, 1600, **seen(9)),
                                 synced("first", "2", D(2025, 11, 1), 1000, 1600, synced_at=dt.datetime(2025, 11, 9)),
                                 synced("later", "1", D(2025, 11, 2), 4000, 6400, **seen(20))]}
    base = write(spark, tmp_path / "tables", **tables)
    want = [("first", "Level 1 Winner", D(2025, 12, 1)), ("first", "Level 1", D(2025, 12, 1)), ("later", "Level 1", D(2025, 12, 1)),
            ("later", "Level 2 Winner", D(2025, 12, 21))]
    assert rows_of(alerts.scheduled_winner_runs(spark, base)) == want
    rows = spark.read.schema(TABLES["connector_rows"]).parquet(f"{base}/connector_rows.parquet")
    state = alerts.state_over(spark, base, str(tmp_path / "state"))
    days = [D(2025, 12, 1), D(2025, 12, 10), D(2025, 12, 21), D(2025, 12, 22)]
    assert sorted((r for d in days for r in rows_of(alerts.run_winner_days(state, rows, d, d))), key=repr) == want


def test_unreadable_records_are_set_aside_whole(spark, tmp_path):
    good = {"clicks": " 7 ", "impressions": "+1e3"}
    base = write(spark, tmp_path, insight_records=[
        landed("1", "2025-9-1", **good, actions=[("purchase", "2"), ("other", "x")], action_values=[]),
        landed("1", "2025-9-1", **good, actions=[("purchase", "3.0")], action_values=[("omni_purchase", "3.0")]),
        landed("1", "2025-9-1", **good, actions=[("purchase", "3.0")], action_values=[("omni_purchase", "3.0")]),
        landed("", "2025-02-30", spend="nan", clicks=None, impressions="1_000", actions=[("purchase", None)], action_values=[("purchase", "abc")])])
    found = fallback.quarantine_insights(spark, base, str(tmp_path / "checked"))
    every = "ad_id, spend, clicks, impressions, date_start, actions, action_values"
    assert rows_of(found, "ad_id", "faults") == [("", every), ("1", "actions"), ("1", "actions")]
    assert spark.read.parquet(f"{tmp_path}/checked/clean").count() == 1
    assert spark.read.parquet(f"{tmp_path}/checked/quarantine").where("ad_id = ''").first().spend == "nan"


def test_fatigue_compares_the_last_week_with_the_best(spark, tmp_path):
    day = lambda d, clicks, impressions, name="a": synced(name, "1", d, 1, 0, clicks, impressions)
    base = write(spark, tmp_path, connector_rows=[
        day(D(2025, 11, 1), 60, 600), day(D(2025, 11, 7), 40, 400),  # 10% of the seven days' 1,000
        day(D(2025, 11, 8), 400, 400),  # the first day is out by now: only 800 impressions
        day(D(2025, 12, 26), 20, 1000), day(D(2025, 12, 31), 0, None), day(D(2026, 1, 1), 999, 1000),
        day(D(2025, 12, 24), 10, 1000, "stopped"), day(D(2025, 12, 30), 0, 1000, "never clicked"), day(D(2025, 12, 30), 9, 999, "small")])
    got = {r[0]: r[1:] for r in rows_of(reporting.creative_fatigue(spark, base))}
    assert got == {"a": (D(2025, 12, 31), M("2.0000"), 0.02, D(2025, 11, 7), 0.1, pytest.approx(0.8)),
                   "never clicked": (D(2025, 12, 30), M("1.0000"), 0.0, D(2025, 12, 30), 0.0, None)}


def test_audit_finds_bonuses_paid_on_restated_figures(spark, tmp_path):
    later = {"synced_at": dt.datetime(2025, 11, 1)}
    base = write(
        spark, tmp_path,
        connector_rows=[synced("restated", "1", D(2025, 1, 1), 6000, 9600), synced("restated", "1", D(2025, 1, 1), 1000, 1600, **later),
                        synced("twice", "2", D(2025, 1, 1), 600, 960), synced("twice", "2", D(2025, 1, 1), 600, 960),
                        synced("more", "3", D(2025, 1, 1), 20000, 32000)],
        reported_winners=[{"ad_name": n, "winner_type": t} for n, t in (
            ("restated", " LEVEL 2 winner "), ("restated", "Level 1"), ("twice", "Level 1 Winner"), ("more", "Level 1"), ("gone", "level 3"),
            ("no claim", "Level 4"), (None, "Level 1"))])
    assert rows_of(alerts.audit_reported_winners(spark, base)) == [
        ("gone", 3, 0, 150), ("more", 1, 3, -125), ("restated", 2, 1, 25), ("twice", 1, 0, 25)]


def test_brief_families_join_all_iterations(spark, tmp_path):
    name = lambda brief, parent, rest="x": f"{brief} - hook - v - {parent} - {rest}"
    day = D(2025, 9, 1)
    base = write(spark, tmp_path, connector_rows=[
        # B300 and B310 descend from B200, which has no ads; B400 from B310; B310 and B400 name each other.
        synced(name("B300", "B200"), "1", day, 600, 960), synced(name("B300", "B200"), "2", D(2025, 9, 2), 400, 640),
        synced(name("B310", "B200"), "3", day, 999, 9999), synced(name("B400", "B310"), "4", day, None, None),
        synced(name("B310", "B400"), "3", day, 1, 0),
        # A self-link, no parent, a parent that is no brief, and a winner that has no date.
        synced(name("B500", "B500"), "5", day, 1000, 1599), synced("B600", "6", day, 5), synced(name("B600", "b200"), "7", None, 1000, 5000),
        synced(name("b700", "B200"), "8", day, 1), synced(None, "9", day, 1)])
    assert rows_of(winners.brief_families(spark, base)) == [
        ("B200", 3, 4, 1, M("2000.0000"), M("11599.0000")), ("B500", 1, 1, 0, M("1000.0000"), M("1599.0000")),
        ("B600", 1, 2, 0, M("1005.0000"), M("5000.0000"))]


def test_budgets_move_to_winning_ad_sets(spark, tmp_path):
    row = lambda adset, spend, revenue, day=D(2025, 12, 31), **more: synced("n", f"ad {adset}", day, spend, revenue, adset_id=adset, **more)
    adset = lambda i, campaign, budget, status="ACTIVE", day=1: {
        "adset_id": i, "campaign_id": campaign, "daily_budget": budget and M(budget), "status": status, "updated_time": dt.datetime(2025, 1, day)}
    base = write(
        spark, tmp_path,
        connector_rows=[
            row("a", 100, 99), row("b", 100, 160), row("c", 100, 320), row("c", 100, 320),  # a repeated row counts once
            row("d", 100, 159), row("e", 99, 0), row("f", 500, 0, D(2025, 12, 17)), row("g", 200, 0), row("h", 500, 5000), row("i", 500, 5000)],
        adset_entities=[
            adset("a", "1", "50.03"), adset("b", "1", "10", day=2), adset("c", "1", "10"), adset("d", "1", "10"), adset("e", "1", "10"),
            adset("f", "1", "10"), adset("g", "2", "10"), adset("h", "2", "10", "PAUSED"), adset("i", "2", None),
            adset("b", "2", "99")])
    found = {r.adset_id: (r.campaign_id, r.change, r.new_budget) for r in reporting.budget_reallocation(spark, base).collect()}
    # 10.01 is freed; a third of it is 3.34.
    assert found == {
        "a": ("1", M("-10.0100"), M("40.0200")), "b": ("1", M("3.3400"), M("13.3400")), "c": ("1", M("6.6700"), M("16.6700")),
        **{i: ("1", M("0.0000"), M("10.0000")) for i in "def"}, "g": ("2", M("0.0000"), M("10.0000"))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_budgets_of_a_campaign_keep_their_total(spark, root, folder):
    moved = reporting.budget_reallocation(spark, str(root / folder))
    assert moved.count() and not moved.groupBy("campaign_id").agg({"change": "sum"}).where("`sum(change)` <> 0").count()
    assert not moved.where("new_budget <= 0").count()
