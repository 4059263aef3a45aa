"""The command-line entry lists the reports and runs one into a Parquet folder."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq

from adpulse.__main__ import available, main


def test_lists_every_report_and_job(capsys):
    assert main(["--list"]) == 0
    names = set(capsys.readouterr().out.split())
    assert {"winner_scorecard", "highest_level", "ingest_insights", "alert_cycle"} <= names
    assert names == set(available())


def test_runs_one_report(spark, root):
    out = tempfile.mkdtemp(prefix="adpulse-cli-") + "/tiers"
    assert main(["tier_counts", "--tables", str(root / "sf0.001"), "--out", out]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["highest_level", "names", "bonus_total"]
    assert table.num_rows > 0


def test_ingest_command(spark, root):
    work = tempfile.mkdtemp(prefix="adpulse-cli-")
    base = root / "sf0.001"
    accounts = ",".join(r.account_id for r in spark.read.parquet(str(base / "insight_records.parquet"))
                        .select("account_id").distinct().collect())
    args = ["ingest", "--records", str(base / "insight_records.parquet"),
            "--creatives", str(base / "creative_responses.parquet"), "--accounts", accounts,
            "--since", "2025-07-01", "--until", "2025-12-31", "--stage", f"{work}/stage", "--raw", f"{work}/raw"]
    assert main(args) == 0
    staged = pq.read_table(f"{work}/stage")
    assert staged.num_rows > 0
    assert spark.read.parquet(f"{work}/raw").count() == staged.num_rows
