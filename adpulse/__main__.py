"""Run one report or job over a folder of input tables and write the result as Parquet.

    python -m adpulse winner_scorecard --tables /data/ads --out /data/out/scorecard
    python -m adpulse --list
    python -m adpulse ingest --records /landing/insights --creatives /landing/creatives \
        --accounts act_1,act_2 --since 2025-07-01 --until 2025-07-31 \
        --stage /staging/run-42 --raw /warehouse/fallback_daily [--mode replace] [--cutoff ...]

On a cluster, submit with ``spark-submit -m adpulse ...`` style launchers or
call the functions in ``adpulse.plans`` directly; the session's own settings
(master, ``spark.checkpoint.dir``) are kept.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adpulse.plans import alerts, attributes, fallback, jobs, reporting, winners

MODULES = (winners, reporting, attributes, fallback, alerts, jobs)


def available() -> dict:
    """Public functions of the plan modules that take ``(spark, base)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
            if required == ["spark", "base"] and inspect.signature(fn).return_annotation == "DataFrame":
                found.setdefault(name, fn)
    return found


def ingest_main(argv: list[str]) -> int:
    """The fallback ingest for an account list and an inclusive date range."""
    import datetime as dt

    parser = argparse.ArgumentParser(prog="python -m adpulse ingest", description=ingest_main.__doc__)
    parser.add_argument("--records", required=True, help="landed API records (folder or files)")
    parser.add_argument("--creatives", required=True, help="landed creative lookups")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json"))
    parser.add_argument("--accounts", required=True, help="comma-separated account ids")
    parser.add_argument("--since", required=True, type=dt.date.fromisoformat)
    parser.add_argument("--until", required=True, type=dt.date.fromisoformat)
    parser.add_argument("--stage", required=True, help="new folder for the staged files")
    parser.add_argument("--raw", required=True, help="raw table folder (partitioned by account and day)")
    parser.add_argument("--mode", default="append", choices=("append", "replace"))
    parser.add_argument("--cutoff", type=dt.datetime.fromisoformat, default=None,
                        help="when the feed was read; later fetches are re-reads of missing days")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)
    from adpulse.plans.jobs import ingest
    from adpulse.session import build_session
    from adpulse.sources.landed import read_creatives, read_insights

    spark = build_session(args.master or "local[*]", checkpoint_dir=args.checkpoint_dir)
    ids = [a.strip() for a in args.accounts.split(",") if a.strip()]
    accounts = spark.createDataFrame([(a,) for a in ids], "account_id string")
    ingest(spark, read_insights(spark, args.records, fmt=args.format), read_creatives(spark, args.creatives, args.format),
           accounts, args.since, args.until, args.stage, args.raw, mode=args.mode, cutoff=args.cutoff)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["ingest"]:
        return ingest_main(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m adpulse", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report or job name")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to (Parquet, overwritten)")
    parser.add_argument("--master", default=None, help="Spark master when no session is configured")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder, used only if the session has none")
    parser.add_argument("--state", help="lasting folder of the queue, ledger and outbox, for jobs that keep them")
    parser.add_argument("--list", action="store_true", help="list the report and job names")
    args = parser.parse_args(argv)
    reports = available()
    if args.list or not args.report:
        print("\n".join(sorted(reports)))
        return 0
    if args.report not in reports or not args.tables or not args.out:
        parser.error("give a known report name, --tables and --out")
    job = reports[args.report]
    if args.state and "state" not in inspect.signature(job).parameters:
        parser.error(f"{args.report} keeps no state")
    from adpulse.session import build_session

    spark = build_session(args.master or "local[*]", checkpoint_dir=args.checkpoint_dir)
    job(spark, args.tables, **({"state": args.state} if args.state else {})).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
