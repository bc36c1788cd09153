"""Command line: run the refresh, one report, or the deal table upsert.

    spark-submit --py-files salescope.zip salescope/__main__.py \
        refresh /data/crm/2024-12-31 --run-date 2024-12-31
    python -m salescope report deals /data/crm/2024-12-31 --source "Search Ads" \\
        --start 2024-01 --end 2024-06
    python -m salescope upsert /data/crm/2024-12-31 --table /shared/deal_table

Outputs land under the session's spark.checkpoint.dir (see README); the
command prints where and how many rows each result has.
"""

from __future__ import annotations

import argparse
import sys

from salescope.session import build_session

REPORT_OPTIONS = {
    "deals": ["manager", "stage", "source", "campaign", "start", "end", "metric", "ascending"],
    "calls": ["manager", "call_type", "mode", "start", "end", "time_mode", "ascending"],
    "marketing": ["source", "campaign", "education_type", "start", "end"],
    "geo": ["country", "level", "source", "month", "mode"],
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="salescope", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="curated tables, quarantine and all four reports")
    r.add_argument("data_dir")
    r.add_argument("--run-date")
    rep = sub.add_parser("report", help="one report for a selection")
    rep.add_argument("report", choices=sorted(REPORT_OPTIONS))
    rep.add_argument("data_dir")
    for option in sorted({o for opts in REPORT_OPTIONS.values() for o in opts}):
        if option == "ascending":
            rep.add_argument("--ascending", action="store_true", default=None,
                             help="rank managers from the smallest value")
        else:
            rep.add_argument(f"--{option.replace('_', '-')}", dest=option)
    rep.add_argument("--all-countries", action="store_true", help="the geo report of every country")
    own = sub.add_parser("import", help="load exports under their original headings")
    for name in ("deals", "calls", "geo"):
        own.add_argument(name)
    own.add_argument("--unit", choices=["s", "ms", "us", "ns"], default="ns",
                     help="unit of times and durations stored as whole numbers")
    up = sub.add_parser("upsert", help="merge the export into the deal table by batches")
    up.add_argument("data_dir")
    up.add_argument("--table", help="deal table folder (resumes when it exists)")
    up.add_argument("--batch-of", choices=["month", "day"], default="month")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("salescope-" + args.command)
    if args.command == "refresh":
        from salescope.plans.reports import refresh_all_reports
        result = refresh_all_reports(spark, args.data_dir, args.run_date)
    elif args.command == "report":
        from salescope.plans import reports
        options = {k: getattr(args, k) for k in REPORT_OPTIONS[args.report]
                   if getattr(args, k) is not None}
        if args.report == "geo" and args.all_countries:
            options["country"] = None
        result = getattr(reports, f"{args.report}_report")(spark, args.data_dir, **options)
    elif args.command == "import":
        from salescope.plans.originals import import_original_exports
        result = import_original_exports(spark, args.deals, args.calls, args.geo, args.unit)
    else:
        from salescope.plans.incremental import upsert_deal_table
        result = upsert_deal_table(spark, args.data_dir, args.table, args.batch_of)
    print(f"{args.command}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
