"""Command line: run a report or a job against a warehouse folder.

    python -m gymstar report NAME --root DIR [--out DIR] [--show N]
    python -m gymstar load --raw DIR --target DIR [--csv]
    python -m gymstar export-csv --root DIR --out DIR
    python -m gymstar refresh-dashboard --root DIR --out DIR --as-of YYYY-MM-DD
        [--gender G] [--start D --end D] [--years Y ...] [--rooms R ...]
    python -m gymstar refresh-reports --root DIR --out DIR --as-of YYYY-MM-DD --day YYYY-MM-DD

Spark settings come from ``spark-submit`` / the environment; without a master
the session runs locally.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from gymstar.functions.filters import Filters
from gymstar.plans import delivery, export, load, refresh, reports
from gymstar.session import build_session
from gymstar.sources.warehouse import Warehouse


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="gymstar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("report", help="run one report with its standard parameters")
    p.add_argument("name")
    p.add_argument("--root", required=True)
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--show", type=int, default=20)

    p = sub.add_parser("load", help="validated load of raw tables into a versioned warehouse")
    p.add_argument("--raw", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--csv", action="store_true", help="add a delivery of CSV folders to what is stored")

    p = sub.add_parser("export-csv", help="export every table as CSV with a header")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("refresh-dashboard", help="write every dashboard result")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--as-of", type=_date, required=True)
    p.add_argument("--gender")
    p.add_argument("--start", type=_date)
    p.add_argument("--end", type=_date)
    p.add_argument("--years", type=int, nargs="*", default=[])
    p.add_argument("--rooms", nargs="*", default=[])

    p = sub.add_parser("refresh-reports", help="write every analytics-service report")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--as-of", type=_date, required=True)
    p.add_argument("--day", type=_date, required=True)

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "report":
        run = getattr(reports, args.name, None)
        if run is None or args.name.startswith("_") or not callable(run):
            parser.error(f"unknown report {args.name!r}")
        df = run(spark, args.root)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "load":
        (delivery.load_delivery if args.csv else load.load_warehouse)(spark, args.raw, args.target).show()
    elif args.command == "export-csv":
        export.export_tables_csv(Warehouse(spark, args.root), args.out).show()
    elif args.command == "refresh-dashboard":
        f = Filters(args.gender, args.start, args.end, tuple(args.years), tuple(args.rooms))
        refresh.dashboard_refresh(Warehouse(spark, args.root), args.out, args.as_of, f).show(50)
    elif args.command == "refresh-reports":
        refresh.rest_reports_refresh(Warehouse(spark, args.root), args.out, args.as_of, args.day).show(50)
    return 0


if __name__ == "__main__":
    sys.exit(main())
