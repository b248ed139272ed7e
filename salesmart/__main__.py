"""Command line: run the mart's jobs on a Spark session.

    python -m salesmart refresh --raw RAW --staging STAGING --output OUTPUT
    python -m salesmart stage --raw RAW --staging STAGING
    python -m salesmart reports --output OUTPUT --reports REPORTS
    python -m salesmart query NAME --raw RAW [--out PATH]

``refresh`` is the scheduled daily full refresh: it stages the raw extracts,
publishes the fact table and daily aggregate, and writes every report table
under ``OUTPUT/reports``. Every write replaces earlier output.
"""

from __future__ import annotations

import argparse
import sys

from salesmart.plans import catalog, jobs
from salesmart.session import get_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="salesmart", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="full refresh: stage, publish, reports")
    r.add_argument("--raw", required=True)
    r.add_argument("--staging", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--comma", choices=("strip", "decimal"), default="strip", help="how a comma in an amount is read")
    r.add_argument(
        "--timestamps", action="append", default=[], metavar="LAYOUT", help="further layout, such as dd/MM/yyyy; may repeat"
    )
    r.add_argument("--file-order", action="store_true", help="number transactions without line_no in file order")
    s = sub.add_parser("stage", help="clean the raw extracts into staging")
    s.add_argument("--raw", required=True)
    s.add_argument("--staging", required=True)
    rp = sub.add_parser("reports", help="report tables from published outputs")
    rp.add_argument("--output", required=True)
    rp.add_argument("--reports", required=True)
    q = sub.add_parser("query", help="run one named query over a raw folder")
    q.add_argument("name")
    q.add_argument("--raw", required=True)
    q.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = get_session(args.master)
    if args.command == "refresh":
        jobs.daily_refresh(
            spark,
            args.raw,
            args.staging,
            args.output,
            comma=args.comma,
            formats=tuple(args.timestamps),
            derive_order=args.file_order,
        )
    elif args.command == "stage":
        jobs.stage(spark, args.raw, args.staging)
    elif args.command == "reports":
        jobs.write_reports(jobs.reports_from_outputs(spark, args.output), args.reports)
    elif args.command == "query":
        fn = getattr(catalog, args.name, None)
        if fn is None or args.name.startswith("_"):
            print(f"unknown query {args.name!r}", file=sys.stderr)
            return 2
        df = fn(spark, args.raw)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
