"""Command line: run a job over a folder of raw tables.

    python -m churnscope list
    python -m churnscope report  DATA_DIR OUT_DIR
    python -m churnscope publish DATA_DIR OUT_DIR
    python -m churnscope ingest  DATA_DIR OUT_DIR [--csv]
    python -m churnscope query   NAME DATA_DIR OUT_DIR

``query`` writes the result of one job (see ``list``) as parquet under
OUT_DIR/NAME. The session comes from ``spark-submit`` or the local defaults;
jobs that rank or checkpoint need ``spark.checkpoint.dir`` on shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from churnscope.plans import ingest, jobs, report
from churnscope.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.endswith("_of") and name != "written"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m churnscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="names of the single-result jobs")
    for name in ("report", "publish", "ingest"):
        p = sub.add_parser(name)
        p.add_argument("data_dir")
        p.add_argument("out_dir")
        if name == "ingest":
            p.add_argument("--csv", action="store_true", help="raw tables are headered CSV exports")
    q = sub.add_parser("query")
    q.add_argument("name", choices=job_names())
    q.add_argument("data_dir")
    q.add_argument("out_dir")
    q.add_argument("--year", help="purchase year, or 'all', for the jobs that take a year")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command == "report":
        result = report.run_report(spark, args.data_dir, args.out_dir)
    elif args.command == "publish":
        result = report.publish(spark, args.data_dir, args.out_dir)
    elif args.command == "ingest":
        result = ingest.ingest_raw_tables(
            spark, args.data_dir, args.out_dir, fmt="csv" if args.csv else "parquet"
        )
    else:
        job, choice = getattr(jobs, args.name), {}
        if args.year:
            if "year" not in inspect.signature(job).parameters:
                parser.error(f"{args.name} takes no year")
            choice["year"] = None if args.year.lower() == "all" else int(args.year)
        df = job(spark, args.data_dir, **choice)
        df.write.mode("overwrite").parquet(f"{args.out_dir.rstrip('/')}/{args.name}")
        result = spark.read.parquet(f"{args.out_dir.rstrip('/')}/{args.name}")
    result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
