"""Command line: run the report or one job. On a cluster, pass this file to spark-submit in place of `python -m shiftlens`.

    python -m shiftlens report SOURCE_DIR OUT_DIR [--prev 2026-06-14:2026-06-27] [--curr 2026-06-28:2026-07-11] [--top-n 100]
    python -m shiftlens job NAME SOURCE_DIR OUT_DIR
    python -m shiftlens list

`report` gates on data coverage, writes the report tables under OUT_DIR
partitioned by period_end and prints their row counts. `job` writes one named
job's result as Parquet to OUT_DIR (replacing it).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shiftlens.config import Periods
from shiftlens.plans import jobs, report_run
from shiftlens.sources.unify import IncompleteDataError


def job_names() -> list[str]:
    """Names of the jobs the command line can run."""
    names = [n for n in dir(jobs) if not n.startswith("_") and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]
    return sorted(set(names) | {"attribution_report_run", "report_snapshot_write"})


def _job(name: str):
    fn = getattr(jobs, name, None) or getattr(report_run, name, None)
    if fn is None or name not in job_names():
        raise SystemExit(f"unknown job {name!r}; run 'list' to see the jobs")
    return fn


def _range(text: str) -> tuple[str, str]:
    start, _, end = text.partition(":")
    if not end:
        raise argparse.ArgumentTypeError("expected START:END dates")
    return start, end


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the command and return the exit status."""
    parser = argparse.ArgumentParser(prog="shiftlens", description="Period-over-period change attribution on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run the whole report for one period pair")
    rep.add_argument("source_dir")
    rep.add_argument("out_dir")
    rep.add_argument("--prev", type=_range, help="previous period START:END (default 2026-06-14:2026-06-27)")
    rep.add_argument("--curr", type=_range, help="current period START:END (default 2026-06-28:2026-07-11)")
    rep.add_argument("--top-n", type=int, default=100, help="flagged segments broken down (0 for all)")
    one = sub.add_parser("job", help="write one job's result as Parquet")
    one.add_argument("name")
    one.add_argument("source_dir")
    one.add_argument("out_dir")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    spark = SparkSession.builder.appName(f"shiftlens-{args.command}").getOrCreate()
    if args.command == "report":
        default = Periods()
        prev = args.prev or (default.prev_start, default.prev_end)
        curr = args.curr or (default.curr_start, default.curr_end)
        periods = Periods(prev[0], prev[1], curr[0], curr[1])
        try:
            counts = report_run.run_report(spark, args.source_dir, args.out_dir, periods, args.top_n or None)
        except IncompleteDataError as e:
            print(str(e), file=sys.stderr)
            return 2
        for row in counts.collect():
            print(f"{row['table_name']}\t{row['period_end']}\t{row['row_count']}")
        return 0

    _job(args.name)(spark, args.source_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
