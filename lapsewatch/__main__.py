"""Command line: run the end-to-end report, or one job, over a folder of exports.

    python -m lapsewatch report <data_dir> <out_dir> [--today 2026-07-10] [--threshold 60]
    python -m lapsewatch job <name> <data_dir> <out_dir> [--today ...] [--threshold ...]

``report`` publishes every report table under ``out_dir`` as one run (see the README);
``job`` writes the named job's result as one parquet folder, or the tables that the job
itself writes.  An earlier result is moved to ``_replaced``.  The Spark master and
settings come from the environment (``spark-submit`` or ``SPARK_*``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from lapsewatch import jobs
from lapsewatch.params import ReportParams
from lapsewatch.plans.export import written_table
from lapsewatch.session import build_session


def _params(args: argparse.Namespace) -> ReportParams:
    today = dt.datetime.strptime(args.today, "%Y-%m-%d") if args.today else None
    if today is None:
        return ReportParams(threshold_days=args.threshold)
    return ReportParams(today=today, threshold_days=args.threshold)


def find_job(name: str):
    """The job of that name: a public function of the jobs module that takes a data folder and returns a table."""
    fn = getattr(jobs, name, None)
    if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__ or fn.__annotations__["return"] != "DataFrame":
        raise SystemExit(f"unknown job: {name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lapsewatch", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="write every report table")
    job = sub.add_parser("job", help="write one job's result")
    job.add_argument("name")
    for p in (report, job):
        p.add_argument("data_dir")
        p.add_argument("out_dir")
        p.add_argument("--today", help="as-of date YYYY-MM-DD (default: today)")
        p.add_argument("--threshold", type=int, default=60, help="inactivity threshold in days")
    args = parser.parse_args(argv)

    run = find_job(args.name) if args.command == "job" else jobs.build_lapse_report
    spark = build_session()
    offered = {"params": _params(args), "out_dir": args.out_dir}
    accepted = {name: value for name, value in offered.items() if name in inspect.signature(run).parameters}
    result = run(spark, args.data_dir, **accepted)
    if "out_dir" not in accepted:
        result = written_table(spark, args.name, result, args.out_dir)
    print(f"{result.count()} rows; written under {args.out_dir}")


if __name__ == "__main__":
    main()
