"""Command-line entry: list the jobs or run one and write its result."""

from __future__ import annotations

import argparse
import sys

from nunatak.jobs import JOBS, run_job


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="nunatak")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    r = sub.add_parser("run", help="run a job and write its result")
    r.add_argument("job", choices=sorted(JOBS))
    r.add_argument("root", help="folder holding the input tables as <name>.parquet")
    r.add_argument("out", help="output path")
    r.add_argument("--partition-by", default=None)
    r.add_argument("--format", default="parquet")
    r.add_argument("--work", default=None, help="folder for the progress of jobs that resume after a stop")
    r.add_argument("--local", type=int, default=0, help="run on a local session with this many cores")
    a = p.parse_args(argv)
    if a.cmd == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    from pyspark.sql import SparkSession

    if a.local:
        from nunatak.session import local_session

        spark = local_session(cores=a.local)
    else:
        spark = SparkSession.builder.appName(f"nunatak-{a.job}").getOrCreate()
    run_job(spark, a.job, a.root, a.out, a.partition_by, a.format, a.work)
    return 0


if __name__ == "__main__":
    sys.exit(main())
