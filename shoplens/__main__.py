"""Command line: list the jobs, or run one over a tables folder.

    python -m shoplens list
    python -m shoplens run <job> <tables_dir> [--param key=value ...] [--show N] [--out PATH]
"""

from __future__ import annotations

import argparse
import inspect
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    run.add_argument("--out", help="write the result as Parquet to this new path")
    run.add_argument("--master", default=None, help="Spark master when no cluster session exists")
    args = parser.parse_args(argv)

    from shoplens.catalog import JOBS

    if args.cmd == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()[0]
            print(f"{name:32s} {doc}")
        return 0

    from shoplens.session import build_session

    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; see `python -m shoplens list`", file=sys.stderr)
        return 2
    params = {}
    for p in args.param:
        key, _, value = p.partition("=")
        params[key] = int(value) if value.lstrip("-").isdigit() else value
    spark = build_session(master=args.master)
    df = JOBS[args.job](spark, args.tables_dir, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
