"""Command line: run a job over a tables folder and write its result.

    spark-submit -m meterwise list
    spark-submit -m meterwise run area_usage --tables /data/utility --out /data/reports/area_usage
    spark-submit -m meterwise publish run_payment_posting --tables /data/utility --out /data/published

``run`` writes the job's result table (Parquet by default) to a folder that
must not exist yet; ``publish`` runs a job that writes new table snapshots
itself.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from meterwise.plans import (
    analytics,
    billing,
    bills,
    consumption,
    directory,
    integrity,
    readings,
    streams,
    tickets,
)
from meterwise.session import build_session

MODULES = [consumption, directory, bills, billing, readings, tickets, integrity, streams, analytics]


def _jobs(prefix_run: bool) -> dict[str, Callable]:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn).parameters
            params = list(sig)
            if params[:2] != ["spark", "tables_dir"]:
                continue
            fixed = 3 if name.startswith("run_") else 2
            if any(p.default is inspect.Parameter.empty for p in list(sig.values())[fixed:]):
                continue
            if name.startswith("run_") == prefix_run:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="meterwise")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    r = sub.add_parser("run")
    r.add_argument("job")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    pub = sub.add_parser("publish")
    pub.add_argument("job")
    pub.add_argument("--tables", required=True)
    pub.add_argument("--out", required=True)
    args = p.parse_args(argv)

    if args.cmd == "list":
        for name, fn in sorted({**_jobs(False), **_jobs(True)}.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(f"meterwise-{args.job}")
    if args.cmd == "run":
        df = _jobs(False)[args.job](spark, args.tables)
        w = df.write.mode("errorifexists")
        if args.format == "csv":
            w = w.option("header", True)
        w.format(args.format).save(args.out)
    else:
        print(_jobs(True)[args.job](spark, args.tables, args.out))
    return 0


if __name__ == "__main__":
    sys.exit(main())
