"""Command line: list the reports or run one over a data folder.

    python -m turnstile list
    python -m turnstile run REPORT DATA_FOLDER [--param NAME=VALUE ...] [--show N] [--out FOLDER]

Parameters are passed to the report function by name: dates and times as ISO
text (``--param as_of=2026-06-01``), numbers as numbers, lists of ids as
comma-separated numbers (``--param club_ids=151,160``).
"""

from __future__ import annotations

import argparse
import sys

from turnstile.catalog import reports
from turnstile.session import build_session


def summary(fn) -> str:
    """First line of a report function's docstring."""
    return (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""


def parse_params(pairs: list[str]) -> dict:
    """``NAME=VALUE`` pairs to keyword arguments: integers, comma-separated integer lists, or text."""
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if "," in value and all(v.strip().lstrip("-").isdigit() for v in value.split(",")):
            out[name] = [int(v) for v in value.split(",")]
        elif value.lstrip("-").isdigit():
            out[name] = int(value)
        else:
            out[name] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="turnstile")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run a report")
    run.add_argument("report")
    run.add_argument("data")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet into this new folder")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--param", action="append", default=[], help="report parameter NAME=VALUE (repeatable)")
    args = parser.parse_args(argv)
    catalog = reports()
    if args.command == "list":
        for name, fn in catalog.items():
            print(f"{name:36s} {summary(fn)}")
        return 0
    if args.report not in catalog:
        print(f"unknown report {args.report!r}; see 'python -m turnstile list'", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    df = catalog[args.report](spark, args.data, **parse_params(args.param))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
