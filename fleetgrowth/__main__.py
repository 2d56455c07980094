"""Run one report of the standard run from the command line.

    python -m fleetgrowth list
    python -m fleetgrowth run customer_fuel_report --root /data/snapshot --out /data/reports/customer_fuel

``run`` builds the named report over the snapshot in ``--root`` (a folder of
``<table>.parquet``) and writes it as Parquet to ``--out``.  The session comes
from ``spark-submit`` or the environment; ``--size-session`` first sizes its
shuffle partitions and scan splits from the snapshot's size.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgrowth.plans import batch, steps
from fleetgrowth.session import apply_scale_settings


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report and single-step query that takes ``(spark, root)``, by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (batch, steps):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetgrowth", description="Run a fleet growth report.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the reports")
    run = commands.add_parser("run", help="build one report and write it as Parquet")
    run.add_argument("name")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="where to write the report")
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    run.add_argument("--size-session", action="store_true", help="size the session from the snapshot")
    args = parser.parse_args(argv)

    known = reports()
    if args.command == "list":
        for name in known:
            print(name)
        return 0
    if args.name not in known:
        parser.error(f"unknown report {args.name!r}; see 'list'")
    spark = SparkSession.builder.appName(f"fleetgrowth-{args.name}").getOrCreate()
    if args.size_session:
        apply_scale_settings(spark, args.root)
    known[args.name](spark, args.root).write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
