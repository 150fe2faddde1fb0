"""Command line: run one job over a data folder and print or save its result.

    python -m noctua list
    python -m noctua run_medallion /data/noc
    python -m noctua top_sectors /data/noc --show 10
    python -m noctua notification_queue /data/noc --out /data/exports/queue --format parquet
"""

from __future__ import annotations

import argparse
import inspect
import sys

from noctua.plans import (dashboard, landing, medallion, model, notifications, profiling,
                          reports, service, streams)

_MODULES = [medallion, landing, dashboard, notifications, profiling, reports, model, service,
            streams]
# Job names that differ from their function names.
_ALIASES = {"build_silver": medallion.build_silver_table, "build_gold": medallion.build_gold_table}


def jobs() -> dict:
    """Every public ``(spark, root, ...)`` function of the plans modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "root"] and returns in ("DataFrame",):
                found[name] = fn
    found.update(_ALIASES)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="noctua", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--master", default=None, help="Spark master for a local run")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.root:
        parser.error("unknown job or missing root; try 'python -m noctua list'")
    from pyspark.sql import SparkSession

    if args.master:
        from noctua.session import local_session
        spark = local_session(cores=args.master)
    else:
        spark = SparkSession.builder.appName(f"noctua-{args.job}").getOrCreate()
    result = table[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
