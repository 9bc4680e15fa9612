"""Run one job from the command line (also under ``spark-submit``).

    python -m tickspark list
    python -m tickspark run hourly_refresh /data/prices --out /data/out/hourly

``run`` executes the job over the tables in the given folder and writes its
result as Parquet to ``--out`` (replacing it), or prints the row count and a
few rows when no output is given. ``--set name=value`` passes a parameter of the
job, such as the table it maintains (``--set store=/data/hourly``). The session comes from the environment
(``spark-submit`` settings or a local session).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickspark.jobs import hourly, polls, refresh, stored, streams, ticks

MODULES = [hourly, stored, ticks, polls, refresh, streams]


def jobs() -> dict:
    """Every public ``(spark, root)`` job of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="parameters",
                     help="a parameter of the job; may be given several times")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2

    given = dict(p.split("=", 1) for p in args.parameters if "=" in p)
    if len(given) < len(args.parameters) or not given.keys() <= inspect.signature(available[args.job]).parameters.keys():
        print(f"{args.job} does not take {args.parameters}", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tickspark-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root, **{n: int(v) if v.isdigit() else v for n, v in given.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(result.count())
        result.show(10, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
