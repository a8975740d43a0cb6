"""Command-line entry point: run one job over a folder of play tables.

    spark-submit encore/cli.py JOB FOLDER [--output PATH] [--show N]
                 [--rank R --reg-param L --alpha A --seed S] [--bundle PATH]
    python -m encore JOB FOLDER --local ...

Jobs keep intermediate tables under spark.checkpoint.dir, which must name a
shared folder on a cluster; ``--local`` fills in a local one when it is unset.

The job's result is written as Parquet to ``--output`` (a new folder) and/or
its first rows are printed.  ``python -m encore --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from encore.operators.model import AlsParams
from encore.session import shared_dir
from encore.plans import catalogue, coldstart, encoding, evaluation, learned, prep, profiles, recommend, search, streams, training

MODULES = (prep, profiles, encoding, training, recommend, evaluation, catalogue, search, coldstart, learned, streams)


def jobs() -> dict:
    """Every public job function ``(spark, folder, ...)`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_table = sig.return_annotation in ("DataFrame", "DataFrame | None")
            if list(sig.parameters)[:2] == ["spark", "root"] and returns_table:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="encore", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--bundle", help="model bundle path for jobs that train or reuse a model")
    parser.add_argument("--store", help="where a job keeps the tables it writes, to continue or update them later")
    parser.add_argument("--trials", help="trial log of a search; trials in it are not run again")
    parser.add_argument("--split", choices=["validation", "test"], help="held-out plays that a job reads")
    parser.add_argument("--rank", type=int)
    parser.add_argument("--reg-param", type=float)
    parser.add_argument("--alpha", type=float)
    parser.add_argument("--seed", type=int)
    parser.add_argument(
        "--local", action="store_true", help="accepted for single-machine runs, which need no shared folder"
    )
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {((fn.__doc__ or '').strip().splitlines() or [''])[0]}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    fn = registry[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    if args.bundle and "bundle" in accepted:
        kwargs["bundle"] = args.bundle
    for value, names in ((args.store, ("out", "base", "table_path_")), (args.trials, ("log_path",)), (args.split, ("split",))):
        taken = [n for n in names if n in accepted]
        if value and not taken:
            parser.error(f"{args.job} takes no {value!r}")
        if value:
            kwargs[taken[0]] = value
    overrides = {k: v for k, v in (("rank", args.rank), ("reg_param", args.reg_param), ("alpha", args.alpha), ("seed", args.seed)) if v is not None}
    if overrides and "params" in accepted:
        kwargs["params"] = AlsParams(**overrides)
    elif "seed" in overrides and "seed" in accepted:
        kwargs["seed"] = overrides["seed"]

    spark = SparkSession.builder.appName(f"encore-{args.job}").getOrCreate()
    shared_dir(spark)
    result = fn(spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
