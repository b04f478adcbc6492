"""Run one job over a data folder and write its result as Parquet.

    python -m tidewater cdc_daily_op_summary /data/folder /data/out/daily
    python -m tidewater --list

Jobs are the ``(spark, folder)`` functions of :mod:`tidewater.plans`. The
session comes from ``spark-submit`` (or a local one); ``spark.checkpoint.dir``
should name shared storage for jobs that stage or checkpoint.
"""

from __future__ import annotations

import argparse
import inspect

from tidewater.plans import budgets, cdc_audit, cdc_reports, events, full_load, listings, posts, wal

MODULES = (budgets, cdc_audit, cdc_reports, events, full_load, listings, posts, wal)


def jobs() -> dict:
    """Every public ``(spark, root)`` function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name}: {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return
    from tidewater.session import build_session

    spark = build_session()
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
