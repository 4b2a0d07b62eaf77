"""Run one job from the command line and store or show its result.

    spark-submit --py-files flowguard.zip flowguard/__main__.py window_summary /data/ids --output /data/out/ws
    python -m flowguard latest_alerts /data/ids --show 20
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowguard.plans import alerts, captures, detection, files, flows, model
from flowguard.session import build_session

MODULES = (detection, alerts, flows, captures, files, model)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every table job by name: public functions of the plan modules that take
    (spark, folder) and return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__
                    and list(fn.__code__.co_varnames[:2]) == ["spark", "base"]
                    and fn.__annotations__.get("return") == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="flowguard", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = build_session(app=f"flowguard-{args.job}")
    result = registry[args.job](spark, args.folder)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
