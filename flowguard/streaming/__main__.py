"""Run a streaming job from the command line.

    python -m flowguard.streaming detect /data/flows /data/hosts.parquet /data/alerts /data/state --dos-flows 300
    python -m flowguard.streaming detect /data/flows /data/hosts.parquet /data/rejected /data/state \\
        --jdbc-url jdbc:postgresql://db/ids --jdbc-table ids_alerts --jdbc-property user=ids
    python -m flowguard.streaming convert /data/captures /data/flows /data/convert-state --once
"""

from __future__ import annotations

import argparse
import os
from dataclasses import fields
from functools import partial

from flowguard.config import DetectionConfig, Thresholds
from flowguard.session import build_session
from flowguard.sources.alerts import AlertTarget
from flowguard.streaming.counters import counted_alert_stream
from flowguard.streaming.jobs import alert_stream, convert_captures


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--once", action="store_true", help="stop when all present files are read")
    common.add_argument("--max-files", type=int, help="files per micro-batch")
    parser = argparse.ArgumentParser(prog="flowguard.streaming", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    detect = jobs.add_parser("detect", parents=[common], help="flow files to stored alerts")
    detect.add_argument("folder", help="folder in which flow CSV files arrive")
    detect.add_argument("hosts", help="Parquet table of monitored hosts (host_ip, role, monitored)")
    detect.add_argument("alerts", help="folder of the alert table; with --jdbc-url, of the alerts that table cannot hold")
    detect.add_argument("checkpoint")
    detect.add_argument("--model", help="folder of a saved classifier; without it only volume rules apply")
    detect.add_argument("--jdbc-url", help="database that takes the alerts instead of a folder")
    detect.add_argument("--jdbc-table", help="its alert table, created if it is missing")
    detect.add_argument("--jdbc-property", action="append", default=[], metavar="NAME=VALUE",
                        help="connection property, such as driver=... (repeatable); JDBC_PASSWORD holds the password")
    detect.add_argument("--counters", help="folder for window counters, in place of stream state: late flows always "
                        "count, and a lost checkpoint can be replaced by a new one")
    detect.add_argument("--role", action="append", help="host role to watch (repeatable; default: target)")
    detect.add_argument("--window", default=DetectionConfig.window)
    detect.add_argument("--watermark", help="how late flows may come, such as '10 minutes'")
    for limit in fields(Thresholds):
        detect.add_argument("--" + limit.name.replace("_", "-"), type=int, default=limit.default)
    convert = jobs.add_parser("convert", parents=[common], help="capture files to flow CSV")
    convert.add_argument("folder", help="folder in which pcap files arrive")
    convert.add_argument("output", help="folder for the flow files")
    convert.add_argument("checkpoint")
    return parser


def alert_target(args: argparse.Namespace) -> AlertTarget:
    """The alert folder, or the database table if one is named."""
    if not args.jdbc_url:
        return AlertTarget(path=args.alerts)
    properties = dict(pair.split("=", 1) for pair in args.jdbc_property)
    if "JDBC_PASSWORD" in os.environ:
        properties["password"] = os.environ["JDBC_PASSWORD"]
    return AlertTarget(set_aside=args.alerts, jdbc_url=args.jdbc_url, jdbc_table=args.jdbc_table, jdbc_properties=properties)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app=f"flowguard-{args.job}")
    if args.job == "convert":
        query = convert_captures(spark, args.folder, args.output, args.checkpoint,
                                 max_files_per_trigger=args.max_files, available_now=args.once)
    else:
        config = DetectionConfig(
            window=args.window, watermark=args.watermark, target_roles=tuple(args.role or ("target",)),
            thresholds=Thresholds(**{x.name: getattr(args, x.name) for x in fields(Thresholds)}))
        start = partial(counted_alert_stream, counters=args.counters) if args.counters else alert_stream
        query = start(spark, args.folder, spark.read.parquet(args.hosts), args.checkpoint,
                      alert_target(args), config=config, model_path=args.model,
                      max_files_per_trigger=args.max_files, available_now=args.once)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
