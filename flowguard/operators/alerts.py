"""Alert-log operators: lookups, the current-alert view, compaction and reports.

The log is append-only: a window is written again when its counters grow (and
maybe its label changes), and a retried write repeats a row under a new id.
Every per-key choice here is an aggregate (max or min over a struct), so a
window written many times is reduced map-side instead of in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowguard.config import ALERT_LOG_COLUMNS

WINDOW_KEY = ("window_start", "src_ip", "dst_ip")
# Columns that identify a retried write: everything but the id and insert time.
CONTENT_COLUMNS = tuple(c for c in ALERT_LOG_COLUMNS if c not in ("id", "inserted_at"))


# Row order of a log whose ids grow, and of one written by this package, whose ids are hashes.
ID_ORDER = ("id",)
WRITTEN_ORDER = ("inserted_at", "batch_id", "window_start", "id")


def recent_alerts(alerts: DataFrame, n: int = 20, order: Iterable[str] = ID_ORDER) -> DataFrame:
    """The ``n`` alerts that come last in ``order``, newest first."""
    return alerts.orderBy(*[F.col(c).desc() for c in order]).limit(n).select(
        "id", "window_start", "src_ip", "dst_ip", "rule_attack_name", "flow_count", "pkt_count")


def alerts_between(alerts: DataFrame, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Alerts whose window overlaps [start, end)."""
    s = F.lit(start).cast("timestamp")
    e = F.lit(end).cast("timestamp")
    return alerts.where((F.col("window_start") < e) & (F.col("window_end") > s))


def alerts_by_attack(alerts: DataFrame, names: Iterable[str]) -> DataFrame:
    """Alerts whose rule name equals one of ``names`` exactly."""
    return alerts.where(F.col("rule_attack_name").isin(list(names)))


_OMITTED = object()


def alerts_by_hosts(alerts: DataFrame, src: str | None, dst: object = _OMITTED) -> DataFrame:
    """Alerts from ``src``, or for the pair (src, dst) when ``dst`` is given.

    Matching is exact text; a NULL (None) parameter matches nothing.
    """
    if src is None or dst is None:
        return alerts.where(F.lit(False))
    cond = F.col("src_ip") == F.lit(src)
    if dst is not _OMITTED:
        cond = cond & (F.col("dst_ip") == F.lit(dst))
    return alerts.where(cond)


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """The current row per window and host pair: largest batch_id, then largest id."""
    rest = [c for c in alerts.columns if c not in ("batch_id", "id")]
    best = F.max(F.struct("batch_id", "id", *rest)).alias("_best")
    picked = alerts.groupBy(*WINDOW_KEY).agg(best)
    return picked.select(*[F.col(f"_best.{c}").alias(c) for c in alerts.columns])


def dedupe_alert_log(alerts: DataFrame) -> DataFrame:
    """One row per group of rows equal in all but id and insert time: the smallest id."""
    content = [c for c in alerts.columns if c not in ("id", "inserted_at")]
    picked = alerts.groupBy(*content).agg(F.min(F.struct("id", "inserted_at")).alias("_first"))
    return picked.select(
        *[F.col(f"_first.{c}").alias(c) if c in ("id", "inserted_at") else F.col(c)
          for c in alerts.columns]
    )


def alert_daily_counts(current: DataFrame) -> DataFrame:
    """Per UTC day of window start and rule name: windows, sources, targets, flows."""
    day = F.to_date(F.col("window_start")).alias("day")
    return current.groupBy(day, "rule_attack_name").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_distinct("src_ip").alias("sources"),
        F.count_distinct("dst_ip").alias("targets"),
        F.sum("flow_count").cast("long").alias("flows"),
    )


def top_alert_sources(alerts: DataFrame, n: int = 10) -> DataFrame:
    """Sources ranked by distinct alerted (window, destination) pairs."""
    pairs = alerts.select("src_ip", "window_start", "dst_ip").distinct()
    per_source = pairs.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_distinct("dst_ip").alias("targets"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )
    top = per_source.orderBy(F.col("windows").desc(), F.col("src_ip").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("windows").desc(), F.col("src_ip").asc()))
    return top.select(rank.cast("int").alias("rank"), "src_ip", "windows", "targets",
                      "first_window", "last_window")


def alert_reemissions(alerts: DataFrame, order: Iterable[str] = ID_ORDER) -> DataFrame:
    """Per alerted window: log rows, batches, retries and whether the label changed."""
    content = [c for c in alerts.columns if c not in ("id", "inserted_at")]
    # First level: one row per distinct content, so retries collapse map-side.
    distinct_rows = alerts.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(F.struct(*order)).alias("_min_id"),
        F.max(F.struct(*order)).alias("_max_id"),
    )
    per_window = distinct_rows.groupBy(*WINDOW_KEY).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min(F.struct("_min_id", "rule_attack_name")).alias("_first"),
        F.max(F.struct("batch_id", "_max_id", "rule_attack_name")).alias("_last"),
    )
    return per_window.select(
        *WINDOW_KEY, "rows", "batches",
        (F.col("rows") - F.col("_distinct")).alias("retries"),
        F.col("_first.rule_attack_name").alias("first_label"),
        F.col("_last.rule_attack_name").alias("last_label"),
        (F.col("_first.rule_attack_name") != F.col("_last.rule_attack_name")).alias("label_changed"),
    )


def alert_incidents(current: DataFrame, gap_s: int = 300) -> DataFrame:
    """Alert windows of one host pair merged into incidents.

    ``current`` holds one row per window and host pair, as ``latest_alerts`` gives. A
    window that starts at most ``gap_s`` seconds after the latest end so far continues
    the incident. The main attack is the one with the largest label id, the first by
    name among equals. A pair has at most one row per window, so its rows grow with
    the time the log spans, not with the traffic.
    """
    in_time = Window.partitionBy("src_ip", "dst_ip").orderBy("window_start")
    latest_end = F.max("window_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("window_start") - F.unix_micros(latest_end) > gap_s * 1_000_000
    numbered = current.withColumn("_new", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "_incident", F.sum("_new").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    main = F.min(F.struct(-F.col("rule_label_id"), F.col("rule_attack_name").alias("name")))["name"]
    return numbered.groupBy("src_ip", "dst_ip", "_incident").agg(
        F.min("window_start").alias("started_at"),
        F.max("window_end").alias("ended_at"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("flow_count").cast("long").alias("flows"),
        F.sum(F.coalesce("pkt_count", F.lit(0))).cast("long").alias("packets"),
        F.count_distinct("rule_attack_name").alias("attack_names"),
        main.alias("main_attack"),
    ).drop("_incident")


def alert_report(current: DataFrame, hosts: DataFrame, gap_s: int = 300) -> DataFrame:
    """What the current alerts say about each host: of ``hosts``, or the target of an alert.

    ``hosts`` has host_ip, host_name, site and monitored; if a host is listed more than
    once, each column gives its smallest value.
    """
    by_attack = current.groupBy(F.col("dst_ip").alias("host_ip"), "rule_attack_name").agg(
        F.count(F.lit(1)).alias("n"), F.max("window_end").alias("end"))
    per_host = by_attack.groupBy("host_ip").agg(
        F.sum("n").alias("windows"), F.max("end").alias("last_alert_at"),
        F.min(F.struct(-F.col("n"), F.col("rule_attack_name").alias("name")))["name"].alias("main_attack"))
    sources = current.groupBy(F.col("dst_ip").alias("host_ip")).agg(F.count_distinct("src_ip").alias("sources"))
    incidents = alert_incidents(current, gap_s).groupBy(F.col("dst_ip").alias("host_ip")).agg(
        F.count(F.lit(1)).alias("incidents"))
    rows = hosts.where(F.col("host_ip").isNotNull()).select("host_ip", "host_name", "site", "monitored")
    for part in (per_host, sources, incidents):
        rows = rows.unionByName(part, allowMissingColumns=True)
    counts = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("windows", "incidents", "sources")]
    return rows.groupBy("host_ip").agg(
        *[F.min(c).alias(c) for c in ("host_name", "site", "monitored")], *counts,
        F.max("last_alert_at").alias("last_alert_at"), F.max("main_attack").alias("main_attack"))
