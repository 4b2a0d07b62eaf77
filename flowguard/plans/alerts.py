"""Jobs over the stored alert log and the alert writer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flowguard.operators import alerts as ops
from flowguard.plans.detection import label_rule_alerts
from flowguard.session import ensure_utc, new_run_dir, stored, table
from flowguard.sources.alerts import AlertTarget, read_alerts, write_alerts as store_alerts

# The lookups below are the access paths operators use most; these are their
# default parameters in reports.
REVIEW_START = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
REVIEW_END = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)
REVIEW_ATTACKS = ("PortScan", "Heartbleed")
REVIEW_SOURCE = "10.66.3.14"
REVIEW_TARGET = "10.40.0.21"


def _log(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return table(spark, base, "alert_log")


def recent_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The last 20 alerts written, newest first."""
    return ops.recent_alerts(_log(spark, base), 20)


def alerts_between(spark: SparkSession, base: str) -> DataFrame:
    """Alerts whose window overlaps the review day."""
    return ops.alerts_between(_log(spark, base), REVIEW_START, REVIEW_END)


def alerts_by_attack(spark: SparkSession, base: str) -> DataFrame:
    """Port-scan and Heartbleed alerts."""
    return ops.alerts_by_attack(_log(spark, base), REVIEW_ATTACKS)


def alerts_by_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for the reviewed source and target pair."""
    return ops.alerts_by_hosts(_log(spark, base), REVIEW_SOURCE, REVIEW_TARGET)


def latest_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Current alerts: the latest log row per window and host pair."""
    return ops.latest_alerts(_log(spark, base))


def dedupe_alert_log(spark: SparkSession, base: str) -> DataFrame:
    """The log without retried writes, written back as a compacted table."""
    compacted = ops.dedupe_alert_log(_log(spark, base))
    out = new_run_dir(spark, "alert-log-compacted")
    compacted.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def alert_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts per attack name over the current alerts."""
    log = _log(spark, base).select("id", "batch_id", "window_start", "src_ip", "dst_ip",
                                   "rule_attack_name", "flow_count")
    return ops.alert_daily_counts(ops.latest_alerts(log))


def top_alert_sources(spark: SparkSession, base: str) -> DataFrame:
    """The ten sources with the most alerted windows."""
    return ops.top_alert_sources(_log(spark, base), 10)


def alert_reemissions(spark: SparkSession, base: str) -> DataFrame:
    """Re-emission and retry counts and label changes per alerted window."""
    return ops.alert_reemissions(_log(spark, base))


def alert_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Current alerts of each host pair merged into incidents at most 300 s apart."""
    log = _log(spark, base).select("id", "batch_id", "window_start", "window_end", "src_ip", "dst_ip",
                                   "rule_attack_name", "rule_label_id", "flow_count", "pkt_count")
    return ops.alert_incidents(ops.latest_alerts(log), 300)


def alert_report(spark: SparkSession, base: str, csv: str | None = None) -> DataFrame:
    """Alerts and incidents per protected or attacked host, also exported as CSV with a header
    to ``csv``, by default a new folder under the shared one."""
    log = _log(spark, base).select("id", "batch_id", "window_start", "window_end", "src_ip", "dst_ip",
                                   "rule_attack_name", "rule_label_id", "flow_count", "pkt_count")
    current = stored(ops.latest_alerts(log), "current-alerts")
    report = stored(ops.alert_report(current, table(spark, base, "protected_hosts")), "alert-report")
    report.write.option("header", True).csv(csv or new_run_dir(spark, "alert-report-csv"))
    return report


def write_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Store the label-driven alerts as batch 0 of a new table and read them back."""
    target = AlertTarget(path=new_run_dir(spark, "alert-table"))
    store_alerts(label_rule_alerts(spark, base), target, batch_id=0)
    written = read_alerts(spark, target)
    return written.select(*[c for c in written.columns if c != "inserted_at"])
