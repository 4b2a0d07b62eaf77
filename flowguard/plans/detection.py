"""Window counters, rules and flow-record checks over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.config import VOTE_COUNTERS, Thresholds
from flowguard.functions import parse_event_time
from flowguard.operators import hunting, metrics
from flowguard.operators.detect import timed_targets
from flowguard.operators.prepare import packet_total, service_flags as flag_services
from flowguard.operators.rules import alerting_windows, apply_rules, select_alerts, set_aside_alerts
from flowguard.operators.windows import rule_inputs, summarize_windows
from flowguard.schema import MEASUREMENTS
from flowguard.session import ensure_utc, new_run_dir, stored, table

TUNED_THRESHOLDS = Thresholds(
    heartbleed_votes=2, infiltration_votes=3, web_votes=3, bot_votes=10,
    portscan_ports=30, dos_flows=100, dos_pkts=500,
)


def timed_target_flows(spark: SparkSession, base: str, source: str = "flow_records") -> DataFrame:
    """Flows with a readable event time sent to a monitored target."""
    ensure_utc(spark)
    return timed_targets(table(spark, base, source), table(spark, base, "protected_hosts"))


def window_summary(spark: SparkSession, base: str) -> DataFrame:
    """Model-free counters per 10 s window and host pair, exact distinct ports."""
    flows = timed_target_flows(spark, base)
    return summarize_windows(flows, distinct="exact", prediction=None, votes=False)


def window_summary_approx(spark: SparkSession, base: str) -> DataFrame:
    """As window_summary, with distinct ports estimated by HyperLogLog++."""
    flows = timed_target_flows(spark, base)
    return summarize_windows(flows, distinct="approx", prediction=None, votes=False)


def volume_rule_alerts(spark: SparkSession, base: str,
                       thresholds: Thresholds = Thresholds(), set_aside: str | None = None) -> DataFrame:
    """Alerts of the model-free rules (port scan, high rate).

    Alerting windows without a source are stored as a Parquet table at ``set_aside``, by
    default a new folder under the shared one.
    """
    flows = timed_target_flows(spark, base)
    summary = summarize_windows(flows, distinct="exact", prediction=None)
    alerting = stored(alerting_windows(apply_rules(summary, thresholds)), "alerting-windows")
    set_aside_alerts(alerting).write.parquet(set_aside or new_run_dir(spark, "set-aside-alerts"))
    return select_alerts(alerting)


def labelled_target_flows(spark: SparkSession, base: str) -> DataFrame:
    """Training flows to targets, with the label standing in for a prediction."""
    return timed_target_flows(spark, base, "labeled_flows").withColumnRenamed("label", "attack_name")


def label_window_summary(spark: SparkSession, base: str) -> DataFrame:
    """All thirteen counters per window with labels as predictions."""
    return summarize_windows(labelled_target_flows(spark, base), distinct="exact")


def label_rule_alerts(spark: SparkSession, base: str,
                      thresholds: Thresholds = Thresholds()) -> DataFrame:
    """The full ordered rule set over label-driven counters."""
    return select_alerts(apply_rules(label_window_summary(spark, base), thresholds))


def tuned_rule_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The ordered rules with operator-chosen thresholds (see TUNED_THRESHOLDS)."""
    return label_rule_alerts(spark, base, TUNED_THRESHOLDS)


def rule_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Windows and flows per rule outcome, BENIGN and NULL sources included."""
    labelled = apply_rules(label_window_summary(spark, base))
    return labelled.groupBy("rule_attack_name", "rule_label_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("flow_count").cast("long").alias("flows"),
    )


def attack_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per attack label, the windows that the rules name correctly, otherwise or not."""
    return metrics.attack_coverage(
        labelled_target_flows(spark, base), apply_rules(label_window_summary(spark, base)),
        table(spark, base, "labeled_flows"))


def stealth_scans(spark: SparkSession, base: str) -> DataFrame:
    """Slow or spread port scans: 50 endpoints in a session without 300 s of silence."""
    return hunting.stealth_scans(timed_target_flows(spark, base))


def threshold_tradeoffs(spark: SparkSession, base: str) -> DataFrame:
    """Attacked windows caught and false alarms raised by every threshold of the volume rules."""
    attacked = F.coalesce(F.bool_or(F.col("attack_name") != "BENIGN"), F.lit(False)).alias("attacked")
    windows = summarize_windows(labelled_target_flows(spark, base), more=[attacked])
    return hunting.threshold_tradeoffs(windows.where(F.col("src_ip").isNotNull()))


def parse_flow_times(spark: SparkSession, base: str) -> DataFrame:
    """Flows whose event-time text is readable, with the parsed ``ts``."""
    ensure_utc(spark)
    flows = table(spark, base, "flow_records").select("flow_id", "capture_file", "timestamp")
    return flows.withColumn("ts", parse_event_time("timestamp")).where(F.col("ts").isNotNull())


def packet_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per flow, floor(forward) + floor(backward) packets as a 64-bit integer."""
    flows = table(spark, base, "flow_records")
    return flows.select("flow_id", packet_total(flows).alias("pkt_total"))


def service_flags(spark: SparkSession, base: str) -> DataFrame:
    """HTTP, UDP, FTP and SSH flags per flow as the counters use them."""
    flows = table(spark, base, "flow_records").select("flow_id", "dst_port", "protocol")
    return flag_services(flows).select("flow_id", "is_http", "is_udp", "is_ftp", "is_ssh")


def label_vote_classes(spark: SparkSession, base: str) -> DataFrame:
    """Each label with its row count and the vote counter it feeds, if any."""
    labels = table(spark, base, "labeled_flows").groupBy("label").agg(
        F.count(F.lit(1)).alias("flows"))
    counter = F.create_map(*[x for c, name in VOTE_COUNTERS for x in (F.lit(name), F.lit(c))])
    return labels.withColumn("vote_counter", counter[F.col("label")])


def late_flows(spark: SparkSession, base: str, lateness_s: float = 600.0) -> DataFrame:
    """Distinct flows that arrived more than ``lateness_s`` after their event time."""
    ensure_utc(spark)
    flows = table(spark, base, "flow_records").select(
        "flow_id", "capture_file", "timestamp", "received_at")
    flows = flows.withColumn("ts", parse_event_time("timestamp")).where(F.col("ts").isNotNull())
    lateness = (F.unix_micros("received_at") - F.unix_micros("ts")).cast("double") / 1e6
    late = flows.withColumn("lateness_s", lateness).where(F.col("lateness_s") > lateness_s)
    # Repeated lines of a flow carry identical values: keep one per flow_id.
    return late.groupBy("flow_id").agg(
        F.min("capture_file").alias("capture_file"),
        F.min("ts").alias("ts"),
        F.min("received_at").alias("received_at"),
        F.min("lateness_s").alias("lateness_s"),
    ).withColumn("window_start", F.window("ts", "10 seconds").start)


def flow_feature_quality(spark: SparkSession, base: str) -> DataFrame:
    """NULL, NaN, infinite, negative and fractional counts per measurement column.

    The 76 columns are unpivoted into (column_name, value) pairs and reduced by
    one narrow aggregation, which stays inside generated code and is combined
    map-side to 76 rows per task before the shuffle.
    """
    flows = table(spark, base, "flow_records").select(*MEASUREMENTS)
    entries = ", ".join(f"'{name}', `{name}`" for name in MEASUREMENTS)
    pairs = flows.selectExpr(f"stack({len(MEASUREMENTS)}, {entries}) as (column_name, v)")
    v = F.col("v")
    inf = F.lit(float("inf"))
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != inf)
    return pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(F.isnan(v)).alias("nans"),
        F.count_if(F.abs(v) == inf).alias("infinities"),
        F.count_if(finite & (v < 0)).alias("negatives"),
        F.count_if(finite & (v != F.rint(v))).alias("fractional"),
        F.max(F.when(finite, v)).alias("max_value"),
    )


def portscan_threshold_disagreement(spark: SparkSession, base: str,
                                    threshold: int = Thresholds().portscan_ports) -> DataFrame:
    """Windows where the estimated and exact distinct-port counts straddle the
    port-scan threshold, so the approximate detector would decide differently."""
    flows = timed_target_flows(spark, base)
    # Both counts in one aggregation: the exact one by a distinct rewrite, the
    # estimate by HLL++ over the same rows.
    inputs = rule_inputs(flows, None)
    counts = inputs.groupBy(F.window("ts", "10 seconds").alias("_w"), "src_ip", "dst_ip").agg(
        F.count_distinct("_port").alias("exact_dst_ports"),
        F.approx_count_distinct("_port", 0.05).alias("approx_dst_ports"),
        F.count(F.lit(1)).alias("flow_count"),
    )
    t = F.lit(threshold)
    return counts.where(
        (F.col("exact_dst_ports") >= t) != (F.col("approx_dst_ports") >= t)
    ).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        "src_ip", "dst_ip", "flow_count", "exact_dst_ports", "approx_dst_ports",
        (F.col("exact_dst_ports") >= t).alias("exact_fires"),
        (F.col("approx_dst_ports") >= t).alias("approx_fires"),
    )


__all__ = [
    "window_summary", "window_summary_approx", "volume_rule_alerts", "label_window_summary",
    "label_rule_alerts", "tuned_rule_alerts", "rule_outcome_counts", "attack_coverage", "parse_flow_times",
    "packet_totals", "service_flags", "label_vote_classes", "late_flows",
    "flow_feature_quality", "portscan_threshold_disagreement",
]
