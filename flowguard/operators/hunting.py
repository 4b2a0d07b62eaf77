"""Reports for tuning the rules: scans that stay under them, and what other thresholds would do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowguard.config import Thresholds
from flowguard.operators.windows import rule_inputs
from flowguard.session import stored


def stealth_scans(flows: DataFrame, gap_s: int = 300, endpoints: int = 50, window: str = "10 seconds",
                  thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Sessions of a source that touch at least ``endpoints`` pairs of target and port.

    ``flows`` are timed flows to targets. A session ends when its source is silent for more
    than ``gap_s`` seconds, which must be longer than a window. Flows are reduced to one row
    per window and endpoint first, so sessions are cut over windows, not over single flows.
    """
    seen = stored(rule_inputs(flows.where(F.col("src_ip").isNotNull()), None).groupBy(
        "src_ip", F.window("ts", window).start.alias("slot"), "dst_ip", "_port").agg(
        F.count(F.lit(1)).alias("flows"), F.min("ts").alias("first"), F.max("ts").alias("last")), "endpoints")
    slots = seen.groupBy("src_ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("src_ip").orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    sessions = slots.withColumn("new", (F.coalesce(silence, F.lit(0)) > gap_s * 1_000_000).cast("int")).select(
        "src_ip", "slot", F.sum("new").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("session"))
    placed = seen.join(sessions, ["src_ip", "slot"])
    totals = placed.groupBy("src_ip", "session", "dst_ip", "_port").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("flows").alias("flows")).groupBy(
        "src_ip", "session", "dst_ip").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("flows").alias("flows"),
        F.count(F.lit(1)).alias("ports")).groupBy("src_ip", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("flows").alias("flows"),
        F.count(F.lit(1)).alias("targets"), F.sum("ports").alias("endpoints")).where(F.col("endpoints") >= endpoints)
    widest = placed.groupBy("src_ip", "session", "slot", "dst_ip").agg(F.count(F.lit(1)).alias("ports")).groupBy(
        "src_ip", "session").agg(F.max("ports").alias("window_ports"))
    return totals.join(widest, ["src_ip", "session"]).drop("session").withColumn(
        "reported", F.col("window_ports") >= thresholds.portscan_ports)


def threshold_tradeoffs(windows: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Attacked and other windows that each possible threshold of a volume counter catches.

    ``windows`` has the counters and a condition ``attacked``. Running totals are taken
    within ranges of nearby values and over the ranges, so no task sees all values.
    """
    own = {"unique_dst_ports": thresholds.portscan_ports, "flow_count": thresholds.dos_flows,
           "pkt_count": thresholds.dos_pkts}
    counters = F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).cast("long").alias("threshold")) for c in own]))
    rules = F.inline(F.array(*[F.struct(F.lit(c).alias("counter"), F.lit(t).cast("long").alias("threshold"))
                               for c, t in own.items()]))
    found = windows.select(counters.alias("c"), F.col("attacked").cast("int").alias("attacked")).select(
        "c.*", "attacked", (1 - F.col("attacked")).alias("other"))
    values = found.unionByName(windows.sparkSession.range(1).select(rules).select(
        "*", F.lit(0).alias("attacked"), F.lit(0).alias("other"))).groupBy("counter", "threshold").agg(
        F.sum("attacked").alias("attacked"), F.sum("other").alias("other")).withColumn(
        "range", F.floor(F.log2(F.greatest("threshold", F.lit(1))) * 256))
    downwards = Window.partitionBy("counter").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    above = values.groupBy("counter", "range").agg(F.sum("attacked").alias("a"), F.sum("other").alias("o")).select(
        "counter", "range", *[F.coalesce(F.sum(c).over(downwards), F.lit(0)).alias(f"{c}_above") for c in "ao"])
    inside = Window.partitionBy("counter", "range").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    current = F.lit(False)
    for counter, threshold in own.items():
        current = current | ((F.col("counter") == counter) & (F.col("threshold") == threshold))
    return values.join(above, ["counter", "range"]).select(
        "counter", "threshold", current.alias("current"), (F.sum("attacked").over(inside) + F.col("a_above")).alias("caught"),
        (F.sum("other").over(inside) + F.col("o_above")).alias("false_alarms"))
