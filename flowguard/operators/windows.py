"""Per-window counters: one row per (10 s window, source, destination).

All thirteen counters are computed in one aggregation, so a hot source is
absorbed by the partial (map-side) aggregate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.config import SERVICE_COUNTERS, VOTE_COLUMNS, VOTE_COUNTERS, Thresholds
from flowguard.functions.columns import bounded_sum
from flowguard.operators.prepare import packet_total


def rule_inputs(df: DataFrame, prediction: str | None = "attack_name") -> DataFrame:
    """Add the per-flow values the counters sum.

    ``port`` and ``proto`` are integers with NULL as 0, so a missing port counts
    as one distinct port; ``pkt_total`` is a 64-bit packet count. With
    ``prediction`` set, one boolean per vote counter tests the predicted name.
    """
    port = F.coalesce(F.col("dst_port").try_cast("int"), F.lit(0))
    proto = F.coalesce(F.col("protocol").try_cast("int"), F.lit(0))
    cols: dict[str, Column] = {
        "_port": port,
        "_pkt_total": packet_total(df),
        "_http": port.isin(80, 443, 8080),
        "_udp": proto == 17,
        "_ftp": port == 21,
        "_ssh": port == 22,
    }
    for counter, name in VOTE_COUNTERS:
        cols[f"_{counter}"] = (
            (F.col(prediction) == F.lit(name)) if prediction else F.lit(False)
        )
    return df.withColumns(cols)


def distinct_ports(mode: str) -> Column:
    """Distinct destination ports: approximate (HLL++, 5% rse), exact, or exact
    through a set, which streaming aggregation accepts."""
    if mode == "approx":
        return F.approx_count_distinct("_port", 0.05)
    if mode == "exact":
        return F.count_distinct("_port")
    if mode == "set":
        return F.size(F.collect_set("_port")).cast("long")
    raise ValueError(f"unknown distinct mode {mode!r}")


def summarize_windows(df: DataFrame, *, window: str = "10 seconds", distinct: str = "exact",
                      prediction: str | None = "attack_name", votes: bool = True,
                      ts: str = "ts", more: Sequence[Column] = ()) -> DataFrame:
    """Thirteen counters per tumbling, epoch-aligned, half-open window and host pair.

    ``more`` aggregates are added as they are. A NULL source forms its own group. Vote columns are 0 when ``prediction``
    is None (model-free detection) and omitted when ``votes`` is False.
    """
    inputs = rule_inputs(df, prediction)
    aggs = [
        F.count(F.lit(1)).alias("flow_count"),
        bounded_sum(F.col("_pkt_total")).alias("pkt_count"),
        distinct_ports(distinct).cast("long").alias("unique_dst_ports"),
    ]
    for counter, flag in zip(SERVICE_COUNTERS, ("_http", "_udp", "_ftp", "_ssh")):
        aggs.append(F.count_if(F.col(flag)).alias(counter))
    if votes and prediction:
        for counter, _ in VOTE_COUNTERS:
            aggs.append(F.count_if(F.col(f"_{counter}")).alias(counter))
    grouped = inputs.groupBy(F.window(ts, window).alias("_w"), "src_ip", "dst_ip").agg(*aggs, *more)
    out = grouped.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *[c for c in grouped.columns if c != "_w"],
    )
    if votes and not prediction:
        out = out.withColumns({c: F.lit(0).cast("long") for c, _ in VOTE_COUNTERS})
    return out


def window_parts(df: DataFrame, *, window: str = "10 seconds", prediction: str | None = "attack_name",
                 ts: str = "ts") -> DataFrame:
    """Partial counters of some of the flows, which ``merge_window_parts`` adds up.

    One row per window, host pair and block of 64 ports. The ports seen are bits of one
    number, so a window has 1,024 rows at most however many flows it has, and the merged
    count of distinct ports is exact.
    """
    flags = zip((*SERVICE_COUNTERS, *VOTE_COLUMNS), ("_http", "_udp", "_ftp", "_ssh", *(f"_{c}" for c in VOTE_COLUMNS)))
    grouped = rule_inputs(df, prediction).groupBy(
        F.window(ts, window).alias("_w"), "src_ip", "dst_ip", F.shiftright("_port", 6).alias("port_block")).agg(
        F.bit_or(F.expr("shiftleft(1L, _port & 63)")).alias("ports"),
        F.count(F.lit(1)).alias("flow_count"), bounded_sum(F.col("_pkt_total")).alias("pkt_count"),
        *[F.count_if(F.col(flag)).alias(counter) for counter, flag in flags])
    return grouped.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                          *[c for c in grouped.columns if c != "_w"])


def merge_window_parts(parts: DataFrame) -> DataFrame:
    """The counters of ``summarize_windows`` with exact distinct ports, from partial ones."""
    key = ("window_start", "window_end", "src_ip", "dst_ip")

    def sums() -> list[Column]:
        return [F.sum("flow_count").alias("flow_count"), bounded_sum(F.col("pkt_count")).alias("pkt_count"),
                *[F.sum(c).alias(c) for c in (*SERVICE_COUNTERS, *VOTE_COLUMNS)]]

    blocks = parts.groupBy(*key, "port_block").agg(F.bit_or("ports").alias("ports"), *sums())
    flows, packets, *others = sums()
    return blocks.groupBy(*key).agg(
        flows, packets, F.sum(F.bit_count("ports")).cast("long").alias("unique_dst_ports"), *others)


def target_floods(windows: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Windows in which a target reaches the high-rate rule over all its sources.

    ``windows`` are the counters per window and host pair. ``one_source`` tells whether
    some known source reaches a threshold alone, so that the rules per pair see it too.
    """
    high = (F.col("flow_count") >= thresholds.dos_flows) | (F.col("pkt_count") >= thresholds.dos_pkts)
    return windows.groupBy("window_start", "window_end", "dst_ip").agg(
        F.sum("flow_count").alias("flow_count"),
        bounded_sum(F.col("pkt_count")).alias("pkt_count"),
        F.count(F.lit(1)).alias("sources"),
        F.max("flow_count").alias("top_source_flows"),
        F.bool_or(high & F.col("src_ip").isNotNull()).alias("one_source"),
    ).where(high)
