"""Flow-record jobs over stored packets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowguard.operators import flows as ops
from flowguard.operators.prepare import filter_either_end
from flowguard.session import ensure_utc, table

PACKET_COLUMNS = ("packet_id", "capture_file", "ts_us", "src_ip", "dst_ip", "src_port", "dst_port",
                  "protocol", "header_len", "payload_len", "tcp_flags", "tcp_window")


def filter_packets(spark: SparkSession, base: str) -> DataFrame:
    """TCP and UDP packets to or from a monitored target or the broker."""
    packets = table(spark, base, "captured_packets").where("protocol IN (6, 17)")
    hosts = table(spark, base, "protected_hosts")
    return filter_either_end(packets, hosts, ("target", "broker")).select(*PACKET_COLUMNS)


def _segments(spark: SparkSession, base: str, per_file: bool = False):
    ensure_utc(spark)
    settings = ops.FlowSettings(per_file=per_file)
    return ops.flow_segments(table(spark, base, "captured_packets"), settings), settings


def assemble_flows(spark: SparkSession, base: str) -> DataFrame:
    """Bidirectional flows at a 120 s idle timeout: key, duration, packets."""
    segments, s = _segments(spark, base)
    return ops.assemble_flows(segments, s)


def assemble_flows_per_file(spark: SparkSession, base: str) -> DataFrame:
    """As assemble_flows, but a flow never spans capture files."""
    segments, s = _segments(spark, base, per_file=True)
    return ops.assemble_flows(segments, s)


def flow_volume(spark: SparkSession, base: str) -> DataFrame:
    segments, s = _segments(spark, base)
    return ops.flow_volume(segments, s)


def flow_packet_lengths(spark: SparkSession, base: str) -> DataFrame:
    segments, s = _segments(spark, base)
    return ops.flow_packet_lengths(segments, s)


def flow_inter_arrival(spark: SparkSession, base: str) -> DataFrame:
    segments, s = _segments(spark, base)
    return ops.flow_inter_arrival(segments, s)


def flow_tcp_flags(spark: SparkSession, base: str) -> DataFrame:
    segments, s = _segments(spark, base)
    return ops.flow_tcp_flags(segments, s)


def flow_headers(spark: SparkSession, base: str) -> DataFrame:
    segments, s = _segments(spark, base)
    return ops.flow_headers(segments, s)


def flow_active_idle(spark: SparkSession, base: str) -> DataFrame:
    segments, s = _segments(spark, base)
    return ops.flow_active_idle(segments, s)


def flow_bulk(spark: SparkSession, base: str) -> DataFrame:
    segments, s = _segments(spark, base)
    return ops.flow_bulk(segments, s)


def flow_subflows(spark: SparkSession, base: str) -> DataFrame:
    segments, s = _segments(spark, base)
    return ops.flow_subflows(segments, s)


def extract_flows(spark: SparkSession, base: str) -> DataFrame:
    """Full 82-column flow records assembled from stored packets."""
    segments, s = _segments(spark, base)
    return ops.extract_flows(segments, s)
