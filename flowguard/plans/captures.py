"""Jobs over stored raw capture files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowguard.session import new_run_dir, stored, table
from flowguard.sources import pcap


def read_packets(spark: SparkSession, base: str, undecoded: str | None = None) -> DataFrame:
    """Packet rows decoded from every capture file.

    Files that cannot be decoded are listed in a Parquet table at ``undecoded``, by
    default a new folder under the shared one.
    """
    decoded = stored(pcap.decode_captures(table(spark, base, "capture_chunks")), "decoded-captures")
    pcap.undecoded_of(decoded).write.parquet(undecoded or new_run_dir(spark, "undecoded-captures"))
    return pcap.packets_of(decoded)


def capture_report(spark: SparkSession, base: str) -> DataFrame:
    """Status, packet count and flow count of every capture file."""
    return pcap.capture_report(table(spark, base, "capture_chunks"))
