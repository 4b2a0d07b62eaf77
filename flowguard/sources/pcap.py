"""Classic pcap captures to packet rows.

Decoding bytes is the one step with no built-in Spark expression, so it runs
as Python over Arrow batches (``mapInArrow``), one capture file per input row,
in parallel across files. Headers are read column by column for thousands of
packets at once. Each file also yields one status row, so a file that cannot be
decoded is reported instead of failing the job. ``capture_files`` reads large
files from a folder in parts.

Supported: classic pcap in either byte order with micro- or nanosecond
timestamps, Ethernet frames with at most one VLAN tag, IPv4 and IPv6, TCP and
UDP. IPv4 fragments after the first, other protocols and a last record cut
short give no packet row.
"""

from __future__ import annotations

import ipaddress
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowguard.operators.flows import FlowSettings, assemble_flows, flow_segments
from flowguard.session import stored

# Classic pcap magic numbers as read little-endian: (byte order, nanosecond).
PCAP_MAGIC: dict[bytes, tuple[str, bool]] = {
    bytes.fromhex("d4c3b2a1"): ("<", False),
    bytes.fromhex("a1b2c3d4"): (">", False),
    bytes.fromhex("4d3cb2a1"): ("<", True),
    bytes.fromhex("a1b23c4d"): (">", True),
}
ETH_IPV4, ETH_IPV6, ETH_VLAN, ETH_QINQ = 0x0800, 0x86DD, 0x8100, 0x88A8
IPV6_EXTENSIONS = (0, 43, 60)  # hop-by-hop, routing, destination options
IPV6_FRAGMENT = 44
TCP, UDP = 6, 17
FILE_HEADER, RECORD_HEADER = 24, 16
BLOCK_BYTES = 4 << 20

PACKET_FIELDS = (
    ("path", pa.string()), ("packet_id", pa.int64()), ("ts_us", pa.int64()),
    ("src_ip", pa.string()), ("dst_ip", pa.string()), ("src_port", pa.int32()),
    ("dst_port", pa.int32()), ("protocol", pa.int32()), ("header_len", pa.int32()),
    ("payload_len", pa.int32()), ("tcp_flags", pa.int32()), ("tcp_window", pa.int32()),
    ("status", pa.string()),
)
ARROW_SCHEMA = pa.schema(PACKET_FIELDS)
SPARK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("packet_id", T.LongType()),
    T.StructField("ts_us", T.LongType()), T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()), T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_port", T.IntegerType()), T.StructField("protocol", T.IntegerType()),
    T.StructField("header_len", T.IntegerType()), T.StructField("payload_len", T.IntegerType()),
    T.StructField("tcp_flags", T.IntegerType()), T.StructField("tcp_window", T.IntegerType()),
    T.StructField("status", T.StringType()),
])
PACKET_COLUMNS = tuple(name for name, _ in PACKET_FIELDS[:-1])


class Block:
    """Some bytes of a capture file and the places in them where complete records begin."""

    def __init__(self, data: pa.Buffer, records: list[int], order: str, nanos: bool):
        self.data = np.frombuffer(data, np.uint8)
        self.records = np.array(records, np.int64)
        self.order, self.nanos = order, nanos

    def byte(self, place: np.ndarray) -> np.ndarray:
        """The bytes at these places; places after the end give the last byte."""
        return self.data[np.minimum(place, len(self.data) - 1)].astype(np.int64)

    def short(self, place: np.ndarray) -> np.ndarray:
        """Two bytes each, in network order."""
        return self.byte(place) << 8 | self.byte(place + 1)

    def header(self, field: int) -> np.ndarray:
        """One of the four numbers in front of every record."""
        raw = self.data[self.records[:, None] + np.arange(4 * field, 4 * field + 4)]
        return raw.view(f"{self.order}u4").ravel().astype(np.int64)

    def addresses(self, place: np.ndarray, short: np.ndarray) -> pa.Array:
        """Addresses as text, IPv4 where ``short`` holds; each distinct one is formatted once."""
        texts = np.empty(len(place), object)
        for rows, size, kind in ((short, 4, ipaddress.IPv4Address), (~short, 16, ipaddress.IPv6Address)):
            raw = self.data[place[rows, None] + np.arange(size)]
            found, which = np.unique(raw.view(f"V{size}").ravel(), return_inverse=True)
            texts[rows] = np.array([kind(x.tobytes()).compressed for x in found], object)[which]
        return pa.array(texts, pa.string())

    def packets(self) -> tuple[np.ndarray, list[pa.Array]]:
        """The records that are TCP or UDP packets, and their columns from ts_us to tcp_window."""
        frame = self.records + RECORD_HEADER
        end = np.minimum(frame + self.header(2), len(self.data))
        kind = self.short(frame + 12)
        tagged = np.isin(kind, (ETH_VLAN, ETH_QINQ))
        kind = np.where(tagged, self.short(frame + 16), kind)
        ip = frame + np.where(tagged, 18, 14)
        version = self.byte(ip) >> 4
        first_fragment = self.short(ip + 6) & 0x1FFF == 0  # later ones carry no transport header
        v4 = (kind == ETH_IPV4) & (version == 4) & (end >= ip + 20) & first_fragment
        v6 = (kind == ETH_IPV6) & (version == 6) & (end >= ip + 40)
        header = np.where(v4, (self.byte(ip) & 15) * 4, 40)
        protocol = self.byte(ip + np.where(v4, 9, 6))
        length = np.where(v4, self.short(ip + 2) - header, self.short(ip + 4))
        transport = ip + header
        while len(rows := np.flatnonzero(v6 & np.isin(protocol, (*IPV6_EXTENSIONS, IPV6_FRAGMENT)))):
            here, fragment = transport[rows], protocol[rows] == IPV6_FRAGMENT
            v6[rows] = (end[rows] >= here + 8) & ~(fragment & (self.short(here + 2) & 0xFFF8 != 0))
            size = np.where(fragment, 8, (self.byte(here + 1) + 1) * 8)
            protocol[rows] = self.byte(here)
            transport[rows] += size
            length[rows] -= size
        whole = ((protocol == TCP) & (end >= transport + 16)) | ((protocol == UDP) & (end >= transport + 4))
        kept = np.flatnonzero((v4 | v6) & whole)
        ip, transport, protocol, v4 = ip[kept], transport[kept], protocol[kept], v4[kept]
        tcp = protocol == TCP
        own = np.where(tcp, (self.byte(transport + 12) >> 4) * 4, 8)
        time = self.header(0) * 1_000_000 + self.header(1) // (1000 if self.nanos else 1)
        return kept, [
            pa.array(time[kept]), self.addresses(ip + np.where(v4, 12, 8), v4),
            self.addresses(ip + np.where(v4, 16, 24), v4),
            *[pa.array(x, pa.int32()) for x in (
                self.short(transport), self.short(transport + 2), protocol, own, length[kept] - own,
                np.where(tcp, self.byte(transport + 13), 0))],
            pa.array(self.short(transport + 14), pa.int32(), mask=~tcp)]


def file_kind(file: pa.NativeFile) -> tuple[str, bool] | None:
    """Byte order and whether times are in nanoseconds; None if the file is no classic capture."""
    file.seek(0)
    return PCAP_MAGIC.get(file.read(4))


def read_blocks(file: pa.NativeFile, kind: tuple[str, bool], start: int, stop: int) -> Iterator[tuple[Block, int]]:
    """The records that begin from ``start`` and before ``stop``, and where the next block begins.

    ``start`` must be the place of a record. The file's end is given as the next place after
    the last complete record. Of a record longer than a block, only the beginning is read.
    """
    kept, size = struct.Struct(f"{kind[0]}I"), file.size()
    while start < stop and start + RECORD_HEADER <= size:
        file.seek(start)
        data = file.read_buffer(BLOCK_BYTES)
        records, place, cut = [], 0, False
        while place + RECORD_HEADER <= len(data) and start + place < stop:
            follows = place + RECORD_HEADER + kept.unpack_from(data, place + 8)[0]
            cut = start + follows > size
            if cut or (follows > len(data) and records):
                break
            records.append(place)
            place = follows
        start = size if cut else start + place
        yield Block(data, records, *kind), start


def _rows(path: str | None, count: int, **columns: pa.Array) -> pa.RecordBatch:
    """A batch of decoded rows, NULL in all columns that are not given."""
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(path, t), count) if name == "path" else columns.get(name, pa.nulls(count, t))
         for name, t in PACKET_FIELDS], schema=ARROW_SCHEMA)


def packet_rows(path: str | None, block: Block, before: int) -> pa.RecordBatch:
    """The packets of a block as rows; ``before`` records precede it."""
    kept, columns = block.packets()
    return _rows(path, len(kept), packet_id=pa.array(kept + before), **dict(zip(PACKET_COLUMNS[2:], columns)))


def status_row(path: str | None, status: str) -> pa.RecordBatch:
    """'failed' for an unknown magic number, 'empty' without a complete record, else 'ok'."""
    return _rows(path, 1, status=pa.array([status]))


def _file_rows(path: str | None, file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    """The packets, then one status row. packet_id counts all records of the file."""
    kind, records = file_kind(file), 0
    if kind is not None:
        for block, _ in read_blocks(file, kind, FILE_HEADER, file.size()):
            if len(block.records):
                yield packet_rows(path, block, records)
                records += len(block.records)
    yield status_row(path, "failed" if kind is None else "ok" if records else "empty")


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packets leave in batches of bounded size, however many a file holds."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            yield from _file_rows(path, pa.BufferReader(content.as_buffer() if content.is_valid else b""))


def decode_captures(chunks: DataFrame) -> DataFrame:
    """Status rows (``packet_id`` NULL) and packet rows of ``(path, content)`` files."""
    return chunks.select("path", "content").mapInArrow(_decode_batches, SPARK_SCHEMA)


def packets_of(decoded: DataFrame) -> DataFrame:
    """The packet rows among decoded rows."""
    return decoded.where(F.col("packet_id").isNotNull()).select(*PACKET_COLUMNS)


def undecoded_of(decoded: DataFrame) -> DataFrame:
    """The files among decoded rows that could not be decoded: path and status."""
    return decoded.where(F.col("status") == "failed").select("path", "status")


def read_packets(chunks: DataFrame) -> DataFrame:
    """Packet rows of every decodable file."""
    return packets_of(decode_captures(chunks))


def capture_report(chunks: DataFrame, idle_timeout_us: int = 120_000_000) -> DataFrame:
    """One row per capture file: status ('ok', 'empty' or 'failed'), decoded
    packets and flows (flows never span files); NULL counts for failed files.

    Status rows, packet rows and flow rows are unioned and reduced per
    file in one aggregation, so no join is needed. The decoded rows feed both
    the counts and the flow assembly, so they are stored once.
    """
    decoded = stored(decode_captures(chunks), "decoded-captures")
    packets = decoded.where(F.col("packet_id").isNotNull())
    settings = FlowSettings(idle_timeout_us=idle_timeout_us, per_file=True)
    flows = assemble_flows(
        flow_segments(packets.drop("status").withColumnRenamed("path", "capture_file"), settings), settings)
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = decoded.select(
        "path", "status",
        F.when(F.col("packet_id").isNotNull(), one).otherwise(zero).alias("packets"),
        zero.alias("flows"),
    ).unionByName(flows.select(
        F.col("capture_file").alias("path"), F.lit(None).cast("string").alias("status"),
        zero.alias("packets"), one.alias("flows")))
    per_file = rows.groupBy("path").agg(
        F.max("status").alias("status"), F.sum("packets").alias("packets"),
        F.sum("flows").alias("flows"))
    failed = F.col("status") == F.lit("failed")
    return per_file.select(
        "path", "status",
        F.when(failed, F.lit(None)).otherwise(F.col("packets")).cast("long").alias("packets"),
        F.when(failed, F.lit(None)).otherwise(F.col("flows")).cast("long").alias("flows"),
    )
