"""pcap decoding: hand-written bytes and a round trip through encoded captures."""

import ipaddress
import random
import struct

import pyarrow as pa
import pytest

from flowguard.sources import pcap as decoder
from flowguard.sources.capture_files import decode_capture_files
from flowguard.sources.pcap import capture_report, decode_captures, read_packets

from conftest import DATA_DIR
from one_packet import decode_frame


def decode_pcap(content):
    """Status and packets of one file, by the function that decodes batches of files."""
    files = pa.RecordBatch.from_pydict({"path": ["a"], "content": pa.array([content], pa.binary())})
    rows = [tuple(r.values()) for b in decoder._decode_batches(iter([files])) for r in b.to_pylist()]
    return rows[-1][-1], [r[1:-1] for r in rows[:-1]]


def ip_bytes(addr):
    return ipaddress.ip_address(addr).packed


def frame(src, dst, sport, dport, proto=6, payload=10, flags=0x18, window=1000, vlan=False,
          frag_offset=0, tcp_options=0):
    """Ethernet frame of one made-up packet; the IP length covers the full payload."""
    v6 = ":" in src
    if proto == 6:
        hdr = 20 + tcp_options
        l4 = struct.pack(">HHIIBBHHH", sport, dport, 1, 0, (hdr // 4) << 4, flags, window, 0, 0)
        l4 += b"\x01" * tcp_options
    else:
        hdr = 8
        l4 = struct.pack(">HHHH", sport, dport, 8 + payload, 0)
    body = l4 + b"x" * payload
    if v6:
        ip = struct.pack(">IHBB", 6 << 28, len(body), proto, 64) + ip_bytes(src) + ip_bytes(dst)
        eth_type = 0x86DD
    else:
        ip = struct.pack(">BBHHHBBH", 0x45, 0, 20 + len(body), 1, frag_offset, 64, proto, 0)
        ip += ip_bytes(src) + ip_bytes(dst)
        eth_type = 0x0800
    eth = b"\xaa" * 6 + b"\xbb" * 6
    if vlan:
        eth += struct.pack(">HH", 0x8100, 7)
    eth += struct.pack(">H", eth_type)
    return eth + ip + body


def pcap(frames, order="<", nanos=False, snap=128, cut_last=False):
    magic = 0xA1B23C4D if nanos else 0xA1B2C3D4
    out = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, snap, 1)
    for ts_us, data in frames:
        sec, frac = divmod(ts_us, 1_000_000)
        if nanos:
            frac = frac * 1000 + 999
        kept = data[:snap]
        out += struct.pack(order + "IIII", sec, frac, len(kept), len(data)) + kept
    if cut_last:
        out = out[:-5]
    return out


def test_decodes_both_orders_and_precisions():
    frames = [(1_700_000_000_123_456, frame("10.0.0.1", "10.0.0.2", 1000, 80, payload=300)),
              (1_700_000_001_000_001, frame("fd00::1", "fd00::2", 53, 5353, proto=17, payload=40)),
              (1_700_000_002_000_000, frame("10.0.0.2", "10.0.0.1", 80, 1000, vlan=True,
                                            tcp_options=12, payload=0))]
    for order in "<>":
        for nanos in (False, True):
            status, rows = decode_pcap(pcap(frames, order, nanos))
            assert status == "ok"
            assert rows[0] == (0, 1_700_000_000_123_456, "10.0.0.1", "10.0.0.2", 1000, 80, 6, 20,
                               300, 0x18, 1000)
            assert rows[1] == (1, 1_700_000_001_000_001, "fd00::1", "fd00::2", 53, 5353, 17, 8,
                               40, 0, None)
            assert rows[2][2:] == ("10.0.0.2", "10.0.0.1", 80, 1000, 6, 32, 0, 0x18, 1000)


def test_skips_fragments_other_protocols_and_cut_records():
    frames = [(1, frame("10.0.0.1", "10.0.0.2", 1, 2, frag_offset=185)),
              (2, frame("10.0.0.1", "10.0.0.2", 1, 2, proto=1)),
              (3, frame("10.0.0.1", "10.0.0.2", 1, 2)),
              (4, frame("10.0.0.1", "10.0.0.2", 1, 2))]
    status, rows = decode_pcap(pcap(frames, cut_last=True))
    assert status == "ok"
    assert [r[0] for r in rows] == [2]  # positions count every record


def test_bad_magic_and_header_only():
    assert decode_pcap(b"\x0a\x0d\x0d\x0a" + b"\x00" * 40) == ("failed", [])
    assert decode_pcap(pcap([])) == ("empty", [])
    assert decode_pcap(b"") == ("failed", [])


def test_large_files_leave_in_batches_of_bounded_size(monkeypatch):
    monkeypatch.setattr(decoder, "BLOCK_BYTES", 1000)
    content = pcap([(i, frame("10.0.0.1", "10.0.0.2", 1000, 80)) for i in range(500)])
    files = pa.RecordBatch.from_pydict({"path": ["a", "b", None], "content": [content, b"", None]})
    out = list(decoder._decode_batches(iter([files])))
    assert max(x.num_rows for x in out) <= 12
    rows = pa.Table.from_batches(out)
    assert rows.column("packet_id").to_pylist() == [*range(500), None, None, None]
    assert rows.column("status").to_pylist()[500:] == ["ok", "failed", "failed"]


def odd_frames(seed, count):
    """Made-up frames, most of them with a few bytes changed or cut off."""
    dice = random.Random(seed)
    for _ in range(count):
        v6 = dice.random() < 0.5
        ends = ["fd00::1", "fd00::2:0"] if v6 else ["10.0.0.1", "10.0.0.0"]
        data = bytearray(frame(*ends, dice.randrange(65536), 80, dice.choice([6, 17, 44, 0]), dice.randrange(60),
                               vlan=dice.random() < 0.3))
        for _ in range(dice.randrange(4)):
            data[dice.randrange(12, min(len(data), 70))] = dice.choice([0, 1, 6, 17, 43, 44, 60, 69, 96, 255])
        yield bytes(data[:dice.randrange(len(data)) if dice.random() < 0.3 else None])


@pytest.mark.parametrize("seed", range(5))
def test_equals_decoding_packet_by_packet(monkeypatch, seed):
    monkeypatch.setattr(decoder, "BLOCK_BYTES", 5000)
    frames = list(odd_frames(seed, 2000))
    expected = [(i, i, *found) for i, data in enumerate(frames) if (found := decode_frame(data)) is not None]
    assert len(expected) > 300
    assert decode_pcap(pcap(list(enumerate(frames)), snap=65535)) == ("ok", expected)


def rows_of(decoded):
    return sorted(map(repr, decoded.collect()))


@pytest.mark.parametrize("part_bytes", [700, 5_000, 1 << 20])
def test_parts_of_files_give_the_rows_of_whole_files(spark, tmp_path, part_bytes):
    """Also where a payload looks like records, where it holds zeros, and where the last record is cut short."""
    start = 1_700_000_000_000_000
    usual = [(start + i, frame("10.0.0.1", "10.0.0.2", i, 80, payload=i % 90)) for i in range(300)]
    inner = pcap([(start, frame("10.9.9.9", "10.0.0.2", 1, 1, payload=0))] * 60)
    carrying = [(start + i, frame("10.0.0.1", "10.0.0.2", i, 80) + inner + bytes(500)) for i in range(9)]
    files = {"usual": pcap(usual), "big-endian": pcap(usual, ">", nanos=True), "cut": pcap(usual, cut_last=True),
             "carrying": pcap(carrying, snap=65535), "bad": b"no capture" * 200, "nothing": b"", "header": pcap([])}
    (tmp_path / "more").mkdir()
    for name, content in files.items():
        (tmp_path / "more" / f"{name}.pcap").write_bytes(content)
    (tmp_path / "notes.txt").write_text("not read")
    whole = spark.createDataFrame([(f"{tmp_path}/more/{name}.pcap", content) for name, content in files.items()],
                                  "path string, content binary")
    assert rows_of(decode_capture_files(spark, str(tmp_path), part_bytes)) == rows_of(decode_captures(whole))


def test_report_keeps_going_past_bad_files(spark):
    good = pcap([(i * 1_000_000, frame("10.0.0.1", "10.0.0.2", 1000, 80)) for i in range(3)]
                + [(500_000_000, frame("10.0.0.1", "10.0.0.2", 1000, 80))])
    chunks = spark.createDataFrame(
        [("good", good), ("bad", b"not a capture"), ("empty", pcap([]))], "path string, content binary")
    got = {r.path: (r.status, r.packets, r.flows) for r in capture_report(chunks).collect()}
    assert got == {"good": ("ok", 4, 2), "bad": ("failed", None, None), "empty": ("empty", 0, 0)}


def test_round_trip_of_stored_packets(spark):
    """Encode each stored capture file's TCP and UDP packets as pcap and decode them."""
    base = f"{DATA_DIR}/sf0.01"
    stored = spark.read.parquet(f"{base}/captured_packets.parquet").where("protocol IN (6, 17)")
    expected = sorted(
        (r.capture_file, r.ts_us, r.src_ip, r.dst_ip, r.src_port, r.dst_port, r.protocol,
         r.payload_len, r.tcp_flags)
        for r in stored.where("src_port IS NOT NULL AND dst_port IS NOT NULL").collect())
    by_file = {}
    for f, ts, src, dst, sp, dp, proto, payload, flags in expected:
        by_file.setdefault(f, []).append(
            (ts, frame(src, dst, sp, dp, proto, payload, flags)))
    chunks = spark.createDataFrame([(f, pcap(sorted(fr, key=lambda x: x[0]), snap=65535))
                                    for f, fr in by_file.items()], "path string, content binary")
    got = sorted((r.path, r.ts_us, r.src_ip, r.dst_ip, r.src_port, r.dst_port, r.protocol,
                  r.payload_len, r.tcp_flags) for r in read_packets(chunks).collect())
    assert got == expected
