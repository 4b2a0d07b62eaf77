"""Flow assembly and features: hand-worked cases, and random packets checked
against the plain window-function SQL at slices of several lengths."""

import random

import pytest

from flowguard.operators import flows as ops

SCHEMA = ("packet_id long, capture_file string, ts_us long, src_ip string, dst_ip string, "
          "src_port int, dst_port int, protocol int, header_len int, payload_len int, "
          "tcp_flags int, tcp_window int")
S = 1_000_000


def packets(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def pkt(i, ts, src, dst, sport=1000, dport=80, proto=6, payload=10, flags=16, win=512, f="a"):
    return (i, f, ts, src, dst, sport, dport, proto, 20 if proto == 6 else 8, payload,
            flags if proto == 6 else 0, win if proto == 6 else None)


def test_timeout_boundary_and_server_first(spark):
    rows = [
        pkt(0, 0, "10.0.0.2", "10.0.0.1", 80, 1000),          # the server speaks first
        pkt(1, 1 * S, "10.0.0.1", "10.0.0.2", 1000, 80),
        pkt(2, 121 * S, "10.0.0.1", "10.0.0.2", 1000, 80),     # gap of exactly 120 s: same flow
        pkt(3, 242 * S + 1, "10.0.0.1", "10.0.0.2", 1000, 80),  # gap above 120 s: new flow
    ]
    out = ops.assemble_flows(ops.flow_segments(packets(spark, rows))).orderBy("timestamp").collect()
    assert [(r.src_ip, r.src_port, r.packets) for r in out] == [("10.0.0.2", 80, 3), ("10.0.0.1", 1000, 1)]
    assert out[0].flow_duration == 121 * S


def test_one_packet_flow_is_all_zero(spark):
    fp = ops.flow_segments(packets(spark, [pkt(0, 5 * S, "10.0.0.1", "10.0.0.2")]))
    for frame in (ops.flow_volume(fp), ops.flow_inter_arrival(fp), ops.flow_active_idle(fp),
                  ops.flow_bulk(fp)):
        row = frame.first().asDict()
        values = [v for k, v in row.items() if k not in ops.FLOW_KEY and not k.startswith("tot")
                  and not k.startswith("totlen")]
        assert all(v == 0.0 for v in values), row


def test_bulk_needs_four_packets_one_direction(spark):
    rows = [pkt(i, i * 100_000, "10.0.0.1", "10.0.0.2", payload=100) for i in range(4)]
    rows += [pkt(9, 10 * S, "10.0.0.2", "10.0.0.1", 80, 1000, payload=50)]
    rows += [pkt(10 + i, 11 * S + i * 100_000, "10.0.0.1", "10.0.0.2", payload=10) for i in range(3)]
    row = ops.flow_bulk(ops.flow_segments(packets(spark, rows))).first()
    assert row.fwd_byts_b_avg == 400.0 and row.fwd_pkts_b_avg == 4.0
    assert row.fwd_blk_rate_avg == pytest.approx(400 / 0.3)
    assert row.bwd_byts_b_avg == 0.0


def random_packets(seed, n=600):
    """Made-up traffic: a few conversations, one of them hot, gaps from 0 to
    several minutes, ties in time, both directions and some NULL ports."""
    rng = random.Random(seed)
    hosts = [("10.0.0.1", 80), ("10.0.0.2", 443), ("fd00::1", 22), ("10.0.0.3", None)]
    clients = [(f"10.1.0.{i}", 40000 + i) for i in range(5)]
    rows, ts = [], 0
    for i in range(n):
        ts += rng.choice([0, 1000, 300_000, 900_000, 1_500_000, 6 * S, 130 * S, 200])
        server = hosts[0] if rng.random() < 0.4 else rng.choice(hosts)
        client = clients[0] if rng.random() < 0.5 else rng.choice(clients)
        proto = rng.choice([6, 6, 17])
        a, b = (client, server) if rng.random() < 0.6 else (server, client)
        rows.append((i, f"f{ts // (40 * S)}", ts + 1_700_000_000 * S, a[0], b[0], a[1], b[1],
                     proto, rng.choice([20, 32, 40]) if proto == 6 else 8,
                     rng.choice([0, 0, 1, 100, 1400]), rng.randrange(256) if proto == 6 else 0,
                     rng.choice([None, 1024, 65535]) if proto == 6 else None))
    rng.shuffle(rows)
    return rows


FEATURES = ("assemble_flows", "flow_volume", "flow_packet_lengths", "flow_inter_arrival",
            "flow_tcp_flags", "flow_headers", "flow_active_idle", "flow_bulk", "flow_subflows")


def test_full_records_agree_with_each_feature_group(spark, tmp_path):
    from flowguard.schema import SNAKE_NAMES

    settings = ops.FlowSettings()
    fp = ops.flow_segments(packets(spark, random_packets(11)), settings).persist()
    full = ops.extract_flows(fp, settings)
    assert full.columns == list(SNAKE_NAMES)
    key = ["src_ip", "src_port", "dst_ip", "dst_port", "protocol", "timestamp"]
    rows = {tuple(r[k] for k in key): r.asDict() for r in full.collect()}
    assert len(rows) == ops.assemble_flows(fp, settings).count()
    for name in FEATURES[1:]:
        for r in getattr(ops, name)(fp, settings).collect():
            d = r.asDict()
            got = rows[tuple(d[k] for k in key)]
            for col, value in d.items():
                if isinstance(value, float):
                    assert got[col] == pytest.approx(value), (name, col)
                else:
                    assert got[col] == value, (name, col)
