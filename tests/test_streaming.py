"""Streaming jobs over a folder of made-up flow CSV files: restarts, late data,
replays, and equality with the batch computation over the same lines."""

import pytest
from flowguard.operators.alerts import latest_alerts
from flowguard.schema import SNAKE_NAMES
from flowguard.streaming.__main__ import main

from test_pcap import frame, pcap


def line(src, second, port=80, packets=1, minute=0, hour=0):
    row = {n: "0" for n in SNAKE_NAMES}
    row.update(src_ip=src, dst_ip="10.40.0.21", dst_port=str(port), protocol="6",
               timestamp=f"02/03/2026 {hour:02d}:{minute:02d}:{second:02d}",
               tot_fwd_pkts=str(packets))
    return ",".join(row[n] for n in SNAKE_NAMES)


def csv(lines):
    return ",".join(SNAKE_NAMES) + "\n" + "".join(x + "\n" for x in lines)


@pytest.fixture
def hosts(spark):
    return spark.createDataFrame([("10.40.0.21", "target", True)], "host_ip string, role string, monitored boolean")


# Made-up arrivals: a port scan split across two files, a flood, and a late file.
ARRIVALS = [
    {"a/1.csv": csv([line("10.9.0.1", 1, p) for p in range(30)])},
    {"a/2.csv": csv([line("10.9.0.1", 2, p) for p in range(30, 60)]),
     "b/3.csv": csv([line("10.9.0.2", 15) for _ in range(250)])},
    {"c/late.csv": csv([line("10.9.0.3", 5, 22, 2000)] + [line("10.9.0.1", 3, 99)]),
     "c/fresh.csv": csv([line("10.9.0.4", 1, hour=5)])},
]


def stage(folder, named):
    for name, text in named.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)


def batch_of(spark, arrivals):
    named = {k: v for group in arrivals for k, v in group.items()}
    return spark.createDataFrame(list(named.items()), "file_name string, content string")


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_converter_runs_from_the_command_line(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.pcap").write_bytes(pcap([(i, frame("10.0.0.1", "10.0.0.2", 9, 80)) for i in range(5)]))
    assert main(["convert", f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state", "--once"]) == 0
    flows = spark.read.option("header", True).csv(f"{tmp_path}/out/batch=0").collect()
    assert [(x.src_ip, float(x.tot_fwd_pkts)) for x in flows] == [("10.0.0.1", 5.0)]
