"""Which features files lack, how live values differ from the training table, and floods over all sources."""

import datetime as dt
import statistics

from flowguard.operators.feature_reports import feature_drift, feature_supply
from flowguard.operators.windows import target_floods


def test_supply_takes_both_dialects_and_the_other_spelling(spark):
    files = spark.createDataFrame([
        ("b.csv", "cwe_flag_count,Dst Port\n1,2\n"), ("a.csv", "dst_port,protocol"), ("c.csv", "dst port, Protocol\n"),
    ], "file_name string, content string")
    found = {r["feature"]: tuple(r)[1:] for r in feature_supply(files, ["dst_port", "protocol", "cwr_flag_count"]).collect()}
    assert found == {"dst_port": (0, 3, 1, "c.csv"), "protocol": (1, 3, 2, "b.csv"), "cwr_flag_count": (2, 3, 2, "a.csv")}
    none = feature_supply(files.limit(0), ["dst_port"]).collect()
    assert [tuple(r) for r in none] == [("dst_port", 0, 0, 0, None)]


def test_drift_counts_unusable_values_as_zero(spark):
    live = spark.createDataFrame([(4.0, 1.0), (float("nan"), 1.0), (None, 1.0), (8.0, 3.0)], "protocol double, dst_port double")
    training = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0), (float("inf"), 7.0)], "protocol double, dst_port double")
    rows = {r["feature"]: r for r in feature_drift(live, training, ["protocol", "dst_port"]).collect()}
    spread = statistics.stdev([1, 3, 0])
    assert abs(rows["protocol"]["drift"] - (3 - 4 / 3) / spread) < 1e-9
    assert (rows["protocol"]["live_filled"], rows["dst_port"]["drift"], rows["dst_port"]["position"]) == (0.5, 0.0, 1)
    empty = feature_drift(live.limit(0), training, ["protocol"]).first()
    assert empty["live_mean"] is None and abs(empty["training_std"] - spread) < 1e-9


def test_floods_add_up_over_sources(spark):
    start = dt.datetime(2026, 3, 1)
    end = start + dt.timedelta(seconds=10)
    pairs = [(start, end, f"10.1.0.{i}", "t1", 50, 50) for i in range(4)] + [
        (start, end, None, "t2", 300, 300), (start, end, "10.1.0.1", "t3", 1, 1000), (start, end, "10.1.0.1", "t4", 199, 999)]
    windows = spark.createDataFrame(
        pairs, "window_start timestamp, window_end timestamp, src_ip string, dst_ip string, flow_count bigint, pkt_count bigint")
    found = {r["dst_ip"]: tuple(r)[3:] for r in target_floods(windows).collect()}
    assert found == {"t1": (200, 200, 4, 50, False), "t2": (300, 300, 1, 300, False), "t3": (1, 1000, 1, 1, True)}
