"""Jobs keep what they cannot use, and count whatever the numbers are. All rows are made up."""

import datetime as dt

import pytest

from flowguard.config import ALERT_COLUMNS
from flowguard.operators.windows import summarize_windows
from flowguard.plans import detection

TIME = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture
def hosts(spark, tmp_path):
    spark.createDataFrame([("10.0.0.1", "target", True)], "host_ip string, role string, monitored boolean").write.parquet(
        f"{tmp_path}/protected_hosts.parquet")


def test_windows_survive_huge_packet_counts(spark, tmp_path, hosts):
    rows = [(1, "a", 1e19, 1.0), (2, "a", 5.0, 1.0), (3, "b", 3e9, 4e9), (4, "b", 1.0, None), (5, "c", -7.0, 0.0)]
    flows = spark.createDataFrame(rows, "flow_id long, src_ip string, tot_fwd_pkts double, tot_bwd_pkts double").selectExpr(
        "*", "'10.0.0.1' AS dst_ip", "80 AS dst_port", "6 AS protocol", "'02/03/2026 10:00:00' AS timestamp")
    flows.write.parquet(f"{tmp_path}/flow_records.parquet")
    counts = {r.src_ip: r.pkt_count for r in detection.window_summary(spark, str(tmp_path)).collect()}
    assert counts == {"a": 2 ** 63 - 1, "b": 7_000_000_001, "c": -7}
    totals = {r.flow_id: r.pkt_total for r in detection.packet_totals(spark, str(tmp_path)).collect()}
    assert totals == {1: 2 ** 63 - 1, 2: 6, 3: 7_000_000_000, 4: 1, 5: -7}


def test_alerts_without_a_source_are_stored(spark, tmp_path, hosts):
    flows = spark.range(600).selectExpr(
        "id AS flow_id", "IF(id % 2 = 0, 'a', NULL) AS src_ip", "'10.0.0.1' AS dst_ip", "80 AS dst_port", "6 AS protocol",
        "1D AS tot_fwd_pkts", "1D AS tot_bwd_pkts", "'02/03/2026 10:00:00' AS timestamp")
    flows.write.parquet(f"{tmp_path}/flow_records.parquet")
    found = detection.volume_rule_alerts(spark, str(tmp_path), set_aside=f"{tmp_path}/aside").collect()
    aside = spark.read.parquet(f"{tmp_path}/aside")
    assert aside.columns == list(ALERT_COLUMNS)
    assert [(r.src_ip, r.flow_count) for r in found] == [("a", 300)]
    assert [(r.src_ip, r.flow_count) for r in aside.collect()] == [(None, 300)]


def test_stream_windows_survive_huge_packet_counts(spark, tmp_path):
    spark.createDataFrame([(TIME, "a", "b", 80, 6, 1e19, 1.0), (TIME, "a", "b", 80, 6, 2.0, 1.0)], (
        "ts timestamp, src_ip string, dst_ip string, dst_port int, protocol int, tot_fwd_pkts double, "
        "tot_bwd_pkts double")).write.parquet(f"{tmp_path}/in")
    flows = spark.readStream.schema(spark.read.parquet(f"{tmp_path}/in").schema).parquet(f"{tmp_path}/in")
    found = []
    (summarize_windows(flows, distinct="set", prediction=None).writeStream.outputMode("update")
     .option("checkpointLocation", f"{tmp_path}/state").foreachBatch(lambda rows, _: found.extend(rows.collect()))
     .trigger(availableNow=True).start().awaitTermination())
    assert [(r.flow_count, r.pkt_count) for r in found] == [(2, 2 ** 63 - 1)]
