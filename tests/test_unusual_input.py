"""Inputs at the edge: equal timestamps, huge counts, odd lines and paths, long windows, any file layout."""

import datetime as dt

from pyspark.sql import functions as F

from flowguard.functions import parse_event_time
from flowguard.operators import alerts, flows as ops, model
from flowguard.operators.prepare import filter_either_end, filter_targets, packet_total
from flowguard.schema import MODEL_FEATURES
from test_flows import packets, pkt


def test_bulk_runs_that_start_at_the_same_time_stay_apart(spark):
    rows = [pkt(0, 0, "10.0.0.1", "10.0.0.2")]
    rows += [pkt(i, max(0, i - 1), "10.0.0.2", "10.0.0.1", 80, 1000) for i in range(1, 5)]
    out = ops.flow_bulk(ops.flow_segments(packets(spark, rows))).first()
    assert (out.fwd_pkts_b_avg, out.bwd_pkts_b_avg) == (0, 4)


def test_huge_packet_counts_are_kept(spark):
    rows = [(9.21e18, 1.0), (9.2e18, 9.2e18), (float("inf"), 2.0), (3.7, None)]
    df = spark.createDataFrame(rows, "tot_fwd_pkts double, tot_bwd_pkts double")
    assert [r[0] for r in df.select(packet_total(df)).collect()] == [int(9.21e18) + 1, 2 ** 63 - 1, 2, 3]


def test_time_text_with_a_line_end_is_no_time(spark):
    df = spark.createDataFrame([("2026-03-02T10:00:00.123456\n",), ("02/03/2026 10:00:00\n",)], "t string")
    assert [r[0] for r in df.select(parse_event_time("t")).collect()] == [None, None]


def test_host_filters_keep_columns_for_any_list(spark):
    flows = spark.createDataFrame([(1, "a", "h5"), (2, "h7", "b"), (3, "a", "b"), (4, "h1", "h2")],
                                  "n int, src_ip string, dst_ip string")
    hosts = spark.range(1500).select(F.concat(F.lit("h"), "id").alias("host_ip"), F.lit("target").alias("role"),
                                     F.lit(True).alias("monitored"))
    found = filter_targets(flows, hosts)
    assert found.columns == flows.columns and {r.n for r in found.collect()} == {1, 4}
    found = filter_either_end(flows, hosts, ("target",))
    assert found.columns == flows.columns and {r.n for r in found.collect()} == {1, 2, 4}


def test_file_layout_does_not_change_the_model(spark):
    noise = [F.rand(i).alias(f) for i, f in enumerate(MODEL_FEATURES)]
    rows = spark.range(0, 400, 1, 1).select((F.col("id") % 3).cast("string").alias("label"), *noise).toPandas()
    df = spark.createDataFrame(rows)
    params = model.ForestParams(num_trees=5, max_depth=4)
    trees = {model.train_classifier(df.repartition(n), params=params).stages[-1].toDebugString.partition("\n")[2]
             for n in (1, 4, 8)}
    assert len(trees) == 1
