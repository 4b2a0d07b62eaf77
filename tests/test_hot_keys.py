"""A source holding a third of all rows: exact results, reduced before the shuffle."""

import contextlib
import datetime as dt
import io

from flowguard.operators.windows import summarize_windows

UTC = dt.timezone.utc


def test_hot_source_is_counted_exactly_and_pre_aggregated(spark):
    # Made-up traffic: one flooding source sends a third of the rows to one
    # target within a single window; the rest is spread over many sources.
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    hot = [(t0 + dt.timedelta(milliseconds=i), "10.66.3.14", "10.40.0.21", 80, 6, 2.0, 1.0)
           for i in range(3000)]
    rest = [(t0 + dt.timedelta(seconds=i % 600), f"10.9.{i % 50}.{i % 7}", "10.40.0.21",
             1000 + i % 60, 6, 1.0, 0.0) for i in range(6000)]
    df = spark.createDataFrame(hot + rest, "ts timestamp, src_ip string, dst_ip string, "
                               "dst_port int, protocol int, tot_fwd_pkts double, tot_bwd_pkts double"
                               ).repartition(8)
    out = summarize_windows(df, distinct="exact", prediction=None, votes=False)
    row = out.where("src_ip = '10.66.3.14'").collect()
    assert len(row) == 1
    assert (row[0].flow_count, row[0].pkt_count, row[0].unique_dst_ports) == (3000, 9000, 1)
    assert out.groupBy().sum("flow_count").first()[0] == 9000
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain()
    plan = buf.getvalue()
    # Partial aggregation runs below the first exchange of the grouping keys.
    first_exchange = plan.rfind("Exchange hashpartitioning")
    assert "partial_count" in plan[first_exchange:]
