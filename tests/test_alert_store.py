"""Alert table: stamping, NOT NULL set-aside, idempotent replays, JDBC and lookups."""

import contextlib
import datetime as dt
import io
import uuid

import pytest
from pyspark.sql import functions as F

from flowguard.config import ALERT_COLUMNS
from flowguard.operators import alerts as ops

UTC = dt.timezone.utc


def alert_rows(spark, n=3, null_source=False):
    """Made-up alerts for windows of one source against one target."""
    t0 = dt.datetime(2026, 3, 5, tzinfo=UTC)
    rows = []
    for i in range(n):
        start = t0 + dt.timedelta(seconds=10 * i)
        rows.append((start, start + dt.timedelta(seconds=10), None if null_source and i == 0 else "10.9.0.1",
                     "10.40.0.21", 2, "PortScan", 60 + i, 60 + i, 55, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0))
    schema = ("window_start timestamp, window_end timestamp, src_ip string, dst_ip string, "
              "rule_label_id int, rule_attack_name string, flow_count bigint, pkt_count bigint, "
              "unique_dst_ports bigint, http_flows bigint, udp_flows bigint, ftp_flows bigint, "
              "ssh_flows bigint, bot_votes bigint, web_bf_votes bigint, web_xss_votes bigint, "
              "web_sql_votes bigint, infiltration_votes bigint, heartbleed_votes bigint")
    return spark.createDataFrame(rows, schema)


def log(spark):
    """A made-up log: a window re-emitted with a new label, and a retry."""
    base = alert_rows(spark, 2).withColumns({"id": F.lit(0).cast("long"), "batch_id": F.lit(0).cast("long"),
                                             "inserted_at": F.current_timestamp()})
    rows = base.select("id", "batch_id", *ALERT_COLUMNS, "inserted_at").collect()
    first, second = rows[0].asDict(), rows[1].asDict()
    later = dict(first, id=5, batch_id=1, rule_attack_name="Heartbleed", rule_label_id=14, flow_count=99)
    retry = dict(second, id=7)
    first.update(id=1)
    second.update(id=2)
    return spark.createDataFrame([first, second, later, retry], base.select(
        "id", "batch_id", *ALERT_COLUMNS, "inserted_at").schema)


def test_latest_dedupe_and_reemissions(spark):
    df = log(spark)
    latest = {r.window_start: (r.id, r.rule_attack_name) for r in ops.latest_alerts(df).collect()}
    assert sorted(latest.values()) == [(5, "Heartbleed"), (7, "PortScan")]
    assert sorted(r.id for r in ops.dedupe_alert_log(df).collect()) == [1, 2, 5]
    re = sorted((r.rows, r.batches, r.retries, r.first_label, r.last_label, r.label_changed)
                for r in ops.alert_reemissions(df).collect())
    assert re == [(2, 1, 1, "PortScan", "PortScan", False), (2, 2, 0, "PortScan", "Heartbleed", True)]


def test_host_lookup_null_parameters(spark):
    df = log(spark)
    assert ops.alerts_by_hosts(df, "10.9.0.1").count() == 4
    assert ops.alerts_by_hosts(df, "10.9.0.1", "10.40.0.21").count() == 4
    assert ops.alerts_by_hosts(df, "10.9.0.1", None).count() == 0
    assert ops.alerts_by_hosts(df, None).count() == 0
