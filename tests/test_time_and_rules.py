import datetime as dt

import pytest
from pyspark.sql import functions as F
from flowguard.functions import parse_event_time
from flowguard.functions.columns import floor_to_long
from flowguard.operators.prepare import clean_features, service_flags

UTC = dt.timezone.utc


def parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(parse_event_time("t")).collect()]


def test_accepted_layouts_parse_to_the_same_day(spark):
    got = parse(spark, ["02/01/2024 03:04:05", "2024-01-02 03:04:05", "2024-01-02T03:04:05.5"])
    assert [g.astimezone(UTC).date() for g in got] == [dt.date(2024, 1, 2)] * 3
    assert got[2].astimezone(UTC).microsecond == 500000


@pytest.mark.parametrize("text", [
    "2/1/2024 3:04", "02/01/2024 03:04:05 PM", "31/02/2024 00:00:00", "junk", "", "0", "-",
    "n/a", "2024-01-02", None, "2024-01-02T03:04:05.1234567",
])
def test_other_text_gives_null(spark, text):
    assert parse(spark, [text]) == [None]


def test_time_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("02/01/2024 03:04:05",)], "t string")
        micros = df.select(F.unix_micros(parse_event_time("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC).timestamp() * 1e6)


def test_features_clean_to_zero(spark):
    df = spark.createDataFrame([(None, float("nan"), float("inf"), "text", 66.5)],
                               "a double, b double, c double, d string, e double")
    row = clean_features(df, ["a", "b", "c", "d", "e"]).first()
    assert tuple(row) == (0.0, 0.0, 0.0, 0.0, 66.5)


def test_packet_total_beyond_32_bits(spark):
    df = spark.createDataFrame([(2147483647.0, 1.0), (2.7, float("nan"))], "f double, b double")
    got = [r[0] for r in df.select(floor_to_long(F.col("f")) + floor_to_long(F.col("b"))).collect()]
    assert got == [2147483648, 2]


def test_udp_to_port_80_is_http_and_udp(spark):
    df = spark.createDataFrame([(80, 17), (None, None)], "dst_port int, protocol int")
    rows = service_flags(df).select("is_http", "is_udp", "is_ftp", "is_ssh").collect()
    assert tuple(rows[0]) == (True, True, False, False)
    assert tuple(rows[1]) == (False, False, False, False)


def flows(spark, rows):
    """Made-up flows: (seconds after an epoch-aligned start, src, port, packets, prediction)."""
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    data = [(base + dt.timedelta(seconds=s), src, "10.40.0.21", port, 6, float(p), 0.0, name)
            for s, src, port, p, name in rows]
    return spark.createDataFrame(
        data, "ts timestamp, src_ip string, dst_ip string, dst_port int, protocol int, "
              "tot_fwd_pkts double, tot_bwd_pkts double, attack_name string")
