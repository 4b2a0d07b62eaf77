"""Property checks of event-time parsing against Python's own calendar."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowguard.functions import parse_event_time

UTC = dt.timezone.utc
moments = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31))


def render(moment: dt.datetime, layout: int, digits: int) -> str:
    if layout == 0:
        return moment.strftime("%d/%m/%Y %H:%M:%S")
    if layout == 1:
        return moment.strftime("%Y-%m-%d %H:%M:%S")
    text = moment.strftime("%Y-%m-%dT%H:%M:%S")
    if digits:
        text += "." + f"{moment.microsecond:06d}"[:digits]
    return text


def expected(moment: dt.datetime, layout: int, digits: int) -> dt.datetime:
    micros = int(f"{moment.microsecond:06d}"[:digits].ljust(6, "0")) if layout == 2 and digits else 0
    return moment.replace(microsecond=micros, tzinfo=UTC)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(moments, st.integers(0, 2), st.integers(0, 6)), min_size=1, max_size=40))
def test_rendered_moments_parse_back(spark, cases):
    texts = [render(m, layout, digits) for m, layout, digits in cases]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    want = [expected(m, layout, digits) for m, layout, digits in cases]
    assert [g.astimezone(UTC) for g in got] == want


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="0123456789/-: TAPMn", max_size=22), min_size=1, max_size=40))
def test_text_parses_only_in_an_accepted_layout(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    for text, value in zip(texts, got):
        if value is None:
            continue
        value = value.astimezone(UTC).replace(tzinfo=None)
        layouts = ["%d/%m/%Y %H:%M:%S", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"]
        assert any(value.strftime(f) == text for f in layouts), text
