"""Event-time parsing for flow records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time layouts, tried in this order: each is a regular
# expression the whole text must match and the Spark pattern that reads it.
# Text is read as UTC whatever the session time zone is.
EVENT_TIME_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z", "dd/MM/yyyy HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\z", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
)


def _parse_one(text: Column, regex: str, pattern: str) -> Column:
    value = text
    if pattern.endswith(".SSSSSS"):
        # Pad the fraction to six digits so one fixed-width pattern reads it.
        whole = F.substring_index(text, ".", 1)
        frac = F.rpad(F.substring_index(text, ".", -1), 6, "0")
        value = F.concat(whole, F.lit("."), frac)
    parsed = F.try_to_timestamp(F.concat(value, F.lit(" +0000")), F.lit(pattern + " Z"))
    return F.when(text.rlike(regex), parsed)


def parse_event_time(text: Column | str) -> Column:
    """Timestamp from the first accepted layout that matches the whole text.

    Anything else (12-hour text, date only, single-digit fields, impossible
    dates such as 31/02, junk, NULL) gives NULL rather than an error.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[_parse_one(col, rx, pat) for rx, pat in EVENT_TIME_FORMATS])
