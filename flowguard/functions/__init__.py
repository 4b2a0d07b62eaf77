"""Column expressions shared by the operators."""

from flowguard.functions.columns import finite_or_zero, resolve_column
from flowguard.functions.time import EVENT_TIME_FORMATS, parse_event_time

__all__ = [
    "EVENT_TIME_FORMATS",
    "finite_or_zero",
    "parse_event_time",
    "resolve_column",
]
