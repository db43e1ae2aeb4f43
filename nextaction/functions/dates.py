"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The feed's own event-date form: local wall-clock time, ISO-8601, no zone,
#: with an optional fraction of 1 to 6 digits.
EVENT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

_MICROS_PER_SECOND = 1_000_000


def event_time(text: Column | str) -> Column:
    """Zone-less timestamp of an event date, or null unless it has the feed's form.

    The pattern check rejects forms a plain cast would accept (a space instead
    of ``T``, a zone suffix); the cast then rejects impossible dates and times.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(EVENT_DATE_PATTERN), col.try_cast("timestamp_ntz"))


def event_instant_utc(text: Column | str) -> Column:
    """The instant of an event date read as UTC wall-clock time (TIMESTAMP)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(EVENT_DATE_PATTERN), F.concat(col, F.lit("Z")).try_cast("timestamp"))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(_MICROS_PER_SECOND)).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))
