"""Measurement times and range bounds.

Accepted text: ``yyyy-MM-dd``, a space or ``T``, ``HH:mm:ss``, an optional
fraction of up to six digits and an optional ``Z`` or ``+hh:mm``/``-hh:mm``
offset.  No offset means UTC.  Range bounds may also be a bare date, which
means midnight UTC.  Anything else (``dd/MM/yyyy``, impossible dates, words)
is not a time.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _has_zone(text: Column) -> Column:
    """For text already matching the date-time pattern: does it end with
    ``Z`` or a ``+hh:mm``/``-hh:mm`` offset?  (The sign of an offset is the
    sixth character from the end; the date's dashes never are.)"""
    return text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")


def _as_utc_timestamp(text: Column) -> Column:
    """Cast well-formed date-time text to a timestamp, reading it as UTC when
    it carries no offset (independent of the session time zone)."""
    zoned = F.when(_has_zone(text), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def parse_event_time(text: Column) -> Column:
    """Measurement time text to TIMESTAMP; null when it does not parse."""
    return F.when(text.rlike(DATETIME_PATTERN), _as_utc_timestamp(text))


def parse_bound(text: Column) -> Column:
    """Range bound text (date or date-time) to TIMESTAMP; null when it does
    not parse."""
    return (
        F.when(text.rlike(DATE_PATTERN), _as_utc_timestamp(F.concat(text, F.lit("T00:00:00"))))
        .when(text.rlike(DATETIME_PATTERN), _as_utc_timestamp(text))
    )


def is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


_PY_DATETIME = re.compile(DATETIME_PATTERN)
_PY_DATE = re.compile(DATE_PATTERN)


def parse_bound_value(text: str) -> datetime:
    """Parse one range bound given as a job parameter.

    Raises ``ValueError`` for text that is not a date or date-time of the
    accepted form, or names an impossible date.
    """
    if _PY_DATE.match(text):
        text = text + "T00:00:00"
    elif not _PY_DATETIME.match(text):
        raise ValueError(f"not a date or date-time: {text!r}")
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


# Calendar units of UTC time, computed from epoch microseconds so that they
# do not depend on the session time zone (and need no zone rules at all).
_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def _truncate(ts: Column, unit_us: int) -> Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(_DAY_US))) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return _truncate(ts, _HOUR_US)


def utc_minute(ts: Column) -> Column:
    """The timestamp truncated to its UTC minute."""
    return _truncate(ts, 60_000_000)


def utc_hour_of_day(ts: Column) -> Column:
    """The UTC hour of day, 0 to 23."""
    return (F.pmod(F.unix_micros(ts), F.lit(_DAY_US)) / F.lit(_HOUR_US)).cast("int")
