"""Calendar and duration expressions over exported text and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS', optionally padded by white space.
TIMESTAMP_TEXT = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$"
# Duration text 'D days HH:MM:SS', or '-D days +HH:MM:SS' for minus D days plus the time.
DURATION_TEXT = r"^(?:\d+ days \d{2}:\d{2}:\d{2}|-\d+ days \+\d{2}:\d{2}:\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_text(text: Column | str) -> Column:
    """Timestamp text as ``timestamp_ntz``; other forms or impossible dates give NULL.

    The pattern fixes the form; the cast rejects impossible dates (month 13,
    31 February) and times.
    """
    t = _col(text)
    clean = F.translate(F.btrim(t, F.lit(" \t\n\r")), "T", " ")
    return F.when(t.rlike(TIMESTAMP_TEXT), clean.try_cast("timestamp_ntz"))


def month_text(ts: Column | str) -> Column:
    """Calendar month as 'YYYY-MM' text."""
    return F.date_format(_col(ts), "yyyy-MM")


def weekday_name(ts: Column | str) -> Column:
    """Full English day name, Monday..Sunday."""
    return F.date_format(_col(ts), "EEEE")


def is_duration_text(text: Column | str) -> Column:
    """True when the text is a readable duration (see ``DURATION_TEXT``)."""
    return _col(text).rlike(DURATION_TEXT)


def duration_text_hours(text: Column | str) -> Column:
    """Duration text as fractional hours; anything unreadable gives NULL.

    Once the pattern has matched, the parts sit at fixed places: the signed
    day count before the first space and 'HH:MM:SS' (after an optional '+')
    after the last one.
    """
    t = _col(text)
    days = F.substring_index(t, " ", 1).try_cast("double")
    clock = F.translate(F.substring_index(t, " ", -1), "+", "")
    total_seconds = (days * 86400.0
                     + F.substring(clock, 1, 2).try_cast("double") * 3600.0
                     + F.substring(clock, 4, 2).try_cast("double") * 60.0
                     + F.substring(clock, 7, 2).try_cast("double"))
    return F.when(is_duration_text(t), total_seconds / 3600.0)


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, independent of the
    session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(ts))
