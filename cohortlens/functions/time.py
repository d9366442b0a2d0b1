"""Instants, wall-clock times and elapsed seconds.

Timestamps stored without a zone are local (US Central) wall-clock times and
load as ``timestamp_ntz``; event times arrive as ISO-8601 text with ``Z`` or an
offset and become instants.  The conversions below go through epoch
microseconds, so they give the same result whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ISO-8601 instant text: date, 'T' or space, time with optional fraction, then
# 'Z' or a numeric offset such as +05:30, -0600 or +02.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)$"


def iso_instant(c) -> Column:
    """Parse ISO-8601 text with ``Z`` or an offset into an instant (``timestamp``).

    Text without a zone, or that does not parse, gives null; it never errors.
    """
    s = F.trim(_col(c))
    return F.when(s.rlike(_ISO_INSTANT), F.try_to_timestamp(s))


_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(instant) -> Column:
    """The instant as UTC wall-clock time (``timestamp_ntz``), whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(_NTZ_EPOCH))


def local_wall_clock(instant, tz: str = "America/Chicago") -> Column:
    """The instant as wall-clock time in ``tz``, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(instant))


def shift_hours(ts, hours: int) -> Column:
    """Add a fixed number of hours to a wall-clock time (no daylight rule)."""
    return F.timestamp_add("HOUR", F.lit(hours), _col(ts))


def elapsed_seconds(start, stop) -> Column:
    """Whole seconds elapsed from ``start`` to ``stop``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(stop))


def wall_clock_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), _col(ts))
