"""Date and time expressions.

Local wall-clock times are ``timestamp_ntz``; instants are ``timestamp``
evaluated in a UTC session (see :func:`tarmac.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Strictly parse text as a date; a malformed or impossible date is NULL."""
    return F.try_to_date(_c(col), fmt)


def parse_local_timestamp(col: Column | str, fmt: str = "yyyy-MM-dd'T'HH:mm:ss") -> Column:
    """Strictly parse text as a local wall-clock ``timestamp_ntz``; bad text is NULL."""
    return F.try_to_timestamp(_c(col), F.lit(fmt)).cast("timestamp_ntz")


def local_timestamp(date: Column | str, hhmm: Column | str) -> Column:
    """Combine a date and an unpadded HHMM integer into a local timestamp.

    5 is 00:05 and 930 is 09:30. Hour 24 rolls into the next day, so 2400 is
    the next midnight. Negative values, minutes above 59 and hours above 24
    give NULL, as does a NULL input.
    """
    t = _c(hhmm)
    hours = F.floor(t / 100).cast("int")
    minutes = (t % 100).cast("int")
    valid = (t >= 0) & (minutes <= 59) & (hours <= 24)
    midnight = _c(date).cast("timestamp_ntz")
    return F.when(valid, midnight + F.make_dt_interval(F.lit(0), hours, minutes))


def to_utc(local_ts: Column | str, zone: Column | str) -> Column:
    """Interpret a local wall-clock time in a per-row IANA zone as an instant.

    A time inside a spring-forward gap takes the standard offset and an
    ambiguous autumn time the earlier instant. NULL time or zone gives NULL.
    """
    z = _c(zone)
    return F.when(z.isNotNull(), F.to_utc_timestamp(_c(local_ts), z))


def shift_time(ts: Column | str, hours: int) -> Column:
    """Move an instant by a whole number of hours (negative moves back)."""
    return _c(ts) + F.make_dt_interval(F.lit(0), F.lit(hours))


def time_bucket(ts: Column | str, unit: str = "hour") -> Column:
    """Floor an instant to the start of its hour, day or month."""
    return F.date_trunc(unit, _c(ts))


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of an instant, for range frames."""
    return F.unix_micros(_c(ts))
