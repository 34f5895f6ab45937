"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def utc_wall_time(ts: Column) -> Column:
    """An instant (``timestamp``) as its UTC wall-clock time (``timestamp_ntz``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")))


def ntz_as_utc(wall: Column) -> Column:
    """A zone-less wall-clock time read as UTC, as an instant."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), wall))


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of an instant in UTC."""
    return F.date_format(utc_wall_time(ts), "yyyy-MM")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_time(ts))


def utc_hour_start(ts: Column) -> Column:
    """The instant starting the UTC hour that holds ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from instant ``earlier`` to instant ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6
