"""Time arithmetic on ``timestamp_ntz`` columns that does not depend on the session time zone.

Wall-clock times are kept as ``timestamp_ntz``; instants are expressed as microseconds or
seconds since 1970-01-01 00:00 read as UTC. Both conversions below go through
``timestampdiff``/``timestampadd`` on NTZ values, which never consult the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00 as ``timestamp_ntz``."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def stray_before() -> Column:
    """Readings logged before 2020-01-01 come from reset logger clocks (1970 or 2000 dates)."""
    return F.expr("TIMESTAMP_NTZ'2020-01-01 00:00:00'")


MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock value ``ts`` (read as UTC)."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to ``ts`` (read as UTC), as a double."""
    return epoch_micros(ts) / F.lit(1_000_000.0)


def from_epoch_micros(us: Column) -> Column:
    """The ``timestamp_ntz`` lying ``us`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", us, epoch_ntz())


def instant_to_utc_ntz(ts_ltz: Column) -> Column:
    """UTC wall-clock reading of a ``timestamp`` (instant) column, whatever the session zone."""
    return from_epoch_micros(F.unix_micros(ts_ltz))


def round_half_even_micros(us: Column, step_us: Column) -> Column:
    """Nearest multiple of ``step_us`` to ``us``; an exact half goes to the even multiple."""
    rem = F.pmod(us, step_us)
    q = (us - rem) / step_us  # exact: us - rem is a multiple of step_us
    q = q.cast("long")
    twice = rem * 2
    up = (twice > step_us) | ((twice == step_us) & (F.pmod(q, F.lit(2)) == 1))
    return (q + F.when(up, 1).otherwise(0)) * step_us


def snap(ts: Column, step_minutes: Column) -> Column:
    """Round wall-clock ``ts`` to the nearest multiple of ``step_minutes`` since the epoch (ties to even)."""
    step_us = step_minutes.cast("long") * MICROS_PER_MINUTE
    return from_epoch_micros(round_half_even_micros(epoch_micros(ts), step_us))


def floor_to_step(us: Column, step_us: Column) -> Column:
    return us - F.pmod(us, step_us)


def ceil_to_step(us: Column, step_us: Column) -> Column:
    rem = F.pmod(us, step_us)
    return F.when(rem == 0, us).otherwise(us - rem + step_us)


def zone_id(tz_name: Column, utc_offset_h: Column) -> Column:
    """A Java zone id: the IANA name when given, else a fixed offset such as ``+05:45``."""
    minutes = F.round(utc_offset_h * 60).cast("int")
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    fixed = F.concat(
        sign,
        F.lpad((F.abs(minutes) / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((F.abs(minutes) % 60).cast("string"), 2, "0"),
    )
    return F.coalesce(tz_name, fixed)


def local_to_utc(ts: Column, zone: Column) -> Column:
    """UTC wall time of the instant whose wall time in ``zone`` is ``ts``.

    A wall time skipped by a forward change moves later by the gap; a repeated wall time
    takes the earlier instant (the rules of ``java.time.ZonedDateTime.of``).
    """
    return F.convert_timezone(zone, F.lit("UTC"), ts)


def utc_to_local(ts_utc: Column, zone: Column) -> Column:
    """Wall time in ``zone`` at the instant whose UTC wall time is ``ts_utc``."""
    return F.convert_timezone(F.lit("UTC"), zone, ts_utc)
