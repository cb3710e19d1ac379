"""Calendar expressions on wall-clock (`timestamp_ntz`) times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def txn_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts)).cast("int")


def day_of_week_sunday0(ts: Column | str) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def calendar_date(ts: Column | str) -> Column:
    """Date part of a wall-clock time."""
    return F.to_date(_col(ts))


def midnight(d: Column | str) -> Column:
    """A date as a midnight wall-clock time."""
    return _col(d).cast("timestamp_ntz")


def minus_days(ts: Column | str, days: int) -> Column:
    """A time `days` days earlier, keeping the time of day."""
    return _col(ts) - F.make_dt_interval(F.lit(days))


def hour_start(ts: Column | str) -> Column:
    """The time truncated to the start of its clock hour (wall-clock)."""
    c = _col(ts)
    return F.to_date(c).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(c))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, as bigint.

    Computed from the date and the time of day so that no session time zone
    is involved.
    """
    c = _col(ts)
    day = F.unix_date(F.to_date(c)).cast("long")
    tod = (
        F.hour(c).cast("long") * 3_600_000_000
        + F.minute(c).cast("long") * 60_000_000
        + (F.second(c).cast("long") * 1_000_000)
        + _micros_of_second(c)
    )
    return day * 86_400_000_000 + tod


def _micros_of_second(c: Column) -> Column:
    # date_part('SECOND') yields seconds with six decimals; keep the fraction.
    secs = F.date_part(F.lit("SECOND"), c)
    return ((secs * 1_000_000).cast("long") % 1_000_000).cast("long")
