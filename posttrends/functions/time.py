"""UTC hour and day buckets computed from epoch microseconds.

The arithmetic is independent of the session time zone, so a job gives the
same hours whatever zone its session runs in.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_SECONDS = 86_400

CLOSED_SIDES = ("left", "right", "both")


def _floor_to(micros: Column, step: int) -> Column:
    """Round epoch microseconds down to a multiple of ``step``, in exact
    integer arithmetic (``pmod`` is never negative)."""
    return micros - F.pmod(micros, F.lit(step))


def _check_closed(closed: str) -> None:
    if closed not in CLOSED_SIDES:
        raise ValueError(f"closed must be one of {CLOSED_SIDES}, got {closed!r}")


def hour_start(ts: Column, closed: str = "left") -> Column:
    """Start of the UTC hour holding ``ts``.

    ``closed="left"`` puts hour h over [h, h+1); ``"right"`` over (h, h+1], so
    a timestamp exactly on the hour belongs to the hour that ends there.
    """
    _check_closed(closed)
    if closed == "both":
        raise ValueError("closed='both' can give two hours; use hour_starts")
    micros = F.unix_micros(ts)
    if closed == "right":
        micros = micros - F.lit(1)
    return F.timestamp_micros(_floor_to(micros, HOUR_MICROS))


def hour_starts(ts: Column, closed: str = "left") -> Column:
    """Array of the hour starts whose interval holds ``ts``.

    With ``closed="both"`` hour h covers [h, h+1], so a timestamp exactly on an
    hour boundary lies in two hours; otherwise the array has one element.
    """
    _check_closed(closed)
    if closed != "both":
        return F.array(hour_start(ts, closed))
    micros = F.unix_micros(ts)
    start = _floor_to(micros, HOUR_MICROS)
    on_edge = (micros % F.lit(HOUR_MICROS)) == F.lit(0)
    return F.when(on_edge, F.array(F.timestamp_micros(start),
                                   F.timestamp_micros(start - F.lit(HOUR_MICROS))))\
            .otherwise(F.array(F.timestamp_micros(start)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    seconds = F.unix_seconds(ts)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(DAY_SECONDS))) / F.lit(DAY_SECONDS)).cast("int"))


def hour_label(hour: Column) -> Column:
    """Hour label ``yyyy-MM-ddTHH`` in UTC, as used in report folder names."""
    seconds = F.unix_seconds(hour)
    day = F.date_from_unix_date(F.floor(seconds / F.lit(DAY_SECONDS)).cast("int"))
    hh = F.floor(F.pmod(seconds, F.lit(DAY_SECONDS)) / F.lit(3600)).cast("int")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), F.lpad(hh.cast("string"), 2, "0"))


def hour_from_label(label: Column) -> Column:
    """Inverse of :func:`hour_label`."""
    day = F.unix_date(F.to_date(F.substring(label, 1, 10), "yyyy-MM-dd")).cast("long")
    hh = F.substring(label, 12, 2).cast("long")
    return F.timestamp_seconds(day * F.lit(DAY_SECONDS) + hh * F.lit(3600))


def utc(value: str | datetime) -> datetime:
    """Parse an ISO time (or take a datetime) as an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_literal(value: str | datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session zone."""
    moment = utc(value)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def in_range(ts: Column, start: str | datetime, end: str | datetime, closed: str = "left") -> Column:
    """``ts`` lies between ``start`` and ``end``; ``closed`` picks the ends kept."""
    _check_closed(closed)
    lo, hi = ts_literal(start), ts_literal(end)
    lower = ts >= lo if closed in ("left", "both") else ts > lo
    upper = ts <= hi if closed in ("right", "both") else ts < hi
    return lower & upper
