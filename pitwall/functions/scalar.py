"""Scalar expressions shared by the models and the lap analysis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stand-in text for a NULL input of a surrogate key; it must be this exact string so that
# keys agree with those produced by the usual dbt surrogate-key macro.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"
# Text form of a timestamp inside a surrogate key: microseconds always printed.
SURROGATE_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_text(c) -> Column:
    """Unicode upper case; white space is kept and NULL stays NULL."""
    return F.upper(_col(c))


def surrogate_key(*cols: tuple[str | Column, T.DataType] | str | Column) -> Column:
    """MD5 hex of the values as text joined by ``-``, NULL replaced by a fixed sentinel.

    Pass ``(column, type)`` pairs, or plain columns when none is a timestamp. Timestamps are
    rendered with all six fractional digits, integers in plain decimal. The sentinel is
    applied before joining because ``concat_ws`` would otherwise skip NULLs."""
    parts = []
    for item in cols:
        c, dtype = item if isinstance(item, tuple) else (item, None)
        c = _col(c)
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            text = F.date_format(c, SURROGATE_TS_FORMAT)
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit(SURROGATE_NULL)))
    return F.md5(F.concat_ws("-", *parts))


def tyre_age(age_at_start="tyre_age_at_start", lap_number="lap_number", lap_start="lap_start") -> Column:
    """Tyre age on a lap: age at the stint start plus the laps run since."""
    return _col(age_at_start) + _col(lap_number) - _col(lap_start)


def segment_distance(dx, dy) -> Column:
    """Planar length of a step; a missing coordinate makes it 0."""
    dx, dy = _col(dx), _col(dy)
    return F.coalesce(F.sqrt(dx * dx + dy * dy), F.lit(0.0))


def add_seconds(ts, seconds, whole_seconds: bool = False) -> Column:
    """``ts`` plus a (possibly fractional) number of seconds, exact to the microsecond.

    The duration goes through ``decimal(18,6)`` so 75.6 s adds exactly 75,600,000 us
    (``timestampadd(SECOND, ...)`` would truncate it). ``whole_seconds`` rounds the
    duration half-up to whole seconds first. NULL in gives NULL out."""
    secs = _col(seconds)
    if whole_seconds:
        secs = F.round(secs, 0)
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts))


def from_epoch_micros(micros) -> Column:
    """The zone-less timestamp ``micros`` microseconds after 1970-01-01 00:00, exactly."""
    secs = _col(micros).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return _epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def utc_wall_clock(instant) -> Column:
    """A zoned timestamp (an instant) as the zone-less UTC wall-clock time, whatever the
    session time zone."""
    return from_epoch_micros(F.unix_micros(_col(instant)))


def to_naive_utc(text) -> Column:
    """ISO-8601 text with an offset as a zone-less UTC timestamp.

    Parsing goes through an instant so the offset is honoured (a direct cast to
    ``timestamp_ntz`` would ignore it); text without an offset is read in the session time
    zone."""
    return utc_wall_clock(F.to_timestamp(_col(text)))


def truncate_millis(ts) -> Column:
    """Drop the sub-millisecond part of a zone-less timestamp."""
    c = _col(ts)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                  (F.pmod(epoch_micros(c), F.lit(1000)) / F.lit(1_000_000)).cast("decimal(18,6)"))


def format_millis(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` with the fraction truncated to milliseconds."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSS")


def time_of_day_millis(ts) -> Column:
    """``HH:mm:ss.SSS`` of the same instant, all digits of the hour."""
    return F.date_format(_col(ts), "HH:mm:ss.SSS")


def iso_week_label(ts) -> Column:
    """ISO week-based year and week as ``YYYY-Www`` (2024-12-30 gives ``2025-W01``)."""
    c = _col(ts)
    return F.format_string("%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), c), F.weekofyear(c))
