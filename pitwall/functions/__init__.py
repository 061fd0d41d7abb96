"""Scalar column functions (all built-in Spark expressions, codegen friendly)."""

from pitwall.functions.scalar import (
    add_seconds,
    epoch_micros,
    format_millis,
    from_epoch_micros,
    iso_week_label,
    segment_distance,
    surrogate_key,
    time_of_day_millis,
    to_naive_utc,
    truncate_millis,
    tyre_age,
    upper_text,
    utc_wall_clock,
)

__all__ = [
    "add_seconds",
    "epoch_micros",
    "format_millis",
    "from_epoch_micros",
    "iso_week_label",
    "segment_distance",
    "surrogate_key",
    "time_of_day_millis",
    "to_naive_utc",
    "truncate_millis",
    "tyre_age",
    "upper_text",
    "utc_wall_clock",
]
