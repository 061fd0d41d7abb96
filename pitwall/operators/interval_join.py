"""Time-interval join: events whose time falls inside a window of the same key.

Spark has no interval-join strategy, and an equi-join on the entity key alone (session,
driver) followed by a range filter compares every window with every sample of the
entity: quadratic, and a hot entity lands in one task. Instead both sides carry a time
bucket: a window is exploded to the buckets it overlaps and each event belongs to exactly
one, so the join is an equi-join on (keys, bucket) with a residual range filter. Each
(window, event) pair is produced once; work per bucket is bounded by the sample rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import epoch_micros

DEFAULT_BUCKET_SECONDS = 60


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding a zone-less timestamp."""
    return F.floor(epoch_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def window_buckets(windows: DataFrame, start_col: str, end_col: str,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each window once per time bucket it overlaps, in column ``_bucket``."""
    return windows.withColumn(
        "_bucket",
        F.explode(F.sequence(time_bucket(F.col(start_col), bucket_seconds),
                             time_bucket(F.col(end_col), bucket_seconds))))


def interval_join(events: DataFrame, windows: DataFrame, keys: Sequence[str], time_col: str,
                  start_col: str, end_col: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  bucketed: bool = False) -> DataFrame:
    """Pairs of (window, event) with equal ``keys`` and ``start <= time <= end``.

    Both ends are inclusive; windows with a NULL bound match nothing. The output has the
    window's columns followed by the event's, with ``keys`` once. Pass ``bucketed`` when the
    windows already come from ``window_buckets`` with the same bucket width (e.g. to size
    them once for a broadcast)."""
    w = windows if bucketed else window_buckets(
        windows.filter(F.col(start_col).isNotNull() & F.col(end_col).isNotNull()), start_col, end_col, bucket_seconds)
    e = events.withColumn("_bucket", time_bucket(F.col(time_col), bucket_seconds))
    joined = w.join(e, [*keys, "_bucket"], "inner")
    return joined.filter(F.col(time_col).between(F.col(start_col), F.col(end_col))).drop("_bucket")
