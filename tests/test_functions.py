"""Scalar functions on literal rows."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import (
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
)

TS = dt.datetime(2025, 3, 21, 9, 5, 7, 123999)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_offsets_and_week_labels(spark):
    assert one(spark, to_naive_utc(F.lit("2025-01-01T15:00:00.5+02:00"))) == dt.datetime(2025, 1, 1, 13, 0, 0, 500000)
    assert one(spark, iso_week_label(F.lit("2024-12-30 10:00:00").cast("timestamp_ntz"))) == "2025-W01"
    assert one(spark, iso_week_label(F.lit("2021-01-03 10:00:00").cast("timestamp_ntz"))) == "2020-W53"


def test_exact_second_arithmetic(spark):
    ts = F.lit(TS).cast("timestamp_ntz")
    assert one(spark, add_seconds(ts, F.lit(75.6))) == TS + dt.timedelta(seconds=75.6)
    assert one(spark, add_seconds(ts, F.lit(75.6), whole_seconds=True)) == TS + dt.timedelta(seconds=76)
    assert one(spark, add_seconds(ts, F.lit(None).cast("double"))) is None
    assert one(spark, truncate_millis(ts)) == TS.replace(microsecond=123000)
    assert one(spark, from_epoch_micros(epoch_micros(ts))) == TS


def test_formats(spark):
    ts = F.lit(TS).cast("timestamp_ntz")
    assert one(spark, format_millis(ts)) == "2025-03-21 09:05:07.123"
    assert one(spark, time_of_day_millis(ts)) == "09:05:07.123"


def test_surrogate_key_text_form(spark):
    ts = F.lit(TS).cast("timestamp_ntz")
    got = one(spark, surrogate_key(F.lit(9).cast("long"), (ts, T.TimestampNTZType()), F.lit(None).cast("long")))
    expected = hashlib.md5(b"9-2025-03-21 09:05:07.123999-_dbt_utils_surrogate_key_null_").hexdigest()
    assert got == expected


def test_small_helpers(spark):
    assert one(spark, upper_text(F.lit("Île-de-France  "))) == "ÎLE-DE-FRANCE  "
    assert one(spark, segment_distance(F.lit(3.0), F.lit(4.0))) == 5.0
    assert one(spark, segment_distance(F.lit(None).cast("double"), F.lit(4.0))) == 0.0
    assert one(spark, tyre_age(F.lit(2), F.lit(5), F.lit(1))) == 6
