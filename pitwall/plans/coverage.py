"""What is missing from the telemetry feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import add_seconds
from pitwall.operators.interval_join import interval_join, time_bucket
from pitwall.operators.sizing import stored
from pitwall.plans.pace import DRIVER, finite_time

#: Seconds of a feed whose samples a task orders at a time.
SLICE_SECONDS = 60


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / 1_000_000


def longest_gaps(samples: DataFrame) -> DataFrame:
    """The longest silence in seconds between neighbouring ``date`` values of each session and driver.

    Samples are ordered within slices of time. The gaps between slices follow from the first
    and last sample of each, so no task orders a whole feed."""
    part = samples.select(*DRIVER, "date", time_bucket(F.col("date"), SLICE_SECONDS).alias("_slice"))
    before = F.lag("date").over(Window.partitionBy(*DRIVER, "_slice").orderBy("date"))
    slices = part.withColumn("_gap", _seconds(before, F.col("date"))).groupBy(*DRIVER, "_slice").agg(
        F.max("_gap").alias("_gap"), F.min("date").alias("_first"), F.max("date").alias("_last"))
    entry = _seconds(F.lag("_last").over(Window.partitionBy(*DRIVER).orderBy("_slice")), F.col("_first"))
    return slices.withColumn("_entry", entry).groupBy(*DRIVER).agg(F.max(F.greatest("_gap", "_entry")).alias("longest_gap"))


def telemetry_coverage(laps: DataFrame, car: DataFrame, location: DataFrame) -> DataFrame:
    """Per session and driver with laps or car samples: how many samples there are, how many of the
    moving ones have no position at their time, the longest silence, and timed laps without a sample.

    Reloads and repeats count once. A position counts whatever session it is filed under."""
    samples = stored(car.groupBy(*DRIVER, "date").agg(F.max(F.coalesce(F.col("speed") > 0, F.lit(False))).alias("moving")))
    positions = location.select("driver_number", "date").distinct().withColumn("placed", F.lit(True))
    counts = samples.join(positions, ["driver_number", "date"], "left").groupBy(*DRIVER).agg(
        F.count("*").alias("samples"), F.count_if("moving").alias("moving_samples"),
        F.count_if(F.col("moving") & F.col("placed").isNull()).alias("lost_samples"))

    windows = laps.select(*DRIVER, "lap_number", "date_start", finite_time("lap_duration").alias("t")).filter(
        "date_start is not null and t is not null").distinct().withColumn("date_end", add_seconds("date_start", "t"))
    lap = [*DRIVER, "lap_number"]
    covered = interval_join(samples, windows, DRIVER, "date", "date_start", "date_end").groupBy(*lap).agg(F.lit(1).alias("covered"))
    timed = windows.select(*lap).distinct().join(covered, lap, "left").groupBy(*DRIVER).agg(
        F.count("*").alias("timed_laps"), F.count_if(F.col("covered").isNull()).alias("empty_laps"))

    rows = laps.select(*DRIVER).distinct().join(counts, DRIVER, "full").join(longest_gaps(samples), DRIVER, "left").join(timed, DRIVER, "left")
    return rows.select(
        F.col("session_key").alias("session_id"), "driver_number", *(F.coalesce(c, F.lit(0)).alias(c) for c in (
            "samples", "moving_samples", "lost_samples")), "longest_gap", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("timed_laps", "empty_laps")))
