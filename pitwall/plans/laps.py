"""Lap analysis: cut out each driver's fastest lap, turn its samples into distance,
progress and sector traces, and lay drivers side by side.

Every function covers all sessions and drivers at once. A *trace* is the telemetry of one
(session_id, driver_number) fastest lap. Traces are ordered in slices of time, and compared with
each other in ranges of progress, so that no task holds a whole trace or session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import (
    add_seconds,
    epoch_micros,
    format_millis,
    segment_distance,
    time_of_day_millis,
    truncate_millis,
    upper_text,
)
from pitwall.operators.interval_join import DEFAULT_BUCKET_SECONDS, interval_join, time_bucket, window_buckets
from pitwall.operators.nearest import nearest_by_join, nearest_by_sweep, nearest_in_time, neighbours
from pitwall.operators.sizing import stored
from pitwall.plans.marts import LAP_KEY, dim_sessions, moving_samples

TRACE_COLUMNS = ["session_id", "driver_number", "time", "x", "y", "speed", "rpm", "gear", "throttle", "brake"]
METRICS = {"SPEED": "speed", "THROTTLE": "throttle", "GEAR": "gear", "BRAKE": "brake"}
PROGRESS_PROBES = (0.0, 0.25, 0.5, 0.75, 1.0)
#: Seconds of a trace that a task orders at a time.
SLICE_SECONDS = 10
#: Share of a lap within which samples of a session's traces are ordered.
PROGRESS_RANGE = 0.01


# ----------------------------------------------------------------------------- lookups

def list_sessions(sessions: DataFrame, year: int = 2025, session_name: str = "QUALIFYING") -> DataFrame:
    """Session rows of a year whose upper-cased name equals ``session_name`` exactly (the name,
    not the type), with their circuit, ordered by session id. Reloads repeat."""
    dim = dim_sessions(sessions)
    return (dim.filter((F.col("session_name") == F.lit(session_name)) & (F.col("year") == F.lit(year)))
            .select("session_id", "circuit_name").orderBy(F.asc_nulls_last("session_id")))


def session_labels(sessions: DataFrame) -> DataFrame:
    """One circuit label per session: the greatest upper-cased circuit name, NULLs ignored."""
    return sessions.groupBy(F.col("session_key").alias("session_id")).agg(
        F.max(upper_text("circuit_short_name")).alias("circuit_name"))


def distinct_session_drivers(laps: DataFrame) -> DataFrame:
    """Distinct (session, driver) pairs that have at least one lap row."""
    return laps.select(F.col("session_key").alias("session_id"), "driver_number").distinct()


# ----------------------------------------------------------------------------- fastest lap

def fastest_lap_window(fastest: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """Start and end of every fastest lap: end = start + duration, exact to the microsecond
    (or with the duration rounded to whole seconds). NULL duration gives NULL end."""
    w = fastest.select("session_id", "driver_number", "time_start", "lap_duration").distinct()
    return w.select("session_id", "driver_number", "time_start",
                    add_seconds("time_start", "lap_duration", whole_seconds).alias("time_end"))


def lap_window_lookup(windows: DataFrame, session_id: int, driver_number: int):
    """(time_start, time_end) of one driver's fastest lap, for an interactive point lookup.

    Reads at most one row. Raises ``ValueError`` when the driver has no fastest lap in the
    session (for instance when the best lap opens or closes its stint)."""
    row = (windows.filter((F.col("session_id") == F.lit(session_id)) & (F.col("driver_number") == F.lit(driver_number)))
           .select("time_start", "time_end").limit(1).collect())
    if not row:
        raise ValueError(f"no fastest lap for session {session_id}, driver {driver_number}")
    return row[0]["time_start"], row[0]["time_end"]


def samples_in_windows(car: DataFrame, location: DataFrame, windows: DataFrame,
                       window_cols: Sequence[str] = (), sparse_windows: bool = True) -> DataFrame:
    """Telemetry fact rows (moving car samples matched to positions at the same time and
    driver) that fall inside a window of the same session and driver, both ends inclusive.

    ``windows`` has session_id, driver_number, time_start, time_end and ``window_cols``.
    Car samples are cut to the windows first (a bucketed interval join), so only the
    samples of interest reach the exact-time join with the position feed; the result equals
    joining the whole fact to the windows. With ``sparse_windows`` (windows cover a small
    share of the feed, e.g. one lap per driver) the position feed is also cut to the
    windows' (driver, time bucket) set before it is shuffled; the set has one row per
    bucket of a window and is broadcast while their table is small."""
    cars = moving_samples(car).withColumnRenamed("n_gear", "gear")
    win = windows.select("session_id", "driver_number", F.col("time_start").alias("_ws"),
                         F.col("time_end").alias("_we"), *window_cols)
    loc = location.select("driver_number", F.col("date").alias("time"), "x", "y")
    keys = ["session_id", "driver_number"]
    if not sparse_windows:
        cut = interval_join(cars, win, keys, "time", "_ws", "_we")
    else:
        # The bucketed windows are stored once: while they are small, both feeds are cut by a
        # broadcast of them and neither is shuffled.
        buckets = stored(
            window_buckets(win.filter(F.col("_ws").isNotNull() & F.col("_we").isNotNull()), "_ws", "_we"))
        keep = buckets.select("driver_number", "_bucket").distinct()
        cut = interval_join(cars, buckets, keys, "time", "_ws", "_we",
                            bucketed=True)
        loc = (loc.withColumn("_bucket", time_bucket(F.col("time"), DEFAULT_BUCKET_SECONDS))
               .join(keep, ["driver_number", "_bucket"], "left_semi")
               .drop("_bucket"))
    return cut.join(loc, ["driver_number", "time"], "inner").select(
        "session_id", "driver_number", *window_cols, "time", "x", "y", "speed", "rpm", "gear", "throttle", "brake")


def fastest_lap_telemetry(fastest: DataFrame, car: DataFrame, location: DataFrame,
                          whole_seconds: bool = False) -> DataFrame:
    """Telemetry fact samples recorded during each driver's fastest lap (window ends inclusive)."""
    windows = fastest_lap_window(fastest, whole_seconds).filter(F.col("time_end").isNotNull())
    return samples_in_windows(car, location, windows, sparse_windows=True).select(*TRACE_COLUMNS)


def lap_window_join(laps: DataFrame, car: DataFrame, location: DataFrame) -> DataFrame:
    """Telemetry fact samples assigned to every timed lap whose window holds them; a sample on
    a shared boundary belongs to both laps."""
    windows = (laps.filter(F.col("date_start").isNotNull() & F.col("lap_duration").isNotNull())
               .select(F.col("session_key").alias("session_id"), "driver_number", "lap_number", "date_start",
                       "lap_duration").distinct()
               .select("session_id", "driver_number", "lap_number", F.col("date_start").alias("time_start"),
                       add_seconds("date_start", "lap_duration").alias("time_end")))
    # Lap windows tile the feed, so cutting the position feed to them first would save nothing.
    return samples_in_windows(car, location, windows, ["lap_number"], sparse_windows=False)


def fastest_lap_metadata(fastest: DataFrame) -> DataFrame:
    """Summary of each fastest lap: start as ``yyyy-MM-dd HH:mm:ss.SSS`` and its time of day,
    lap and sector durations, compound and tyre age; copies count once."""
    return fastest.select(
        "session_id", "driver_number", format_millis("time_start").alias("time_start"),
        time_of_day_millis("time_start").alias("time_of_day"), "lap_duration", "duration_sector_1",
        "duration_sector_2", "duration_sector_3", "compound", "tyre_age",
    ).distinct()


# ----------------------------------------------------------------------------- traces

def lap_progress(trace: DataFrame) -> DataFrame:
    """Sample index, step distance, cumulative distance and share of lap completed for every
    sample of every trace.

    Samples are ordered by time, then x, y and the channels (NULL last). A step is the planar
    distance to the previous sample, 0 for the first sample and where a coordinate of either
    sample is NULL. Progress is cumulative over total distance, NULL for a zero-length trace.

    Exact copies of a sample (reloads) are collapsed into one row with a multiplicity, combined
    map-side. Copies take consecutive indices afterwards: the first keeps the step from the
    previous sample, the others have step 0 and the same cumulative distance.

    A trace is ordered in slices of ``SLICE_SECONDS``. Each slice's number of samples, distance and
    end points make one summary row; running totals over those give what precedes each slice,
    so that no task orders a whole trace."""
    cols = ["time", "x", "y", "speed", "rpm", "gear", "throttle", "brake"]
    part = [*LAP_KEY, "_slice"]
    # Samples without a time come last.
    slices = F.coalesce(time_bucket(F.col("time"), SLICE_SECONDS), F.lit(2**62))
    distinct = trace.groupBy(*LAP_KEY, *cols).agg(F.count("*").alias("_copies")).withColumn("_slice", slices)
    w = Window.partitionBy(*part).orderBy(*[F.asc_nulls_last(c) for c in cols])
    sliced = stored(distinct
                    .withColumn("_idx", F.sum("_copies").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_copies"))
                    .withColumn("_step", segment_distance(F.col("x") - F.lag("x").over(w), F.col("y") - F.lag("y").over(w)))
                    .withColumn("_dist", F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    point = F.struct("x", "y")
    ends = sliced.groupBy(*part).agg(
        F.sum("_copies").alias("_n"), F.max("_dist").alias("_length"),
        F.min_by(point, "_idx").alias("_first"), F.max_by(point, "_idx").alias("_last"))
    order = Window.partitionBy(*LAP_KEY).orderBy("_slice")
    before, last = order.rowsBetween(Window.unboundedPreceding, -1), F.lag("_last").over(order)
    following = F.lead("_first").over(order)
    # What leads from a slice into the next one counts towards the next one's start.
    onward = F.col("_length") + segment_distance(following["x"] - F.col("_last.x"), following["y"] - F.col("_last.y"))
    ends = (ends.withColumn("_entry", segment_distance(F.col("_first.x") - last["x"], F.col("_first.y") - last["y"]))
            .withColumn("_onward", onward)
            .withColumn("_n_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .withColumn("_before", F.coalesce(F.sum("_onward").over(before), F.lit(0.0)))
            .withColumn("_total", F.max(F.col("_before") + F.col("_length")).over(Window.partitionBy(*LAP_KEY)))
            .select(*part, "_entry", "_n_before", "_before", "_total"))

    rows = sliced.join(ends, part).withColumn("cum_dist", F.col("_before") + F.col("_dist")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
    step = F.when(F.col("_idx") == 0, F.col("_entry")).otherwise(F.col("_step"))
    return rows.select(
        "session_id", "driver_number", (F.col("_n_before") + F.col("_idx") + F.col("_copy")).alias("sample_idx"), "time", "x", "y",
        "speed", "rpm", "gear", "throttle", "brake", F.when(F.col("_copy") == 0, step).otherwise(F.lit(0.0)).alias("seg_dist"),
        "cum_dist", F.try_divide("cum_dist", "_total").alias("progress"))


def sector_boundaries(progress: DataFrame, fastest: DataFrame) -> DataFrame:
    """Sample positions where sectors 2 and 3 begin on each trace that has a fastest lap.

    The lap start is cut to milliseconds; the boundaries are start + sector 1 and start +
    sector 1 + sector 2 (fractions kept). Each picks the sample nearest in time in either
    direction, the later one on a tie. A NULL sector duration gives NULL boundaries from it on."""
    lap = fastest.select(
        "session_id", "driver_number", truncate_millis("time_start").alias("_start"),
        "duration_sector_1", "duration_sector_2").distinct()
    targets = lap.select(
        *LAP_KEY,
        F.explode(F.array(
            F.struct(F.lit(1).alias("boundary"), add_seconds("_start", "duration_sector_1").alias("target")),
            F.struct(F.lit(2).alias("boundary"),
                     add_seconds("_start", F.col("duration_sector_1") + F.col("duration_sector_2")).alias("target")),
        )).alias("_p")).select(*LAP_KEY, "_p.boundary", "_p.target").filter(F.col("target").isNotNull())
    # Among samples sharing a time only the highest index can win a boundary, so each trace
    # offers one candidate per distinct time (an aggregate combined map-side).
    samples = progress.groupBy(*LAP_KEY, "time").agg(F.max("sample_idx").alias("sample_idx"))
    nearest = nearest_by_join(
        targets, samples, LAP_KEY, ["boundary"],
        F.abs(F.timestamp_diff("MICROSECOND", F.col("target"), F.col("time"))),
        # The later sample wins a tie: order by negated time and index.
        [-epoch_micros("time"), -F.col("sample_idx")], ["sample_idx"])
    pivot = nearest.groupBy(*LAP_KEY).agg(
        F.max(F.when(F.col("boundary") == 1, F.col("sample_idx"))).alias("i1"),
        F.max(F.when(F.col("boundary") == 2, F.col("sample_idx"))).alias("i2"))
    traces = progress.select(*LAP_KEY).distinct().join(lap.select(*LAP_KEY).distinct(), LAP_KEY, "inner")
    return traces.join(pivot, LAP_KEY, "left").select(*LAP_KEY, "i1", "i2")


def _sector(idx, i1, i2):
    return (F.when(i1.isNull() | i2.isNull(), F.lit(None))
            .when(idx < i1, F.lit(1)).when(idx < i2, F.lit(2)).otherwise(F.lit(3))).cast("long")


def sector_segments(progress: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Sector label of every trace sample: 1 before i1, 2 from i1 to before i2, else 3; a
    boundary sample opens the next sector. NULL when a boundary is NULL or missing."""
    joined = progress.join(boundaries, LAP_KEY, "left")
    return joined.select(*LAP_KEY, "sample_idx", "x", "y",
                         _sector(F.col("sample_idx"), F.col("i1"), F.col("i2")).alias("sector"))


def session_report(progress: DataFrame, boundaries: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each fastest-lap trace with distance, progress and sector, next to the lap summary."""
    summary = metadata.select("session_id", "driver_number", "time_start", "lap_duration", "duration_sector_1",
                              "duration_sector_2", "duration_sector_3", "compound", "tyre_age").distinct()
    rows = progress.join(boundaries, LAP_KEY, "left").withColumn(
        "sector", _sector(F.col("sample_idx"), F.col("i1"), F.col("i2")))
    return rows.join(summary, LAP_KEY, "inner").select(
        "session_id", "driver_number", "sample_idx", "time", "x", "y", "speed", "rpm", "gear", "throttle", "brake",
        "seg_dist", "cum_dist", "progress", "sector", "time_start", "lap_duration", "duration_sector_1",
        "duration_sector_2", "duration_sector_3", "compound", "tyre_age")


def _long_metrics(progress: DataFrame, axis: str) -> DataFrame:
    wide = progress.select(*LAP_KEY, "sample_idx", axis,
                           *[F.col(c).cast("long").alias(name) for name, c in METRICS.items()])
    return wide.unpivot([*LAP_KEY, "sample_idx", axis], list(METRICS), "metric", "value")


def driver_comparison(progress: DataFrame) -> DataFrame:
    """(progress, value) rows of speed, throttle, gear and brake for every trace sample, NULL
    values kept; each driver keeps its own samples."""
    return _long_metrics(progress, "progress")


def metric_time_series(progress: DataFrame) -> DataFrame:
    """(time, value) rows of speed, throttle, gear and brake for every trace sample."""
    return _long_metrics(progress, "time")


def row_at_progress(progress: DataFrame, probes: Sequence[float] = PROGRESS_PROBES) -> DataFrame:
    """For each probe share of the lap on each trace, the sample with the nearest progress,
    the lowest index on a tie. Samples with NULL progress never match."""
    p = progress.select(*LAP_KEY).distinct().withColumn(
        "probe", F.explode(F.array(*[F.lit(float(v)) for v in probes])))
    # Among samples of equal progress only the lowest index can win, so each trace offers one
    # candidate per distinct progress value (an aggregate combined map-side).
    rows = (progress.filter(F.col("progress").isNotNull()).groupBy(*LAP_KEY, "progress")
            .agg(F.min_by(F.struct("sample_idx", "x", "y"), F.col("sample_idx")).alias("_s"))
            .select(*LAP_KEY, "_s.sample_idx", "progress", "_s.x", "_s.y"))
    return nearest_by_join(p, rows, LAP_KEY, ["probe"], F.abs(F.col("progress") - F.col("probe")),
                           [F.col("sample_idx")], ["sample_idx", "progress", "x", "y"])


def track_position(progress: DataFrame, ref_driver: int = 81) -> DataFrame:
    """For every trace sample, the sample of the reference driver's trace in the same session
    at the nearest share of the lap (lowest index on a tie), with its position."""
    # The sweep orders distinct progress values only: among reference samples of equal
    # progress only the lowest index can win, and probes of equal progress share an answer.
    # Both reductions are aggregates combined map-side, so repeated values never pile up in
    # the per-session pass.
    probes = progress.filter(F.col("progress").isNotNull()).select("session_id", "driver_number", "sample_idx",
                                                                   "progress")
    values = probes.select("session_id", "progress").distinct()
    refs = (progress.filter((F.col("driver_number") == F.lit(ref_driver)) & F.col("progress").isNotNull())
            .groupBy("session_id", "progress")
            .agg(F.min_by(F.struct(F.col("sample_idx").alias("ref_sample_idx"), F.col("x").alias("ref_x"),
                                   F.col("y").alias("ref_y")), F.col("sample_idx")).alias("_r"))
            .select("session_id", "progress", "_r.ref_sample_idx", "_r.ref_x", "_r.ref_y"))
    nearest = nearest_by_sweep(values, refs, ["session_id"], "progress", "ref_sample_idx", ["ref_x", "ref_y"], PROGRESS_RANGE)
    out = probes.join(nearest, ["session_id", "progress"], "inner")
    return out.select("session_id", "driver_number", "sample_idx", "ref_sample_idx", "ref_x", "ref_y")


def lap_time_delta(progress: DataFrame, ref_driver: int = 81) -> DataFrame:
    """Seconds gained (below 0) or lost against the reference driver at every point of each trace.

    At a sample's share of the lap, the reference driver's time since the start of their own trace is
    that of their sample with exactly this share (the first of several), or lies on the line between
    their last sample before and their first one after it. Sessions without a reference trace
    and samples without progress give no rows."""
    starts = progress.groupBy(*LAP_KEY).agg(F.min("time").alias("_start"))
    timed = progress.filter(F.col("progress").isNotNull()).join(starts, LAP_KEY).select(
        *LAP_KEY, "sample_idx", "progress", (F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("time")) / 1_000_000).alias("elapsed"))
    refs = timed.filter(F.col("driver_number") == F.lit(ref_driver)).groupBy("session_id", "progress").agg(
        F.min_by("elapsed", "sample_idx").alias("first"), F.max_by("elapsed", "sample_idx").alias("last"))
    found = neighbours(timed.select("session_id", "progress").distinct(), refs, ["session_id"], "progress", ["first", "last"], PROGRESS_RANGE)
    below, above = F.col("_below"), F.col("_above")
    share = (F.col("progress") - below["v"]) / (above["v"] - below["v"])
    at = F.when(below["v"] == F.col("progress"), below["r"]["first"]).otherwise(
        below["r"]["last"] + (above["r"]["first"] - below["r"]["last"]) * share)
    found = found.select("session_id", "progress", at.alias("ref_elapsed")).filter(F.col("ref_elapsed").isNotNull())
    return timed.join(found, ["session_id", "progress"]).select(
        *LAP_KEY, "sample_idx", "progress", "elapsed", "ref_elapsed", (F.col("elapsed") - F.col("ref_elapsed")).alias("delta"))


def nearest_by_time(laps: DataFrame, location: DataFrame) -> DataFrame:
    """For each lap start, the position sample of the same session and driver nearest in time
    in either direction (the later on a tie; among rows at that time the smallest x, then y,
    NULL last), with the signed gap in microseconds."""
    probes = (laps.filter(F.col("date_start").isNotNull())
              .select(F.col("session_key").alias("session_id"), "driver_number", "lap_number",
                      F.col("date_start").alias("probe_time")).distinct())
    loc = location.select(F.col("session_key").alias("session_id"), "driver_number",
                          F.col("date").alias("sample_time"), "x", "y")
    chosen = stored(nearest_in_time(probes, loc, LAP_KEY, "probe_time", "sample_time"))
    at_time = chosen.join(loc, [*LAP_KEY, "sample_time"], "inner")
    key = ["session_id", "driver_number", "lap_number", "probe_time"]
    best = at_time.groupBy(*key, "sample_time").agg(
        F.min_by(F.struct("x", "y"), F.struct(F.col("x").isNull(), F.col("x"), F.col("y").isNull(),
                                              F.col("y"))).alias("_p"))
    return best.select(*key, "sample_time",
                       F.timestamp_diff("MICROSECOND", F.col("probe_time"), F.col("sample_time")).alias("gap_us"),
                       F.col("_p.x").alias("x"), F.col("_p.y").alias("y"))
