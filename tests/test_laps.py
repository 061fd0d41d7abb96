"""Hand-made edge cases of the lap analysis."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pitwall.plans import laps, marts
from tests.helpers import T0, Tables, at, car, lap, loc, session, stint

TRACE_SCHEMA = ("session_id long, driver_number long, time timestamp_ntz, x double, y double, speed long, "
                "rpm long, gear long, throttle long, brake long")


def trace(spark, points, session_id=1, driver=4):
    rows = [(session_id, driver, at(i), None if x is None else float(x), None if y is None else float(y),
             100, 10000, 5, 50, 0) for i, (x, y) in enumerate(points)]
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def test_lap_window_keeps_fractional_seconds(spark):
    t = Tables(spark, sessions=[session(1)], laps=[lap(1, 4, 3, 75.6), lap(1, 4, 2, 90.0, start=-100)],
               stint=[stint(1, 4, 1, 1, 9)],
               car_telemetry=[car(1, 4, at(0)), car(1, 4, at(75.6)), car(1, 4, at(75.601))],
               car_location=[loc(1, 4, at(0), 0, 0), loc(1, 4, at(75.6), 1, 1), loc(1, 4, at(75.601), 2, 2)])
    fastest = marts.fastest_lap(t["laps"], t["sessions"], t["stint"])
    win = laps.fastest_lap_window(fastest).first()
    assert win.time_end == at(75.6)
    got = laps.fastest_lap_telemetry(fastest, t["car_telemetry"], t["car_location"]).count()
    assert got == 2
    rounded = laps.fastest_lap_telemetry(fastest, t["car_telemetry"], t["car_location"], whole_seconds=True)
    assert rounded.count() == 3


def test_point_lookup_of_a_lap_window(spark):
    import pytest

    t = Tables(spark, sessions=[session(1)], laps=[lap(1, 4, 3, 75.6), lap(1, 81, 5, 70.0)],
               stint=[stint(1, 4, 1, 1, 9), stint(1, 81, 1, 1, 5)])
    windows = laps.fastest_lap_window(marts.fastest_lap(t["laps"], t["sessions"], t["stint"]))
    assert laps.lap_window_lookup(windows, 1, 4) == (at(0), at(75.6))
    with pytest.raises(ValueError):
        laps.lap_window_lookup(windows, 1, 81)


def test_shared_boundary_sample_belongs_to_both_laps(spark):
    t = Tables(spark, laps=[lap(1, 4, 1, 10.0, start=0), lap(1, 4, 2, 10.0, start=10)],
               car_telemetry=[car(1, 4, at(10))], car_location=[loc(1, 4, at(10), 1, 1)])
    rows = laps.lap_window_join(t["laps"], t["car_telemetry"], t["car_location"]).collect()
    assert sorted(r.lap_number for r in rows) == [1, 2]


def test_windows_longer_than_a_bucket(spark):
    # A 10-minute lap spans many time buckets; every sample inside is found exactly once.
    samples = [at(s) for s in range(0, 700, 7)]
    t = Tables(spark, laps=[lap(1, 4, 1, 600.0, start=0)],
               car_telemetry=[car(1, 4, s) for s in samples],
               car_location=[loc(1, 4, s, 1, 1) for s in samples])
    got = laps.lap_window_join(t["laps"], t["car_telemetry"], t["car_location"]).count()
    assert got == len([s for s in range(0, 700, 7) if s <= 600])


def test_distance_and_progress(spark):
    p = laps.lap_progress(trace(spark, [(0, 0), (3, 4), (3, 4), (6, 8)])).orderBy("sample_idx").collect()
    assert [r.seg_dist for r in p] == [0.0, 5.0, 0.0, 5.0]
    assert [r.progress for r in p] == [0.0, 0.5, 0.5, 1.0]
    assert [r.sample_idx for r in p] == [0, 1, 2, 3]


def test_exact_copies_take_consecutive_indices(spark):
    rows = [(1, 4, at(t), float(x), float(y), 100, 10000, 5, 50, 0) for t, x, y in
            [(0, 0, 0), (1, 3, 4), (1, 3, 4), (1, 3, 4), (2, 6, 8)]]
    p = laps.lap_progress(spark.createDataFrame(rows, TRACE_SCHEMA)).orderBy("sample_idx").collect()
    assert [r.sample_idx for r in p] == [0, 1, 2, 3, 4]
    assert [r.seg_dist for r in p] == [0.0, 5.0, 0.0, 0.0, 5.0]
    assert [r.progress for r in p] == [0.0, 0.5, 0.5, 0.5, 1.0]


def test_missing_coordinate_zeroes_two_steps(spark):
    p = laps.lap_progress(trace(spark, [(0, 0), (None, 4), (6, 8), (9, 12)])).orderBy("sample_idx").collect()
    assert [r.seg_dist for r in p] == [0.0, 0.0, 0.0, 5.0]


def test_zero_length_trace_has_null_progress(spark):
    p = laps.lap_progress(trace(spark, [(5, 5)])).collect()
    assert [(r.cum_dist, r.progress) for r in p] == [(0.0, None)]


def test_progress_ties_go_to_the_earliest_sample(spark):
    p = laps.lap_progress(trace(spark, [(0, 0), (3, 4), (3, 4), (6, 8)]))
    rows = {r.probe: r.sample_idx for r in laps.row_at_progress(p, [0.5, 0.25]).collect()}
    assert rows == {0.5: 1, 0.25: 0}


def test_sector_boundaries_ties_go_to_the_later_sample(spark):
    p = laps.lap_progress(trace(spark, [(i, 0) for i in range(5)]))
    fastest = spark.createDataFrame(
        [(1, 4, T0, 1.5, 1.5)],
        "session_id long, driver_number long, time_start timestamp_ntz, duration_sector_1 double, "
        "duration_sector_2 double")
    b = laps.sector_boundaries(p, fastest).first()
    assert (b.i1, b.i2) == (2, 3)
    seg = laps.sector_segments(p, laps.sector_boundaries(p, fastest)).orderBy("sample_idx").collect()
    assert [r.sector for r in seg] == [1, 1, 2, 3, 3]


def test_null_sector_duration_gives_null_sectors(spark):
    p = laps.lap_progress(trace(spark, [(i, 0) for i in range(5)]))
    fastest = spark.createDataFrame(
        [(1, 4, T0, 1.5, None)],
        "session_id long, driver_number long, time_start timestamp_ntz, duration_sector_1 double, "
        "duration_sector_2 double")
    b = laps.sector_boundaries(p, fastest).first()
    assert (b.i1, b.i2) == (2, None)
    assert {r.sector for r in laps.sector_segments(p, laps.sector_boundaries(p, fastest)).collect()} == {None}


def test_lap_start_is_cut_to_milliseconds_for_sectors(spark):
    # Start at +0.0009 s is cut to +0 s, so the boundary at 1.5 s ties between samples 1 and 2.
    p = laps.lap_progress(trace(spark, [(i, 0) for i in range(5)]))
    fastest = spark.createDataFrame(
        [(1, 4, T0 + dt.timedelta(microseconds=900), 1.5, 1.0)],
        "session_id long, driver_number long, time_start timestamp_ntz, duration_sector_1 double, "
        "duration_sector_2 double")
    assert laps.sector_boundaries(p, fastest).first().i1 == 2


def test_metadata_formats_and_time_of_day(spark):
    fastest = spark.createDataFrame(
        [(1, 4, dt.datetime(2025, 3, 21, 14, 5, 7, 123999), 80.0, 1.0, 2.0, 3.0, "SOFT", 2)] * 2,
        "session_id long, driver_number long, time_start timestamp_ntz, lap_duration double, "
        "duration_sector_1 double, duration_sector_2 double, duration_sector_3 double, compound string, "
        "tyre_age long")
    rows = laps.fastest_lap_metadata(fastest).collect()
    assert [(r.time_start, r.time_of_day) for r in rows] == [("2025-03-21 14:05:07.123", "14:05:07.123")]


def test_track_position_maps_the_reference_driver_onto_itself(spark):
    a = trace(spark, [(0, 0), (3, 4), (3, 4), (6, 8)], driver=81)
    b = trace(spark, [(0, 0), (1, 0), (2, 0), (10, 0)], driver=4)
    p = laps.lap_progress(a.unionByName(b))
    got = {(r.driver_number, r.sample_idx): r.ref_sample_idx for r in laps.track_position(p).collect()}
    assert got[(81, 0)] == 0 and got[(81, 1)] == 1 and got[(81, 2)] == 1 and got[(81, 3)] == 3
    # Driver 4 at progress 0.1 and 0.2 is nearest to the reference's 0.0 (gap 0.1 vs 0.4).
    assert got[(4, 1)] == 0 and got[(4, 2)] == 0 and got[(4, 3)] == 3


def test_comparison_series_keep_nulls(spark):
    rows = [(1, 4, at(0), 0.0, 0.0, None, 1, 2, 3, 4)]
    p = laps.lap_progress(spark.createDataFrame(rows, TRACE_SCHEMA))
    long = laps.driver_comparison(p).collect()
    assert sorted((r.metric, r.value) for r in long) == [("BRAKE", 4), ("GEAR", 2), ("SPEED", None),
                                                         ("THROTTLE", 3)]
    assert laps.metric_time_series(p).filter(F.col("time") == at(0)).count() == 4


def test_list_sessions_matches_the_name_exactly(spark):
    t = Tables(spark, sessions=[session(1, "Qualifying", "Qualifying"), session(2, "Qualifying", "Sprint Qualifying"),
                                session(3, "Qualifying", "qualifying"), session(4, "Qualifying", "Qualifying ",
                                                                                 circuit_short_name=None),
                                session(5, "Qualifying", "Qualifying", year=2024)])
    assert [r.session_id for r in laps.list_sessions(t["sessions"]).collect()] == [1, 3]


def test_session_labels_take_the_greatest_name(spark):
    t = Tables(spark, sessions=[session(1, circuit_short_name="b"), session(1, circuit_short_name="a"),
                                session(2, circuit_short_name=None)])
    got = {r.session_id: r.circuit_name for r in laps.session_labels(t["sessions"]).collect()}
    assert got == {1: "B", 2: None}


def test_nearest_lap_start_sample(spark):
    t = Tables(spark, laps=[lap(1, 4, 1, 10.0, start=10), lap(1, 4, 2, 10.0, start=500), lap(1, 81, 1, 1.0)],
               car_location=[loc(1, 4, at(9), 5, 5), loc(1, 4, at(11), 7, None), loc(1, 4, at(11), 7, 1),
                             loc(2, 4, at(10), 9, 9), loc(1, 4, at(300), 1, 1)])
    got = {r.lap_number: (r.sample_time, r.gap_us, r.x, r.y) for r in laps.nearest_by_time(t["laps"], t["car_location"]).collect()}
    # Lap 1: +9 s and +11 s tie; the later wins, smallest x then y (NULL last) among its rows.
    # Lap 2 is far from everything; the nearest is +300 s. Driver 81 has no samples: no row.
    assert got == {1: (at(11), 1_000_000, 7.0, 1.0), 2: (at(300), -200_000_000, 1.0, 1.0)}


def plain_progress(points):
    """(sample_idx, seg_dist, cum_dist, progress) of one trace of (seconds, x, y), step by step."""
    rows, total, before = [], 0.0, None
    for i, (_, x, y) in enumerate(sorted(points, key=lambda p: (p[0], *((c is None, c or 0) for c in p[1:])))):
        step = 0.0 if before is None or None in (x, y, *before) else math.hypot(x - before[0], y - before[1])
        total, before = total + step, (x, y)
        rows.append((i, step, total))
    return [(i, step, dist, dist / total if total else None) for i, step, dist in rows]


def test_a_dense_trace_equals_a_plain_calculation(spark):
    rng = random.Random(3)
    points = [(rng.randrange(0, 90_000) / 1000, rng.choice([None, *range(9)]), rng.randrange(9)) for _ in range(3000)]
    points += [(t + 200.0, 4, 4) for t in range(30)] + points[:50]  # a stop, and a part loaded twice
    rows = [(1, 4, at(t), None if x is None else float(x), float(y), 100, 10000, 5, 50, 0) for t, x, y in points]
    got = laps.lap_progress(spark.createDataFrame(rows, TRACE_SCHEMA)).orderBy("sample_idx").collect()
    expected = plain_progress(points)
    assert [r.sample_idx for r in got] == [e[0] for e in expected]
    for r, (_, step, dist, progress) in zip(got, expected, strict=True):
        assert (r.seg_dist, r.cum_dist, r.progress) == pytest.approx((step, dist, progress))
    assert got[-1].progress == 1.0
    # Samples at a standstill have exactly equal progress, whatever slice they lie in.
    assert all(a.progress == b.progress for a, b in zip(got, got[1:], strict=False) if b.seg_dist == 0)


def test_no_task_orders_a_whole_trace(spark):
    wide = laps.lap_progress(trace(spark, [(i, 0) for i in range(100)]))
    sweep = laps.track_position(wide.withColumn("driver_number", F.lit(81)))
    for frame in (wide, sweep):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        # Windows over whole traces or sessions see the summaries of slices and ranges only.
        assert all("_slice" in line or "_range" in line or "_total" in line for line in plan.splitlines() if " Window [" in f" {line.strip(' :+-')}")


def test_time_lost_against_a_reference_lap(spark):
    schema = "session_id long, driver_number long, sample_idx long, time timestamp_ntz, progress double"
    rows = [(1, 81, 0, at(0), 0.0), (1, 81, 1, at(10), 0.5), (1, 81, 2, at(14), 0.5), (1, 81, 3, at(20), 1.0),
            (1, 4, 0, at(100), 0.0), (1, 4, 1, at(106), 0.25), (1, 4, 2, at(111), 0.5), (1, 4, 3, at(118), 0.75), (1, 4, 4, at(121), 1.0),
            (1, 5, 0, at(0), None), (2, 4, 0, at(0), 0.0)]
    got = {(r.driver_number, r.sample_idx): (r.elapsed, r.ref_elapsed, r.delta)
           for r in laps.lap_time_delta(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(81, 0): (0, 0, 0), (81, 1): (10, 10, 0), (81, 2): (14, 10, 4), (81, 3): (20, 20, 0), (4, 0): (0, 0, 0),
                   (4, 1): (6, 5, 1), (4, 2): (11, 10, 1), (4, 3): (18, 17, 1), (4, 4): (21, 20, 1)}
