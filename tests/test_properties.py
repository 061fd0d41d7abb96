"""Laws of the lap analysis on the sf0.01 tables, and invariance under repartitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.plans import laps, marts
from pitwall.sources.tables import RawTables
from tests.oracle import normalize


def _progress(spark, base):
    raw = RawTables(spark, base)
    fastest = marts.fastest_lap(raw.laps, raw.sessions, raw.stints)
    progress = laps.lap_progress(laps.fastest_lap_telemetry(fastest, raw.car, raw.location))
    return raw, fastest, progress


def test_progress_never_decreases_and_ends_at_one(spark, sf001):
    _, _, progress = _progress(spark, sf001)
    w = Window.partitionBy("session_id", "driver_number").orderBy("sample_idx")
    checked = progress.withColumn("_prev", F.lag("progress").over(w))
    assert checked.filter(F.col("progress") < F.col("_prev")).count() == 0
    last = progress.groupBy("session_id", "driver_number").agg(F.max_by("progress", "sample_idx").alias("p"))
    assert {r.p for r in last.collect()} <= {1.0, None}
    # Indices run 0..n-1 with no gap within each trace.
    spans = progress.groupBy("session_id", "driver_number").agg(
        F.count("*").alias("n"), F.min("sample_idx").alias("lo"), F.max("sample_idx").alias("hi"),
        F.count_distinct("sample_idx").alias("d")).collect()
    assert all(r.lo == 0 and r.hi == r.n - 1 and r.d == r.n for r in spans)


def test_sectors_cover_each_trace_once_and_never_decrease(spark, sf001):
    _, fastest, progress = _progress(spark, sf001)
    seg = laps.sector_segments(progress, laps.sector_boundaries(progress, fastest))
    assert seg.count() == progress.count()
    w = Window.partitionBy("session_id", "driver_number").orderBy("sample_idx")
    back = seg.withColumn("_prev", F.lag("sector").over(w)).filter(F.col("sector") < F.col("_prev"))
    assert back.count() == 0


def test_repartitioned_inputs_give_the_same_results(spark, sf001):
    raw = RawTables(spark, sf001)
    shuffled = {name: raw[name].repartition(7, F.rand(seed=3)) for name in
                ("laps", "sessions", "stint", "car_telemetry", "car_location")}
    a = marts.fastest_lap(raw.laps, raw.sessions, raw.stints)
    b = marts.fastest_lap(shuffled["laps"], shuffled["sessions"], shuffled["stint"])
    assert normalize(tuple(r) for r in a.collect()) == normalize(tuple(r) for r in b.collect())
    pa = laps.lap_progress(laps.fastest_lap_telemetry(a, raw.car, raw.location))
    pb = laps.lap_progress(laps.fastest_lap_telemetry(b, shuffled["car_telemetry"], shuffled["car_location"]))
    assert normalize(tuple(r) for r in pa.collect()) == normalize(tuple(r) for r in pb.collect())
