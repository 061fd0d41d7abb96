"""Hand-made edge cases of the marts and their building blocks."""

from pyspark.sql import functions as F

from pitwall.plans import marts
from tests.helpers import Tables, at, car, lap, loc, session, stint


def test_null_and_tied_laps_pick_the_lower_lap_number(spark):
    t = Tables(spark, sessions=[session(1)],
               laps=[lap(1, 4, 2, None), lap(1, 4, 3, 80.5), lap(1, 4, 4, 80.5)],
               stint=[stint(1, 4, 1, 1, 6, age=2)])
    rows = marts.fastest_lap(t["laps"], t["sessions"], t["stint"]).collect()
    assert [(r.lap_number, r.tyre_age, r.rn, r.session_type) for r in rows] == [(3, 4, 1, "PRACTICE")]


def test_all_null_durations_still_rank_first(spark):
    t = Tables(spark, sessions=[session(1)], laps=[lap(1, 4, 3, None), lap(1, 4, 2, None)],
               stint=[stint(1, 4, 1, 1, 9)])
    rows = marts.fastest_lap(t["laps"], t["sessions"], t["stint"]).collect()
    assert [(r.lap_number, r.lap_duration) for r in rows] == [(2, None)]
    ranked = marts.rank_laps(t["laps"], t["sessions"]).orderBy("rn").collect()
    assert [(r.lap_number, r.rn) for r in ranked] == [(2, 1), (3, 2)]


def test_copies_of_a_lap_take_consecutive_ranks(spark):
    t = Tables(spark, sessions=[session(1)],
               laps=[lap(1, 4, 2, 80.0), lap(1, 4, 2, 80.0), lap(1, 4, 2, 80.0), lap(1, 4, 3, 79.0)])
    ranked = sorted((r.rn, r.lap_number) for r in marts.rank_laps(t["laps"], t["sessions"]).collect())
    assert ranked == [(1, 3), (2, 2), (3, 2), (4, 2)]


def test_best_lap_on_a_stint_edge_drops_the_driver(spark):
    t = Tables(spark, sessions=[session(1)], laps=[lap(1, 4, 5, 70.0), lap(1, 4, 7, 71.0)],
               stint=[stint(1, 4, 1, 1, 5), stint(1, 4, 2, 6, 10)])
    assert marts.fastest_lap(t["laps"], t["sessions"], t["stint"]).count() == 0
    inclusive = marts.fastest_lap(t["laps"], t["sessions"], t["stint"], inclusive=True).collect()
    assert [(r.lap_number, r.tyre_age) for r in inclusive] == [(5, 4)]
    # The strict join still attaches lap 7, which lies inside the second stint.
    joined = marts.lap_stint_join(t["laps"], t["stint"]).collect()
    assert [(r.lap_number, r.stint_number, r.tyre_age) for r in joined] == [(7, 2, 1)]


def test_timed_session_types(spark):
    types = ["Practice", "Qualifying", "Race", "Sprint", "Sprint Qualifying", "Sprint Shootout", None,
             " practice "]
    t = Tables(spark, sessions=[session(i, type_) for i, type_ in enumerate(types)])
    got = sorted(r.session_type for r in marts.timed_sessions(t["sessions"]).collect())
    assert got == [" PRACTICE ", "PRACTICE", "QUALIFYING", "SPRINT QUALIFYING"]


def test_reloaded_session_doubles_laps_but_keeps_one_fastest(spark):
    t = Tables(spark, sessions=[session(1), session(1, time_loaded=at(2 * 86400))],
               laps=[lap(1, 4, 2, 80.0), lap(1, 4, 3, 79.0)], stint=[stint(1, 4, 1, 1, 9)])
    assert marts.laps_with_session(t["laps"], t["sessions"]).count() == 4
    assert marts.fastest_lap(t["laps"], t["sessions"], t["stint"]).count() == 1


def test_exact_time_join_and_cross_session_match(spark):
    t = Tables(spark,
               car_telemetry=[car(1, 4, at(0)), car(1, 4, at(1)), car(1, 4, at(2), speed=0),
                              car(1, 4, at(3), speed=None)],
               car_location=[loc(1, 4, at(0.001), 1.0, 1.0), loc(2, 4, at(1), 2.0, 2.0), loc(1, 4, at(2), 3.0, 3.0),
                             loc(1, 4, at(3), 4.0, 4.0)])
    fact = marts.telemetry_fact(t["car_telemetry"], t["car_location"]).collect()
    # Only the sample at +1 s matches: +0 s has no position at exactly that time, +2 s stands
    # still and +3 s has no speed. Its position was filed under session 2.
    assert [(r.session_id, r.x) for r in fact] == [(1, 2.0)]


def test_reloads_multiply_fact_rows(spark):
    t = Tables(spark,
               car_telemetry=[car(1, 4, at(0)), car(1, 4, at(0), time_loaded=at(99999))],
               car_location=[loc(1, 4, at(0), 1.0, 1.0), loc(1, 4, at(0), 1.0, 1.0, time_loaded=at(99999))])
    assert marts.telemetry_fact(t["car_telemetry"], t["car_location"], [4]).count() == 4
    assert marts.telemetry_fact(t["car_telemetry"], t["car_location"], [81]).count() == 0


def test_latest_load_keeps_only_the_newest_load_once(spark):
    t = Tables(spark, car_telemetry=[car(1, 4, at(0)), car(1, 4, at(0), time_loaded=at(99999)),
                                     car(1, 4, at(0), time_loaded=at(99999)), car(1, 81, at(0))])
    rows = marts.latest_load_samples(t["car_telemetry"]).collect()
    assert sorted((r.driver_number, r.time_loaded) for r in rows) == [(4, at(99999)), (81, at(86400))]


def test_repeats_are_dropped_in_as_many_tasks_as_the_feed_has_rows_for(spark, monkeypatch):
    monkeypatch.setattr(marts, "SAMPLES_PER_TASK", 10, raising=False)
    samples = [car(1, 4, at(i)) for i in range(200)]
    found = marts.latest_load_samples(Tables(spark, car_telemetry=samples * 2)["car_telemetry"])
    assert found.rdd.getNumPartitions() >= 40
    assert found.count() == 200


def test_dimension_keeps_repeats_and_surrogate_key_format(spark):
    t = Tables(spark, sessions=[session(7), session(7), session(7, time_loaded=None)])
    dim = marts.dim_sessions(t["sessions"]).collect()
    assert len(dim) == 3
    import hashlib
    expected = hashlib.md5(f"7-{at(86400):%Y-%m-%d %H:%M:%S}.000000".encode()).hexdigest()
    assert dim[0].session_sk == expected
    null_key = hashlib.md5(b"7-_dbt_utils_surrogate_key_null_").hexdigest()
    assert sorted(r.session_sk for r in dim)[0 if null_key < expected else 2] == null_key
    assert dim[0].circuit_name == "KESSEL BAY" and dim[0].city == "PORT KESSEL"


def test_upper_case_is_unicode_aware(spark):
    t = Tables(spark, sessions=[session(1, circuit_short_name="Circuit Île-Éclair")])
    assert marts.dim_sessions(t["sessions"]).select("circuit_name").first()[0] == "CIRCUIT ÎLE-ÉCLAIR"
    assert marts.dim_sessions(t["sessions"]).filter(F.col("session_id") == 1).count() == 1


def test_staging_jobs_leave_a_view(spark, odd_dir):
    from pitwall import jobs

    rows = jobs.stg_laps(spark, odd_dir)
    assert spark.catalog.tableExists("stg_laps")
    assert spark.table("stg_laps").exceptAll(rows).isEmpty() and spark.table("stg_laps").count() == rows.count()
