"""Every check passes on clean rows and reports corrupted ones; NULLs pass all but not_null."""

from pitwall.plans import quality
from tests.helpers import Tables, at, car, lap, loc, session, stint


def clean(spark, **over):
    tables = dict(
        sessions=[session(1, "Qualifying", "Qualifying")],
        drivers=[dict(session_key=1, meeting_key=1, driver_number=4, full_name="Ana SILVA", name_acronym="SIL",
                      team_name="Team", time_loaded=at(86400))],
        laps=[lap(1, 4, 2, 80.0)],
        stint=[stint(1, 4, 1, 1, 9)],
        session_result=[dict(session_key=1, meeting_key=1, driver_number=4, position=1, number_of_laps=10,
                             time_loaded=at(86400))],
        fp3_result=[dict(session_key=1, meeting_key=1, driver_number=4, position=2, number_of_laps=12)],
        car_telemetry=[car(1, 4, at(0)), car(1, 81, at(0))],
        car_location=[loc(1, 4, at(0), 1, 1), loc(1, 81, at(0), 1, 1)],
    )
    tables.update(over)
    return Tables(spark, **tables)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_tables_pass_every_check(spark):
    t = clean(spark)
    assert {r.failures for r in quality.check_not_null(t).collect()} == {0}
    assert quality.check_not_null(t).count() == 21
    assert {r.failures for r in quality.check_expression(t).collect()} == {0}
    assert quality.check_expression(t).count() == 10
    for check in (quality.check_unique, quality.check_unique_combination, quality.check_accepted_values,
                  quality.check_relationships, quality.check_laps_have_drivers, quality.check_locations_match):
        assert check(t).count() == 0, check.__name__


def test_not_null_counts_repeats(spark):
    t = clean(spark, laps=[lap(1, 4, 2, 80.0), lap(1, None, 3, 80.0), lap(1, None, 3, 80.0)])
    got = {(r.table_name, r.column_name): r.failures for r in quality.check_not_null(t).collect()}
    assert got[("lap_times", "driver_number")] == 2
    assert sum(got.values()) == 2


def test_unique_reports_repeated_keys_only(spark):
    t = clean(spark, sessions=[session(1), session(1), session(1, time_loaded=at(5))])
    assert [(r.table_name, r.n) for r in quality.check_unique(t).collect()] == [("stg_sessions", 2)]


def test_unique_combination_reports_reloads(spark):
    t = clean(spark, car_telemetry=[car(1, 4, at(0)), car(1, 4, at(0), time_loaded=at(99))])
    assert _rows(quality.check_unique_combination(t).select("table_name", "n")) == [("telemetry_4", 2)]


def test_accepted_values(spark):
    t = clean(spark, sessions=[session(1), session(2, " practice"), session(3, None)],
              car_telemetry=[car(1, 4, at(0), brake=100), car(1, 4, at(1), brake=None)],
              car_location=[loc(1, 4, at(0), 1, 1), loc(1, 4, at(1), 1, 1)])
    got = sorted(_rows(quality.check_accepted_values(t)))
    assert got == [("stg_car_telemetry", "brake", "100", 1), ("stg_sessions", "session_type", " PRACTICE", 1)]


def test_relationships_report_orphans_and_let_null_pass(spark):
    t = clean(spark, laps=[lap(1, 4, 2, 80.0), lap(9999, 4, 2, 80.0), lap(9999, 4, 3, 80.0), lap(None, 4, 4, 80.0)])
    assert _rows(quality.check_relationships(t)) == [("stg_laps", 9999, 2)]


def test_expression_failures_and_null_passes(spark):
    t = clean(spark, car_telemetry=[car(1, 4, at(0), throttle=104), car(1, 4, at(1), throttle=None, n_gear=9)])
    got = {(r.table_name, r.expression): r.failures for r in quality.check_expression(t).collect()}
    assert got[("stg_car_telemetry", "throttle between 0 and 100")] == 1
    assert got[("stg_car_telemetry", "n_gear between 0 and 8")] == 1
    assert sum(got.values()) == 2


def test_laps_without_driver_record(spark):
    t = clean(spark, laps=[lap(1, 4, 2, 80.0), lap(1, 44, 2, 80.0), lap(1, 44, 3, 80.0)])
    assert _rows(quality.check_laps_have_drivers(t)) == [(1, 44)]


def test_locations_match_reports_cross_session_and_null_positions(spark):
    t = clean(spark, car_telemetry=[car(1, 4, at(0)), car(1, 4, at(1)), car(1, 81, at(2))],
              car_location=[loc(1, 4, at(0), 1, 1), loc(2, 4, at(1), 2, 2), loc(1, 81, at(2), None, 3)])
    got = sorted(_rows(quality.check_locations_match(t).select("session_id", "driver_number", "x")))
    assert got == [(1, 4, 2.0), (1, 81, None)]


def test_quality_report_covers_every_declared_check(spark):
    from pitwall.plans import marts
    from pitwall.plans.quality_report import DECLARED_CHECKS, quality_report

    t = clean(spark, laps=[lap(1, 4, 2, 80.0), lap(1, 44, 2, -1.0)],
              car_telemetry=[car(1, 4, at(0), brake=100), car(1, 81, at(0)), car(1, 81, at(0))])
    built = {"dim_sessions": marts.dim_sessions(t["sessions"]),
             "fastest_lap": marts.fastest_lap(t["laps"], t["sessions"], t["stint"]),
             "telemetry_4": marts.telemetry_fact(t["car_telemetry"], t["car_location"], [4]),
             "telemetry_81": marts.telemetry_fact(t["car_telemetry"], t["car_location"], [81])}
    report = {(r.object, r.check, r.target): r.failures for r in quality_report(t, built).collect()}
    assert len(DECLARED_CHECKS) == 162 and len(report) == 164
    failing = {k: v for k, v in report.items() if v}
    assert failing == {
        ("stg_laps", "expression", "lap_duration >= 0"): 1,
        ("stg_car_telemetry", "accepted_values", "brake"): 1,
        ("stg_car_telemetry", "unique_combination", "session_id,driver_number,time,time_loaded"): 1,
        ("telemetry_4", "accepted_values", "brake"): 1,
        ("telemetry_81", "unique_combination", "session_id,driver_number,time"): 1,
        ("tests", "singular", "laps_have_driver_metadata"): 1,
    }

    shifted = built | {"telemetry_4": built["telemetry_4"].withColumn("x", built["telemetry_4"].x + 1)}
    failures = {r.target: r.failures for r in quality_report(t, shifted).collect()}
    assert failures["telemetry_locations_match_source"] == built["telemetry_4"].count() > 0
