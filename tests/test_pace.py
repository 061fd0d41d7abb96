"""Pace of drivers on hand-made laps: reloads, NULLs and ties."""

import datetime as dt

import pytest

from pitwall.plans import coverage, pace
from tests.helpers import T0, Tables, at, car, lap, loc, session, stint

LATER = T0 + dt.timedelta(days=9)


@pytest.fixture(scope="module")
def raw(spark):
    laps = [lap(1, 4, n, t) for n, t in enumerate([None, 90.0, 92.0, 94.0, 100.0], 1)]
    laps += [lap(1, 81, 2, 80.0), lap(1, 81, 2, 89.0, time_loaded=LATER), lap(1, 81, 2, 89.0, time_loaded=LATER),
             lap(1, 81, 3, None, duration_sector_1=20.0, time_loaded=LATER), lap(2, 4, 1, None), lap(1, 16, 1, float("nan"))]
    stints = [stint(1, 4, 1, 1, 5, age=2), stint(1, 4, 2, 5, None), stint(1, 81, 1, 1, 3)]
    return Tables(spark, laps=laps, stint=stints)


def test_session_pace(raw):
    rows = {(r.session_id, r.driver_number): tuple(r)[2:] for r in pace.session_pace(raw["laps"]).collect()}
    assert rows == {(1, 4): (4, 93.0, 4.0, 90.0, 1.0), (1, 81): (1, 89.0, 0.0, 89.0, 0.0)}


def test_sector_best(raw):
    rows = {(r.session_id, r.driver_number): r for r in pace.sector_best(raw["laps"]).collect()}
    assert len(rows) == 4 and rows[1, 81].best_sector_1 == 20.0
    assert rows[1, 4].theoretical_best == pytest.approx(90.0)
    assert rows[2, 4].theoretical_best is None and rows[1, 16].best_sector_2 is None


def test_stint_degradation(raw):
    rows = {(r.driver_number, r.stint_number): (r.laps, r.slope) for r in pace.stint_degradation(raw["stint"], raw["laps"]).collect()}
    assert rows == {(4, 1): (3, 2.0), (4, 2): (0, None), (81, 1): (1, None)}


def test_race_lap_chart(spark):
    laps = [lap(1, d, 1, t) for d, t in ((4, 90.0), (81, 90.0), (16, 91.5), (1, None), (5, None))]
    laps += [lap(1, 1, 2, 80.0, start=92.0), lap(1, 4, 1, 50.0, time_loaded=T0), lap(1, 16, 1, 91.5), lap(2, 4, 1, 90.0)]
    raw = Tables(spark, laps=laps, sessions=[session(1, " race "), session(1, "Race"), session(2)])
    rows = {(r.driver_number, r.lap_number): tuple(r)[4:] for r in pace.race_lap_chart(raw["laps"], raw["sessions"]).collect()}
    assert rows == {(4, 1): (1, 0.0, None), (81, 1): (1, 0.0, None), (16, 1): (3, 1.5, 1.5), (1, 1): (4, 2.0, 0.5),
                    (5, 1): (None, None, None), (1, 2): (1, 0.0, None)}


def test_season_head_to_head(spark):
    laps = [lap(k, d, 1, t) for k, d, t in ((1, 4, 90.0), (1, 81, 91.0), (2, 4, 90.0), (2, 81, 90.0), (3, 4, 90.0), (3, 81, 89.5), (1, 16, None))]
    laps += [lap(1, 4, 2, 70.0, time_loaded=T0), lap(4, 4, 1, 90.0), lap(4, 81, 1, 95.0)]
    sessions = [session(1), session(1), session(2, "practice "), session(3, "Qualifying"), session(4, "Race")]
    raw = Tables(spark, laps=laps, sessions=sessions)
    rows = sorted(map(tuple, pace.season_head_to_head(raw["laps"], raw["sessions"]).collect()))
    assert rows == [("PRACTICE", 4, 81, 2, 1, 0, 0.5), ("QUALIFYING", 4, 81, 1, 0, 1, -0.5)]


def test_telemetry_coverage(spark):
    seconds = [0, 1, 59, 61, 200, 200.5]
    cars = [car(1, 4, at(s), 0 if s == 1 else 100) for s in seconds] + [car(1, 4, at(0), None, time_loaded=LATER), car(1, 81, at(5), None)]
    places = [loc(9, 4, at(0), 1, 1), loc(1, 4, at(1), 1, 1), loc(1, 4, at(59), 1, None), loc(1, 81, at(61), 1, 1)]
    laps = [lap(1, 4, 1, 61.0), lap(1, 4, 2, 100.0, start=61.5), lap(1, 4, 3, None, start=170), lap(1, 4, 4, 5.0, start=300),
            lap(1, 4, 4, 5.0, start=196, time_loaded=LATER), lap(2, 4, 1, 90.0)]
    raw = Tables(spark, laps=laps, car_telemetry=cars, car_location=places)
    rows = sorted(map(tuple, coverage.telemetry_coverage(raw["laps"], raw["car_telemetry"], raw["car_location"]).collect()))
    assert rows == [(1, 4, 6, 5, 3, 139.0, 3, 1), (1, 81, 1, 0, 0, None, 0, 0), (2, 4, 0, 0, 0, None, 1, 1)]
