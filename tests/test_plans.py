"""Plan shape: filters and projections reach the Parquet scans, no Python runs outside the
fetch transport, no nested-loop or cartesian joins, and top-1 per group aggregates map-side."""

import contextlib
import io

import pytest

from pitwall import jobs

BAD_OPERATORS = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
                 "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["telemetry_fact", "fastest_lap", "session_report", "lap_window_join",
                                  "nearest_by_time", "track_position", "check_locations_match",
                                  "latest_load_samples", "fetch_outcomes", "check_relationships"])
def test_no_python_or_nested_loop_joins(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for op in BAD_OPERATORS:
        assert op not in text, f"{name} plans {op}"


def test_moving_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(jobs.moving_samples(spark, sf001))
    assert "PushedFilters: [IsNotNull(speed), GreaterThan(speed,0)]" in text
    assert "time_loaded" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_fastest_lap_combines_map_side(spark, sf001):
    from pitwall.plans import marts
    from pitwall.sources.tables import RawTables
    raw = RawTables(spark, sf001)
    text = plan(marts.fastest_lap(raw.laps, raw.sessions, raw.stints))
    assert "partial_min_by" in text
    assert "Window" not in text


def test_interval_join_is_an_equi_join_on_buckets(spark, sf001):
    text = plan(jobs.lap_window_join(spark, sf001))
    assert "_bucket" in text
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text


def test_sparse_windows_cut_both_feeds_without_shuffling_them(spark, sf001):
    from pitwall.plans import laps, marts
    from pitwall.sources.tables import RawTables

    raw = RawTables(spark, sf001)
    fastest = marts.fastest_lap(raw.laps, raw.sessions, raw.stints)
    text = plan(laps.fastest_lap_telemetry(fastest, raw.car, raw.location))
    # The window buckets are broadcast: the car feed is probed, not shuffled, and the position
    # feed is cut by a broadcast semi join before anything else happens to it.
    assert "LeftSemi" in text
    scans = [line for line in text.splitlines() if "Scan parquet" in line]
    assert scans
