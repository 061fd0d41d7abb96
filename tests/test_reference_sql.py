"""Every job with a reference statement returns exactly its rows, on the sf0.01 tables and
on the small tables with NULLs, repeats and repeated keys."""

import os

import pytest

from pitwall import jobs
from pitwall.plans import coverage_sql, ingest_sql, laps_sql, marts_sql, pace_sql, quality_sql, staging_sql
from tests.oracle import assert_matches_sql

CASES = {
    "session_pace": pace_sql.SESSION_PACE,
    "race_lap_chart": pace_sql.RACE_LAP_CHART,
    "season_head_to_head": pace_sql.SEASON_HEAD_TO_HEAD,
    "telemetry_coverage": coverage_sql.TELEMETRY_COVERAGE,
    "sector_best": pace_sql.SECTOR_BEST,
    "stint_degradation": pace_sql.STINT_DEGRADATION,
    "stg_sessions": staging_sql.STG_SESSIONS,
    "stg_drivers": staging_sql.STG_DRIVERS,
    "stg_laps": staging_sql.STG_LAPS,
    "stg_stints": staging_sql.STG_STINTS,
    "stg_session_result": staging_sql.STG_SESSION_RESULT,
    "stg_fp3_result": staging_sql.STG_FP3_RESULT,
    "stg_car_telemetry": staging_sql.STG_CAR_TELEMETRY,
    "stg_car_location": staging_sql.STG_CAR_LOCATION,
    "dim_sessions": staging_sql.DIM_SESSIONS,
    "timed_sessions": marts_sql.TIMED_SESSIONS,
    "laps_with_session": marts_sql.LAPS_WITH_SESSION,
    "rank_laps": marts_sql.RANK_LAPS,
    "lap_stint_join": marts_sql.LAP_STINT_JOIN,
    "fastest_lap": marts_sql.FASTEST_LAP,
    "fastest_lap_stream": marts_sql.FASTEST_LAP,
    "moving_samples": marts_sql.MOVING_SAMPLES,
    "telemetry_fact": marts_sql.TELEMETRY_FACT,
    "telemetry_fact_stream": marts_sql.TELEMETRY_FACT,
    "telemetry_location_join": marts_sql.TELEMETRY_LOCATION_JOIN,
    "union_telemetry": marts_sql.UNION_TELEMETRY,
    "latest_load_samples": marts_sql.LATEST_LOAD_SAMPLES,
    "list_sessions": laps_sql.LIST_SESSIONS,
    "session_labels": laps_sql.SESSION_LABELS,
    "distinct_session_drivers": laps_sql.DISTINCT_SESSION_DRIVERS,
    "fastest_lap_window": laps_sql.FASTEST_LAP_WINDOW,
    "fastest_lap_telemetry": laps_sql.FASTEST_LAP_TELEMETRY,
    "fastest_lap_metadata": laps_sql.FASTEST_LAP_METADATA,
    "lap_window_join": laps_sql.LAP_WINDOW_JOIN,
    "nearest_by_time": laps_sql.NEAREST_BY_TIME,
    "lap_progress": laps_sql.LAP_PROGRESS,
    "sector_boundaries": laps_sql.SECTOR_BOUNDARIES,
    "sector_segments": laps_sql.SECTOR_SEGMENTS,
    "session_report": laps_sql.SESSION_REPORT,
    "driver_comparison": laps_sql.DRIVER_COMPARISON,
    "metric_time_series": laps_sql.METRIC_TIME_SERIES,
    "row_at_progress": laps_sql.ROW_AT_PROGRESS,
    "track_position": laps_sql.TRACK_POSITION,
    "lap_time_delta": laps_sql.LAP_TIME_DELTA,
    "check_not_null": quality_sql.CHECK_NOT_NULL,
    "check_unique": quality_sql.CHECK_UNIQUE,
    "check_unique_combination": quality_sql.CHECK_UNIQUE_COMBINATION,
    "check_accepted_values": quality_sql.CHECK_ACCEPTED_VALUES,
    "check_relationships": quality_sql.CHECK_RELATIONSHIPS,
    "check_expression": quality_sql.CHECK_EXPRESSION,
    "check_laps_have_drivers": quality_sql.CHECK_LAPS_HAVE_DRIVERS,
    "check_locations_match": quality_sql.CHECK_LOCATIONS_MATCH,
    "quality_report": quality_sql.QUALITY_REPORT,
    "model_build": marts_sql.MODEL_BUILD,
    "payload_to_rows": ingest_sql.PAYLOAD_TO_ROWS,
    "recent_sessions": ingest_sql.RECENT_SESSIONS,
    "valid_sessions": ingest_sql.VALID_SESSIONS,
    "dimension_work_list": ingest_sql.DIMENSION_WORK_LIST,
    "fact_work_list": ingest_sql.FACT_WORK_LIST,
    "partition_keys": ingest_sql.PARTITION_KEYS,
    "pending_partitions": ingest_sql.PENDING_PARTITIONS,
    "fetch_outcomes": ingest_sql.FETCH_OUTCOMES,
    "weekly_ingest": ingest_sql.WEEKLY_INGEST,
    "partitioned_write": ingest_sql.PARTITIONED_WRITE,
    "completion_manifest": ingest_sql.COMPLETION_MANIFEST,
    "landing_stream": ingest_sql.LANDING_STREAM,
    "raw_load": ingest_sql.RAW_LOAD,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    base = os.path.join(data_root, dataset)
    assert_matches_sql(getattr(jobs, name)(spark, base), base, CASES[name])


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_fetch_outcomes_match_reference_classes(spark, data_root, dataset):
    from pyspark.sql import functions as F

    base = os.path.join(data_root, dataset)
    got = jobs.fetch_outcomes(spark, base).select(
        "endpoint", "session_key", "driver_number", "outcome", "records",
        F.col("error").isNotNull().alias("has_error"))
    assert_matches_sql(got, base, ingest_sql.FETCH_OUTCOME_CLASSES)
