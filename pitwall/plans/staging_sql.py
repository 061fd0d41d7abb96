"""Reference SQL (DuckDB dialect) for the staging models and the session dimension, over
the raw tables registered as views under their file names. Tests compare the Spark models
with these statements."""

_NULL = "'_dbt_utils_surrogate_key_null_'"
_TS = "'%Y-%m-%d %H:%M:%S.%f'"


def _sk(*parts: str) -> str:
    return "md5(concat_ws('-', " + ", ".join(f"coalesce({p}, {_NULL})" for p in parts) + "))"


SESSION_SK = _sk("CAST(session_key AS VARCHAR)", f"strftime(time_loaded, {_TS})")
DRIVER_SK = _sk("CAST(session_key AS VARCHAR)", "CAST(driver_number AS VARCHAR)", f"strftime(time_loaded, {_TS})")

STG_SESSIONS = f"""
SELECT {SESSION_SK} AS session_sk, session_key AS session_id, upper(session_type) AS session_type,
       upper(session_name) AS session_name, date_start, date_end, meeting_key AS meeting_id,
       circuit_key AS circuit_id, upper(circuit_short_name) AS circuit_name, country_key AS country_id,
       country_code, upper(location) AS city, year, time_loaded
FROM race_sessions
"""

DIM_SESSIONS = f"""
SELECT {SESSION_SK} AS session_sk, session_key AS session_id, upper(session_type) AS session_type,
       upper(session_name) AS session_name, date_start, date_end, meeting_key AS meeting_id,
       circuit_key AS circuit_id, upper(circuit_short_name) AS circuit_name, country_code,
       upper(location) AS city, year
FROM race_sessions
"""

STG_DRIVERS = f"""
SELECT {DRIVER_SK} AS driver_sk, session_key AS session_id, meeting_key AS meeting_id,
       upper(full_name) AS full_name, upper(first_name) AS first_name, upper(last_name) AS last_name,
       driver_number, name_acronym, upper(broadcast_name) AS broadcast_name, upper(team_name) AS team_name,
       time_loaded
FROM session_drivers
"""

STG_LAPS = """
SELECT session_key AS session_id, meeting_key AS meeting_id, driver_number, date_start AS time_start,
       lap_number, lap_duration, duration_sector_1, duration_sector_2, duration_sector_3,
       i1_speed, i2_speed, st_speed, is_pit_out_lap, time_loaded
FROM lap_times
"""

STG_STINTS = """
SELECT session_key AS session_id, meeting_key AS meeting_id, driver_number, stint_number, lap_start, lap_end,
       compound, tyre_age_at_start, time_loaded
FROM tyre_stints
"""

STG_SESSION_RESULT = """
SELECT session_key AS session_id, meeting_key AS meeting_id, driver_number, position, number_of_laps,
       duration_q1, duration_q2, duration_q3, dnf AS is_dnf, dns AS is_dns, dsq AS is_dsq, time_loaded
FROM session_results
"""

STG_FP3_RESULT = """
SELECT session_key AS session_id, meeting_key AS meeting_id, driver_number, position, duration, number_of_laps,
       dnf AS is_dnf, dns AS is_dns, dsq AS is_dsq
FROM fp3_results
"""

STG_CAR_TELEMETRY = """
SELECT session_key AS session_id, meeting_key AS meeting_id, driver_number, date AS time, speed, rpm, n_gear,
       throttle, brake, drs, time_loaded
FROM car_samples
"""

STG_CAR_LOCATION = """
SELECT date AS time, session_key AS session_id, meeting_key AS meeting_id, driver_number, x, y, z, time_loaded
FROM location_samples
"""
