"""Reference SQL (DuckDB dialect) for the marts and their building blocks, over the raw
tables registered as views under their file names."""

TIMED_SESSIONS = """
SELECT session_key AS session_id, upper(session_type) AS session_type
FROM race_sessions
WHERE contains(upper(session_type), 'QUALIFYING') OR contains(upper(session_type), 'PRACTICE')
"""

LAPS_WITH_SESSION = f"""
SELECT l.session_key AS session_id, t.session_type, l.driver_number, l.lap_number, l.lap_duration,
       l.duration_sector_1, l.duration_sector_2, l.duration_sector_3, l.date_start AS time_start
FROM lap_times l JOIN ({TIMED_SESSIONS}) t ON l.session_key = t.session_id
"""

# Ranking order of laps; the trailing columns only order copies of the same lap.
_LAP_ORDER = """lap_duration ASC NULLS LAST, lap_number ASC, session_type ASC NULLS FIRST,
    time_start ASC NULLS FIRST, duration_sector_1 ASC NULLS FIRST, duration_sector_2 ASC NULLS FIRST,
    duration_sector_3 ASC NULLS FIRST"""

RANK_LAPS = f"""
SELECT session_id, session_type, driver_number, lap_number, lap_duration, time_start,
       CAST(row_number() OVER (PARTITION BY session_id, driver_number ORDER BY {_LAP_ORDER}) AS BIGINT) AS rn
FROM ({LAPS_WITH_SESSION})
"""

LAP_STINT_JOIN = """
SELECT l.session_key AS session_id, l.driver_number, l.lap_number, l.lap_duration, s.stint_number, s.compound,
       s.tyre_age_at_start + l.lap_number - s.lap_start AS tyre_age
FROM lap_times l JOIN tyre_stints s
  ON l.session_key = s.session_key AND l.driver_number = s.driver_number
 AND s.lap_start < l.lap_number AND l.lap_number < s.lap_end
"""

FASTEST_LAP = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, driver_number ORDER BY {_LAP_ORDER}) AS rn
  FROM ({LAPS_WITH_SESSION})
)
SELECT r.session_id, r.session_type, r.driver_number, r.lap_number, r.lap_duration, r.duration_sector_1,
       r.duration_sector_2, r.duration_sector_3, s.compound,
       s.tyre_age_at_start + r.lap_number - s.lap_start AS tyre_age, CAST(r.rn AS BIGINT) AS rn, r.time_start
FROM ranked r JOIN tyre_stints s
  ON r.session_id = s.session_key AND r.driver_number = s.driver_number
 AND s.lap_start < r.lap_number AND r.lap_number < s.lap_end
WHERE r.rn = 1
"""

MOVING_SAMPLES = """
SELECT session_key AS session_id, meeting_key AS meeting_id, driver_number, date AS time, speed, rpm, n_gear,
       throttle, brake, drs
FROM car_samples WHERE speed > 0
"""


def telemetry_fact_sql(drivers: list[int] | None = None) -> str:
    where = "" if drivers is None else f" AND c.driver_number IN ({', '.join(str(int(d)) for d in drivers)})"
    return f"""
SELECT c.session_key AS session_id, c.meeting_key AS meeting_id, c.driver_number, c.date AS time, c.speed,
       c.throttle, c.brake, c.rpm, c.n_gear, c.drs, l.x, l.y
FROM car_samples c JOIN location_samples l ON c.driver_number = l.driver_number AND c.date = l.date
WHERE c.speed > 0{where}
"""


TELEMETRY_FACT = telemetry_fact_sql()

TELEMETRY_LOCATION_JOIN = """
SELECT c.session_key AS session_id, l.session_key AS loc_session_id, c.driver_number, c.date AS time, c.speed,
       c.throttle, c.brake, c.rpm, c.n_gear, c.drs, l.x, l.y
FROM car_samples c JOIN location_samples l ON c.driver_number = l.driver_number AND c.date = l.date
"""

UNION_TELEMETRY = f"""
SELECT session_id, driver_number, time, x, y FROM ({telemetry_fact_sql([4])})
UNION ALL
SELECT session_id, driver_number, time, x, y FROM ({telemetry_fact_sql([81])})
"""

LATEST_LOAD_SAMPLES = """
SELECT DISTINCT c.session_key, c.meeting_key, c.driver_number, c.date, c.speed, c.rpm, c.n_gear, c.throttle,
       c.brake, c.drs, c.time_loaded
FROM car_samples c JOIN (
  SELECT session_key, driver_number, max(time_loaded) AS newest FROM car_samples GROUP BY session_key, driver_number
) n ON c.session_key = n.session_key AND c.driver_number = n.driver_number AND c.time_loaded = n.newest
"""

MODEL_BUILD = f"""
SELECT 'dim_sessions' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM race_sessions
UNION ALL SELECT 'fastest_lap', CAST(count(*) AS BIGINT) FROM ({FASTEST_LAP})
UNION ALL SELECT 'telemetry_4', CAST(count(*) AS BIGINT) FROM ({telemetry_fact_sql([4])})
UNION ALL SELECT 'telemetry_81', CAST(count(*) AS BIGINT) FROM ({telemetry_fact_sql([81])})
"""
