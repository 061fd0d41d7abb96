"""Reference SQL (DuckDB dialect) for the data-quality checks, over the raw tables
registered as views under their file names."""

from pitwall.plans.marts_sql import telemetry_fact_sql
from pitwall.plans.staging_sql import (
    STG_CAR_LOCATION,
    STG_CAR_TELEMETRY,
    STG_DRIVERS,
    STG_FP3_RESULT,
    STG_LAPS,
    STG_SESSION_RESULT,
    STG_SESSIONS,
    STG_STINTS,
)

_NOT_NULL = [
    ("race_sessions", "session_key"), ("race_sessions", "meeting_key"), ("race_sessions", "time_loaded"),
    ("session_drivers", "session_key"), ("session_drivers", "driver_number"),
    ("lap_times", "session_key"), ("lap_times", "driver_number"), ("lap_times", "lap_number"),
    ("tyre_stints", "session_key"), ("tyre_stints", "driver_number"), ("tyre_stints", "stint_number"),
    ("session_results", "session_key"), ("session_results", "driver_number"),
    ("fp3_results", "session_key"), ("fp3_results", "driver_number"),
    ("car_samples", "session_key"), ("car_samples", "driver_number"), ("car_samples", "date"),
    ("location_samples", "session_key"), ("location_samples", "driver_number"), ("location_samples", "date"),
]

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
    f"AS failures FROM {t}" for t, c in _NOT_NULL)

CHECK_UNIQUE = f"""
SELECT 'stg_sessions' AS table_name, session_sk AS value, count(*) AS n FROM ({STG_SESSIONS})
WHERE session_sk IS NOT NULL GROUP BY session_sk HAVING count(*) > 1
UNION ALL
SELECT 'stg_drivers', driver_sk, count(*) FROM ({STG_DRIVERS})
WHERE driver_sk IS NOT NULL GROUP BY driver_sk HAVING count(*) > 1
"""

CHECK_UNIQUE_COMBINATION = f"""
SELECT 'telemetry_4' AS table_name, session_id, driver_number, time, count(*) AS n FROM ({telemetry_fact_sql([4])})
GROUP BY session_id, driver_number, time HAVING count(*) > 1
UNION ALL
SELECT 'telemetry_81', session_id, driver_number, time, count(*) FROM ({telemetry_fact_sql([81])})
GROUP BY session_id, driver_number, time HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES = f"""
SELECT 'stg_sessions' AS table_name, 'session_type' AS column_name, session_type AS value, count(*) AS n
FROM ({STG_SESSIONS})
WHERE session_type IS NOT NULL AND session_type NOT IN
      ('PRACTICE', 'QUALIFYING', 'RACE', 'SPRINT', 'SPRINT QUALIFYING', 'SPRINT SHOOTOUT')
GROUP BY session_type
UNION ALL
SELECT 'stg_car_telemetry', 'brake', CAST(brake AS VARCHAR), count(*) FROM ({STG_CAR_TELEMETRY})
WHERE brake IS NOT NULL AND brake NOT IN (0, 1) GROUP BY brake
"""

_CHILDREN = [("stg_drivers", STG_DRIVERS), ("stg_laps", STG_LAPS), ("stg_stints", STG_STINTS),
             ("stg_session_result", STG_SESSION_RESULT), ("stg_fp3_result", STG_FP3_RESULT),
             ("stg_car_telemetry", STG_CAR_TELEMETRY), ("stg_car_location", STG_CAR_LOCATION)]

CHECK_RELATIONSHIPS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, c.session_id, count(*) AS n FROM ({sql}) c "
    f"WHERE c.session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM race_sessions s WHERE s.session_key = c.session_id) "
    f"GROUP BY c.session_id" for name, sql in _CHILDREN)

_RULES = [
    ("stg_laps", STG_LAPS, "lap_duration >= 0"),
    ("stg_stints", STG_STINTS, "lap_end >= lap_start"),
    ("stg_stints", STG_STINTS, "tyre_age_at_start >= 0"),
    ("stg_session_result", STG_SESSION_RESULT, "position >= 1"),
    ("stg_session_result", STG_SESSION_RESULT, "number_of_laps >= 0"),
    ("stg_fp3_result", STG_FP3_RESULT, "position >= 1"),
    ("stg_fp3_result", STG_FP3_RESULT, "number_of_laps >= 0"),
    ("stg_car_telemetry", STG_CAR_TELEMETRY, "speed >= 0"),
    ("stg_car_telemetry", STG_CAR_TELEMETRY, "throttle between 0 and 100"),
    ("stg_car_telemetry", STG_CAR_TELEMETRY, "n_gear between 0 and 8"),
]

CHECK_EXPRESSION = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{expr}' AS expression, "
    f"CAST(count(*) FILTER (WHERE NOT ({expr})) AS BIGINT) AS failures FROM ({sql})" for name, sql, expr in _RULES)

CHECK_LAPS_HAVE_DRIVERS = """
SELECT DISTINCT l.session_key AS session_id, l.driver_number FROM lap_times l
WHERE NOT EXISTS (SELECT 1 FROM session_drivers d
                  WHERE d.session_key = l.session_key AND d.driver_number = l.driver_number)
"""

CHECK_LOCATIONS_MATCH = f"""
SELECT f.session_id, f.driver_number, f.time, f.x, f.y
FROM (SELECT session_id, driver_number, time, x, y FROM ({telemetry_fact_sql([4])})
      UNION ALL
      SELECT session_id, driver_number, time, x, y FROM ({telemetry_fact_sql([81])})) f
WHERE NOT EXISTS (SELECT 1 FROM location_samples l
                  WHERE l.session_key = f.session_id AND l.driver_number = f.driver_number
                    AND l.date = f.time AND l.x = f.x AND l.y = f.y)
"""


def _quality_report_sql() -> str:
    """Every declared check as one DuckDB statement, written from the check catalogue."""
    from pitwall.plans.marts_sql import FASTEST_LAP
    from pitwall.plans.quality_report import DECLARED_CHECKS
    from pitwall.plans.staging_sql import DIM_SESSIONS

    sources = {
        "stg_sessions": STG_SESSIONS, "stg_drivers": STG_DRIVERS, "stg_laps": STG_LAPS, "stg_stints": STG_STINTS,
        "stg_session_result": STG_SESSION_RESULT, "stg_fp3_result": STG_FP3_RESULT,
        "stg_car_telemetry": STG_CAR_TELEMETRY, "stg_car_location": STG_CAR_LOCATION,
        "dim_sessions": DIM_SESSIONS, "fastest_lap": FASTEST_LAP,
        "telemetry_4": telemetry_fact_sql([4]), "telemetry_81": telemetry_fact_sql([81]),
    }

    def src(obj: str) -> str:
        return f"({sources[obj]})" if obj in sources else obj

    def lit(v) -> str:
        return f"'{v}'" if isinstance(v, str) else str(v)

    parts = []
    for c in DECLARED_CHECKS:
        head = f"SELECT '{c.obj}' AS object, '{c.kind}' AS \"check\", '{c.target}' AS target, "
        if c.kind == "not_null":
            body = f"count(*) FILTER (WHERE {c.target} IS NULL) FROM {src(c.obj)}"
        elif c.kind == "expression":
            cond = f"NOT ({c.target})" + (f" AND ({c.where})" if c.where else "")
            body = f"count(*) FILTER (WHERE {cond}) FROM {src(c.obj)}"
        elif c.kind == "accepted_values":
            values = ", ".join(lit(v) for v in c.values)
            body = (f"count(DISTINCT {c.target}) FILTER (WHERE {c.target} IS NOT NULL AND {c.target} NOT IN "
                    f"({values})) FROM {src(c.obj)}")
        elif c.kind == "unique":
            body = (f"count(*) FROM (SELECT {c.target} FROM {src(c.obj)} WHERE {c.target} IS NOT NULL "
                    f"GROUP BY {c.target} HAVING count(*) > 1)")
        elif c.kind == "unique_combination":
            body = (f"count(*) FROM (SELECT {c.target} FROM {src(c.obj)} GROUP BY {c.target} "
                    f"HAVING count(*) > 1)")
        else:
            parent, column = c.values
            body = (f"count(*) FROM {src(c.obj)} ch WHERE ch.{c.target} IS NOT NULL AND NOT EXISTS "
                    f"(SELECT 1 FROM {src(parent)} pa WHERE pa.{column} = ch.{c.target})")
        parts.append(head + f"CAST((SELECT {body}) AS BIGINT) AS failures")
    parts.append("SELECT 'tests', 'singular', 'laps_have_driver_metadata', "
                 f"CAST((SELECT count(*) FROM ({CHECK_LAPS_HAVE_DRIVERS})) AS BIGINT)")
    parts.append("SELECT 'tests', 'singular', 'telemetry_locations_match_source', "
                 f"CAST((SELECT count(*) FROM ({CHECK_LOCATIONS_MATCH})) AS BIGINT)")
    return "\nUNION ALL\n".join(parts)


QUALITY_REPORT = _quality_report_sql()
