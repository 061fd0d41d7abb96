"""Reference SQL (DuckDB dialect) for the ingestion steps that SQL can state: discovery,
work lists, partition keys, pending units and payload parsing. Run time 2025-12-08 06:00:00,
7-day lookback, drivers 1 and 81."""

_RUN = "TIMESTAMP '2025-12-08 06:00:00'"

_SESSION_RECORD = ('[{"session_key":"BIGINT","meeting_key":"BIGINT","session_type":"VARCHAR",'
                   '"session_name":"VARCHAR","date_start":"TIMESTAMPTZ","date_end":"TIMESTAMPTZ"}]')

RECENT_SESSIONS = f"""
WITH disc AS (
  SELECT * FROM api_responses WHERE endpoint = 'sessions' AND session_key IS NULL AND driver_number IS NULL
  ORDER BY requested_at DESC, response_id DESC LIMIT 1
), recs AS (
  SELECT unnest(from_json(body, '{_SESSION_RECORD}')) AS r
  FROM disc WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
), utc AS (
  SELECT r.session_key, r.meeting_key, r.session_type, r.session_name,
         timezone('UTC', r.date_start) AS date_start, timezone('UTC', r.date_end) AS date_end
  FROM recs
)
SELECT * FROM utc WHERE date_start >= {_RUN} - INTERVAL 7 DAY AND date_end <= {_RUN}
"""

VALID_SESSIONS = f"""
SELECT CAST(session_key AS BIGINT) AS session_key, meeting_key, session_type, date_start, date_end
FROM ({RECENT_SESSIONS}) WHERE session_key IS NOT NULL
"""

DIMENSION_WORK_LIST = f"""
SELECT e.endpoint, s.session_key, CAST(NULL AS BIGINT) AS driver_number
FROM (SELECT DISTINCT session_key FROM ({VALID_SESSIONS})) s,
     (VALUES ('sessions'), ('drivers')) e(endpoint)
"""

FACT_WORK_LIST = f"""
SELECT e.endpoint, s.session_key, d.driver_number
FROM (SELECT DISTINCT session_key FROM ({VALID_SESSIONS})) s,
     (VALUES ('car_data'), ('location'), ('laps'), ('stints'), ('session_result')) e(endpoint),
     (VALUES (1::BIGINT), (81::BIGINT)) d(driver_number)
"""

PARTITION_KEYS = f"""
WITH u AS (SELECT * FROM ({DIMENSION_WORK_LIST}) UNION ALL SELECT * FROM ({FACT_WORK_LIST})),
k AS (
  SELECT endpoint, session_key, driver_number, CAST(year({_RUN}) AS BIGINT) AS year,
         CAST(isoyear({_RUN}) AS VARCHAR) || '-W' || lpad(CAST(week({_RUN}) AS VARCHAR), 2, '0') AS ingestion_week
  FROM u
)
SELECT *, 'endpoint=' || endpoint || '/year=' || CAST(year AS VARCHAR) || '/ingestion_week=' || ingestion_week
          || '/session_key=' || CAST(session_key AS VARCHAR) || '/'
          || CASE WHEN driver_number IS NULL THEN '' ELSE 'driver_number=' || CAST(driver_number AS VARCHAR) || '/' END
          AS prefix
FROM k
"""

PENDING_PARTITIONS = f"""
SELECT endpoint, session_key, driver_number, prefix FROM ({PARTITION_KEYS}) k
WHERE NOT EXISTS (SELECT 1 FROM ingest_manifest m WHERE m.prefix = k.prefix)
"""

# Integer fields must be JSON integers, the date a parsable timestamp text; NULL is allowed.
_CAR_INTS = ["session_key", "meeting_key", "driver_number", "speed", "rpm", "n_gear", "throttle", "brake", "drs"]
_INT_OK = " AND ".join(
    f"coalesce(json_type(j, '$.{f}') IN ('NULL', 'UBIGINT', 'BIGINT'), true)" for f in _CAR_INTS)

PAYLOAD_TO_ROWS = f"""
WITH src AS (
  SELECT response_id, body FROM api_responses
  WHERE endpoint = 'car_data' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
), el AS (
  SELECT response_id, CAST(i AS BIGINT) AS idx, json_extract(body, '$[' || i || ']') AS j
  FROM src, LATERAL (SELECT unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i)
), checked AS (
  SELECT response_id, idx, j,
         json_type(j) = 'OBJECT' AND {_INT_OK}
         AND (json_type(j, '$.date') IS NULL OR json_type(j, '$.date') = 'NULL'
              OR (json_type(j, '$.date') = 'VARCHAR' AND TRY_CAST(json_extract_string(j, '$.date') AS TIMESTAMPTZ) IS NOT NULL))
         AS fits
  FROM el
), good AS (
  SELECT response_id FROM checked GROUP BY response_id HAVING bool_and(fits)
)
SELECT c.response_id, c.idx,
       CAST(json_extract(c.j, '$.session_key') AS BIGINT) AS session_key,
       CAST(json_extract(c.j, '$.meeting_key') AS BIGINT) AS meeting_key,
       CAST(json_extract(c.j, '$.driver_number') AS BIGINT) AS driver_number,
       timezone('UTC', CAST(json_extract_string(c.j, '$.date') AS TIMESTAMPTZ)) AS date,
       CAST(json_extract(c.j, '$.speed') AS BIGINT) AS speed, CAST(json_extract(c.j, '$.rpm') AS BIGINT) AS rpm,
       CAST(json_extract(c.j, '$.n_gear') AS BIGINT) AS n_gear,
       CAST(json_extract(c.j, '$.throttle') AS BIGINT) AS throttle,
       CAST(json_extract(c.j, '$.brake') AS BIGINT) AS brake, CAST(json_extract(c.j, '$.drs') AS BIGINT) AS drs
FROM checked c JOIN good g ON c.response_id = g.response_id
"""


def _field_fits(field) -> str:
    """DuckDB test that field ``field`` of JSON record ``j`` fits its declared type (or is
    absent or null)."""
    from pyspark.sql import types as T

    t = f"json_type(j, '$.{field.name}')"
    if isinstance(field.dataType, T.LongType):
        return f"coalesce({t} IN ('NULL', 'UBIGINT', 'BIGINT'), true)"
    if isinstance(field.dataType, T.DoubleType):
        return f"coalesce({t} IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'), true)"
    if isinstance(field.dataType, T.BooleanType):
        return f"coalesce({t} IN ('NULL', 'BOOLEAN'), true)"
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return (f"coalesce({t} = 'NULL' OR ({t} = 'VARCHAR' AND "
                f"TRY_CAST(json_extract_string(j, '$.{field.name}') AS TIMESTAMPTZ) IS NOT NULL), true)")
    return "true"


def _body_accepted(endpoint: str) -> str:
    """DuckDB test that ``body`` is a JSON array of records whose declared fields all fit."""
    from pitwall.sources.schemas import ENDPOINT_SCHEMAS

    checks = " AND ".join(["json_type(j) = 'OBJECT'", *[_field_fits(f) for f in ENDPOINT_SCHEMAS[endpoint].fields]])
    # CASE, not AND: the record test must not be evaluated on a malformed body.
    return (f"(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN "
            f"coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]), lambda j: {checks})),"
            f" true) ELSE false END)")


def _accepted_any() -> str:
    from pitwall.sources.schemas import ENDPOINT_SCHEMAS

    return "CASE endpoint " + " ".join(f"WHEN '{e}' THEN {_body_accepted(e)}" for e in ENDPOINT_SCHEMAS) + \
        " ELSE false END"


_LATEST = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY endpoint, session_key, driver_number
                               ORDER BY requested_at DESC, response_id DESC) AS _r
  FROM api_responses) WHERE _r = 1
"""

FETCH_OUTCOMES = f"""
WITH p AS ({PENDING_PARTITIONS}),
served AS (SELECT *, {_accepted_any()} AS accepted FROM ({_LATEST})),
disc AS (SELECT session_key, count(*) AS n FROM ({VALID_SESSIONS}) GROUP BY session_key),
facts AS (
  SELECT p.endpoint, p.session_key, p.driver_number, s.body,
         CASE WHEN s.status_code IS NULL THEN 'no response'
              WHEN s.status_code <> 200 THEN 'HTTP ' || CAST(s.status_code AS VARCHAR) || ': ' || s.body
              WHEN NOT (json_valid(s.body) AND json_type(s.body) = 'ARRAY') THEN 'body is not a JSON array'
              WHEN NOT s.accepted THEN 'records do not fit the declared schema' END AS error
  FROM p LEFT JOIN served s
    ON s.endpoint = p.endpoint AND s.session_key IS NOT DISTINCT FROM p.session_key
   AND s.driver_number IS NOT DISTINCT FROM p.driver_number
  WHERE p.endpoint <> 'sessions'
)
SELECT endpoint, session_key, driver_number,
       CASE WHEN error IS NOT NULL THEN 'failed' WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'ok' END
         AS outcome,
       CASE WHEN error IS NULL THEN CAST(json_array_length(body) AS BIGINT) END AS records, error
FROM facts
UNION ALL
SELECT p.endpoint, p.session_key, p.driver_number, CASE WHEN d.n IS NULL THEN 'failed' ELSE 'ok' END,
       CAST(d.n AS BIGINT), CASE WHEN d.n IS NULL THEN 'no discovery record' END
FROM p LEFT JOIN disc d ON d.session_key = p.session_key WHERE p.endpoint = 'sessions'
"""

# Outcome classes only (whether an error is set), used by the later steps.
FETCH_OUTCOME_CLASSES = f"""
WITH p AS ({PENDING_PARTITIONS}),
served AS (SELECT *, {_accepted_any()} AS accepted FROM ({_LATEST})),
disc AS (SELECT session_key, count(*) AS n FROM ({VALID_SESSIONS}) GROUP BY session_key),
facts AS (
  SELECT p.endpoint, p.session_key, p.driver_number,
         CASE WHEN s.status_code IS NULL OR s.status_code <> 200 OR NOT s.accepted THEN 'failed'
              WHEN json_array_length(s.body) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
         s.body
  FROM p LEFT JOIN served s
    ON s.endpoint = p.endpoint AND s.session_key IS NOT DISTINCT FROM p.session_key
   AND s.driver_number IS NOT DISTINCT FROM p.driver_number
  WHERE p.endpoint <> 'sessions'
)
SELECT endpoint, session_key, driver_number, outcome,
       CASE WHEN outcome = 'failed' THEN NULL ELSE CAST(json_array_length(body) AS BIGINT) END AS records,
       outcome = 'failed' AS has_error
FROM facts
UNION ALL
SELECT p.endpoint, p.session_key, p.driver_number, CASE WHEN d.n IS NULL THEN 'failed' ELSE 'ok' END,
       CAST(d.n AS BIGINT), d.n IS NULL
FROM p LEFT JOIN disc d ON d.session_key = p.session_key WHERE p.endpoint = 'sessions'
"""

WEEKLY_INGEST = f"""
WITH o AS ({FETCH_OUTCOME_CLASSES})
SELECT k.endpoint, k.session_key, k.driver_number, k.prefix, coalesce(o.outcome, 'skipped') AS outcome,
       CASE WHEN o.outcome = 'ok' THEN o.records END AS record_count
FROM ({PARTITION_KEYS}) k
LEFT JOIN o ON o.endpoint = k.endpoint AND o.session_key = k.session_key
           AND o.driver_number IS NOT DISTINCT FROM k.driver_number
"""

# Files per unit: each unit is written by one task, which starts a new file every 30,000 rows.
PARTITIONED_WRITE = f"""
SELECT prefix, record_count AS rows, CAST(ceil(record_count / 30000.0) AS BIGINT) AS files,
       CAST(least(record_count, 30000) AS BIGINT) AS max_file_rows
FROM ({WEEKLY_INGEST}) WHERE outcome = 'ok'
"""

COMPLETION_MANIFEST = f"""
SELECT k.prefix, k.endpoint, k.year, k.ingestion_week, k.session_key, k.driver_number, 'complete' AS status,
       CAST(ceil(w.record_count / 30000.0) AS BIGINT) AS part_count, w.record_count, {_RUN} AS completed_at
FROM ({WEEKLY_INGEST}) w JOIN ({PARTITION_KEYS}) k ON k.prefix = w.prefix
WHERE w.outcome = 'ok'
"""

LANDING_STREAM = f"""
SELECT endpoint, session_key, driver_number, response_id, CAST(json_array_length(body) AS BIGINT) AS records
FROM api_responses WHERE status_code = 200 AND {_accepted_any()}
"""

RAW_LOAD = f"""
WITH w AS (SELECT * FROM ({WEEKLY_INGEST}) WHERE outcome = 'ok'),
served AS ({_LATEST}),
facts AS (
  SELECT CASE endpoint WHEN 'laps' THEN 'laps' WHEN 'stints' THEN 'stint' WHEN 'session_result' THEN 'session_result'
                       WHEN 'car_data' THEN 'car_telemetry' WHEN 'location' THEN 'car_location' END AS table_name,
         session_key, driver_number, {_RUN} AS time_loaded, record_count AS rows
  FROM w WHERE endpoint NOT IN ('sessions', 'drivers')
),
sess AS (
  SELECT 'sessions' AS table_name, session_key, CAST(NULL AS BIGINT) AS driver_number, {_RUN} AS time_loaded,
         record_count AS rows
  FROM w WHERE endpoint = 'sessions'
),
drv AS (
  SELECT 'drivers' AS table_name, w.session_key, CAST(json_extract(t.j, '$.driver_number') AS BIGINT) AS driver_number,
         {_RUN} AS time_loaded, CAST(count(*) AS BIGINT) AS rows
  FROM w JOIN served s ON s.endpoint = 'drivers' AND s.session_key = w.session_key AND s.driver_number IS NULL,
       unnest(CAST(json_extract(s.body, '$[*]') AS JSON[])) AS t(j)
  WHERE w.endpoint = 'drivers'
  GROUP BY ALL
)
SELECT * FROM facts UNION ALL SELECT * FROM sess UNION ALL SELECT * FROM drv
"""
