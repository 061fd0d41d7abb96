"""Reference SQL (DuckDB dialect) for the lap analysis, over the raw tables registered as
views under their file names. Nearest-sample queries are written as brute force (every
candidate ranked), which is what the Spark operators must agree with."""

from pitwall.plans.marts_sql import FASTEST_LAP, TELEMETRY_FACT


def _plus_seconds(ts: str, secs: str) -> str:
    return f"{ts} + to_microseconds(CAST(round(({secs}) * 1000000) AS BIGINT))"


LIST_SESSIONS = """
SELECT session_key AS session_id, upper(circuit_short_name) AS circuit_name
FROM race_sessions WHERE upper(session_name) = 'QUALIFYING' AND year = 2025
ORDER BY session_id
"""

SESSION_LABELS = """
SELECT session_key AS session_id, max(upper(circuit_short_name)) AS circuit_name
FROM race_sessions GROUP BY session_key
"""

DISTINCT_SESSION_DRIVERS = "SELECT DISTINCT session_key AS session_id, driver_number FROM lap_times"

FASTEST_LAP_WINDOW = f"""
SELECT session_id, driver_number, time_start, {_plus_seconds('time_start', 'lap_duration')} AS time_end
FROM (SELECT DISTINCT session_id, driver_number, time_start, lap_duration FROM ({FASTEST_LAP}))
"""

FASTEST_LAP_TELEMETRY = f"""
SELECT w.session_id, w.driver_number, f.time, f.x, f.y, f.speed, f.rpm, f.n_gear AS gear, f.throttle, f.brake
FROM ({FASTEST_LAP_WINDOW}) w JOIN ({TELEMETRY_FACT}) f
  ON f.session_id = w.session_id AND f.driver_number = w.driver_number
 AND f.time BETWEEN w.time_start AND w.time_end
WHERE w.time_end IS NOT NULL
"""

LAP_WINDOW_JOIN = f"""
WITH w AS (
  SELECT session_key AS session_id, driver_number, lap_number, date_start AS time_start,
         {_plus_seconds('date_start', 'lap_duration')} AS time_end
  FROM (SELECT DISTINCT session_key, driver_number, lap_number, date_start, lap_duration FROM lap_times
        WHERE date_start IS NOT NULL AND lap_duration IS NOT NULL)
)
SELECT w.session_id, w.driver_number, w.lap_number, f.time, f.x, f.y, f.speed, f.rpm, f.n_gear AS gear,
       f.throttle, f.brake
FROM w JOIN ({TELEMETRY_FACT}) f
  ON f.session_id = w.session_id AND f.driver_number = w.driver_number
 AND f.time BETWEEN w.time_start AND w.time_end
"""

FASTEST_LAP_METADATA = f"""
SELECT DISTINCT session_id, driver_number, strftime(time_start, '%Y-%m-%d %H:%M:%S.%g') AS time_start,
       strftime(time_start, '%H:%M:%S.%g') AS time_of_day, lap_duration, duration_sector_1, duration_sector_2,
       duration_sector_3, compound, tyre_age
FROM ({FASTEST_LAP})
"""

LAP_PROGRESS = f"""
WITH idx AS (
  SELECT *, CAST(row_number() OVER w - 1 AS BIGINT) AS sample_idx, lag(x) OVER w AS px, lag(y) OVER w AS py
  FROM ({FASTEST_LAP_TELEMETRY})
  WINDOW w AS (PARTITION BY session_id, driver_number ORDER BY time ASC NULLS LAST, x ASC NULLS LAST,
               y ASC NULLS LAST, speed ASC NULLS LAST, rpm ASC NULLS LAST, gear ASC NULLS LAST,
               throttle ASC NULLS LAST, brake ASC NULLS LAST)
), seg AS (
  SELECT *, coalesce(sqrt((x - px) * (x - px) + (y - py) * (y - py)), 0.0) AS seg_dist FROM idx
), cum AS (
  -- Summed in DECIMAL: a windowed DOUBLE sum here is not sequential, so a zero-length step
  -- could change the last bit and break exact progress ties.
  SELECT *, CAST(sum(CAST(seg_dist AS DECIMAL(38, 12))) OVER (
                   PARTITION BY session_id, driver_number ORDER BY sample_idx
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cum_dist
  FROM seg
)
SELECT session_id, driver_number, sample_idx, time, x, y, speed, rpm, gear, throttle, brake, seg_dist, cum_dist,
       cum_dist / nullif(max(cum_dist) OVER (PARTITION BY session_id, driver_number), 0) AS progress
FROM cum
"""

SECTOR_BOUNDARIES = f"""
WITH prog AS ({LAP_PROGRESS}),
lap AS (
  SELECT DISTINCT session_id, driver_number, date_trunc('millisecond', time_start) AS st,
         duration_sector_1 AS s1, duration_sector_2 AS s2
  FROM ({FASTEST_LAP})
), tg AS (
  SELECT session_id, driver_number, 1 AS b, {_plus_seconds('st', 's1')} AS target FROM lap
  UNION ALL
  SELECT session_id, driver_number, 2 AS b, {_plus_seconds('st', 's1 + s2')} AS target FROM lap
), ranked AS (
  SELECT tg.session_id, tg.driver_number, tg.b, p.sample_idx,
         row_number() OVER (PARTITION BY tg.session_id, tg.driver_number, tg.b
                            ORDER BY abs(date_diff('microsecond', tg.target, p.time)), p.time DESC,
                                     p.sample_idx DESC) AS r
  FROM tg JOIN prog p ON p.session_id = tg.session_id AND p.driver_number = tg.driver_number
  WHERE tg.target IS NOT NULL
), picked AS (
  SELECT session_id, driver_number, max(CASE WHEN b = 1 THEN sample_idx END) AS i1,
         max(CASE WHEN b = 2 THEN sample_idx END) AS i2
  FROM ranked WHERE r = 1 GROUP BY session_id, driver_number
), traces AS (
  SELECT DISTINCT p.session_id, p.driver_number FROM prog p
  JOIN (SELECT DISTINCT session_id, driver_number FROM lap) l
    ON p.session_id = l.session_id AND p.driver_number = l.driver_number
)
SELECT t.session_id, t.driver_number, k.i1, k.i2
FROM traces t LEFT JOIN picked k ON t.session_id = k.session_id AND t.driver_number = k.driver_number
"""

_SECTOR = """CAST(CASE WHEN b.i1 IS NULL OR b.i2 IS NULL THEN NULL WHEN p.sample_idx < b.i1 THEN 1
     WHEN p.sample_idx < b.i2 THEN 2 ELSE 3 END AS BIGINT)"""

SECTOR_SEGMENTS = f"""
SELECT p.session_id, p.driver_number, p.sample_idx, p.x, p.y, {_SECTOR} AS sector
FROM ({LAP_PROGRESS}) p LEFT JOIN ({SECTOR_BOUNDARIES}) b
  ON p.session_id = b.session_id AND p.driver_number = b.driver_number
"""

SESSION_REPORT = f"""
SELECT p.session_id, p.driver_number, p.sample_idx, p.time, p.x, p.y, p.speed, p.rpm, p.gear, p.throttle,
       p.brake, p.seg_dist, p.cum_dist, p.progress, {_SECTOR} AS sector, m.time_start, m.lap_duration,
       m.duration_sector_1, m.duration_sector_2, m.duration_sector_3, m.compound, m.tyre_age
FROM ({LAP_PROGRESS}) p
LEFT JOIN ({SECTOR_BOUNDARIES}) b ON p.session_id = b.session_id AND p.driver_number = b.driver_number
JOIN (SELECT DISTINCT session_id, driver_number, time_start, lap_duration, duration_sector_1, duration_sector_2,
             duration_sector_3, compound, tyre_age FROM ({FASTEST_LAP_METADATA})) m
  ON p.session_id = m.session_id AND p.driver_number = m.driver_number
"""


def _long(axis: str) -> str:
    parts = [f"SELECT session_id, driver_number, sample_idx, {axis}, '{name}' AS metric, {col} AS value FROM prog"
             for name, col in (("SPEED", "speed"), ("THROTTLE", "throttle"), ("GEAR", "gear"), ("BRAKE", "brake"))]
    return f"WITH prog AS ({LAP_PROGRESS})\n" + "\nUNION ALL\n".join(parts)


DRIVER_COMPARISON = _long("progress")
METRIC_TIME_SERIES = _long("time")

ROW_AT_PROGRESS = f"""
WITH prog AS ({LAP_PROGRESS}),
probes AS (
  SELECT DISTINCT session_id, driver_number, probe FROM prog,
  (VALUES (0.0::DOUBLE), (0.25::DOUBLE), (0.5::DOUBLE), (0.75::DOUBLE), (1.0::DOUBLE)) v(probe)
), ranked AS (
  SELECT q.session_id, q.driver_number, q.probe, p.sample_idx, p.progress, p.x, p.y,
         row_number() OVER (PARTITION BY q.session_id, q.driver_number, q.probe
                            ORDER BY abs(p.progress - q.probe), p.sample_idx) AS r
  FROM probes q JOIN prog p ON p.session_id = q.session_id AND p.driver_number = q.driver_number
  WHERE p.progress IS NOT NULL
)
SELECT session_id, driver_number, probe, sample_idx, progress, x, y FROM ranked WHERE r = 1
"""

TRACK_POSITION = f"""
WITH prog AS ({LAP_PROGRESS}),
ranked AS (
  SELECT p.session_id, p.driver_number, p.sample_idx, r.sample_idx AS ref_sample_idx, r.x AS ref_x, r.y AS ref_y,
         row_number() OVER (PARTITION BY p.session_id, p.driver_number, p.sample_idx
                            ORDER BY abs(p.progress - r.progress), r.sample_idx) AS k
  FROM prog p JOIN prog r ON r.session_id = p.session_id AND r.driver_number = 81
  WHERE p.progress IS NOT NULL AND r.progress IS NOT NULL
)
SELECT session_id, driver_number, sample_idx, ref_sample_idx, ref_x, ref_y FROM ranked WHERE k = 1
"""

LAP_TIME_DELTA = f"""
WITH timed AS (
  SELECT session_id, driver_number, sample_idx, progress,
         date_diff('microsecond', min(time) OVER (PARTITION BY session_id, driver_number), time) / 1000000 AS elapsed
  FROM ({LAP_PROGRESS})
), refs AS (
  SELECT session_id, progress AS p, arg_min(elapsed, sample_idx) AS early, arg_max(elapsed, sample_idx) AS late
  FROM timed WHERE driver_number = 81 AND progress IS NOT NULL GROUP BY ALL
), around AS (
  SELECT t.session_id, t.driver_number, t.sample_idx, t.progress, t.elapsed,
         max(r) FILTER (r.p <= t.progress) AS lo, min(r) FILTER (r.p > t.progress) AS hi
  FROM timed t JOIN (SELECT session_id, {{'p': p, 'early': early, 'late': late}} AS r FROM refs) r USING (session_id)
  WHERE t.progress IS NOT NULL GROUP BY ALL
), found AS (
  SELECT *, CASE WHEN lo.p = progress THEN lo.early
                 ELSE lo.late + (hi.early - lo.late) * (progress - lo.p) / (hi.p - lo.p) END AS ref_elapsed
  FROM around
)
SELECT session_id, driver_number, sample_idx, progress, elapsed, ref_elapsed, elapsed - ref_elapsed AS delta FROM found
"""

NEAREST_BY_TIME = """
WITH probes AS (
  SELECT DISTINCT session_key, driver_number, lap_number, date_start FROM lap_times WHERE date_start IS NOT NULL
), ranked AS (
  SELECT p.session_key AS session_id, p.driver_number, p.lap_number, p.date_start AS probe_time,
         l.date AS sample_time, date_diff('microsecond', p.date_start, l.date) AS gap_us, l.x, l.y,
         row_number() OVER (PARTITION BY p.session_key, p.driver_number, p.lap_number, p.date_start
                            ORDER BY abs(date_diff('microsecond', p.date_start, l.date)), l.date DESC,
                                     l.x ASC NULLS LAST, l.y ASC NULLS LAST) AS r
  FROM probes p JOIN location_samples l ON l.session_key = p.session_key AND l.driver_number = p.driver_number
)
SELECT session_id, driver_number, lap_number, probe_time, sample_time, gap_us, x, y FROM ranked WHERE r = 1
"""
