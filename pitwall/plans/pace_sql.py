"""Reference SQL (DuckDB dialect) for the pace of drivers, over the raw tables registered as
views under their file names."""


def _newest(table: str) -> str:
    return f"""(SELECT DISTINCT t.* FROM {table} t JOIN (
      SELECT session_key, driver_number, max(time_loaded) AS newest FROM {table} GROUP BY ALL) n
      ON t.session_key = n.session_key AND t.driver_number = n.driver_number
      AND t.time_loaded IS NOT DISTINCT FROM n.newest)"""


SESSION_PACE = f"""
WITH timed AS (SELECT * FROM {_newest('lap_times')} WHERE lap_duration > 0 AND isfinite(lap_duration)),
fastest AS (SELECT session_key, min(lap_duration) AS best FROM timed GROUP BY session_key)
SELECT session_key AS session_id, driver_number, count(*) AS timed_laps,
  round(quantile_cont(lap_duration, 0.5), 6) AS median_duration,
  round(quantile_cont(lap_duration, 0.75) - quantile_cont(lap_duration, 0.25), 6) AS spread_duration,
  min(lap_duration) AS best_duration, min(lap_duration) - any_value(best) AS gap_to_fastest
FROM timed JOIN fastest USING (session_key) GROUP BY session_key, driver_number
"""

SECTOR_BEST = f"""
SELECT *, best_sector_1 + best_sector_2 + best_sector_3 AS theoretical_best FROM (
  SELECT session_key AS session_id, driver_number,
    {', '.join(f'min(duration_sector_{i}) FILTER (duration_sector_{i} > 0 AND isfinite(duration_sector_{i})) AS best_sector_{i}'
               for i in (1, 2, 3))}
  FROM {_newest('lap_times')} GROUP BY session_key, driver_number)
"""

STINT_DEGRADATION = f"""
WITH stints AS (SELECT *, row_number() OVER () AS stint FROM {_newest('tyre_stints')}),
laps AS (SELECT * FROM {_newest('lap_times')} WHERE lap_duration > 0 AND isfinite(lap_duration)),
inside AS (SELECT stint, lap_duration, tyre_age_at_start + lap_number - lap_start AS age FROM stints JOIN laps
  ON stints.session_key = laps.session_key AND stints.driver_number = laps.driver_number
  AND lap_start < lap_number AND lap_number < lap_end WHERE tyre_age_at_start IS NOT NULL)
SELECT session_key AS session_id, driver_number, stint_number, compound, count(age) AS laps,
  CASE WHEN count(DISTINCT age) > 1 THEN round(regr_slope(lap_duration, age), 6) END AS slope
FROM stints LEFT JOIN inside USING (stint) GROUP BY stint, session_key, driver_number, stint_number, compound
"""

RACE_LAP_CHART = f"""
WITH laps AS (
  SELECT session_key, driver_number, lap_number, min(date_start) AS start,
    min(date_start + to_microseconds(CAST(round(lap_duration * 1000000) AS BIGINT))) FILTER (lap_duration > 0 AND isfinite(lap_duration)) AS timed
  FROM {_newest('lap_times')}
  WHERE session_key IN (SELECT session_key FROM race_sessions WHERE trim(upper(session_type)) IN ('RACE', 'SPRINT')) GROUP BY ALL
), ends AS (
  SELECT l.session_key, l.driver_number, l.lap_number, coalesce(l.timed, n.start) AS lap_end FROM laps l LEFT JOIN laps n
    ON n.session_key = l.session_key AND n.driver_number = l.driver_number AND n.lap_number = l.lap_number + 1
)
SELECT e.session_key AS session_id, e.driver_number, e.lap_number, e.lap_end,
  CASE WHEN e.lap_end IS NOT NULL THEN 1 + count(o.lap_end) END AS position,
  CASE WHEN e.lap_end IS NOT NULL THEN coalesce(date_diff('microsecond', min(o.lap_end), e.lap_end) / 1000000, 0) END AS gap_to_leader,
  date_diff('microsecond', max(o.lap_end), e.lap_end) / 1000000 AS interval
FROM ends e LEFT JOIN ends o ON o.session_key = e.session_key AND o.lap_number = e.lap_number AND o.lap_end < e.lap_end
GROUP BY e.session_key, e.driver_number, e.lap_number, e.lap_end
"""

SEASON_HEAD_TO_HEAD = f"""
WITH best AS (
  SELECT session_key, driver_number, min(lap_duration) AS best FROM {_newest('lap_times')}
  WHERE lap_duration > 0 AND isfinite(lap_duration) GROUP BY ALL
), types AS (
  SELECT DISTINCT session_key, trim(upper(session_type)) AS session_type FROM race_sessions
  WHERE upper(session_type) LIKE '%QUALIFYING%' OR upper(session_type) LIKE '%PRACTICE%'
)
SELECT session_type, a.driver_number AS driver_a, b.driver_number AS driver_b, count(*) AS sessions,
  count_if(a.best < b.best) AS a_faster, count_if(b.best < a.best) AS b_faster, round(median(b.best - a.best), 6) AS median_gap
FROM types JOIN best a USING (session_key) JOIN best b USING (session_key) WHERE a.driver_number < b.driver_number GROUP BY ALL
"""
