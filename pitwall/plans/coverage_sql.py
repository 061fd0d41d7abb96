"""Reference SQL (DuckDB dialect) for what is missing from the telemetry feeds."""

TELEMETRY_COVERAGE = """
WITH samples AS (
  SELECT session_key, driver_number, date, coalesce(max(speed), 0) > 0 AS moving FROM car_samples GROUP BY ALL
), gaps AS (
  SELECT *, date_diff('microsecond', lag(date) OVER (PARTITION BY session_key, driver_number ORDER BY date), date) / 1000000 AS gap,
         moving AND NOT EXISTS (FROM location_samples l WHERE l.driver_number = s.driver_number AND l.date = s.date) AS lost
  FROM samples s
), counts AS (
  SELECT session_key, driver_number, count(*) AS samples, count_if(moving) AS moving_samples, count_if(lost) AS lost_samples,
         max(gap) AS longest_gap FROM gaps GROUP BY ALL
), laps AS (
  SELECT session_key, driver_number, lap_number, bool_or(EXISTS (
           FROM samples s WHERE s.session_key = l.session_key AND s.driver_number = l.driver_number AND s.date BETWEEN
             l.date_start AND l.date_start + to_microseconds(CAST(round(l.lap_duration * 1000000) AS BIGINT)))) AS covered
  FROM lap_times l WHERE date_start IS NOT NULL AND lap_duration > 0 AND isfinite(lap_duration) GROUP BY ALL
), timed AS (
  SELECT session_key, driver_number, count(*) AS timed_laps, count_if(NOT covered) AS empty_laps FROM laps GROUP BY ALL
)
SELECT session_key AS session_id, driver_number, coalesce(samples, 0) AS samples, coalesce(moving_samples, 0) AS moving_samples,
       coalesce(lost_samples, 0) AS lost_samples, longest_gap, coalesce(timed_laps, 0) AS timed_laps, coalesce(empty_laps, 0) AS empty_laps
FROM (SELECT session_key, driver_number FROM lap_times UNION SELECT session_key, driver_number FROM car_samples)
LEFT JOIN counts USING (session_key, driver_number) LEFT JOIN timed USING (session_key, driver_number)
"""
