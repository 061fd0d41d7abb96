"""Staging models: one-to-one projections of the raw tables.

Each renames ``session_key``/``meeting_key`` to ``session_id``/``meeting_id`` and keeps
every row, repeats and reloads included. Sessions and drivers gain a surrogate key over
(session, [driver,] load time) and upper-cased labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import surrogate_key, upper_text

_TS = T.TimestampNTZType()


def stg_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        surrogate_key("session_key", (F.col("time_loaded"), _TS)).alias("session_sk"),
        F.col("session_key").alias("session_id"),
        upper_text("session_type").alias("session_type"),
        upper_text("session_name").alias("session_name"),
        "date_start",
        "date_end",
        F.col("meeting_key").alias("meeting_id"),
        F.col("circuit_key").alias("circuit_id"),
        upper_text("circuit_short_name").alias("circuit_name"),
        F.col("country_key").alias("country_id"),
        "country_code",
        upper_text("location").alias("city"),
        "year",
        "time_loaded",
    )


def stg_drivers(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        surrogate_key("session_key", "driver_number", (F.col("time_loaded"), _TS)).alias("driver_sk"),
        F.col("session_key").alias("session_id"),
        F.col("meeting_key").alias("meeting_id"),
        upper_text("full_name").alias("full_name"),
        upper_text("first_name").alias("first_name"),
        upper_text("last_name").alias("last_name"),
        "driver_number",
        "name_acronym",
        upper_text("broadcast_name").alias("broadcast_name"),
        upper_text("team_name").alias("team_name"),
        "time_loaded",
    )


def stg_laps(laps: DataFrame) -> DataFrame:
    return laps.select(
        F.col("session_key").alias("session_id"),
        F.col("meeting_key").alias("meeting_id"),
        "driver_number",
        F.col("date_start").alias("time_start"),
        "lap_number",
        "lap_duration",
        "duration_sector_1",
        "duration_sector_2",
        "duration_sector_3",
        "i1_speed",
        "i2_speed",
        "st_speed",
        "is_pit_out_lap",
        "time_loaded",
    )


def stg_stints(stints: DataFrame) -> DataFrame:
    return stints.select(
        F.col("session_key").alias("session_id"),
        F.col("meeting_key").alias("meeting_id"),
        "driver_number",
        "stint_number",
        "lap_start",
        "lap_end",
        "compound",
        "tyre_age_at_start",
        "time_loaded",
    )


def stg_session_result(results: DataFrame) -> DataFrame:
    return results.select(
        F.col("session_key").alias("session_id"),
        F.col("meeting_key").alias("meeting_id"),
        "driver_number",
        "position",
        "number_of_laps",
        "duration_q1",
        "duration_q2",
        "duration_q3",
        F.col("dnf").alias("is_dnf"),
        F.col("dns").alias("is_dns"),
        F.col("dsq").alias("is_dsq"),
        "time_loaded",
    )


def stg_fp3_result(fp3: DataFrame) -> DataFrame:
    return fp3.select(
        F.col("session_key").alias("session_id"),
        F.col("meeting_key").alias("meeting_id"),
        "driver_number",
        "position",
        "duration",
        "number_of_laps",
        F.col("dnf").alias("is_dnf"),
        F.col("dns").alias("is_dns"),
        F.col("dsq").alias("is_dsq"),
    )


def stg_car_telemetry(car: DataFrame) -> DataFrame:
    return car.select(
        F.col("session_key").alias("session_id"),
        F.col("meeting_key").alias("meeting_id"),
        "driver_number",
        F.col("date").alias("time"),
        "speed",
        "rpm",
        "n_gear",
        "throttle",
        "brake",
        "drs",
        "time_loaded",
    )


def stg_car_location(location: DataFrame) -> DataFrame:
    return location.select(
        F.col("date").alias("time"),
        F.col("session_key").alias("session_id"),
        F.col("meeting_key").alias("meeting_id"),
        "driver_number",
        "x",
        "y",
        "z",
        "time_loaded",
    )


# Staging model name -> (raw table, projection).
STAGING_MODELS = {
    "stg_sessions": ("sessions", stg_sessions),
    "stg_drivers": ("drivers", stg_drivers),
    "stg_laps": ("laps", stg_laps),
    "stg_stints": ("stint", stg_stints),
    "stg_session_result": ("session_result", stg_session_result),
    "stg_fp3_result": ("fp3_result", stg_fp3_result),
    "stg_car_telemetry": ("car_telemetry", stg_car_telemetry),
    "stg_car_location": ("car_location", stg_car_location),
}


def register_staging_views(raw, prefix: str = "") -> dict[str, DataFrame]:
    """Expose every staging model as a temporary view over its raw table.

    ``raw`` maps raw table names to DataFrames (e.g. a ``RawTables``). Returns the views."""
    views = {}
    for name, (table, project) in STAGING_MODELS.items():
        df = project(raw[table])
        df.createOrReplaceTempView(prefix + name)
        views[name] = df
    return views
