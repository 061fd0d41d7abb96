"""Declared schemas of the raw tables, the API landing records and the manifest.

Every field is nullable so that bad rows still reach the data-quality checks.
Timestamps are ``timestamp_ntz`` holding UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, B, TS = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_KEYS = (("session_key", L), ("meeting_key", L))
_DRIVER_KEYS = _KEYS + (("driver_number", L),)
_LOADED = (("time_loaded", TS),)

SESSION_FIELDS = (
    ("session_type", S), ("session_name", S), ("date_start", TS), ("date_end", TS),
    ("circuit_key", L), ("circuit_short_name", S), ("country_key", L), ("country_code", S),
    ("location", S), ("year", L),
)
DRIVER_FIELDS = (
    ("full_name", S), ("first_name", S), ("last_name", S), ("name_acronym", S),
    ("broadcast_name", S), ("team_name", S),
)
LAP_FIELDS = (
    ("date_start", TS), ("lap_number", L), ("lap_duration", D), ("duration_sector_1", D),
    ("duration_sector_2", D), ("duration_sector_3", D), ("i1_speed", L), ("i2_speed", L),
    ("st_speed", L), ("is_pit_out_lap", B),
)
STINT_FIELDS = (
    ("stint_number", L), ("lap_start", L), ("lap_end", L), ("compound", S), ("tyre_age_at_start", L),
)
RESULT_FIELDS = (
    ("position", L), ("number_of_laps", L), ("duration_q1", D), ("duration_q2", D),
    ("duration_q3", D), ("dnf", B), ("dns", B), ("dsq", B),
)
FP3_FIELDS = (
    ("position", L), ("duration", D), ("number_of_laps", L), ("dnf", B), ("dns", B), ("dsq", B),
)
CAR_FIELDS = (
    ("date", TS), ("speed", L), ("rpm", L), ("n_gear", L), ("throttle", L), ("brake", L), ("drs", L),
)
LOCATION_FIELDS = (("date", TS), ("x", D), ("y", D), ("z", D))

# The eight raw tables under the names the models use.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "sessions": _struct(*_KEYS, *SESSION_FIELDS, *_LOADED),
    "drivers": _struct(*_DRIVER_KEYS, *DRIVER_FIELDS, *_LOADED),
    "laps": _struct(*_DRIVER_KEYS, *LAP_FIELDS, *_LOADED),
    "stint": _struct(*_DRIVER_KEYS, *STINT_FIELDS, *_LOADED),
    "session_result": _struct(*_DRIVER_KEYS, *RESULT_FIELDS, *_LOADED),
    "fp3_result": _struct(*_DRIVER_KEYS, *FP3_FIELDS),
    "car_telemetry": _struct(*_DRIVER_KEYS, *CAR_FIELDS, *_LOADED),
    "car_location": _struct(*_DRIVER_KEYS, *LOCATION_FIELDS, *_LOADED),
}

# File names of the raw tables in a data folder, by model name.
RAW_FILES: dict[str, str] = {
    "sessions": "race_sessions",
    "drivers": "session_drivers",
    "laps": "lap_times",
    "stint": "tyre_stints",
    "session_result": "session_results",
    "fp3_result": "fp3_results",
    "car_telemetry": "car_samples",
    "car_location": "location_samples",
}

API_RESPONSES = _struct(
    ("response_id", L), ("endpoint", S), ("session_key", L), ("driver_number", L),
    ("requested_at", TS), ("status_code", L), ("body", S),
)

MANIFEST = _struct(
    ("prefix", S), ("endpoint", S), ("year", L), ("ingestion_week", S), ("session_key", L),
    ("driver_number", L), ("status", S), ("part_count", L), ("record_count", L), ("completed_at", TS),
)

# Record schemas of the API endpoints as landed. Timestamps arrive as ISO text with an
# offset and are declared as zoned timestamps so that the offset is honoured; they are
# converted to zone-less UTC after parsing. session_result carries its times as one JSON
# value (an array of the three qualifying times, or a single time) kept as text and split
# into duration_q1..q3 when loaded.
_ZONED = T.TimestampType()


def _landing(fields) -> tuple:
    return tuple((n, _ZONED if isinstance(t, T.TimestampNTZType) else t) for n, t in fields)


ENDPOINT_SCHEMAS: dict[str, T.StructType] = {
    "sessions": _struct(*_KEYS, *_landing(SESSION_FIELDS)),
    "drivers": _struct(*_DRIVER_KEYS, *DRIVER_FIELDS),
    "laps": _struct(*_DRIVER_KEYS, *_landing(LAP_FIELDS)),
    "stints": _struct(*_DRIVER_KEYS, *STINT_FIELDS),
    "session_result": _struct(
        *_DRIVER_KEYS, ("position", L), ("number_of_laps", L), ("duration", S),
        ("dnf", B), ("dns", B), ("dsq", B),
    ),
    "car_data": _struct(*_DRIVER_KEYS, *_landing(CAR_FIELDS)),
    "location": _struct(*_DRIVER_KEYS, *_landing(LOCATION_FIELDS)),
}

# API endpoint -> raw table it feeds.
ENDPOINT_TABLES: dict[str, str] = {
    "sessions": "sessions",
    "drivers": "drivers",
    "laps": "laps",
    "stints": "stint",
    "session_result": "session_result",
    "car_data": "car_telemetry",
    "location": "car_location",
}
