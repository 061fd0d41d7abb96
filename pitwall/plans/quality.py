"""The declared data-quality checks of the raw tables, staging models and marts.

Table names in the results are those of the checked object: raw tables by their stored
names (race_sessions, lap_times, ...), staging models and marts by model name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import quality as q
from pitwall.plans import staging
from pitwall.plans.marts import telemetry_fact, union_telemetry
from pitwall.sources.schemas import RAW_FILES

# Columns each raw table declares not-null, by raw table model name.
RAW_NOT_NULL = {
    "sessions": ["session_key", "meeting_key", "time_loaded"],
    "drivers": ["session_key", "driver_number"],
    "laps": ["session_key", "driver_number", "lap_number"],
    "stint": ["session_key", "driver_number", "stint_number"],
    "session_result": ["session_key", "driver_number"],
    "fp3_result": ["session_key", "driver_number"],
    "car_telemetry": ["session_key", "driver_number", "date"],
    "car_location": ["session_key", "driver_number", "date"],
}

# Accepted session types after upper-casing, and accepted brake values.
SESSION_TYPES = ["PRACTICE", "QUALIFYING", "RACE", "SPRINT", "SPRINT QUALIFYING", "SPRINT SHOOTOUT"]
BRAKE_VALUES = [0, 1]

# Range rules of the staging models: (model, expression).
RANGE_RULES = [
    ("stg_laps", "lap_duration >= 0"),
    ("stg_stints", "lap_end >= lap_start"),
    ("stg_stints", "tyre_age_at_start >= 0"),
    ("stg_session_result", "position >= 1"),
    ("stg_session_result", "number_of_laps >= 0"),
    ("stg_fp3_result", "position >= 1"),
    ("stg_fp3_result", "number_of_laps >= 0"),
    ("stg_car_telemetry", "speed >= 0"),
    ("stg_car_telemetry", "throttle between 0 and 100"),
    ("stg_car_telemetry", "n_gear between 0 and 8"),
]

TELEMETRY_KEY = ["session_id", "driver_number", "time"]


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _staged(raw, model: str) -> DataFrame:
    table, project = staging.STAGING_MODELS[model]
    return project(raw[table])


def check_not_null(raw) -> DataFrame:
    """NULL counts of every column the raw tables declare not-null (21 pairs)."""
    return _union([q.null_counts(raw[t], RAW_FILES[t], cols) for t, cols in RAW_NOT_NULL.items()])


def check_unique(raw) -> DataFrame:
    """Surrogate keys of staged sessions and drivers that occur more than once."""
    return _union([
        q.repeated_values(_staged(raw, "stg_sessions"), "stg_sessions", "session_sk"),
        q.repeated_values(_staged(raw, "stg_drivers"), "stg_drivers", "driver_sk"),
    ])


def _checked_facts(raw) -> DataFrame:
    """The telemetry facts of drivers 4 and 81 as one join: the driver filter sits on the car
    row and the driver is part of the join key, so this equals the union of the two
    per-driver facts while scanning each feed once."""
    return telemetry_fact(raw["car_telemetry"], raw["car_location"], [4, 81])


def check_unique_combination(raw) -> DataFrame:
    """(session, driver, time) keys found more than once in the telemetry facts of 4 and 81.

    The key holds the driver, so grouping both facts at once finds the same repeats."""
    repeated = q.repeated_keys(_checked_facts(raw), TELEMETRY_KEY)
    return repeated.select(F.concat(F.lit("telemetry_"), F.col("driver_number").cast("string")).alias("table_name"),
                           *TELEMETRY_KEY, "n")


def check_accepted_values(raw) -> DataFrame:
    """Session types and brake values outside their accepted sets."""
    return _union([
        q.rejected_values(_staged(raw, "stg_sessions"), "stg_sessions", "session_type", SESSION_TYPES),
        q.rejected_values(_staged(raw, "stg_car_telemetry"), "stg_car_telemetry", "brake", BRAKE_VALUES),
    ])


def check_relationships(raw) -> DataFrame:
    """Staged rows whose session has no staged session row, per model and session."""
    parent = _staged(raw, "stg_sessions")
    children = [m for m in staging.STAGING_MODELS if m != "stg_sessions"]
    return _union([q.orphan_keys(_staged(raw, m), parent, m, "session_id") for m in children])


def check_expression(raw) -> DataFrame:
    """Rows breaking each declared range rule (10 rules)."""
    by_model: dict[str, list[str]] = {}
    for model, expr in RANGE_RULES:
        by_model.setdefault(model, []).append(expr)
    return _union([q.expression_failures(_staged(raw, m), m, exprs) for m, exprs in by_model.items()])


def check_laps_have_drivers(raw) -> DataFrame:
    """(session, driver) pairs with laps but no driver record."""
    pairs = raw["laps"].select("session_key", "driver_number").distinct()
    drivers = raw["drivers"].select("session_key", "driver_number").distinct()
    return pairs.join(drivers, ["session_key", "driver_number"], "left_anti").select(
        F.col("session_key").alias("session_id"), "driver_number")


def check_locations_match(raw, facts: list[DataFrame] | None = None) -> DataFrame:
    """Telemetry fact rows of drivers 4 and 81 whose position has no identical source row in
    the same session; a NULL coordinate is always a violation. ``facts`` are the facts as
    built; without them they are derived from the raw tables."""
    facts = union_telemetry(facts or [_checked_facts(raw)])
    return q.missing_matches(facts, raw["car_location"], [
        ("session_id", "session_key"), ("driver_number", "driver_number"), ("time", "date"), ("x", "x"), ("y", "y")])
