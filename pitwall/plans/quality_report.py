"""All declared checks of the raw tables, staging models and marts, as one report.

The catalogue below lists every check (162 declared on columns and models, plus the two
cross-table tests). The report evaluates them per object with as few passes as possible:
all not-null and range rules of one object are ``count_if`` columns of a single aggregate;
repeated keys, accepted values and relationships are small grouped aggregates. Marts are
checked as built (pass the written tables), the way a build is tested after it runs.

Failures count what the check would list: NULL rows for not_null, repeated values or keys
for unique checks, distinct bad values for accepted values, child rows without a parent for
relationships, and false rows for range rules (NULL passes).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans import quality, staging
from pitwall.sources.schemas import RAW_FILES


@dataclass(frozen=True)
class Check:
    obj: str                    # object checked (raw table, staging model or mart)
    kind: str                   # not_null, unique, unique_combination, accepted_values, relationships, expression
    target: str                 # column, comma-separated columns, or expression
    values: tuple = ()          # accepted values, or the parent (object, column) of a relationship
    where: str | None = None    # row filter of a range rule


def _not_null(obj, *cols):
    return [Check(obj, "not_null", c) for c in cols]


def _rule(obj, column, expr, where=None):
    return Check(obj, "expression", f"{column} {expr}", where=where)


def _telemetry_checks(obj: str, driver: int) -> list[Check]:
    return [
        Check(obj, "unique_combination", "session_id,driver_number,time"),
        *_not_null(obj, "session_id", "meeting_id", "driver_number", "time", "speed", "throttle", "brake", "rpm",
                   "n_gear", "x", "y"),
        Check(obj, "relationships", "session_id", ("dim_sessions", "session_id")),
        Check(obj, "accepted_values", "driver_number", (driver,)),
        Check(obj, "accepted_values", "brake", (0, 1)),
        _rule(obj, "speed", "> 0"), _rule(obj, "throttle", "between 0 and 100"), _rule(obj, "rpm", ">= 0"),
        _rule(obj, "n_gear", "between 0 and 8"),
    ]


def _staging_checks() -> list[Check]:
    rel = ("stg_sessions", "session_id")
    return [
        *_not_null("stg_sessions", "session_sk", "session_id", "meeting_id", "session_type", "date_start", "year",
                   "time_loaded"),
        Check("stg_sessions", "unique", "session_sk"),
        Check("stg_sessions", "accepted_values", "session_type", tuple(quality.SESSION_TYPES)),

        Check("stg_drivers", "unique_combination", "session_id,driver_number,time_loaded"),
        *_not_null("stg_drivers", "driver_sk", "session_id", "driver_number", "full_name", "name_acronym",
                   "team_name", "time_loaded"),
        Check("stg_drivers", "unique", "driver_sk"),
        Check("stg_drivers", "relationships", "session_id", rel),

        Check("stg_laps", "unique_combination", "session_id,driver_number,lap_number,time_loaded"),
        *_not_null("stg_laps", "session_id", "meeting_id", "driver_number", "lap_number", "time_start",
                   "time_loaded"),
        Check("stg_laps", "relationships", "session_id", rel),
        _rule("stg_laps", "lap_duration", ">= 0", "lap_duration is not null"),

        Check("stg_stints", "unique_combination", "session_id,driver_number,stint_number,time_loaded"),
        *_not_null("stg_stints", "session_id", "driver_number", "stint_number", "lap_start", "lap_end", "compound",
                   "time_loaded"),
        Check("stg_stints", "relationships", "session_id", rel),
        _rule("stg_stints", "lap_end", ">= lap_start"),
        _rule("stg_stints", "tyre_age_at_start", ">= 0", "tyre_age_at_start is not null"),

        Check("stg_session_result", "unique_combination", "session_id,driver_number,time_loaded"),
        *_not_null("stg_session_result", "session_id", "driver_number", "time_loaded"),
        Check("stg_session_result", "relationships", "session_id", rel),
        _rule("stg_session_result", "position", ">= 1", "position is not null"),
        _rule("stg_session_result", "number_of_laps", ">= 0", "number_of_laps is not null"),

        Check("stg_fp3_result", "unique_combination", "session_id,driver_number"),
        *_not_null("stg_fp3_result", "session_id", "driver_number"),
        Check("stg_fp3_result", "relationships", "session_id", rel),
        _rule("stg_fp3_result", "position", ">= 1", "position is not null"),
        _rule("stg_fp3_result", "number_of_laps", ">= 0", "number_of_laps is not null"),

        Check("stg_car_telemetry", "unique_combination", "session_id,driver_number,time,time_loaded"),
        *_not_null("stg_car_telemetry", "session_id", "meeting_id", "driver_number", "time", "time_loaded"),
        Check("stg_car_telemetry", "relationships", "session_id", rel),
        _rule("stg_car_telemetry", "speed", ">= 0", "speed is not null"),
        _rule("stg_car_telemetry", "throttle", "between 0 and 100", "throttle is not null"),
        Check("stg_car_telemetry", "accepted_values", "brake", (0, 1)),
        _rule("stg_car_telemetry", "n_gear", "between 0 and 8", "n_gear is not null"),

        Check("stg_car_location", "unique_combination", "session_id,driver_number,time,time_loaded"),
        *_not_null("stg_car_location", "session_id", "meeting_id", "driver_number", "time", "x", "y",
                   "time_loaded"),
        Check("stg_car_location", "relationships", "session_id", rel),
    ]


def _mart_checks() -> list[Check]:
    return [
        *_not_null("dim_sessions", "session_sk", "session_id", "session_type", "session_name", "date_start",
                   "date_end", "meeting_id", "circuit_id", "circuit_name", "country_code", "city", "year"),
        Check("dim_sessions", "unique", "session_sk"),

        Check("fastest_lap", "unique_combination", "session_id,driver_number"),
        *_not_null("fastest_lap", "session_id", "session_type", "driver_number", "lap_number", "lap_duration",
                   "duration_sector_1", "duration_sector_2", "duration_sector_3", "compound", "tyre_age", "rn",
                   "time_start"),
        Check("fastest_lap", "relationships", "session_id", ("dim_sessions", "session_id")),
        Check("fastest_lap", "accepted_values", "session_type", ("PRACTICE", "QUALIFYING", "SPRINT QUALIFYING")),
        Check("fastest_lap", "accepted_values", "rn", (1,)),
        _rule("fastest_lap", "lap_duration", "> 0"),
        _rule("fastest_lap", "tyre_age", ">= 0"),

        *_telemetry_checks("telemetry_4", 4),
        *_telemetry_checks("telemetry_81", 81),
    ]


DECLARED_CHECKS: list[Check] = (
    [c for t, cols in quality.RAW_NOT_NULL.items() for c in _not_null(RAW_FILES[t], *cols)]
    + _staging_checks() + _mart_checks()
)

CROSS_TABLE_TESTS = ("laps_have_driver_metadata", "telemetry_locations_match_source")
REPORT_SCHEMA = "object string, check string, target string, failures bigint"


def _row(check: Check, failures) -> DataFrame:
    return failures.select(F.lit(check.obj).alias("object"), F.lit(check.kind).alias("check"),
                           F.lit(check.target).alias("target"), F.col("failures").cast("long"))


# Raw column -> its name in the staging model (other columns keep their names).
STAGED_NAMES = {"session_key": "session_id", "meeting_key": "meeting_id", "date": "time"}


def _count_checks(df: DataFrame, checks: list[tuple[Check, str]]) -> DataFrame:
    """not_null and expression checks evaluated in one aggregate over ``df``.

    Each entry pairs a check with the column (or expression) it reads in ``df``."""
    exprs = []
    for i, (c, target) in enumerate(checks):
        if c.kind == "not_null":
            e = F.count_if(F.col(target).isNull())
        else:
            bad = ~F.expr(target)
            e = F.count_if(F.expr(c.where) & bad if c.where else bad)
        exprs.append(e.cast("long").alias(f"c{i}"))
    return _stacked(df.agg(*exprs), checks)


def _rejected_values(df: DataFrame, checks: list[tuple[Check, str]]) -> DataFrame:
    """accepted_values checks: the number of distinct values outside each accepted set.

    Only rejected values leave the scan, each once per task."""
    found = F.array(*[F.struct(F.lit(i).alias("i"), F.when(~F.col(target).isin(list(c.values)), F.col(target)).cast("string").alias("value"))
                      for i, (c, target) in enumerate(checks)])
    values = df.select(F.inline(F.filter(found, lambda v: v["value"].isNotNull()))).distinct()
    return _stacked(values.agg(*[F.count_if(F.col("i") == i).alias(f"c{i}") for i in range(len(checks))]), checks)


def _stacked(agg: DataFrame, checks: list[tuple[Check, str]]) -> DataFrame:
    """One row per check from one row with the columns c0, c1, ..."""
    stacked = F.array(*[F.struct(F.lit(c.obj).alias("object"), F.lit(c.kind).alias("check"),
                                 F.lit(c.target).alias("target"), F.col(f"c{i}").alias("failures"))
                        for i, (c, _) in enumerate(checks)])
    return agg.select(F.explode(stacked).alias("_c")).select("_c.object", "_c.check", "_c.target", "_c.failures")


def quality_report(raw, marts: dict[str, DataFrame], concurrent_jobs: int = 8) -> DataFrame:
    """(object, check, target, failures) for every declared check, plus the two cross-table
    tests; 0 failures passes. ``raw`` maps raw table names to DataFrames; ``marts`` holds
    dim_sessions, fastest_lap, telemetry_4 and telemetry_81 as built. With
    ``concurrent_jobs`` = 0 the report stays one lazy plan."""
    objects: dict[str, DataFrame] = {RAW_FILES[t]: raw[t] for t in quality.RAW_NOT_NULL}
    for model, (table, project) in staging.STAGING_MODELS.items():
        objects[model] = project(raw[table])
    objects.update(marts)

    # Counting checks share one pass per scanned table: a raw table's not-null checks run
    # on its staging model, which only renames and upper-cases its columns.
    staged_of_raw = {RAW_FILES[table]: model for model, (table, _) in staging.STAGING_MODELS.items()}
    passes: dict[str, list[tuple[Check, str]]] = {}
    for c in DECLARED_CHECKS:
        if c.kind not in ("not_null", "expression", "accepted_values"):
            continue
        if c.obj in staged_of_raw:
            passes.setdefault(staged_of_raw[c.obj], []).append((c, STAGED_NAMES.get(c.target, c.target)))
        else:
            passes.setdefault(c.obj, []).append((c, c.target))
    parts = []
    for source, checks in passes.items():
        sets = [x for x in checks if x[0].kind == "accepted_values"]
        parts.append(_count_checks(objects[source], [x for x in checks if x not in sets]))
        if sets:
            parts.append(_rejected_values(objects[source], sets))

    by_object: dict[str, list[Check]] = {}
    for c in DECLARED_CHECKS:
        by_object.setdefault(c.obj, []).append(c)
    for obj, checks in by_object.items():
        df = objects[obj]
        for c in checks:
            if c.kind in ("unique", "unique_combination"):
                cols = c.target.split(",")
                src = df.filter(F.col(cols[0]).isNotNull()) if c.kind == "unique" else df
                dup = src.groupBy(*cols).count().filter("count > 1")
                parts.append(_row(c, dup.agg(F.count("*").alias("failures"))))
            elif c.kind == "relationships":
                parent_obj, parent_col = c.values
                parent = objects[parent_obj].select(F.col(parent_col).alias("_p")).filter("_p is not null").distinct()
                child = df.filter(F.col(c.target).isNotNull()).groupBy(c.target).agg(F.count("*").alias("_n"))
                orphans = child.join(parent, F.col(c.target) == F.col("_p"), "left_anti")
                parts.append(_row(c, orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures"))))
    tests = {
        "laps_have_driver_metadata": quality.check_laps_have_drivers(raw),
        "telemetry_locations_match_source": quality.check_locations_match(raw, [marts["telemetry_4"], marts["telemetry_81"]]),
    }
    for name, df in tests.items():
        parts.append(df.agg(F.count("*").alias("failures")).select(
            F.lit("tests").alias("object"), F.lit("singular").alias("check"), F.lit(name).alias("target"),
            F.col("failures").cast("long")))
    if not concurrent_jobs:
        return reduce(lambda a, b: a.unionByName(b), parts)
    # Each part is an independent aggregate returning a few count rows; running them as
    # concurrent jobs keeps the cluster busy and keeps each plan small. Only the counts (one
    # row per check) come back to the driver.
    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        rows = [r for chunk in pool.map(lambda df: df.collect(), parts) for r in chunk]
    spark = parts[0].sparkSession
    return spark.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)
