"""Marts: the session dimension, each driver's fastest lap, and the telemetry fact.

All inputs are raw tables (``session_key``/``meeting_key`` naming); outputs use the
staged names (``session_id``/``meeting_id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import tyre_age, upper_text
from pitwall.operators.ranking import first_per_group, nulls_last_key
from pitwall.operators.sizing import stored
from pitwall.plans.staging import stg_sessions

TIMED_SESSION_MARKERS = ("QUALIFYING", "PRACTICE")
LAP_KEY = ["session_id", "driver_number"]


def dim_sessions(sessions: DataFrame) -> DataFrame:
    """One row per loaded session record (no de-duplication), without country id and load time."""
    return stg_sessions(sessions).select(
        "session_sk", "session_id", "session_type", "session_name", "date_start", "date_end",
        "meeting_id", "circuit_id", "circuit_name", "country_code", "city", "year",
    )


def timed_sessions(sessions: DataFrame) -> DataFrame:
    """Session rows whose upper-cased type contains QUALIFYING or PRACTICE (sprint qualifying
    included; race, sprint and shootout types and NULL excluded). Reloads repeat."""
    st = upper_text("session_type")
    cond = None
    for marker in TIMED_SESSION_MARKERS:
        c = st.contains(marker)
        cond = c if cond is None else (cond | c)
    return sessions.select(F.col("session_key").alias("session_id"), st.alias("session_type")).filter(cond)


def laps_with_session(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Laps of timed sessions, one row per (lap row, timed-session row) with the same session."""
    timed = timed_sessions(sessions)
    lap = laps.select(
        F.col("session_key").alias("session_id"), "driver_number", "lap_number", "lap_duration",
        "duration_sector_1", "duration_sector_2", "duration_sector_3", F.col("date_start").alias("time_start"),
    )
    # The session side is one row per loaded session record: far smaller than the laps, so
    # the planner's size-checked broadcast applies without a hint.
    return lap.join(timed, "session_id", "inner").select(
        "session_id", "session_type", "driver_number", "lap_number", "lap_duration",
        "duration_sector_1", "duration_sector_2", "duration_sector_3", "time_start",
    )


def _lap_order():
    return [*nulls_last_key(F.col("lap_duration")), F.col("lap_number")]


def rank_laps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every timed lap with ``rn``: its 1-based position within (session, driver) by duration
    ascending, NULL last, then lap number.

    Exact copies of a lap (reloads, a session loaded twice) are collapsed with a count before
    the per-driver window, combined map-side, and take consecutive ranks afterwards; the
    ordered pass sees each distinct lap once however many copies there are."""
    timed = laps_with_session(laps, sessions)
    distinct = timed.groupBy(*timed.columns).agg(F.count("*").alias("_copies"))
    # Columns after the lap number only order copies of the same lap.
    order = [F.asc_nulls_last("lap_duration"), F.asc("lap_number"),
             *[F.asc_nulls_first(c) for c in ("session_type", "time_start", "duration_sector_1",
                                              "duration_sector_2", "duration_sector_3")]]
    w = Window.partitionBy(*LAP_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    first = distinct.withColumn("_first", F.coalesce(F.sum("_copies").over(w), F.lit(0)).cast("long") + 1)
    ranked = first.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
    return ranked.select("session_id", "session_type", "driver_number", "lap_number", "lap_duration",
                         "time_start", (F.col("_first") + F.col("_copy")).alias("rn"))


def _in_stint(inclusive: bool):
    lap, start, end = F.col("lap_number"), F.col("lap_start"), F.col("lap_end")
    if inclusive:
        return (start <= lap) & (lap <= end)
    return (start < lap) & (lap < end)


def lap_stint_join(laps: DataFrame, stints: DataFrame, inclusive: bool = False) -> DataFrame:
    """Each lap with every stint of the same session and driver whose lap range holds the lap
    strictly inside (lap_start < lap < lap_end), or within it including its ends with
    ``inclusive``; tyre age on that lap."""
    lap = laps.select(F.col("session_key").alias("session_id"), "driver_number", "lap_number", "lap_duration")
    st = stints.select(F.col("session_key").alias("session_id"), "driver_number", "stint_number", "lap_start",
                       "lap_end", "compound", "tyre_age_at_start")
    joined = lap.join(st, LAP_KEY, "inner").filter(_in_stint(inclusive))
    return joined.select("session_id", "driver_number", "lap_number", "lap_duration", "stint_number", "compound",
                         tyre_age().alias("tyre_age"))


FASTEST_LAP_COLUMNS = [
    "session_id", "session_type", "driver_number", "lap_number", "lap_duration", "duration_sector_1",
    "duration_sector_2", "duration_sector_3", "compound", "tyre_age", "rn", "time_start",
]


def best_laps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """The rank-1 lap of every (session, driver) of the timed sessions: duration ascending,
    NULL last, then lap number. A group whose durations are all NULL still has a winner."""
    timed = laps_with_session(laps, sessions)
    payload = ["session_type", "lap_number", "lap_duration", "duration_sector_1", "duration_sector_2",
               "duration_sector_3", "time_start"]
    # Remaining columns make the choice among copies of the same lap deterministic.
    order = [*_lap_order(), F.col("session_type"), F.col("time_start"), F.col("duration_sector_1"),
             F.col("duration_sector_2"), F.col("duration_sector_3")]
    return first_per_group(timed, LAP_KEY, order, payload).withColumn("rn", F.lit(1).cast("long"))


def fastest_lap_from_best(best: DataFrame, stints: DataFrame, inclusive: bool = False) -> DataFrame:
    """Attach the stint that holds the best lap strictly inside its lap range. A best lap that
    opens or closes its stint drops the driver; several matching stints give several rows.
    ``inclusive`` also matches the range ends (overlapping stints may then match twice)."""
    st = stints.select(F.col("session_key").alias("session_id"), "driver_number", "lap_start", "lap_end",
                       "compound", "tyre_age_at_start")
    joined = best.join(st, LAP_KEY, "inner").filter(_in_stint(inclusive))
    return joined.withColumn("tyre_age", tyre_age()).select(*FASTEST_LAP_COLUMNS)


def fastest_lap(laps: DataFrame, sessions: DataFrame, stints: DataFrame, inclusive: bool = False) -> DataFrame:
    """Each driver's fastest lap of every practice or qualifying session, ranked before the
    stint join (strict lap range unless ``inclusive``), with compound and tyre age."""
    return fastest_lap_from_best(best_laps(laps, sessions), stints, inclusive)


def moving_samples(car: DataFrame, drivers: Sequence[int] | None = None) -> DataFrame:
    """Car samples with speed > 0 (NULL speed dropped) of the selected drivers (all by default)."""
    out = car.filter(F.col("speed") > 0)
    if drivers is not None:
        out = out.filter(F.col("driver_number").isin(list(drivers)))
    return out.select(
        F.col("session_key").alias("session_id"), F.col("meeting_key").alias("meeting_id"), "driver_number",
        F.col("date").alias("time"), "speed", "rpm", "n_gear", "throttle", "brake", "drs",
    )


TELEMETRY_COLUMNS = ["session_id", "meeting_id", "driver_number", "time", "speed", "throttle", "brake", "rpm",
                     "n_gear", "drs", "x", "y"]


def telemetry_fact(car: DataFrame, location: DataFrame, drivers: Sequence[int] | None = None) -> DataFrame:
    """Moving car samples joined to position samples of the same driver at exactly the same
    time. Session is not part of the key, so a position filed under another session still
    matches; copies multiply; unmatched samples are lost.

    Both feeds are large: this is a sort-merge join on (driver_number, time). The key is
    nearly unique, so a hot session or driver spreads over all tasks."""
    cars = moving_samples(car, drivers)
    loc = location.select("driver_number", F.col("date").alias("time"), "x", "y")
    if drivers is not None:
        loc = loc.filter(F.col("driver_number").isin(list(drivers)))
    return cars.join(loc, ["driver_number", "time"], "inner").select(*TELEMETRY_COLUMNS)


def telemetry_location_join(car: DataFrame, location: DataFrame) -> DataFrame:
    """Every car sample with every position sample of the same driver at exactly the same time,
    whatever their sessions; no speed filter; NULL coordinates kept."""
    cars = car.select(F.col("session_key").alias("session_id"), "driver_number", F.col("date").alias("time"),
                      "speed", "throttle", "brake", "rpm", "n_gear", "drs")
    loc = location.select(F.col("session_key").alias("loc_session_id"), "driver_number",
                          F.col("date").alias("time"), "x", "y")
    return cars.join(loc, ["driver_number", "time"], "inner").select(
        "session_id", "loc_session_id", "driver_number", "time", "speed", "throttle", "brake", "rpm", "n_gear",
        "drs", "x", "y")


def union_telemetry(facts: Sequence[DataFrame]) -> DataFrame:
    """Bag union of per-driver telemetry facts, projected to positions."""
    cols = ["session_id", "driver_number", "time", "x", "y"]
    out = facts[0].select(*cols)
    for f in facts[1:]:
        out = out.unionByName(f.select(*cols))
    return out


#: Samples among which one task looks for exact repeats, about.
SAMPLES_PER_TASK = 500_000


def latest_load_samples(car: DataFrame) -> DataFrame:
    """Car samples of the newest load of each (session, driver); exact repeats count once.

    The newest load time is an aggregate (combined map-side, one row per session and driver)
    joined back on the entity key: stored and broadcast while small, so a hot session is never
    gathered into one task; beyond the limit the join shuffles and adaptive execution splits
    the hot key. Repeats are looked for among samples of the same time, dealt over as many tasks
    as the feed has rows for: a hot session spreads over all of them, and the memory of a task
    stays the same however large the feed or its files are."""
    newest = stored(car.groupBy("session_key", "driver_number").agg(
        F.max("time_loaded").alias("_newest"), F.count("*").alias("_samples")))
    tasks = 1 + (newest.agg(F.sum("_samples")).first()[0] or 0) // SAMPLES_PER_TASK
    kept = car.join(newest, ["session_key", "driver_number"], "inner").filter(F.col("time_loaded") == F.col("_newest"))
    return kept.select("session_key", "meeting_key", "driver_number", "date", "speed", "rpm", "n_gear", "throttle",
                       "brake", "drs", "time_loaded").repartition(tasks, "session_key", "driver_number", "date").distinct()
