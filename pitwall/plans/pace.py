"""Pace of drivers over whole sessions and stints, from their newest loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import add_seconds, epoch_micros, upper_text
from pitwall.plans.marts import timed_sessions

DRIVER = ["session_key", "driver_number"]


def newest_load(table: DataFrame) -> DataFrame:
    """The distinct rows of each session and driver's greatest time_loaded, NULL being the oldest."""
    newest = table.groupBy(*DRIVER).agg(F.max("time_loaded").alias("_newest"))
    return table.join(newest, DRIVER).where(F.col("time_loaded").eqNullSafe(F.col("_newest"))).drop("_newest").distinct()


def finite_time(column: str) -> Column:
    """The column where it is a finite time above 0, else NULL."""
    c = F.col(column)
    return F.when((c > 0) & ~F.isnan(c) & (c < float("inf")), c)


def session_pace(laps: DataFrame) -> DataFrame:
    """Median, interquartile range and best of each driver's timed laps in a session, and how far
    the best is from the session's fastest lap."""
    timed = newest_load(laps).withColumn("t", finite_time("lap_duration")).where("t is not null")
    paces = timed.groupBy(*DRIVER).agg(
        F.count("*").alias("timed_laps"), F.percentile("t", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias("q"),
        F.min("t").alias("best_duration"))
    fastest = paces.groupBy("session_key").agg(F.min("best_duration").alias("fastest"))
    return paces.join(fastest, "session_key").select(
        F.col("session_key").alias("session_id"), "driver_number", "timed_laps",
        F.round(F.col("q")[1], 6).alias("median_duration"), F.round(F.col("q")[2] - F.col("q")[0], 6).alias("spread_duration"),
        "best_duration", (F.col("best_duration") - F.col("fastest")).alias("gap_to_fastest"))


def sector_best(laps: DataFrame) -> DataFrame:
    """Each driver's best time in every sector of a session, whatever lap it comes from, and the
    lap they would add up to."""
    sectors = [f"best_sector_{i}" for i in (1, 2, 3)]
    best = newest_load(laps).groupBy(*DRIVER).agg(
        *(F.min(finite_time(f"duration_sector_{i}")).alias(name) for i, name in enumerate(sectors, 1)))
    return best.select(F.col("session_key").alias("session_id"), "driver_number", *sectors,
                       (F.col(sectors[0]) + F.col(sectors[1]) + F.col(sectors[2])).alias("theoretical_best"))


def stint_degradation(stints: DataFrame, laps: DataFrame) -> DataFrame:
    """Seconds a lap that each tyre stint loses with every lap of tyre age: the least-squares
    slope over the laps strictly inside its lap range."""
    stint = newest_load(stints)
    timed = newest_load(laps).select(*DRIVER, "lap_number", finite_time("lap_duration").alias("t")).where("t is not null")
    inside = stint.join(timed, DRIVER).where("lap_start < lap_number and lap_number < lap_end").withColumn(
        "age", F.col("tyre_age_at_start") + F.col("lap_number") - F.col("lap_start")).where("age is not null")
    rows = stint.select(*DRIVER, "stint_number", "compound", F.struct(*stint.columns).alias("stint"))
    fits = inside.groupBy(F.struct(*stint.columns).alias("of")).agg(
        F.count("*").alias("laps"),
        F.when(F.min("age") < F.max("age"), F.round(F.regr_slope("t", "age"), 6)).alias("slope"))
    return rows.join(fits, F.col("stint").eqNullSafe(F.col("of")), "left").select(
        F.col("session_key").alias("session_id"), "driver_number", "stint_number", "compound",
        F.coalesce("laps", F.lit(0)).cast("long").alias("laps"), "slope")


def race_lap_chart(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Position of every driver at the end of each lap of a race or sprint, with the seconds behind
    the leader and behind the latest car that ended the lap strictly earlier.

    A lap without a time ends where the driver's next one starts. Equal ends share a position."""
    races = sessions.filter(F.trim(upper_text("session_type")).isin("RACE", "SPRINT")).select("session_key").distinct()
    ends = newest_load(laps).join(races, "session_key", "left_semi").groupBy(*DRIVER, "lap_number").agg(
        F.min(add_seconds("date_start", finite_time("lap_duration"))).alias("timed_end"), F.min("date_start").alias("start"))
    following = ends.select(*DRIVER, (F.col("lap_number") - 1).alias("lap_number"), F.col("start").alias("next_start"))
    chart = ends.join(following, [*DRIVER, "lap_number"], "left").withColumn("lap_end", F.coalesce("timed_end", "next_start"))
    # One lap of a session is as many rows as it has drivers.
    lap, at = Window.partitionBy("session_key", "lap_number", F.col("lap_end").isNull()), epoch_micros("lap_end")
    earlier = F.max(at).over(lap.orderBy(at).rangeBetween(Window.unboundedPreceding, -1))
    return chart.select(
        F.col("session_key").alias("session_id"), "driver_number", "lap_number", "lap_end",
        F.when(F.col("lap_end").isNotNull(), F.rank().over(lap.orderBy(at))).cast("long").alias("position"),
        ((at - F.min(at).over(lap)) / 1_000_000).alias("gap_to_leader"), ((at - earlier) / 1_000_000).alias("interval"))


def season_head_to_head(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """For every two drivers and type of practice or qualifying session: the sessions in which both
    set a time, how often each was faster, and the median of the second one's best lap minus the
    first one's."""
    types = timed_sessions(sessions).select(F.col("session_id").alias("session_key"), F.trim("session_type").alias("session_type")).distinct()
    best = newest_load(laps).groupBy(*DRIVER).agg(F.min(finite_time("lap_duration")).alias("best")).filter("best is not null")
    a, b = (best.select("session_key", F.col("driver_number").alias(f"driver_{x}"), F.col("best").alias(f"best_{x}")) for x in "ab")
    # Pairs are formed within a session, among its few drivers.
    pairs = a.join(b, "session_key").filter("driver_a < driver_b").join(types, "session_key")
    return pairs.groupBy("session_type", "driver_a", "driver_b").agg(
        F.count("*").alias("sessions"), F.count_if(F.col("best_a") < F.col("best_b")).alias("a_faster"),
        F.count_if(F.col("best_b") < F.col("best_a")).alias("b_faster"),
        F.round(F.median(F.col("best_b") - F.col("best_a")), 6).alias("median_gap"))
