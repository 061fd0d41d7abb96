"""Builders for small raw tables written by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.schemas import RAW_SCHEMAS

T0 = dt.datetime(2025, 3, 21, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    """T0 plus a number of seconds."""
    return T0 + dt.timedelta(seconds=seconds)


def raw_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw table with the declared schema; columns a row leaves out are NULL."""
    schema = RAW_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


class Tables(dict):
    """A dict of raw tables by model name, every missing table empty."""

    def __init__(self, spark: SparkSession, **tables: list[dict]):
        super().__init__({name: raw_df(spark, name, tables.get(name, [])) for name in RAW_SCHEMAS})


def session(key: int, type_: str = "Practice", name: str = "Practice 1", **kw) -> dict:
    row = dict(session_key=key, meeting_key=1, session_type=type_, session_name=name, date_start=T0,
               date_end=at(3600), circuit_key=1, circuit_short_name="Kessel Bay", country_key=1,
               country_code="KSB", location="Port Kessel", year=2025, time_loaded=at(86400))
    row.update(kw)
    return row


def lap(key: int, driver: int, number: int, duration: float | None, start: float = 0.0, **kw) -> dict:
    row = dict(session_key=key, meeting_key=1, driver_number=driver, lap_number=number, lap_duration=duration,
               date_start=at(start), duration_sector_1=None if duration is None else duration * 0.3,
               duration_sector_2=None if duration is None else duration * 0.4,
               duration_sector_3=None if duration is None else duration * 0.3, time_loaded=at(86400))
    row.update(kw)
    return row


def stint(key: int, driver: int, number: int, first: int, last: int | None, compound: str = "SOFT",
          age: int = 0, **kw) -> dict:
    row = dict(session_key=key, meeting_key=1, driver_number=driver, stint_number=number, lap_start=first,
               lap_end=last, compound=compound, tyre_age_at_start=age, time_loaded=at(86400))
    row.update(kw)
    return row


def car(key: int, driver: int, t: dt.datetime, speed: int | None = 100, **kw) -> dict:
    row = dict(session_key=key, meeting_key=1, driver_number=driver, date=t, speed=speed, rpm=10000, n_gear=5,
               throttle=50, brake=0, drs=0, time_loaded=at(86400))
    row.update(kw)
    return row


def loc(key: int, driver: int, t: dt.datetime, x: float | None, y: float | None, **kw) -> dict:
    row = dict(session_key=key, meeting_key=1, driver_number=driver, date=t,
               x=None if x is None else float(x), y=None if y is None else float(y), z=0.0,
               time_loaded=at(86400))
    row.update(kw)
    return row
