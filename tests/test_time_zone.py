"""Results do not depend on the session time zone: timestamps are zone-less UTC throughout."""

import os

import pytest

from pitwall import jobs
from pitwall.plans import ingest_sql, laps_sql
from tests.oracle import assert_matches_sql

CASES = {
    "payload_to_rows": ingest_sql.PAYLOAD_TO_ROWS,
    "partition_keys": ingest_sql.PARTITION_KEYS,
    "recent_sessions": ingest_sql.RECENT_SESSIONS,
    "sector_boundaries": laps_sql.SECTOR_BOUNDARIES,
    "nearest_by_time": laps_sql.NEAREST_BY_TIME,
    "fastest_lap_metadata": laps_sql.FASTEST_LAP_METADATA,
}


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows_in_another_session_time_zone(new_york, data_root, name):
    base = os.path.join(data_root, "sf0.01")
    assert_matches_sql(getattr(jobs, name)(new_york, base), base, CASES[name])
