"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets. Doubles are rounded to 6 decimal places on both sides,
since running sums may add in a different order; everything else must match exactly."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["race_sessions", "session_drivers", "lap_times", "tyre_stints", "session_results", "fp3_results",
          "car_samples", "location_samples", "api_responses", "ingest_manifest"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches_sql(df, base_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert that ``df`` holds the same rows (and column names) as ``sql``; return the count."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    g, e = normalize(got), normalize(expected)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(f"rows differ: {sum(g.values())} vs {sum(e.values())}; "
                             f"missing {missing}; extra {extra}")
    return len(got)
