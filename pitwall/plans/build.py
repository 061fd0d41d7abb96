"""Model build: stage every raw table as a view and write the four marts as tables.

Marts are fully replaced on each build. They are written with Spark's Parquet writer and
read back, which also cuts the lineage for anything built on top of them.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.marts import dim_sessions, fastest_lap, telemetry_fact
from pitwall.plans.staging import register_staging_views

# Mart name -> driver filter of the telemetry facts built by default.
TELEMETRY_MARTS = {"telemetry_4": [4], "telemetry_81": [81]}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return it as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_marts(raw, out_dir: str, telemetry_marts: dict | None = None) -> dict[str, DataFrame]:
    """Write dim_sessions, fastest_lap and one telemetry fact per driver set under ``out_dir``.

    ``raw`` maps raw table names (sessions, laps, stint, car_telemetry, car_location, ...) to
    DataFrames. Returns the marts as read back from storage."""
    marts = {
        "dim_sessions": dim_sessions(raw["sessions"]),
        "fastest_lap": fastest_lap(raw["laps"], raw["sessions"], raw["stint"]),
    }
    for name, drivers in (telemetry_marts or TELEMETRY_MARTS).items():
        marts[name] = telemetry_fact(raw["car_telemetry"], raw["car_location"], drivers)
    # The marts are independent: their writes are submitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(marts)) as pool:
        written = pool.map(lambda item: (item[0], write_table(item[1], os.path.join(out_dir, item[0]))),
                           marts.items())
        return dict(written)


def model_build(spark: SparkSession, raw, out_dir: str) -> DataFrame:
    """Build staging views and the four marts; one row per mart with its row count."""
    register_staging_views(raw)
    marts = build_marts(raw, out_dir)
    counts = [(name, df.count()) for name, df in marts.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint").select(
        "table_name", F.col("rows").cast("long"))
