"""Maintain each driver's fastest timed lap while laps stream in.

Laps join the static timed sessions (stream-static join), and a streaming aggregation keeps
one row per (session, driver): the best lap so far under the mart's ranking (duration
ascending, NULL last, then lap number). ``min_by`` is order-independent, so any arrival
order converges to the batch answer. Each micro-batch joins the current best laps to the
static stints with the strict lap-range rule and publishes a new version of the result: the
rows go to a folder of their own, and only then is its name published. Readers always find a
whole version, also while the next one is written or after a stop in between.

State is one row per (session, driver) — bounded by the number of driver sessions, not by
the number of laps — so complete output mode is cheap.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.plans.marts import best_laps, fastest_lap_from_best
from pitwall.session import remove_folder

#: Versions that stay for readers that have begun with them.
KEPT_VERSIONS = 5


def start_fastest_lap_stream(laps_stream: DataFrame, sessions: DataFrame, stints: DataFrame, output_path: str,
                             checkpoint: str, available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Start the query; ``read_result`` of ``output_path`` always gives the fastest laps of all
    laps seen so far. Of the versions that this query has written, the newest few stay."""
    best, written = best_laps(laps_stream, sessions), []

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        fastest_lap_from_best(batch, stints).write.parquet(f"{output_path}/versions/{version}")
        name = batch.sparkSession.range(1).select(F.lit(version).alias("version"))
        name.coalesce(1).write.parquet(f"{output_path}/published/{version}")
        written.append(version)
        while len(written) > KEPT_VERSIONS:
            old = written.pop(0)
            for part in ("published", "versions"):
                remove_folder(batch.sparkSession, f"{output_path}/{part}/{old}")

    writer = (best.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "30 seconds")
    return writer.start()


def read_result(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest published version of the fastest laps."""
    published = spark.read.option("recursiveFileLookup", True).option("ignoreMissingFiles", True).parquet(f"{output_path}/published")
    return spark.read.parquet(f"{output_path}/versions/{published.agg(F.max('version')).first()[0]}").select(
        "session_id", "session_type", "driver_number", "lap_number", "lap_duration", "duration_sector_1",
        "duration_sector_2", "duration_sector_3", "compound", "tyre_age", F.col("rn").cast("long"), "time_start")
