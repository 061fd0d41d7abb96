"""Parse API responses as they arrive and append their records to raw per-endpoint tables.

Each micro-batch validates every body against its endpoint's declared record schema (in the
JVM, see ``pitwall.sources.api``). Accepted records are appended to ``records/endpoint=E``;
rejected responses go whole, with their reason, to ``quarantine``; a per-response count goes to
``landed``. Every output is partitioned by the micro-batch id and written with dynamic
partition overwrite, so a batch replayed after a restart replaces its own output instead
of adding it twice.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.sources.api import naive_timestamps, parsed_body
from pitwall.sources.schemas import ENDPOINT_SCHEMAS

KEYS = ["endpoint", "session_key", "driver_number", "response_id"]


def overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch as its own partition of a table; a replay replaces it."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").partitionBy("batch_id")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def land_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Validate, parse and append one micro-batch of responses."""
    parsed = []
    try:
        for endpoint, schema in ENDPOINT_SCHEMAS.items():
            records, accepted, reason = parsed_body(F.col("body"), schema)
            error = F.when(F.col("status_code") != 200, F.concat(F.lit("HTTP "), F.col("status_code").cast("string"))).when(~accepted, reason)
            # Kept with its records, so that no body is parsed again for the counts and rejects.
            checked = batch.filter(F.col("endpoint") == endpoint).select("*", records.alias("_records"), error.alias("error")).persist()
            parsed.append(checked)
            rows = checked.filter(F.col("error").isNull()).select(*KEYS, F.explode("_records").alias("_r")).select(
                *[F.col(k).alias(f"_{k}") for k in KEYS], *naive_timestamps(F.col("_r"), schema))
            overwrite_batch(rows, os.path.join(root, "records", f"endpoint={endpoint}"), batch_id)
        checked = reduce(lambda a, b: a.unionByName(b), [c.withColumn("records", F.size("_records").cast("long")).drop("_records") for c in parsed])
        unknown = batch.filter(~F.col("endpoint").isin(*ENDPOINT_SCHEMAS) | F.col("endpoint").isNull()).withColumn(
            "error", F.lit("unknown endpoint"))
        rejected = checked.filter(F.col("error").isNotNull()).drop("records").unionByName(unknown)
        overwrite_batch(rejected, os.path.join(root, "quarantine"), batch_id)
        landed = checked.filter(F.col("error").isNull()).select(*KEYS, "records")
        overwrite_batch(landed, os.path.join(root, "landed"), batch_id)
    finally:
        for checked in parsed:
            checked.unpersist()


def start_landing_stream(responses_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    writer = (responses_stream.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "30 seconds")
    return writer.start()


def landed_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted response with the number of records appended."""
    schema = "endpoint string, session_key long, driver_number long, response_id long, records long"
    return spark.read.schema(schema).parquet(os.path.join(root, "landed")).select(*KEYS, "records")
