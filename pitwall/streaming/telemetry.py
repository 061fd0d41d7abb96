"""Join the car and position feeds as they arrive into the telemetry fact.

Moving car samples and position samples match on (driver_number, time). Matching is exact
whatever the arrival order: each micro-batch first adds its samples to a table of all arrivals,
then joins its own samples with all that have arrived so far and appends the pairs to the
Parquet fact table. These are plain joins in tasks of bounded size, so the work of a batch follows
its size; of the earlier arrivals it reads those of its own times. Both tables are partitioned by the
micro-batch id, and a batch replayed after a restart replaces its own output, so a restart from
the checkpoint neither loses nor repeats rows.

Where the feeds' lateness is bounded, ``watermark`` (e.g. ``"10 minutes"``) declares it on
both sample times, and a stream-stream join keeps only the samples behind which it has not passed,
instead of all arrivals. Rows arriving later than that are then not matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions import epoch_micros
from pitwall.plans.marts import SAMPLES_PER_TASK, TELEMETRY_COLUMNS, moving_samples
from pitwall.streaming.landing import overwrite_batch

KEY = ["driver_number", "time"]


def _positions(location: DataFrame) -> DataFrame:
    return location.select("driver_number", F.col("date").alias("time"), "x", "y")


def telemetry_join_stream(car_stream: DataFrame, location_stream: DataFrame, watermark: str) -> DataFrame:
    """Matched samples of two feeds that are late by no more than ``watermark``."""
    # Watermarks need an instant; the sample time (zone-less UTC) maps to one exactly, and
    # joining on that instant is joining on the time, with state evicted behind the watermark.
    def instant(df):
        return df.withColumn("_event", F.timestamp_micros(epoch_micros("time"))).withWatermark("_event", watermark)

    joined = instant(moving_samples(car_stream)).join(instant(_positions(location_stream)).drop("time"), ["driver_number", "_event"], "inner")
    return joined.select(*TELEMETRY_COLUMNS)


def _spanned(rows: DataFrame, other: DataFrame) -> DataFrame:
    """The rows within the times that ``other`` spans; none if it is empty."""
    first, last = other.agg(F.min("time").cast("string"), F.max("time").cast("string")).first()
    return rows.where(F.col("time").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))


def _pairs(cars: DataFrame, positions: DataFrame) -> DataFrame:
    """Samples of the same driver and time, joined in as many tasks as there are rows for."""
    tasks = 1 + max(cars.count(), positions.count()) // SAMPLES_PER_TASK
    return cars.drop("batch_id").repartition(tasks, *KEY).join(positions.drop("batch_id").repartition(tasks, *KEY), KEY).select(*TELEMETRY_COLUMNS)


def match_batch(batch: DataFrame, batch_id: int, arrivals: str, output_path: str) -> None:
    """Add a micro-batch of both feeds to the arrivals and its matches to the fact table."""
    overwrite_batch(batch, arrivals, batch_id)
    seen = batch.sparkSession.read.schema(batch.schema.add("batch_id", "long")).parquet(arrivals)
    cars, positions = seen.where("moving").drop("x", "y"), seen.where("not moving").select("batch_id", *KEY, "x", "y")
    new, old = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
    pairs = _pairs(cars.where(new), positions.where(new))
    if batch_id:
        pairs = (pairs.union(_pairs(cars.where(new), _spanned(positions.where(old), cars.where(new))))
                 .union(_pairs(_spanned(cars.where(old), positions.where(new)), positions.where(new))))
    overwrite_batch(pairs, output_path, batch_id)


def start_telemetry_stream(car_stream: DataFrame, location_stream: DataFrame, output_path: str, checkpoint: str,
                           watermark: str | None = None, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start appending matched samples to the fact table at ``output_path``. Without a watermark
    the arrivals are kept beside the checkpoint's own files."""
    if watermark:
        writer = (telemetry_join_stream(car_stream, location_stream, watermark).writeStream.outputMode("append")
                  .format("parquet").option("path", output_path))
    else:
        both = moving_samples(car_stream).withColumn("moving", F.lit(True)).unionByName(
            _positions(location_stream).withColumn("moving", F.lit(False)), allowMissingColumns=True)
        writer = both.writeStream.foreachBatch(lambda df, batch_id: match_batch(df, batch_id, f"{checkpoint}/arrivals", output_path))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "30 seconds")
    return writer.start()
