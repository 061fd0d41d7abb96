"""Streaming scans of raw tables stored as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.sources.schemas import API_RESPONSES, RAW_FILES, RAW_SCHEMAS


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` matching ``file_glob`` as a stream with a declared schema.

    A match may also be a folder of part files, as Spark writes a table."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


def stream_raw(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table (by model name) arriving as files in ``folder``; by default the files are
    named like the stored table (``lap_times*.parquet``)."""
    return stream_files(spark, folder, RAW_SCHEMAS[table], file_glob or f"{RAW_FILES[table]}*.parquet",
                        max_files_per_trigger)


def stream_api_responses(spark: SparkSession, folder: str, file_glob: str = "api_responses*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_files(spark, folder, API_RESPONSES, file_glob, max_files_per_trigger)
