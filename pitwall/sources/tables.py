"""Scan the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.schemas import API_RESPONSES, MANIFEST, RAW_FILES, RAW_SCHEMAS


def read_raw(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one of the eight raw tables (by model name, e.g. ``laps``) from ``base_dir``.

    The schema is declared rather than inferred, so a scan of many files reads no footers
    up front and a drifting file fails loudly instead of widening a column."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{base_dir}/{RAW_FILES[table]}.parquet")


def read_api_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(API_RESPONSES).parquet(f"{base_dir}/api_responses.parquet")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(path)


@dataclass
class RawTables:
    """Lazily scanned raw tables of one data folder, addressed by model name."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_raw(self.spark, self.base_dir, table)
        return self._cache[table]

    @property
    def sessions(self) -> DataFrame:
        return self["sessions"]

    @property
    def drivers(self) -> DataFrame:
        return self["drivers"]

    @property
    def laps(self) -> DataFrame:
        return self["laps"]

    @property
    def stints(self) -> DataFrame:
        return self["stint"]

    @property
    def results(self) -> DataFrame:
        return self["session_result"]

    @property
    def fp3_results(self) -> DataFrame:
        return self["fp3_result"]

    @property
    def car(self) -> DataFrame:
        return self["car_telemetry"]

    @property
    def location(self) -> DataFrame:
        return self["car_location"]
