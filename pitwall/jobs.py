"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables
(``race_sessions.parquet``, ``lap_times.parquet``, ...) and returns a DataFrame.

Jobs that must persist something (marts, landing folders, manifests, stream checkpoints)
write into a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.sizing import stored
from pitwall.plans import build, coverage, ingest, laps, marts, pace, quality, staging
from pitwall.plans import quality_report as quality_reporting
from pitwall.plans import raw_load as raw_loading
from pitwall.session import work_dir
from pitwall.sources.api import exploded_records
from pitwall.sources.schemas import ENDPOINT_SCHEMAS
from pitwall.sources.tables import RawTables, read_api_responses, read_manifest
from pitwall.streaming import fastest_lap as stream_laps
from pitwall.streaming import landing as stream_landing
from pitwall.streaming import sources as stream_sources
from pitwall.streaming import telemetry as stream_telemetry


def _raw(spark: SparkSession, base_dir: str) -> RawTables:
    return RawTables(spark, base_dir)


# ----------------------------------------------------------------------------- staging

def _staged(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    """A staging model, exposed as the view of its name over the raw table."""
    table, project = staging.STAGING_MODELS[model]
    project(_raw(spark, base_dir)[table]).createOrReplaceTempView(model)
    return spark.table(model)


def stg_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_sessions")


def stg_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_drivers")


def stg_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_laps")


def stg_stints(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_stints")


def stg_session_result(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_session_result")


def stg_fp3_result(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_fp3_result")


def stg_car_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_car_telemetry")


def stg_car_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_car_location")


# ----------------------------------------------------------------------------- marts

def dim_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session dimension, written as a mart table and read back."""
    out = os.path.join(work_dir(spark, "dim_sessions"), "dim_sessions")
    return build.write_table(marts.dim_sessions(_raw(spark, base_dir).sessions), out)


def fastest_lap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each driver's fastest timed lap, written as a mart table and read back."""
    raw = _raw(spark, base_dir)
    out = os.path.join(work_dir(spark, "fastest_lap"), "fastest_lap")
    return build.write_table(marts.fastest_lap(raw.laps, raw.sessions, raw.stints), out)


def telemetry_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The telemetry fact of all drivers, written as a mart table and read back."""
    raw = _raw(spark, base_dir)
    out = os.path.join(work_dir(spark, "telemetry_fact"), "telemetry_all")
    return build.write_table(marts.telemetry_fact(raw.car, raw.location), out)


def timed_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.timed_sessions(_raw(spark, base_dir).sessions)


def laps_with_session(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return marts.laps_with_session(raw.laps, raw.sessions)


def rank_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return marts.rank_laps(raw.laps, raw.sessions)


def lap_stint_join(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return marts.lap_stint_join(raw.laps, raw.stints)


def moving_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.moving_samples(_raw(spark, base_dir).car)


def telemetry_location_join(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return marts.telemetry_location_join(raw.car, raw.location)


def union_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions of the telemetry facts of drivers 4 and 81 stacked. Both facts come from one
    join over the two drivers, which yields the same rows as joining per driver."""
    raw = _raw(spark, base_dir)
    return marts.union_telemetry([marts.telemetry_fact(raw.car, raw.location, [4, 81])])


def latest_load_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.latest_load_samples(_raw(spark, base_dir).car)


def model_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return build.model_build(spark, _raw(spark, base_dir), work_dir(spark, "model_build"))


# ----------------------------------------------------------------------------- lap analysis

def list_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return laps.list_sessions(_raw(spark, base_dir).sessions)


def session_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return laps.session_labels(_raw(spark, base_dir).sessions)


def distinct_session_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return laps.distinct_session_drivers(_raw(spark, base_dir).laps)


def _fastest(raw: RawTables) -> DataFrame:
    return marts.fastest_lap(raw.laps, raw.sessions, raw.stints)


def fastest_lap_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return laps.fastest_lap_window(_fastest(_raw(spark, base_dir)))


def fastest_lap_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return laps.fastest_lap_telemetry(_fastest(raw), raw.car, raw.location)


def fastest_lap_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return laps.fastest_lap_metadata(_fastest(_raw(spark, base_dir)))


def lap_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return laps.lap_window_join(raw.laps, raw.car, raw.location)


def nearest_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return laps.nearest_by_time(raw.laps, raw.location)


def _progress(raw: RawTables) -> tuple[DataFrame, DataFrame]:
    """The fastest-lap mart and the progress traces, each computed once and written to the
    run's folder: the traces feed several branches of a plan, and rereading a written table
    is far cheaper than scanning the sample feeds again for each branch."""
    spark = raw.spark
    run = work_dir(spark, "lap_analysis")
    fastest = build.write_table(_fastest(raw), os.path.join(run, "fastest_lap"))
    trace = laps.fastest_lap_telemetry(fastest, raw.car, raw.location)
    progress = build.write_table(laps.lap_progress(trace), os.path.join(run, "lap_progress"))
    return progress, fastest


def lap_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return _progress(_raw(spark, base_dir))[0]


def sector_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    progress, fastest = _progress(_raw(spark, base_dir))
    return laps.sector_boundaries(progress, fastest)


def sector_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    progress, fastest = _progress(_raw(spark, base_dir))
    return laps.sector_segments(progress, laps.sector_boundaries(progress, fastest))


def session_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: every fastest-lap trace with distance, progress, sector and lap summary."""
    progress, fastest = _progress(_raw(spark, base_dir))
    return laps.session_report(progress, laps.sector_boundaries(progress, fastest),
                               laps.fastest_lap_metadata(fastest))


def driver_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return laps.driver_comparison(_progress(_raw(spark, base_dir))[0])


def metric_time_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return laps.metric_time_series(_progress(_raw(spark, base_dir))[0])


def row_at_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return laps.row_at_progress(_progress(_raw(spark, base_dir))[0])


def track_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return laps.track_position(_progress(_raw(spark, base_dir))[0])


def lap_time_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return laps.lap_time_delta(_progress(_raw(spark, base_dir))[0])


# ----------------------------------------------------------------------------- data quality

def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_not_null(_raw(spark, base_dir))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_unique(_raw(spark, base_dir))


def check_unique_combination(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_unique_combination(_raw(spark, base_dir))


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_accepted_values(_raw(spark, base_dir))


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_relationships(_raw(spark, base_dir))


def check_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_expression(_raw(spark, base_dir))


def check_laps_have_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_laps_have_drivers(_raw(spark, base_dir))


def check_locations_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_locations_match(_raw(spark, base_dir))


# ----------------------------------------------------------------------------- pace

def session_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    return pace.session_pace(_raw(spark, base_dir).laps)


def sector_best(spark: SparkSession, base_dir: str) -> DataFrame:
    return pace.sector_best(_raw(spark, base_dir).laps)


def stint_degradation(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return pace.stint_degradation(raw.stints, raw.laps)


def race_lap_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return pace.race_lap_chart(raw.laps, raw.sessions)


def season_head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return pace.season_head_to_head(raw.laps, raw.sessions)


def telemetry_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return coverage.telemetry_coverage(raw.laps, raw.car, raw.location)


# ----------------------------------------------------------------------------- ingestion

def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_api_responses(spark, base_dir)


def _given_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_manifest(spark, os.path.join(base_dir, "ingest_manifest.parquet"))


def payload_to_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed car samples of every accepted car_data response body, with their source response
    and array position."""
    resp = _responses(spark, base_dir).filter((F.col("endpoint") == "car_data") & (F.col("status_code") == 200))
    return exploded_records(resp, "body", ENDPOINT_SCHEMAS["car_data"], ["response_id"], index="idx").select(
        "response_id", F.col("idx").cast("long").alias("idx"), "session_key", "meeting_key", "driver_number",
        "date", "speed", "rpm", "n_gear", "throttle", "brake", "drs")


def recent_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.recent_sessions(_responses(spark, base_dir))


def valid_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.valid_sessions(_responses(spark, base_dir))


def dimension_work_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.dimension_work_list(ingest.valid_sessions(_responses(spark, base_dir)))


def fact_work_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.fact_work_list(ingest.valid_sessions(_responses(spark, base_dir)))


def partition_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.work_units(_responses(spark, base_dir))


def pending_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    units = ingest.work_units(_responses(spark, base_dir))
    return ingest.pending_partitions(units, _given_manifest(spark, base_dir)).select(
        "endpoint", "session_key", "driver_number", "prefix")


def _outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    responses = _responses(spark, base_dir)
    pending = ingest.pending_partitions(ingest.work_units(responses), _given_manifest(spark, base_dir))
    return ingest.fetch_outcomes(pending, responses, ingest.session_records(responses))


def fetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _outcomes(spark, base_dir).select("endpoint", "session_key", "driver_number", "outcome", "records",
                                             "error")


def partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the ok units of a run into a fresh folder and report what was written, read back."""
    responses = _responses(spark, base_dir)
    run = work_dir(spark, "partitioned_write")
    # Stored once, so that responses are not classified again for every endpoint.
    ok = stored(_outcomes(spark, base_dir).filter(F.col("outcome") == "ok"))
    landing = os.path.join(run, "landing")
    endpoints = ingest.land_units(ok, ingest.session_records(responses), landing)
    return ingest.written_summary(ingest.landed_files(spark, landing, endpoints))


def _ingest_run(spark: SparkSession, base_dir: str, label: str) -> tuple[DataFrame, str, str]:
    run = work_dir(spark, label)
    manifest_path = ingest.seed_manifest(_given_manifest(spark, base_dir), os.path.join(run, "manifest"))
    landing = os.path.join(run, "landing")
    # The landing happens inside the call; the report reads only the responses and the run's
    # scratch table, so it stays valid after the manifest has been appended to.
    report = ingest.weekly_ingest(_responses(spark, base_dir), manifest_path, landing, os.path.join(run, "scratch"))
    return report, manifest_path, landing


def weekly_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land one week into a fresh landing folder and manifest copy; the outcome of every unit."""
    report, _, _ = _ingest_run(spark, base_dir, "weekly_ingest")
    return report.select("endpoint", "session_key", "driver_number", "prefix", "outcome", "record_count")


def completion_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The completion records a weekly run appends to its manifest."""
    _, manifest_path, _ = _ingest_run(spark, base_dir, "completion_manifest")
    after = read_manifest(spark, manifest_path)
    return after.join(_given_manifest(spark, base_dir).select("prefix"), "prefix", "left_anti")


def raw_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land a week, then load the completed landed units into the raw tables; rows per load."""
    _, manifest_path, landing = _ingest_run(spark, base_dir, "raw_load")
    out = os.path.join(os.path.dirname(landing), "raw")
    tables = raw_loading.raw_load(spark, landing, read_manifest(spark, manifest_path), out,
                                  fp3_result=_raw(spark, base_dir).fp3_results)
    return raw_loading.load_counts(tables)


# ----------------------------------------------------------------------------- streaming

def fastest_lap_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fastest laps maintained by a stream over the lap files, after all laps have arrived."""
    run = work_dir(spark, "fastest_lap_stream")
    raw = _raw(spark, base_dir)
    out = os.path.join(run, "fastest_lap")
    q = stream_laps.start_fastest_lap_stream(stream_sources.stream_raw(spark, base_dir, "laps"), raw.sessions,
                                             raw.stints, out, os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return stream_laps.read_result(spark, out)


def telemetry_fact_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The telemetry fact appended by a stream that joins the two sample feeds as they arrive."""
    run = work_dir(spark, "telemetry_fact_stream")
    raw = _raw(spark, base_dir)
    out = os.path.join(run, "telemetry_all")
    q = stream_telemetry.start_telemetry_stream(stream_sources.stream_raw(spark, base_dir, "car_telemetry"),
                                                stream_sources.stream_raw(spark, base_dir, "car_location"),
                                                out, os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return spark.read.schema(marts.telemetry_fact(raw.car, raw.location).schema).parquet(out).select(*marts.TELEMETRY_COLUMNS)


def landing_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records appended per accepted API response by the landing stream."""
    run = work_dir(spark, "landing_stream")
    root = os.path.join(run, "tables")
    q = stream_landing.start_landing_stream(stream_sources.stream_api_responses(spark, base_dir), root,
                                            os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return stream_landing.landed_counts(spark, root)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the marts into a fresh folder, then report every declared check on the raw tables,
    staging models and the marts as written."""
    raw = _raw(spark, base_dir)
    marts_built = build.build_marts(raw, work_dir(spark, "quality_report"))
    return quality_reporting.quality_report(raw, marts_built)
