"""Streams fed in two arrivals, stopped and restarted from their checkpoints, must end with
the batch answer: nothing lost, nothing repeated."""

import json
import os
import tempfile

import duckdb

from pitwall.plans import marts
from pitwall.sources.tables import RawTables
from pitwall.streaming import fastest_lap, landing, sources, telemetry
from tests.oracle import normalize


NUMERIC_FIELDS = {"session_key", "meeting_key", "driver_number", "speed", "rpm", "n_gear", "throttle", "brake",
                  "drs", "lap_number", "stint_number", "lap_start", "lap_end", "position", "number_of_laps"}


def copy_rows(src_dir, table, dest, name, where):
    con = duckdb.connect()
    con.execute(f"COPY (SELECT * FROM read_parquet('{src_dir}/{table}.parquet') WHERE {where}) "
                f"TO '{os.path.join(dest, name)}' (FORMAT PARQUET)")


def rows(df):
    return normalize(tuple(r) for r in df.collect())


def test_fastest_lap_stream_restarts_to_the_batch_answer(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-laps-")
    inbox = os.path.join(run, "inbox")
    os.makedirs(inbox)
    raw = RawTables(spark, sf0001)
    out, cp = os.path.join(run, "out"), os.path.join(run, "cp")
    # Later laps arrive first.
    copy_rows(sf0001, "lap_times", inbox, "lap_times-1.parquet", "lap_number > 5")
    q = fastest_lap.start_fastest_lap_stream(sources.stream_raw(spark, inbox, "laps"), raw.sessions, raw.stints,
                                             out, cp)
    q.awaitTermination()
    copy_rows(sf0001, "lap_times", inbox, "lap_times-2.parquet", "lap_number <= 5 OR lap_number IS NULL")
    q = fastest_lap.start_fastest_lap_stream(sources.stream_raw(spark, inbox, "laps"), raw.sessions, raw.stints,
                                             out, cp)
    q.awaitTermination()
    expected = marts.fastest_lap(raw.laps, raw.sessions, raw.stints)
    assert rows(fastest_lap.read_result(spark, out)) == rows(expected)


def test_readers_find_a_whole_result_after_a_stop_and_old_versions_go(spark, sf0001, monkeypatch):
    monkeypatch.setattr(fastest_lap, "KEPT_VERSIONS", 1)
    run = tempfile.mkdtemp(prefix="stream-versions-")
    inbox, out = os.path.join(run, "inbox"), os.path.join(run, "out")
    os.makedirs(inbox)
    raw = RawTables(spark, sf0001)
    for i, where in enumerate(["lap_number > 5", "lap_number <= 5 OR lap_number IS NULL"]):
        copy_rows(sf0001, "lap_times", inbox, f"lap_times-{i}.parquet", where)
    laps = spark.readStream.schema(raw.laps.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    fastest_lap.start_fastest_lap_stream(laps, raw.sessions, raw.stints, out, os.path.join(run, "cp")).awaitTermination()
    assert len(os.listdir(f"{out}/versions")) == len(os.listdir(f"{out}/published")) == 1
    # A version whose writing stopped half-way is not published.
    os.makedirs(f"{out}/versions/99999999999999999999-half")
    assert rows(fastest_lap.read_result(spark, out)) == rows(marts.fastest_lap(raw.laps, raw.sessions, raw.stints))


def test_telemetry_stream_restarts_without_loss_or_repeats(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-telemetry-")
    inbox = os.path.join(run, "inbox")
    os.makedirs(inbox)
    raw = RawTables(spark, sf0001)
    out, cp = os.path.join(run, "out"), os.path.join(run, "cp")

    def start():
        q = telemetry.start_telemetry_stream(sources.stream_raw(spark, inbox, "car_telemetry"),
                                             sources.stream_raw(spark, inbox, "car_location"), out, cp)
        q.awaitTermination()

    # Positions of the first half arrive before any car sample; the rest comes after a restart.
    copy_rows(sf0001, "location_samples", inbox, "location_samples-1.parquet", "date < '2025-03-22'")
    start()
    copy_rows(sf0001, "car_samples", inbox, "car_samples-1.parquet", "true")
    copy_rows(sf0001, "location_samples", inbox, "location_samples-2.parquet", "date >= '2025-03-22'")
    start()
    start()
    got = spark.read.parquet(out).select(*marts.TELEMETRY_COLUMNS)
    assert rows(got) == rows(marts.telemetry_fact(raw.car, raw.location))


def test_telemetry_stream_matches_over_many_batches_without_state_by_row(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-telemetry-batches-")
    raw = RawTables(spark, sf0001)
    inbox, out, cp = (os.path.join(run, name) for name in ("inbox", "out", "cp"))
    os.makedirs(inbox)
    # Cars arrive before, with and after their positions; the times of the batches overlap.
    for table, parts in (("car_samples", (0, 1, 2)), ("location_samples", (2, 0, 1))):
        for i, part in enumerate(parts):
            copy_rows(sf0001, table, inbox, f"{table}-{i}.parquet", f"(epoch_us(date) // 1000) % 3 = {part}")
    feeds = [sources.stream_raw(spark, inbox, t, max_files_per_trigger=1) for t in ("car_telemetry", "car_location")]
    telemetry.start_telemetry_stream(*feeds, out, cp).awaitTermination()
    assert len([name for name in os.listdir(f"{cp}/commits") if name.isdigit()]) == 3
    assert rows(spark.read.parquet(out).select(*marts.TELEMETRY_COLUMNS)) == rows(marts.telemetry_fact(raw.car, raw.location))
    assert not os.path.exists(f"{cp}/state")


def test_a_replayed_telemetry_batch_replaces_its_output(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-telemetry-replay-")
    raw = RawTables(spark, sf0001)
    inbox, out, cp = (os.path.join(run, name) for name in ("inbox", "out", "cp"))
    os.makedirs(inbox)
    for i, where in enumerate(["date < '2025-03-22'", "date >= '2025-03-22'"]):
        for table in ("car_samples", "location_samples"):
            copy_rows(sf0001, table, inbox, f"{table}-{i}.parquet", where)
        feeds = [sources.stream_raw(spark, inbox, t) for t in ("car_telemetry", "car_location")]
        telemetry.start_telemetry_stream(*feeds, out, cp).awaitTermination()
    # As after a stop between the writing of the last batch and its commit.
    for name in ("1", ".1.crc"):
        os.remove(f"{cp}/commits/{name}")
    telemetry.start_telemetry_stream(*feeds, out, cp).awaitTermination()
    assert rows(spark.read.parquet(out).select(*marts.TELEMETRY_COLUMNS)) == rows(marts.telemetry_fact(raw.car, raw.location))


def test_landing_stream_counts_each_accepted_response_once(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-landing-")
    inbox = os.path.join(run, "inbox")
    os.makedirs(inbox)
    root, cp = os.path.join(run, "tables"), os.path.join(run, "cp")

    def start():
        landing.start_landing_stream(sources.stream_api_responses(spark, inbox), root, cp).awaitTermination()

    copy_rows(sf0001, "api_responses", inbox, "api_responses-1.parquet", "response_id <= 7")
    start()
    copy_rows(sf0001, "api_responses", inbox, "api_responses-2.parquet", "response_id > 7")
    start()
    counts = {r.response_id: r.records for r in landing.landed_counts(spark, root).collect()}
    src = duckdb.connect().execute(
        f"SELECT response_id, endpoint, status_code, body FROM read_parquet('{sf0001}/api_responses.parquet')"
    ).fetchall()
    expected, endpoint_of = {}, {}
    for rid, endpoint, status, body in src:
        endpoint_of[rid] = endpoint
        try:
            parsed = json.loads(body)
        except ValueError:
            continue
        numeric_text = isinstance(parsed, list) and any(
            isinstance(v, str) and k in NUMERIC_FIELDS for r in parsed if isinstance(r, dict) for k, v in r.items())
        if status == 200 and isinstance(parsed, list) and not numeric_text:
            expected[rid] = len(parsed)
    assert counts == expected
    quarantined = spark.read.parquet(os.path.join(root, "quarantine")).count()
    assert quarantined == len(src) - len(expected)
    car_rows = spark.read.parquet(os.path.join(root, "records", "endpoint=car_data")).count()
    assert car_rows == sum(n for rid, n in expected.items() if endpoint_of[rid] == "car_data")


def test_telemetry_stream_with_a_watermark_matches_in_order_arrivals(spark, sf0001):
    # With a bounded lateness declared, join state is evicted behind the watermark; samples
    # arriving in time order still all match.
    run = tempfile.mkdtemp(prefix="stream-telemetry-wm-")
    inbox = os.path.join(run, "inbox")
    os.makedirs(inbox)
    raw = RawTables(spark, sf0001)
    out, cp = os.path.join(run, "out"), os.path.join(run, "cp")
    for table in ("car_samples", "location_samples"):
        copy_rows(sf0001, table, inbox, f"{table}-1.parquet", "true")
    q = telemetry.start_telemetry_stream(sources.stream_raw(spark, inbox, "car_telemetry"),
                                         sources.stream_raw(spark, inbox, "car_location"), out, cp,
                                         watermark="3650 days")
    q.awaitTermination()
    got = spark.read.parquet(out).select(*marts.TELEMETRY_COLUMNS)
    assert rows(got) == rows(marts.telemetry_fact(raw.car, raw.location))


def test_streams_read_tables_stored_as_folders(spark, sf0001):
    inbox = tempfile.mkdtemp(prefix="stream-folders-")
    responses = spark.read.parquet(f"{sf0001}/api_responses.parquet")
    responses.repartition(3).write.parquet(os.path.join(inbox, "api_responses.parquet"))
    root = os.path.join(inbox, "tables")
    landing.start_landing_stream(sources.stream_api_responses(spark, inbox), root, os.path.join(inbox, "cp")).awaitTermination()
    rejected = spark.read.parquet(os.path.join(root, "quarantine"))
    assert landing.landed_counts(spark, root).count() + rejected.count() == responses.count()
    assert rejected.select(responses.columns).exceptAll(responses).isEmpty()


def test_landing_stream_without_an_accepted_response(spark, sf0001):
    inbox = tempfile.mkdtemp(prefix="stream-rejected-")
    failed = spark.read.parquet(f"{sf0001}/api_responses.parquet").where("status_code <> 200")
    failed.write.parquet(os.path.join(inbox, "api_responses.parquet"))
    root = os.path.join(inbox, "tables")
    landing.start_landing_stream(sources.stream_api_responses(spark, inbox), root, os.path.join(inbox, "cp")).awaitTermination()
    assert landing.landed_counts(spark, root).count() == 0
