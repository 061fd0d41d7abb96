"""Load landed API files of completed units into the eight raw tables.

Only units with a completion record are loaded, each once: a later load reads the folders of
units completed since and appends their rows. Each row is stamped with its unit's completion
time as ``time_loaded``. Fields outside the declared raw schema are dropped and absent ones are
NULL. ``fp3_result`` has no endpoint and is supplied by the caller.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.sizing import stored
from pitwall.plans.ingest import DIMENSION_ENDPOINTS, read_endpoint
from pitwall.sources.schemas import ENDPOINT_TABLES, RAW_SCHEMAS


def _durations(text: str) -> list:
    """duration_q1..q3 from the landed duration text: an array of up to three times, or one
    time (which goes to q1)."""
    d = F.col(text)
    arr = F.from_json(d, T.ArrayType(T.DoubleType()))
    is_array = F.ltrim(d).startswith("[")
    scalar = d.try_cast("double")
    return [F.when(is_array, F.try_element_at(arr, F.lit(1))).otherwise(scalar),
            F.when(is_array, F.try_element_at(arr, F.lit(2))),
            F.when(is_array, F.try_element_at(arr, F.lit(3)))]


UNIT_FOLDER = ["year", "ingestion_week", "session_key"]


def load_endpoint(spark: SparkSession, landing_root: str, endpoint: str, completed: DataFrame,
                  weeks: Sequence[str]) -> DataFrame | None:
    """Rows of one endpoint's ``completed`` units, which landed in the given ingestion weeks, in
    its raw table's declared schema. Only those weeks' folders are read."""
    landed = read_endpoint(spark, landing_root, endpoint, ("*", "{" + ",".join(weeks) + "}"))
    if landed is None:
        return None
    table = ENDPOINT_TABLES[endpoint]
    schema = RAW_SCHEMAS[table]
    # The keys are folder names, so the few units also prune folders within their weeks.
    keys = [*UNIT_FOLDER, *(["driver_number"] if endpoint not in DIMENSION_ENDPOINTS else [])]
    units = completed.filter(F.col("endpoint") == endpoint).select(*keys, "time_loaded").distinct()
    rows = landed.join(units, keys)
    present = set(rows.columns)
    extra = {}
    if table == "session_result":
        extra = dict(zip(("duration_q1", "duration_q2", "duration_q3"), _durations("duration")))
    if table == "sessions" and "session_year" in present:
        extra["year"] = F.col("session_year")
    cols = []
    for f in schema.fields:
        if f.name in extra:
            c = extra[f.name]
        elif f.name in present:
            c = F.col(f.name)
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def _read(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    return spark.read.schema(schema).parquet(os.path.join(out_dir, table)).select(*schema.names)


def _loaded(spark: SparkSession, path: str) -> DataFrame:
    """(prefix, load_id) of the units loaded so far."""
    schema = "prefix string, load_id long"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def raw_load(spark: SparkSession, landing_root: str, manifest: DataFrame, out_dir: str,
             fp3_result: DataFrame | None = None, latest_only: bool = False) -> dict[str, DataFrame]:
    """Bring the raw tables under ``out_dir/<table>`` up to date and return them as read back.

    Units completed since the last load are added; ``out_dir/loaded_units`` lists what is loaded.
    Each load writes partitions of its own number before it is listed there, so one that was
    stopped is replaced by the next, never added to. ``fp3_result`` replaces the table of that name.

    With ``latest_only`` the returned tables hold only the newest completed load of each unit."""
    log = os.path.join(out_dir, "loaded_units")
    loaded, done = _loaded(spark, log), manifest.filter(F.col("status") == "complete").withColumnRenamed("completed_at", "time_loaded")
    new = stored(done.join(loaded, "prefix", "left_anti"))
    load_id = (loaded.agg(F.max("load_id")).first()[0] or 0) + 1
    weeks = {r["endpoint"]: r["weeks"] for r in new.groupBy("endpoint").agg(F.collect_set("ingestion_week").alias("weeks")).collect()}
    for endpoint, table in ENDPOINT_TABLES.items():
        rows = load_endpoint(spark, landing_root, endpoint, new, weeks[endpoint]) if endpoint in weeks else None
        if rows is None and load_id > 1:
            continue
        rows = spark.createDataFrame([], RAW_SCHEMAS[table]) if rows is None else rows
        (rows.withColumn("load_id", F.lit(load_id)).write.mode("overwrite").partitionBy("load_id")
         .option("partitionOverwriteMode", "dynamic").parquet(os.path.join(out_dir, table)))
    if weeks:
        new.select("prefix", F.lit(load_id).cast("long").alias("load_id")).write.mode("append").parquet(log)

    fp3_schema = RAW_SCHEMAS["fp3_result"]
    fp3 = (fp3_result.select(*[F.col(f.name).cast(f.dataType) for f in fp3_schema.fields])
           if fp3_result is not None else spark.createDataFrame([], fp3_schema))
    fp3.write.mode("overwrite").parquet(os.path.join(out_dir, "fp3_result"))
    tables = {table: _read(spark, out_dir, table) for table in [*ENDPOINT_TABLES.values(), "fp3_result"]}
    if latest_only:
        newest = done.groupBy("endpoint", "session_key", "driver_number").agg(F.max("time_loaded").alias("time_loaded"))
        for endpoint, table in ENDPOINT_TABLES.items():
            keys = ["session_key", *(["driver_number"] if endpoint not in DIMENSION_ENDPOINTS else []), "time_loaded"]
            tables[table] = tables[table].join(newest.filter(F.col("endpoint") == endpoint).select(*keys), keys, "left_semi")
    return tables


def load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, session_key, driver_number, time_loaded, rows) of the loaded tables."""
    frames = []
    for table in ENDPOINT_TABLES.values():
        df = tables[table]
        driver = F.col("driver_number") if "driver_number" in df.columns else F.lit(None).cast("long")
        frames.append(df.groupBy(F.lit(table).alias("table_name"), "session_key", driver.alias("driver_number"),
                                 "time_loaded").agg(F.count("*").cast("long").alias("rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
