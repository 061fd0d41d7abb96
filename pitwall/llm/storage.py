"""Tables and files written to the folder that all executors of the session share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pitwall.session import checkpoint_root


def shared_dir(spark: SparkSession, label: str) -> str:
    """The URI of a new folder, unique to this call, below ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    This cuts the lineage: a lost executor costs only the tasks it ran, and a table used
    several times is computed once. Spark reads thousands of rows of a file at a time; where a row
    holds megabytes, ``rows_per_file`` bounds that.
    """
    path = shared_dir(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def annotated(rows: DataFrame, judge: Callable[[pa.Array], dict[str, pa.Array]], fields: str, text: str = "text") -> DataFrame:
    """Every row as the struct ``row`` beside columns that ``judge`` derives from its text.

    The struct keeps the names of the rows' own columns apart from the new ones.
    """
    schema = StructType([StructField("row", rows.schema), *StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            found = judge(row.field(text))
            yield pa.RecordBatch.from_arrays([row, *(found[f.name] for f in schema.fields[1:])], schema.names)

    return rows.select(F.struct("*").alias("row")).mapInArrow(run, schema)
