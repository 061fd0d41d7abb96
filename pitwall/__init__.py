"""pitwall: motor-racing timing and telemetry analytics on Apache Spark.

The library lands weekly API responses as partitioned Parquet, stages the raw
tables, builds a session dimension plus fastest-lap and telemetry facts,
analyses each driver's fastest lap (distance, progress, sectors, overlays) and
reports data-quality checks. Every function takes and returns Spark
DataFrames and covers all sessions and drivers in one plan.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
