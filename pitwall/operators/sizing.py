"""Store a derived side of a join, so that Spark plans the join by its real size.

The planner's estimates for an aggregate or a filtered join result are often far off. A side
that is written once and read back is estimated by its files: it is broadcast under
``spark.sql.autoBroadcastJoinThreshold`` and shuffled above it. It is also computed only once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from pitwall.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back."""
    path = os.path.join(work_dir(df.sparkSession, "join-side"), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
