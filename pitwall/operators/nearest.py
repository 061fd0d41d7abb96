"""Nearest-sample joins (as-of joins in both directions).

Three shapes are needed:

* ``nearest_in_time`` - probes against a large, possibly skewed sample feed (lap starts
  against a whole position feed). Samples are summarised per time bucket; a probe looks
  for its nearest sample among the samples of its own bucket and the last / first sample of
  the nearest non-empty bucket before / after. Only the bucket summaries (one row per
  bucket) are ordered per entity, so a hot entity costs one small sort, not its samples.
* ``nearest_by_join`` - a handful of probes per small group (sector boundaries, progress
  probes): join on the group key and take ``min_by`` of the gap; the work is
  probes x group rows, combined map-side.
* ``nearest_by_sweep`` - every row of one side probes the other side inside a group (each
  sample of a lap against a reference lap): union both sides, order them within ranges of the
  value and carry the previous and next reference rows forward, across ranges by a summary.
  Linear in the rows; no pairs are formed and no task orders a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.interval_join import DEFAULT_BUCKET_SECONDS, time_bucket
from pitwall.operators.sizing import stored


def _micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def nearest_in_time(probes: DataFrame, samples: DataFrame, keys: Sequence[str], probe_time: str,
                    sample_time: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each probe row, the time of the nearest sample of the same ``keys``.

    Returns the probe columns plus ``sample_time`` (NULL-free: probes without any sample
    are dropped). Distance is absolute; on a tie the later sample wins. Probes must not
    have NULL times; samples with NULL time are ignored. Column names of ``probes`` other
    than ``keys`` must differ from ``sample_time``."""
    keys = list(keys)
    b = "_bucket"
    s = (samples.select(*keys, F.col(sample_time).alias("_t"))
         .filter(F.col("_t").isNotNull())
         .withColumn(b, time_bucket(F.col("_t"), bucket_seconds)))
    p = probes.withColumn(b, time_bucket(F.col(probe_time), bucket_seconds))

    # Candidates inside the probe's own bucket: latest at or before, earliest at or after.
    # The feed is first cut to the probes' buckets (a size-checked broadcast semi join), so
    # only those samples are shuffled for the join.
    pk = p.select(*keys, b, probe_time).distinct()
    probe_bucket_set = stored(pk.select(*keys, b).distinct())
    inside = (pk.join(s.join(probe_bucket_set, [*keys, b], "left_semi"), [*keys, b], "inner")
              .groupBy(*keys, b, probe_time)
              .agg(F.max(F.when(F.col("_t") <= F.col(probe_time), F.col("_t"))).alias("_in_before"),
                   F.min(F.when(F.col("_t") >= F.col(probe_time), F.col("_t"))).alias("_in_after")))

    # Nearest non-empty bucket strictly before / after each probe bucket, from the bucket
    # summaries only (one row per bucket, combined map-side).
    summary = s.groupBy(*keys, b).agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    probe_buckets = pk.select(*keys, b).distinct()
    rows = (summary.withColumn("_is_probe", F.lit(False))
            .unionByName(probe_buckets.withColumn("_is_probe", F.lit(True))
                         .withColumn("_first", F.lit(None).cast("timestamp_ntz"))
                         .withColumn("_last", F.lit(None).cast("timestamp_ntz"))))
    up = Window.partitionBy(*keys).orderBy(F.col(b).asc(), F.col("_is_probe").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(*keys).orderBy(F.col(b).desc(), F.col("_is_probe").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    around = (rows.withColumn("_prev_last", F.last("_last", ignorenulls=True).over(up))
              .withColumn("_next_first", F.last("_first", ignorenulls=True).over(down))
              .filter("_is_probe")
              .select(*keys, b, "_prev_last", "_next_first"))

    cand = (pk.join(around, [*keys, b], "left")
            .join(inside, [*keys, b, probe_time], "left")
            .select(*keys, b, probe_time,
                    F.coalesce("_in_before", "_prev_last").alias("_before"),
                    F.coalesce("_in_after", "_next_first").alias("_after")))
    gap_before = _micros_between(F.col("_before"), F.col(probe_time))
    gap_after = _micros_between(F.col(probe_time), F.col("_after"))
    chosen = cand.select(
        *keys, b, probe_time,
        F.when(F.col("_before").isNull(), F.col("_after"))
        .when(F.col("_after").isNull(), F.col("_before"))
        .when(gap_after <= gap_before, F.col("_after"))
        .otherwise(F.col("_before")).alias(sample_time),
    ).filter(F.col(sample_time).isNotNull())
    return p.join(chosen, [*keys, b, probe_time], "inner").drop(b)


def nearest_by_join(probes: DataFrame, rows: DataFrame, keys: Sequence[str], probe_id: Sequence[str],
                    distance: Column, order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """For each probe, the row of the same ``keys`` minimising ``distance``, ties broken by
    ``order`` (plain expressions, compared ascending; negate one to prefer larger values).
    Rows with a NULL distance never match.

    ``distance`` and ``order`` may reference columns of both sides. Returns ``keys``,
    ``probe_id`` and ``payload`` (columns of ``rows``)."""
    pairs = probes.join(rows, list(keys), "inner").withColumn("_dist", distance).filter(F.col("_dist").isNotNull())
    sort_key = F.struct(F.col("_dist").alias("d"), *[o.alias(f"k{i}") for i, o in enumerate(order)])
    picked = pairs.groupBy(*keys, *probe_id).agg(F.min_by(F.struct(*payload), sort_key).alias("_row"))
    return picked.select(*keys, *probe_id, *[F.col(f"_row.{c}").alias(c) for c in payload])


def neighbours(probes: DataFrame, refs: DataFrame, group: Sequence[str], value: str, payload: Sequence[str],
               width: float) -> DataFrame:
    """Every probe row with the references of its ``group`` next to it by ``value``.

    Returns the probe columns, ``_below`` (the reference at or below the probe) and ``_above`` (the
    one at or above), each as (v, r) with its value and its ``payload``, or NULL. References must be
    distinct by group and value; rows with a NULL ``value`` take no part.

    Rows are ordered within ranges of ``width`` only, however many a group holds. The last
    reference before and the first one after each range that has probes are carried into it from
    a summary of one row per range."""
    group = list(group)
    part = F.floor(F.col("_v") / F.lit(width)).cast("long").alias("_range")
    r = refs.filter(F.col(value).isNotNull()).select(*group, F.col(value).alias("_v"), F.struct(
        F.col(value).alias("v"), F.struct(*payload).alias("r")).alias("_ref")).select("*", part)
    p = probes.filter(F.col(value).isNotNull()).select(*group, F.col(value).alias("_v"), F.struct(*probes.columns).alias("_probe"))
    p = p.select("*", part)

    ends = r.groupBy(*group, "_range").agg(F.min_by("_ref", "_v").alias("_first"), F.max_by("_ref", "_v").alias("_last"))
    ranges = p.select(*group, "_range").distinct().withColumn("_wanted", F.lit(True)).join(ends, [*group, "_range"], "full")
    order = Window.partitionBy(*group).orderBy("_range")
    carried = ranges.select(
        *group, "_range", "_wanted",
        F.array(F.last("_last", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)),
                F.first("_first", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))).alias("_refs"))
    carried = carried.filter("_wanted").select(*group, "_range", F.explode("_refs").alias("_ref")).filter("_ref is not null")

    rows = (r.unionByName(carried.withColumn("_v", F.col("_ref.v")))
            .unionByName(p, allowMissingColumns=True))
    # References come before probes of the same value in both directions.
    within, first = Window.partitionBy(*group, "_range"), F.col("_ref").isNotNull().desc()
    swept = (rows.withColumn("_below", F.last("_ref", ignorenulls=True).over(within.orderBy(F.asc("_v"), first).rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_above", F.last("_ref", ignorenulls=True).over(within.orderBy(F.desc("_v"), first).rowsBetween(Window.unboundedPreceding, 0))))
    return swept.filter(F.col("_probe").isNotNull()).select("_probe.*", "_below", "_above")


def nearest_by_sweep(probes: DataFrame, refs: DataFrame, group: Sequence[str], value: str,
                     ref_id: str, ref_payload: Sequence[str], width: float = 0.01) -> DataFrame:
    """For every probe row, the reference row of the same ``group`` whose ``value`` is
    nearest; on equal distance the reference with the lowest ``ref_id`` wins.

    Probes and references with NULL ``value`` take no part. Returns the probe columns plus
    ``ref_id`` and ``ref_payload``. Rows are ordered within ranges of ``width`` (``neighbours``)."""
    group, cols = list(group), [ref_id, *ref_payload]
    # Among references of equal value only the lowest id can win.
    distinct = refs.groupBy(*group, value).agg(F.min_by(F.struct(*cols), F.col(ref_id)).alias("_r")).select(*group, value, "_r.*")
    found = neighbours(probes, distinct, group, value, cols, width).filter("_below is not null or _above is not null")
    below, above = F.col(value) - F.col("_below.v"), F.col("_above.v") - F.col(value)
    lower_id = F.col("_below.r").getField(ref_id) <= F.col("_above.r").getField(ref_id)
    nearer = F.col("_above").isNull() | (below < above) | ((below == above) & lower_id)
    best = F.when(F.col("_below").isNotNull() & nearer, F.col("_below.r")).otherwise(F.col("_above.r"))
    return found.withColumn("_best", best).select(*probes.columns, *(F.col(f"_best.{c}").alias(c) for c in cols))
