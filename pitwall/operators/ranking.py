"""Ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    payload: Sequence[str]) -> DataFrame:
    """The first row of each group of ``keys`` under ``order`` (all ascending expressions).

    Written as a ``min_by`` aggregate rather than a window plus ``rn = 1``: the aggregate is
    combined map-side before the shuffle, so a hot group costs one row per task instead of
    all its rows in one task. ``order`` must make the choice total (end it with a unique
    column, or accept any of the equal rows)."""
    sort_key = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    row = F.struct(*payload)
    picked = df.groupBy(*keys).agg(F.min_by(row, sort_key).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload])


def nulls_last_key(c: Column) -> list[Column]:
    """Ascending sort key expressions that put NULL after every value."""
    return [c.isNull(), c]
