"""Data-quality checks as DataFrame operators.

Each check returns the violating rows or a failure count; an empty result (or 0) passes.
Counting checks evaluate all their columns or expressions in one aggregate over one scan.
NULL rules follow the usual test semantics: only ``not_null`` reports NULLs; a NULL value,
foreign key or expression result passes every other check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stack(df: DataFrame, labels: Sequence[str], label_col: str, value_col: str) -> DataFrame:
    """Turn a one-row aggregate with columns ``c0..cn`` into one row per label."""
    pairs = F.array(*[F.struct(F.lit(lab).alias("l"), F.col(f"c{i}").cast("long").alias("v"))
                      for i, lab in enumerate(labels)])
    return df.select(F.explode(pairs).alias("_p")).select(F.col("_p.l").alias(label_col),
                                                          F.col("_p.v").alias(value_col))


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, failures): rows where each column is NULL, repeats counted."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    return _stack(agg, list(columns), "column_name", "failures").select(
        F.lit(table_name).alias("table_name"), "column_name", "failures")


def expression_failures(df: DataFrame, table_name: str, expressions: Sequence[str],
                        where: str | None = None) -> DataFrame:
    """(table_name, expression, failures): rows where each SQL expression is false (NULL passes),
    optionally among rows matching ``where``."""
    src = df.filter(F.expr(where)) if where else df
    agg = src.agg(*[F.count_if(~F.expr(e)).alias(f"c{i}") for i, e in enumerate(expressions)])
    return _stack(agg, list(expressions), "expression", "failures").select(
        F.lit(table_name).alias("table_name"), "expression", "failures")


def repeated_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """(table_name, value, n): non-NULL values of ``column`` found in more than one row."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
            .filter("n > 1").select(F.lit(table_name).alias("table_name"),
                                    F.col(column).cast("string").alias("value"), "n"))


def repeated_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(columns..., n): key combinations found in more than one row; NULLs group together."""
    return df.groupBy(*columns).agg(F.count("*").alias("n")).filter("n > 1")


def rejected_values(df: DataFrame, table_name: str, column: str, accepted: Iterable) -> DataFrame:
    """(table_name, column_name, value, n): distinct non-NULL values outside ``accepted``."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(list(accepted))).groupBy(c.cast("string").alias("value"))
            .agg(F.count("*").alias("n"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "n"))


def orphan_keys(child: DataFrame, parent: DataFrame, table_name: str, column: str,
                parent_column: str | None = None) -> DataFrame:
    """(table_name, <column>, n): distinct non-NULL keys of ``child`` with no row in ``parent``,
    with the number of child rows holding each.

    Child rows are counted per key first (combined map-side), so the anti join only sees one
    row per distinct key on each side."""
    parent_keys = parent.select(F.col(parent_column or column).alias(column)).filter(
        F.col(column).isNotNull()).distinct()
    counted = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    return counted.join(parent_keys, column, "left_anti").select(F.lit(table_name).alias("table_name"), column, "n")


def missing_matches(rows: DataFrame, reference: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of ``rows`` with no row of ``reference`` equal on every (row column, reference
    column) pair by plain equality, so a NULL on either side never matches."""
    ref = reference.select(*[F.col(r).alias(f"_r{i}") for i, (_, r) in enumerate(pairs)])
    cond = None
    for i, (c, _) in enumerate(pairs):
        e = rows[c] == ref[f"_r{i}"]
        cond = e if cond is None else cond & e
    return rows.join(ref, cond, "left_anti")
