"""Prevent the optimizer from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a column so downstream filters reuse its value instead of recomputing it.

    Predicate pushdown inlines a regular column's expression at every reference in a filter.
    Generator output is not inlined, so ``explode`` acts as a barrier.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
