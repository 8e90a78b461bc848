"""Build Spark expressions from column names and small Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name. Header names may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of numbers, strings or dicts, sent to the JVM in one call."""
    return F.from_json(
        F.lit(json.dumps(list(values))), f"array<{element_type}>", {"mode": "FAILFAST"}
    )


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from dicts. Unlike ``createDataFrame``, starts no Python workers."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(F.inline(literal_array(rows, f"struct<{schema}>")))
