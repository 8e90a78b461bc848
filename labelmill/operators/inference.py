"""Infer data types for string columns from their values."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.keys import missing_to_null, not_missing
from labelmill.functions.literals import named
from labelmill.functions.types import inferred_type
from labelmill.operators.cleaning import RowCounts, require_column


@dataclass(frozen=True)
class InferredTypes:
    """Inferred type names by column, with counts of total rows and rows that have a key."""

    types: dict[str, str]
    counts: RowCounts

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace missing values with null and cast the columns to their inferred types."""
        return df.withColumns(self._casts)

    @cached_property
    def _casts(self) -> dict[str, Column]:
        return {
            name: missing_to_null(named(name)).cast(dtype)
            for name, dtype in self.types.items()
        }


def infer_types(df: DataFrame, key: str) -> InferredTypes:
    """Infer the types of all string columns in one full scan. Empty input keeps them as strings.

    The key stays a string to preserve leading zeros in all-digit keys. Values are unpivoted and
    grouped by column, so the query plan stays small even for very wide tables.
    """
    require_column(df.columns, key)
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    non_key_columns = [name for name in string_columns if name != key]
    exploded = F.posexplode(
        F.array(named(key).cast("string"), *map(named, non_key_columns))
    )
    value = F.col("value")
    stats_df = (
        df.select(exploded.alias("index", "value"))
        .groupBy("index")
        .agg(inferred_type(value), F.count("*"), F.count_if(not_missing(value)))
    )
    empty_stats = [(index, "string", 0, 0) for index in range(len(non_key_columns) + 1)]
    (_, _, total_count, valid_count), *column_stats = (
        sorted(stats_df.collect()) or empty_stats
    )

    types = {
        name: dtype for name, (_, dtype, _, _) in zip(non_key_columns, column_stats)
    }
    return InferredTypes(
        dict.fromkeys(string_columns, "string") | types,
        RowCounts(total_count, valid_count),
    )
