"""Drop rows with missing keys and track input, output and dropped row counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from labelmill.columns import CSV_KEY
from labelmill.errors import MissingColumnError
from labelmill.functions.keys import KEY_POLICIES, is_valid_key, missing_to_null
from labelmill.functions.literals import named
from labelmill.operators.evaluation import with_pushdown_barrier

Transform = Callable[[DataFrame], DataFrame]

# Input, output and dropped row counts.
COUNT_COLUMNS = ("initial_count", "transformed_count", "filtered_count")


@dataclass(frozen=True)
class RowCounts:
    """Input and output row counts for one run. The difference is the number of dropped rows."""

    initial_count: int
    transformed_count: int

    @property
    def filtered_count(self) -> int:
        return self.initial_count - self.transformed_count

    def as_dict(self) -> dict[str, int]:
        return {name: getattr(self, name) for name in COUNT_COLUMNS}

    def __str__(self) -> str:
        return (
            f"{self.initial_count} rows read, {self.transformed_count} kept, "
            f"{self.filtered_count} dropped"
        )


def require_column(columns: Sequence[str], name: str) -> None:
    """Raise if the column is missing. Unlike Spark's column resolution, this is case-sensitive."""
    if name not in columns:
        raise MissingColumnError(
            f"Input has no '{name}' column; its columns are {list(columns)}"
        )


def drop_missing_keys(df: DataFrame, key: str, policy: str) -> DataFrame:
    """Return rows with a valid key under ``policy``, unchanged. Keys need not be unique."""
    require_column(df.columns, key)
    return df.filter(is_valid_key(named(key), policy))


def select_missing_keys(df: DataFrame, key: str, policy: str) -> DataFrame:
    """Return the rows that ``drop_missing_keys`` drops."""
    require_column(df.columns, key)
    return df.filter(~is_valid_key(named(key), policy))


def null_missing_tokens(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens such as ``NA`` with null in every string column."""
    return df.withColumns(
        {
            name: missing_to_null(named(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def mark_dropped(df: DataFrame, key: str) -> DataFrame:
    """Add a flag per key policy: ``dropped_null``, ``dropped_blank`` and ``dropped_na``."""
    return df.withColumns(
        {
            f"dropped_{policy}": ~is_valid_key(named(key), policy)
            for policy in KEY_POLICIES
        }
    )


def row_count_aggregates(is_valid: Column) -> list[Column]:
    """Build ``initial_count`` (all rows), ``transformed_count`` (valid) and ``filtered_count``."""
    return [
        F.count("*").alias("initial_count"),
        F.count_if(is_valid).alias("transformed_count"),
        (F.count("*") - F.count_if(is_valid)).alias("filtered_count"),
    ]


@dataclass(frozen=True)
class Cleaning:
    """A cleaning pipeline that applies the caller's transforms in order, then the key filter."""

    key: str = CSV_KEY
    policy: str = "blank"
    transforms: Sequence[Transform] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the transforms without the key filter."""
        for transform in self.transforms:
            df = df.transform(transform)
        return df

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the transforms and drop rows with missing keys."""
        if self.transforms:
            df = self.transform(df)
            require_column(df.columns, self.key)
            df = with_pushdown_barrier(df, self.key, named(self.key))
        return drop_missing_keys(df, self.key, self.policy)

    def write(self, df: DataFrame, sink: Callable[[DataFrame], object]) -> RowCounts:
        """Write the cleaned rows to ``sink``, which must not shuffle, and return the row counts.

        Counts are observed during the write, so the input is scanned once. Observed metrics are
        exact only in a job's final stage, because earlier stages rerun after executor loss. A
        transform may add a stage boundary, so with transforms the input is counted up front.
        """
        input_obs = Observation()
        output_obs = Observation()
        count_expr = F.count("*").alias("rows")
        input_count = df.count() if self.transforms else None
        source_df = df if self.transforms else df.observe(input_obs, count_expr)
        sink(self.apply(source_df).observe(output_obs, count_expr))
        return RowCounts(
            input_count if self.transforms else input_obs.get["rows"],
            output_obs.get["rows"],
        )
