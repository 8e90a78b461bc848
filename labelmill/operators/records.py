"""Join raw CSV records to the header of their source file.

``files_df`` has ``file_id`` and ``header_text``; ``records_df`` has ``record_id``, ``file_id`` and
``raw_text``. Headers are treated as data rather than schema, so one job handles any column layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.columns import CSV_COLUMNS, CSV_KEY, LABEL_COLUMNS
from labelmill.functions.csv_text import (
    field_at,
    header_names,
    position_of,
    split_fields,
)
from labelmill.functions.keys import empty_to_null, not_blank
from labelmill.functions.text import lower_ascii
from labelmill.operators.evaluation import with_pushdown_barrier
from labelmill.operators.joins import skew_join


def parse_headers(files_df: DataFrame, key: str = CSV_KEY) -> DataFrame:
    """Add each file's column ``names`` and first ``key_position`` (null if the key is absent)."""
    return files_df.withColumn("names", header_names(F.col("header_text"))).withColumn(
        "key_position", position_of(F.col("names"), key)
    )


def headers_with_key(headers_df: DataFrame) -> DataFrame:
    """Return the headers that contain the key column."""
    return headers_df.filter(F.isnotnull("key_position"))


def headers_without_key(headers_df: DataFrame) -> DataFrame:
    """Return the headers that are missing the key column."""
    return headers_df.filter(F.isnull("key_position"))


def join_headers(
    records_df: DataFrame, headers_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join records to their headers and add the parsed ``fields`` and ``key`` (null if absent)."""
    joined_df = skew_join(records_df, headers_df, "file_id", how)
    return with_pushdown_barrier(
        joined_df, "fields", split_fields(F.col("raw_text"))
    ).withColumn("key", field_at(F.col("fields"), F.col("key_position")))


def records_with_valid_key(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join records to their headers and return those whose key is present and non-blank."""
    return join_headers(records_df, headers_with_key(headers_df)).filter(
        not_blank(F.col("key"))
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a record joined with ``how="left"``, or null if valid."""
    fields, names = F.col("fields"), F.col("names")
    return (
        F.when(names.isNull(), "unlisted_file")
        .when(F.isnull("key_position"), "no_key_column")
        .when(F.col("raw_text") == "", "empty_line")
        .when(fields == names, "repeated_header")
        .when(F.size(fields) < F.size(names), "short_record")
        .when(F.size(fields) > F.size(names), "long_record")
        .when(~not_blank(F.col("key")), "blank_key")
    )


def loosened(name: Column) -> Column:
    """Normalize a column name by removing spaces and underscores and lowercasing ASCII letters."""
    return lower_ascii(F.translate(name, " _", ""))


def locate_columns(
    files_df: DataFrame, columns: Sequence[str] = CSV_COLUMNS, *, loosely: bool = False
) -> DataFrame:
    """Parse headers and add the first-match ``positions`` of ``columns``. List the key first."""
    names, targets = F.col("names"), [F.lit(name) for name in columns]
    if loosely:
        names, targets = F.transform(names, loosened), map(loosened, targets)
    positions = F.array(*[position_of(names, target) for target in targets])
    return (
        parse_headers(files_df)
        .withColumn("positions", positions)
        .withColumn("key_position", F.col("positions")[0])
    )


def to_label_rows(records_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Convert records with a valid key to label rows, collecting other columns in ``extras``."""
    fields = F.col("fields")
    positions = F.col("positions")
    extra_positions = F.array_except(F.sequence(F.lit(1), F.size("names")), positions)

    def build_entry(position: Column) -> Column:
        name = field_at(F.col("names"), position)
        value = field_at(fields, position)
        return F.struct(name.alias("name"), value.alias("value"))

    extras = F.transform(
        F.filter("others", lambda pos: field_at(fields, pos) != ""), build_entry
    )
    values = [
        empty_to_null(field_at(fields, positions[index])).alias(name)
        for index, name in enumerate(LABEL_COLUMNS)
    ]
    return records_with_valid_key(
        records_df, positions_df.withColumn("others", extra_positions)
    ).select("record_id", "file_id", *values, extras.alias("extras"))
