"""Header-only checks that can run before any records are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.columns import CSV_COLUMNS, CSV_KEY
from labelmill.functions.literals import literal_array
from labelmill.operators.ordering import with_neighbour, with_position
from labelmill.operators.records import parse_headers
from labelmill.sources.tables import load_table


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each header for the key column, the expected column order and duplicate names."""
    names = F.col("names")
    return parse_headers(load_table(spark, data_dir, "csv_files")).select(
        "file_id",
        F.size(names).alias("column_count"),
        "key_position",
        F.isnotnull("key_position").alias("has_key"),
        (names == literal_array(CSV_COLUMNS, "string")).alias("ordered_match"),
        (F.size(names) - F.size(F.array_distinct(names))).alias("repeated_names"),
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files whose column names differ from those of their feed's previous file.

    Differences in quoting or byte-order mark are ignored.
    """
    sort_columns = ["feed", "received_at", "file_id"]
    headers = parse_headers(load_table(spark, data_dir, "csv_files")).select(
        *sort_columns, "names"
    )
    ordered_headers = with_position(headers, sort_columns)
    names = F.col("names")
    previous_names = F.col("previous.names")
    key_removed = F.array_contains(previous_names, CSV_KEY) & ~F.array_contains(
        names, CSV_KEY
    )
    return (
        with_neighbour(
            ordered_headers, "feed", ["file_id", "names"], "previous", offset=-1
        )
        .filter(names != previous_names)
        .select(
            "file_id",
            "feed",
            F.col("previous.file_id").alias("previous_file_id"),
            F.size(F.array_except(names, previous_names)).alias("added_count"),
            F.size(F.array_except(previous_names, names)).alias("removed_count"),
            key_removed.alias("key_lost"),
        )
    )
