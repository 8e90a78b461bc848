"""Export tables as CSV. Both jobs return the data read back from the written files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmill.columns import CSV_COLUMNS, CSV_NAME_BY_COLUMN, LABEL_COLUMNS
from labelmill.operators.deliveries import filter_keyed_rows
from labelmill.operators.ordered_export import read_ordered_csv, write_ordered_csv
from labelmill.sources.csv_reader import read_csv
from labelmill.sources.csv_writer import write_csv
from labelmill.sources.scratch import output_folder
from labelmill.sources.tables import load_table


def export_ordered_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    records_per_file: int = 50_000,
) -> DataFrame:
    """Write rows with a valid key to ``ordered_export``, preserving source order across files."""
    path = f"{output_folder(spark, output_dir)}/ordered_export"
    valid_rows = filter_keyed_rows(
        load_table(spark, data_dir, "label_rows")
    ).withColumnsRenamed(CSV_NAME_BY_COLUMN)
    write_ordered_csv(
        valid_rows.select("row_id", *CSV_COLUMNS), path, "row_id", records_per_file
    )
    exported_rows = read_ordered_csv(spark, path, CSV_COLUMNS, records_per_file)
    return exported_rows.toDF("record_no", "file_no", *LABEL_COLUMNS)


def csv_round_trip_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "documents",
) -> DataFrame:
    """Export a table with long, multi-line text and read it back with its original schema.

    The round trip is lossless, except that empty strings become null because CSV can't distinguish
    the two.
    """
    path = f"{output_folder(spark, output_dir)}/{table}_csv"
    rows = load_table(spark, data_dir, table)
    write_csv(rows, path)
    return read_csv(spark, path, rows.schema)
