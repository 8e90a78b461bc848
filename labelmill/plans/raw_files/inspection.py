"""Inspect raw files without ingesting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelmill.columns import CSV_KEY
from labelmill.functions.csv_text import split_fields
from labelmill.functions.keys import not_blank, not_missing
from labelmill.functions.types import inferred_type
from labelmill.operators.records import (
    headers_with_key,
    records_with_valid_key,
    parse_headers,
)
from labelmill.sources.tables import load_table


def parse_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every raw record into one row per field, without altering any value."""
    fields = F.posexplode(split_fields(F.col("raw_text"))).alias(
        "field_no", "field_text"
    )
    return (
        load_table(spark, data_dir, "csv_records")
        .select("record_id", fields)
        .withColumn("field_no", F.col("field_no") + 1)
    )


def file_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the main job would accept each file, with input, valid and dropped counts.

    Empty lines and records too short to have a key count as read and dropped.
    """
    headers = parse_headers(load_table(spark, data_dir, "csv_files"))
    # Splitting a record doesn't require its header, so aggregate field counts before the join.
    fields = F.posexplode_outer(split_fields(F.col("raw_text"))).alias("index", "value")
    per_position = (
        load_table(spark, data_dir, "csv_records")
        .select("file_id", fields)
        .groupBy("file_id", (F.zeroifnull("index") + 1).alias("position"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(not_blank(F.col("value"))).alias("filled"),
        )
    )
    valid_count = F.max(
        F.when(F.col("position") == F.col("key_position"), F.col("filled"))
    )
    counts = (
        per_position.join(headers_with_key(headers), "file_id")
        .groupBy("file_id")
        .agg(F.max("records").alias("read"), valid_count.alias("kept"))
    )
    return summarize_file_outcomes(headers, counts).drop("names")


def summarize_file_outcomes(headers: DataFrame, counts: DataFrame) -> DataFrame:
    """Summarize each file from its ``read`` and ``kept`` counts. Rejected files get null counts."""
    success = F.isnotnull("key_position")
    input_count, valid_count = (
        F.when(success, F.zeroifnull(name)) for name in ("read", "kept")
    )
    return headers.join(counts, "file_id", "left").select(
        "file_id",
        "names",
        success.alias("success"),
        input_count.alias("initial_count"),
        valid_count.alias("transformed_count"),
        (input_count - valid_count).alias("filtered_count"),
    )


def file_previews(
    spark: SparkSession, data_dir: str, *, preview_rows: int = 5
) -> DataFrame:
    """Preview each file's first valid records, with one row per record and header column.

    Short records are padded with empty strings. Duplicate column names use the last value.
    """
    headers = parse_headers(load_table(spark, data_dir, "csv_files"))
    # Spark applies the per-file row limit within each task before the shuffle.
    preview_no = F.row_number().over(Window.partitionBy("file_id").orderBy("record_id"))
    last_index = F.size("names") - F.array_position(
        F.reverse("names"), F.col("column_name")
    )
    return (
        records_with_valid_key(load_table(spark, data_dir, "csv_records"), headers)
        .withColumn("preview_no", preview_no)
        .filter(F.col("preview_no") <= preview_rows)
        .withColumn("column_name", F.explode(F.array_distinct("names")))
        .select(
            "file_id",
            "preview_no",
            "column_name",
            F.coalesce(F.get("fields", last_index.cast("int")), F.lit("")).alias(
                "cell_text"
            ),
        )
    )


def infer_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to reveal schema mismatches between typed ingests."""
    headers = parse_headers(load_table(spark, data_dir, "csv_files"))
    records = load_table(spark, data_dir, "csv_records").filter(F.col("raw_text") != "")
    fields = F.posexplode(split_fields(F.col("raw_text")))
    value = F.col("value")
    column_stats = (
        records.select("file_id", fields.alias("index", "value"))
        .groupBy("file_id", "index")
        .agg(
            inferred_type(value).alias("found"),
            F.count_if(not_missing(value)).alias("present"),
            F.count("*").alias("cells"),
        )
    )
    # Every record has a first field, so the largest cell count is the record count.
    # Fields absent from short records count as missing values.
    record_count = F.zeroifnull(F.max("cells").over(Window.partitionBy("file_id")))
    missing_count = record_count - F.zeroifnull("present")
    detected_type = F.col("found")
    resolved_type = (
        F.when((F.col("column_name") == CSV_KEY) | (record_count == 0), "string")
        .when(
            detected_type.isNull() | (detected_type == "bigint") & (missing_count > 0),
            "double",
        )
        .otherwise(detected_type)
    )
    return (
        headers.select("file_id", F.posexplode("names").alias("index", "column_name"))
        .join(column_stats, ["file_id", "index"], "left")
        .select(
            "file_id",
            (F.col("index") + 1).alias("column_no"),
            "column_name",
            resolved_type.alias("inferred_type"),
            missing_count.alias("missing_count"),
        )
    )
