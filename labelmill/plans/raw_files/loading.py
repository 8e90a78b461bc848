"""Load raw files into clean tables, and quarantine rejected data with the rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.columns import CSV_KEY, LABEL_COLUMNS
from labelmill.functions.csv_text import join_fields, requote_record
from labelmill.operators import records
from labelmill.plans.raw_files.inspection import summarize_file_outcomes
from labelmill.sources.parquet import write_parquet
from labelmill.sources.scratch import output_folder
from labelmill.sources.stores import BatchTable
from labelmill.sources.tables import load_table

_COMBINED_SCHEMA = (
    "record_id bigint, file_id bigint, image_id string, label_name string, confidence string, "
    "extras array<struct<name string, value string>>, replayed boolean"
)


def clean_delivered_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    key: str = CSV_KEY,
) -> DataFrame:
    """Run the main job on all files: keep records with a valid key, preserving their field count.

    ``clean_records`` holds each valid record as minimally quoted CSV text. ``file_reports`` holds
    each file's header and record counts, or the error that caused the whole file to be rejected.
    """
    folder = output_folder(spark, output_dir)
    headers = records.parse_headers(load_table(spark, data_dir, "csv_files"), key)
    raw = load_table(spark, data_dir, "csv_records")

    csv_text = requote_record(F.col("raw_text"), F.col("fields")).alias("csv_text")
    valid = records.records_with_valid_key(raw, headers).select(
        "record_id", "file_id", csv_text
    )
    written = write_parquet(valid, f"{folder}/clean_records")

    # Counting both tables by file_id alone is far cheaper than parsing the records again.
    read_counts = raw.groupBy("file_id").agg(F.count("*").alias("read"))
    valid_counts = written.groupBy("file_id").agg(F.count("*").alias("kept"))
    reports = summarize_file_outcomes(
        headers, read_counts.join(valid_counts, "file_id", "left")
    ).withColumns(
        {
            "header_text": join_fields(F.col("names")),
            "error": F.when(~F.col("success"), f"The header has no '{key}' column"),
        }
    )
    write_parquet(reports.drop("names"), f"{folder}/file_reports")
    return written


def quarantine_csv_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records that can't be loaded as is, with their raw text and rejection reason.

    One pass writes both partitions, ``checked_records/outcome=quarantined`` and ``outcome=sound``.
    They are committed together, so each record is always in exactly one of them.
    """
    headers = records.parse_headers(load_table(spark, data_dir, "csv_files"))
    joined = records.join_headers(
        load_table(spark, data_dir, "csv_records"), headers, "left"
    )
    validated = joined.select(
        "record_id", "file_id", records.rejection_reason().alias("reason"), "raw_text"
    ).withColumn(
        "outcome", F.when(F.isnull("reason"), "sound").otherwise("quarantined")
    )
    path = f"{output_folder(spark, output_dir)}/checked_records"
    written = write_parquet(validated, path, partition_by=["outcome"])
    return written.filter(F.col("outcome") == "quarantined").drop("outcome")


def combine_files_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load files with any column order into ``combined_labels``, matching columns by name.

    The names and values of all other columns are stored in ``extras``. Files without the key
    column are listed in ``refused_files`` until a replay recovers them. The load is idempotent:
    records that are already loaded are skipped.
    """
    folder = output_folder(spark, output_dir)
    headers = records.locate_columns(load_table(spark, data_dir, "csv_files"))
    loaded = _load_labels(
        load_table(spark, data_dir, "csv_records"), headers, folder, False
    )
    return loaded.select(
        "record_id", "file_id", *LABEL_COLUMNS, F.size("extras").alias("extra_values")
    )


def replay_rejected_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append files that were rejected only for column name formatting to ``combined_labels``.

    Column names are matched ignoring spaces, underscores and case. The replay is idempotent, and
    ``refused_files`` lists the files that still have no key column.
    """
    folder = output_folder(spark, output_dir)
    rejected = records.headers_without_key(
        records.parse_headers(load_table(spark, data_dir, "csv_files"))
    )
    headers = records.locate_columns(rejected, loosely=True)
    loaded = _load_labels(
        load_table(spark, data_dir, "csv_records"), headers, folder, True
    )
    return loaded.select("record_id", "file_id", *LABEL_COLUMNS)


def _load_labels(
    raw: DataFrame, headers: DataFrame, folder: str, is_replay: bool
) -> DataFrame:
    table = BatchTable(raw.sparkSession, f"{folder}/combined_labels", _COMBINED_SCHEMA)
    new_rows = (
        records.to_label_rows(raw, headers)
        .join(table.read(), "record_id", "left_anti")
        .withColumn("replayed", F.lit(is_replay))
    )
    table.append(new_rows, table.next_batch())
    recovered = BatchTable(
        raw.sparkSession, f"{folder}/recovered_files", "file_id bigint"
    )
    if is_replay:
        new_files = records.headers_with_key(headers).join(
            recovered.read(), "file_id", "left_anti"
        )
        recovered.append(new_files, recovered.next_batch())
    rejected = records.headers_without_key(headers).select(
        "file_id", "feed", "received_at", "header_text"
    )
    write_parquet(
        rejected.join(recovered.read(), "file_id", "left_anti"),
        f"{folder}/refused_files",
    )
    return table.read().filter(F.col("replayed") == is_replay)
