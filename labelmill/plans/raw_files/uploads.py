"""Run the main job on a batch of uploads, and publish each target's latest successful output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelmill.columns import CSV_KEY
from labelmill.functions.csv_text import (
    field_at,
    position_of,
    requote_record,
    split_fields,
)
from labelmill.functions.keys import not_blank
from labelmill.functions.partitions import shuffle_partitions
from labelmill.functions.times import stamp_of
from labelmill.operators.evaluation import with_pushdown_barrier
from labelmill.operators.joins import skew_join
from labelmill.sources import files
from labelmill.sources.csv_lines import read_records, split_contents
from labelmill.sources.scratch import materialize, output_folder
from labelmill.sources.stores import BatchTable, numbered_path
from labelmill.sources.tables import load_table
from labelmill.sources.text_writer import write_lines

_REPORT_SCHEMA = (
    "upload_id bigint, target_id bigint, received_at timestamp_ntz, success boolean, error string, "
    "initial_count bigint, transformed_count bigint, filtered_count bigint, "
    "unclosed_quote boolean, run string"
)
_RECORDS_PER_TASK = 250_000


def publish_cleaned_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    key: str = CSV_KEY,
    num_files: int = 1,
) -> DataFrame:
    """Clean each new upload as a separate run, and publish every target's latest successful run.

    A run fails if its file isn't UTF-8 or lacks the key column, without affecting other runs.
    Records with a non-blank key keep their field count and are written in source order to
    ``num_files`` CRLF files that each start with the header.

    ``runs`` holds a timestamped directory per successful run, ``latest/target_id=<id>`` a copy of
    each target's latest one, and ``run_reports`` each run's counts or error. Reports are committed
    last, so an interrupted job is rerun in full. Returns the records published under ``latest``.
    """
    folder = output_folder(spark, output_dir)
    report_table = BatchTable(spark, f"{folder}/run_reports", _REPORT_SCHEMA)
    uploads = load_table(spark, data_dir, "csv_uploads")
    new_uploads = uploads.join(report_table.read(), "upload_id", "left_anti")
    if not (report_table.batches() and new_uploads.isEmpty()):
        batch_id = report_table.next_batch()
        records = materialize(_clean_records(new_uploads, key))
        reports = materialize(_build_reports(new_uploads, records, key))
        successful = reports.filter("success")
        batch_path = numbered_path(f"{folder}/runs", "batch", batch_id)
        with files.staged(spark, batch_path, replace=True) as path:
            _write_runs(records, successful, path, ["target_id", "run"], num_files)

        latest_runs = _get_latest_successful_runs(
            report_table.read().unionByName(reports)
        )
        staging_dir = files.staging_path(folder)
        runs_to_publish = successful.join(latest_runs, "upload_id", "left_semi")
        _write_runs(records, runs_to_publish, staging_dir, ["target_id"], num_files)
        _publish(spark, staging_dir, f"{folder}/latest")
        report_table.append(reports, batch_id)
    return _read_published(
        spark, f"{folder}/latest", _get_latest_successful_runs(report_table.read())
    )


def _clean_records(uploads: DataFrame, key: str) -> DataFrame:
    """Return all records, setting ``csv_text`` for headers and records with a non-blank key."""
    chunks = split_contents(uploads.select("upload_id", "content"))
    key_position = position_of(split_fields(F.col("header_text")), key)
    with_key_position = with_pushdown_barrier(chunks, "key_position", key_position)
    records = with_key_position.select(
        "*", F.posexplode("records").alias("index", "raw_text")
    )
    record_no = F.col("first") + F.col("index")
    fields = F.col("fields")
    should_write = (record_no == 0) | not_blank(field_at(fields, F.col("key_position")))
    return with_pushdown_barrier(
        records, "fields", split_fields(F.col("raw_text"))
    ).select(
        "upload_id",
        record_no.alias("record_no"),
        "n_records",
        F.when(should_write, requote_record(F.col("raw_text"), fields)).alias(
            "csv_text"
        ),
        F.isnotnull("key_position").alias("has_key"),
        "decodable",
        "unclosed",
    )


def _build_reports(uploads: DataFrame, records: DataFrame, key: str) -> DataFrame:
    error = F.when(~F.bool_and("decodable"), "The file isn't valid UTF-8").when(
        ~F.bool_and("has_key"), f"The header has no '{key}' column"
    )
    input_count = F.count("*") - 1
    output_count = F.count("csv_text") - 1
    metrics = {
        "initial_count": input_count,
        "transformed_count": output_count,
        "filtered_count": input_count - output_count,
        "unclosed_quote": F.bool_or("unclosed"),
    }
    outcomes = records.groupBy("upload_id").agg(
        error.isNull().alias("success"),
        error.alias("error"),
        *(F.when(error.isNull(), value).alias(name) for name, value in metrics.items()),
    )
    run_name = F.concat_ws(
        "_", F.lit("csv"), stamp_of(F.col("received_at")), "upload_id"
    )
    reports = uploads.drop("content").join(outcomes, "upload_id")
    return reports.withColumn("run", F.when(F.col("success"), run_name))


def _get_latest_successful_runs(reports: DataFrame) -> DataFrame:
    latest_upload_id = F.max(F.struct("received_at", "upload_id"))["upload_id"].alias(
        "upload_id"
    )
    return reports.filter("success").groupBy("target_id").agg(latest_upload_id)


def _write_runs(
    records: DataFrame,
    runs: DataFrame,
    path: str,
    partition_cols: list[str],
    num_files: int,
) -> None:
    """Write each run from consecutive partitions, so its part file names sort in record order."""
    output_records = records.filter(F.isnotnull("csv_text"))
    target_file = F.array(
        F.expr(f"int((record_no - 1) * {int(num_files)} div n_records)")
    )
    all_files = F.sequence(F.lit(0), F.lit(num_files - 1))
    file_no = F.explode(
        F.when(F.col("record_no") == 0, all_files).otherwise(target_file)
    )
    num_tasks = max(
        shuffle_partitions(records.sparkSession), records.count() // _RECORDS_PER_TASK
    )
    num_buckets = max(1, num_tasks // num_files)
    partition_id = F.pmod(F.hash("upload_id"), F.lit(num_buckets)) * num_files + F.col(
        "file_no"
    )
    lines = (
        skew_join(
            output_records, runs.select("upload_id", *partition_cols), "upload_id"
        )
        .select(
            *partition_cols,
            "upload_id",
            "record_no",
            "csv_text",
            file_no.alias("file_no"),
        )
        .repartitionById(num_buckets * num_files, partition_id)
        .sortWithinPartitions(*partition_cols, "record_no")
        .select(*partition_cols, "csv_text")
    )
    write_lines(lines, path, partition_cols, "\r\n")


def _publish(spark: SparkSession, staging_dir: str, latest_dir: str) -> None:
    """Rename the staging directory on the first publish; afterwards swap in each partition."""
    if not files.exists(spark, latest_dir):
        files.move(spark, staging_dir, latest_dir)
        return
    for name in files.list_names(spark, staging_dir):
        if name.startswith("target_id="):
            files.swap_in(spark, f"{staging_dir}/{name}", f"{latest_dir}/{name}")


def _read_published(
    spark: SparkSession, latest_dir: str, latest_runs: DataFrame
) -> DataFrame:
    records = read_records(spark, latest_dir)
    target_id = F.regexp_extract("file_path", r"/target_id=(-?\d+)/[^/]+\z", 1).cast(
        "bigint"
    )
    window = Window.partitionBy("target_id").orderBy("file_path")
    row_count = F.col("n_records") - 1
    file_offsets = materialize(
        records.filter("record_no = 0")
        .withColumn("target_id", target_id)
        .select(
            "file_path",
            "target_id",
            F.row_number().over(window).alias("file_no"),
            (F.sum(row_count).over(window) - row_count).alias("before"),
        )
        .join(latest_runs, "target_id")
    )
    record_no = (F.col("before") + F.col("record_no")).alias("record_no")
    return (
        skew_join(records, file_offsets, "file_path")
        .filter("record_no > 0 OR file_no = 1")
        .select(
            "target_id", record_no, "upload_id", F.col("raw_text").alias("csv_text")
        )
    )
