"""Compaction and retention jobs for run outputs. Neither job modifies its input."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.errors import RowCountMismatchError
from labelmill.functions.literals import literal_dataframe
from labelmill.functions.partitions import partition_id_from_row_id
from labelmill.functions.times import timestamp_to_date
from labelmill.operators import runs
from labelmill.operators.joins import skew_join
from labelmill.operators.ordering import with_exclusive_prefix_sum
from labelmill.sources import files
from labelmill.sources.parquet import write_parquet
from labelmill.sources.scratch import materialize, output_folder
from labelmill.sources.tables import load_table, table_path

# Above this many output files, each task writes multiple files.
_MAX_WRITE_TASKS = 20_000


def compact_run_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Compact all stored rows into ``compacted_outputs``, using the fewest files per day partition.

    Rows of runs missing from the log go to the ``unlogged`` partition. The row count is validated
    before an existing table is replaced. Returns per-partition statistics from the written files.
    """
    path = f"{output_folder(spark, output_dir)}/compacted_outputs"
    for table in ("stored_rows", "run_log"):
        files.require_disjoint_paths(spark, table_path(data_dir, table), path)

    run_days = runs.distinct_runs(
        load_table(spark, data_dir, "run_log"), "started_at"
    ).select(
        "run_id", timestamp_to_date(F.col("started_at")).cast("string").alias("run_day")
    )
    stored_rows = load_table(spark, data_dir, "stored_rows")
    packed = pack_into_files(stored_rows, run_days, rows_per_file)

    reader = spark.read.schema(packed.schema)
    with files.staged(spark, path, replace=True) as staging_dir:
        writer = packed.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(staging_dir, partitionBy="run_day")
        written_count = reader.parquet(staging_dir).count()
        expected_count = stored_rows.count()
        if written_count != expected_count:
            raise RowCountMismatchError(
                f"Compaction wrote {written_count} of {expected_count} rows"
            )

    return (
        reader.parquet(path)
        .groupBy("run_day")
        .agg(
            F.count_distinct("run_id").alias("run_count"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("image_id")).alias("null_key_count"),
            F.count_distinct("_metadata.file_name").alias("file_count"),
        )
    )


def pack_into_files(
    stored_rows: DataFrame, run_days: DataFrame, rows_per_file: int
) -> DataFrame:
    """Add ``run_day`` and assign files to tasks round-robin, so only a day's last file is partial.

    A chunk is one run's rows in one input partition, which bounds its size. A prefix sum of chunk
    sizes maps each row to one of its day's files, so a single shuffle routes it to the right task.
    """
    numbered = (
        stored_rows.sortWithinPartitions("run_id")
        .withColumn("_number", F.monotonically_increasing_id())
        .withColumn("_split", partition_id_from_row_id(F.col("_number")))
    )
    sizes = numbered.groupBy("run_id", "_split").agg(
        F.count("*").alias("size"), F.min("_number").alias("first_number")
    )
    chunks = materialize(
        sizes.join(run_days, "run_id", "left").fillna("unlogged", ["run_day"])
    )
    prefix_sums = with_exclusive_prefix_sum(
        chunks, ["run_day", "run_id", "_split"], "size", "rows_before"
    )

    # Pad the row offsets so that each day starts on a file boundary.
    gaps, rows_before, file_count = [], 0, 0
    for day, size in sorted(chunks.groupBy("run_day").sum("size").collect()):
        gaps.append({"run_day": day, "gap": file_count * rows_per_file - rows_before})
        rows_before = rows_before + size
        file_count = file_count + math.ceil(size / rows_per_file)
    day_gaps = literal_dataframe(
        stored_rows.sparkSession, gaps, "run_day string, gap bigint"
    )
    offset = (F.col("rows_before") + F.col("gap") - F.col("first_number")).alias(
        "_shift"
    )
    chunks_with_gaps = prefix_sums.join(day_gaps, "run_day")
    chunk_offsets = materialize(
        chunks_with_gaps.select("run_id", "_split", "run_day", offset)
    )

    num_tasks = min(max(1, file_count), _MAX_WRITE_TASKS)
    return (
        numbered.join(chunk_offsets, ["run_id", "_split"])
        .withColumn(
            "_task",
            F.expr(f"int((_number + _shift) div {rows_per_file} % {num_tasks})"),
        )
        .repartitionById(num_tasks, "_task")
        .select(*stored_rows.columns, "run_day")
        .sortWithinPartitions("run_day", "run_id")
    )


def expire_old_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    keep_days: int = 7,
) -> DataFrame:
    """Write the rows of unexpired runs to ``retained_rows``, and return the expired runs.

    A run expires if it started more than ``keep_days`` before the latest run and isn't its
    dataset's latest successful one. The cutoff comes from the log, not wall-clock time, so the job
    is idempotent. Rows of unlogged runs are retained. ``expired_runs`` is written first.
    """
    folder = output_folder(spark, output_dir)
    run_log = load_table(spark, data_dir, "run_log")
    stored_rows = load_table(spark, data_dir, "stored_rows")

    cutoff = run_log.agg(
        F.max("started_at") - F.make_dt_interval(F.lit(keep_days))
    ).scalar()
    old_runs = runs.distinct_runs(
        run_log.filter(F.col("started_at") < cutoff), "dataset_id"
    )
    superseded = old_runs.join(
        runs.latest_successful_runs(run_log), "run_id", "left_anti"
    )
    with_counts = runs.with_stored_count(superseded, stored_rows)
    expired = write_parquet(
        with_counts.withColumnRenamed("stored_count", "rows_removed"),
        f"{folder}/expired_runs",
    )
    retained = skew_join(stored_rows, expired.select("run_id"), "run_id", "left_anti")
    write_parquet(retained, f"{folder}/retained_rows")
    return expired
