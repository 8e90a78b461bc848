"""Parallel CSV exports that preserve a global sort order across files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from labelmill.functions.literals import named
from labelmill.functions.partitions import index_in_partition
from labelmill.operators.ordering import range_index, with_position
from labelmill.sources import files
from labelmill.sources.csv_lines import list_files
from labelmill.sources.csv_writer import READ_BACK_OPTIONS, WRITE_OPTIONS

# Part file names use five digits for the task and three for the file index within that task.
_MAX_TASKS = 100_000
_MAX_FILES_PER_TASK = 1_000


def write_ordered_csv(
    df: DataFrame, path: str, order_by: str, records_per_file: int
) -> None:
    """Overwrite ``path`` with equal-length files whose paths and records are sorted by ``order_by``.

    That column must hold unique integers and is not written. It is first sorted on its own to find
    partition boundaries aligned to whole files, so the full rows are shuffled only once. If there
    are too many files for their names to sort correctly, they go into numbered subdirectories.
    """
    if records_per_file < 1:
        raise ValueError("records_per_file must be at least 1")
    positions_df = with_position(df.select(order_by), [order_by], "_position")
    files_per_task = math.ceil(
        max(1, positions_df.count()) / records_per_file / _MAX_TASKS
    )
    volumes_per_task = math.ceil(files_per_task / _MAX_FILES_PER_TASK)
    if volumes_per_task > 1:
        files_per_task = volumes_per_task * _MAX_FILES_PER_TASK

    is_boundary = (F.col("_position") - 1) % (records_per_file * files_per_task) == 0
    lower_bounds = sorted(
        row[order_by] for row in positions_df.filter(is_boundary).collect()
    )
    sorted_df = (
        df.withColumn("_task", range_index(F.col(order_by), lower_bounds))
        .repartitionById(max(1, len(lower_bounds)), F.col("_task"))
        .drop("_task")
        .sortWithinPartitions(order_by)
    )
    writer = sorted_df.drop(order_by).write
    if volumes_per_task > 1:
        local_volume = F.floor(
            index_in_partition() / (records_per_file * _MAX_FILES_PER_TASK)
        )
        volume = F.format_string(
            "%012d", local_volume + volumes_per_task * F.spark_partition_id()
        )
        volumes_df = sorted_df.withColumn("volume", volume).sortWithinPartitions(
            "volume", order_by
        )
        writer = volumes_df.drop(order_by).write.partitionBy("volume")
    with files.staged(df.sparkSession, path, replace=True) as staging_path:
        writer.options(**WRITE_OPTIONS, maxRecordsPerFile=records_per_file).csv(
            staging_path
        )


def read_ordered_csv(
    spark: SparkSession, path: str, columns: Sequence[str], records_per_file: int
) -> DataFrame:
    """Read the output of ``write_ordered_csv``, adding ``record_no`` and ``file_no`` to each row."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    df = (
        spark.read.options(**READ_BACK_OPTIONS, lineSep="\n")
        .schema(schema)
        .csv(str(path))
    )

    file_path = F.col("_metadata.file_path")
    max_exprs = F.max("file_path"), F.max(_file_index_in_task(F.col("file_path")))
    last_path, max_file_index = list_files(spark, str(path)).agg(*max_exprs).first()
    if files.glob_paths(spark, f"{path}/volume={0:012}"):
        file_group = F.substring(F.substring_index(file_path, "=", -1), 1, 12)
    else:
        file_group = F.substring("_metadata.file_name", len("part-") + 1, 5)
    file_no = (
        file_group.cast("int") * (max_file_index + 1)
        + _file_index_in_task(file_path)
        + 1
    )

    # Tasks read whole files. Reading the last, possibly partial file separately lets the row index
    # within each partition determine a record's position in its file, without a shuffle.
    position_exprs = {
        "_file_no": file_no,
        "_place": index_in_partition() % records_per_file + 1,
    }
    full_df, last_df = (
        df.filter(c).withColumns(position_exprs)
        for c in (file_path < last_path, file_path == last_path)
    )
    record_no = (F.col("_file_no") - 1).cast("bigint") * records_per_file + F.col(
        "_place"
    )
    return full_df.union(last_df).select(
        record_no.alias("record_no"),
        F.col("_file_no").alias("file_no"),
        *map(named, columns),
    )


def _file_index_in_task(file_path: Column) -> Column:
    return F.substring(file_path, -len("000.csv"), 3).cast("int")
