"""Read and write Parquet datasets, staging writes to prevent partial output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from labelmill.sources import files


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset with its stored schema. Raise ``FileNotFoundError`` if it doesn't exist."""
    if not files.glob_paths(spark, path):
        raise FileNotFoundError(f"Input {path} does not exist")
    return spark.read.parquet(str(path))


def take_first_rows(df: DataFrame, limit: int) -> list[Row]:
    """Return the first ``limit`` rows of a Parquet scan, ordered by file path and row index."""
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return df.filter(row_index < limit).orderBy(file_path, row_index).take(limit)


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = True,
    partition_by: Sequence[str] = (),
    num_files: int | None = None,
) -> DataFrame:
    """Write ``rows`` to ``path`` and return a DataFrame backed by the written files.

    Setting ``num_files`` triggers a shuffle. Otherwise each task writes its own file.
    """
    spark = rows.sparkSession
    if num_files is not None:
        rows = rows.repartition(num_files)
    with files.staged(spark, path, replace=replace) as staging_dir:
        rows.write.parquet(staging_dir, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(str(path))


def replace_partitions(
    rows: DataFrame, path: str, column: str, values: Iterable[str]
) -> None:
    """Overwrite the specified partitions with ``rows``, leaving all others untouched.

    A specified partition with no new rows is dropped, whereas Spark's dynamic overwrite would keep
    its stale data. Partitions are replaced one at a time, so rerun this if it is interrupted.
    """
    spark = rows.sparkSession
    staging_dir = files.staging_path(path)
    rows.write.parquet(staging_dir, partitionBy=column)

    requested = {f"{column}={value}" for value in values}
    written = {
        name
        for name in files.list_names(spark, staging_dir)
        if name.startswith(f"{column}=")
    }
    if not written <= requested:
        raise ValueError(
            f"Rows lie outside the replaced partitions: {sorted(written - requested)}"
        )
    for partition in sorted(requested):
        if partition in written:
            files.swap_in(spark, f"{staging_dir}/{partition}", f"{path}/{partition}")
        else:
            files.set_aside(spark, f"{path}/{partition}")
