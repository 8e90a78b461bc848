"""Streaming file sources for a landing directory and its subdirectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from labelmill.sources.tables import SCHEMAS

LABEL_CSV_SCHEMA = (
    "row_id bigint, image_id string, label_name string, confidence string"
)

# Process a backlog in batches of this size to limit reprocessing after a failure.
BYTES_PER_BATCH = 256 * 2**30
FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _reader(spark: SparkSession, schema: str) -> DataStreamReader:
    # By default Spark ignores a file that lands a week after it was last modified.
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def stream_csv(
    spark: SparkSession, landing_dir: str, *, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``file_path`` of each incoming file.

    Jobs read each batch's files with ``CsvInput``, so the files are parsed and split across tasks
    exactly as in a batch job.
    """
    reader = _reader(spark, _FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return reader.load(str(landing_dir), "binaryFile").select("_metadata.file_path")


def stream_table(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    *,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files using the schema of the given input table."""
    reader = _reader(spark, SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(str(landing_dir))
