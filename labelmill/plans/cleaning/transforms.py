"""Clean label rows with pluggable transforms: plain DataFrame-to-DataFrame functions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.columns import LABEL_COLUMNS
from labelmill.functions import text
from labelmill.operators.cleaning import Cleaning, Transform
from labelmill.plans.ingest.report import RunReport
from labelmill.sources import files
from labelmill.sources.parquet import read_parquet, write_parquet
from labelmill.sources.scratch import output_folder
from labelmill.sources.tables import load_table

log = logging.getLogger(__name__)


def tidy_key(rows: DataFrame) -> DataFrame:
    """Trim whitespace from ``image_id`` and lowercase its ASCII letters."""
    return rows.withColumn(
        "image_id", text.strip_whitespace(text.lower_ascii(F.col("image_id")))
    )


def null_malformed_key(rows: DataFrame) -> DataFrame:
    """Set ``image_id`` to null unless it is 16 hexadecimal digits, so that the row is dropped."""
    key = text.keep_if_matches(F.col("image_id"), text.IMAGE_ID_FORMAT)
    return rows.withColumn("image_id", key)


def parse_confidence(rows: DataFrame) -> DataFrame:
    """Parse ``confidence`` as a number from 0 to 1. Values in any other format become null."""
    confidence = text.number_if_matches(F.col("confidence"), text.CONFIDENCE_FORMAT)
    return rows.withColumn("confidence", confidence)


STANDARD_TRANSFORMS = (tidy_key, null_malformed_key, parse_confidence)


def clean_with_transforms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    transforms: Sequence[Transform] = STANDARD_TRANSFORMS,
) -> DataFrame:
    """Apply ``transforms`` in order, then drop rows with a missing key and write the rest.

    The output table is ``transformed_labels``. A JSON report next to it records the input row count
    before the transforms, and the retained and dropped row counts after them.
    """
    path = f"{output_folder(spark, output_dir)}/transformed_labels"
    rows = load_table(spark, data_dir, "label_rows").select("row_id", *LABEL_COLUMNS)
    cleaning = Cleaning("image_id", "blank", transforms)
    counts = cleaning.write(rows, lambda valid_rows: write_parquet(valid_rows, path))

    log.info("Cleaned label rows into %s: %s", path, counts)
    report = RunReport(success=True, statistics=counts.as_dict(), output_path=path)
    files.write_json(spark, f"{path}_report.json", report.as_dict(), replace=True)
    return read_parquet(spark, path)
