"""Ingest a CSV input into Parquet as string columns, with an optional audit of the output."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from labelmill.functions.literals import named
from labelmill.plans.ingest.report import RunReport, reports_failure
from labelmill.plans.ingest.settings import IngestSettings
from labelmill.sources.csv_reader import CsvInput
from labelmill.sources.parquet import read_parquet, write_parquet

log = logging.getLogger(__name__)


def ingest_to_parquet(
    spark: SparkSession,
    input_path: str | None = None,
    output_path: str | None = None,
    settings: IngestSettings = IngestSettings(),
) -> RunReport:
    """Write the rows with a non-null, non-empty key to Parquet in one scan. Raises on error.

    The output path defaults to ``<root>/parquet``. Existing output is replaced only after the write
    completes, so the job is safe to rerun at any time.
    """
    source = settings.open_input(spark, input_path)
    return ingest_as_strings(
        source, output_path or f"{settings.root}/parquet", settings
    )


def ingest_as_strings(
    source: CsvInput, output_path: str | None, settings: IngestSettings
) -> RunReport:
    """Run the shared untyped Parquet ingest step. Output defaults to a timestamped directory."""
    output_path = settings.choose_output(source, output_path, "parquet")
    cleaning = settings.cleaning("null")
    write_fn = partial(write_parquet, path=output_path)
    counts = source.run(lambda rows: cleaning.write(rows, write_fn))
    log.info("Ingested %s into %s: %s", source.path, output_path, counts)
    return RunReport(success=True, statistics=counts.as_dict(), output_path=output_path)


@reports_failure
def ingest_and_audit(
    spark: SparkSession,
    input_path: str | None = None,
    output_path: str | None = None,
    settings: IngestSettings = IngestSettings(),
) -> RunReport:
    """Ingest into ``output_path`` or a new timestamped directory, then audit the output.

    Audit findings only log a warning; errors fail the run.
    """
    report = ingest_as_strings(
        settings.open_input(spark, input_path), output_path, settings
    )
    audit_counts = audit_output(spark, report.output_path, settings.key)
    return RunReport(
        success=True,
        statistics=report.statistics | audit_counts,
        output_path=report.output_path,
    )


def audit_output(spark: SparkSession, path: str, key_column: str) -> dict[str, int]:
    """Count the rows and null keys in a Parquet output, and log a warning if any key is null."""
    count_exprs = [
        F.count("*").alias("stored_count"),
        F.count_if(named(key_column).isNull()).alias("null_key_count"),
    ]
    counts = read_parquet(spark, path).agg(*count_exprs).first()
    if counts.null_key_count:
        log.warning(
            "%s holds %d rows with a null %s", path, counts.null_key_count, key_column
        )
    return counts.asDict()
