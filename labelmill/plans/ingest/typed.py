"""Ingest a CSV input into Parquet with inferred column types."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators.cleaning import RowCounts
from labelmill.operators.inference import InferredTypes, infer_types
from labelmill.plans.ingest.report import RunReport, reports_failure
from labelmill.plans.ingest.settings import IngestSettings
from labelmill.sources.parquet import take_first_rows, write_parquet

log = logging.getLogger(__name__)


@reports_failure
def ingest_inferring_types(
    spark: SparkSession,
    input_path: str | None = None,
    output_path: str | None = None,
    settings: IngestSettings = IngestSettings(),
    *,
    num_files: int | None = None,
) -> RunReport:
    """Infer column types, drop rows with a missing key and write to a timestamped directory.

    Tokens such as ``NA`` become null in every column. Types are inferred from all rows, including
    dropped ones, so the input is scanned twice. ``validated_count`` in the report is the number of
    rows read back; a mismatch with the expected count only logs a warning.
    """
    source = settings.open_input(spark, input_path)
    output_path = settings.choose_output(source, output_path, "parquet")
    cleaning = settings.cleaning("na")

    def infer_and_write(df: DataFrame) -> tuple[InferredTypes, RowCounts, DataFrame]:
        inference = infer_types(cleaning.transform(df), settings.key)
        input_count = (
            df.count() if settings.transforms else inference.counts.initial_count
        )
        written_df = write_parquet(
            inference.apply(cleaning.apply(df)), output_path, num_files=num_files
        )
        return (
            inference,
            replace(inference.counts, initial_count=input_count),
            written_df,
        )

    inferred_types, counts, output_df = source.run(infer_and_write)
    if settings.transforms:
        first_rows = take_first_rows(output_df, settings.preview_rows)
    else:
        first_rows = source.first_rows(
            settings.preview_rows, lambda df: inferred_types.apply(cleaning.apply(df))
        )
    validated_count = reconcile_count(output_df, counts.transformed_count)

    log.info("Ingested %s into %s: %s", source.path, output_path, counts)
    return RunReport(
        success=True,
        statistics=counts.as_dict() | {"validated_count": validated_count},
        sample_rows=[row.asDict() for row in first_rows],
        output_path=output_path,
    )


def reconcile_count(stored: DataFrame, expected: int) -> int:
    """Return the stored row count, logging a warning if it differs from ``expected``."""
    actual = stored.count()
    if actual != expected:
        log.warning("%d rows were kept but %d are stored", expected, actual)
    return actual
