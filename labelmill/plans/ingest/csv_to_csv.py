"""The main job: clean a CSV input, write a timestamped CSV output and publish it as the latest."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Row, SparkSession

from labelmill.plans.ingest.report import RunReport, reports_failure
from labelmill.plans.ingest.settings import IngestSettings
from labelmill.sources import files
from labelmill.sources.csv_reader import CsvInput
from labelmill.sources.csv_writer import write_csv
from labelmill.sources.run_folders import RunFolders

log = logging.getLogger(__name__)


@reports_failure
def clean_csv(
    spark: SparkSession,
    input_path: str | None = None,
    output_path: str | None = None,
    settings: IngestSettings = IngestSettings(),
    *,
    crlf: bool = False,
    keep_order: bool = False,
    num_files: int | None = None,
) -> RunReport:
    """Drop rows with a blank key, write the rest unchanged and publish them as the latest output.

    ``output_path`` defaults to a new timestamped directory under ``settings.root``. The output is
    copied to ``<root>/latest`` in the final step, so a failed or interrupted run leaves ``latest``
    unchanged. A failed run also leaves ``output_path`` unchanged.

    ``keep_order`` preserves input order across file names and records, at the cost of a shuffle.
    ``num_files`` does the same across that many files. A transform that shuffles overrides both.
    """
    source = settings.open_input(spark, input_path)
    output_path = settings.choose_output(source, output_path, "csv")
    cleaning = settings.cleaning("blank")
    staging_path = files.sibling_staging_path(spark, output_path)
    write_fn = partial(write_csv, path=staging_path, crlf=crlf)

    counts = source.run(
        lambda rows: cleaning.write(rows, write_fn),
        ordered=keep_order,
        partitions=num_files,
    )
    if settings.transforms:
        preview_rows = CsvInput(spark, staging_path).first_rows(settings.preview_rows)
    else:
        preview_rows = source.first_rows(settings.preview_rows, cleaning.apply)
    with files.swapped_in(spark, staging_path, output_path):
        RunFolders(spark, settings.root).publish_latest(output_path)

    log.info("Cleaned %s into %s: %s", source.path, output_path, counts)
    return RunReport(
        success=True,
        statistics=counts.as_dict(),
        sample_rows=_to_dicts_filling_nulls(preview_rows),
        output_path=output_path,
    )


def preview_csv(
    spark: SparkSession,
    input_path: str | None = None,
    settings: IngestSettings = IngestSettings(),
) -> list[dict]:
    """Return the first rows that ``clean_csv`` would retain, with nulls as empty strings.

    Writes no output. A transform may depend on any row, so using transforms requires a full scan.
    """
    source = settings.open_input(spark, input_path)
    cleaning = settings.cleaning("blank")
    if not settings.transforms:
        return _to_dicts_filling_nulls(
            source.first_rows(settings.preview_rows, cleaning.apply)
        )
    return _to_dicts_filling_nulls(
        source.run(
            lambda rows: cleaning.apply(rows).take(settings.preview_rows), ordered=True
        )
    )


def _to_dicts_filling_nulls(rows: list[Row]) -> list[dict]:
    return [
        {name: "" if value is None else value for name, value in row.asDict().items()}
        for row in rows
    ]
