"""Shared settings and pre-write validation for ingest jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from labelmill.columns import CSV_KEY
from labelmill.operators.cleaning import Cleaning, Transform, require_column
from labelmill.sources import files
from labelmill.sources.csv_reader import CsvInput
from labelmill.sources.run_folders import DEFAULT_ROOT, RunFolders

DEFAULT_INPUT = "data/labels.csv"


@dataclass(frozen=True)
class IngestSettings:
    """Configuration for an ingest job.

    Attributes:
        root: Base directory for timestamped outputs, the latest output, rule suites and results.
        key: Required key column. Must match the name in the header exactly.
        transforms: Applied in order after the input is counted and before the key filter.
        preview_rows: Number of leading valid rows to include in the report.
    """

    root: str = DEFAULT_ROOT
    key: str = CSV_KEY
    transforms: Sequence[Transform] = ()
    preview_rows: int = 5

    def cleaning(self, policy: str) -> Cleaning:
        """Build a cleaning step that applies the transforms, then the ``policy`` key filter."""
        return Cleaning(self.key, policy, self.transforms)

    def open_input(self, spark: SparkSession, input_path: str | None) -> CsvInput:
        """Open the given or default input, raising if it is missing or lacks the key column."""
        source = CsvInput(spark, input_path or DEFAULT_INPUT)
        require_column(source.columns, self.key)
        return source

    def choose_output(
        self, source: CsvInput, output_path: str | None, file_format: str
    ) -> str:
        """Return ``output_path`` or a new timestamped path, raising if it overlaps the input."""
        path = str(
            output_path or RunFolders(source.spark, self.root).output_path(file_format)
        )
        files.require_disjoint_paths(source.spark, source.path, path)
        return path
