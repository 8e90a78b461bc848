"""Ingest a CSV input into Parquet and fail the run unless the output passes validation."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from labelmill.operators.rules import DEFAULT_SUITE_NAME
from labelmill.plans.ingest.csv_to_parquet import ingest_to_parquet, ingest_as_strings
from labelmill.plans.ingest.report import RunReport, reports_failure
from labelmill.plans.ingest.settings import DEFAULT_INPUT, IngestSettings
from labelmill.plans.validation.datasets import Verdict, validate_dataset
from labelmill.plans.validation.suites import SuiteStore
from labelmill.sources import files
from labelmill.sources.copying import staged_copy
from labelmill.sources.parquet import read_parquet, write_parquet
from labelmill.sources.run_folders import RunFolders

log = logging.getLogger(__name__)


@reports_failure
def ingest_and_gate(
    spark: SparkSession,
    input_path: str | None = None,
    output_path: str | None = None,
    settings: IngestSettings = IngestSettings(),
    *,
    suite: str | None = None,
) -> RunReport:
    """Ingest into a new timestamped directory and validate against ``suite`` or the default suite.

    Rule results are included in the returned report and added to the stored validation report.
    If a blocking rule fails, the run is reported as failed and the directory is kept for
    inspection. The directory is copied to ``output_path`` only if validation passes, so a failed
    run never overwrites the last valid output.
    """
    source = settings.open_input(spark, input_path)
    if output_path:
        files.require_disjoint_paths(spark, source.path, output_path)
    folders = RunFolders(spark, settings.root)
    timestamp = folders.new_stamp()
    ingest_report = ingest_as_strings(
        source, folders.output_path("parquet", timestamp), settings
    )
    run_path = ingest_report.output_path
    result = validate_dataset(
        spark, run_path, suite, root=settings.root, run_name=timestamp
    )
    if result and output_path:
        _promote(spark, run_path, output_path)
    return _build_report(ingest_report, result, output_path)


class GatedFlow:
    """Quality-gated ingestion as scheduler tasks: ``ingest``, ``set_up_suite`` and ``validate``.

    Every task is safe to retry. A flow recreated with the same ``run_name``, in any process,
    reuses its timestamped directory (the ``output_path`` attribute) and skips ingestion if it
    has already completed. Once validation passes, that directory is copied to the path given
    by the ``output_path`` argument.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str | None = None,
        output_path: str | None = None,
        settings: IngestSettings = IngestSettings(),
        *,
        run_name: str | None = None,
        suite: str = DEFAULT_SUITE_NAME,
    ):
        self.spark = spark
        self.input_path = input_path
        self.settings = settings
        self.suite = suite
        self.promoted_path = output_path and str(output_path)
        folders = RunFolders(spark, settings.root)
        timestamp = None if run_name else folders.new_stamp()
        self.run_name = files.validate_path_component(run_name or timestamp)
        self._state = f"{folders.root}/flows/{self.run_name}"

        def build_plan() -> dict:
            return {"output_path": folders.output_path("parquet", timestamp)}

        self.output_path = self._once("plan", build_plan)["output_path"]

    def ingest(self) -> RunReport:
        """Write the rows to Parquet with a key column, unless this run has already done so."""

        def run_ingestion() -> dict:
            if self.promoted_path:
                input_path = self.input_path or DEFAULT_INPUT
                files.require_disjoint_paths(self.spark, input_path, self.promoted_path)
            args = self.spark, self.input_path, self.output_path, self.settings
            return ingest_to_parquet(*args).as_dict()

        return RunReport(**self._once("ingest", run_ingestion))

    def set_up_suite(self) -> None:
        """Save the default validation suite."""
        SuiteStore(self.spark, self.settings.root).set_up_default()

    def validate(self) -> Verdict:
        """Validate the output, save the results, then promote it or raise ``QualityGateError``."""
        result = validate_dataset(
            self.spark,
            self.output_path,
            self.suite,
            root=self.settings.root,
            run_name=self.run_name,
        )
        result.raise_if_blocked()
        if self.promoted_path:
            _promote(self.spark, self.output_path, self.promoted_path)
        return result

    def run(self) -> RunReport:
        """Run the three tasks in order."""
        ingest_report = self.ingest()
        self.set_up_suite()
        return _build_report(ingest_report, self.validate(), self.promoted_path)

    def _once(self, name: str, task: Callable[[], dict]) -> dict:
        state_path = f"{self._state}/{name}.json"
        if not files.exists(self.spark, state_path):
            files.write_json(self.spark, state_path, task())
        return files.read_json(self.spark, state_path)


def _promote(spark: SparkSession, source_path: str, path: str) -> None:
    def rewrite_parquet(staging_path: str) -> None:
        write_parquet(read_parquet(spark, source_path), staging_path)

    with staged_copy(spark, source_path, str(path), rewrite_parquet):
        log.info("Promoting %s to %s", source_path, path)


def _build_report(
    ingest_report: RunReport, result: Verdict, promoted_path: str | None
) -> RunReport:
    return RunReport(
        success=result.success,
        statistics=ingest_report.statistics,
        output_path=(
            str(promoted_path)
            if result and promoted_path
            else ingest_report.output_path
        ),
        rule_results=result.results,
        error=None if result.success else str(result),
    )
