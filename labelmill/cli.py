"""Ingest, clean and validate delivered label files.

Results go to standard output and log messages to standard error. The exit code is 1 if a run
fails or a validation rule blocks it.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from labelmill import streaming
from labelmill.plans import ingest, raw_files, validation
from labelmill.plans.catalog import TABLE_JOBS
from labelmill.plans.ingest.report import reports_failure
from labelmill.plans.ingest.settings import DEFAULT_INPUT, IngestSettings
from labelmill.session import build_session
from labelmill.sources.parquet import write_parquet
from labelmill.sources.run_folders import DEFAULT_ROOT, RunFolders
from labelmill.sources.tables import load_table

# Maps each job name to (job class, streaming input tables, static input tables).
_STREAMING_JOBS = {
    job_class.name: (job_class, streaming_tables, static_tables)
    for job_class, streaming_tables, static_tables in (
        (streaming.CleanLabels, ["label_csv"], []),
        (streaming.RouteRecords, ["csv_records"], ["csv_files"]),
        (streaming.DropRepeats, ["label_rows"], []),
        (streaming.HourlyStatistics, ["label_rows"], ["deliveries"]),
        (streaming.NullKeyAlerts, ["stored_rows"], []),
        (streaming.LatestPointers, ["run_log"], []),
        (streaming.LateRows, ["label_rows", "deliveries"], []),
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("labelmill").setLevel(logging.INFO)
    command = options.pop("command")
    master = options.pop("master")
    spark = SparkSession.getActiveSession() or build_session(master)
    return 0 if command(spark, **options) else 1


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``command`` to the handler for its options."""
    parser = argparse.ArgumentParser(prog="labelmill", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit has set it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    clean_parser = _add_ingest_command(subparsers, "clean-csv", ingest.clean_csv)
    clean_parser.add_argument(
        "--crlf", action="store_true", help="end records with CRLF instead of LF"
    )
    clean_parser.add_argument(
        "--keep-order", action="store_true", help="keep the input's row order"
    )
    clean_parser.add_argument(
        "--num-files", type=int, help="write at most so many files, in that order"
    )
    _add_ingest_command(subparsers, "ingest", ingest.ingest_to_parquet)
    _add_ingest_command(subparsers, "ingest-audited", ingest.ingest_and_audit)
    gated_parser = _add_ingest_command(
        subparsers, "ingest-gated", ingest.ingest_and_gate
    )
    gated_parser.add_argument(
        "--suite", help="a saved suite to use instead of the default one"
    )
    typed_parser = _add_ingest_command(
        subparsers, "ingest-typed", ingest.ingest_inferring_types
    )
    typed_parser.add_argument(
        "--num-files", type=int, help="how many Parquet files to write"
    )
    flow_parser = _add_ingest_command(subparsers, "flow", _run_flow)
    flow_parser.add_argument(
        "--run-name", help="give the same name again to resume a stopped run"
    )

    _add_input_arguments(_add_command(subparsers, "preview", _preview))
    _add_root_argument(_add_command(subparsers, "setup-suite", _set_up_suite))
    _add_root_argument(_add_command(subparsers, "report", _show_report))
    _add_root_argument(_add_command(subparsers, "latest", _show_latest))
    validate_parser = _add_root_argument(
        _add_command(subparsers, "validate", _validate)
    )
    validate_parser.add_argument("path", help="a Parquet dataset")
    validate_parser.add_argument(
        "--suite", help="a saved suite to use instead of the default one"
    )

    land_parser = _add_command(subparsers, "land", _land)
    land_parser.add_argument(
        "input_path", help="a folder with one subfolder of CSV files per feed"
    )
    land_parser.add_argument("data_dir", help="where to write the two tables")

    stream_parser = _add_command(subparsers, "stream", _run_stream)
    stream_parser.add_argument("name", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "landing_dir", help="holds one folder per stream, named like its table"
    )
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--data-dir", help="the folder of the tables that are known beforehand"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )

    table_parser = subparsers.add_parser(
        "table", help="Run a job over the input tables."
    )
    table_subparsers = table_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in TABLE_JOBS.items():
        _add_table_job_command(table_subparsers, name, job)
    return parser


def _add_command(
    subparsers, name: str, command: Callable, doc_source: Callable | None = None
):
    description = inspect.getdoc(doc_source or command).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(command=command)
    return parser


def _add_root_argument(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--root", default=DEFAULT_ROOT, help="output root (%(default)s)"
    )
    return parser


def _add_input_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "input_path", nargs="?", help=f"CSV file or folder ({DEFAULT_INPUT})"
    )
    parser.add_argument(
        "--key", default=IngestSettings.key, help="key column (%(default)s)"
    )
    return parser


def _add_ingest_command(
    subparsers, name: str, job: Callable
) -> argparse.ArgumentParser:
    def run(spark, input_path, output_path, root, key, **options) -> bool:
        settings = IngestSettings(root=root, key=key)
        report = reports_failure(job)(
            spark, input_path, output_path, settings, **options
        )
        print(report.to_json(indent=2))
        return report.success

    parser = _add_root_argument(
        _add_input_arguments(_add_command(subparsers, name, run, job))
    )
    parser.add_argument(
        "output_path", nargs="?", help="output folder (one under the root)"
    )
    return parser


def _add_table_job_command(subparsers, name: str, job: Callable) -> None:
    def run(spark, data_dir, save, **options) -> bool:
        result_df = job(spark, data_dir, **options)
        (write_parquet(result_df, save) if save else result_df).show(truncate=60)
        return True

    parser = _add_command(subparsers, name, run, job)
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "--save", help="store the whole result here, besides showing its start"
    )
    for parameter in inspect.signature(job).parameters.values():
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if parameter.name == "output_dir":
            parser.add_argument(
                flag, required=True, help="where the job keeps its tables"
            )
        elif isinstance(default, date):
            parser.add_argument(
                flag, type=date.fromisoformat, required=True, help="as YYYY-MM-DD"
            )
        elif isinstance(default, (str, int, float)):
            parser.add_argument(
                flag, type=type(default), default=default, help="(%(default)s)"
            )


def _run_flow(spark, input_path, output_path, settings, run_name) -> ingest.RunReport:
    """Run the quality-gated ingest as a resumable flow."""
    return ingest.GatedFlow(
        spark, input_path, output_path, settings, run_name=run_name
    ).run()


def _preview(spark: SparkSession, input_path: str | None, **options) -> bool:
    """Show the first rows that clean-csv would keep, without writing anything."""
    print(
        json.dumps(
            ingest.preview_csv(spark, input_path, IngestSettings(**options)), indent=2
        )
    )
    return True


def _set_up_suite(spark: SparkSession, root: str) -> bool:
    """Save the default suite and show all saved rules."""
    store = validation.SuiteStore(spark, root)
    store.set_up_default()
    rules_df = store.read()
    rules_df.show(rules_df.count(), truncate=False)
    return True


def _validate(spark: SparkSession, path: str, suite: str | None, root: str) -> bool:
    """Validate a stored dataset and add the results to the validation report."""
    result = validation.validate_dataset(spark, path, suite, root=root)
    print(
        json.dumps(
            {"success": result.success, "rule_results": result.results}, indent=2
        )
    )
    return result.success


def _show_report(spark: SparkSession, root: str) -> bool:
    """Show the most recent validations."""
    summary_df = validation.ValidationReport(spark, root).summary()
    summary_df.orderBy("validated_at", ascending=False).show(truncate=False)
    return True


def _show_latest(spark: SparkSession, root: str) -> bool:
    """Print the path of the latest published CSV output."""
    path = RunFolders(spark, root).latest_path()
    if path:
        print(path)
    return path is not None


def _land(spark: SparkSession, input_path: str, data_dir: str) -> bool:
    """Load new raw CSV files of any schema into the csv_files and csv_records tables."""
    print(f"{raw_files.land_csv_files(spark, input_path, data_dir)} files landed")
    return True


def _run_stream(
    spark: SparkSession,
    name: str,
    landing_dir: str,
    output_dir: str,
    data_dir: str | None,
    interval: str | None,
) -> bool:
    """Run a streaming job on files in the landing directory."""
    job_class, streaming_tables, static_tables = _STREAMING_JOBS[name]
    if static_tables and not data_dir:
        raise SystemExit(f"{name} needs --data-dir, for the table {static_tables[0]}")
    streaming_dfs = [
        (
            streaming.stream_csv(spark, f"{landing_dir}/{table}")
            if table == "label_csv"
            else streaming.stream_table(spark, f"{landing_dir}/{table}", table)
        )
        for table in streaming_tables
    ]
    static_dfs = [load_table(spark, data_dir, table) for table in static_tables]
    job_class(spark, output_dir, interval).start(
        *streaming_dfs, *static_dfs
    ).awaitTermination()
    return True
