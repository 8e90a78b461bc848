"""Output layout for ingest jobs: one timestamped directory per run, plus a copy of the latest."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.literals import literal_dataframe
from labelmill.sources import files
from labelmill.sources.copying import staged_copy
from labelmill.sources.csv_reader import CsvInput, read_csv
from labelmill.sources.csv_writer import READ_BACK_OPTIONS, write_csv

DEFAULT_ROOT = "data/output"

_ORIGIN_FILE = "_origin.json"


class RunFolders:
    """Manage per-run output directories under a root and publish the newest to ``latest``."""

    def __init__(self, spark: SparkSession, root: str = DEFAULT_ROOT):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._latest = f"{self.root}/latest"

    def new_stamp(self) -> str:
        """Reserve a unique run timestamp: the current UTC second or the next available one."""
        run_time = datetime.now(timezone.utc)
        while True:
            timestamp = run_time.strftime(files.STAMP_FORMAT)
            if files.create_if_absent(self.spark, f"{self.root}/_stamps/{timestamp}"):
                return timestamp
            run_time += timedelta(seconds=1)

    def output_path(self, file_format: str, timestamp: str | None = None) -> str:
        """Return a run's path, e.g. ``csv_20250303_120000``, reserving a timestamp if omitted."""
        return f"{self.root}/{file_format}_{timestamp or self.new_stamp()}"

    def stamps(self, file_format: str) -> list[str]:
        """Return the timestamps of existing outputs in the given format, oldest first."""
        prefix = f"{file_format}_"
        names = files.list_names(self.spark, self.root)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def describe_outputs(self, file_format: str) -> DataFrame:
        """Return the ``run_no``, ``stamp``, ``stored_count`` and ``is_latest`` of each output."""
        latest_origin = self._latest_origin()
        prefix = f"{files.qualify_path(self.spark, self.root)}/{file_format}_"
        runs = [
            {
                "run_no": run_no,
                "stamp": timestamp,
                "is_latest": latest_origin == prefix + timestamp,
            }
            for run_no, timestamp in enumerate(self.stamps(file_format), 1)
        ]
        # Count the records of all outputs in a single scan, regardless of their schemas.
        is_csv = file_format == "csv"
        paths = [self.output_path(file_format, run["stamp"]) for run in runs]
        options = READ_BACK_OPTIONS | {"header": False} if is_csv else {}
        records_df = self.spark.read.load(
            paths, file_format, "unused string", **options
        )
        timestamp = F.regexp_extract(
            "file_path", rf"/{file_format}_([^/]+)/[^/]+\z", 1
        ).alias("stamp")
        counts_df = (
            records_df.groupBy("_metadata.file_path")
            .agg((F.count("*") - (1 if is_csv else 0)).alias("rows"))
            .groupBy(timestamp)
            .agg(F.sum("rows").alias("rows"))
        )
        return (
            literal_dataframe(
                self.spark, runs, "run_no int, stamp string, is_latest boolean"
            )
            .join(counts_df, "stamp", "left")
            .select(
                "run_no",
                "stamp",
                F.zeroifnull("rows").alias("stored_count"),
                "is_latest",
            )
        )

    def publish_latest(self, output_path: str) -> None:
        """Copy a complete CSV output to ``<root>/latest``, where any CSV reader can load it.

        The copy is independent, so later changes to the original output don't affect it.
        """

        def rewrite(path: str) -> None:
            write_csv(CsvInput(self.spark, output_path).rows(ordered=True), path)

        origin_json = json.dumps({"path": files.qualify_path(self.spark, output_path)})
        with staged_copy(self.spark, output_path, self._latest, rewrite) as staging_dir:
            files.write_bytes(
                self.spark, f"{staging_dir}/{_ORIGIN_FILE}", origin_json.encode()
            )

    def latest_path(self) -> str | None:
        """Return the fixed path of the latest output, or None if nothing has been published."""
        return self._latest if files.exists(self.spark, self._latest) else None

    def _latest_origin(self) -> str | None:
        path = f"{self._latest}/{_ORIGIN_FILE}"
        return (
            files.read_json(self.spark, path)["path"]
            if files.exists(self.spark, path)
            else None
        )

    def read_latest(self) -> DataFrame:
        """Read the latest published output."""
        path = self.latest_path()
        if path is None:
            raise FileNotFoundError(f"No output has been published under {self.root}")
        return read_csv(self.spark, path)
