"""Streaming jobs that clean, route and deduplicate incoming rows."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from labelmill.columns import LABEL_COLUMNS
from labelmill.errors import UnreadableFileError
from labelmill.functions.keys import not_blank
from labelmill.operators.cleaning import Cleaning, RowCounts
from labelmill.operators.deliveries import filter_keyed_rows
from labelmill.operators.records import join_headers, parse_headers
from labelmill.sources import files
from labelmill.sources.csv_reader import CsvInput
from labelmill.sources.stores import BatchTable
from labelmill.streaming.job import StreamingJob, persisted
from labelmill.streaming.landing import LABEL_CSV_SCHEMA

log = logging.getLogger(__name__)


class CleanLabels(StreamingJob):
    """Append incoming rows with a non-blank key to a Parquet table and write a report per batch.

    Files with an unexpected header, invalid UTF-8 or an unclosed quote are reported and skipped,
    so they can't block the stream.
    """

    name = "clean_labels"

    @cached_property
    def _table(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/rows", LABEL_CSV_SCHEMA)

    def start(self, label_files: DataFrame) -> StreamingQuery:
        """Start the query on a ``stream_csv`` stream. Headers must match ``LABEL_CSV_SCHEMA``."""
        return self._start(label_files)

    def read(self) -> DataFrame:
        return self._table.read()

    def batch_reports(self) -> DataFrame:
        """Return the input, output and dropped row counts for each batch."""
        schema = "batch int, initial_count bigint, transformed_count bigint, filtered_count bigint"
        return self.spark.read.schema(schema).json(f"{self.folder}/reports")

    def refused_files(self) -> DataFrame:
        """Return the ``batch``, ``file_path`` and ``defect`` of each rejected file."""
        schema = "batch int, refused_files map<string, string>"
        reports_df = self.spark.read.schema(schema).json(f"{self.folder}/reports")
        return reports_df.select(
            "batch", F.explode("refused_files").alias("file_path", "defect")
        )

    def _report_path(self, batch_id: int) -> str:
        return f"{self.folder}/reports/{batch_id}.json"

    def _is_stored(self, batch_id: int) -> bool:
        return files.exists(self.spark, self._report_path(batch_id))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        paths, rejected_files = [row.file_path for row in batch_df.collect()], {}
        try:
            counts = self._clean(paths, batch_id)
        except UnreadableFileError:
            rejected_files = dict(self._open(paths).defects().collect())
            log.warning("Batch %d leaves out these files: %s", batch_id, rejected_files)
            counts = self._clean(
                [path for path in paths if path not in rejected_files], batch_id
            )
        log.info("Batch %d: %s", batch_id, counts)
        report = {
            "batch": batch_id,
            **counts.as_dict(),
            "refused_files": rejected_files,
        }
        files.write_json(self.spark, self._report_path(batch_id), report)

    def _open(self, paths: list[str]) -> CsvInput:
        header = StructType.fromDDL(LABEL_CSV_SCHEMA).names
        return CsvInput(self.spark, list(map(files.literal_path, paths)), header)

    def _clean(self, paths: list[str], batch_id: int) -> RowCounts:
        casts = {
            c.name: F.col(c.name).try_cast(c.dataType)
            for c in self._table.read([]).schema
        }

        def write_batch(valid_df: DataFrame) -> None:
            self._table.rewrite(valid_df.withColumns(casts), batch_id)

        return self._open(paths).run(
            lambda df: Cleaning("image_id", "blank").write(df, write_batch)
        )


class RouteRecords(StreamingJob):
    """Parse incoming raw records and route each to the clean or quarantine table."""

    name = "routed_records"

    @cached_property
    def clean(self) -> BatchTable:
        """Table of records with a non-blank key, parsed into fields."""
        schema = (
            "record_id bigint, file_id bigint, image_id string, fields array<string>"
        )
        return BatchTable(self.spark, f"{self.folder}/clean", schema)

    @cached_property
    def quarantine(self) -> BatchTable:
        """Table of records with a missing or blank key, stored as raw text."""
        schema = "record_id bigint, file_id bigint, raw_text string"
        return BatchTable(self.spark, f"{self.folder}/quarantine", schema)

    def start(self, csv_records: DataFrame, csv_files: DataFrame) -> StreamingQuery:
        """Start the query on a stream of records. ``csv_files`` is a static table."""
        self._headers = parse_headers(csv_files).select("file_id", "key_position")
        return self._start(csv_records)

    def read(self) -> DataFrame:
        """Return every record with its ``destination`` and, for clean records, its key."""
        clean_df = self.clean.read().withColumn("destination", F.lit("clean"))
        quarantined_df = self.quarantine.read().withColumn(
            "destination", F.lit("quarantine")
        )
        routed_df = clean_df.unionByName(quarantined_df, allowMissingColumns=True)
        return routed_df.select("record_id", "file_id", "destination", "image_id")

    def _is_stored(self, batch_id: int) -> bool:
        return self.quarantine.has_batch(batch_id)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = join_headers(batch_df, self._headers, "left").withColumnRenamed(
            "key", "image_id"
        )
        has_key = not_blank(F.col("image_id"))
        with persisted(parsed_df):
            self.clean.append(parsed_df.filter(has_key), batch_id)
            self.quarantine.append(parsed_df.filter(~has_key), batch_id)


class DropRepeats(StreamingJob):
    """Keep rows that have a key and deduplicate them, no matter how late duplicates arrive."""

    name = "distinct_labels"

    @cached_property
    def _table(self) -> BatchTable:
        schema = ", ".join(f"{name} string" for name in LABEL_COLUMNS)
        return BatchTable(self.spark, f"{self.folder}/rows", schema)

    def start(self, label_rows: DataFrame) -> StreamingQuery:
        """Start the query on a stream of label rows."""
        # dropDuplicates checks each row against the on-disk state store, whereas an aggregation
        # would hold a task's entire partition in memory. All duplicates of a row are shuffled to
        # the same task, so drop most of them before the shuffle to limit skew.
        labels_df = filter_keyed_rows(label_rows).select(*LABEL_COLUMNS)
        return self._start(_deduplicate_within_batches(labels_df).dropDuplicates())

    def read(self) -> DataFrame:
        return self._table.read()

    def _is_stored(self, batch_id: int) -> bool:
        return self._table.has_batch(batch_id)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append(batch_df, batch_id)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without state or a shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
