"""Ingest a directory of CSV files into the landing tables that the other raw-file jobs read."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.csv_text import BYTE_ORDER_MARK
from labelmill.functions.literals import literal_dataframe
from labelmill.operators.ordering import with_position
from labelmill.sources import files
from labelmill.sources.csv_lines import list_files, small_file_packing, read_records
from labelmill.sources.scratch import materialize
from labelmill.sources.stores import BatchTable
from labelmill.sources.tables import SCHEMAS, table_path

log = logging.getLogger(__name__)

# Spark takes the paths of a scan as a list, so limit the number of files ingested per batch.
FILES_PER_BATCH = 10_000

_FILES_SCHEMA = f"{SCHEMAS['csv_files']}, file_path string, status string, n_records bigint, header_id bigint"
_RECORDS_SCHEMA = f"{SCHEMAS['csv_records']}, record_no bigint, status string"
_BATCH_SCHEMA = (
    "file_path string, file_id bigint, millis bigint, status string, n_records bigint, "
    "header_id bigint"
)


def land_csv_files(spark: SparkSession, input_path: str, data_dir: str) -> int:
    """Ingest new files under ``input_path`` into ``data_dir`` and return the number ingested."""
    return Landing(spark, data_dir).add(input_path)


class Landing:
    """Incremental loader for the ``csv_files`` and ``csv_records`` tables of a data directory.

    Files may have any size, header and line endings. A file's feed is its parent directory name,
    and ``received_at`` is its modification time. Records are stored verbatim, even empty lines.

    An invalid file is logged and gets a ``status`` other than ``landed`` without failing the batch.
    ``empty`` (zero bytes) and ``undecodable`` (invalid UTF-8) files have no header and no records.
    In an ``unclosed_quote`` file, the last record contains all remaining text and has the same
    status.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._files = BatchTable(
            spark, table_path(data_dir, "csv_files"), _FILES_SCHEMA
        )
        self._records = BatchTable(
            spark, table_path(data_dir, "csv_records"), _RECORDS_SCHEMA
        )

    def files(self) -> DataFrame:
        """Return ``csv_files`` with each file's ``file_path``, ``status`` and ``n_records``."""
        return self._files.read().drop("header_id")

    def records(self) -> DataFrame:
        """Return each record's ``record_no`` (0 for the header), ``raw_text`` and ``status``."""
        status = F.when(F.col("n_records") <= 1, F.col("status")).otherwise("landed")
        headers = self.files().select("file_id", F.lit(0), "header_text", status)
        data_records = self._records.read().select(
            "file_id", "record_no", "raw_text", "status"
        )
        return data_records.union(headers)

    def add(self, input_path: str, files_per_batch: int = FILES_PER_BATCH) -> int:
        """Ingest new files under ``input_path`` and return the number ingested.

        Previously ingested paths are skipped, and IDs are stable. Each batch commits its file
        metadata last, so a retry after an interruption overwrites that batch's records.
        """
        for table in (self._files, self._records):
            files.require_disjoint_paths(self.spark, input_path, table.path)
        listing = _list_all_files(self.spark, str(input_path))
        # Discover new files once, so that per-batch cost doesn't grow with the directory size.
        with small_file_packing(self.spark):
            new_files = materialize(
                listing.join(self._files.read(), "file_path", "left_anti")
            )
        file_count = new_files.count()
        queue = with_position(new_files, ["file_path"])
        for offset in range(0, file_count, files_per_batch):
            batch = queue.filter(
                F.col("position").between(offset + 1, offset + files_per_batch)
            )
            self._land(sorted(batch.drop("position").collect()))
        return file_count

    def _land(self, batch: Sequence[Row]) -> None:
        batch_id = self._files.next_batch()
        records = read_records(
            self.spark, [files.literal_path(file.file_path) for file in batch]
        )
        metadata = literal_dataframe(
            self.spark, list(self._describe(batch, records)), _BATCH_SCHEMA
        )

        data_records = records.filter("record_no > 0").join(
            F.broadcast(metadata), "file_path"
        )
        record_cols = {
            "record_id": F.col("header_id") + F.col("record_no"),
            "status": F.coalesce("defect", F.lit("landed")),
        }
        self._records.rewrite(data_records.withColumns(record_cols), batch_id)

        headers = records.filter("record_no = 0").select("file_path", "raw_text")
        # A file containing only a byte-order mark (BOM) yields no lines.
        bom_header = F.when(F.col("status") == "landed", BYTE_ORDER_MARK)
        parent_dir = F.split_part("file_path", F.lit("/"), F.lit(-2))
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        file_cols = {
            "header_text": F.coalesce("raw_text", bom_header),
            # url_decode reads a plus sign as a space, which is right for forms but not for paths.
            "feed": F.url_decode(F.replace(parent_dir, F.lit("+"), F.lit("%2B"))),
            "received_at": F.timestamp_add("MILLISECOND", "millis", epoch),
        }
        self._files.append(
            metadata.join(headers, "file_path", "left").withColumns(file_cols), batch_id
        )

    def _describe(self, batch: Sequence[Row], records: DataFrame) -> Iterator[dict]:
        per_file = records.groupBy("file_path").agg(F.max("defect"), F.count("*"))
        stats = {
            path: (defect or "landed", count)
            for path, defect, count in per_file.collect()
        }
        max_id_exprs = F.max("file_id"), F.max(F.col("header_id") + F.col("n_records"))
        last_batch = self._files.read(self._files.batches()[-1:])
        last_file_id, next_record_id = last_batch.agg(*max_id_exprs).fillna(0).first()
        for file_id, (path, millis) in enumerate(batch, last_file_id + 1):
            status, count = (
                ("empty", 0) if millis is None else stats.get(path, ("landed", 1))
            )
            if status != "landed":
                log.warning("%s has the status %s", path, status)
            yield {
                "file_path": path,
                "file_id": file_id,
                "millis": (
                    files.modified_millis(self.spark, path)
                    if millis is None
                    else millis
                ),
                "status": status,
                "n_records": count,
                "header_id": next_record_id,
            }
            next_record_id += count


def _list_all_files(spark: SparkSession, input_path: str) -> DataFrame:
    """List every ``file_path``, with null ``millis`` for zero-byte files, which scans skip."""
    listing = list_files(spark, input_path)
    scanned = listing.select("file_path", F.unix_millis("modified_at").alias("millis"))
    return files.input_files(listing).join(scanned, "file_path", "left")
