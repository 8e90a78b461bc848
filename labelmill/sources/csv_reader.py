"""Read CSV files with headers into string columns, preserving values exactly."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelmill.errors import HeaderMismatchError, UnreadableFileError
from labelmill.functions.csv_text import split_fields
from labelmill.functions.keys import empty_to_null
from labelmill.functions.literals import literal_array, literal_dataframe, named
from labelmill.sources import files
from labelmill.sources.csv_blocks import RecordSplitter
from labelmill.sources.csv_lines import (
    PartitionedLines,
    partition_lines,
    list_files,
    read_lines,
    read_record_groups,
    record_group_defect,
)

_Result = TypeVar("_Result")

_POSITION = ("file_path", "block", "index")
_HEAD_FILES = 16
_HEAD_LINES = 200
# Cap the line length, since a file with CR-terminated records is read as a single line.
_HEAD_LINE_BYTES = 2**16
_MAX_HEADER_BYTES = 2**24

_DEFECT_MESSAGES = {
    "undecodable": "it isn't valid UTF-8",
    "unclosed_quote": "a quote is never closed",
    "too_long": "a record is too long",
    "other_header": "its header isn't the expected one",
}


class _FileHead(NamedTuple):
    records: list[str]
    is_whole_file: bool


class CsvInput:
    """Reader for a CSV file, directory, glob pattern or list of files with a common header.

    Parsing matches Python's ``csv`` module regardless of how the files are partitioned. Empty
    fields become null and empty lines are skipped. Records are padded or truncated to the header
    length. Duplicate column names get a suffix such as ``.1``; the first occurrence keeps the
    original name.

    The header defaults to that of the first file by name. Reading fails if any file has a
    mismatched header, invalid UTF-8 or an unclosed quote.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | list[str],
        header: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.path = path if isinstance(path, list) else str(path)
        self._listing = list_files(spark, self.path)
        self._starts: dict[str, _FileHead] = {}
        self._header = self._read_header() if header is None else list(header)
        self.columns = _deduplicate_column_names(self._header)

    def rows(self, *, ordered: bool = False) -> DataFrame:
        """Return all rows, sorted by file name and position in the file if ``ordered`` is set."""
        return self._rows(self._with_edges, ordered, None)

    def run(
        self,
        job: Callable[[DataFrame], _Result],
        *,
        ordered: bool = False,
        partitions: int | None = None,
    ) -> _Result:
        """Run ``job`` on the input rows, skipping the block boundary scan when possible.

        The first attempt assumes that no record spans a block boundary. If one does, that attempt
        fails and the job is retried once, so it must leave no side effects on failure.
        """
        try:
            try:
                return job(self._rows(self._divided, ordered, partitions))
            except (PySparkException, Py4JJavaError) as error:
                # A block parsed with the wrong initial quote state can cause arbitrary job errors.
                if _extract_unreadable_file_error(error) or not any(
                    b.open for b in self._with_edges.edges.values()
                ):
                    raise
            return job(self._rows(self._with_edges, ordered, partitions))
        except (PySparkException, Py4JJavaError) as error:
            raise _extract_unreadable_file_error(error) or error

    def defects(self) -> DataFrame:
        """Return the ``file_path`` and one ``defect`` for each unreadable file."""
        groups_df = read_record_groups(self._with_edges, unclosed_text=False)
        invalid_df = groups_df.withColumn("defect", self._defect()).filter(
            F.isnotnull("defect")
        )
        return invalid_df.groupBy("file_path").agg(F.max("defect").alias("defect"))

    def first_rows(
        self, limit: int, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> list[Row]:
        """Return the first ``limit`` rows after ``transform``, ordered by file name and position.

        ``transform`` must process rows independently and pass through unknown columns. The first
        lines of the input usually yield enough rows; otherwise this falls back to a full scan.
        """
        rows = []
        for path in self._leading_files:
            head = self._start_of(path)
            raw_records = [{"raw_text": text} for text in head.records[1:] if text]
            records_df = literal_dataframe(self.spark, raw_records, "raw_text string")
            rows += transform(self._split(records_df)).take(limit - len(rows))
            if len(rows) == limit:
                return rows
            if not head.is_whole_file:
                break
        else:
            if len(self._leading_files) < _HEAD_FILES:
                return rows
        position_col = _deduplicate_column_names([*self.columns, "_position"])[-1]
        records_df = self._records(self._with_edges).withColumn(
            position_col, F.struct(*_POSITION)
        )
        transformed_df = transform(self._split(records_df, named(position_col)))
        return (
            transformed_df.orderBy(named(position_col)).drop(position_col).take(limit)
        )

    @cached_property
    def _leading_files(self) -> list[str]:
        rows = self._listing.select("file_path").orderBy("file_path").take(_HEAD_FILES)
        return [row.file_path for row in rows]

    @cached_property
    def _divided(self) -> PartitionedLines:
        return partition_lines(self.spark, self.path)

    @cached_property
    def _with_edges(self) -> PartitionedLines:
        return self._divided.with_edges()

    def _start_of(self, path: str) -> _FileHead:
        """Return a file's first records, raising the read limits until the header is complete."""
        max_lines = _HEAD_LINES
        max_line_bytes = _HEAD_LINE_BYTES
        while path not in self._starts:
            head = _read_head(self.spark, path, max_lines, max_line_bytes)
            if head.records:
                self._starts[path] = head
            max_lines = 4 * max_lines
            max_line_bytes = min(4 * max_line_bytes, 2 * _MAX_HEADER_BYTES)
        return self._starts[path]

    def _read_header(self) -> list[str]:
        if not self._leading_files:
            return []
        header_text = self._start_of(self._leading_files[0]).records[0]
        return next(csv.reader(io.StringIO(header_text, newline="")), [])

    def _defect(self) -> Column:
        has_header = (F.col("block") == 0) & (F.col("first") == 0)
        is_mismatch = split_fields(F.get("records", 0)) != literal_array(
            self._header, "string"
        )
        return F.coalesce(
            record_group_defect(), F.when(has_header & is_mismatch, "other_header")
        )

    def _records(self, partitioned: PartitionedLines) -> DataFrame:
        defect = self._defect()
        error_expr = F.raise_error(
            F.format_string("Refused %s as %s", "file_path", defect)
        )
        validated_records = F.when(defect.isNull(), F.col("records")).otherwise(
            error_expr
        )
        # A non-outer explode makes Spark infer a filter, which could raise on a record fragment.
        exploded_records = F.posexplode_outer("records").alias("index", "raw_text")
        return (
            read_record_groups(partitioned, unclosed_text=False)
            .select("file_path", "block", "first", validated_records.alias("records"))
            .select("file_path", "block", "first", exploded_records)
            .withColumn("index", F.col("first") + F.col("index"))
            .filter("raw_text != '' AND (block > 0 OR index > 0)")
        )

    def _rows(
        self, partitioned: PartitionedLines, ordered: bool, partitions: int | None
    ) -> DataFrame:
        records_df = self._records(partitioned)
        if ordered or partitions:
            shuffled_df = records_df.repartitionByRange(
                *filter(None, [partitions]), *_POSITION
            )
            records_df = shuffled_df.sortWithinPartitions(*_POSITION)
        return self._split(records_df)

    def _split(self, records_df: DataFrame, *extra_cols: Column) -> DataFrame:
        field_cols = [
            empty_to_null(F.get("fields", index)).alias(name)
            for index, name in enumerate(self.columns)
        ]
        parsed_df = records_df.withColumn("fields", split_fields(F.col("raw_text")))
        return parsed_df.select(*field_cols, *extra_cols)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a ``CsvInput`` as strings, or select and cast its columns to ``schema`` if given."""
    df = CsvInput(spark, path).rows()
    if schema is None:
        return df
    return df.select([named(c.name).cast(c.dataType).alias(c.name) for c in schema])


def _read_head(
    spark: SparkSession, path: str, max_lines: int, max_line_bytes: int
) -> _FileHead:
    """Read complete records from the first ``max_lines`` lines, stopping at a truncated line."""
    lines_df = read_lines(spark, files.literal_path(path)).select(
        F.substring("line", 1, max_line_bytes)
    )
    lines = [line for (line,) in lines_df.take(max_lines)]
    truncated_at = next(
        (i for i, line in enumerate(lines, 1) if len(line) == max_line_bytes), None
    )
    splitter = RecordSplitter()
    reached_eof = len(lines) < max_lines and not truncated_at
    records = splitter.feed(b"\n".join(lines[:truncated_at]) + b"\n")
    if truncated_at and not splitter.inside:
        records = records[:-1]
    if (
        reached_eof
        and splitter.inside
        or not records
        and splitter.bytes_seen > _MAX_HEADER_BYTES
    ):
        raise _build_unreadable_file_error(
            path, "unclosed_quote" if splitter.inside else "too_long"
        )
    try:
        return _FileHead(
            records[:max_lines].to_pylist(), reached_eof and len(records) <= max_lines
        )
    except UnicodeDecodeError:
        raise _build_unreadable_file_error(path, "undecodable") from None


def _build_unreadable_file_error(path: str, defect: str) -> UnreadableFileError:
    error_cls = HeaderMismatchError if defect == "other_header" else UnreadableFileError
    return error_cls(f"Can't read {path}: {_DEFECT_MESSAGES[defect]}")


def _extract_unreadable_file_error(error: Exception) -> UnreadableFileError | None:
    """Return an ``UnreadableFileError`` if a task failed file validation, otherwise None."""
    match = re.search(rf"Refused (\S+) as ({'|'.join(_DEFECT_MESSAGES)})", str(error))
    return match and _build_unreadable_file_error(*match.groups())


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    names, seen = [], set()
    for index, original in enumerate(header):
        name = base = original or f"_c{index}"
        suffix = 0
        while name.lower() in seen:
            suffix += 1
            name = f"{base}.{suffix}"
        names.append(name)
        seen.add(name.lower())
    return names
