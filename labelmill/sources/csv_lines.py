"""Parse CSV files of any size into records in parallel, using a single dialect.

A record ends at CRLF, LF or a lone CR outside a quoted field. Spark's CSV reader can't split a
file with multiline fields, and alters stray quotes and quoted CRLFs. This module instead reads
plain lines, and each task parses the lines of its block into records as a stream.

A task that starts mid-file must know whether it starts inside a quoted field. One pass over the
split files summarizes each block for both initial quote states, and chaining the summaries resolves
the actual state. Only fragments of records that span block boundaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelmill.functions.csv_text import BYTE_ORDER_MARK
from labelmill.functions.literals import literal_dataframe
from labelmill.session import configured
from labelmill.sources import csv_blocks, files
from labelmill.sources.csv_blocks import Block, BlockBoundaries
from labelmill.sources.scratch import materialize
from labelmill.sources.task_access import ship_library

# Spark strings must be under 2 GB. Records of roughly this size or more are reported without text.
MAX_RECORD_BYTES = 2**30

_BLOCK_SCHEMA = "file_path string, file_size bigint, start bigint, length bigint"
_SUMMARY_SCHEMA = (
    f"{_BLOCK_SCHEMA}, opens boolean, stays_open boolean, closes boolean, seen bigint"
)
_RECORD_GROUP_SCHEMA = (
    "first bigint, records array<string>, decodable boolean, unclosed boolean"
)
_MAX_BROADCAST_BLOCKS = 1_000_000
_MAX_BYTES_IN_ONE_ROW = 2**24
_MAX_OPEN_COST_BYTES = 2**18


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost to pack hundreds of small files per task, not 32."""
    open_cost = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    capped_cost = min(open_cost, _MAX_OPEN_COST_BYTES)
    return configured(spark, {"spark.sql.files.openCostInBytes": str(capped_cost)})


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism. By default, Spark starts one task per path or subdirectory."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    num_tasks = min(
        int(spark.conf.get(conf_key)), 2 * spark.sparkContext.defaultParallelism
    )
    return configured(spark, {conf_key: str(num_tasks)})


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the ``file_path``, ``length`` and ``modified_at`` of each non-empty input file."""
    return _read_binary_files(spark, paths).selectExpr(
        "_metadata.file_path", "length", "modificationTime AS modified_at"
    )


def _read_binary_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    if isinstance(paths, str) and not files.glob_paths(spark, paths):
        raise FileNotFoundError(f"Input {paths} does not exist")
    with _limit_listing_parallelism(spark):
        return spark.read.load(paths, "binaryFile", recursiveFileLookup=True)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read LF-delimited lines as the ``Block`` columns followed by a binary ``line`` column."""
    with _limit_listing_parallelism(spark):
        lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    return lines_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS length",
        "binary(value) AS line",
    )


class PartitionedLines(NamedTuple):
    """File lines partitioned into fixed blocks, with any known non-default block boundaries."""

    lines: DataFrame
    splits_a_file: bool
    edges: Mapping[Block, BlockBoundaries]

    def with_edges(self) -> PartitionedLines:
        """Resolve all boundaries by scanning split files and collecting one small row per block."""
        if not self.splits_a_file:
            return self
        split_lines_df = self.lines.filter("length < file_size")
        summary_df = split_lines_df.mapInArrow(
            csv_blocks.summarize_blocks, _SUMMARY_SCHEMA
        )
        return self._replace(
            edges=csv_blocks.resolve_block_boundaries(map(tuple, summary_df.collect()))
        )


def partition_lines(
    spark: SparkSession, paths: str | Sequence[str]
) -> PartitionedLines:
    """Partition files into blocks according to the session config, without reading them."""
    ship_library(spark)
    jvm_session = spark._jsparkSession
    files_df = _read_binary_files(spark, paths)
    sql_conf = jvm_session.sessionState().conf()
    open_cost = sql_conf.filesOpenCostInBytes()
    min_tasks = sql_conf.filesMinPartitionNum()
    num_tasks = (
        min_tasks.get()
        if min_tasks.isDefined()
        else jvm_session.leafNodeDefaultParallelism()
    )
    max_file_bytes, total_bytes, any_compressed = files_df.selectExpr(
        "ifnull(max(length), 0)",
        f"ifnull(sum(length + {open_cost}), 0)",
        f"bool_or('.' || substring_index(path, '.', -1) IN {csv_blocks.COMPRESSED_EXTENSIONS})",
    ).first()
    block_bytes = min(
        sql_conf.filesMaxPartitionBytes(), max(open_cost, total_bytes // num_tasks)
    )
    if max_file_bytes <= min(block_bytes, _MAX_BYTES_IN_ONE_ROW) and not any_compressed:
        return PartitionedLines(_to_single_row_blocks(files_df), False, {})

    # Pin the physical plan: replanning after the cluster scales would produce different blocks.
    scan = read_lines(spark, paths)._jdf
    jdf = jvm_session.internalCreateDataFrame(
        scan.queryExecution().toRdd(), scan.schema(), False
    )
    return PartitionedLines(DataFrame(jdf, spark), max_file_bytes > block_bytes, {})


def _to_single_row_blocks(files_df: DataFrame) -> DataFrame:
    """Return the same bytes as ``read_lines``, but with one row per file to reduce overhead."""
    bom = f"X'{BYTE_ORDER_MARK.encode().hex()}'"
    bom_len = f"3 * int(startswith(content, {bom}))"
    trailing_lf_len = "int(endswith(content, X'0a'))"
    return files_df.filter(f"content != {bom}").selectExpr(
        "_metadata.file_path",
        "length AS file_size",
        "0L AS start",
        "length",
        f"substring(content, 1 + {bom_len}, int(length) - {bom_len} - {trailing_lf_len}) AS line",
    )


def read_record_groups(
    partitioned: PartitionedLines,
    max_record_bytes: int = MAX_RECORD_BYTES,
    *,
    unclosed_text: bool = True,
) -> DataFrame:
    """Read groups of consecutive ``records``, keeping headers and empty lines but not terminators.

    Sorting by ``file_path``, ``block`` and ``first`` (the record offset within the block) gives
    file order. ``decodable`` is false for a group with invalid UTF-8, and ``unclosed`` flags the
    last record of a file that ends inside a quoted field. An empty group with ``lost_mark`` set
    represents a file's byte-order mark. Reading fails if a record extends past the end of a block
    that is missing from ``edges``.

    An unclosed record spans the rest of its file, which a single task would have to hold in memory.
    If ``unclosed_text`` is false, it is returned as null rather than reassembled from its blocks.
    """
    lines_df, _, boundaries = partitioned
    schema = f"file_path string, block bigint, part_of bigint, lost_mark boolean, {_RECORD_GROUP_SCHEMA}"
    report_only = _find_report_only_records(boundaries, max_record_bytes, unclosed_text)
    parse_blocks = partial(csv_blocks.cut_blocks, dict(boundaries), report_only)
    complete_df = (
        lines_df.mapInArrow(parse_blocks, schema)
        .filter(F.isnull("part_of"))
        .drop("part_of")
    )
    spanned_blocks = [
        block._asdict()
        for block, bounds in boundaries.items()
        if block.length < block.file_size
        and (bounds.open or bounds.continues is not None)
    ]
    if not spanned_blocks:
        return complete_df

    # Safe to broadcast: the block count is bounded by the number of scan tasks.
    spanned_df = F.broadcast(
        literal_dataframe(lines_df.sparkSession, spanned_blocks, _BLOCK_SCHEMA)
    )
    fragments_df = lines_df.join(
        spanned_df, list(Block._fields), "left_semi"
    ).mapInArrow(parse_blocks, schema)
    has_text = F.bool_and(F.get("records", 0).isNotNull())
    sorted_texts = F.sort_array(F.collect_list(F.struct("block", "records")))["records"]
    reassembled_df = (
        fragments_df.filter(F.isnotnull("part_of"))
        .groupBy("file_path", "part_of")
        .agg(
            F.lit(False).alias("lost_mark"),
            F.min_by("first", "block").alias("first"),
            F.array(F.when(has_text, F.array_join(F.flatten(sorted_texts), ""))).alias(
                "records"
            ),
            F.bool_and("decodable").alias("decodable"),
            F.bool_or("unclosed").alias("unclosed"),
        )
    )
    return complete_df.unionByName(reassembled_df.withColumnRenamed("part_of", "block"))


def _find_report_only_records(
    boundaries: Mapping[Block, BlockBoundaries],
    max_record_bytes: int,
    unclosed_text: bool,
) -> set[tuple[str, int]]:
    """Return the file and first block of each record to report without shuffling its text."""
    record_keys = set()
    for block, bounds in boundaries.items():
        if (
            bounds.continues is not None
            and block.start - bounds.continues > max_record_bytes
        ):
            record_keys.add((block.file_path, bounds.continues))
        if bounds.unclosed_since is not None and not unclosed_text:
            record_keys.add((block.file_path, bounds.unclosed_since))
    return record_keys


def record_group_defect() -> Column:
    """Classify a record group as ``undecodable``, ``unclosed_quote`` or ``too_long``, else null."""
    return (
        F.when(~F.col("decodable"), "undecodable")
        .when(F.col("unclosed"), "unclosed_quote")
        .when((F.size("records") == 1) & F.get("records", 0).isNull(), "too_long")
    )


def read_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read raw records as ``file_path``, zero-based ``record_no``, ``raw_text`` and ``defect``.

    ``n_records`` is the row count per file. A file containing invalid UTF-8 yields a single row
    with the defect ``undecodable`` and null text.
    """
    with small_file_packing(spark):
        groups_df = read_record_groups(
            partition_lines(spark, paths).with_edges(), max_record_bytes
        )
        records_df = materialize(
            groups_df.select(
                "*", F.posexplode_outer("records").alias("index", "raw_text")
            ).select(
                "file_path",
                "block",
                (F.col("first") + F.col("index")).alias("index"),
                "raw_text",
                "lost_mark",
                record_group_defect().alias("defect"),
            )
        )
    file_window = Window.partitionBy("file_path")
    block_stats_df = materialize(
        records_df.groupBy("file_path", "block")
        .agg(
            F.count("index").alias("size"),
            F.bool_or("lost_mark").alias("marked"),
            F.bool_or(F.col("defect").eqNullSafe("undecodable")).alias("garbled"),
        )
        .select(
            "file_path",
            "block",
            (F.sum("size").over(file_window.orderBy("block")) - F.col("size")).alias(
                "before"
            ),
            F.sum("size").over(file_window).alias("n_records"),
            *(
                F.bool_or(name).over(file_window).alias(name)
                for name in ("marked", "garbled")
            ),
        )
    )
    if block_stats_df.count() <= _MAX_BROADCAST_BLOCKS:
        block_stats_df = F.broadcast(block_stats_df)
    record_no = F.col("before") + F.col("index")
    is_undecodable = F.col("garbled")
    bom = F.when(F.col("marked") & (record_no == 0), BYTE_ORDER_MARK).otherwise("")
    return (
        records_df.join(block_stats_df, ["file_path", "block"])
        .filter(F.isnotnull("index") & (~is_undecodable | (record_no == 0)))
        .select(
            "file_path",
            record_no.alias("record_no"),
            F.when(~is_undecodable, F.concat(bom, "raw_text")).alias("raw_text"),
            F.when(is_undecodable, "undecodable")
            .otherwise(F.col("defect"))
            .alias("defect"),
            F.when(is_undecodable, 1).otherwise(F.col("n_records")).alias("n_records"),
        )
    )


def split_contents(files_df: DataFrame) -> DataFrame:
    """Split rows of (integer file ID, binary file content) into record groups.

    Each group includes the file's ID, its ``header_text`` without a byte-order mark, and its
    ``n_records``.
    """
    ship_library(files_df.sparkSession)
    schema = f"{files_df.columns[0]} bigint, header_text string, n_records bigint, {_RECORD_GROUP_SCHEMA}"
    return files_df.mapInArrow(_split_contents, schema)


def _split_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_fields = [
            batch.schema[0],
            ("header_text", pa.string()),
            ("n_records", pa.int64()),
        ]
        schema = pa.schema([*file_fields, *csv_blocks.RECORD_GROUP_FIELDS])
        for file_id, content in zip(*batch.columns):
            data = content.as_py().removeprefix(BYTE_ORDER_MARK.encode())
            splitter = csv_blocks.RecordSplitter()
            needs_line_feed = not data.endswith(b"\n")
            records = splitter.feed(data + b"\n" * needs_line_feed)
            groups = list(csv_blocks.to_record_groups(records, 0))
            if splitter.inside:
                remainder = splitter.rest(added_line_feed=needs_line_feed)
                groups.append(
                    csv_blocks.to_record_group(remainder, len(records), unclosed=True)
                )
            metadata = (
                [file_id],
                groups[0]["records"].flatten()[:1],
                [len(records) + splitter.inside],
            )
            for group in groups:
                yield pa.RecordBatch.from_pydict(
                    dict(zip(schema.names, metadata)) | group, schema
                )
