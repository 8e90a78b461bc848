"""Read and write web pages as WARC files, with byte-identical output on any cluster.

Pages are range-partitioned and sorted by ``page_id``. Each task writes one range, rolling over to a
new file at a compressed size limit. Payloads are deduplicated: each is stored once in a
``response`` record, and duplicates get a ``revisit`` record. Page ids are stored in two extension
headers: ``Page-ID`` and ``Refers-To-Page-ID``.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.llm import warc_records
from labelmill.llm.documents import deduplicate_by_id, null_to_empty
from labelmill.llm.shard_files import (
    SharedFolder,
    read_manifest,
    read_shards,
    sort_into_ranges,
    write_shards,
)
from labelmill.llm.tasks import SLICE_BYTES, Batches, Columns
from labelmill.operators.joins import skew_join
from labelmill.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_BYTES = 500
_MANIFEST_SCHEMA = (
    "file string, range_no int, file_no int, first_page_id bigint, last_page_id bigint, "
    "n_records bigint, n_bytes bigint, sha256 string"
)
_PAGE_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
    "payload_bytes bigint, payload_digest string, file string, offset bigint"
)


@dataclass(frozen=True)
class WarcSettings:
    """Settings for writing WARC files.

    A file exceeds ``file_bytes`` only if it holds a single page. Payloads smaller than
    ``min_revisit_bytes`` are not deduplicated. ``date`` is a fixed timestamp for all records, which
    keeps the output deterministic. ``ranges`` is the number of tasks; the default is based on input
    size.
    """

    file_bytes: int = 10**9
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"
    ranges: int | None = None


def write_warc(
    pages: DataFrame, path: str, settings: WarcSettings = WarcSettings()
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to a new path and return the manifest.

    Among pages with identical payloads, the largest ``page_id`` gets the response record.

    Null ``html`` becomes an empty payload, and long payloads are not truncated. A null or empty
    ``url`` becomes ``urn:page:<id>``; otherwise whitespace, control and non-ASCII characters are
    percent-encoded. Rows are deduplicated by ``page_id``, keeping the greatest ``html``. Rows with
    a null ``page_id`` are dropped, other columns are ignored, and empty input produces an empty
    manifest.
    """
    columns = (
        F.col("page_id").cast("bigint").alias("page_id"),
        null_to_empty("url"),
        null_to_empty("html"),
    )
    pages = deduplicate_by_id(
        pages.filter(F.isnotnull("page_id")).select(*columns), "page_id", "html"
    )
    # Deduplicate on SHA-256 because SHA-1, used in the headers, has known collisions.
    payloads = materialize(
        pages.select(
            "page_id",
            "url",
            F.unhex(F.sha2("html", 256)).alias("payload"),
            F.octet_length("html").alias("payload_bytes"),
        )
    )
    revisits = _find_revisits(
        payloads.filter(F.col("payload_bytes") >= settings.min_revisit_bytes)
    )
    sizes = payloads.withColumn("size", F.col("payload_bytes") + _HEADER_BYTES)
    # Sorting places each revisit row next to its page, so payloads are shuffled only once.
    rows = pages.unionByName(revisits, allowMissingColumns=True)
    sorted_rows = sort_into_ranges(rows, sizes, "page_id", settings.ranges)
    write_shards(sorted_rows, path, partial(_write_range, settings), _MANIFEST_SCHEMA)
    return read_manifest(pages.sparkSession, path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_warc`` output as one row per page, with each record's ``file`` and ``offset``.

    For revisit records, ``payload`` is null, and ``payload_bytes`` and ``payload_digest`` describe
    the page in ``refers_to``. Lengths, digests and record counts are validated on read.
    """
    return read_shards(read_manifest(spark, path), path, _read_file, _PAGE_SCHEMA)


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return pages with a duplicate payload, with the id and URL of the page that stores it."""
    duplicates = materialize(
        payloads.groupBy("payload")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("count"),
        )
        .filter(F.col("count") > 1)
    )
    return (
        skew_join(
            payloads.drop("url"),
            duplicates.drop("count"),
            "payload",
            key_counts=duplicates,
        )
        .filter(F.col("page_id") != F.col("original.page_id"))
        .select("page_id", "original")
    )


class _Record(NamedTuple):
    range_no: int
    page_id: int
    content: bytes


def _write_range(
    settings: WarcSettings, folder: SharedFolder, batches: Batches
) -> Iterator[Columns]:
    records = _page_records(settings.date, batches)
    record = next(records, None)
    for file_no in count():
        if record is None:
            return
        first = record
        file_name = f"pages-{record.range_no:06d}-{file_no:05d}.warc.gz"
        warcinfo = _info_record(file_name, settings.date)
        checksum, n_records = hashlib.sha256(warcinfo), 0
        with folder.create(file_name) as stream:
            size = stream.write(warcinfo)
            while record and (
                not n_records or size + len(record.content) <= settings.file_bytes
            ):
                size += stream.write(record.content)
                checksum.update(record.content)
                n_records, last, record = n_records + 1, record, next(records, None)
        yield {
            "file": [file_name],
            "range_no": [first.range_no],
            "file_no": [file_no],
            "first_page_id": [first.page_id],
            "last_page_id": [last.page_id],
            "n_records": [n_records],
            "n_bytes": [size],
            "sha256": [checksum.hexdigest()],
        }


def _info_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc_records.record_id(f"{date} {file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    fields = b"software: labelmill\r\nformat: WARC File Format 1.1\r\n"
    return warc_records.build_compressed_record(headers, fields)


def _page_records(date: str, batches: Batches) -> Iterator[_Record]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for page_id, page_rows in groupby(rows, itemgetter("page_id")):
        # Revisit rows have a null url, so they sort first.
        *revisit, page = page_rows
        original = revisit[0]["original"] if revisit else None
        yield _Record(page["range_no"], page_id, _page_record(page, original, date))


def _page_record(page: dict, original: dict | None, date: str) -> bytes:
    payload = page["html"].encode()
    digest = warc_records.labelled_digest(payload)

    def build_target_uri(row: dict) -> str:
        return (
            quote(row["url"], safe=string.punctuation) or f"urn:page:{row['page_id']}"
        )

    def build_record_id(row: dict) -> str:
        return warc_records.record_id(f"{date} {row['page_id']} {row['url']} {digest}")

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_records.build_message(
        "HTTP/1.1 200 OK", http_headers, b"" if original else payload
    )
    return warc_records.build_compressed_record(headers, block)


def _read_file(entry: dict, stream: pa.NativeFile) -> Iterator[Columns]:
    pages, buffered_bytes, remaining = [], 0, entry["n_records"]
    for offset, headers, block in warc_records.read_records(stream):
        if headers["WARC-Type"] == "warcinfo":
            continue
        pages.append(
            _parse_page(headers, block) | {"file": entry["file"], "offset": offset}
        )
        buffered_bytes = buffered_bytes + len(block) + _HEADER_BYTES
        remaining = remaining - 1
        if buffered_bytes >= SLICE_BYTES or not remaining:
            yield {name: [page[name] for page in pages] for name in pages[0]}
            pages, buffered_bytes = [], 0
    if remaining:
        raise ValueError(
            f"{entry['file']} doesn't hold the records that the manifest lists"
        )


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = warc_records.split_message(block)
    is_revisit = headers["WARC-Type"] == "revisit"
    length = int(http_headers["Content-Length"])
    digest = headers["WARC-Payload-Digest"]
    if not is_revisit and (len(payload), warc_records.labelled_digest(payload)) != (
        length,
        digest,
    ):
        raise ValueError(
            f"The payload of page {headers['Page-ID']} doesn't match its headers"
        )
    return {
        "page_id": int(headers["Page-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": int(headers["Refers-To-Page-ID"]) if is_revisit else None,
        "payload": None if is_revisit else payload,
        "payload_bytes": length,
        "payload_digest": digest,
    }
