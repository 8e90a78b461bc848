"""WARC round-trip tests using the library's reader and an independent parser. Pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest

from labelmill.llm import queries, warc_records
from labelmill.llm.shard_files import range_count
from labelmill.llm.warc import WarcSettings, read_warc, write_warc
from tests.comparing import assert_meets_specification
from tests.inputs import make_df
from tests.llm.corpus import LONG_TEXT, text, with_clashing_columns

PAGES = [
    (page_id, f"https://example.org/{page_id}", text(page_id % 25, 200))
    for page_id in range(40)
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )


def read_archives(directory):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(directory).glob("*.warc.gz"))
    }


def parse_warc_records(content):
    stream = gzip.open(io.BytesIO(content))
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = BytesHeaderParser().parsebytes(
            b"".join(iter(stream.readline, b"\r\n"))
        )
        yield headers, stream.read(int(headers["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"


def test_archives_are_sorted_size_limited_valid_and_deterministic(spark, out):
    settings = WarcSettings(file_bytes=5000, ranges=3)
    manifest = write_warc(make_pages_df(spark, PAGES), f"{out}/a", settings).collect()
    write_warc(make_pages_df(spark, PAGES[::-1]).repartition(5), f"{out}/b", settings)

    archives = read_archives(f"{out}/a")
    assert archives == read_archives(f"{out}/b")
    assert len(archives) > 6 and max(map(len, archives.values())) <= 5000
    assert {entry.file: (entry.n_bytes, entry.sha256) for entry in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in archives.items()
    }
    assert not list(Path(out).glob("*/.*.open"))

    records = [
        record
        for content in archives.values()
        for record in parse_warc_records(content)
    ]
    headers_by_record_id = {
        headers["WARC-Record-ID"]: headers for headers, _ in records
    }
    assert len(headers_by_record_id) == len(PAGES) + len(archives)
    assert [int(h["Page-ID"]) for h, _ in records if h["WARC-Type"] != "warcinfo"] == [
        *range(40)
    ]
    for headers, block in records:
        digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
        assert headers["WARC-Block-Digest"] == f"sha1:{digest}"
        if headers["WARC-Type"] == "revisit":
            original = headers_by_record_id[headers["WARC-Refers-To"]]
            assert int(original["Page-ID"]) == int(headers["Page-ID"]) + 25
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]


def test_archives_are_independent_of_shuffle_partition_count(spark, configure, out):
    rows = [(page_id, "u", text(page_id, 5000)) for page_id in range(60)]
    for num_partitions in (2, 7):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        write_warc(make_pages_df(spark, rows), f"{out}/{num_partitions}")
    assert read_archives(f"{out}/2") == read_archives(f"{out}/7")
    assert len(read_archives(f"{out}/2")) == 3


def test_range_count_scales_with_corpus_size():
    assert [range_count(size) for size in (0, 1, 2**30, 100 * 2**40)] == [
        1,
        1,
        64,
        20_480,
    ]


@pytest.mark.parametrize(("least", "first_page"), [(0, (2, None)), (1, (None, b""))])
def test_edge_case_pages_round_trip(spark, out, least, first_page):
    warc_like_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (None, "u", "no id"),
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nX: é", LONG_TEXT),
    ]
    rows += [(4, "u", warc_like_payload)] * 2 + [(4, "u", "a")]
    write_warc(
        make_pages_df(spark, rows),
        out,
        WarcSettings(file_bytes=2000, min_revisit_bytes=least),
    )
    results = read_warc(spark, out).collect()
    assert {row.page_id: (row.url, row.refers_to, row.payload) for row in results} == {
        1: ("urn:page:1", *first_page),
        2: ("urn:page:2", None, b""),
        3: ("a%20b%0D%0AX:%20%C3%A9", None, LONG_TEXT.encode()),
        4: ("u", None, warc_like_payload.encode()),
    }
    for row in results:
        headers, _ = next(
            parse_warc_records(read_archives(out)[row.file][row.offset :])
        )
        assert headers["Page-ID"] == str(row.page_id)


def test_corrupt_record_raises_with_byte_offset():
    record = warc_records.build_compressed_record({"WARC-Type": "resource"}, b"content")
    tampered = gzip.compress(gzip.decompress(record).replace(b"content", b"contend"))
    for corrupt_record in (record[:-5], record[:30] + b"??" + record[32:], tampered):
        with pytest.raises(ValueError, match=f"byte {len(record)}"):
            list(warc_records.read_records(io.BytesIO(record + corrupt_record)))


def test_empty_table(spark, out):
    assert (
        write_warc(make_pages_df(spark, []), out).collect()
        == read_warc(spark, out).collect()
        == []
    )


def test_archived_pages_query_meets_specification(spark, small_tables):
    assert_meets_specification(spark, queries.archived_pages, small_tables)
