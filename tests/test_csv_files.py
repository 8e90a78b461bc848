"""Tests for reading and writing CSV files. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from collections import Counter
from pathlib import Path

import pytest

from labelmill.errors import HeaderMismatchError, UnreadableFileError
from labelmill.functions.csv_text import split_fields
from labelmill.operators.cleaning import Cleaning
from labelmill.operators.ordered_export import read_ordered_csv, write_ordered_csv
from labelmill.sources.csv_lines import read_records
from labelmill.sources.csv_reader import CsvInput, read_csv
from labelmill.sources.csv_writer import write_csv
from tests.comparing import bag, physical_plan
from tests.inputs import (
    BYTE_ORDER_MARK,
    HEADER,
    MANY_BLOCKS_SETTINGS,
    csv_records,
    list_part_files,
    make_df,
    split_raw_records,
    write_text,
)
from tests.measuring import max_shuffle_read_bytes, recorded_tasks


def generate_adversarial_rows(num_rows):
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "\0",
        "a",
        "NA",
        "\N{DODO}",
    ]
    tokens.append(BYTE_ORDER_MARK)
    return [
        tuple(
            "".join(rng.choices(tokens, k=rng.randrange(6))) or None for _ in range(3)
        )
        for _ in range(num_rows)
    ]


@pytest.mark.parametrize("crlf", [False, True])
def test_round_trip_preserves_special_characters(spark, out, crlf):
    rows = generate_adversarial_rows(3000)
    write_csv(make_df(spark, rows, "a string, b string, c string"), out, crlf=crlf)

    assert bag(read_csv(spark, out)) == Counter(rows)
    files = [csv_records(path) for path in list_part_files(out)]
    assert {tuple(records[0]) for records in files} == {("a", "b", "c")}
    parsed = [
        tuple(v or None for v in record) for records in files for record in records[1:]
    ]
    assert Counter(parsed) == Counter(rows)


def test_crlf_output_matches_stdlib_csv_bytes(spark, out):
    rows = generate_adversarial_rows(200)
    write_csv(
        make_df(spark, rows, "a string, b string, c string").coalesce(1), out, crlf=True
    )
    csv.writer(expected := io.StringIO()).writerows([("a", "b", "c"), *rows])
    assert [path.read_bytes() for path in list_part_files(out)] == [
        expected.getvalue().encode()
    ]


@pytest.mark.parametrize(("crlf", "content"), [(False, b"a,b\n"), (True, b"a,b\r\n")])
def test_writes_header_for_empty_dataframe(spark, out, crlf, content):
    write_csv(make_df(spark, [], "a string, b string"), out, crlf=crlf)
    assert [path.read_bytes() for path in list_part_files(out)] == [content]
    assert read_csv(spark, out).columns == ["a", "b"]


def test_output_file_count_is_configurable(spark, out):
    write_csv(spark.range(100), out, num_files=3)
    assert len(list_part_files(out)) == 3


@pytest.mark.parametrize("seed", range(4))
def test_reads_records_spanning_block_boundaries(spark, configure, tmp_path, seed):
    configure(MANY_BLOCKS_SETTINGS)
    rng = random.Random(seed)
    tokens = ['"', '""', ",", ',"', "\n", "\r\n", "ab", "plain line\n" * (8 * seed)]
    paths = [tmp_path / f"{name}.csv" for name in "ab"]
    for path in paths:
        write_text(path, "".join(rng.choices(tokens, k=150)) + "end")

    records_df = read_records(spark, str(tmp_path)).orderBy("file_path", "record_no")
    actual = records_df.select("record_no", split_fields(records_df.raw_text)).collect()
    expected = [numbered for path in paths for numbered in enumerate(csv_records(path))]
    assert list(map(tuple, actual)) == expected


def test_parsed_rows_match_stdlib_csv_at_any_input_size(spark, tmp_path, any_division):
    rng = random.Random(9)
    header = '"long\n' + "name\r\n" * 300 + '",ImageID'
    tokens = [
        '"k1"x',
        '"a "b" c"',
        '"" ',
        '"a\r\nb"',
        '"',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\0",
    ]
    expected = Counter()
    for name, line_ending in (("a.csv", "\n"), ("b.csv", "\r\n"), ("c.csv", "\r")):
        content = header + line_ending + "".join(rng.choices(tokens, k=1500))
        write_text(tmp_path / name, content + '"' * split_raw_records(content)[-1][1])
        records = filter(None, csv_records(tmp_path / name)[1:])
        expected.update(
            tuple(value or None for value in [*fields, ""][:2]) for fields in records
        )

    source = CsvInput(spark, str(tmp_path))
    assert source.columns == csv_records(tmp_path / "a.csv")[0]
    assert source.run(bag) == bag(source.rows()) == expected


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        (b'a,b\n1,"open\n' + b"2,x\n" * 200, UnreadableFileError, "never closed"),
        (b"a,b\n" + b"2,x\n" * 200 + b"caf\xe9\n", UnreadableFileError, "UTF-8"),
        (b"A,b\n1,2\n", HeaderMismatchError, "header"),
        (b"b,a\n2,1\n", HeaderMismatchError, "header"),
    ],
    ids=["unclosed", "undecodable", "other case", "other order"],
)
def test_rejects_invalid_file_at_any_input_size(
    spark, tmp_path, any_division, content, error, message
):
    write_text(tmp_path / "a.csv", "a,b\n1,2\n")
    (tmp_path / "b.csv").write_bytes(content)
    with pytest.raises(error, match=f"b.csv.*{message}"):
        CsvInput(spark, str(tmp_path)).run(lambda df: df.count())


def test_oversized_record_is_reported_without_raw_text(spark, configure, tmp_path):
    configure(MANY_BLOCKS_SETTINGS)
    path = write_text(tmp_path / "a.csv", 'a,b\n1,"open\n' + "2,x\n" * 200)
    records_df = read_records(spark, path, max_record_bytes=256)
    assert bag(records_df, "raw_text", "defect") == {
        ("a,b", None): 1,
        (None, "unclosed_quote"): 1,
    }


def test_oversized_record_is_not_shuffled_to_single_task(spark, configure, tmp_path):
    configure(MANY_BLOCKS_SETTINGS)
    field = random.Random(5).randbytes(200_000).hex("\n", 32)
    path = write_text(tmp_path / "a.csv", f'a,b\n1,"{field}"\n2,x\n')
    with recorded_tasks(spark, tmp_path / "log") as task_metrics:
        actual = bag(
            read_records(spark, path, len(field) // 2),
            "record_no",
            "raw_text",
            "defect",
        )
    assert actual == {
        (0, "a,b", None): 1,
        (1, None, "too_long"): 1,
        (2, "2,x", None): 1,
    }
    assert max_shuffle_read_bytes(task_metrics) < len(field) / 20


def test_distinguishes_unclosed_quote_from_later_decoding_error(
    spark, tmp_path, any_division
):
    closed = b'a,b\n1,"' + b"long\n" * 200 + b'"\n'
    unclosed = closed + b'2,"open\n' + b"3,x\n" * 200
    malformed = {
        "unclosed_quote": unclosed,
        "undecodable": unclosed + b"caf\xe9\n" + b"4,x\n" * 200,
    }
    for name, content in {"sound": closed, **malformed}.items():
        (tmp_path / name).write_bytes(content)
    expected = {(f"file:{tmp_path / name}", name): 1 for name in malformed}
    assert bag(CsvInput(spark, str(tmp_path)).defects()) == expected


@pytest.mark.parametrize(
    ("record", "row"),
    [
        ('1,"x,""y"""', ("1", 'x,"y"')),
        ('1,"x\ny"', ("1", "x\ny")),
        ('1,"x\ry"', ("1", "x\ry")),
        (" \t", (" \t", None)),
    ],
)
def test_large_file_is_split_across_tasks(
    spark, configure, as_if_large, tmp_path, record, row
):
    configure(MANY_BLOCKS_SETTINGS)
    df = read_csv(
        spark, write_text(tmp_path / "a.csv", "a,b\n" + f"{record}\n2,z\n" * 40)
    )
    # Only the second scan, which reads records spanning a block boundary, may cause a shuffle.
    assert "Exchange" not in physical_plan(df).partition("Scan")[0]
    configure({"spark.sql.files.minPartitionNum": 7})
    assert bag(df) == {row: 40, ("2", "z"): 40}


def test_ragged_records_are_padded_or_truncated_to_header_width(
    spark, tmp_path, any_division
):
    content = f'{BYTE_ORDER_MARK}{HEADER}\n0012, b ,""\n\nk,l\nk,l,1,more\nk'
    df = read_csv(spark, write_text(tmp_path / "a.csv", content))
    assert df.dtypes == [(name, "string") for name in HEADER.split(",")]
    assert bag(df) == Counter(
        [("0012", " b ", None), ("k", "l", None), ("k", "l", "1"), ("k", None, None)]
    )


def test_duplicate_and_empty_column_names_are_made_unique(spark, tmp_path):
    df = read_csv(
        spark, write_text(tmp_path / "a.csv", 'ImageID,,ImageID,"x\ny"\n1,2,3,4\n')
    )
    assert df.first().asDict() == {
        "ImageID": "1",
        "_c1": "2",
        "ImageID.1": "3",
        "x\ny": "4",
    }


def test_reads_files_with_different_line_endings(spark, tmp_path):
    write_text(tmp_path / "a.csv", "a,b\n1,2\n")
    write_text(tmp_path / "sub folder" / "b.csv", "a,b\r\n3,4\r\n")
    assert bag(read_csv(spark, str(tmp_path))) == {("1", "2"): 1, ("3", "4"): 1}


def test_reads_compressed_files_by_glob_pattern(spark, tmp_path, any_division):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"a,b\n1,2\n"))
    write_text(tmp_path / "notes.txt", "not a table")
    assert bag(read_csv(spark, f"{tmp_path}/*.gz")) == {("1", "2"): 1}


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_csv(spark, str(tmp_path / "absent.csv"))


def test_first_rows_are_ordered_by_file_name_not_size(spark, tmp_path, any_division):
    write_text(tmp_path / "a.csv", "ImageID,n\n ,0\nz,1\n")
    for index in range(18):
        write_text(tmp_path / f"b{index:02}.csv", "ImageID,n\n,0\n")
    long_records = "".join(f"{'k' * 30},{n}\n" for n in range(2, 40))
    write_text(tmp_path / "c.csv", f"ImageID,n\n{long_records}")

    first_rows = CsvInput(spark, str(tmp_path)).first_rows(5, Cleaning().apply)
    assert [row.n for row in first_rows] == ["1", "2", "3", "4", "5"]
    assert first_rows[0].asDict() == {"ImageID": "z", "n": "1"}


def test_first_rows_handles_long_records_with_cr_line_endings(spark, tmp_path):
    name, value = "é" * 40_000, "v" * 80_000
    source = CsvInput(
        spark, write_text(tmp_path / "a.csv", "\r".join([name, *[value] * 6]))
    )
    assert (source.columns, source.first_rows(2)) == ([name], [(value,)] * 2)
    assert source.first_rows(5) == [(value,)] * 5


@pytest.mark.parametrize("tasks", [1, 4, 1000])
def test_ordered_export_writes_fixed_row_count_files_in_name_order(
    spark, as_if_large, monkeypatch, out, tasks
):
    monkeypatch.setattr("labelmill.operators.ordered_export._MAX_TASKS", tasks)
    sort_keys = random.Random(3).sample(range(-(10**15), 10**15), 103)
    df = make_df(
        spark, [(key, f"{key}\n") for key in sort_keys], "place bigint, text string"
    )
    write_text(Path(out) / "part-from-an-earlier-export.csv", "text\nstale\n")
    write_ordered_csv(df, out, "place", records_per_file=10)

    files = [csv_records(path) for path in list_part_files(out)]
    texts = [f"{key}\n" for key in sorted(sort_keys)]
    assert [len(records) - 1 for records in files] == [10] * 10 + [3]
    assert [text for records in files for (text,) in records[1:]] == texts
    expected = [(index + 1, index // 10 + 1, text) for index, text in enumerate(texts)]
    assert bag(read_ordered_csv(spark, out, ["text"], 10)) == Counter(expected)


def test_ordered_export_preserves_order_across_subdirectories(spark, monkeypatch, out):
    monkeypatch.setattr("labelmill.operators.ordered_export._MAX_TASKS", 2)
    monkeypatch.setattr("labelmill.operators.ordered_export._MAX_FILES_PER_TASK", 3)
    write_ordered_csv(
        spark.range(33).selectExpr("-id AS place", "33 - id AS n"), out, "place", 2
    )

    exported_df = read_ordered_csv(spark, out, ["n"], 2)
    assert "Join" not in physical_plan(exported_df)
    assert bag(exported_df) == {(n, (n + 1) // 2, str(n)): 1 for n in range(1, 34)}
    first_records = [
        csv_records(path)[1] for path in sorted(Path(out).glob("*/part-*"))
    ]
    assert first_records == [[str(n)] for n in range(1, 34, 2)]
