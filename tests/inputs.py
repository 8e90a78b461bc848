"""Helpers for building small test inputs. All values, valid or malformed, are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelmill.sources.tables import SCHEMAS

HEADER = "ImageID,LabelName,Confidence"
TEXT_SCHEMA = [("ImageID", "string"), ("LabelName", "string"), ("Confidence", "string")]
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Spark settings that split even a tiny input into 24 blocks.
MANY_BLOCKS_SETTINGS = {
    "spark.sql.files.minPartitionNum": 24,
    "spark.sql.files.openCostInBytes": 1,
}

ALL_SCHEMAS = SCHEMAS | {
    "wide_labels": "row_id bigint, image_id string, label_name string, votes string, spare string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_returnflag string",
}


def march_datetime(
    day: int, hour: int = 0, minute: int = 0, second: float = 0
) -> datetime:
    """Return a datetime in March 2025."""
    return datetime(2025, 3, day, hour, minute) + timedelta(seconds=second)


def key(number: int) -> str:
    """Format a number as a valid image ID."""
    return f"{number:016x}"


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = ALL_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables not supplied are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in ALL_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_text(path: Path, text: str) -> str:
    """Write a text file without newline translation."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def csv_records(path: Path, encoding: str = "utf-8-sig") -> list[list[str]]:
    """Read a file's records with Python's ``csv.reader``."""
    with open(path, newline="", encoding=encoding) as file:
        return list(csv.reader(file))


def list_part_files(directory: str | Path) -> list[Path]:
    """Return the non-empty part files in a directory, sorted by name."""
    return [
        path for path in sorted(Path(directory).glob("part-*")) if path.stat().st_size
    ]


def generate_edge_case_files(count: int = 24) -> list[bytes]:
    """Generate CSV files with mixed line endings, stray or unclosed quotes, and invalid UTF-8."""
    rng = random.Random(count)
    line_endings = ["\n", "\r\n", "\r"]
    fragments = [
        '"',
        '""',
        ",",
        ',"',
        '",',
        *line_endings,
        " ",
        "é",
        "\0",
        "k,l,1\n" * 3,
    ]
    headers = [HEADER, f'{BYTE_ORDER_MARK}"a\n,b",ImageID', "ImageID", "imageid"]
    texts = [
        "".join(
            [
                rng.choice(headers),
                rng.choice(line_endings),
                *rng.choices(fragments, k=40),
            ]
        )
        for _ in range(count)
    ]
    texts += ["", "\n", HEADER, '"ImageID\n']
    texts += [BYTE_ORDER_MARK, f"{BYTE_ORDER_MARK * 2}a,ImageID\r,k"]
    non_utf8 = [
        f"{HEADER}\ncafé\n".encode(encoding) for encoding in ("latin-1", "utf-16")
    ]
    return [*(text.encode() for text in texts), *non_utf8, f"{HEADER}\né".encode()[:-1]]


def split_raw_records(text: str) -> list[tuple[str, bool]]:
    """Split text at ``csv.reader`` record boundaries, flagging records with an unclosed quote."""
    body = text.removeprefix(BYTE_ORDER_MARK)
    lines = io.StringIO(body, newline="").readlines() or [""]
    reader = csv.reader([*lines, "end"])
    records = []
    lines_read = 0
    while lines_read < len(lines):
        next(reader)
        raw = "".join(lines[lines_read : reader.line_num])
        is_unclosed = reader.line_num > len(lines)
        bom = "" if lines_read else text[: len(text) - len(body)]
        records.append(
            (bom + (raw if is_unclosed else raw.rstrip("\r\n")), is_unclosed)
        )
        lines_read = reader.line_num
    return records


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table with nulls, ties, duplicates, cycles, skew and dangling IDs."""
    rng = random.Random(seed)
    pick = rng.choice
    keys = [
        *map(key, range(4)),
        None,
        "",
        " ",
        "\xa0\t",
        "\x1f",
        "NA",
        " NA",
        "#1",
        '"',
    ]
    keys += [
        f" {key(171).upper()}\N{EM SPACE}",
        key(2) + "\n",
        "\x7f",
        "\N{ZERO WIDTH SPACE}",
    ]
    labels = [
        "/m/a",
        "/m/a",
        "/m/b",
        "/m/c",
        "/m/d",
        "/m/e",
        "/m/f",
        "/m/g",
        "/m/h",
        "/m/x",
        None,
    ]
    labels += [
        "",
        "null",
        "/m/a\n",
        'a,"b"\\',
        "x\r\ny",
        "\N{DODO}",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    confidences = [
        "1",
        "1.0",
        "0.50",
        "01",
        "1.01",
        "1.",
        ".5",
        "1d",
        " 1",
        "NaN",
        "",
        None,
    ]
    feeds = ["a", "A", "b "]
    # Two of these timestamps fall in a daylight saving time gap in New York or Berlin.
    times = [
        march_datetime(3),
        march_datetime(9, 2, 30),
        march_datetime(9, 23, 59, 59.999999),
        march_datetime(10),
        march_datetime(10, 0, 0, 0.7),
        march_datetime(16, 23),
    ]
    times += [
        march_datetime(17),
        march_datetime(19, 12),
        march_datetime(20),
        march_datetime(23, 2, 30),
        march_datetime(30, 2, 30),
    ]

    def sample_skewed_id(count: int) -> int:
        return pick([1, rng.randrange(count), rng.randrange(count)])

    headers = [
        HEADER,
        HEADER,
        BYTE_ORDER_MARK + HEADER,
        '"ImageID","LabelName","Confidence"',
        None,
    ]
    headers += [
        "",
        "LabelName,Confidence,ImageID",
        f"{HEADER},ImageID",
        f"{HEADER},,",
        "ImageID",
    ]
    headers += [
        " Image_ID ,CONFIDENCE",
        "ImageID;LabelName",
        'ImageID,"a, ""b""",LabelName',
    ]
    fields = [
        key(1),
        key(2),
        "",
        " ",
        "NA",
        "7",
        "-3",
        "2.5e3",
        "tRuE",
        '""',
        '"a,b"',
        '"x""y"z',
    ]
    fields += ['a"b', '"\r\n"', '"open', "a\nb", "ImageID"]
    texts = [",".join(rng.choices(fields, k=rng.randrange(6))) for _ in range(250)]
    texts += [HEADER] * 30 + ['"' + 'long, ""and"" quoted ' * 2000 + '",1']

    schemas = [TEXT_SCHEMA] * 6 + [None, [], TEXT_SCHEMA[::-1], TEXT_SCHEMA[1:], [None]]
    schemas += [
        [("ImageID", None), (None, "string"), *TEXT_SCHEMA],
        [("imageid", "bigint")],
    ]
    counts = {"initial_count": 3, "transformed_count": 2, "filtered_count": 1}
    valid_report = {
        "success": True,
        "timestamp": "t",
        "statistics": counts,
        "sample_rows": [{}, None],
    }
    mistyped_counts = {
        "initial_count": "3",
        "transformed_count": 2.0,
        "filtered_count": 2**63,
    }
    reports = [
        json.dumps(valid_report),
        json.dumps(valid_report, indent=1),
        json.dumps(valid_report)[:-1],
        None,
        "true",
    ]
    reports += [
        json.dumps(valid_report) + " x",
        json.dumps([valid_report]),
        json.dumps({"statistics": mistyped_counts}),
    ]
    reports += [
        json.dumps(
            {"success": "true", "error": '\n"', "output_path": "", "timestamp": 5}
        )
    ]
    reports += [
        json.dumps({"statistics": counts | {"filtered_count": -4}, "sample_rows": {}}),
        "",
    ]
    run_log = [
        (
            run_id,
            sample_skewed_id(6),
            pick(times),
            pick([0, 0, 0, 0, 1, None]),
            pick([None, run_id - 1, run_id - 1, sample_skewed_id(70)]),
            pick(["a", "b", "unknown", None]),
            pick(schemas),
            pick(reports),
        )
        for run_id in range(60)
    ]
    snapshots = [[], [("a", None, "1")], [(None, "a", "1")], [("a", "", "1")]]
    snapshots += [[("a", None, "1")] * 2]
    snapshots += [
        [("a", None, "1"), ("b", "x", None), ("", "x", None)],
        [(None, None, None)] * 3,
    ]
    parameters = [
        None,
        (None, None, None, None),
        (None, 1, 2, "str"),
        ([], 2, None, "bigint"),
    ]
    parameters += [
        ([name for name, _ in TEXT_SCHEMA], None, 1, "string"),
        ([None], 0, 0, None),
    ]
    rule_types = ["ordered_columns", "not_null", "row_count", "column_type", "notnull"]
    successors = {"a": None, "b": "c", "c": "a", "d": "gone"}
    successors |= {"e": "f", "f": "e", "g": "e", "h": "h"}

    return {
        "label_rows": [
            (
                row_id,
                sample_skewed_id(24),
                pick(keys),
                pick(labels),
                pick(confidences),
                pick([*times, None]),
            )
            for row_id in rng.sample(range(-(2**40), 2**40), 600)
        ],
        "deliveries": [
            *(
                (n, pick(feeds), pick(times), pick([True, False, None]))
                for n in range(20)
            ),
            (99, "silent", march_datetime(25), None),
        ],
        "csv_files": [
            (n, pick(["a", "A"]), pick(times), headers[n % 13]) for n in range(40)
        ],
        "csv_records": [
            (3 * n, sample_skewed_id(30) if n % 9 else 77, text)
            for n, text in enumerate(texts)
        ],
        "run_log": run_log + run_log[::4],
        "stored_rows": [
            (run_id, *row) for run_id in range(66) for row in pick(snapshots)
        ],
        "suite_rules": [
            (
                edit_id,
                pick(["a", "b", "parquet_output_suite"]),
                pick(rule_types),
                pick([None, "", "ImageID", "LabelName", "Origin"]),
                pick(parameters),
                pick(["error", "warn", "WARN", None]),
            )
            for edit_id in rng.sample(range(500), 70)
        ],
        "label_codes": [
            (f"/m/{a}", None, b and f"/m/{b}") for a, b in successors.items()
        ],
        "wide_labels": [
            (n, pick(keys), pick(labels), pick(["+1", "-07"])) for n in range(80)
        ],
        "documents": [
            (n, pick(texts), pick(labels), pick(keys), pick([n, None]))
            for n in range(80)
        ],
        "csv_uploads": [
            (n, sample_skewed_id(9), pick(times), content)
            for n, content in enumerate(generate_edge_case_files())
        ],
        "lineitem": [(1, None, float("nan"), ""), (1, 2, 3.0, None)],
    }
