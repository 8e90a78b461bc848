"""Tests for the outputs of the raw-file jobs. All records, valid or corrupted, are synthetic."""

from __future__ import annotations

import csv
import io
import os
import random
from collections import Counter
from datetime import timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from labelmill.plans import raw_files
from labelmill.sources import text_writer
from labelmill.sources.csv_lines import list_files
from labelmill.sources.stores import BatchTable
from labelmill.sources.tables import load_table
from tests.comparing import bag, physical_plan
from tests.inputs import (
    HEADER,
    MANY_BLOCKS_SETTINGS,
    march_datetime,
    generate_edge_case_files,
    generate_edge_case_tables,
    csv_records,
    list_part_files,
    key,
    split_raw_records,
    write_tables,
    write_text,
)
from tests.measuring import recorded_tasks


@pytest.fixture
def tables(spark, tmp_path):
    headers = [f"Origin,{HEADER}", "Label Name, Image_ID", "LabelName"]
    records = [
        (0, "human,k,l,1"),
        (0, "human, ,l,1"),
        (1, "l,replayed"),
        (2, "l"),
        (9, "lost"),
    ]
    return write_tables(
        tmp_path / "tables",
        csv_files=[
            (n, "feed", march_datetime(3), header) for n, header in enumerate(headers)
        ],
        csv_records=[(n, *record) for n, record in enumerate(records)],
    )


def test_file_reports_contain_counts_or_error(spark, tables, out):
    raw_files.clean_delivered_files(spark, tables, out)
    reports_df = spark.read.parquet(f"{out}/file_reports")
    columns = "file_id", "header_text", "initial_count", "transformed_count", "error"
    assert bag(reports_df, *columns) == {
        (0, f"Origin,{HEADER}", 2, 1, None): 1,
        (
            1,
            "Label Name, Image_ID",
            None,
            None,
            "The header has no 'ImageID' column",
        ): 1,
        (2, "LabelName", None, None, "The header has no 'ImageID' column"): 1,
    }


def test_every_record_is_either_valid_or_quarantined(spark, tables, out):
    quarantined_df = raw_files.quarantine_csv_records(spark, tables, out)
    valid_df = spark.read.parquet(f"{out}/checked_records/outcome=sound")
    assert bag(valid_df, "record_id") == {(0,): 1}
    assert bag(quarantined_df, "record_id") == {(n,): 1 for n in range(1, 5)}


def test_replay_into_combined_table_is_idempotent(spark, tables, out):
    def get_rejected_file_ids():
        return {
            row.file_id for row in spark.read.parquet(f"{out}/refused_files").collect()
        }

    raw_files.combine_files_by_name(spark, tables, out)
    assert get_rejected_file_ids() == {1, 2}
    for _ in range(2):
        assert raw_files.replay_rejected_files(spark, tables, out).count() == 1
    assert get_rejected_file_ids() == {2}
    raw_files.combine_files_by_name(spark, tables, out)
    assert get_rejected_file_ids() == {2}

    combined_rows = (
        spark.read.parquet(f"{out}/combined_labels").orderBy("record_id").collect()
    )
    assert [(row.image_id, row.extras) for row in combined_rows] == [
        ("k", [("Origin", "human")]),
        ("replayed", []),
    ]


def test_preview_limit_is_applied_before_shuffle(spark, tables, as_if_large):
    assert "row_number(), 5, Partial" in physical_plan(
        raw_files.file_previews(spark, tables)
    )


def test_landing_keeps_every_file_and_record_in_order(spark, configure, tmp_path, out):
    configure({**MANY_BLOCKS_SETTINGS, "spark.sql.session.timeZone": "Asia/Tokyo"})
    records = [f'{n},"two\r\nlines"' if n % 3 else "" for n in range(40)]
    landing_dir = tmp_path / "landing"
    paths = [
        write_text(
            landing_dir / "north" / "a.csv", "\r\n".join(["ImageID,Note", *records, ""])
        ),
        write_text(landing_dir / "south east" / "header only.csv", "Other\n"),
        write_text(landing_dir / "south east" / "zero bytes.csv", ""),
    ]
    for path in paths:
        os.utime(
            path, (0, march_datetime(4, 5).replace(tzinfo=timezone.utc).timestamp())
        )
    raw_files.land_csv_files(spark, str(landing_dir), out)

    assert bag(load_table(spark, out, "csv_files")) == {
        (1, "north", march_datetime(4, 5), "ImageID,Note"): 1,
        (2, "south east", march_datetime(4, 5), "Other"): 1,
        (3, "south east", march_datetime(4, 5), None): 1,
    }
    landed_rows = load_table(spark, out, "csv_records").orderBy("record_id").collect()
    assert [(row.file_id, row.raw_text) for row in landed_rows] == [
        (1, text) for text in records
    ]
    assert (1, True, 40, 26, 14) in bag(raw_files.file_run_statistics(spark, out))


def test_files_land_exactly_once_after_interruption(spark, monkeypatch, tmp_path, out):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    landing_dir = tmp_path / "landing"
    write_text(landing_dir / "feed" / "z.csv", "ImageID\nfirst\n")
    assert raw_files.land_csv_files(spark, str(landing_dir), out) == 1
    initial_records = bag(load_table(spark, out, "csv_records"))

    write_text(landing_dir / "a+b" / "lot [2] {x}.csv", "ImageID\nsecond\n")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BatchTable, "append", raise_interrupt)
        raw_files.land_csv_files(spark, str(landing_dir), out)
    assert [
        raw_files.land_csv_files(spark, str(landing_dir), out) for _ in range(2)
    ] == [1, 0]

    records = sorted(bag(load_table(spark, out, "csv_records")).elements())
    assert [record[1:] for record in records] == [(1, "first"), (2, "second")]
    assert records[0] in initial_records and records[0][0] < records[1][0]
    assert bag(load_table(spark, out, "csv_files"), "feed") == {
        ("feed",): 1,
        ("a+b",): 1,
    }


def test_landing_reports_bad_files_and_loads_valid_ones(
    spark, tmp_path, out, any_division, caplog
):
    expected = []
    (landing_dir := tmp_path / "landing").mkdir()
    for file_id, content in enumerate(generate_edge_case_files(8), 1):
        (landing_dir / f"{file_id:02}.csv").write_bytes(content)
        if not content or "\N{REPLACEMENT CHARACTER}" in content.decode(
            errors="replace"
        ):
            expected.append((file_id, 0, None, "undecodable" if content else "empty"))
            continue
        for record_no, (text, is_unclosed) in enumerate(
            split_raw_records(content.decode())
        ):
            expected.append(
                (
                    file_id,
                    record_no,
                    text,
                    "unclosed_quote" if is_unclosed else "landed",
                )
            )

    landing = raw_files.Landing(spark, out)
    assert [landing.add(str(landing_dir), files_per_batch=10) for _ in range(2)] == [
        file_id,
        0,
    ]
    assert bag(landing.records()) == Counter(expected)
    bad_files = Counter((row[0], row[3]) for row in expected if row[3] != "landed")
    assert (
        bag(landing.files().filter("status != 'landed'"), "file_id", "status")
        == bad_files
    )
    assert caplog.text.count("has the status") == len(bad_files)


def test_landing_small_files_avoids_one_task_per_file(spark, tmp_path, out):
    num_files = 50 * max(8, spark.sparkContext.defaultParallelism)
    for index in range(num_files):
        write_text(tmp_path / "landing" / f"{index:05}.csv", f"ImageID\n{index}\n")
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        assert (
            raw_files.land_csv_files(spark, str(tmp_path / "landing"), out) == num_files
        )

    assert len(tasks) < num_files / 2
    landed_rows = bag(load_table(spark, out, "csv_records"))
    assert landed_rows == {(2 * n + 1, n + 1, str(n)): 1 for n in range(num_files)}


def test_directory_is_listed_once_for_all_batches(spark, monkeypatch, tmp_path, out):
    listed_count = spark.sparkContext.accumulator(0)
    count_file = F.udf(
        lambda path: listed_count.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        raw_files.landing,
        "list_files",
        lambda *args: list_files(*args).filter(count_file("file_path")),
    )
    for index in range(3):
        write_text(tmp_path / "landing" / f"{index}.csv", f"ImageID\n{index}\n")

    assert (
        raw_files.Landing(spark, out).add(str(tmp_path / "landing"), files_per_batch=1)
        == 3
    )
    assert listed_count.value == 3
    landed_rows = bag(load_table(spark, out, "csv_records"))
    assert landed_rows == {(1, 1, "0"): 1, (3, 2, "1"): 1, (5, 3, "2"): 1}


def test_publishes_latest_successful_upload_per_target(spark, tmp_path, out):
    uploads = generate_edge_case_tables()["csv_uploads"]
    latest_by_target = {}
    for upload_id, target_id, _, content in sorted(
        uploads, key=lambda upload: upload[2::-2]
    ):
        text = content.decode("utf-8-sig", "replace")
        header, *records = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
        if "ImageID" in header and "\N{REPLACEMENT CHARACTER}" not in text:
            key_idx = header.index("ImageID")
            valid_records = [
                fields
                for fields in records
                if "".join(fields[key_idx : key_idx + 1]).strip()
            ]
            latest_by_target[target_id] = (
                upload_id,
                [header, *valid_records],
                len(records),
            )

    for name, batch in (("some", uploads[::2]), ("all", uploads)):
        tables = write_tables(tmp_path / name, csv_uploads=batch)
        result = bag(raw_files.publish_cleaned_uploads(spark, tables, out, num_files=3))
    reports = {
        row.upload_id: row for row in spark.read.parquet(f"{out}/run_reports").collect()
    }
    assert len(reports) == len(uploads)
    run_dirs = list(Path(out).glob("runs/*/*/run=csv_*"))
    assert len(run_dirs) == sum(report.success for report in reports.values())
    assert {report.unclosed_quote for report in reports.values()} == {True, False, None}

    expected = Counter()
    for target_id, (upload_id, records, input_count) in latest_by_target.items():
        part_paths = list_part_files(f"{out}/latest/target_id={target_id}")
        parts = [csv_records(path, "utf-8") for path in part_paths]
        assert [part[0] for part in parts] == records[:1] * 3
        assert [fields for part in parts for fields in part[1:]] == records[1:]
        assert reports[upload_id].filtered_count == input_count - len(records[1:])
        for record_no, fields in enumerate(records):
            csv.writer(buffer := io.StringIO()).writerow(fields)
            expected[target_id, record_no, upload_id, buffer.getvalue()[:-2]] += 1
    assert result == expected


def test_publishing_avoids_per_target_tasks_and_sidecar_files(spark, tmp_path, out):
    num_targets = 50 * max(8, spark.sparkContext.defaultParallelism)
    uploads = [
        (n, n, march_datetime(3), b"ImageID\n%d\n \n" % n) for n in range(num_targets)
    ]
    tables = write_tables(tmp_path / "tables", csv_uploads=uploads)
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        assert (
            raw_files.publish_cleaned_uploads(spark, tables, out).count()
            == 2 * num_targets
        )

    assert len(tasks) < num_targets / 2
    for pattern in ("latest/target_id=*/*", "runs/batch=0/target_id=*/run=*/*"):
        file_contents = Counter(path.read_bytes() for path in Path(out).glob(pattern))
        assert file_contents == {
            b"ImageID\r\n%d\r\n" % n: 1 for n in range(num_targets)
        }


@pytest.mark.parametrize("reachable", [True, False])
def test_direct_task_writes_match_spark_writer_output(
    spark, configure, monkeypatch, out, reachable
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    monkeypatch.setattr(text_writer, "is_reachable", lambda uri: reachable)
    rows = [(None, "none"), (-1, "é"), (-1, ""), (-1, '"a\nb"'), (2, "last")]
    lines_df = spark.createDataFrame(rows, "id bigint, text string").coalesce(1)
    text_writer.write_lines(lines_df, out, ["id"], "\r\n")

    actual = [
        (path.parent.name, path.read_bytes()) for path in Path(out).glob("*/part-*.txt")
    ]
    assert sorted(actual) == [
        ("id=-1", 'é\r\n\r\n"a\nb"\r\n'.encode()),
        ("id=2", b"last\r\n"),
        ("id=__HIVE_DEFAULT_PARTITION__", b"none\r\n"),
    ]


# Record corruption cases as (header, record template, expected repair labels).
CORRUPTION_CASES = [
    (HEADER, "{k},{l},{c}", ""),
    (HEADER, '"{k}","{l}","{c}"', ""),
    (HEADER, "{k};{l};{c}", "delimiter"),
    (HEADER, "{k}\t{l}\t{c}", "delimiter"),
    (HEADER, '"{k}"|"{l}"|"{c}"', "delimiter"),
    (HEADER, "{k};{l},{c}", "mixed_delimiters"),
    (HEADER, '{k},"{l},{c}', "stray_quotes"),
    (HEADER, '"{k},{l},{c}', "stray_quotes"),
    (HEADER, '"{k},{l},{c}"', "quoted_record"),
    (HEADER, '{k},""{l}"",{c}', "stray_quotes"),
    (HEADER, '{k}, "{l}" ,{c}', "quote_padding"),
    (HEADER, ",{k},{l},{c}", "shifted_columns,surplus_fields"),
    (HEADER, "{k},human,{l},{c}", "shifted_columns,surplus_fields"),
    (HEADER, "{l},{c},{k}", "shifted_columns"),
    (HEADER, "{k},{c},{l}", "shifted_columns"),
    (HEADER, '{k},{l},{c},"lot 4, tray 2"', "surplus_fields"),
    ("ImageID,Origin,LabelName,Confidence", "{k},{l},{c}", "shifted_columns,padded"),
    ("ImageID;LabelName;Confidence", "{k};{l};{c}", "header,delimiter"),
    ("Label Name,image_id,CONFIDENCE", "{l},{k},{c}", "header"),
    (None, "{k},{l},{c}", "header"),
    (None, "{l},{c},{k}", "header,shifted_columns"),
]


def test_repair_recovers_values_from_malformed_records(spark, tmp_path):
    rng = random.Random(2)
    codes = [f"/m/c{index}" for index in range(9)]
    records, expected = [], {}
    for record_id in range(15 * len(CORRUPTION_CASES)):
        file_id = record_id % len(CORRUPTION_CASES)
        _, template, repair = CORRUPTION_CASES[file_id]
        values = (
            key(rng.getrandbits(60)),
            rng.choice(codes),
            rng.choice(["0", "1", "0.25"]),
        )
        records.append(
            (record_id, file_id, template.format(**dict(zip("klc", values))))
        )
        expected[record_id, file_id, *values, repair] = 1
    tables = write_tables(
        tmp_path,
        csv_files=[
            (n, "feed", march_datetime(3), header)
            for n, (header, _, _) in enumerate(CORRUPTION_CASES)
        ],
        csv_records=records,
        label_codes=[(code,) for code in codes[:6]],
    )
    assert bag(raw_files.repair_malformed_records(spark, tables)) == expected


def test_repair_does_not_fabricate_values(spark, tmp_path, out):
    unrecoverable = [
        "",
        "  ",
        "# end of lot",
        f"{HEADER},Votes",
        ",/m/a,1,3",
        ";/m/a;1;3",
        '""',
        ",,,",
    ]
    recoverable = {
        f"{key(1)},/m/a;/m/b,1,3": (key(1), "/m/a;/m/b", "1", ""),
        f"{key(2)},/m/a,,1": (key(2), "/m/a", None, ""),
        f"{key(3)},/m/a,,1,1": (key(3), "/m/a", None, "surplus_fields"),
        f"{key(4)};/m/a;0,87;3": (key(4), "/m/a", "0,87", "delimiter"),
        f'{key(5)},"a \\"b\\"",1,3': (key(5), 'a "b"', "1", "quote_escapes"),
        f'{key(6)}, "/m/a,/m/b",1,3': (key(6), "/m/a,/m/b", "1", "quote_padding"),
        f"{key(7)},/m/a;/m/b": (key(7), "/m/a;/m/b", None, "padded"),
        f'{key(8)},/m/a"b,"0,87",3': (key(8), "/m/ab", "0,87", "stray_quotes"),
        key(0): (key(0), None, None, "padded"),
    }
    tables = write_tables(
        tmp_path / "tables",
        csv_files=[(1, "feed", march_datetime(3), f"{HEADER},Votes")],
        csv_records=[
            (n, 1, text) for n, text in enumerate([*unrecoverable, *recoverable])
        ],
    )
    repaired_df = raw_files.repair_malformed_records(spark, tables, out).drop(
        "record_id", "file_id"
    )
    assert bag(repaired_df) == dict.fromkeys(recoverable.values(), 1)
    quarantined_df = spark.read.parquet(f"{out}/repaired_labels/outcome=set_aside")
    assert bag(quarantined_df, "raw_text") == {(text,): 1 for text in unrecoverable}
