"""Tests for the outputs of the run-history jobs."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from labelmill.errors import OverlappingPathsError
from labelmill.plans import runs
from tests.comparing import bag
from tests.inputs import TEXT_SCHEMA, march_datetime, list_part_files, write_tables

STORED_COLUMNS = ("run_id", "image_id", "label_name", "confidence")


def test_rollback_replaces_published_output_that_fails_validation(spark, tmp_path, out):
    tables = write_tables(
        tmp_path / "tables",
        run_log=[
            (n, 1, march_datetime(3, n), 0 if n < 3 else None, None, None, TEXT_SCHEMA)
            for n in range(4)
        ],
        stored_rows=[(0, "oldest"), (1, "valid"), (2, None), (3, "stopped")],
    )
    assert bag(runs.publish_latest_outputs(spark, tables, out), "run_id") == {(2,): 1}
    assert bag(runs.roll_back_to_valid_run(spark, tables, out)) == {(1, 2, 1, 1, 1): 1}
    assert bag(runs.published_outputs(spark, out).read(), "image_id") == {("valid",): 1}


def test_compaction_fills_files_despite_skewed_run_sizes(
    spark, as_if_large, tmp_path, out
):
    rows = (
        [(1, "copy", None, "")] * 230
        + [(2, None, "l", "1")] * 31
        + [(3, "k", "l", "1")] * 100
    )
    rows += [(9, "unlogged", None, None)] * 50
    run_log = [
        (1, 1, march_datetime(3)),
        (2, 1, march_datetime(3, 5)),
        (3, 1, march_datetime(4)),
    ]
    tables = write_tables(tmp_path / "tables", run_log=run_log, stored_rows=rows)

    for _ in range(2):
        assert bag(runs.compact_run_outputs(spark, tables, out, rows_per_file=50)) == {
            ("2025-03-03", 2, 261, 31, 6): 1,
            ("2025-03-04", 1, 100, 0, 2): 1,
            ("unlogged", 1, 50, 0, 1): 1,
        }
    table_dir = Path(out, "compacted_outputs")
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in list_part_files(table_dir / "run_day=2025-03-03")
    ]
    assert sorted(row_counts) == [11] + [50] * 5
    assert bag(spark.read.parquet(str(table_dir)), *STORED_COLUMNS) == Counter(rows)


def test_compaction_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    tables = write_tables(tmp_path)
    with pytest.raises(OverlappingPathsError):
        runs.compact_run_outputs(spark, tables, f"{tables}/stored_rows.parquet")


def test_expiry_keeps_recent_latest_and_unlogged_outputs(spark, tmp_path, out):
    run_log = [
        (1, 1, march_datetime(3), 0),
        (2, 1, march_datetime(4), 0),
        (3, 1, march_datetime(5), 1),
    ]
    run_log += [(4, 2, march_datetime(13), 1), (5, 2, march_datetime(20), None)]
    stored_rows = [(run_id,) for run_id in range(1, 7)]
    tables = write_tables(tmp_path / "tables", run_log=run_log, stored_rows=stored_rows)
    for _ in range(2):
        assert bag(runs.expire_old_runs(spark, tables, out)) == {
            (1, 1, 1): 1,
            (3, 1, 1): 1,
        }
        retained_df = spark.read.parquet(f"{out}/retained_rows")
        assert bag(retained_df, "run_id") == {(n,): 1 for n in (2, 4, 5, 6)}


def test_malformed_reports_are_quarantined_with_raw_text(spark, tmp_path, out):
    # The second report is deliberately truncated.
    reports = [
        '{"success": false, "success": true, "statistics": []}',
        '{"success": true, "ti',
    ]
    run_log = [
        (n, 1, march_datetime(3), 0, None, None, None, report)
        for n, report in enumerate(reports)
    ]
    tables = write_tables(tmp_path / "tables", run_log=run_log * 2)
    parsed_df = runs.parse_run_reports(spark, tables, out)

    assert bag(parsed_df, "readable", "success") == {(True, True): 1, (False, None): 1}
    quarantined_df = spark.read.parquet(f"{out}/run_reports/status=unreadable")
    assert bag(quarantined_df, "run_id", "raw_report") == {(1, reports[1]): 1}
